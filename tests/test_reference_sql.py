"""Each job compared with the DuckDB SQL that states its result, on small tables."""

import glob
import os
from decimal import Decimal

import duckdb
import pytest

from pitchside.plans import analysis_sql, jobs, sql
from pitchside.sources import feed_sql

CASES = {
    "feed_file_inventory": feed_sql.FEED_FILE_INVENTORY_SQL,
    "feed_header_columns": feed_sql.FEED_HEADER_COLUMNS_SQL,
    "feed_column_binding": feed_sql.FEED_COLUMN_BINDING_SQL,
    "feed_path_attributes": feed_sql.FEED_PATH_ATTRIBUTES_SQL,
    "feed_layouts": feed_sql.FEED_LAYOUTS_SQL,
    "feed_staged_matches": feed_sql.FEED_STAGED_MATCHES_SQL,
    "duplicate_match_ids": feed_sql.DUPLICATE_MATCH_IDS_SQL,
    "match_latest_rows": feed_sql.MATCH_LATEST_ROWS_SQL,
    "team_dimension_seeded": sql.TEAM_DIMENSION_SEEDED_SQL,
    "team_dimension_renumbered": sql.TEAM_DIMENSION_RENUMBERED_SQL,
    "season_dimension_seeded": sql.SEASON_DIMENSION_SEEDED_SQL,
    "city_dimension": sql.CITY_DIMENSION_SQL,
    "champions_copy": sql.CHAMPIONS_COPY_SQL,
    "player_dimension": sql.PLAYER_DIMENSION_SQL,
    "position_dimension": sql.POSITION_DIMENSION_SQL,
    "team_dimension_derived": sql.TEAM_DIMENSION_DERIVED_SQL,
    "competition_dimension": sql.COMPETITION_DIMENSION_SQL,
    "season_dimension_derived": sql.SEASON_DIMENSION_DERIVED_SQL,
    "season_attributes": sql.SEASON_ATTRIBUTES_SQL,
    "stadium_dimension": sql.STADIUM_DIMENSION_SQL,
    "date_dimension": sql.DATE_DIMENSION_SQL,
    "team_name_resolution": sql.TEAM_NAME_RESOLUTION_SQL,
    "unresolved_team_names": sql.UNRESOLVED_TEAM_NAMES_SQL,
    "team_dimension_extended": sql.TEAM_DIMENSION_EXTENDED_SQL,
    "team_name_variants": sql.TEAM_NAME_VARIANTS_SQL,
    "match_fact": sql.MATCH_FACT_SQL,
    "match_fact_sentinel": sql.MATCH_FACT_SENTINEL_SQL,
    "match_fact_quarantine": sql.MATCH_FACT_QUARANTINE_SQL,
    "match_sides": sql.MATCH_SIDES_SQL,
    "team_season_table": sql.TEAM_SEASON_TABLE_SQL,
    "team_competition_season_table": sql.TEAM_COMPETITION_SEASON_TABLE_SQL,
    "team_season_table_sentinel": sql.TEAM_SEASON_TABLE_SENTINEL_SQL,
    "team_season_view": sql.TEAM_SEASON_VIEW_SQL,
    "standings_agreement_check": sql.STANDINGS_AGREEMENT_CHECK_SQL,
    "season_positions": sql.SEASON_POSITIONS_SQL,
    "season_team_membership": sql.SEASON_TEAM_MEMBERSHIP_SQL,
    "result_patterns": sql.RESULT_PATTERNS_SQL,
    "head_to_head": sql.HEAD_TO_HEAD_SQL,
    "home_advantage": sql.HOME_ADVANTAGE_SQL,
    "team_form": sql.TEAM_FORM_SQL,
    "team_form_by_season": sql.TEAM_FORM_BY_SEASON_SQL,
    "team_streaks": sql.TEAM_STREAKS_SQL,
    "goal_difference_trends": sql.GOAL_DIFFERENCE_TRENDS_SQL,
    "scorer_club_resolution": sql.SCORER_CLUB_RESOLUTION_SQL,
    "career_scorer_table": sql.CAREER_SCORER_TABLE_SQL,
    "season_scorer_table": sql.SEASON_SCORER_TABLE_SQL,
    "season_top_scorers": sql.SEASON_TOP_SCORERS_SQL,
    "scorer_goal_share": sql.SCORER_GOAL_SHARE_SQL,
    "player_dimension_extended": sql.PLAYER_DIMENSION_EXTENDED_SQL,
    "career_scorer_fact": sql.CAREER_SCORER_FACT_SQL,
    "season_scorer_fact": sql.SEASON_SCORER_FACT_SQL,
    "champions_fact": sql.CHAMPIONS_FACT_SQL,
    "title_counts": sql.TITLE_COUNTS_SQL,
    "roster_fact": sql.ROSTER_FACT_SQL,
    "market_value_trends": sql.MARKET_VALUE_TRENDS_SQL,
    "player_career_summary": sql.PLAYER_CAREER_SUMMARY_SQL,
    "points_vs_squad_value": sql.POINTS_VS_SQUAD_VALUE_SQL,
    "match_statistics_fact": analysis_sql.MATCH_STATISTICS_FACT_SQL,
    "team_statistics_by_season": analysis_sql.TEAM_STATISTICS_BY_SEASON_SQL,
    "match_stadium": analysis_sql.MATCH_STADIUM_SQL,
    "results_cube": analysis_sql.RESULTS_CUBE_SQL,
    "league_table_by_round": analysis_sql.LEAGUE_TABLE_BY_ROUND_SQL,
    "player_merge_candidates": analysis_sql.PLAYER_MERGE_CANDIDATES_SQL,
    "player_transfers": analysis_sql.PLAYER_TRANSFERS_SQL,
    "champions_crosscheck": analysis_sql.CHAMPIONS_CROSSCHECK_SQL,
    "feed_stream_ingest": feed_sql.FEED_STAGED_MATCHES_SQL,
    "standings_stream": sql.TEAM_SEASON_TABLE_SQL,
}


def canon(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, Decimal):
        return float(v)
    return v




@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    db = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        db.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return db


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, con, name):
    want = sorted((tuple(canon(x) for x in r) for r in con.execute(CASES[name]).fetchall()), key=repr)
    got = sorted((tuple(canon(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert got == want
