"""Named warehouse jobs. Each takes a session and the folder of input tables and
returns the job's result as a DataFrame (lazy unless the job must store tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.plans import dimensions as dims
from pitchside.plans import honours, matches, reports, scorers, squads, standings, strengths
from pitchside.plans.model import Warehouse
from pitchside.sources import feed, tables


# -- feed ------------------------------------------------------------------------------
def feed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every source file: match file or not, encoding, header width, data lines, status."""
    return feed.file_inventory(tables.read_table(spark, folder, tables.FEED_LINES))


def feed_header_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of every match file with their normalised names."""
    return feed.header_columns(tables.read_table(spark, folder, tables.FEED_LINES))


def feed_column_binding(spark: SparkSession, folder: str) -> DataFrame:
    """The column bound to each of the twelve match roles in every match file."""
    return feed.column_binding(tables.read_table(spark, folder, tables.FEED_LINES))


def feed_path_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Competition and season of each match file from its path."""
    return feed.feed_path_attributes(tables.read_table(spark, folder, tables.FEED_LINES))


def feed_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header layouts with file, line and Latin-1 counts."""
    return feed.feed_layouts(tables.read_table(spark, folder, tables.FEED_LINES))


def feed_staged_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The typed staged-match table (stored, then read back)."""
    return Warehouse(spark, folder).staged


def match_statistics_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Possession, shots, corners and whatever else the feeds' headers name, per match and metric (stored)."""
    wh = Warehouse(spark, folder)
    return wh._stored(lambda: feed.match_statistics(wh.feed_lines), "match_statistics_fact")


def duplicate_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Match ids on more than one staged line and whether the copies agree."""
    from pitchside.plans.dedup import duplicate_match_ids as build

    return build(Warehouse(spark, folder).staged)


def match_latest_rows(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """One staged row per match id: the last-seen copy, merged into a stored table.

    ``table`` is the folder of a table that later runs, with other inputs, go on with.
    """
    from pitchside.plans.dedup import merge_latest

    wh = Warehouse(spark, folder)
    return merge_latest(spark, wh.staged, table or f"{wh.work_dir}/match_latest")


# -- dimensions ------------------------------------------------------------------------
def team_dimension_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Team members from match names when no seed is given."""
    return dims.derive_team_dimension(Warehouse(spark, folder).staged)


def team_dimension_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """Team members from the club seed list, keeping its ids."""
    return Warehouse(spark, folder).team_seeded


def team_dimension_renumbered(spark: SparkSession, folder: str) -> DataFrame:
    """Team members from the club seed list, renumbered in file order."""
    return dims.renumber_team_dimension(tables.read_table(spark, folder, tables.CLUB_LIST))


def competition_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Competitions of the staged matches."""
    return Warehouse(spark, folder).competitions


def season_dimension_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Season labels of the staged matches in first-seen order."""
    return Warehouse(spark, folder).seasons_derived


def season_dimension_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons from the seed list, first row per id."""
    return Warehouse(spark, folder).season_seeded


def stadium_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Venues of the staged matches with their largest capacity."""
    return Warehouse(spark, folder).stadiums


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct kickoff timestamps with calendar parts."""
    return Warehouse(spark, folder).dates


def city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Cities of the seeded clubs; the team dimension with id_city is stored alongside."""
    wh = Warehouse(spark, folder)
    cities, teams = dims.city_dimension(wh.team_seeded)
    wh._stored(teams, "team_dimension_with_city")
    return cities


def season_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Start year, end year and era of the derived seasons."""
    return dims.season_attributes(Warehouse(spark, folder).seasons_derived)


# -- resolution and facts --------------------------------------------------------------
def team_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each match team name resolved to a seeded team, with the tier used."""
    return Warehouse(spark, folder).resolution


def unresolved_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Match team names that no tier resolves, with home and away row counts."""
    return Warehouse(spark, folder).unresolved


def team_dimension_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded teams plus late-arriving names with new ids."""
    return Warehouse(spark, folder).team_extended


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings that resolved to each team, with tier and frequency."""
    wh = Warehouse(spark, folder)
    return matches.name_variants(wh.resolution, wh.staged)


def match_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The match fact (stored partitioned by season, with its dimensions)."""
    wh = Warehouse(spark, folder)
    for name, df in (
        ("dim_competition", wh.competitions),
        ("dim_season", wh.season_seeded),
        ("dim_stadium", wh.stadiums),
        ("dim_date", wh.dates),
    ):
        wh._stored(df, name)
    return wh.fact


def match_fact_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """The match fact with missing keys and scores written as -1."""
    return Warehouse(spark, folder).sentinel_fact


def match_fact_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows missing a required key, stored apart from the fact."""
    wh = Warehouse(spark, folder)
    return wh._stored(matches.quarantine(wh.fact), "match_fact_quarantine")


def match_stadium(spark: SparkSession, folder: str) -> DataFrame:
    """The stadium of each match: the venue it names, else the home team's usual ground."""
    return Warehouse(spark, folder).match_stadiums


def match_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Each match as a home and an away side."""
    return Warehouse(spark, folder).sides


# -- standings -------------------------------------------------------------------------
def team_season_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's record per season, from the stored fact; the table is stored too."""
    wh = Warehouse(spark, folder)
    return wh._stored(wh.team_season, "team_season_table")


def team_season_table_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """The team-season table in compatibility mode (unplayed matches count as draws)."""
    return standings.team_season_table(Warehouse(spark, folder).sentinel_fact, invalid_key=-1)


def team_season_view(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL view's team-season figures with decimal rates."""
    return Warehouse(spark, folder).team_season_view


def standings_agreement_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the team-season table and view disagree (empty when they agree)."""
    wh = Warehouse(spark, folder)
    return standings.standings_agreement(wh.team_season, wh.team_season_view)


def team_competition_season_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's record per season and competition."""
    return standings.team_season_table(
        Warehouse(spark, folder).fact, group_keys=("season_id", "id_competition", "id_team")
    )


def season_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Table positions per season and change from the previous season; the
    season-team membership table is stored alongside."""
    wh = Warehouse(spark, folder)
    wh._stored(standings.season_team_membership(wh.team_season, wh.season_seeded, wh.team_extended), "season_team_membership")
    return standings.season_positions(wh.team_season, wh.season_seeded)


def league_table_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """The league table after every round of each season."""
    wh = Warehouse(spark, folder)
    return standings.league_table_by_round(wh.fact, wh.competitions)


def results_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Results at every subtotal of season, competition and team."""
    return standings.results_cube(Warehouse(spark, folder).fact)


def season_team_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Teams per season with labels and names."""
    wh = Warehouse(spark, folder)
    return standings.season_team_membership(wh.team_season, wh.season_seeded, wh.team_extended)


def result_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome shares and goals per match by season and competition."""
    return reports.result_patterns(Warehouse(spark, folder).fact)


def home_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Home-minus-away points and goals per played match by season and competition."""
    return reports.home_advantage(Warehouse(spark, folder).fact)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Record between every pair of teams that met."""
    return reports.head_to_head(Warehouse(spark, folder).fact)


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Points from each team's last five played matches at each match."""
    return Warehouse(spark, folder).form


def team_form_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Running form that restarts at each season."""
    wh = Warehouse(spark, folder)
    return reports.team_form_by_season(wh.fact, wh.dates)


def team_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's longest winning, unbeaten and losing runs per season."""
    wh = Warehouse(spark, folder)
    return reports.team_streaks(wh.fact, wh.dates)


def goal_difference_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's change in points and goal difference from its previous season."""
    wh = Warehouse(spark, folder)
    return reports.goal_difference_trends(wh.team_season, wh.season_seeded)


def team_statistics_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Average match statistics per team and season, for and against."""
    return reports.team_statistics_by_season(match_statistics_fact(spark, folder), Warehouse(spark, folder).fact)


def team_strengths(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's attack and leak, estimated from all results at once (stored)."""
    return Warehouse(spark, folder).strengths


def fixture_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected goals and outcome chances of every match that has no result yet."""
    wh = Warehouse(spark, folder)
    return strengths.fixture_forecast(wh.fact, wh.strengths)


# -- scorers ---------------------------------------------------------------------------
def scorer_club_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Primary club texts of the scorer lists resolved to team ids."""
    return Warehouse(spark, folder).scorer_clubs


def career_scorer_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned all-time scorer list."""
    return Warehouse(spark, folder).career_scorers


def season_scorer_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned scorer list by season."""
    return Warehouse(spark, folder).season_scorers


def season_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """The three leading scorer entries of each season, ties included."""
    return scorers.season_top_scorers(Warehouse(spark, folder).season_scorers)


def scorer_goal_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each scorer's share of the club's season goals."""
    wh = Warehouse(spark, folder)
    return scorers.scorer_goal_share(wh.season_scorers, wh.team_season)


def career_scorer_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Career goals per player (stored); rows that name no player are stored apart."""
    wh = Warehouse(spark, folder)
    wh._stored(scorers.unidentified_scorers(wh.career_scorers, by_season=False), "career_scorers_set_aside")
    return wh._stored(scorers.scorer_fact(wh.career_scorers, wh.players_extended, by_season=False), "career_scorer_fact")


def season_scorer_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per season and player (stored); rows without a season or player are stored apart."""
    wh = Warehouse(spark, folder)
    wh._stored(scorers.unidentified_scorers(wh.season_scorers, by_season=True), "season_scorers_set_aside")
    return wh._stored(scorers.scorer_fact(wh.season_scorers, wh.players_extended, by_season=True), "season_scorer_fact")


# -- honours ---------------------------------------------------------------------------
def champions_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The honours lists copied as they are (stored)."""
    wh = Warehouse(spark, folder)
    return wh._stored(honours.champions_copy(wh.table(tables.HONOURS)), "champions_copy")


def champions_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Winner, runner-up and score per season and competition."""
    return Warehouse(spark, folder).champions


def champions_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Listed winners beside the winners by the match results."""
    wh = Warehouse(spark, folder)
    return honours.champions_crosscheck(wh.champions, wh.fact, team_competition_season_table(spark, folder), wh.competitions)


def title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles by club, competition and era."""
    wh = Warehouse(spark, folder)
    return honours.title_counts(wh.champions, wh.season_seeded)


# -- squads ----------------------------------------------------------------------------
def player_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One member per player identity."""
    return Warehouse(spark, folder).players


def player_dimension_extended(spark: SparkSession, folder: str) -> DataFrame:
    """The player dimension plus scorers who are in no squad list."""
    return Warehouse(spark, folder).players_extended


def player_merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Players who may be one person under two spellings."""
    return squads.player_merge_candidates(Warehouse(spark, folder).players_extended)


def position_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct position texts."""
    return Warehouse(spark, folder).positions


def roster_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Which player was in which club's squad in which season."""
    return Warehouse(spark, folder).roster


def player_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Players' moves between clubs, with the clubs they left."""
    wh = Warehouse(spark, folder)
    return squads.player_transfers(wh.roster, wh.season_seeded)


def market_value_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Squad size and value by season, club and position."""
    wh = Warehouse(spark, folder)
    return squads.market_value_trends(wh.roster, wh.season_seeded)


def player_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons, clubs, span and peak value of each rostered player."""
    wh = Warehouse(spark, folder)
    return squads.player_career_summary(wh.roster, wh.season_seeded, wh.players)


def points_vs_squad_value(spark: SparkSession, folder: str) -> DataFrame:
    """Team-season points beside squad value."""
    wh = Warehouse(spark, folder)
    return squads.points_vs_squad_value(wh.team_season, wh.roster)


# -- warehouse and audits --------------------------------------------------------------
def _model_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The warehouse tables plus the champions and roster facts, as built in memory."""
    return {
        "team_dimension_extended": wh.team_extended,
        "competition_dimension": wh.competitions,
        "season_dimension_seeded": wh.season_seeded,
        "stadium_dimension": wh.stadiums,
        "date_dimension": wh.dates,
        "match_fact": wh.fact,
        "team_season_table": wh.team_season,
        "career_scorer_table": wh.career_scorers,
        "season_scorer_table": wh.season_scorers,
        "champions_copy": honours.champions_copy(wh.table(tables.HONOURS)),
        "champions_fact": wh.champions,
        "roster_fact": wh.roster,
        "player_dimension": wh.players,
        "position_dimension": wh.positions,
    }


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole warehouse into a new folder; one row per written table."""
    from pitchside.plans.warehouse import build_warehouse
    from pitchside.sources.storage import run_folder

    return build_warehouse(spark, folder, run_folder(spark, "warehouse-build"))


def constellation_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full declared schema into a new folder; kept and rejected rows of each table."""
    from pitchside.plans.constellation import build_constellation
    from pitchside.sources.storage import run_folder

    return build_constellation(Warehouse(spark, folder), run_folder(spark, "constellation"))


def column_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each warehouse table checked against its column contract."""
    from pitchside.plans.contracts import WAREHOUSE_TABLES
    from pitchside.plans.quality import column_contract_check as check

    built = _model_tables(Warehouse(spark, folder))
    columns = {t: built[t].columns for t in WAREHOUSE_TABLES}
    return check(spark, columns, {t: v["contract"] for t, v in WAREHOUSE_TABLES.items()})


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then audit its folder of CSV files against the contracts."""
    from pitchside.plans.warehouse import audit_folder, build_warehouse
    from pitchside.sources.storage import run_folder

    out = run_folder(spark, "warehouse-audit")
    build_warehouse(spark, folder, out).collect()
    return audit_folder(spark, out)


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of the declared primary and unique keys."""
    from pitchside.plans.quality import primary_key_audit as audit

    return audit(_model_tables(Warehouse(spark, folder)))


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact values pointing to no dimension member."""
    from pitchside.plans.quality import foreign_key_audit as audit

    return audit(_model_tables(Warehouse(spark, folder)))


def not_null_length_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null, text-length and decimal-precision rules checked on every declared column."""
    from pitchside.plans.quality import column_rule_audit

    wh = Warehouse(spark, folder)
    built = _model_tables(wh)
    built["city_dimension"] = dims.city_dimension(wh.team_seeded)[0]
    return column_rule_audit(built)


def typed_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, then load its CSV exports into declared types by name."""
    from pitchside.plans.warehouse import build_warehouse, typed_load
    from pitchside.sources.storage import run_folder

    out = run_folder(spark, "warehouse-load")
    build_warehouse(spark, folder, out).collect()
    return typed_load(spark, out, f"{out}/typed")


# -- streaming -------------------------------------------------------------------------
def _stream_dirs(spark: SparkSession, label: str, base: str | None) -> tuple[str, str]:
    """Folders of a stream's table and progress: those of an earlier run under ``base``, or new ones."""
    from pitchside.sources.storage import run_folder

    base = base or run_folder(spark, label)
    return f"{base}/table", f"{base}/checkpoint"


def feed_stream_ingest(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Stage feed files as they arrive into a stored table, resumable from its checkpoint."""
    from pitchside.streaming.ingest import ingest_feed

    table, checkpoint = _stream_dirs(spark, "feed-stream", base)
    return ingest_feed(spark, tables.table_path(folder, tables.FEED_LINES), table, checkpoint)


def team_dimension_incremental(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Keep the team dimension current as feed files arrive."""
    from pitchside.streaming.ingest import maintain_team_dimension

    store, checkpoint = _stream_dirs(spark, "team-dimension-stream", base)
    seeded = Warehouse(spark, folder).team_seeded
    return maintain_team_dimension(spark, tables.table_path(folder, tables.FEED_LINES), seeded, store, checkpoint)


def standings_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Keep the team-season table current as feed files arrive, late seasons included."""
    from pitchside.streaming.ingest import maintain_standings

    store, checkpoint = _stream_dirs(spark, "standings-stream", base)
    wh = Warehouse(spark, folder)
    return maintain_standings(
        spark, tables.table_path(folder, tables.FEED_LINES), wh.team_seeded, wh.season_seeded, store, checkpoint
    )
