"""Honours lists: the verbatim copy, the champions fact and title counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.parse import honours_season_label, leading_score
from pitchside.functions.text import strip_ws
from pitchside.operators.resolve import MATCH_TIERS, resolve_names
from pitchside.plans.dimensions import DEFAULT_COMPETITION, season_lookup, team_order

HONOURS_COLUMNS: tuple[str, ...] = (
    "competition", "row_no", "era_note", "era", "season", "winner", "score", "runner_up", "date_text", "venue",
)
# Winner text marking a season without a title.
NOT_PLAYED = "not played"
# Stages whose winner wins the competition.
FINAL_STAGES = ("FINAL", "SUPER CUP")


def champions_copy(honours: DataFrame) -> DataFrame:
    """The honours lists exactly as given, legend rows included."""
    return honours.select(*HONOURS_COLUMNS)


def club_text(c: F.Column) -> F.Column:
    """Club of an honours entry: text before ' (' when present, stripped."""
    cut = F.when(F.instr(c, " (") > 0, F.substring_index(c, " (", 1)).otherwise(c)
    s = strip_ws(cut)
    return F.when(F.length(s) > 0, s)


def champions_fact(
    honours: DataFrame,
    season_seeded: DataFrame,
    competitions: DataFrame,
    team_extended: DataFrame,
) -> DataFrame:
    """Winner, runner-up and final score per honours row (legend and unplayed rows skipped)."""
    rows = honours.where(
        (F.col("row_no") != 0) & (F.lower(strip_ws(F.coalesce(F.col("winner"), F.lit("")))) != NOT_PLAYED)
    ).select(
        "competition",
        "row_no",
        honours_season_label(F.col("season")).alias("_label"),
        club_text(F.col("winner")).alias("_winner"),
        club_text(F.col("runner_up")).alias("_runner"),
        *[s.alias(n) for s, n in zip(leading_score(F.col("score")), ("goal_winner", "goal_runnerup"))],
    )
    names = rows.select(F.col("_winner").alias("raw_name")).unionByName(rows.select(F.col("_runner").alias("raw_name")))
    resolved = resolve_names(names, team_order(team_extended), MATCH_TIERS).select("raw_name", "id_team")
    seasons = season_lookup(season_seeded)
    comps = competitions.select(F.col("competition").alias("_c"), "id_competition")
    return (
        rows.join(seasons, "_label", "left")
        .join(comps, rows.competition == F.col("_c"), "left")
        .join(resolved.select(F.col("raw_name").alias("_winner"), F.col("id_team").alias("winner_id")), "_winner", "left")
        .join(resolved.select(F.col("raw_name").alias("_runner"), F.col("id_team").alias("runnerup_id")), "_runner", "left")
        .select(
            "competition",
            F.col("row_no").cast("int"),
            F.col("season_id").cast("int"),
            F.col("id_competition").cast("int").alias("competition_id"),
            F.col("winner_id").cast("int"),
            F.col("runnerup_id").cast("int"),
            "goal_winner",
            "goal_runnerup",
        )
    )


def champions_crosscheck(champions: DataFrame, fact: DataFrame, competition_table: DataFrame, competitions: DataFrame) -> DataFrame:
    """Listed winners beside the teams that won by the match data, and whether they agree.

    A league's winners are the leaders of its table by points, goal difference and goals, ties included;
    other competitions are won by the higher score in a final.
    """
    names = competitions.select("competition", "id_competition")
    standing = F.struct("points", "goals_diff", "goals_for")
    tables = competition_table.join(names.where(F.col("competition") == DEFAULT_COMPETITION), "id_competition").where(F.col("season_id").isNotNull())
    best = tables.groupBy("season_id").agg(F.max(standing).alias("best"))
    leaders = tables.join(best, "season_id").where(standing == F.col("best")).select("season_id", "id_competition", "id_team")
    finals = fact.where(F.upper(strip_ws(F.col("stage"))).isin(*FINAL_STAGES)).join(names.where(F.col("competition") != DEFAULT_COMPETITION), "id_competition")
    winner = F.when(F.col("result_home") > F.col("result_away"), F.col("id_home_team")).when(F.col("result_home") < F.col("result_away"), F.col("id_away_team"))
    won = leaders.unionByName(finals.select("season_id", "id_competition", winner.alias("id_team")))
    winners = won.groupBy("season_id", F.col("id_competition").alias("competition_id")).agg(F.sort_array(F.collect_set("id_team")).alias("match_winners"))
    listed = champions.where(F.col("season_id").isNotNull() & F.col("competition_id").isNotNull() & F.col("winner_id").isNotNull())
    found = F.coalesce("match_winners", F.array().cast("array<int>"))
    return listed.join(winners, ["season_id", "competition_id"], "left").select(
        "competition", "row_no", "season_id", "winner_id", found.alias("match_winners"),
        F.when(F.size(found) == 0, "unknown").when(F.array_contains(found, F.col("winner_id")), "agree").otherwise("differ").alias("verdict"),
    )


def title_counts(champions: DataFrame, season_seeded: DataFrame) -> DataFrame:
    """Titles and runner-up places by club, competition and era."""
    eras = season_seeded.select("season_id", "era")
    rows = champions.join(eras, "season_id", "left")
    titles = rows.where(F.col("winner_id").isNotNull()).groupBy("winner_id", "competition", "era").agg(
        F.count(F.lit(1)).alias("titles")
    )
    seconds = rows.where(F.col("runnerup_id").isNotNull()).groupBy(
        F.col("runnerup_id").alias("_club"), F.col("competition").alias("_comp"), F.col("era").alias("_era")
    ).agg(F.count(F.lit(1)).alias("runner_ups"))
    cond = (
        (titles.winner_id == seconds._club)
        & (titles.competition == seconds._comp)
        & titles.era.eqNullSafe(seconds._era)
    )
    return titles.join(seconds, cond, "left").select(
        F.col("winner_id").cast("int"),
        "competition",
        "era",
        F.col("titles").cast("bigint"),
        F.coalesce(F.col("runner_ups"), F.lit(0)).cast("bigint").alias("runner_ups"),
    )
