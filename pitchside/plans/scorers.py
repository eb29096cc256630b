"""Scorer lists: club resolution, cleaned scorer tables, season leaders, goal shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.parse import truncated_int
from pitchside.functions.rates import ratio
from pitchside.functions.text import primary_club
from pitchside.operators.joins import broadcast_if_small
from pitchside.operators.keys import sequence_ids
from pitchside.operators.ranking import top_ranked
from pitchside.operators.resolve import SCORER_TIERS, resolve_names
from pitchside.plans.dimensions import team_order
from pitchside.plans.squads import player_key

# Number of leading positions kept per season (ties included).
TOP_POSITIONS = 3


def resolve_scorer_clubs(scorer_lists: list[DataFrame], team_extended: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Each distinct primary club text resolved by exact, alias, first-word-dropped and
    lower-cased containment tiers."""
    primaries = None
    for lst in scorer_lists:
        p = lst.select(primary_club(F.col("team")).alias("raw_name"))
        primaries = p if primaries is None else primaries.unionByName(p)
    resolved = resolve_names(primaries, team_order(team_extended), SCORER_TIERS, contains_key=F.lower, aliases=aliases)
    return resolved.select(F.col("raw_name").alias("primary_club"), "tier", "id_team")


def scorer_table(scorers: DataFrame, clubs: DataFrame, id_col: str, keep_season: bool) -> DataFrame:
    """One cleaned row per scorer row, numbered in list order.

    A source id above 0 is trusted as is; otherwise the primary club's resolved id.
    Goals are truncated decimals, 0 when missing or unreadable.
    """
    lookup = broadcast_if_small(clubs.select(F.col("primary_club").alias("_club"), F.col("id_team").alias("_resolved")))
    rows = scorers.withColumn("_club", primary_club(F.col("team"))).join(lookup, "_club", "left")
    rows = sequence_ids(rows, ["row_no"], id_col, id_type="bigint")
    cols = [F.col(id_col)]
    if keep_season:
        cols.append(F.col("season_id").cast("int").alias("season_id"))
    cols += [
        F.col("player_name"),
        F.when(F.col("id_team") > 0, F.col("id_team")).otherwise(F.col("_resolved")).cast("int").alias("id_team"),
        truncated_int(F.col("goals"), F.lit(0)).alias("goals"),
    ]
    return rows.select(*cols)


def season_top_scorers(season_table: DataFrame, k: int = TOP_POSITIONS) -> DataFrame:
    """Scorer rows ranked within their season by goals, keeping ranks up to k."""
    valid = season_table.where(F.col("season_id").isNotNull() & (F.col("season_id") != -1))
    return top_ranked(valid, ["season_id"], "goals", k).select(
        "season_id", "id_topscorer_season", "player_name", "id_team", "goals", "rank"
    )


def scorer_goal_share(season_table: DataFrame, standings: DataFrame) -> DataFrame:
    """Each scorer row's goals as a share of its club's goals in that season."""
    rows = season_table.where(
        F.col("id_team").isNotNull() & F.col("season_id").isNotNull() & (F.col("season_id") != -1)
    )
    team_goals = standings.select("season_id", "id_team", F.col("goals_for").alias("team_goals"))
    return rows.join(team_goals, ["season_id", "id_team"], "left").select(
        "id_topscorer_season",
        "season_id",
        "id_team",
        "goals",
        F.col("team_goals").cast("int"),
        ratio(F.col("goals"), F.col("team_goals")).alias("share"),
    )


def _identified(by_season: bool) -> F.Column:
    """Whether a scorer row names a player and, where seasons count, a season."""
    named = F.coalesce(player_key(F.col("player_name")) != "", F.lit(False))
    return named & F.coalesce(F.col("season_id") != -1, F.lit(False)) if by_season else named


def scorer_fact(scorer_table: DataFrame, players: DataFrame, by_season: bool) -> DataFrame:
    """Goals per player, or per season and player, linked to the player dimension.

    Rows of one player that agree in club and goals are repeats and count once.
    Rows that ``unidentified_scorers`` returns are left out.
    """
    keys = ["season_id"] if by_season else []
    rows = scorer_table.where(_identified(by_season)).select(
        *keys, player_key(F.col("player_name")).alias("_key"), "id_team", "goals"
    )
    goals = rows.distinct().groupBy(*keys, "_key").agg(F.sum("goals").cast("bigint").alias("goals"))
    ids = players.select(player_key(F.col("player_name")).alias("_key"), "id_player")
    return goals.join(ids, "_key").select(*keys, "id_player", "goals")


def unidentified_scorers(scorer_table: DataFrame, by_season: bool) -> DataFrame:
    """Scorer rows without a player's name or, where seasons count, without a season."""
    return scorer_table.where(~_identified(by_season))
