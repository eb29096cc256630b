"""Squad lists: player and position dimensions, the roster fact and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.rates import ratio
from pitchside.functions.text import clean_name, fold, strip_ws
from pitchside.operators.edits import one_edit_pairs
from pitchside.operators.joins import broadcast_if_small
from pitchside.operators.keys import sequence_ids
from pitchside.operators.resolve import MATCH_TIERS, resolve_names
from pitchside.plans.dimensions import previous_seasons, season_lookup, team_order
from pitchside.sources.storage import materialize, run_folder


def player_key(c: F.Column) -> F.Column:
    """A player's identity: the stripped name, case-insensitive."""
    return F.lower(strip_ws(c))


def position_key(c: F.Column) -> F.Column:
    """A position's member name: stripped and lower-cased; blank gives null."""
    return F.lower(clean_name(c))


def _first_non_null(value: str) -> F.Column:
    return F.min(F.when(F.col(value).isNotNull(), F.struct("row_no", value)))[value]


def player_dimension(squads: DataFrame) -> DataFrame:
    """One member per player identity, numbered by lower-cased name in code-point order."""
    players = squads.withColumn("_key", player_key(F.col("player_name"))).groupBy("_key").agg(
        F.min(F.struct("row_no", strip_ws(F.col("player_name")).alias("n")))["n"].alias("player_name"),
        _first_non_null("birth_date").alias("birth_date"),
        _first_non_null("nationality").alias("nationality"),
    )
    return sequence_ids(players, ["_key"], "id_player").select("id_player", "player_name", "birth_date", "nationality")


def player_ids(squads: DataFrame) -> DataFrame:
    """Identity key -> id_player, numbered as in the player dimension."""
    keys = squads.select(player_key(F.col("player_name")).alias("_key")).distinct()
    return sequence_ids(keys, ["_key"], "id_player")


def extend_player_dimension(players: DataFrame, career_scorers: DataFrame, season_scorers: DataFrame) -> DataFrame:
    """Players plus every listed scorer who is none of them, numbered after the largest id.

    An appended player is spelled as on the career list's first row, or on the
    season list's if the career list lacks the player. Blank names are no players.
    """
    listed = career_scorers.select(F.lit(0).alias("list"), "row_no", "player_name").unionByName(
        season_scorers.select(F.lit(1).alias("list"), "row_no", "player_name")
    )
    named = listed.withColumn("player_name", clean_name(F.col("player_name"))).where(F.col("player_name").isNotNull())
    known = players.select(player_key(F.col("player_name")).alias("_key"))
    missing = (
        named.groupBy(player_key(F.col("player_name")).alias("_key"))
        .agg(F.min(F.struct("list", "row_no", "player_name"))["player_name"].alias("player_name"))
        .join(known, "_key", "left_anti")
    )
    largest = players.agg(F.max("id_player")).first()[0] or 0
    appended = sequence_ids(missing, ["_key"], "id_player", start=largest + 1).select(
        "id_player", "player_name", F.lit(None).cast("date").alias("birth_date"), F.lit(None).cast("string").alias("nationality")
    )
    return players.unionByName(appended)


def player_merge_candidates(players: DataFrame) -> DataFrame:
    """Pairs of players whose folded names are equal (edits 0) or one character apart (edits 1).

    Pairs with two known and different birth dates are left out. Nothing is merged.
    """
    named = players.select("id_player", fold(F.col("player_name")).alias("text"), "birth_date")
    side = lambda name: named.select(F.col("id_player").alias(f"player_{name}"), F.col("text").alias(name), F.col("birth_date").alias(f"born_{name}"))
    alike = side("a").join(side("b").withColumnRenamed("b", "a"), "a").where("player_a < player_b").withColumn("edits", F.lit(0))
    near = one_edit_pairs(named).join(side("a"), "a").join(side("b"), "b").withColumn("edits", F.lit(1))
    pairs = alike.drop("a").unionByName(near.drop("a", "b")).where(F.coalesce(F.col("born_a") == F.col("born_b"), F.lit(True)))
    return pairs.select(F.least("player_a", "player_b").alias("player_a"), F.greatest("player_a", "player_b").alias("player_b"), "edits")


def position_dimension(squads: DataFrame) -> DataFrame:
    """Distinct stripped, lower-cased position texts numbered in code-point order."""
    names = squads.select(position_key(F.col("position")).alias("position_name")).where(
        F.col("position_name").isNotNull()
    ).distinct()
    return sequence_ids(names, ["position_name"], "id_position").select("id_position", "position_name")


def roster_fact(
    squads: DataFrame,
    season_seeded: DataFrame,
    team_extended: DataFrame,
    players: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Which player was in which club's squad in which season.

    ``players`` maps the identity key ``_key`` to id_player. The first row of
    each (season, team, player) supplies number, position and market value.
    """
    rows = squads.select(
        "row_no",
        F.regexp_replace(F.col("season"), r"^([0-9]{4})/[0-9]{2}([0-9]{2})$", "$1-$2").alias("_label"),
        clean_name(F.col("team_name")).alias("_team"),
        player_key(F.col("player_name")).alias("_key"),
        position_key(F.col("position")).alias("position_name"),
        F.col("number"),
        F.col("market_value"),
    )
    names = rows.select(F.col("_team").alias("raw_name"))
    resolved = resolve_names(names, team_order(team_extended), MATCH_TIERS).select(F.col("raw_name").alias("_team"), "id_team")
    teams = broadcast_if_small(materialize(resolved, run_folder(squads.sparkSession, "squad-clubs")))
    seasons = broadcast_if_small(season_lookup(season_seeded))
    pos = broadcast_if_small(positions)
    joined = (
        rows.join(seasons, "_label", "left")
        .join(teams, "_team", "left")
        .join(players, "_key", "left")
        .join(pos, "position_name", "left")
        .where(F.col("season_id").isNotNull() & F.col("id_team").isNotNull() & F.col("id_player").isNotNull())
    )
    return joined.groupBy(
        F.col("season_id").cast("int").alias("season_id"),
        F.col("id_team").cast("int").alias("id_team"),
        F.col("id_player").cast("int").alias("id_player"),
    ).agg(F.min(F.struct("row_no", "number", "id_position", "market_value")).alias("_r")).select(
        "season_id",
        "id_team",
        "id_player",
        clean_name(F.col("_r.number")).alias("number"),
        F.col("_r.id_position").cast("int").alias("id_position"),
        F.col("_r.market_value").cast("bigint").alias("market_value"),
    )


def market_value_trends(roster: DataFrame, season_seeded: DataFrame) -> DataFrame:
    """Squad size and value by season, club and position, with change from the previous season."""
    agg = roster.groupBy("season_id", "id_team", "id_position").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("market_value").alias("valued"),
        F.coalesce(F.sum("market_value"), F.lit(0)).cast("bigint").alias("total_value"),
    )
    prev = previous_seasons(season_seeded)
    earlier = agg.select(
        F.col("season_id").alias("_s"),
        F.col("id_team").alias("_t"),
        F.col("id_position").alias("_p"),
        F.col("total_value").alias("prev_total_value"),
    )
    j = agg.join(prev, "season_id", "left").join(
        earlier,
        (F.col("prev_season_id") == F.col("_s"))
        & (F.col("id_team") == F.col("_t"))
        & F.col("id_position").eqNullSafe(F.col("_p")),
        "left",
    )
    return j.select(
        "season_id",
        "id_team",
        "id_position",
        F.col("players").cast("bigint"),
        F.col("valued").cast("bigint"),
        "total_value",
        ratio(F.col("total_value"), F.col("valued")).alias("avg_value"),
        F.col("prev_total_value").cast("bigint"),
        (F.col("total_value") - F.col("prev_total_value")).cast("bigint").alias("value_change"),
    )


def player_career_summary(roster: DataFrame, season_seeded: DataFrame, players: DataFrame) -> DataFrame:
    """Seasons, clubs, first and last season and peak value of each rostered player."""
    seasons = season_seeded.select("season_id", "season", "start_year")
    rows = roster.join(seasons, "season_id", "left")
    known = F.col("start_year").isNotNull()
    agg = rows.groupBy("id_player").agg(
        F.countDistinct("season_id").alias("seasons"),
        F.countDistinct("id_team").alias("clubs"),
        F.min(F.when(known, F.struct("start_year", "season_id", "season")))["season"].alias("first_season"),
        F.max(F.when(known, F.struct("start_year", (-F.col("season_id")).alias("neg"), "season")))["season"].alias(
            "last_season"
        ),
        F.max("market_value").alias("peak_value"),
    )
    return agg.join(players.select("id_player", "player_name"), "id_player", "left").select(
        F.col("id_player").cast("int"),
        "player_name",
        F.col("seasons").cast("bigint"),
        F.col("clubs").cast("bigint"),
        "first_season",
        "last_season",
        F.col("peak_value").cast("bigint"),
    )


def player_transfers(roster: DataFrame, season_seeded: DataFrame) -> DataFrame:
    """Roster rows with a club that the player was not at in the previous active year, and the clubs left.

    Years are the seasons' start years; roster rows of seasons without one are left out. A player's first
    year gives no rows.
    """
    years = season_seeded.where(F.col("start_year").isNotNull()).select("season_id", "start_year")
    rows = roster.join(years, "season_id")
    clubs = rows.groupBy("id_player", "start_year").agg(F.collect_set("id_team").alias("clubs"))
    career = Window.partitionBy("id_player").orderBy("start_year")
    moves = clubs.withColumn("earlier", F.lag(F.struct("start_year", "clubs")).over(career)).where(F.col("earlier").isNotNull())
    return (
        rows.join(moves, ["id_player", "start_year"])
        .where(~F.array_contains("earlier.clubs", F.col("id_team")))
        .select(
            "season_id", "id_player", "id_team",
            F.sort_array(F.array_except("earlier.clubs", "clubs")).alias("from_teams"),
            (F.col("start_year") - F.col("earlier.start_year")).cast("int").alias("gap_years"),
            "market_value",
        )
    )


def points_vs_squad_value(standings: DataFrame, roster: DataFrame) -> DataFrame:
    """Each team-season's points beside its squad size and total market value."""
    squads = roster.groupBy("season_id", "id_team").agg(
        F.count(F.lit(1)).alias("squad_players"), F.sum("market_value").alias("squad_value")
    )
    return standings.join(squads, ["season_id", "id_team"], "left").select(
        "season_id",
        "id_team",
        "matches_total",
        "points",
        ratio(F.col("points"), F.col("matches_total")).alias("points_per_match"),
        F.coalesce(F.col("squad_players"), F.lit(0)).cast("bigint").alias("squad_players"),
        F.col("squad_value").cast("bigint"),
    )
