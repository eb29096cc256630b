"""Reports over the match fact: result patterns, head-to-head records, running form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.rates import ratio
from pitchside.operators.joins import broadcast_if_small
from pitchside.plans.standings import DRAW_POINTS, WIN_POINTS
from pitchside.sources import storage

# Matches in a running form window (this one and up to four before it).
FORM_WINDOW = 5


def team_statistics_by_season(statistics: DataFrame, fact: DataFrame) -> DataFrame:
    """Means of each match statistic per team and season: the team's own values, and its opponents' against it.

    ``statistics`` has a row per match and metric; competitions are pooled, and missing values don't count.
    """
    sides = statistics.join(fact.select("source_file", "line_no", "season_id", "id_home_team", "id_away_team"), ["source_file", "line_no"])
    side = lambda team, own, other: F.struct(F.col(team).alias("id_team"), F.col(own).alias("value_for"), F.col(other).alias("value_against"))
    both = F.array(side("id_home_team", "home_value", "away_value"), side("id_away_team", "away_value", "home_value"))
    known = sides.select("season_id", "metric", F.inline(both)).where(F.col("season_id").isNotNull() & F.col("id_team").isNotNull())
    return known.groupBy("season_id", "id_team", "metric").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("value_for").alias("avg_for"), F.avg("value_against").alias("avg_against")
    )


def result_patterns(fact: DataFrame) -> DataFrame:
    """Outcome shares and goals per played match by season and competition."""
    rh, ra = F.col("result_home"), F.col("result_away")
    played = rh.isNotNull() & ra.isNotNull()
    agg = fact.groupBy("season_id", "id_competition").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(played).alias("played"),
        F.count_if(played & (rh > ra)).alias("home_wins"),
        F.count_if(played & (rh == ra)).alias("draws"),
        F.count_if(played & (rh < ra)).alias("away_wins"),
        F.sum(F.when(played, rh + ra)).alias("_goals"),
    )
    return agg.select(
        F.col("season_id").cast("int"),
        F.col("id_competition").cast("int"),
        *[F.col(c).cast("bigint") for c in ("matches", "played", "home_wins", "draws", "away_wins")],
        ratio(F.col("home_wins"), F.col("played")).alias("home_win_share"),
        ratio(F.col("draws"), F.col("played")).alias("draw_share"),
        ratio(F.col("away_wins"), F.col("played")).alias("away_win_share"),
        ratio(F.col("_goals"), F.col("played")).alias("goals_per_match"),
    )


def home_advantage(fact: DataFrame) -> DataFrame:
    """Home advantage per season and competition over played matches.

    Points and goals per played match for the home and the away side, and the
    home-minus-away differences. One aggregate, combined map-side, so a season
    holding most matches is reduced before the shuffle.
    """
    rh, ra = F.col("result_home"), F.col("result_away")
    played = rh.isNotNull() & ra.isNotNull()
    home_pts = F.when(rh > ra, WIN_POINTS).when(rh == ra, DRAW_POINTS).otherwise(0)
    away_pts = F.when(ra > rh, WIN_POINTS).when(rh == ra, DRAW_POINTS).otherwise(0)
    agg = fact.groupBy("season_id", "id_competition").agg(
        F.count_if(played).alias("played"),
        F.sum(F.when(played, home_pts)).alias("_hp"),
        F.sum(F.when(played, away_pts)).alias("_ap"),
        F.sum(F.when(played, rh)).alias("_hg"),
        F.sum(F.when(played, ra)).alias("_ag"),
    )
    n = F.col("played")
    return agg.select(
        F.col("season_id").cast("int"),
        F.col("id_competition").cast("int"),
        n.cast("bigint").alias("played"),
        ratio(F.col("_hp"), n).alias("home_points_per_match"),
        ratio(F.col("_ap"), n).alias("away_points_per_match"),
        ratio(F.col("_hp") - F.col("_ap"), n).alias("points_advantage"),
        ratio(F.col("_hg"), n).alias("home_goals_per_match"),
        ratio(F.col("_ag"), n).alias("away_goals_per_match"),
        ratio(F.col("_hg") - F.col("_ag"), n).alias("goals_advantage"),
    )


def head_to_head(fact: DataFrame) -> DataFrame:
    """Meetings, wins each way, draws and goals for every pair of teams that met."""
    h, a = F.col("id_home_team"), F.col("id_away_team")
    rows = fact.where(h.isNotNull() & a.isNotNull() & (h != a))
    home_is_a = h < a
    a_goals = F.when(home_is_a, F.col("result_home")).otherwise(F.col("result_away"))
    b_goals = F.when(home_is_a, F.col("result_away")).otherwise(F.col("result_home"))
    played = F.col("result_home").isNotNull() & F.col("result_away").isNotNull()
    return rows.groupBy(F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b")).agg(
        F.count(F.lit(1)).cast("bigint").alias("meetings"),
        F.count_if(played).cast("bigint").alias("played"),
        F.count_if(played & (a_goals > b_goals)).cast("bigint").alias("a_wins"),
        F.count_if(played & (a_goals < b_goals)).cast("bigint").alias("b_wins"),
        F.count_if(played & (a_goals == b_goals)).cast("bigint").alias("draws"),
        F.coalesce(F.sum(F.when(played, a_goals)), F.lit(0)).cast("bigint").alias("a_goals"),
        F.coalesce(F.sum(F.when(played, b_goals)), F.lit(0)).cast("bigint").alias("b_goals"),
    ).select(F.col("team_a").cast("int"), F.col("team_b").cast("int"), "meetings", "played", "a_wins", "b_wins", "draws", "a_goals", "b_goals")


def _ranged(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned on (keys, order) with their partition number in ``_part``.

    The result is checkpointed to the session's checkpoint folder: later steps
    read ``_part`` along more than one branch, and a recomputed range exchange
    need not place every row in the same partition again.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    storage.checkpoint_root(df.sparkSession)
    return df.repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()


def running_window_sum(
    df: DataFrame,
    key: str | Sequence[str],
    order: list[str],
    value: str,
    size: int,
    partitions: int | None = None,
) -> DataFrame:
    """Sum and count of ``value`` over each row and its ``size - 1`` predecessors per ``key``.

    ``key`` is one column or several; ``order`` must be total within a key.

    A plain window partitioned by ``key`` sorts a hot key in one task. Here rows
    are range-partitioned on (key, order), so a hot key spreads over many
    partitions; the window runs per (key, partition). Only the first ``size - 1``
    rows of each (key, partition) group can have predecessors elsewhere: those
    heads and every group's last ``size - 1`` rows (a set bounded by groups x
    2(size - 1)) are windowed again per key, and the repaired heads are put back
    in place of the originals by a union, so no row is joined or shuffled again.
    """
    keys = [key] if isinstance(key, str) else list(key)
    span = size - 1
    ranged = _ranged(df, keys, order, partitions)
    group = Window.partitionBy(*keys, "_part").orderBy(*order)
    local = (
        ranged.withColumn("_head", F.row_number().over(group))
        .withColumn("_tail", F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*[F.col(c).desc() for c in order])))
        .withColumn("window_sum", F.sum(value).over(group.rowsBetween(-span, 0)))
        .withColumn("window_rows", F.count(F.lit(1)).over(group.rowsBetween(-span, 0)))
    )
    edges = local.where((F.col("_head") <= span) | (F.col("_tail") <= span))
    across = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-span, 0)
    repaired = (
        edges.withColumn("window_sum", F.sum(value).over(across))
        .withColumn("window_rows", F.count(F.lit(1)).over(across))
        .where(F.col("_head") <= span)
    )
    return local.where(F.col("_head") > span).unionByName(repaired).drop("_part", "_head", "_tail")


def running_total(
    df: DataFrame,
    key: str | Sequence[str],
    order: list[str],
    values: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Cumulative sums of ``values`` per ``key`` in ``order`` (up to and including each row).

    Rows are range-partitioned on (key, order) so a hot key spreads over many
    partitions; each (key, partition) is summed locally, and the totals of the
    earlier partitions of the same key (a table bounded by keys + partitions)
    are added back. Adds ``total_<value>`` columns. Key parts may be null.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranged = _ranged(df, keys, order, partitions)
    upto = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(upto).alias(f"_run_{v}") for v in values])
    totals = ranged.groupBy(*keys, "_part").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = broadcast_if_small(
        totals.select(
            *[F.col(k).alias(f"_o_{k}") for k in keys],
            F.col("_part").alias("_o_part"),
            *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
        )
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys] + [F.col("_part") == F.col("_o_part")]
    joined = local.join(offsets, cond)
    return joined.select(
        *df.columns, *[(F.col(f"_run_{v}") + F.col(f"_off_{v}")).alias(f"total_{v}") for v in values]
    )


def _played_sides(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sides of played matches with a known team, their kickoff and points earned.

    Kickoff is looked up on the fact (a checked broadcast of the date dimension)
    before the home/away unpivot, so no fact-sized input is shuffled to attach it.
    """
    kick = broadcast_if_small(dates.select("id_date", F.col("date").alias("kickoff")))
    dated = fact.select(
        "source_file", "line_no", "id_match", "id_date", "season_id",
        "id_home_team", "id_away_team", "result_home", "result_away",
    ).join(kick, "id_date")
    home = F.struct(
        F.lit("home").alias("side"),
        F.col("id_home_team").alias("id_team"),
        F.col("result_home").alias("goals_for"),
        F.col("result_away").alias("goals_against"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.col("id_away_team").alias("id_team"),
        F.col("result_away").alias("goals_for"),
        F.col("result_home").alias("goals_against"),
    )
    return (
        dated.select("source_file", "line_no", "id_match", "season_id", "kickoff", F.inline(F.array(home, away)))
        .where(F.col("id_team").isNotNull() & F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull())
        .withColumn(
            "points",
            F.when(F.col("goals_for") > F.col("goals_against"), WIN_POINTS)
            .when(F.col("goals_for") == F.col("goals_against"), DRAW_POINTS)
            .otherwise(0),
        )
        .select("source_file", "line_no", "side", "id_team", "season_id", "kickoff", "id_match", "points")
    )


# (source_file, line_no, side) is unique, so this order is total within a team.
_FORM_ORDER = ["kickoff", "id_match", "source_file", "line_no", "side"]


def team_form(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Points from each team's last five played matches, at every played match.

    Each match counts once for its home and once for its away team; kickoff
    comes from the date dimension through the fact's id_date. Sides are ordered
    by kickoff, id_match, source_file and line_no within a team.
    """
    form = running_window_sum(_played_sides(fact, dates), "id_team", _FORM_ORDER, "points", FORM_WINDOW)
    return form.select(
        "source_file",
        "line_no",
        "side",
        "id_team",
        "kickoff",
        F.col("points").cast("int"),
        F.col("window_sum").cast("int").alias("form_points"),
        F.col("window_rows").cast("int").alias("form_matches"),
    )


def team_form_by_season(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Running form that restarts at each season: points from a team's last five
    played matches of the same season, at every played match.

    Early-season form then reflects only the new season, not the end of the
    previous one. Matches without a season form a group of their own.
    """
    form = running_window_sum(
        _played_sides(fact, dates), ["id_team", "season_id"], _FORM_ORDER, "points", FORM_WINDOW
    )
    return form.select(
        "source_file",
        "line_no",
        "side",
        "id_team",
        "season_id",
        "kickoff",
        F.col("points").cast("int"),
        F.col("window_sum").cast("int").alias("form_points"),
        F.col("window_rows").cast("int").alias("form_matches"),
    )


def team_streaks(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Each team's longest winning, unbeaten and losing runs per season.

    Played matches in the running-form order. A run is a maximal stretch of
    matches of one kind; a match of another kind ends it. Every row's run is
    named by how many breaking matches came before it (a skew-safe running
    count), so run lengths are plain grouped counts, combined map-side.
    Matches without a season form a group of their own.
    """
    keys = ["id_team", "season_id"]
    p = F.col("points")
    flagged = _played_sides(fact, dates).select(
        *keys, *_FORM_ORDER,
        (p == WIN_POINTS).alias("_win"),
        (p == 0).alias("_loss"),
        (p != WIN_POINTS).cast("int").alias("not_win"),
        (p == 0).cast("int").alias("loss"),
        (p != 0).cast("int").alias("not_loss"),
    )
    counted = running_total(flagged, keys, _FORM_ORDER, ["not_win", "loss", "not_loss"])
    runs = counted.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.lit("win").alias("kind"), F.col("_win").alias("member"), F.col("total_not_win").alias("run")),
                F.struct(F.lit("unbeaten").alias("kind"), (~F.col("_loss")).alias("member"), F.col("total_loss").alias("run")),
                F.struct(F.lit("losing").alias("kind"), F.col("_loss").alias("member"), F.col("total_not_loss").alias("run")),
            )
        ),
    ).where("member")
    lengths = runs.groupBy(*keys, "kind", "run").agg(F.count(F.lit(1)).alias("length"))
    longest = lengths.groupBy(*[F.col(k).alias(f"_l_{k}") for k in keys]).agg(
        *[F.max(F.when(F.col("kind") == k, F.col("length"))).alias(f"_{k}") for k in ("win", "unbeaten", "losing")]
    )
    played = flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("played"))
    cond = [F.col(k).eqNullSafe(F.col(f"_l_{k}")) for k in keys]
    return played.join(longest, cond, "left").select(
        F.col("season_id").cast("int"),
        F.col("id_team").cast("int"),
        F.col("played").cast("bigint"),
        F.coalesce(F.col("_win"), F.lit(0)).cast("int").alias("longest_win_run"),
        F.coalesce(F.col("_unbeaten"), F.lit(0)).cast("int").alias("longest_unbeaten_run"),
        F.coalesce(F.col("_losing"), F.lit(0)).cast("int").alias("longest_losing_run"),
    )


def goal_difference_trends(team_season: DataFrame, season_seeded: DataFrame) -> DataFrame:
    """Each team's change in points and goal difference from its previous season.

    The previous season is the team's last earlier season in the table (by start
    year, then season id), so gaps between appearances are bridged and reported
    as ``years_since_prev``. The window is partitioned by team over the
    team-season table, which holds at most one row per season for a team.
    """
    seasons = season_seeded.select("season_id", "season", "start_year")
    rows = team_season.select("season_id", "id_team", "matches_total", "points", "goals_diff").join(
        seasons, "season_id", "left"
    )
    w = Window.partitionBy("id_team").orderBy(F.col("start_year").asc_nulls_last(), F.col("season_id").asc_nulls_last())
    prev = rows.select(
        "*",
        F.lag("season_id").over(w).alias("prev_season_id"),
        F.lag("start_year").over(w).alias("_prev_year"),
        F.lag("points").over(w).alias("_prev_points"),
        F.lag("goals_diff").over(w).alias("_prev_diff"),
    )
    return prev.select(
        "id_team",
        "season_id",
        "season",
        F.col("start_year").cast("int"),
        F.col("matches_total").cast("int"),
        F.col("points").cast("int"),
        F.col("goals_diff").cast("int"),
        F.col("prev_season_id").cast("int"),
        (F.col("start_year") - F.col("_prev_year")).cast("int").alias("years_since_prev"),
        (F.col("points") - F.col("_prev_points")).cast("int").alias("points_change"),
        (F.col("goals_diff") - F.col("_prev_diff")).cast("int").alias("goals_diff_change"),
    )
