"""Standings: the team-season table, its SQL-view twin, and reports built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.rates import rate_decimal, rate_half_even
from pitchside.functions.text import strip_ws
from pitchside.plans.dimensions import DEFAULT_COMPETITION, previous_seasons

# Points for a win and a draw.
WIN_POINTS = 3
DRAW_POINTS = 1

SPLIT_FIGURES: tuple[str, ...] = ("matches", "wins", "draws", "losses", "points")
GOAL_FIGURES: tuple[str, ...] = ("goals_for", "goals_against")

TABLE_FIGURES: tuple[str, ...] = (
    "matches_total", "matches_home", "matches_away", "wins", "draws", "losses", "wins_home", "wins_away",
    "draws_home", "draws_away", "losses_home", "losses_away", "points", "points_home", "points_away",
    "goals_for", "goals_against", "goals_diff", "goals_for_home", "goals_for_away", "goals_against_home",
    "goals_against_away",
)
RATE_COLUMNS: tuple[str, ...] = ("goals_per_match", "goals_against_per_match")
VIEW_FIGURES: tuple[str, ...] = (
    "matches_total", "matches_home", "matches_away", "wins", "draws", "losses", "wins_home", "wins_away",
    "draws_home", "draws_away", "losses_home", "losses_away", "goals_for", "goals_against", "goals_diff",
    "goals_for_home", "goals_for_away", "goals_against_home", "goals_against_away",
)
# Dimensions of the results cube, by the flag that tells where each is totalled.
CUBE_DIMENSIONS = {"all_seasons": "season_id", "all_competitions": "id_competition", "all_teams": "id_team"}

VIEW_POINTS: tuple[str, ...] = ("points", "points_home", "points_away")


def _sides(fact: DataFrame, group_keys: Sequence[str], invalid_key: int | None) -> DataFrame:
    """Home and away sides with outcome flags; rows and sides without valid keys dropped."""
    home = F.struct(
        F.lit(True).alias("is_home"),
        F.col("id_home_team").alias("id_team"),
        F.col("result_home").alias("gf"),
        F.col("result_away").alias("ga"),
    )
    away = F.struct(
        F.lit(False).alias("is_home"),
        F.col("id_away_team").alias("id_team"),
        F.col("result_away").alias("gf"),
        F.col("result_home").alias("ga"),
    )
    extra = [k for k in group_keys if k not in ("season_id", "id_team")]
    sides = fact.where(F.col("season_id").isNotNull()).select(
        "season_id", *extra, F.inline(F.array(home, away))
    ).where(F.col("id_team").isNotNull())
    if invalid_key is not None:
        sides = sides.where((F.col("season_id") != invalid_key) & (F.col("id_team") != invalid_key))
    played = F.col("gf").isNotNull() & F.col("ga").isNotNull()
    return sides.select(
        *group_keys,
        "is_home",
        F.lit(1).alias("matches"),
        (played & (F.col("gf") > F.col("ga"))).cast("int").alias("wins"),
        (played & (F.col("gf") == F.col("ga"))).cast("int").alias("draws"),
        (played & (F.col("gf") < F.col("ga"))).cast("int").alias("losses"),
        F.coalesce(F.col("gf"), F.lit(0)).alias("goals_for"),
        F.coalesce(F.col("ga"), F.lit(0)).alias("goals_against"),
    ).withColumn("points", F.col("wins") * WIN_POINTS + F.col("draws") * DRAW_POINTS)


def _split_sum(name: str, home: bool) -> Column:
    return F.sum(F.when(F.col("is_home") == home, F.col(name)).otherwise(0))


def team_season_table(
    fact: DataFrame,
    group_keys: Sequence[str] = ("season_id", "id_team"),
    invalid_key: int | None = None,
) -> DataFrame:
    """Each team's record per group: one partial-then-final aggregate over the sides.

    ``invalid_key`` (compatibility mode: -1) drops rows and sides carrying it.
    """
    sides = _sides(fact, group_keys, invalid_key)
    aggs = []
    for name in SPLIT_FIGURES + GOAL_FIGURES:
        aggs.append(_split_sum(name, True).alias(f"{name}_home"))
        aggs.append(_split_sum(name, False).alias(f"{name}_away"))
    return table_from_split_sums(sides.groupBy(*group_keys).agg(*aggs), group_keys)


def table_from_split_sums(agg: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Final table columns from per-group home and away sums of the side figures."""
    totals = {name: F.col(f"{name}_home") + F.col(f"{name}_away") for name in SPLIT_FIGURES + GOAL_FIGURES}
    columns = {
        "matches_total": totals["matches"],
        "goals_diff": totals["goals_for"] - totals["goals_against"],
        **{n: totals[n] for n in ("wins", "draws", "losses", "points", "goals_for", "goals_against")},
    }
    out = [F.col(k).cast("int").alias(k) for k in group_keys]
    for name in TABLE_FIGURES:
        out.append((columns[name] if name in columns else F.col(name)).cast("int").alias(name))
    table = agg.select(*out)
    return table.select(
        "*",
        rate_half_even(F.col("goals_for"), F.col("matches_total")).alias("goals_per_match"),
        rate_half_even(F.col("goals_against"), F.col("matches_total")).alias("goals_against_per_match"),
    )


def _role_stats(fact: DataFrame, team_col: str, gf: str, ga: str, role: str) -> DataFrame:
    f, a = F.col(gf), F.col(ga)
    return fact.groupBy("season_id", F.col(team_col).alias("id_team")).agg(
        F.count(F.lit(1)).alias(f"matches_{role}"),
        F.count_if(f > a).alias(f"wins_{role}"),
        F.count_if(f == a).alias(f"draws_{role}"),
        F.count_if(f < a).alias(f"losses_{role}"),
        F.sum(f).alias(f"goals_for_{role}"),
        F.sum(a).alias(f"goals_against_{role}"),
    )


def team_season_view(fact: DataFrame) -> DataFrame:
    """The SQL view's shape: home and away aggregates joined in full, zero-filled.

    Null keys form groups of their own and never pair, so such rows may repeat.
    Rates are decimal(5,2), half-up, null for zero matches.
    """
    home = _role_stats(fact, "id_home_team", "result_home", "result_away", "home").alias("h")
    away = _role_stats(fact, "id_away_team", "result_away", "result_home", "away").alias("a")
    joined = home.join(
        away,
        (F.col("h.season_id") == F.col("a.season_id")) & (F.col("h.id_team") == F.col("a.id_team")),
        "full",
    )
    z = {}
    for role, side in (("home", "h"), ("away", "a")):
        for n in ("matches", "wins", "draws", "losses", "goals_for", "goals_against"):
            z[f"{n}_{role}"] = F.coalesce(F.col(f"{side}.{n}_{role}"), F.lit(0))
    tot = {n: z[f"{n}_home"] + z[f"{n}_away"] for n in ("matches", "wins", "draws", "losses", "goals_for", "goals_against")}
    cols = {
        "matches_total": tot["matches"],
        "wins": tot["wins"],
        "draws": tot["draws"],
        "losses": tot["losses"],
        "goals_for": tot["goals_for"],
        "goals_against": tot["goals_against"],
        "goals_diff": tot["goals_for"] - tot["goals_against"],
        **z,
    }
    out = [
        F.coalesce(F.col("h.season_id"), F.col("a.season_id")).cast("int").alias("season_id"),
        F.coalesce(F.col("h.id_team"), F.col("a.id_team")).cast("int").alias("id_team"),
    ]
    out += [cols[n].cast("int").alias(n) for n in VIEW_FIGURES]
    out += [
        rate_decimal(tot["goals_for"], tot["matches"]).alias("goals_per_match"),
        rate_decimal(tot["goals_against"], tot["matches"]).alias("goals_against_per_match"),
        (tot["wins"] * WIN_POINTS + tot["draws"] * DRAW_POINTS).cast("int").alias("points"),
        (z["wins_home"] * WIN_POINTS + z["draws_home"] * DRAW_POINTS).cast("int").alias("points_home"),
        (z["wins_away"] * WIN_POINTS + z["draws_away"] * DRAW_POINTS).cast("int").alias("points_away"),
    ]
    return joined.select(*out)


def standings_agreement(table: DataFrame, view: DataFrame) -> DataFrame:
    """Keys where the table and the view disagree on presence or any integer figure."""
    figures = sorted(TABLE_FIGURES)
    keys = ["season_id", "id_team"]
    t = table.where(F.col("season_id").isNotNull() & F.col("id_team").isNotNull()).select(
        *keys, *[F.col(c).alias(f"t_{c}") for c in figures], F.lit(True).alias("_t")
    )
    v = view.where(F.col("season_id").isNotNull() & F.col("id_team").isNotNull()).select(
        *keys, *[F.col(c).alias(f"v_{c}") for c in figures], F.lit(True).alias("_v")
    )
    j = t.join(v, keys, "full")
    only_in = F.when(F.col("_v").isNull(), F.lit("table")).when(F.col("_t").isNull(), F.lit("view"))
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"t_{c}").eqNullSafe(F.col(f"v_{c}")), F.lit(c)) for c in figures]),
        lambda x: x.isNotNull(),
    )
    return (
        j.select(
            F.col("season_id").cast("int"),
            F.col("id_team").cast("int"),
            only_in.alias("only_in"),
            F.when(only_in.isNull(), diffs).otherwise(F.array().cast("array<string>")).alias("columns"),
        )
        .where(F.col("only_in").isNotNull() | (F.size("columns") > 0))
    )


def season_positions(table: DataFrame, season_seeded: DataFrame) -> DataFrame:
    """Table position per season (ties share a position) and change from the previous season.

    The window is partitioned by season; a season holds one row per team.
    """
    order = Window.partitionBy("season_id").orderBy(
        F.col("points").desc(), F.col("goals_diff").desc(), F.col("goals_for").desc()
    )
    ranked = table.select(
        "season_id", "id_team", "points", "goals_diff", "goals_for", F.rank().over(order).cast("int").alias("position")
    )
    prev = previous_seasons(season_seeded)
    previous = ranked.select(
        F.col("season_id").alias("prev_season_id"), "id_team", F.col("position").alias("prev_position")
    )
    return (
        ranked.join(prev, "season_id", "left")
        .join(previous, ["prev_season_id", "id_team"], "left")
        .select(
            "season_id", "id_team", "points", "goals_diff", "goals_for", "position", "prev_position",
            (F.col("prev_position") - F.col("position")).cast("int").alias("position_change"),
        )
    )


def league_table_by_round(fact: DataFrame, competitions: DataFrame) -> DataFrame:
    """The league table after every round of each season, with the change from the round before.

    A round is a league match's stage 'ROUND' and a number. Every team of a season has a row for every
    round that occurs, with what it has gathered by then. Windows span one team's season or one table.
    """
    league = competitions.where(F.col("competition") == DEFAULT_COMPETITION).select("id_competition")
    number = F.regexp_extract(F.upper(strip_ws(F.col("stage"))), r"^ROUND ([0-9]{1,3})$", 1).try_cast("int")
    rows = fact.join(F.broadcast(league), "id_competition").withColumn("round", number).where(F.col("round").isNotNull() & F.col("season_id").isNotNull())
    sides = _sides(rows, ("season_id", "round", "id_team"), None)
    played = F.col("wins") + F.col("draws") + F.col("losses")
    gained = sides.groupBy("season_id", "round", "id_team").agg(
        F.sum(played).alias("played"), F.sum("points").alias("points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("goals_diff"), F.sum("goals_for").alias("goals_for"),
    )
    grid = rows.select("season_id", "round").distinct().join(gained.select("season_id", "id_team").distinct(), "season_id")
    season = Window.partitionBy("season_id", "id_team").orderBy("round")
    so_far = lambda name: F.coalesce(F.sum(name).over(season), F.lit(0)).alias(name)
    totals = grid.join(gained, ["season_id", "round", "id_team"], "left").select("season_id", "round", "id_team", *map(so_far, ("played", "points", "goals_diff", "goals_for")))
    table = Window.partitionBy("season_id", "round").orderBy(F.desc("points"), F.desc("goals_diff"), F.desc("goals_for"))
    ranked = totals.withColumn("position", F.rank().over(table))
    return ranked.withColumn("position_change", F.lag("position").over(season) - F.col("position"))


def results_cube(fact: DataFrame) -> DataFrame:
    """Results at every subtotal of season, competition and team, from single records to the grand total.

    Matches are summed for each pair of teams first, so the subtotals never see single matches. Where a
    dimension is totalled its id is null and its ``all_`` flag true; a null season is a group of its own.
    """
    side = lambda own, other: F.struct(
        F.col(f"id_{own}_team").alias("id_team"), F.col(f"id_{other}_team").alias("opponent"), F.col(f"result_{own}").alias("gf"), F.col(f"result_{other}").alias("ga")
    )
    sides = fact.select("season_id", "id_competition", F.inline(F.array(side("home", "away"), side("away", "home")))).where(F.col("id_team").isNotNull())
    sums = ("matches", "wins", "draws", "losses", "goals_for", "goals_against")
    by_pair = sides.groupBy(*CUBE_DIMENSIONS.values(), "opponent").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("gf") > F.col("ga")).alias("wins"), F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"), F.coalesce(F.sum("gf"), F.lit(0)).alias("goals_for"), F.coalesce(F.sum("ga"), F.lit(0)).alias("goals_against"),
    )
    totalled = [(F.grouping(column) == 1).alias(flag) for flag, column in CUBE_DIMENSIONS.items()]
    cube = by_pair.cube(*CUBE_DIMENSIONS.values()).agg(*totalled, *(F.sum(c).alias(c) for c in sums), F.countDistinct("opponent").alias("opponents"))
    return cube.select(*CUBE_DIMENSIONS, *CUBE_DIMENSIONS.values(), *sums, "opponents")


def season_team_membership(table: DataFrame, season_seeded: DataFrame, team_extended: DataFrame) -> DataFrame:
    """Which teams played in which season, with the season label and team name."""
    labels = season_seeded.select("season_id", "season")
    names = team_extended.groupBy("id_team").agg(
        F.min(F.struct(F.coalesce(F.col("seed_line"), F.lit(2**31 - 1)).alias("o"), "team_name")).alias("_n")
    ).select("id_team", F.col("_n.team_name").alias("team_name"))
    return (
        table.select("season_id", "id_team", "matches_total")
        .join(labels, "season_id", "left")
        .join(names, "id_team", "left")
        .select("season_id", "id_team", "season", "team_name", "matches_total")
    )
