"""Team strengths estimated from all results at once, and forecasts of matches without a result.

Goals are taken as independent Poisson counts. The home side's mean is base x home_advantage x its
attack x the away side's leak; the away side's is base x its attack x the home side's leak. The factors
are those that maximise the log-likelihood less half the sum of the squared logarithms of all attacks and
leaks, which keeps teams with few matches near the average and makes the optimum unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import broadcast_if_small
from pitchside.sources.storage import materialize, run_folder

STRENGTH_SCHEMA = "id_team int, matches long, attack double, leak double, base double, home_advantage double"
# The penalty makes the objective at least as curved as half a sum of squares, so no log-factor is further
# from the optimum than the gradient is long: 0.025 % for attacks and leaks, under 0.1 % for the rest.
GRADIENT_LENGTH = 2.5e-4
_REMEMBERED_STEPS = 20
_SUMS = ("home_scored", "away_scored", "home_leaked", "away_leaked")


def _two_teams() -> Column:
    return F.col("id_home_team") != F.col("id_away_team")


def _meetings(fact: DataFrame) -> DataFrame:
    """Matches and goals for each pair of home and away side: all that the likelihood depends on."""
    scored = fact.where(_two_teams() & (F.col("result_home") >= 0) & (F.col("result_away") >= 0))
    return scored.groupBy(F.col("id_home_team").alias("home"), F.col("id_away_team").alias("away")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("result_home").alias("home_goals"), F.sum("result_away").alias("away_goals")
    )


def _sums_by_team(meetings: DataFrame, teams: np.ndarray, attack: np.ndarray, leak: np.ndarray) -> np.ndarray:
    """Expected goals of each team before base and home advantage, as in ``_SUMS``: scored and let in, at home and away.

    Every task adds up its own meetings; one row for each team comes back.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, len(teams)))
        for batch in batches:
            home, away = (np.searchsorted(teams, batch[side].to_numpy()) for side in ("home", "away"))
            matches = batch["matches"].to_numpy()
            by_home, by_away = matches * np.exp(attack[home] + leak[away]), matches * np.exp(attack[away] + leak[home])
            for total, team, goals in zip(sums, (home, away, home, away), (by_home, by_away, by_away, by_home)):
                total += np.bincount(team, goals, len(teams))
        seen = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([pa.array(seen), *map(pa.array, sums[:, seen])], ["team", *_SUMS])

    rows = meetings.select("home", "away", "matches").mapInArrow(add_up, "team long, " + ", ".join(f"{name} double" for name in _SUMS))
    total = rows.groupBy("team").agg(*(F.sum(name).alias(name) for name in _SUMS)).toArrow()
    sums = np.zeros((4, len(teams)))
    sums[:, total["team"].to_numpy()] = [total[name].to_numpy() for name in _SUMS]
    return sums


class _Objective:
    """The penalised log-likelihood over all log-attacks and log-leaks, with the best base and home advantage for them."""

    def __init__(self, meetings: DataFrame, teams: np.ndarray, scored: np.ndarray, leaked: np.ndarray, home_goals: float, away_goals: float):
        self.meetings, self.teams = meetings, teams
        self.observed = np.concatenate([scored, leaked]).astype(float)
        self.goals = home_goals, away_goals

    def __call__(self, logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Value (to be made small), gradient, and the curvature in each coordinate."""
        home_scored, away_scored, home_leaked, away_leaked = _sums_by_team(self.meetings, self.teams, *np.split(logs, 2))
        self.base, at_home = self.goals[1] / away_scored.sum(), self.goals[0] / home_scored.sum()
        self.home_advantage = at_home / self.base
        # Home sides leak what away sides score, and the other way round.
        expected = np.concatenate([at_home * home_scored + self.base * away_scored, self.base * home_leaked + at_home * away_leaked])
        value = logs @ logs / 2 - self.observed @ logs - self.goals[0] * np.log(at_home) - self.goals[1] * np.log(self.base)
        return value, expected - self.observed + logs, expected + 1


def _minimise(objective: _Objective, size: int) -> np.ndarray:
    """The minimum by a limited-memory quasi-Newton method; every step asks for one distributed sum."""
    logs = np.zeros(size)
    value, gradient, curvature = objective(logs)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    while np.linalg.norm(gradient) > GRADIENT_LENGTH:
        step, weights = gradient.copy(), []
        for moved, turned in reversed(past):
            weights.append(moved @ step / (moved @ turned))
            step -= weights[-1] * turned
        step /= curvature
        for (moved, turned), weight in zip(past, reversed(weights)):
            step += moved * (weight - turned @ step / (moved @ turned))
        step *= -min(1, 2 / np.abs(step).max())
        while True:
            reached = logs + step
            new_value, new_gradient, new_curvature = objective(reached)
            if new_value <= value + 1e-4 * (gradient @ step) or np.linalg.norm(new_gradient) < np.linalg.norm(gradient):
                break
            step /= 2
        if (new_gradient - gradient) @ step > 0:
            past = [*past, (step, new_gradient - gradient)][-_REMEMBERED_STEPS:]
        logs, value, gradient, curvature = reached, new_value, new_gradient, new_curvature
    return logs


def team_strengths(fact: DataFrame) -> DataFrame:
    """Attack and leak of every team with a scored match, with the base and home advantage that hold for all.

    Seasons and competitions are pooled, and repeated rows count each time. Rows without two different
    teams or without two scores of 0 or more are left out. If home sides or away sides scored no goal at
    all, there is no optimum and no row. Only sums for each team reach the driver.
    """
    spark = fact.sparkSession
    meetings = materialize(_meetings(fact), run_folder(spark, "meetings"))
    side = lambda team, scored, leaked: F.struct(F.col(team).alias("id_team"), "matches", F.col(scored).alias("scored"), F.col(leaked).alias("leaked"))
    sides = meetings.select(F.inline(F.array(side("home", "home_goals", "away_goals"), side("away", "away_goals", "home_goals"))))
    by_team = sides.groupBy("id_team").agg(*(F.sum(c).alias(c) for c in ("matches", "scored", "leaked"))).orderBy("id_team").toArrow()
    goals = meetings.agg(F.sum("home_goals"), F.sum("away_goals")).first()
    if not goals[0] or not goals[1]:
        return spark.createDataFrame([], STRENGTH_SCHEMA)
    teams, matches, scored, leaked = (by_team[c].to_numpy() for c in ("id_team", "matches", "scored", "leaked"))
    objective = _Objective(meetings, teams, scored, leaked, *map(float, goals))
    logs = _minimise(objective, 2 * len(teams))
    attack, leak = np.split(np.exp(logs), 2)
    columns = [pa.array(teams, pa.int32()), pa.array(matches, pa.int64()), attack, leak, np.full(len(teams), objective.base), np.full(len(teams), objective.home_advantage)]
    return spark.createDataFrame(pa.table(columns, ["id_team", "matches", "attack", "leak", "base", "home_advantage"]), STRENGTH_SCHEMA)


def outcome_chances(home: Column, away: Column) -> Column:
    """Chances that the first of two independent Poisson counts is larger (home_win), equal (draw) or smaller (away_win).

    Scores are added up from 0 until what is left no longer shows in a double; each chance is a sum of
    positive terms, so small chances are as exact as large ones.
    """
    largest = F.greatest(home, away)
    scores = F.sequence(F.lit(1), F.ceil(largest + 12 * F.sqrt(largest) + 30).cast("int"))
    none = lambda mean: F.exp(-mean)
    start = F.struct(
        none(home).alias("h"), none(away).alias("a"), none(home).alias("upto_h"), none(away).alias("upto_a"),
        F.lit(0.0).alias("home_win"), (none(home) * none(away)).alias("draw"), F.lit(0.0).alias("away_win"),
    )

    def add(sums: Column, score: Column) -> Column:
        h, a = sums["h"] * home / score, sums["a"] * away / score
        return F.struct(
            h.alias("h"), a.alias("a"), (sums["upto_h"] + h).alias("upto_h"), (sums["upto_a"] + a).alias("upto_a"),
            (sums["home_win"] + h * sums["upto_a"]).alias("home_win"), (sums["draw"] + h * a).alias("draw"), (sums["away_win"] + a * sums["upto_h"]).alias("away_win"),
        )

    return F.aggregate(scores, start, add)


def fixture_forecast(fact: DataFrame, strengths: DataFrame) -> DataFrame:
    """Expected goals and outcome chances of every match that lacks a score and has two different teams.

    Teams without a strength count as average. Without any strengths there is no forecast.
    """
    overall = strengths.select("base", "home_advantage").first()
    base, advantage = overall or (None, None)
    known = broadcast_if_small(strengths.select("id_team", "attack", "leak"))
    side = lambda name: known.select(F.col("id_team").alias(f"id_{name}_team"), F.col("attack").alias(f"{name}_attack"), F.col("leak").alias(f"{name}_leak"))
    open_matches = fact.where(_two_teams() & (F.col("result_home").isNull() | F.col("result_away").isNull()))
    factor = lambda name: F.coalesce(name, F.lit(1.0))
    expected = open_matches.join(side("home"), "id_home_team", "left").join(side("away"), "id_away_team", "left").select(
        "source_file", "line_no", "id_home_team", "id_away_team",
        (F.lit(base).cast("double") * F.lit(advantage).cast("double") * factor("home_attack") * factor("away_leak")).alias("home_goals"),
        (F.lit(base).cast("double") * factor("away_attack") * factor("home_leak")).alias("away_goals"),
    )
    chances = expected.where(F.col("home_goals").isNotNull()).withColumn("chances", outcome_chances(F.col("home_goals"), F.col("away_goals")))
    return chances.select("source_file", "line_no", "id_home_team", "id_away_team", "home_goals", "away_goals", "chances.home_win", "chances.draw", "chances.away_win")
