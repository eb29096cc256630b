"""Team strengths against an independent fit, and forecasts against plainly summed Poisson chances."""

import math

import numpy as np
import pytest

from pitchside.plans.strengths import fixture_forecast, team_strengths

SCHEMA = "source_file string, line_no int, id_home_team int, id_away_team int, result_home int, result_away int"


def fact(spark, matches):
    return spark.createDataFrame([("f", i, *m) for i, m in enumerate(matches)], SCHEMA)


def newton_fit(matches):
    """Log-factors by full Newton steps on all parameters at once: teams' attacks, leaks, base, home advantage."""
    teams = sorted({t for m in matches for t in m[:2]})
    n = len(teams)
    rows, goals = [], []
    for home, away, home_goals, away_goals in matches:
        h, a = teams.index(home), teams.index(away)
        for scorer, other, at_home, scored in ((h, a, 1, home_goals), (a, h, 0, away_goals)):
            x = np.zeros(2 * n + 2)
            x[scorer] = x[n + other] = x[2 * n] = 1
            x[2 * n + 1] = at_home
            rows.append(x)
            goals.append(scored)
    x, goals = np.array(rows), np.array(goals)
    penalty = np.diag([1.0] * 2 * n + [0.0] * 2)
    logs = np.zeros(2 * n + 2)
    for _ in range(200):
        mean = np.exp(x @ logs)
        step = np.linalg.solve(x.T @ (x * mean[:, None]) + penalty, x.T @ (goals - mean) - penalty @ logs)
        logs += step * min(1, 1 / np.abs(step).max())
    factors = np.exp(logs)
    return {t: (factors[i], factors[n + i], factors[2 * n], factors[2 * n + 1]) for i, t in enumerate(teams)}


@pytest.fixture(scope="module")
def results():
    """Two leagues joined by one match, with strong and weak teams, repeated rows and a team that meets one other."""
    rng = np.random.default_rng(1)
    matches = []
    for league in (range(1, 9), range(11, 17)):
        for home in league:
            for away in league:
                if home != away:
                    matches += [(home, away, int(rng.poisson(1.5 + home % 4)), int(rng.poisson(0.6 + away % 3)))] * (1 + away % 2)
    return [*matches, (1, 11, 9, 0), (50, 2, 0, 1)]


def test_strengths_match_an_independent_fit(spark, results):
    left_out = [(1, 1, 5, 5), (None, 2, 1, 1), (1, 2, None, 1), (1, 2, -1, 1), (1, 77, None, None)]
    found = {r.id_team: r for r in team_strengths(fact(spark, results + left_out)).collect()}
    want = newton_fit(results)
    assert found.keys() == want.keys()
    for team, factors in want.items():
        r = found[team]
        assert np.allclose([r.attack, r.leak, r.base, r.home_advantage], factors, rtol=1e-3)
        assert r.matches == sum(team in m[:2] for m in results)


def test_no_strengths_without_goals_of_either_side(spark):
    assert team_strengths(fact(spark, [(1, 2, 3, 0), (2, 1, 1, 0)])).count() == 0
    empty = team_strengths(fact(spark, [(1, 2, None, None)]))
    assert empty.count() == 0 and fixture_forecast(fact(spark, [(1, 2, None, None)]), empty).count() == 0


def poisson(mean, k):
    return math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))


@pytest.mark.parametrize("base", [1.3, 40.0, 0.001])
def test_forecasts_equal_plain_sums(spark, base):
    strengths = spark.createDataFrame([(1, 9, 1.5, 0.7, base, 1.2), (2, 9, 0.4, 2.0, base, 1.2)], "id_team int, matches long, attack double, leak double, base double, home_advantage double")
    matches = [(1, 2, None, None), (2, 1, 3, None), (1, 99, None, 0), (1, 2, 1, 1), (1, 1, None, None), (None, 2, None, None)]
    found = {r.line_no: r for r in fixture_forecast(fact(spark, matches), strengths).collect()}
    means = {0: (base * 1.2 * 1.5 * 2.0, base * 0.4 * 0.7), 1: (base * 1.2 * 0.4 * 0.7, base * 1.5 * 2.0), 2: (base * 1.2 * 1.5, base * 0.7)}
    assert found.keys() == means.keys()
    for line, (home, away) in means.items():
        grid = [(h, a, poisson(home, h) * poisson(away, a)) for h in range(400) for a in range(400)] if base == 40 else [(h, a, poisson(home, h) * poisson(away, a)) for h in range(60) for a in range(60)]
        want = [home, away, sum(p for h, a, p in grid if h > a), sum(p for h, a, p in grid if h == a), sum(p for h, a, p in grid if h < a)]
        r = found[line]
        assert np.allclose([r.home_goals, r.away_goals, r.home_win, r.draw, r.away_win], want, rtol=1e-6)
        assert abs(r.home_win + r.draw + r.away_win - 1) < 1e-9
