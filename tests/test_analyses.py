"""Analyses on small invented inputs with written-out results, and the one-edit join against brute force."""

import random

from pyspark.sql import functions as F

from pitchside.functions.text import fold
from pitchside.operators.edits import one_edit_pairs
from pitchside.plans import honours, matches, squads, standings
from pitchside.sources import feed

FACT = (
    "source_file string, line_no int, season_id int, id_competition int, id_home_team int, id_away_team int, "
    "result_home int, result_away int, stage string, venue string"
)


def tuples(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=lambda r: [(v is None, v) for v in r])


def fact(spark, rows):
    return spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)], FACT)


def competitions(spark):
    return spark.createDataFrame([("cup", 1), ("ligue_1", 2)], "competition string, id_competition int")


def test_fold_splits_hangul_into_letters(spark):
    row = spark.createDataFrame([("각", "가", "Éa가힣 x")], "a string, b string, c string").select(fold(F.col("a")).alias("a"), fold(F.col("b")).alias("b"), fold(F.col("c")).alias("c")).first()
    assert row.a.startswith(row.b) and len(row.b) == 2 and len(row.a) == 3
    assert row.c == "ea가힣 x"


def test_one_edit_pairs_equal_brute_force(spark):
    draw = random.Random(6)
    texts = {"".join(draw.choices("ab é𝄞", k=draw.randint(0, 5))) for _ in range(250)}

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    rows = [(t,) for t in [*texts, *sorted(texts)[:9], None]]
    found = [frozenset(r) for r in one_edit_pairs(spark.createDataFrame(rows, "text string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {frozenset((a, b)) for a in texts for b in texts if a < b and apart(a, b)}


def test_players_under_two_spellings(spark):
    rows = [(1, "José Silva", "1990-01-01"), (2, "Jose Silva", None), (3, "Jose Silvas", "1990-01-01"), (4, "ose Silva", "1991-02-02"), (5, "Joes Silva", None)]
    players = spark.createDataFrame(rows, "id_player int, player_name string, birth_date string")
    assert tuples(squads.player_merge_candidates(players)) == [(1, 2, 0), (1, 3, 1), (2, 3, 1), (2, 4, 1)]


def test_statistics_follow_each_files_header(spark):
    lines = {
        "m/a.csv": ["id,Statistics.Shots.home, statistics.Shots.away,statistics.throw-ins.home,statistics.shots.home", "1,5,7,,9", "2, 49% ,x", "", '3,"6",-1.5,+2'],
        "m/b.csv": ["statistics_shots_away,statistics__home,statistics_x", "4,1,1", "N/A,1,1"],
        "m/c.txt": ["statistics_shots_away", "4"],
    }
    table = spark.createDataFrame([(f, i, bytearray(t.encode())) for f, ls in lines.items() for i, t in enumerate(ls)], "file_path string, line_no int, line binary")
    assert tuples(feed.match_statistics(table)) == [
        ("m/a.csv", 1, "shots", 5.0, 7.0), ("m/a.csv", 2, "shots", 49.0, None), ("m/a.csv", 4, "shots", 6.0, -1.5),
        ("m/a.csv", 4, "throw-ins", 2.0, None), ("m/b.csv", 1, "shots", None, 4.0),
    ]


def test_stadium_is_the_venue_or_the_usual_ground(spark):
    stadiums = spark.createDataFrame([("North", 1), ("South", 2), ("East", 3)], "stadium_name string, id_stadium int")
    rows = [(1, 2, 10, 11, 0, 0, None, v) for v in ("South", "South", "North", "North", "East", None)]
    rows += [(1, 2, None, 11, 0, 0, None, None), (1, 2, 12, 11, 0, 0, None, None), (1, 2, None, 11, 0, 0, None, "East")]
    found = tuples(matches.match_stadiums(fact(spark, rows), stadiums), "line_no", "id_stadium", "origin")
    assert found == [(0, 2, "venue"), (1, 2, "venue"), (2, 1, "venue"), (3, 1, "venue"), (4, 3, "venue"), (5, 1, "home"), (6, None, "none"), (7, None, "none"), (8, 3, "venue")]


def test_league_table_fills_missed_rounds_and_shares_positions(spark):
    rows = [
        (1, 2, 10, 20, 2, 0, "Round 1", None), (1, 2, 30, 40, 1, 1, " ROUND 1 ", None),
        (1, 2, 20, 30, 4, 0, "ROUND 3", None), (1, 2, 10, None, None, None, "ROUND 3", None),
        (1, 2, 10, 20, 9, 0, "ROUND 1234", None), (1, 1, 10, 20, 9, 0, "ROUND 1", None), (None, 2, 10, 20, 9, 0, "ROUND 1", None),
    ]
    assert tuples(standings.league_table_by_round(fact(spark, rows), competitions(spark))) == [
        (1, 1, 10, 1, 3, 2, 2, 1, None), (1, 1, 20, 1, 0, -2, 0, 4, None), (1, 1, 30, 1, 1, 0, 1, 2, None), (1, 1, 40, 1, 1, 0, 1, 2, None),
        (1, 3, 10, 1, 3, 2, 2, 2, -1), (1, 3, 20, 2, 3, 2, 4, 1, 3), (1, 3, 30, 2, 1, -4, 1, 4, -2), (1, 3, 40, 1, 1, 0, 1, 3, -1),
    ]


def test_cube_keeps_unknown_seasons_apart_from_totals(spark):
    rows = [(None, 1, 10, 20, 1, 0, None, None), (5, 1, 10, None, 2, None, None, None)]
    found = tuples(standings.results_cube(fact(spark, rows)))
    totals = {r[:6]: r[6:] for r in found}
    assert totals[(True, True, True, None, None, None)] == (3, 1, 0, 1, 3, 1, 2)
    assert totals[(False, True, True, None, None, None)] == (2, 1, 0, 1, 1, 1, 2)
    assert totals[(False, False, False, 5, 1, 10)] == (1, 0, 0, 0, 2, 0, 0)


def test_transfers_compare_consecutive_active_years(spark):
    seasons = spark.createDataFrame([(1, 2000), (2, 2001), (4, 2004), (9, None)], "season_id int, start_year int")
    rows = [(1, 7, 50), (1, 8, 50), (2, 8, 50), (2, 9, 50), (4, 7, 50), (9, 3, 50), (4, 7, 51)]
    roster = spark.createDataFrame([(s, t, p, 100) for s, t, p in rows], "season_id int, id_team int, id_player int, market_value long")
    assert tuples(squads.player_transfers(roster, seasons)) == [(2, 50, 9, [7], 1, 100), (4, 50, 7, [8, 9], 3, 100)]


def test_listed_champions_against_results(spark):
    rows = [
        (1, 2, 10, 20, 1, 1, "ROUND 1", None), (2, 2, 10, 20, 2, 1, "ROUND 1", None),
        (1, 1, 10, 20, 0, 3, " final ", None), (1, 1, 10, 30, 5, 0, "SEMI", None), (2, 1, 10, 20, 1, 1, "FINAL", None),
    ]
    champions = spark.createDataFrame(
        [("ligue_1", 1, 1, 2, 20), ("ligue_1", 2, 2, 2, 20), ("cup", 1, 1, 1, 20), ("cup", 2, 2, 1, 20), ("cup", 3, None, 1, 20)],
        "competition string, row_no int, season_id int, competition_id int, winner_id int",
    )
    table = standings.team_season_table(fact(spark, rows), group_keys=("season_id", "id_competition", "id_team"))
    assert tuples(honours.champions_crosscheck(champions, fact(spark, rows), table, competitions(spark))) == [
        ("cup", 1, 1, 20, [20], "agree"), ("cup", 2, 2, 20, [], "unknown"), ("ligue_1", 1, 1, 20, [10, 20], "agree"), ("ligue_1", 2, 2, 20, [10], "differ"),
    ]
