"""Honours, squads, positions, meetings and stored merges on small invented inputs with written-out results."""

import os

import pytest

from pitchside.plans import dedup, honours, reports, squads, standings
from tests.test_standings import fact

STAGED = (
    "source_file string, line_no int, id_match string, stage string, status string, date_raw string, date_parsed timestamp_ntz, "
    "home_team_name string, away_team_name string, result_home int, result_away int, regulation_time string, "
    "penalties string, venue string, capacity int, competition string, season string"
)


def tuples(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=lambda r: [(v is None, v) for v in r])


@pytest.fixture(scope="module")
def seasons(spark):
    rows = [(1, "1953-54", 1953, 1954, "Before", 0), (2, "1954-55", 1954, 1955, "Before", 1), (3, "1955-56", 1955, 1956, "After", 2), (9, "1955-1956", 1955, 1956, "After", 3)]
    return spark.createDataFrame(rows, "season_id int, season string, start_year int, end_year int, era string, seed_line int")


@pytest.fixture(scope="module")
def teams(spark):
    return spark.createDataFrame([(10, "Étoile Nord", 0), (20, "Racing Port", 1), (30, "Union Vallée", None)], "id_team int, team_name string, seed_line int")


@pytest.fixture(scope="module")
def champions(spark, seasons, teams):
    rows = [
        ("cup", 0, "Season", "Winner", "Score", "Runner-up"),
        ("cup", 1, "1953–54", "Étoile Nord", "2–1", "Racing Port"),
        ("cup", 2, "1954-1955", "Etoile Nord (Nordville)", "1–1 (5–3 R)", "Nobody Known"),
        ("cup", 3, "1956", " Racing Port ", "Round-robin", None),
        ("cup", 4, "1955-56", "Not played", None, None),
        ("super_cup", 1, "1890", "Union Vallée", None, "Étoile Nord"),
    ]
    lists = spark.createDataFrame(rows, "competition string, row_no int, season string, winner string, score string, runner_up string")
    competitions = spark.createDataFrame([(5, "cup")], "id_competition int, competition string")
    return honours.champions_fact(lists, seasons, competitions, teams)


def test_champions(champions):
    assert tuples(champions) == [
        ("cup", 1, 1, 5, 10, 20, 2, 1),
        ("cup", 2, 2, 5, 10, None, 1, 1),
        ("cup", 3, 3, 5, 20, None, None, None),
        ("super_cup", 1, None, None, 30, 10, None, None),
    ]


def test_title_counts(champions, seasons):
    assert tuples(honours.title_counts(champions, seasons)) == [
        (10, "cup", "Before", 2, 0),
        (20, "cup", "After", 1, 0),
        (30, "super_cup", None, 1, 0),
    ]


def test_squads(spark, seasons, teams):
    rows = [
        (1, "1954-55", "Racing Port", "Ana Lund", "7", " Defender ", 100),
        (2, "1954/1955", " racing port", "ANA LUND", "8", "GK", 900),
        (3, "1954-55", "Racing Port", "Bo Ek", " ", None, None),
        (4, "1955-56", "Racing Port", "Ana Lund", "7", "defender", 250),
        (5, "1955-56", "Racing Port", "Cy Holm", "9", "defender", 50),
        (6, "1800-01", "Racing Port", "Bo Ek", "1", "gk", 1),
        (7, "1955-56", "Nobody Known", "Bo Ek", "1", "gk", 1),
    ]
    entries = spark.createDataFrame(rows, "row_no long, season string, team_name string, player_name string, number string, position string, market_value long")
    positions = squads.position_dimension(entries)
    assert tuples(positions) == [(1, "defender"), (2, "gk")]
    roster = squads.roster_fact(entries, seasons, teams, squads.player_ids(entries), positions)
    assert tuples(roster) == [(2, 20, 1, "7", 1, 100), (2, 20, 2, None, None, None), (3, 20, 1, "7", 1, 250), (3, 20, 3, "9", 1, 50)]
    assert tuples(squads.market_value_trends(roster, seasons)) == [
        (2, 20, 1, 1, 1, 100, 100.0, None, None),
        (2, 20, None, 1, 0, 0, None, None, None),
        (3, 20, 1, 2, 2, 300, 150.0, 100, 200),
    ]


def test_positions_share_ties(spark, seasons):
    rows = [(2, 10, 9, 4, 8), (2, 20, 9, 4, 8), (2, 30, 9, 4, 7), (3, 30, 5, 0, 1), (3, 10, 4, 9, 9), (3, 40, 4, 8, 9)]
    table = spark.createDataFrame(rows, "season_id int, id_team int, points int, goals_diff int, goals_for int")
    got = standings.season_positions(table, seasons)
    assert tuples(got, "season_id", "id_team", "position", "prev_position", "position_change") == [
        (2, 10, 1, None, None),
        (2, 20, 1, None, None),
        (2, 30, 3, None, None),
        (3, 10, 2, 1, -1),
        (3, 30, 1, 3, 2),
        (3, 40, 3, None, None),
    ]


def test_head_to_head(spark):
    played = [(1, 10, 20, 2, 1), (2, 20, 10, 3, 0), (2, 20, 10, 1, 1), (3, 10, 20, None, 4), (3, 10, 10, 1, 0), (3, None, 20, 1, 0), (None, 30, 10, 0, 2)]
    assert tuples(reports.head_to_head(fact(spark, played))) == [(10, 20, 4, 3, 1, 1, 1, 3, 5), (10, 30, 1, 1, 1, 0, 0, 2, 0)]


def test_merge_goes_on_after_a_stopped_write(spark, tmp_path):
    def staged(*rows):
        return spark.createDataFrame([(f, n, i, *[None] * 6, home, *[None] * 7) for f, n, i, home in rows], STAGED)

    table = str(tmp_path / "latest")
    dedup.merge_latest(spark, staged(("a.csv", 1, "m1", 1), ("a.csv", 2, "m2", 1), ("a.csv", 3, None, 1)), table)
    # A write that stopped part-way: files without the marker of a finished version.
    os.makedirs(f"{table}/version=2/_temporary")
    with open(f"{table}/version=2/part-00000.parquet", "wb") as file:
        file.write(b"PAR1 cut off")
    second = staged(("b.csv", 1, "m2", 5), ("b.csv", 2, "m3", 5))
    want = [("m1", "a.csv", 1), ("m2", "b.csv", 5), ("m3", "b.csv", 5)]
    assert tuples(dedup.merge_latest(spark, second, table), "id_match", "source_file", "result_home") == want
    assert tuples(dedup.merge_latest(spark, second, table), "id_match", "source_file", "result_home") == want
