"""The declared schema: what is kept and set aside, and warehouse builds from feeds that lack almost everything."""

import os

import pytest
from pyspark.sql import functions as F

from pitchside.plans import constellation
from pitchside.plans.constellation import SCHEMA, build_constellation
from pitchside.plans.model import Warehouse
from pitchside.plans.warehouse import audit_folder, build_warehouse, typed_load, warehouse_tables
from pitchside.sources import tables


def test_rows_that_break_rules_get_their_first_reason(spark, tmp_path):
    rows = [("a", 1, 5), ("a", 1, 7), ("a", None, 9), (None, 1, 1), ("b", 2, 3), ("b", 1, 4), ("c", 9, None)]
    load = constellation._Load(spark.createDataFrame(rows, "name string, id int, line int"), str(tmp_path / "rows"))
    load = load.without_nulls("name", "id").one_per(["name"], F.coalesce("line", F.lit(-1))).one_per(["id"], F.coalesce("line", F.lit(-1)))
    found = {(r["name"], r["id"], r["line"]): r["reason"] for r in load.rows.collect()}
    assert found == {
        ("a", 1, 5): "repeated name", ("a", 1, 7): None, ("a", None, 9): "no id", (None, 1, 1): "no name",
        ("b", 2, 3): "repeated name", ("b", 1, 4): "repeated id", ("c", 9, None): None,
    }


def test_broken_rules_are_named(spark):
    empty = {t: spark.createDataFrame([], d.columns) for t, d in SCHEMA.items()}
    assert constellation.broken_rules(empty).count() == 0
    teams = spark.createDataFrame([(1, "A", 4, None), (1, "B", None, None), (2, None, None, None)], SCHEMA["D_Team"].columns)
    goals = spark.createDataFrame([(None, 3)], SCHEMA["F_TopScorers_AllTime"].columns)
    found = {tuple(r) for r in constellation.broken_rules({**empty, "D_Team": teams, "F_TopScorers_AllTime": goals}).collect()}
    assert found == {
        ("D_Team", "unique id_team", 1), ("D_Team", "reference id_city", 1), ("D_Team", "not null team_name", 1), ("F_TopScorers_AllTime", "not null id_player", 1),
    }


def test_constellation_keeps_or_sets_aside_every_row(spark, data_dir, tmp_path):
    wh = Warehouse(spark, f"{data_dir}/odd")
    counts = {r.table_name: (r.rows, r.rejected) for r in build_constellation(wh, str(tmp_path)).collect()}
    assert counts.keys() == SCHEMA.keys()
    sources = {"D_Season": wh.season_seeded, "D_Team": wh.team_extended, "F_Match": wh.fact, "F_Champions": wh.champions, "F_Team_Player_Season": wh.roster}
    for table, source in sources.items():
        assert sum(counts[table]) == source.count() and counts[table][1] > 0
    assert counts["F_Match"][0] == wh.staged.select("id_match").where("id_match is not null").distinct().count()
    stored = spark.read.parquet(str(tmp_path / "rejected" / "F_Match"))
    assert {r.reason for r in stored.select("reason").distinct().collect()} <= {"no id_match", "repeated id_match"}


FEEDS = {
    "no lines": [],
    "no known season": [("matches/cup/x_latest.csv", 0, "id,home,away,home_score,away_score"), ("matches/cup/x_latest.csv", 1, "m1,Nord,Sud,2,1")],
}


@pytest.mark.parametrize("feed", FEEDS)
def test_warehouse_builds_from_a_poor_feed(spark, data_dir, tmp_path, feed):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    for name in tables.ALL_TABLES[1:]:
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    rows = [(f, i, bytearray(t.encode())) for f, i, t in FEEDS[feed]]
    spark.createDataFrame(rows, "file_path string, line_no int, line binary").write.parquet(str(folder / "feed_lines.parquet"))
    counts = {r.table_name: r.rows for r in build_warehouse(spark, str(folder), out).collect()}
    matches = len(rows) // 2
    assert len(counts) == 10 and counts["match_fact"] == matches and counts["team_season_table"] == 0
    fact = warehouse_tables(spark, out)["match_fact"]
    assert dict(fact.dtypes)["season_id"] == "int" and fact.where("season_id is null").count() == matches
    assert not any("unreadable" in r.errors for r in audit_folder(spark, out).collect())
    assert {r.table_name: r.rows for r in typed_load(spark, out, f"{out}/typed").collect()} == counts
