import tempfile
from collections import Counter

from pyspark.sql import functions as F

from pitchside.plans import quality, warehouse
from pitchside.sources import storage


def test_table_for_file_by_name_alias_and_suffix():
    assert quality.table_for_file("D_Team.csv") == "D_Team"
    assert quality.table_for_file("d_team_clean.csv") == "D_Team"
    assert quality.table_for_file("f_topscorers_alltime.csv") == "F_TopScorers_AllTime"
    assert quality.table_for_file("D_Position_clean.csv") == "D_Position"
    # An alias naming a table with no contract maps to nothing.
    assert quality.table_for_file("D_Champions_clean.csv") is None
    assert quality.table_for_file("F_Team_Season.csv") is None


def _pk_brute(rows, cols):
    counts = Counter(tuple(r[c] for c in cols) for r in rows)
    return {
        "|".join("" if v is None else str(v) for v in key): n for key, n in counts.items() if n > 1
    }


def test_primary_key_audit_matches_brute_force_with_null_parts(spark):
    rows = [(1, 10), (1, 10), (1, 11), (None, 10), (None, 10), (2, None), (2, None), (2, None), (3, 3)]
    df = spark.createDataFrame(rows, "season_id int, id_team int")
    found = quality.primary_key_audit({"team_season_table": df})
    got = {r.key_value: r.occurrences for r in found.collect()}
    assert got == _pk_brute([{"season_id": s, "id_team": t} for s, t in rows], ["season_id", "id_team"])
    assert {r.key_columns for r in found.collect()} == {"season_id,id_team"}


def test_foreign_key_audit_matches_brute_force(spark):
    teams = spark.createDataFrame([(1,), (2,), (None,)], "id_team int")
    fact_rows = [(1, 2), (3, 1), (3, 4), (None, 2), (5, None), (5, 5)]
    fact = spark.createDataFrame(fact_rows, "id_home_team int, id_away_team int")
    found = quality.foreign_key_audit({"match_fact": fact, "team_dimension_extended": teams})
    got = {(r.column_name, r.value): r.orphan_rows for r in found.collect()}
    members = {1, 2}
    want = Counter()
    for home, away in fact_rows:
        for col, v in (("id_home_team", home), ("id_away_team", away)):
            if v is not None and v not in members:
                want[(col, v)] += 1
    assert got == dict(want)


def test_column_rule_audit_counts_each_rule(spark):
    rows = [
        ("Stade", "Algiers"),
        (None, "x" * 256),
        ("é" * 255, None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "stadium_name string, unused string")
    got = {
        (r.column_name, r.rule): (r.violations, r.ok)
        for r in quality.column_rule_audit({"stadium_dimension": df}).collect()
    }
    assert got == {("stadium_name", "not_null"): (2, False), ("stadium_name", "max_length"): (0, True)}


def test_column_rule_audit_decimal_precision(spark):
    df = spark.createDataFrame([(1.25,), (999.99,), (1000.0,), (None,)], "goals_per_match double")
    got = {
        r.rule: r.violations
        for r in quality.column_rule_audit({"team_season_table": df}).where(F.col("column_name") == "goals_per_match").collect()
    }
    assert got == {"decimal": 1}


def test_csv_keeps_every_value(spark):
    # Invented texts that differ only in what CSV files tend to lose.
    rows = [(1, " Stade A "), (2, ""), (3, None), (4, 'say "hi", x'), (5, "two\nlines"), (6, "\ttab"), (7, "back\\slash")]
    out = tempfile.mkdtemp(prefix="csv-") + "/t"
    storage.write_csv(spark.createDataFrame(rows, "id int, name string"), out)
    assert sorted((int(r.id), r.name) for r in storage.read_csv(spark, out).collect()) == rows


def test_build_audit_and_typed_load_of_small_tables(spark, small):
    out = tempfile.mkdtemp(prefix="warehouse-")
    built = {r.table_name: r.rows for r in warehouse.build_warehouse(spark, small, out).collect()}
    stored = warehouse.warehouse_tables(spark, out)
    assert set(built) == set(stored)
    for name, df in stored.items():
        assert df.count() == built[name]
        exported = storage.read_csv(spark, warehouse.csv_path(out, name))
        assert exported.count() == built[name]

    report = {r.file_name: r for r in warehouse.audit_folder(spark, out).collect()}
    assert report["D_Team_clean.csv"].table_name == "D_Team" and report["D_Team_clean.csv"].ok
    assert report["F_Match.csv"].ok
    assert report["F_Team_Season.csv"].errors == ["unmapped"]
    assert report["F_TopScorers_AllTime.csv"].errors == ["id_player"]
    assert {r.passed for r in report.values()} == {False}

    # Keys checked on the stored tables agree with a plain count over their rows.
    fact_rows = [r.asDict() for r in stored["match_fact"].select("id_match").collect()]
    keyed = quality.primary_key_audit({"match_fact": stored["match_fact"]})
    assert {r.key_value: r.occurrences for r in keyed.collect()} == _pk_brute(fact_rows, ["id_match"])

    target = f"{out}/typed"
    load = {r.table_name: r for r in warehouse.typed_load(spark, out, target).collect()}
    assert all(r.type_errors == 0 for r in load.values())
    assert load["match_fact"].key_violations == sum(n for n in _pk_brute(fact_rows, ["id_match"]).values())
    if any(r.key_violations or r.reference_violations or r.null_violations for r in load.values()):
        assert {r.accepted for r in load.values()} == {False}
        assert not [n for n, _ in storage.list_entries(spark, out) if n == "typed"]
