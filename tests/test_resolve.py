import pytest
from pyspark.sql import functions as F

from pitchside.operators import containment
from pitchside.operators.resolve import MATCH_TIERS, SCORER_TIERS, resolve_names
from pitchside.plans.dimensions import extend_team_dimension, team_order
from pitchside.plans.scorers import resolve_scorer_clubs

# Invented dimension, in seed order, and an alias table.
DIM = [("US Alpha", 1, None, None, 1), ("US Alpha B", 2, None, None, 2), ("Étoile Beta", 3, None, None, 3), ("Gamma", 4, None, None, 4)]
NAMES = ["US Alpha B", "Alpha", "etoile beta", "Old Gamma FC", "Country US Alpha B", "Zeta", "Delta", None]


@pytest.fixture()
def dim(spark):
    return spark.createDataFrame(DIM, "team_name string, id_team int, location string, stadium_id int, seed_line int")


@pytest.fixture()
def names(spark):
    return spark.createDataFrame([(n,) for n in NAMES], "raw_name string")


def resolved(df):
    return {r.raw_name: (r.tier, r.id_team) for r in df.collect()}


def test_match_tiers(dim, names):
    got = resolved(resolve_names(names, team_order(dim), MATCH_TIERS))
    assert got == {
        "US Alpha B": ("exact", 2),
        "Alpha": ("contains", 1),
        "etoile beta": ("folded", 3),
        "Old Gamma FC": ("contains", 4),
        "Country US Alpha B": ("contains", 1),
        "Zeta": ("none", None),
        "Delta": ("none", None),
    }


def test_scorer_tiers(spark, dim, names):
    aliases = spark.createDataFrame([("Old Gamma FC", "Gamma")], "variant string, canonical string")
    got = resolved(resolve_names(names, team_order(dim), SCORER_TIERS, contains_key=F.lower, aliases=aliases))
    assert got["US Alpha B"] == ("exact", 2)
    assert got["Alpha"] == ("contains", 1)
    assert got["etoile beta"] == ("none", None)
    assert got["Old Gamma FC"] == ("alias", 4)
    assert got["Country US Alpha B"] == ("prefix", 2)


def test_late_members_follow_largest_id(dim, names):
    res = resolve_names(names, team_order(dim), MATCH_TIERS)
    ext = extend_team_dimension(dim, res.where(F.col("tier") == "none"))
    added = {r.team_name: r.id_team for r in ext.where(F.col("seed_line").isNull()).collect()}
    assert added == {"Delta": 5, "Zeta": 6}
    again = resolve_names(names, team_order(ext), MATCH_TIERS)
    assert again.where(F.col("tier") == "none").count() == 0


def test_blocked_containment_finds_every_pair(spark):
    # Invented names; the blocking join must find exactly the pairs a full comparison finds.
    outer = ["us alpha b", "country us alpha", "gamma", "ab", "xyz", "olympique de ville"]
    inner = ["alpha", "us", "a", "ville", "de v", "zz", "gamma"]
    o = spark.createDataFrame([(x, x) for x in outer], "o_key string, o_text string")
    i = spark.createDataFrame([(x, x) for x in inner], "i_key string, i_text string")
    brute = {(a, b) for a in outer for b in inner if b in a}
    assert {(r.o_key, r.i_key) for r in containment.contained_pairs(o, i).collect()} == brute


def buffers(df):
    """Aggregates and joins that a query still has to do; each keeps buffers in its task."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("Aggregate [") + plan.count("Join ")


def test_match_tiers_leave_few_buffers(dim, names):
    assert buffers(resolve_names(names, team_order(dim), MATCH_TIERS)) <= 4


def test_scorer_clubs_leave_few_buffers(spark, dim):
    listed = spark.createDataFrame([("US Alpha (3), Gamma",), ("Old Gamma FC",)], "team string")
    got = resolve_scorer_clubs([listed, listed], dim)
    assert buffers(got) <= 4
    assert {tuple(r) for r in got.collect()} == {("US Alpha", "exact", 1), ("Old Gamma FC", "contains", 4)}


def test_scorer_lists_are_read_once(spark, dim):
    read = spark.sparkContext.accumulator(0)

    def count(team):
        read.add(1)
        return team

    counted = F.udf(count, "string").asNondeterministic()  # so that it runs once for each row read
    listed = spark.createDataFrame([("US Alpha",), ("Gamma",), ("Zeta",)], "team string")
    resolve_scorer_clubs([listed.select(counted("team").alias("team"))], dim).collect()
    assert read.value == 3
