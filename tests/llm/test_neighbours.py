import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import neighbours
from pitchside.llm.neighbours import nearest_neighbours, probe_sets

SCHEMA = "vec_id long, vector array<float>, score string"


def answers(found):
    by_query = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return by_query


def brute_force(rows, k, is_query):
    """The nearest by comparing every query with every vector."""
    usable = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in filter(is_query, usable):
        scored = sorted((-sum(float(a) * float(b) for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        out[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return out


def test_neighbours_of_odd_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.integers(-3, 4, 6) * (1 + i % 3)]) for i in range(150)]
    rows += [(i, [1.0, 2.0, 0.0, 1.0, 0.0, -1.0]) for i in range(200, 240)]  # more copies than anyone's neighbours
    rows += [(300, None), (305, [0.0] * 6), (310, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (315, [float("nan")] * 6), (320, [float("inf")] + [1.0] * 5), (325, [])]
    vectors = spark.createDataFrame([(i, v, "other column") for i, v in rows], SCHEMA)
    got = answers(nearest_neighbours(vectors, vectors.where("vec_id % 5 = 0").withColumnRenamed("vec_id", "query_id"), 4))
    want = brute_force(rows, 4, lambda i: i % 5 == 0)
    assert got == want


def test_few_vectors_are_all_neighbours_and_none_give_none(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.5, 0.5], ""), (3, [-1.0, 0.0], "")], SCHEMA)
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    got = answers(nearest_neighbours(vectors, queries, 20))
    assert [i for _, i, _ in got[1]] == [2, 3] and len(got) == 3
    assert nearest_neighbours(vectors.limit(0), queries).count() == 0
    assert nearest_neighbours(vectors, queries.where("query_id > 3")).columns == ["query_id", "rank", "vec_id", "score"]


@pytest.mark.parametrize("stretch", [0.0, 0.5])
def test_most_true_neighbours_are_found_among_many_vectors(spark, monkeypatch, stretch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 512)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 32)
    monkeypatch.setattr(neighbours, "_VECTORS_AT_ONCE", 100)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((60, 16))
    x = centres[rng.integers(0, 60, 6000)] + 0.4 * rng.standard_normal((6000, 16))
    x[:1500] = centres[0] + 0.01 * rng.standard_normal((1500, 16))  # a crowd of nearly equal vectors
    x = (x / np.linalg.norm(x, axis=1, keepdims=True) * np.exp(stretch * rng.standard_normal((6000, 1)))).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)
    got = answers(nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "vector"), 10))
    assert len(got) == 300
    x = x.astype(float)
    hits = 0
    for q, found in got.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        assert len(found) == 10 and all(abs(scores[i] - s) < 1e-12 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 3000


def test_probe_sets_are_distinct_and_cross_one_border_of_a_slot_at_most():
    sets = probe_sets(4, 500)
    assert len(sets) == 3**4 and len({tuple(s) for s in sets.tolist()}) == 3**4
    assert not sets[0].any() and (sets + sets[:, ::-1] <= 1).all()
