"""Exact and near duplicates against brute force on small invented rows."""

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from pitchside.llm import near_duplicates
from pitchside.llm.components import connected_components
from pitchside.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups, golomb_decode, golomb_encode
from pitchside.llm.near_duplicates import ROWS_PER_BAND, band_count, drop_near_duplicates, near_duplicate_groups

WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return (text or "").encode().lower().decode()


def shingles(text):
    words = WORD.findall(lower(text))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.fixture(scope="module")
def rows():
    """Invented texts: families of edited copies, exact copies, odd and empty ones."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "one", "ONE two", "É accents", "é accents", "a b c", "x " * 3000]
    for _ in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 40, 200, 900]))]
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(4000)}"
            texts.append(rng.choice(["  ", " ", "\n"]).join(copy))
    texts += [t.upper() for t in texts[12:40] if t]
    rng.shuffle(texts)
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return rows + rows[3:6] + [(None, "one", None), (None, "no id", None)]


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for size, top in ((0, 9), (1, 1), (1, 2**48), (50, 60), (3000, 2**48), (2000, 2001)):
        values = np.unique(rng.integers(0, top, size))
        assert golomb_decode(golomb_encode(values)).tolist() == values.tolist()


def test_exact_groups(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    got = exact_duplicate_groups(df).select("row.*", "text_sha256", "group_size", "keep_id", "stays").collect()
    assert len(got) == len(rows)
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(lower(t), []).append(i)
    for r in got:
        ids = groups[lower(r.text)]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.text_sha256 == hashlib.sha256(lower(r.text).encode()).hexdigest()
        assert not r.stays or r.doc_id == r.keep_id
    assert sum(r.stays for r in got) == len(groups)
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns and kept.count() == len(groups)


def test_near_groups(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, bands string").repartition(5)
    sets = [shingles(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                group = [group[a] if g == group[b] else g for g in group]
    want = sorted(
        (i is None, i or 0, len(s), min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=-1))
        for (i, _, _), s, g in zip(rows, sets, group)
    )
    got = near_duplicate_groups(df).select("row.doc_id", "n_shingles", "component_id").collect()
    assert sorted((i is None, i or 0, n, -1 if c is None else c) for i, n, c in got) == want
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns and kept.count() == len(set(group))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)


def test_near_groups_over_many_blocks(spark, rows, small_blocks):
    test_near_groups(spark, rows)


def test_large_group_takes_work_in_proportion_to_its_size(spark, small_blocks):
    for size in (40, 160):
        members = spark.range(size).selectExpr("id as row_id", "7L as bucket", f"{size}L as size", "0L as least")
        assert near_duplicates._first_pieces(members).count() == size - 1 + size // 4
        one_group = spark.range(1, size).selectExpr("id as node", "0L as root")
        assert near_duplicates._further_pieces(members, one_group).count() == 0
        pieces = near_duplicates._further_pieces(members, one_group.where(f"node < {size - 2}"))  # two are outside
        met = [{r.row_id for r in pieces.where(f"low = {low} and high = 0").collect()} for low in range(-(size // 4), 1)]
        assert set().union(*met) == set(range(size)) and all({size - 1, size - 2} <= m for m in met)
        assert pieces.count() <= 2 * size


def test_components_with_a_crowded_node(spark):
    edges = [(5000, k) for k in range(3000)] + [(k, k + 1) for k in range(6000, 6040)] + [(7000, 7000)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in [*range(3000), 5000]} | {k: 6000 for k in range(6000, 6041)}


def test_pipeline_drops_copies_from_80_percent(spark):
    words = [f"w{i}" for i in range(204)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:182] + [f"new{i}" for i in range(22)])), (3, " ".join(["other"] + words[:150]))]
    sets = [shingles(t) for _, t in rows]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85 and len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.8
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_bands_find_pairs_at_any_percentage():
    assert all((1 - (p / 100) ** ROWS_PER_BAND) ** band_count(p) <= 1 / 80_000 for p in range(40, 101))
    assert band_count(85) == 24


@pytest.mark.parametrize("operator", [exact_duplicate_groups, near_duplicate_groups])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).collect() == []
