from pyspark.sql import functions as F

from pitchside.operators.keys import sequence_ids
from pitchside.operators.ranking import top_ranked


def test_sequence_ids_are_gapless_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"))
    want = {k: i + 1 for i, k in enumerate(sorted(r.k for r in df.collect()))}
    for parts in (1, 3, 16):
        got = {r.k: r.n for r in sequence_ids(df, ["k"], "n", partitions=parts).collect()}
        assert got == want


def test_sequence_ids_of_wide_rows(spark):
    """Columns outside the order, and more rows than a range partitioning samples."""
    df = spark.range(0, 30_000).select((F.col("id") * 7919 % 30_011).alias("k"), F.repeat(F.lit("x"), F.col("id") % 50).alias("other"))
    rows = sequence_ids(df, ["k"], "n", partitions=8).orderBy("k").collect()
    assert [r.n for r in rows] == list(range(1, 30_001))


def test_top_ranked_matches_brute_force(spark):
    rows = [(s, g) for s in range(3) for g in [5, 5, 3, 9, 1, 3, 9, 0][: 4 + s]]
    df = spark.createDataFrame(rows, "s int, g int")
    got = sorted((r.s, r.g, r.rank) for r in top_ranked(df, ["s"], "g", 3).collect())
    want = []
    for s in range(3):
        gs = [g for ss, g in rows if ss == s]
        for g in gs:
            rank = 1 + sum(1 for x in gs if x > g)
            if rank <= 3:
                want.append((s, g, rank))
    assert got == sorted(want)


def test_running_window_splits_a_hot_key_exactly(spark):
    from pitchside.plans.reports import running_window_sum

    # One key holds most rows, so it spans many range partitions.
    rows = [(0 if i % 4 else 1 + i % 3, i, (i * 37) % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        for j, (t, v) in enumerate(seq):
            window = seq[max(0, j - 4): j + 1]
            want[(k, t)] = (sum(x for _, x in window), len(window))
    for parts in (1, 7, 40):
        got = running_window_sum(df, "k", ["t"], "v", 5, partitions=parts).collect()
        assert {(r.k, r.t): (r.window_sum, r.window_rows) for r in got} == want


def test_running_window_with_two_key_columns_and_null_key_parts(spark):
    from pitchside.plans.reports import running_window_sum

    # A hot (team, season) pair, other pairs, and rows whose season is unknown.
    rows = [(7, None if i % 11 == 0 else (1 if i % 3 else 2), i, i % 4) for i in range(1500)]
    rows += [(8, 1, i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "team int, season int, t int, v int")
    want = {}
    for key in {(a, b) for a, b, _, _ in rows}:
        seq = sorted((t, v) for a, b, t, v in rows if (a, b) == key)
        for j, (t, v) in enumerate(seq):
            window = seq[max(0, j - 4): j + 1]
            want[(key[0], t)] = (sum(x for _, x in window), len(window))
    for parts in (1, 9, 60):
        got = running_window_sum(df, ["team", "season"], ["t"], "v", 5, partitions=parts).collect()
        assert {(r.team, r.t): (r.window_sum, r.window_rows) for r in got} == want


def test_running_total_matches_brute_force_over_hot_and_null_keys(spark):
    from pitchside.plans.reports import running_total

    # One hot key spanning many range partitions, small keys, and a null key part.
    rows = [(1 if i % 5 else 2, None if i % 13 == 0 else 7, i, i % 3, (i * 7) % 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b int, t int, x int, y int")
    want = {}
    for key in {(a, b) for a, b, _, _, _ in rows}:
        sx = sy = 0
        for a, b, t, x, y in sorted(r for r in rows if (r[0], r[1]) == key):
            sx, sy = sx + x, sy + y
            want[t] = (sx, sy)
    for parts in (1, 6, 50):
        got = running_total(df, ["a", "b"], ["t"], ["x", "y"], partitions=parts).collect()
        assert len(got) == len(rows)
        assert {r.t: (r.total_x, r.total_y) for r in got} == want
