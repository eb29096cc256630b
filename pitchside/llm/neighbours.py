"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector is projected on a few random normal directions, and each projection is cut into slots of
equal width at random offsets: vectors whose slots all agree share a bucket. A query visits its own
bucket and then perturbed ones, whose slots lie one step aside, in the order of their estimated
success: the closer the query is to the borders that must be crossed, the earlier the bucket comes.
What the tables find is merged and ranked by exact inner products.

The largest inner product is turned into the smallest distance by one more coordinate, which brings all
vectors to the length of the longest. How many buckets a query visits is measured, not guessed: for a
bounded sample of queries the true neighbours are found among all rows, and the number of probes is the
smallest that reaches the wanted share of them. If none does, the tables get fewer directions, down to
none, where all vectors share one bucket and the search is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.joins import broadcast_if_small
from pitchside.sources.storage import materialize, run_folder

TABLES = 2
SLOT_WIDTH = 2.5  # in standard deviations of the sampled projections
BUCKET_VECTORS = 64  # vectors for each bucket that the number of directions aims at
MOST_PROBES = 1024
FITTED_VECTORS, FITTED_QUERIES = 4096, 128
FITTED_RECALL = 0.95
BLOCK_VECTORS, BLOCK_QUERIES = 32768, 1024
_VECTORS_AT_ONCE = 4096


@dataclass
class Index:
    """Random directions with their slots, for all tables, and the probes that a query makes in each."""

    directions: np.ndarray  # coordinates x (tables * functions), in units of the slot width
    offsets: np.ndarray
    factors: np.ndarray  # of the slots of a table in its bucket's number
    sets: np.ndarray  # probes x (2 * functions): which of the sorted borders each probe crosses
    longest: float
    blocks: int

    def slots(self, vectors: np.ndarray) -> np.ndarray:
        """Positions along each direction, tables x vectors x functions."""
        at = vectors @ self.directions + self.offsets
        return at.reshape(len(vectors), TABLES, -1).transpose(1, 0, 2)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table."""
        squares = np.einsum("ij,ij->i", vectors, vectors) / self.longest**2
        filled = np.column_stack([vectors / self.longest, np.sqrt(np.maximum(1 - squares, 0))])
        return np.floor(self.slots(filled)).astype(np.int64) @ self.factors

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Buckets that each query visits in each table, in estimated order of success."""
        filled = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
        at = self.slots(filled)
        own = np.floor(at)
        borders = np.concatenate([at - own, own + 1 - at], axis=2)
        steps = np.concatenate([-self.factors, self.factors])[np.argsort(borders, axis=2, kind="stable")]
        return (own.astype(np.int64) @ self.factors)[..., None] + steps @ self.sets.T


def probe_sets(functions: int, most: int) -> np.ndarray:
    """The ``most`` likeliest sets of border crossings, over borders sorted by distance.

    Distances are replaced by their expected squares, so the order is the same for all queries. The two
    borders of one slot stand at mirrored places and are never crossed together.
    """
    n = 2 * functions
    near = [(j + 1) * (j + 2) / (4 * (functions + 1) * (functions + 2)) for j in range(functions)]
    far = [1 - (n - j) / (functions + 1) + (n - j) * (n - j + 1) / (4 * (functions + 1) * (functions + 2)) for j in range(functions, n)]
    cost = near + far
    rows, heap = [np.zeros(n, np.int64)], [(cost[0], (0,))] if n else []
    while heap and len(rows) < most:
        total, crossed = heapq.heappop(heap)
        if len({min(j, n - 1 - j) for j in crossed}) == len(crossed):
            rows.append(np.isin(np.arange(n), crossed).astype(np.int64))
        last = crossed[-1]
        if last + 1 < n:
            heapq.heappush(heap, (total + cost[last + 1], (*crossed, last + 1)))
            heapq.heappush(heap, (total + cost[last + 1] - cost[last], (*crossed[:-1], last + 1)))
    return np.array(rows)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _draw_index(sample: np.ndarray, longest: float, vectors: int, functions: int) -> Index:
    rng = np.random.default_rng(71)
    directions = rng.standard_normal((sample.shape[1] + 1, TABLES * functions))
    index = Index(directions, rng.random(TABLES * functions), rng.integers(1, 2**62, functions), probe_sets(functions, MOST_PROBES), longest, max(1, vectors // BLOCK_VECTORS))
    if functions:
        spread = np.std((sample / longest) @ directions[:-1], axis=0).mean()
        index.directions = directions / (SLOT_WIDTH * (spread or 1))
    return index


def _nearest_in_batch(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's scores and places of its ``k`` best rows, itself left out."""
    scores = queries @ vectors.T
    scores[keys[:, None] == ids] = -np.inf
    best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
    return np.take_along_axis(scores, best, 1), best


def _needed_probes(vectors: DataFrame, queries: np.ndarray, keys: np.ndarray, index: Index, k: int) -> int | None:
    """Probes that find the wanted share of the true neighbours of ``queries``; None if there are too few."""
    visited = index.probes(queries)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = _matrix(batch["vector"])
            scores, best = _nearest_in_batch(rows, batch["vec_id"].to_numpy(), queries, keys, k)
            first = np.full(best.shape, MOST_PROBES)
            for probes, buckets in zip(visited, index.buckets(rows)):
                for column in range(best.shape[1]):
                    hits = probes == buckets[best[:, column], None]
                    first[:, column] = np.minimum(first[:, column], np.where(hits.any(1), hits.argmax(1), MOST_PROBES))
            query = np.repeat(np.arange(len(queries)), best.shape[1])
            columns = [pa.array(query, pa.int32()), pa.array(scores.ravel()), pa.array(first.ravel(), pa.int32())]
            yield pa.record_batch(columns, ["query", "score", "probe"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    pairs = vectors.select("vec_id", "vector").mapInArrow(places, "query int, score double, probe int")
    true = pairs.where(F.col("score") > float("-inf")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    counts = sorted(map(tuple, true.groupBy("probe").count().collect()))
    wanted, found = FITTED_RECALL * sum(n for _, n in counts), 0
    for probe, n in counts:
        found += n
        if found >= wanted:
            return probe + 1 if probe < MOST_PROBES else None
    return 1


def fit_index(vectors: DataFrame, queries: DataFrame, k: int) -> Index:
    """Directions fitted to at most ``FITTED_VECTORS`` vectors, and probes to at most ``FITTED_QUERIES`` queries."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    n, longest = vectors.agg(F.count(F.lit(1)), F.max(length)).first()
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(FITTED_VECTORS).select("vector").toArrow()
    asked = queries.orderBy(F.xxhash64("query_id")).limit(FITTED_QUERIES).toArrow()
    functions = max(0, round(0.75 * math.log2(n / BUCKET_VECTORS)))
    while True:
        index = _draw_index(_matrix(sample["vector"]), longest, n, functions)
        probes = _needed_probes(vectors, _matrix(asked["vector"]), asked["query_id"].to_numpy(), index, k)
        if probes:
            index.sets = index.sets[:probes]
            return index
        functions -= min(functions, 2)


def _block(buckets: np.ndarray, blocks: int) -> np.ndarray:
    return ((buckets * np.int64(0x5851F42D4C957F2D)) >> np.int64(33)) % blocks


def _placed_vectors(vectors: DataFrame, index: Index, vector_type: str) -> DataFrame:
    """Every vector once for each table, with its bucket and the block that holds the bucket."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, buckets in enumerate(index.buckets(_matrix(batch["vector"])) if len(batch) else ()):
                columns = [pa.array(np.full(len(batch), table, np.int32)), pa.array(_block(buckets, index.blocks)), batch["vec_id"], batch["vector"], pa.array(buckets)]
                yield pa.record_batch(columns, ["hash_table", "block", "vec_id", "vector", "bucket"])

    return vectors.select("vec_id", "vector").mapInArrow(place, f"hash_table int, block long, vec_id long, vector {vector_type}, bucket long")


def _visits(queries: DataFrame, index: Index, vector_type: str) -> DataFrame:
    """One row for each block that a query visits, with the buckets it visits there."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                for table, probes in enumerate(index.probes(_matrix(part["vector"]))):
                    block = _block(probes, index.blocks)
                    order = np.argsort(block, axis=1, kind="stable")
                    block, probes = np.take_along_axis(block, order, 1), np.take_along_axis(probes, order, 1)
                    opens = np.ones(block.shape, bool)
                    opens[:, 1:] = block[:, 1:] != block[:, :-1]
                    starts = np.flatnonzero(opens)
                    rows = pa.array(starts // block.shape[1])
                    buckets = pa.ListArray.from_arrays(pa.array(np.append(starts, block.size), pa.int32()), pa.array(probes.ravel()))
                    columns = [pa.array(np.full(len(starts), table, np.int32)), pa.array(block.ravel()[starts]), part["query_id"].take(rows), part["vector"].take(rows), buckets]
                    yield pa.record_batch(columns, ["hash_table", "block", "query_id", "vector", "buckets"])

    return queries.select("query_id", "vector").mapInArrow(visit, f"hash_table int, block long, query_id long, vector {vector_type}, buckets array<long>")


def _best(scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and exact inner product of each row's ``k`` best scores, and of what ties with them."""
    place = min(k, scores.shape[1]) - 1
    least = -np.partition(-scores, place, axis=1)[:, place, None]
    margin = 1e-9 * np.abs(np.where(least > -np.inf, least, 0))
    rows, columns = np.nonzero((scores > -np.inf) & (scores >= least - margin))
    parts = [(queries[rows[i : i + 65536]] * vectors[columns[i : i + 65536]]).sum(axis=1) for i in range(0, len(rows), 65536)]
    return rows, columns, np.concatenate([np.zeros(0), *parts])


def _rank_block(visits: pa.Table, placed: pa.Table, k: int) -> pa.Table:
    """Each visiting query's ``k`` nearest vectors among those of its buckets, by exact inner products."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(visits) or not len(placed):
        return schema.empty_table()
    placed = placed.sort_by("bucket")
    vectors, ids, queries = _matrix(placed["vector"]), placed["vec_id"].to_numpy(), _matrix(visits["vector"])
    known, starts = np.unique(placed["bucket"].to_numpy(), return_index=True)
    ends = np.append(starts[1:], len(ids))
    lists = visits["buckets"].combine_chunks()
    asked = lists.flatten().to_numpy()
    visitors = np.repeat(np.arange(len(visits)), lists.value_lengths().to_numpy())
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    hit = known[at] == asked
    order = np.argsort(at[hit], kind="stable")
    at, visitors = at[hit][order], visitors[hit][order]
    visited, first = np.unique(at, return_index=True)
    of_bucket = list(zip(starts[visited], ends[visited], np.split(visitors, first[1:])))
    found = []
    for left in range(0, len(ids), _VECTORS_AT_ONCE):
        right = min(left + _VECTORS_AT_ONCE, len(ids))
        scores = np.full((len(visits), right - left), -np.inf)
        for start, end, rows in of_bucket:
            if start < right and end > left:
                start, end = max(start, left), min(end, right)
                scores[rows, start - left : end - left] = queries[rows] @ vectors[start:end].T
        rows, columns, exact = _best(scores, queries, vectors[left:right], k)
        found.append((rows, ids[columns + left], exact))
    rows, near, exact = map(np.concatenate, zip(*found))
    order = np.lexsort((near, -exact, rows))
    rows, near, exact = rows[order], near[order], exact[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return pa.table([visits["query_id"].take(pa.array(rows[keep])), pa.array(near[keep]), pa.array(exact[keep])], schema=schema)


def _split_blocks(placed: DataFrame, visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides dealt to parts of blocks, so that neither a crowded bucket nor one with many visitors grows a task.

    Every part of a block's vectors meets every part of its visitors.
    """
    key = ["hash_table", "block"]
    vector_parts = placed.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("vector_parts"))
    query_parts = visits.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_parts"))
    parts = broadcast_if_small(materialize(vector_parts.join(query_parts, key), run_folder(placed.sparkSession, "neighbour-blocks")))

    def all_of(parts: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    one_of = lambda column, parts: F.pmod(F.xxhash64(column), F.col(parts)).cast("int")
    placed = placed.join(parts, key).withColumn("vector_part", one_of("vec_id", "vector_parts")).withColumn("query_part", all_of("query_parts"))
    visits = visits.join(parts, key).withColumn("query_part", one_of("query_id", "query_parts")).withColumn("vector_part", all_of("vector_parts"))
    return placed.drop("vector_parts", "query_parts"), visits.drop("vector_parts", "query_parts")


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col(vector).isNotNull()).where(finite & F.exists(vector, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner products found for each query, nearest first.

    ``vectors`` has ``vec_id`` (long, unique) and ``vector``; ``queries`` has ``query_id`` and ``vector``,
    an array of the same type. Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id. A query is no neighbour of its own id, and gets all
    others if there are ``k`` or fewer. Vectors that ``usable_vectors`` leaves out take no part, nor do
    those whose length is not the most frequent one. Other columns are ignored; an empty input gives no rows.

    Equal vectors are searched once. Of each group only the ``k + 1`` smallest ids can be among the
    nearest, so the rest need not be looked at, however large the group is.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "neighbours")
    vectors = usable_vectors(vectors.select("vec_id", "vector"), "vector")
    queries = usable_vectors(queries.select("query_id", "vector"), "vector")
    common = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else 0
    vectors, queries = vectors.where(F.size("vector") == size), queries.where(F.size("vector") == size)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = vectors.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector")
    distinct = copies.agg(F.min("vec_id").alias("vec_id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = materialize(distinct, f"{folder}/vectors")
    asked = materialize(queries.groupBy("vector").agg(F.min("query_id").alias("query_id")), f"{folder}/queries")
    if asked.isEmpty() or distinct.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    index = fit_index(distinct, asked, k)
    vector_type = distinct.schema["vector"].dataType.simpleString()
    placed, visits = _split_blocks(_placed_vectors(distinct, index, vector_type), _visits(asked, index, vector_type))
    key = ["hash_table", "block", "vector_part", "query_part"]

    def rank(visits: pa.Table, placed: pa.Table) -> pa.Table:
        return _rank_block(visits, placed, k + 1)

    pairs = visits.groupBy(key).cogroup(placed.groupBy(key)).applyInArrow(rank, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    found = best.join(distinct.select("vec_id", "ids"), "vec_id").select("query_id", "score", F.explode("ids").alias("vec_id"))
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    lists = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    answers = queries.join(asked.withColumnRenamed("query_id", "first_id"), "vector").join(lists.withColumnRenamed("query_id", "first_id"), "first_id")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = answers.select("query_id", F.posexplode(others).alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "found.vec_id", "found.score")
