"""Near-duplicate groups by circulant MinHash, confirmed on full shingle sets.

1. Every text becomes its set of distinct five-word shingles. Texts with equal
   sets form one class, so exact copies never meet in the later steps.
2. A class gets its MinHash signature from two permutations only: one scatters
   the shingles, the other is shifted by one place for each further coordinate.
3. Classes that share a band of coordinates form a bucket. Buckets with the same
   members are worked on once. A large bucket is dealt into blocks, so no task holds
   a whole bucket. Each block is compared with itself and with one representative of
   the bucket, so the work grows with the bucket's size and not with its square.
4. Inside a piece of work, sizes of intersections are counted on the full sets; of
   the links found, only those that join the piece's groups are written.
5. Connected components over the links give the groups. In a large bucket whose
   members are then not all in one group, those outside its largest group are
   compared with all others, and the components are formed again.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.components import connected_components
from pitchside.llm.parts import pick_rows, store_by_part
from pitchside.llm.wordhash import mix, shingle_sets
from pitchside.sources.storage import materialize, run_folder

ROWS_PER_BAND = 6
MISSED = 1 / 80_000  # highest probability that a pair at exactly the asked similarity shares no band
BLOCK_MEMBERS = 512
_FEATURES = T.StructType().add("n_shingles", "long").add("class", "binary").add("bands", T.ArrayType(T.LongType()))
_CHUNK = 1 << 15


def _scatter(x: np.ndarray, odd1: int, odd2: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(odd1)
    x ^= x >> np.uint32(15)
    x *= np.uint32(odd2)
    x ^= x >> np.uint32(16)
    return x


def circulant_signature(shingles: np.ndarray, starts: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signatures, one row per set; ``starts`` has each set's first position.

    Coordinate k is the smallest value of the second permutation, shifted
    circularly by k places, over the places that the first permutation gives.
    """
    places = _scatter((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D, 0x846CA68B)
    out = np.empty((len(starts), coordinates), np.uint32)
    for k in range(coordinates):
        out[:, k] = np.minimum.reduceat(_scatter(places + np.uint32(k), 0x21F0AAAD, 0xD35A2D97), starts)
    return out


def band_count(percent: int) -> int:
    """Bands that find pairs at ``percent`` or more; equal sets need one only."""
    differs = 1 - (percent / 100) ** ROWS_PER_BAND
    return math.ceil(math.log(MISSED) / math.log(differs)) if differs > 0 else 1


def _band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.astype(np.uint64).reshape(len(signature), -1, ROWS_PER_BAND)
    key = np.broadcast_to(np.arange(1, rows.shape[1] + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS_PER_BAND):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return key.view(np.int64)


def _features(n_bands: int):
    """Size, class and band keys of each text's shingle set."""

    @F.arrow_udf(_FEATURES)
    def features(texts: pa.Array) -> pa.Array:
        counts, classes, bands, waiting, waiting_at = [], [], [None] * len(texts), [], []

        def sign() -> None:
            if waiting:
                starts = np.cumsum([0, *(len(s) for s in waiting[:-1])])
                for at, keys in zip(waiting_at, _band_keys(circulant_signature(np.concatenate(waiting), starts, n_bands * ROWS_PER_BAND))):
                    bands[at] = keys
                waiting.clear()
                waiting_at.clear()

        held = 0
        for at, shingles in enumerate(shingle_sets(texts)):
            counts.append(len(shingles))
            classes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            if len(shingles):
                waiting.append(shingles)
                waiting_at.append(at)
                held += len(shingles)
                if held > _CHUNK:
                    sign()
                    held = 0
        sign()
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(classes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n_shingles", "class", "bands"],
        )

    return features


@F.arrow_udf(T.BinaryType())
def _full_set(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other.

    Sets are rows of a 0/1 matrix over the shared shingles, which is multiplied
    with itself a slice of columns at a time.
    """
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    column = np.cumsum(np.concatenate(([0], shingles[1:] != shingles[:-1])))
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    if len(column):
        column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1])))
    total = np.zeros((len(sets), len(sets)))
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + width, width))
    for lo, hi in zip(edges[:-1], edges[1:]):
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[owner[lo:hi], column[lo:hi] % width] = 1
        total += matrix @ matrix.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total.astype(np.int64)


def _joining_links(percent: int):
    """Links of one piece of work that join its groups: a star from each group's first member."""

    def run(piece: pa.Table) -> pa.Table:
        names = piece["row_id"].to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in piece["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        common = intersections(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        free = np.ones(len(sets), bool)
        a, b = [], []
        for first in range(len(sets)):
            if not free[first]:
                continue
            free[first] = False
            front = np.array([first])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & free)
                free[front] = False
                a += [names[first]] * len(front)
                b += [names[k] for k in front]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _blocks(size: Column) -> Column:
    return F.ceil(size / BLOCK_MEMBERS).cast("int")


def _members(classes: DataFrame, folder: str) -> DataFrame:
    """``bucket``, its ``size`` and its ``least`` class, and ``row_id`` of each class in it; of buckets with the same classes only one."""
    members = classes.select("row_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(members.join(buckets, "bucket"), f"{folder}/members")
    buckets = (
        members.groupBy("bucket", "size")
        .agg(F.min("row_id").alias("least"), F.bit_xor(F.xxhash64("row_id")).alias("digest"))
        .groupBy("size", "least", "digest")
        .agg(F.min("bucket").alias("bucket"))
    )
    return members.drop("size").join(buckets.drop("digest"), "bucket")


def _first_pieces(members: DataFrame) -> DataFrame:
    """Every block of a bucket, with the bucket's least class in each of them."""
    blocks = _blocks(F.col("size"))
    every = F.sequence(F.lit(0), blocks - 1)
    own = F.array(F.pmod(F.xxhash64("row_id"), blocks).cast("int"))
    return members.select("bucket", "row_id", F.explode(F.when(F.col("row_id") == F.col("least"), every).otherwise(own)).alias("low")).withColumn("high", F.col("low"))


def _further_pieces(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of blocks of large buckets, without those inside the bucket's largest group.

    Members of the largest group are in blocks with negative numbers. Each other
    block meets all blocks, so the pieces are as many as the blocks of the bucket
    times those outside its largest group: none, if all are in one group.
    """
    grouped = members.where(F.col("size") > BLOCK_MEMBERS).join(roots.withColumnRenamed("node", "row_id"), "row_id", "left")
    grouped = grouped.select("bucket", "size", "row_id", F.coalesce("root", "row_id").alias("root"))
    groups = grouped.groupBy("bucket", "size", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = groups.groupBy("bucket", "size").agg(F.max(F.struct("n", "root")).alias("largest")).where("largest.n < size")
    largest = largest.select("bucket", F.col("largest.root").alias("largest"), _blocks(F.col("largest.n")).alias("inner"), _blocks(F.col("size") - F.col("largest.n")).alias("outer"))
    inside, hashed = F.col("root") == F.col("largest"), F.xxhash64("row_id")
    own = F.when(inside, -1 - F.pmod(hashed, "inner")).otherwise(F.pmod(hashed, "outer")).cast("int")
    outer = F.sequence(F.lit(0), F.col("outer") - 1)
    met = F.when(inside, outer).otherwise(F.concat(outer, F.sequence(-F.col("inner"), F.lit(-1))))
    placed = grouped.join(largest, "bucket").select("bucket", "row_id", own.alias("own"), F.explode(met).alias("other"))
    return placed.select("bucket", "row_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _address(row_id: Column) -> tuple[Column, Column]:
    """Part and place of a stored row, from its number."""
    return F.shiftright(row_id, 33).cast("int").alias("part"), row_id.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Each row of ``documents`` with its group of near duplicates.

    Two texts are linked when ``100 * intersection >= percent * union`` of their
    sets of distinct five-word shingles; words are split at ASCII white space and
    A-Z is lower-cased. A text of one to four words is one shingle.

    Returns ``row`` (a struct of the input's columns, whatever their names),
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links, itself included) and ``stays`` (true for one row of each group: the
    smallest ``doc_id``, and the first stored of its repeated rows). Null and
    empty texts have no shingles, are linked with nothing and stay. A null
    ``doc_id`` counts as the largest. An empty table gives an empty result.
    """
    folder = run_folder(documents.sparkSession, "near-duplicates")
    rows = documents.select(F.struct("*").alias("row")).withColumn("f", _features(band_count(percent))("row.text"))
    number = F.monotonically_increasing_id()
    rows = store_by_part(rows.select("row", number.alias("row_id"), *_address(number), "f.*"), "near-duplicate-rows")
    first = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "row_id")
    classes = materialize(
        rows.where("class is not null").groupBy("class").agg(F.min(first).alias("first"), F.first("bands").alias("bands"), F.min("row_id").alias("row_id")),
        f"{folder}/classes",
    )
    members = materialize(_members(classes, folder), f"{folder}/compared")

    def links(pieces: DataFrame) -> DataFrame:
        compared = pieces.select("row_id").distinct().select(*_address(F.col("row_id")))
        texts = pick_rows(rows.select("part", "place", "row_id", F.col("row.text").alias("text")), compared)
        sets = texts.select("row_id", _full_set("text").alias("shingles"))
        return pieces.join(sets, "row_id").groupBy("bucket", "low", "high").applyInArrow(_joining_links(percent), "a bigint, b bigint")

    roots = connected_components(links(materialize(_first_pieces(members), f"{folder}/pieces")))
    further = materialize(_further_pieces(members, roots), f"{folder}/further")
    if not further.isEmpty():
        roots = connected_components(links(further).union(roots))
    named = classes.join(roots.withColumnRenamed("node", "row_id"), "row_id", "left").select("class", "first", F.coalesce("root", "row_id").alias("root"))
    firsts = named.groupBy("root").agg(F.min("first").alias("group_first"))
    groups = named.join(firsts, "root").select("class", "group_first")
    return rows.join(groups, "class", "left").select(
        "row",
        "n_shingles",
        F.when(F.col("class").isNull(), F.col("row.doc_id")).otherwise(F.col("group_first.doc_id")).alias("component_id"),
        (F.col("class").isNull() | (F.col("group_first.row_id") == F.col("row_id"))).alias("stays"),
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with one row of each group of near duplicates (see ``near_duplicate_groups``)."""
    return near_duplicate_groups(documents, percent).where("stays").select("row.*")
