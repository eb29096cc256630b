"""Exact duplicates by an exchange of Golomb-coded fingerprints.

1. Each partition stores its rows and, sorted and Golomb-coded, the short
   fingerprints of their texts: one message for each owner of a range of them.
2. Each owner finds the fingerprints that occur more than once and answers every
   message with a bitmap; a partition's bitmaps become one bit for each row.
3. The rows are stored in buckets by partition, so the bits reach them without
   moving a text. Only rows whose bit is set, the suspects, are shuffled.
4. Suspects are grouped by their whole normalised text, which confirms them byte
   by byte; copies are summed up in each task before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.parts import BITS_SCHEMA, bits_of, mark_rows, store_by_part

FINGERPRINT_BITS = 48


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct numbers below 2**63 as Golomb-Rice coded gaps."""
    if not len(values):
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    shift = max(0, int(gaps.mean() * 0.69).bit_length() - 1)
    ends = np.cumsum((gaps >> shift) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(shift - 1, -1, -1)) & 1
    head = np.packbits(unary).tobytes()
    return shift.to_bytes(1, "little") + len(values).to_bytes(4, "little") + len(head).to_bytes(4, "little") + head + np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` was given."""
    if not code:
        return np.zeros(0, np.int64)
    shift, count, size = code[0], int.from_bytes(code[1:5], "little"), int.from_bytes(code[5:9], "little")
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, size, 9)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1) << shift
    if shift:
        bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=9 + size))[: count * shift].reshape(count, shift)
        gaps += bits @ (1 << np.arange(shift - 1, -1, -1))
    return np.cumsum(gaps + 1) - 1


_COLUMNS = {"place": "long", "digest": "binary", "owner": "integer", "code": "binary", "repeated": "binary", "places": "binary", "counts": "binary"}


def _records(part: int, row: pa.Array, **columns) -> pa.RecordBatch:
    """Stored records: rows have place and digest, messages the other columns."""
    types = {"long": pa.int64(), "integer": pa.int32(), "binary": pa.binary()}
    arrays = [pa.array(columns.get(name, [None] * len(row)), types[kind]) for name, kind in _COLUMNS.items()]
    return pa.RecordBatch.from_arrays([row, pa.array([part] * len(row), pa.int32()), *arrays], ["row", "part", *_COLUMNS])


def _fingerprint_rows(text_at: int, owners: int):
    """Rows with their place and digest and, after a partition's last row, its messages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, prints, row_type = TaskContext.get().partitionId(), 0, [], None
        for batch in batches:
            row, row_type = batch.column(0), batch.column(0).type
            texts = pc.ascii_lower(pc.fill_null(pc.struct_field(row, [text_at]), ""))
            digests = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
            prints += [int.from_bytes(d[: FINGERPRINT_BITS // 8], "big") for d in digests]
            yield _records(part, row, place=np.arange(seen, seen + len(row)), digest=digests)
            seen += len(row)
        if not seen:
            return
        order = np.argsort(prints, kind="stable")
        distinct, first, count = np.unique(np.array(prints)[order], return_index=True, return_counts=True)
        owner = (distinct >> FINGERPRINT_BITS - 32) * owners >> 32
        cuts = [*np.flatnonzero(np.diff(owner, prepend=-1)), len(distinct)]
        spans, first = list(zip(cuts[:-1], cuts[1:])), np.append(first, seen)
        yield _records(
            part,
            pa.nulls(len(spans), row_type),
            owner=[owner[a] for a, _ in spans],
            code=[golomb_encode(distinct[a:b]) for a, b in spans],
            repeated=[np.packbits(count[a:b] > 1).tobytes() for a, b in spans],
            places=[order[first[a] : first[b]].astype(np.int32).tobytes() for a, b in spans],
            counts=[count[a:b].astype(np.int32).tobytes() for a, b in spans],
        )

    return run


def _answer(messages: pa.Table) -> pa.Table:
    """An owner's bitmaps: for each message, which of its fingerprints occur elsewhere or twice."""
    codes = [golomb_decode(c) for c in messages["code"].to_pylist()]
    repeated = [_bits(r, len(c)) for r, c in zip(messages["repeated"].to_pylist(), codes)]
    _, at, count = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    found = (count > 1)[at] | np.concatenate(repeated)
    bitmaps = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum([len(c) for c in codes])[:-1])]
    return pa.table({"part": messages["part"], "owner": messages["owner"], "bitmap": pa.array(bitmaps, pa.binary())})


def _bits(code: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(code, np.uint8))[:count].astype(bool)


def _row_bits(answers: pa.Table) -> pa.Table:
    """A partition's answers as one bit for each of its rows, up to the last suspect."""
    suspects = []
    for bitmap, places, counts in zip(*(answers[c].to_pylist() for c in ("bitmap", "places", "counts"))):
        counts = np.frombuffer(counts, np.int32)
        suspects.append(np.frombuffer(places, np.int32)[np.repeat(_bits(bitmap, len(counts)), counts)])
    return bits_of(answers["part"], np.concatenate(suspects))


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty, so empty texts form one group. Returns ``row`` (a struct of the
    input's columns, whatever their names), ``text_sha256`` of the normalised
    text, ``group_size``, ``keep_id`` and ``stays``. Of each group the row with
    the largest ``doc_id`` stays; of its repeated rows, one. A null ``doc_id``
    counts as the smallest. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    owners = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    whole = documents.select(F.struct("*").alias("row"))
    schema = T.StructType().add("row", whole.schema["row"].dataType).add("part", "integer")
    for column, kind in _COLUMNS.items():
        schema = schema.add(column, kind)
    records = whole.mapInArrow(_fingerprint_rows(documents.columns.index("text"), owners), schema)
    stored = store_by_part(records, "exact-duplicates")

    messages = stored.where("code is not null")
    answers = messages.select("part", "owner", "code", "repeated").groupBy("owner").applyInArrow(_answer, "part int, owner int, bitmap binary")
    bits = answers.join(messages.select("part", "owner", "places", "counts"), ["part", "owner"]).groupBy("part").applyInArrow(_row_bits, BITS_SCHEMA)
    rows = mark_rows(stored.where("digest is not null").select("row", "part", "place", "digest"), bits, "suspect")

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.coalesce("row.text", F.lit("")), capitals, capitals.lower())
    groups = (
        rows.where("suspect")
        .groupBy("digest", text.alias("text"))
        .agg(F.max(F.struct("row.doc_id", "part", "place")).alias("best"), F.count(F.lit(1)).alias("size"))
        .groupBy("digest")
        .agg(F.max("best").alias("best"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("texts"))
        .withColumn("size", F.when(F.col("texts") == 1, F.col("size")).otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("bigint")))
    )
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    alone = rows.where("not suspect").select("row", digest, F.lit(1).cast("bigint").alias("group_size"), F.col("row.doc_id").alias("keep_id"), F.lit(True).alias("stays"))
    copies = rows.where("suspect").join(groups, "digest")
    stays = (F.col("best.part") == F.col("part")) & (F.col("best.place") == F.col("place"))
    return alone.union(copies.select("row", digest, "size", F.col("best.doc_id"), stays))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts (see ``exact_duplicate_groups``)."""
    return exact_duplicate_groups(documents).where("stays").select("row.*")
