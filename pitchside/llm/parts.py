"""Rows stored by the partition that wrote them, so that single rows can be picked without moving the rest.

A stored row is known by ``part`` and ``place``. The table is bucketed by
``part``: a choice of rows travels to it as one bitmap for each part.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.sources.storage import run_folder

BITS_SCHEMA = "part int, bits binary"


def store_by_part(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` (which have an integer ``part``) written to the checkpoint folder, read back bucketed by it."""
    spark = rows.sparkSession
    name = f"stored_rows_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "part")
    writer.option("compression", "zstd").option("path", run_folder(spark, label)).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # an external table: only its name goes, the frame above keeps its files
    return stored


def bits_of(part: pa.ChunkedArray, places: np.ndarray) -> pa.Table:
    """One part's chosen places as a bitmap."""
    bits = np.zeros(int(places.max()) + 1 if len(places) else 0, np.uint8)
    bits[places] = 1
    return pa.table({"part": part.slice(0, 1), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _place_bits(chosen: pa.Table) -> pa.Table:
    return bits_of(chosen["part"], chosen["place"].to_numpy())


def mark_rows(rows: DataFrame, bits: DataFrame, mark: str) -> DataFrame:
    """Stored rows of the parts in ``bits``, with a boolean: is the row's bit set?"""
    byte = F.conv(F.hex(F.expr("substring(bits, cast(place div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(7 - place % 8 as int))")) != 0, F.lit(False))
    return rows.join(bits.hint("shuffle_hash"), "part").withColumn(mark, found).drop("bits")


def pick_rows(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The stored rows whose ``part`` and ``place`` are in ``chosen``."""
    bits = chosen.select("part", "place").groupBy("part").applyInArrow(_place_bits, BITS_SCHEMA)
    return mark_rows(rows, bits, "chosen").where("chosen").drop("chosen")
