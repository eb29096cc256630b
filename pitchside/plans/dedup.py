"""Repeated match ids in the staged feed: reporting copies and keeping the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources import feed, storage

_PAYLOAD = tuple(c for c in feed.STAGED_COLUMNS if c not in ("source_file", "line_no"))


def duplicate_match_ids(staged: DataFrame) -> DataFrame:
    """Ids on two or more staged rows: copies, files, and whether all copies agree.

    Agreement is tested as min(row) <=> max(row) over the payload columns, a
    constant-memory aggregate that combines map-side.
    """
    payload = F.struct(*_PAYLOAD)
    agg = staged.where(F.col("id_match").isNotNull()).groupBy("id_match").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("source_file").alias("files"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    return agg.where(F.col("occurrences") >= 2).select(
        "id_match",
        F.col("occurrences").cast("bigint"),
        F.col("files").cast("bigint"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def latest_rows(staged: DataFrame) -> DataFrame:
    """One row per non-null id: the copy with the greatest source_file, then line_no."""
    row = F.struct(*feed.STAGED_COLUMNS)
    return (
        staged.where(F.col("id_match").isNotNull())
        .groupBy("id_match")
        .agg(F.max(row).alias("_r"))
        .select([F.col(f"_r.{c}").alias(c) for c in feed.STAGED_COLUMNS])
    )


def merge_latest(spark: SparkSession, staged: DataFrame, table_path: str) -> DataFrame:
    """Merge staged rows into the stored latest-row table by id_match.

    The table is kept as numbered versions; a merge reads the newest version,
    keeps the latest copy per id over it and the new rows, and writes the next
    version. Merging the same rows again leaves the same content. A version that
    a stopped run left incomplete is never read.
    """
    versions = sorted(
        int(name.split("=", 1)[1])
        for name, is_dir in storage.list_entries(spark, table_path)
        if is_dir and name.startswith("version=")
    )
    incoming = staged.select(*feed.STAGED_COLUMNS)
    complete = [v for v in versions if storage.is_complete(spark, f"{table_path}/version={v}")]
    if complete:
        current = spark.read.parquet(f"{table_path}/version={complete[-1]}")
        incoming = current.select(*feed.STAGED_COLUMNS).unionByName(incoming)
    nxt = f"{table_path}/version={(versions[-1] + 1) if versions else 1}"
    storage.write_parquet(latest_rows(incoming), nxt)
    return spark.read.parquet(nxt).select(*feed.STAGED_COLUMNS)
