"""Joins whose strategy depends on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most text bytes of rows that are sent to every executor.
BROADCAST_BYTES = 32 << 20


def fits(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when the rows of ``df``, written as JSON, have at most ``max_bytes`` bytes.

    A distributed sum: only one number per partition is gathered.
    """
    size = F.octet_length(F.to_json(F.struct("*"))).cast("bigint")
    return (df.agg(F.sum(size).alias("n")).first()["n"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is within ``max_bytes``.

    Larger inputs are left to a shuffle join, where adaptive execution can still
    pick a broadcast at run time and split skewed partitions.
    """
    return F.broadcast(df) if fits(df, max_bytes) else df
