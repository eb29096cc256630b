"""Gapless surrogate keys computed without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.sources.storage import materialize, run_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def sequence_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: int = 1,
    partitions: int | None = None,
    id_type: str = "int",
) -> DataFrame:
    """Add ids start, start+1, ... without gaps, following ``order``.

    ``order`` must be unique over the rows, so the numbering is deterministic.
    Rows are range-partitioned and sorted on ``order``; each row's position in
    its partition plus the row count of all earlier partitions gives its id.
    The partitioned rows are stored once: two range exchanges of the same rows
    may choose different borders, and positions and counts must agree.
    Only one count per partition reaches the small offsets table, which is
    broadcast: its size is bounded by the partition count.
    """
    spark = df.sparkSession
    n = _partitions(df, partitions)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = (
        materialize(ranged.withColumn("_seq_mid", F.monotonically_increasing_id()), run_folder(spark, "sequence"))
        .withColumn("_seq_part", F.shiftright(F.col("_seq_mid"), _LOCAL_BITS))
        .withColumn("_seq_local", F.col("_seq_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_seq_part")
        .agg(F.count(F.lit(1)).alias("_seq_n"))
        .withColumn("_seq_off", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)))
        .select("_seq_part", "_seq_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(id_col, (F.col("_seq_off") + F.col("_seq_local") + F.lit(start)).cast(id_type))
        .drop("_seq_mid", "_seq_part", "_seq_local", "_seq_off")
    )
