"""Ranking of rows within groups that stays safe when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def top_ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose competition rank (1, 1, 3) by ``value_col`` descending is at most ``k``.

    Ties share a rank, so a group can return more than ``k`` rows. The rank of a
    value is 1 + the number of rows with a larger value, which is computed from
    per-value counts: a map-side combined aggregate, so a hot group never has to
    be sorted in one task. Null values are not ranked.
    """
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_rank_n"))
    )
    higher = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        counts.withColumn(rank_col, (F.coalesce(F.sum("_rank_n").over(higher), F.lit(0)) + 1).cast("int"))
        .where(F.col(rank_col) <= k)
        .drop("_rank_n")
    )
    # At most k qualifying values per group, so this side is usually tiny.
    return df.join(ranks, [*group_cols, value_col])
