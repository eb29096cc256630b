"""Pairs of texts that are at most one edit apart, without comparing all pairs.

Texts that differ by one replaced character are equal once that position is removed from both; if one has
a character more, removing it gives the other. So texts meet in equi-joins on what is left of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_each_character(text: Column) -> Column:
    """The text once for each position, with the character there removed."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.transform(F.sequence(F.lit(1), F.length(text)), cut)


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Unordered pairs ``a``, ``b`` of different texts of which one becomes the other by one edit.

    An edit inserts, deletes or replaces one code point. ``texts`` has a column ``text``; null is no text,
    repeated texts count once.
    """
    distinct = texts.select("text").where(F.col("text").isNotNull()).distinct()
    some = distinct.where(F.length("text") > 0)
    longer = some.select(F.col("text").alias("a"), F.explode(F.array_distinct(_without_each_character(F.col("text")))).alias("text"))
    inserted = longer.join(distinct, "text").select("a", F.col("text").alias("b"))
    cut = some.select("text", F.posexplode(_without_each_character(F.col("text"))).alias("position", "rest"))
    replaced = (
        cut.withColumnRenamed("text", "a").join(cut.withColumnRenamed("text", "b"), ["position", "rest"]).where("a < b").select("a", "b")
    )
    return inserted.unionByName(replaced)
