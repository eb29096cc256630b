"""Substring (containment) matching between two sets of names.

A theta join on ``instr(a, b) > 0`` is quadratic. The pairs are found with an
exact k-gram blocking join instead: every substring of length k of the contained
text occurs in the containing text, so the two sides are equi-joined on the
rarest k-gram of the contained text and the candidates are then checked with
``instr``.

Empty texts never match (callers turn blank names into nulls beforehand).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _grams(text: Column, m: int) -> Column:
    """All substrings of length m (empty array when the text is shorter)."""
    n = F.length(text)
    return F.when(
        n >= m,
        F.transform(F.sequence(F.lit(1), n - m + 1), lambda i: F.substring(text, i, m)),
    ).otherwise(F.array().cast("array<string>"))


def _blocked_pairs(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Pairs (o_key, i_key) with i_text inside o_text, via k-gram blocking."""
    all_grams = F.array_distinct(F.flatten(F.array(*[_grams(F.col("o_text"), m) for m in range(1, GRAM + 1)])))
    outer_grams = outer.select("o_key", "o_text", F.explode(all_grams).alias("g"))
    freq = outer_grams.groupBy("g").agg(F.count(F.lit(1)).alias("g_n"))
    key_grams = F.when(F.length("i_text") >= GRAM, _grams(F.col("i_text"), GRAM)).otherwise(F.array(F.col("i_text")))
    inner_grams = inner.select("i_key", "i_text", F.explode(key_grams).alias("g"))
    rarest = (
        inner_grams.join(freq, "g", "left")
        .groupBy("i_key", "i_text")
        .agg(F.min_by("g", F.coalesce(F.col("g_n"), F.lit(0))).alias("g"))
    )
    return (
        rarest.join(outer_grams, "g")
        .where(F.instr(F.col("o_text"), F.col("i_text")) > 0)
        .select("o_key", "i_key")
        .distinct()
    )


def contained_pairs(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Pairs (o_key, i_key) where inner's ``i_text`` occurs inside outer's ``o_text``.

    ``outer`` has columns o_key, o_text; ``inner`` has i_key, i_text.
    """
    return _blocked_pairs(outer.where(F.length("o_text") > 0), inner.where(F.length("i_text") > 0))


def overlapping_pairs(names: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (o_key, i_key) where either text contains the other.

    ``names`` has o_key, o_text; ``members`` has i_key, i_text.
    """
    forward = contained_pairs(names, members)
    backward = contained_pairs(
        members.select(F.col("i_key").alias("o_key"), F.col("i_text").alias("o_text")),
        names.select(F.col("o_key").alias("i_key"), F.col("o_text").alias("i_text")),
    ).select(F.col("i_key").alias("o_key"), F.col("o_key").alias("i_key"))
    return forward.unionByName(backward).distinct()
