"""Rule-based quality filter with perplexity bands from an n-gram language model.

The model is a modified Kneser-Ney model of order five over the bytes of all
different texts, each counted once however many copies it has. Spark counts the n-grams and works out their probabilities, so the model
grows with the corpus and is never held in one place:

1. Rows are stored in runs. Each run's n-grams are counted before any shuffle.
2. The counts of all runs, and from them those of the lower orders, are tables;
   joins of each order with the next lower one give the probabilities.
3. Each run gets the probabilities of its own n-grams as two sorted arrays, and
   scores its texts where they are stored.

Each language has its own lower and upper band of perplexity, taken from all of
its different texts: text far less predictable than the language's usual text is noise,
text far more predictable is repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.parts import store_by_part
from pitchside.llm.wordhash import column_bytes, mix, window_hashes, word_blocks
from pitchside.sources.storage import materialize, run_folder

ORDER = 5
RUN_BYTES = 1 << 25  # of text; a run ends with the row that reaches them
ROW_BYTES = 1 << 11  # counted for each row at least, so that runs of short texts are bounded too
WINDOW = 8
BAND_SPREADS = 2.0  # allowed distance from a language's median, in half interquartile ranges
LENGTH_NOISE = 2.0  # further allowance for short texts: this over the square root of their n-grams
_COUNTED_BYTES = 1 << 22

_IS_SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = np.arange(256) & 0xC0 != 0x80


@F.arrow_udf(T.LongType())
def _run_numbers(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Numbers the runs of a partition, given the bytes of each row."""
    held = 0
    for batch in sizes:
        ends = held + np.cumsum(batch.to_numpy(zero_copy_only=False).astype(np.int64))
        yield pa.array(np.concatenate(([held], ends))[:-1] // RUN_BYTES)
        held = int(ends[-1]) if len(ends) else held


def ngram_codes(data: np.ndarray) -> np.ndarray:
    """All n-grams of a run of bytes as numbers; the last byte has the lowest digits."""
    n = max(len(data) - ORDER + 1, 0)
    codes = np.zeros(n, np.int64)
    for k in range(ORDER):
        codes = codes << 8 | data[k : k + n]
    return codes


def _code_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """The n-grams of whole texts, about ``_COUNTED_BYTES`` at a time."""
    data, offsets = column_bytes(texts)
    waiting, held = [], 0
    for a, b in zip(offsets[:-1], offsets[1:]):
        waiting.append(ngram_codes(data[a:b]))
        held += b - a
        if held > _COUNTED_BYTES:
            yield np.concatenate(waiting)
            waiting, held = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _count_ngrams(run: pa.Table, firsts: pa.Table) -> pa.Table:
    """A run's different n-grams with their counts in the rows of ``firsts``; those of other rows alone have count 0."""
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.isin(run["row_id"].to_numpy(), firsts["row_id"].to_numpy())
    for counted in (True, False):
        for block in _code_blocks(run["text"].filter(pa.array(first == counted)).combine_chunks()):
            more, times = np.unique(block, return_counts=True)
            codes, at = np.unique(np.concatenate((codes, more)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, times * counted)), len(codes)).astype(np.int64)
    return pa.table({"part": pa.array(np.full(len(codes), run["part"][0].as_py()), pa.int64()), "code": codes, "count": counts})


def _discount(counts: DataFrame) -> F.Column:
    """The modified Kneser-Ney discount of each count: one for 1, for 2, and from 3 on."""
    found = dict(counts.where("count < 5").groupBy("count").agg(F.count(F.lit(1))).collect())
    n1, n2, n3, n4 = (max(found.get(k, 0), 1) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    one, two, more = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.85]).tolist()
    return F.when(F.col("count") == 1, one).when(F.col("count") == 2, two).otherwise(more)


def ngram_model(seen: DataFrame) -> DataFrame:
    """``code``, ``count``, ``p`` and ``backoff`` of each n-gram in ``seen`` (``code``, ``count``; codes may repeat).

    ``p`` is the last byte's probability after the others, and ``backoff`` the
    part of it that comes from lower orders. The counts of a lower order are
    those of different left neighbours. A context has at most 256 successors and
    an n-gram as many left neighbours, so no key of these tables is hot.
    """
    folder = run_folder(seen.sparkSession, "ngram-counts")
    orders = [materialize(seen.groupBy("code").agg(F.sum("count").alias("count")), f"{folder}/{ORDER}")]
    for size in range(ORDER - 1, 0, -1):
        ending = (F.col("code") % 256**size).alias("code")
        orders.append(materialize(orders[-1].groupBy(ending).agg(F.count(F.lit(1)).alias("count")), f"{folder}/{size}"))
    model = None
    for size, counts in enumerate(reversed(orders), 1):
        context = Window.partitionBy(F.shiftright("code", 8))
        rows = counts.withColumn("discount", _discount(counts)).withColumn("total", F.sum("count").over(context)).withColumn("left", F.sum("discount").over(context))
        if model is None:
            rows = rows.withColumn("lower", F.lit(1 / 256))
        else:
            lower = model.select(F.col("code").alias("ending"), F.col("p").alias("lower"))
            rows = rows.withColumn("ending", F.col("code") % 256 ** (size - 1)).join(lower, "ending")
        backoff = F.col("left") / F.col("total") * F.col("lower")
        model = rows.select("code", "count", ((F.col("count") - F.col("discount")) / F.col("total") + backoff).alias("p"), backoff.alias("backoff"))
    return model


@dataclass
class NgramScores:
    """Log probabilities of n-grams, by sorted code."""

    codes: np.ndarray
    log_probabilities: np.ndarray

    def mean(self, codes: np.ndarray) -> float:
        """Of a text's n-grams, all of which must be known; NaN if it has none."""
        return float(self.log_probabilities[np.searchsorted(self.codes, codes)].mean()) if len(codes) else float("nan")


def repeated_window_words(block) -> np.ndarray:
    """For each word of a block, whether an 8-word window that its text has twice or more covers it."""
    hashes, runs = window_hashes(block, WINDOW)
    covered = np.zeros(len(block.hashes) + 1, np.int64)
    if len(hashes):
        counts = np.diff(runs)
        text = np.repeat(np.arange(block.texts()), counts)
        _, at, times = np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
        first = np.arange(len(hashes)) + np.repeat(block.word_starts[:-1] - runs[:-1], counts)
        first = first[times[at] > 1]
        np.add.at(covered, first, 1)
        np.add.at(covered, first + WINDOW, -1)
    return np.cumsum(covered)[:-1] > 0


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


_MEASURES = T.StructType()
for _name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_ngrams"):
    _MEASURES = _MEASURES.add(_name, "long")
_MEASURES = _MEASURES.add("log_perplexity", "double")


def measure(texts: pa.Array, scores: NgramScores) -> pa.Array:
    """Counts and log perplexity of each text, as a struct array of ``_MEASURES``."""
    columns = [[] for _ in _MEASURES.names]
    row = 0
    for block in word_blocks(texts, lower=False):
        words = np.diff(block.word_starts)
        sums = lambda flags, at: np.diff(np.concatenate(([0], np.cumsum(flags)))[at])
        columns[0] += words.tolist()
        columns[1] += sums(_STARTS_CHARACTER[block.data] & ~_IS_SPACE[block.data], block.text_starts).tolist()
        columns[2] += sums(_IS_SYMBOL[block.data], block.text_starts).tolist()
        columns[4] += sums(repeated_window_words(block), block.word_starts).tolist()
        for a, b in zip(block.text_starts[:-1], block.text_starts[1:]):
            codes = ngram_codes(block.data[a:b])
            columns[3].append(duplicate_lines(texts[row].as_py() or ""))
            columns[5].append(len(codes))
            columns[6].append(-scores.mean(codes))
            row += 1
    kinds = [pa.int64()] * 6 + [pa.float64()]
    return pa.StructArray.from_arrays([pa.array(c, k, from_pandas=True) for c, k in zip(columns, kinds)], _MEASURES.names)


def _measure_run(rows: pa.Table, known: pa.Table) -> pa.Table:
    """A run's documents with their measures, from the probabilities of its n-grams."""
    known = known.sort_by("code")
    measures = measure(rows["text"].combine_chunks(), NgramScores(known["code"].to_numpy(), known["log_p"].to_numpy()))
    return pa.table([rows["doc_id"], rows["lang"], rows["digest"], *measures.flatten()], ["doc_id", "lang", "digest", *_MEASURES.names])


def measure_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the text's ``digest`` and the measures of each document, with its log perplexity under a model of all.

    Only the first stored row of each text counts in the model, so copies don't
    make a text look usual. An n-gram that the different texts have only once is known from the scored text alone,
    so it counts with what the lower orders say about it.
    """
    number = F.monotonically_increasing_id()
    sizes = F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(ROW_BYTES))
    part = (F.shiftleft(F.shiftright(number, 33), 32) + _run_numbers(sizes)).alias("part")
    digest = F.unhex(F.md5("text")).alias("digest")
    rows = store_by_part(documents.select("doc_id", "lang", "text", digest, number.alias("row_id"), part), "perplexity-rows")
    firsts = rows.groupBy("digest").agg(F.min(F.struct("row_id", "part")).alias("first")).select("first.*")
    folder = run_folder(documents.sparkSession, "perplexity")
    seen = rows.select("part", "row_id", "text").groupBy("part").cogroup(firsts.groupBy("part")).applyInArrow(_count_ngrams, "part long, code long, count long")
    seen = materialize(seen, f"{folder}/seen")
    log_p = F.log(F.when(F.col("count") == 1, F.col("backoff")).otherwise(F.col("p"))).cast("float").alias("log_p")
    known = seen.select("part", "code").join(ngram_model(seen).select("code", log_p), "code")
    schema = T.StructType([rows.schema["doc_id"], rows.schema["lang"], rows.schema["digest"], *_MEASURES])
    measured = rows.drop("row_id").groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_measure_run, schema)
    return materialize(measured, f"{folder}/measured")


def filter_by_rules(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for each row of ``documents``.

    A text fails the base rules with fewer than 20 words, or with over 30 % of
    its words in repeated 8-word windows. Others are kept when their perplexity
    lies in their language's band, for which each different text of the language
    counts once; a null language is a language of its own.
    Null and empty texts fail. Repeated rows are measured once each. Columns
    other than ``doc_id``, ``lang`` and ``text`` are ignored. An empty table
    gives an empty result.
    """
    rows = measure_documents(documents)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    quarters = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10000)
    different = rows.where("not base_failed").groupBy("lang", "digest").agg(F.min("log_perplexity").alias("log_perplexity"))
    bands = different.groupBy("lang").agg(quarters.alias("q")).withColumnRenamed("lang", "band_lang")
    allowed = F.col("q")[2] - F.col("q")[0]
    inside = F.abs(F.col("log_perplexity") - F.col("q")[1]) <= allowed / 2 * BAND_SPREADS + LENGTH_NOISE / F.sqrt("n_ngrams")
    joined = rows.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    return joined.select("doc_id", *_MEASURES.names, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"))
