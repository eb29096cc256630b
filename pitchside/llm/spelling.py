"""Spelling variants: words one edit apart, each led to the most frequent spelling near it.

A word's edits are generated and looked up in Bloom filters of the vocabulary, one for each word length,
which every executor holds. Nearly all edits are no words and end there. What passes is joined with the
vocabulary itself, which removes the filters' false positives.

Of two near words the longer one finds the other by a deletion, and of two equally long ones that with
the smaller character at the place where they differ, so each pair is found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.wordhash import mix
from pitchside.sources.storage import materialize, run_folder

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT = 5, 3
LEADS_BY = 2  # how many times as frequent a spelling must be to lead another
MOST_FILTER_WORDS = 1 << 23  # 64 MB: a larger vocabulary only lets more edits through to the join
_EDITS_AT_ONCE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))


def lower_latin(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and each ``word`` (a run of Latin letters) of the whole ``text``, as often as it occurs; null has none."""
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower_latin(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equally long words, and their code points as a matrix."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts], np.int64)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, np.frombuffer("".join(texts[i] for i in rows).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(rows), length)


def _weights(length: int) -> np.ndarray:
    steps = np.full(length, _BASE, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _bits(hashes: np.ndarray, filter_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each hash, and the four bits that it has there."""
    hashes = mix(hashes)
    place = ((hashes >> np.uint64(32)) * np.uint64(filter_words)) >> np.uint64(32)
    mask = np.zeros(hashes.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        mask |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return place.astype(np.int64), mask


def _filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length, at most ``MOST_FILTER_WORDS`` words of 64 bits together."""
    lengths = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    wanted = {length: n * (1 + length // 16) for length, n in lengths.items()}
    share = min(1, MOST_FILTER_WORDS / max(1, sum(wanted.values())))
    sizes = {length: max(1, int(n * share)) for length, n in wanted.items()}

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, points in _by_length(batch["word"]):
                length = points.shape[1]
                place, mask = _bits((mix(points.astype(np.uint64)) * _weights(length)).sum(axis=1), sizes[length])
                yield pa.record_batch([pa.array(np.full(len(place), length, np.int32)), pa.array(place), pa.array(mask.view(np.int64))], ["length", "place", "mask"])

    words = vocabulary.select("word").mapInArrow(set_bits, "length int, place long, mask long").groupBy("length", "place").agg(F.bit_or("mask").alias("mask")).toArrow()
    length, place, mask = (words[name].to_numpy() for name in ("length", "place", "mask"))
    filters = {n: np.zeros(size, np.uint64) for n, size in sizes.items()}
    for n, bits in filters.items():
        bits[place[length == n]] = mask[length == n].view(np.uint64)
    return filters


def _passes(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    if bits is None:
        return np.zeros(hashes.shape, bool)
    place, mask = _bits(hashes, len(bits))
    return (bits[place] & mask) == mask


def _likely_neighbours(points: np.ndarray, filters: dict[int, np.ndarray], alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Edits that the filters let through: row, position, and the new code point (0 for a deletion)."""
    rows, length = points.shape
    weights, letters = _weights(length), mix(alphabet.astype(np.uint64))
    parts = mix(points.astype(np.uint64)) * weights
    upto = np.cumsum(parts, axis=1)
    whole = upto[:, -1:]
    shorter = (upto - parts) + (whole - upto) * _BACK
    last_of_run = np.ones(points.shape, bool)  # deleting any other letter of a run gives the same word
    last_of_run[:, :-1] = points[:, :-1] != points[:, 1:]
    row, at = np.nonzero(last_of_run & _passes(filters.get(length - 1), shorter))
    yield row, at, np.zeros(len(row), np.uint32)
    step = max(1, _EDITS_AT_ONCE // max(1, rows * len(alphabet)))
    for start in range(0, length, step):
        cut = slice(start, start + step)
        hashes = (whole - parts[:, cut])[..., None] + letters * weights[cut, None]
        row, at, letter = np.nonzero((alphabet > points[:, cut, None]) & _passes(filters.get(length), hashes))
        yield row, at + start, alphabet[letter]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair of words that differ by exactly one inserted, deleted or replaced code point.

    ``vocabulary`` has ``word`` (unique) and ``n``. Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    spark = vocabulary.sparkSession
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    shared = spark.sparkContext.broadcast((_filters(vocabulary), np.array(sorted(ord(r[0]) for r in letters if r[0]), np.uint32)))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, alphabet = shared.value
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                for rows, points in _by_length(part["word"]):
                    for row, at, letter in _likely_neighbours(points, filters, alphabet):
                        found = part.take(pa.array(rows[row]))
                        near = [w[:i] + (chr(c) if c else "") + w[i + 1 :] for w, i, c in zip(found["word"].to_pylist(), at.tolist(), letter.tolist())]
                        yield pa.record_batch([found["word"], found["n"], pa.array(near, pa.string())], ["word", "n", "near"])

    likely = vocabulary.select("word", "n").mapInArrow(edits, "word string, n long, near string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    here = F.struct("word", "n", "near", "near_n")
    there = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(here, there)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that the chain from ``word`` reaches.

    Every round doubles the steps that are behind a word. Frequencies at least double with each step, so
    chains are short and a few rounds do.
    """
    folder, turn = run_folder(forms.sparkSession, "spelling-roots"), 0
    reached = materialize(forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        turn += 1
        step = materialize(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"{folder}/{turn}")
        if step.where("moved").isEmpty():
            return step.drop("moved")
        reached = step.drop("moved")


def spelling_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row for each word of ``least_length`` code points and ``least_count`` occurrences or more.

    ``words`` has a row with ``word`` for each occurrence; null is no word, other columns are ignored and
    no words give no rows. Returns ``word``, ``form`` (its most frequent near word, the smallest of equals,
    if at least twice as frequent as the word itself; else null), ``root`` (where following the forms
    ends; the word itself if it has none), ``n``, ``n_near`` (how many near words it has) and ``form_n``.
    """
    folder = run_folder(words.sparkSession, "spelling")
    counts = words.where(F.length("word") >= max(1, least_length)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(counts.where(F.col("n") >= least_count), f"{folder}/vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= LEADS_BY * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")
    )
    found = materialize(found, f"{folder}/forms")
    return found.join(_roots(found.where(F.col("form").isNotNull())), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
