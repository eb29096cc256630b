"""Text quality by naive Bayes support vectors over character n-grams.

Each text is the set of its byte trigrams, so that letter case, symbols and
layout count as well as words, and of marks for the share of its word pairs that
repeat one word. The indicators are scaled by the log ratio of the
trigrams' frequencies in good and bad texts, and a linear hinge-loss model is
fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.linear import dual_coordinate_descent, labelled_sample, logistic_fit, sigmoid
from pitchside.llm.wordhash import column_bytes, word_blocks

BUCKETS = 1 << 18
TRAINING_ROWS = 6000


REPEATS = (0.01, 0.03, 0.08, 0.2, 0.4)  # shares of word pairs that are one word twice
SIZE = BUCKETS + len(REPEATS)


def ngram_sets(texts: pa.Array):
    """Each text's distinct byte trigrams, hashed into ``BUCKETS``, then a mark for each of ``REPEATS`` that it exceeds."""
    data, offsets = column_bytes(texts)
    row = 0
    for block in word_blocks(texts):
        same = np.concatenate(([0], np.cumsum(block.hashes[1:] == block.hashes[:-1]), [0]))
        for first, last in zip(block.word_starts[:-1], block.word_starts[1:]):
            own = data[offsets[row] : offsets[row + 1]].astype(np.uint32)
            codes = (own[:-2] << 16 | own[1:-1] << 8 | own[2:]) * np.uint32(2654435761) >> np.uint32(14) if len(own) > 2 else own[:0]
            share = (same[last - 1] - same[first]) / (last - first - 1) if last - first > 1 else 0
            yield np.concatenate((np.unique(codes), np.arange(BUCKETS, BUCKETS + np.searchsorted(REPEATS, share), dtype=np.uint32)))
            row += 1


def indicator_values(found: np.ndarray) -> np.ndarray:
    """Trigrams count less the more there are; the marks for repeats always count in full."""
    return np.where(found < BUCKETS, 1 / np.sqrt(max(len(found), 1)), 0.5)


@F.arrow_udf(T.BinaryType())
def _ngrams(texts: pa.Array) -> pa.Array:
    return pa.array([s.astype(np.int32).tobytes() for s in ngram_sets(texts)], pa.binary())


@dataclass
class QualityModel:
    """One weight for each n-gram bucket, and the scale and shift that turn a margin into a probability."""

    weights: np.ndarray
    scale: float
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = [self.weights[s] @ indicator_values(s) for s in ngram_sets(texts)]
        return sigmoid(self.scale * np.array(margins) + self.shift)


def fit(sets: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """A model from n-gram sets and labels of 0 or 1; with one class only, its share is every score."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(SIZE, np.float32), 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, SIZE))
    for s, label in zip(sets, labels):
        counts[label, s] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [(s, ratio[s] * indicator_values(s)) for s in sets]
    signs = 2 * labels - 1
    # The margins for the probabilities come from rows that the weights were not fitted to.
    margins, part = np.zeros(len(rows)), np.arange(len(rows)) % 3
    for k in range(3):
        mine = np.flatnonzero(part != k)
        weights = dual_coordinate_descent([rows[i] for i in mine], signs[mine], SIZE)
        for i in np.flatnonzero(part == k):
            margins[i] = weights[rows[i][0]] @ rows[i][1]
    scale, shift = logistic_fit(margins[:, None], labels, ridge=1e-2)
    weights = dual_coordinate_descent(rows, signs, SIZE) * ratio
    return QualityModel(weights.astype(np.float32), float(scale), float(shift))


def train_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """A model of ``labels.quality`` from at most ``training_rows`` labelled texts, fitted on the driver.

    Held-out labels are never read. Repeated rows of a document count once each.
    """
    sample = F.broadcast(labelled_sample(labels, "quality", training_rows))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").select("label", _ngrams("text").alias("s")).orderBy("s", "label").limit(2 * training_rows).collect()
    return fit([np.frombuffer(r.s, np.int32) for r in rows], np.array([min(max(r.label, 0), 1) for r in rows], int))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``row`` (a struct of the input's columns, whatever their names) and ``score``, 0 to 1.

    Null and empty texts get the model's score for a text without trigrams. The
    model is ``BUCKETS`` numbers whatever the input's size.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(held.value.scores(texts), pa.float64())

    return documents.select(F.struct("*").alias("row")).withColumn("score", score("row.text"))
