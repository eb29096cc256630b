"""Toxicity by weak supervision.

Many voters, each a word of a lexicon or a pattern, say whether they find their
sign in a text. A generative model estimates by expectation maximisation how
often each voter fires on toxic and on other texts, and how far voters repeat
each other. Its posterior labels train a linear classifier on the same signs.

Written lexicons cover few languages, so the lexicon is extended by words and
word beginnings that are much more frequent in texts labelled toxic.
"""

from __future__ import annotations

import heapq
import re
import sys
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.linear import labelled_sample, logistic_fit, sigmoid

TRAINING_ROWS = 6000
LABEL_TRUST = 0.97  # how far a given label outweighs the voters
MIN_TEXTS = 4  # toxic texts that must have a sign for it to join the lexicon
PURITY = 12
BEGINNINGS = (4, 5, 7)

# Insulting words by language.
LEXICON = {
    "en": "idiot idiots stupid moron morons loser losers scum trash pathetic worthless disgusting clown dumb imbecile jerk fool filth vermin garbage bastard bitch asshole shit fuck fucking crap retard freak ugly",
    "fr": "idiote stupide imbécile crétin débile connard connasse salaud ordure minable merde abruti pute",
    "de": "dumm trottel arschloch abschaum versager depp widerlich scheiße wichser hurensohn erbärmlich",
    "es": "idiota estúpido estúpida imbécil basura asqueroso patético perdedor escoria mierda gilipollas cabrón puta",
}
PATTERNS = {
    "wish of harm": r"\b(?:kill yourself|go to hell|drop dead|hope you die)\b",
    "hate": r"\b(?:i|we) (?:hate|despise) (?:you|them|those)\b",
    "silencing": r"\b(?:shut up|nobody asked you|get lost)\b",
    "masked word": r"\b[a-z]\*{2,}[a-z]*\b",
}
_WORD = re.compile(r"[^\W\d_]+")
_ANY_PATTERN = re.compile("|".join(PATTERNS.values()))
_PATTERNS = {name: re.compile(p) for name, p in PATTERNS.items()}
SEEDS = [*dict.fromkeys(" ".join(LEXICON.values()).split()), *PATTERNS]


def signs(text: str | None) -> set[str]:
    """The text's distinct lower-cased words, their beginnings (with a hyphen), and names of the patterns found."""
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    found = words.union(*({w[:n] + "-" for w in words} for n in BEGINNINGS))
    if _ANY_PATTERN.search(text):
        found.update(name for name, p in _PATTERNS.items() if p.search(text))
    return found


def extend_lexicon(texts: list[set[str]], given: np.ndarray) -> list[str]:
    """Signs that mark texts labelled toxic, each chosen for texts that no earlier one covers.

    A sign needs ``MIN_TEXTS`` such texts and at most one text labelled otherwise
    for every ``PURITY`` toxic ones. Copies of one text count as one.
    """
    clean, counts, left, seen = Counter(), Counter(), {}, set()
    for k, (found, label) in enumerate(zip(texts, given)):
        sketch = tuple(heapq.nsmallest(2, (zlib.crc32(s.encode()) for s in found)))
        if label == 0:
            clean.update(found)
        elif label == 1 and sketch not in seen:
            seen.add(sketch)
            left[k] = found
            counts.update(found)
    counts = Counter({s: n for s, n in counts.items() if n >= MIN_TEXTS and clean[s] * PURITY <= n})
    chosen = []
    while counts:
        best = max(counts, key=lambda s: (counts[s], len(s), s))
        if counts[best] < MIN_TEXTS:
            break
        chosen.append(best)
        for k in [k for k, found in left.items() if best in found]:
            counts.subtract(s for s in left.pop(k) if s in counts)
    return chosen


@dataclass
class LabelModel:
    """How often each voter fires on toxic and other texts, its weight after discounting repetition, and the prior."""

    fires: np.ndarray
    weights: np.ndarray
    prior: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        on = np.log(self.fires[1] / self.fires[0]) * self.weights
        off = np.log((1 - self.fires[1]) / (1 - self.fires[0])) * self.weights
        return sigmoid(votes @ on + (1 - votes) @ off + np.log(self.prior / (1 - self.prior)))


def fit_label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 25) -> tuple[LabelModel, np.ndarray]:
    """Accuracies and correlations of the voters, and each text's posterior label; ``given`` has 0, 1 or NaN where no label is known."""
    known = ~np.isnan(given)
    anchor = np.where(given == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    q = np.where(known, anchor, np.clip(votes.sum(axis=1), 0.05, 0.95))
    for _ in range(rounds):
        weight = np.stack([1 - q, q])
        fires = (weight @ votes + 0.02) / (weight.sum(axis=1, keepdims=True) + 1.0)
        # Voters that fire together more often than their class explains share one voice.
        rest = votes - np.outer(1 - q, fires[0]) - np.outer(q, fires[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 0)
        model = LabelModel(fires, 1 / (1 + np.where(correlation > 0.2, correlation, 0).sum(axis=1)), float(np.clip(q.mean(), 0.001, 0.999)))
        p = model.posterior(votes)
        q = np.where(known, anchor * p / (anchor * p + (1 - anchor) * (1 - p) + 1e-12), p)
    return model, q


def fit(texts: list[set[str]], given: np.ndarray) -> dict[str, float]:
    """Weights by sign, and the intercept at the empty name, from each text's signs and known labels."""
    if not texts:
        return {"": 0.0}
    voters = [*dict.fromkeys(SEEDS + extend_lexicon(texts, given))]
    votes = np.array([[v in t for v in voters] for t in texts], float)
    weights = logistic_fit(votes, fit_label_model(votes, given)[1], ridge=0.01)
    return {"": float(weights[-1])} | {v: float(w) for v, w in zip(voters, weights)}


def train_toxicity(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> dict[str, float]:
    """Word weights from at most ``training_rows`` texts with labels; held-out labels are never read."""
    sample = F.broadcast(labelled_sample(labels, "toxic", training_rows))
    found = F.udf(lambda text: sorted(signs(text)), T.ArrayType(T.StringType()))
    rows = documents.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "label", found("text").alias("s"))
    rows = rows.orderBy(F.desc("label"), "doc_id", "s").limit(2 * training_rows)
    texts, given, useful = [], [], None
    for r in rows.toLocalIterator():
        toxic = r.label >= 1
        if not toxic and useful is None:  # toxic texts come first; of the others only signs that may join the lexicon matter
            counts = Counter(s for t in texts for s in t)
            useful = {s for s, n in counts.items() if n >= MIN_TEXTS}.union(SEEDS)
        texts.append({sys.intern(s) for s in r.s if toxic or s in useful})
        given.append(int(toxic))
    return fit(texts, np.array(given, float))


def score_toxicity(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``row`` (a struct of the input's columns, whatever their names) and ``score``, 0 to 1.

    Null and empty texts have no signs and get the score of the intercept alone.
    """

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        names = weights.keys()
        return pa.array(sigmoid(np.array([weights[""] + sum(weights[s] for s in signs(t) & names) for t in texts.to_pylist()], float)), pa.float64())

    return documents.select(F.struct("*").alias("row")).withColumn("score", score("row.text"))
