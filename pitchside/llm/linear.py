"""Small linear models fitted on bounded samples: hinge loss by dual coordinate descent, and logistic fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``doc_id`` and ``label`` that may be learned from.

    Rows whose ``crc32`` of the id's text leaves 0 when divided by 5 are held
    out. The rows with the smallest id hashes are taken, so the choice doesn't
    depend on the table's order. Nulls and all but one label of an id are left out.
    """
    allowed = labels.where(f"{label} is not null and crc32(cast(doc_id as string)) % 5 <> 0")
    one = allowed.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept from learning; a null id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights of a linear hinge-loss model for sparse rows (positions, values) and signs of +1 or -1."""
    weights, dual = np.zeros(size), np.zeros(len(rows))
    norms = np.array([max(float(v @ v), 1e-12) for _, v in rows])
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            at, values = rows[k]
            slope = signs[k] * (weights[at] @ values) - 1
            new = min(max(dual[k] - slope / norms[k], 0.0), cost)
            if new != dual[k]:
                weights[at] += (new - dual[k]) * signs[k] * values
                dual[k] = new
    return weights


def logistic_fit(x: np.ndarray, target: np.ndarray, ridge: float, steps: int = 30) -> np.ndarray:
    """Weights and, last, the intercept of a logistic model for targets between 0 and 1, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (target - p) - penalty * weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
