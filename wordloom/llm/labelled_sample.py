"""Bounded samples of labelled texts, to fit small models on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a fit looks at together.
_CHUNK = 1000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> pa.Table:
    """Up to ``rows`` labelled texts as Arrow columns ``text`` and ``label``, the same ones on every run.

    Chooses labelled ids by a hash, which costs no look at the texts, and joins
    the chosen ids, at most ``rows``, as a broadcast table.  Texts over
    ``max_chars`` characters are left out of the sample, so it holds at most
    ``rows * max_chars`` characters, in hashed order.  Rows without a text, an id or a label
    teach nothing and are skipped.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(chosen), "doc_id").withColumn("order", F.xxhash64("doc_id")).toArrow()
    order = [(c, "ascending") for c in ("order", "label", "text")]
    return sample.sort_by(order).select(["text", "label"]).combine_chunks()


def logistic_fit(features: np.ndarray, labels: np.ndarray, penalty: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last feature is the constant one.

    ``penalty`` is a square matrix added to the curvature: half of
    ``w @ penalty @ w`` is the price of the weights ``w``.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        slope, curvature = penalty @ weights, penalty.copy()
        for first in range(0, len(features), _CHUNK):
            rows = features[first : first + _CHUNK].astype(float)
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope += rows.T @ (chance - labels[first : first + _CHUNK])
            curvature += (rows * (chance * (1 - chance))[:, None]).T @ rows
        change = np.linalg.solve(curvature + 1e-9 * np.eye(len(weights)), slope)
        weights = weights - change * min(1.0, 5.0 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-6:
            break
    return weights
