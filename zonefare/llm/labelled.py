"""Bounded samples of labelled texts, and the curve that turns a classifier's margin into a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefare.session import stored


def sample_labels(labels: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``: ``doc_id``, ``label``, ``weight`` (rows that it stands for) and ``apart``.

    Rows are chosen by a hash of ``doc_id``, so copies of a text are drawn one by one. Null labels and ids are left out.
    ``apart`` is true for a fifth, by another hash.
    """
    rows = labels.select("doc_id", F.col(f"`{label}`").alias("label")).dropna()
    share = lambda seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    counts = rows.groupBy("label").agg(F.count("*").alias("rows"))
    return rows.join(F.broadcast(counts), "label").where(share(1) * F.col("rows") < size).select(  # a row for each label
        "doc_id", "label", F.greatest(F.lit(1.0), F.col("rows") / size).alias("weight"), (share(2) < 0.2).alias("apart")
    )


def labelled_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` labels with the texts of ``docs``; only the labels move, as their number is bounded. Null texts are left out."""
    chosen = stored(chosen, "labels")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    return stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled")


def fit_curve(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small ridge; one class alone gives 1 and 0."""
    if not len(x) or label.min() == label.max():
        return 1.0, 0.0
    scale = x.std() or 1
    design, found = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        step = np.linalg.solve(
            (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2),
            design.T @ (weight * (label - p)) - 1e-2 * found,
        )
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0] / scale), float(found[1])
