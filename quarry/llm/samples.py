"""Bounded samples of labelled documents for fitting the text classifiers."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_CLASS = 6000


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of all ids whose labels no model may see; a null id counts as the empty text."""
    key = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(key) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS) -> DataFrame:
    """(text, label) of at most ``per_class`` documents of each class, chosen by a hash of their id.

    Only ids outside the held-out fifth count.  A repeated id takes its highest label; null labels are left
    out.  The chosen ids are broadcast: there are never more than twice ``per_class``.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max(label).cast("double").alias("label")))
    classes = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
               for c in (0.0, 1.0)]
    chosen = reduce(DataFrame.unionByName, classes)
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on a small matrix by Newton steps; the last one is the intercept.

    Both classes weigh the same, so 0.5 is the balanced threshold whatever their shares.
    """
    a = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max((y == 1).mean(), 1e-9), 0.5 / max((y == 0).mean(), 1e-9))
    w = np.zeros(a.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (share * (p - y)) + ridge * w
        curvature = (a * (share * p * (1 - p))[:, None]).T @ a + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w
