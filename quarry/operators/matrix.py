"""Small dense matrices from tall DataFrames of vectors.

Each partition folds its rows into NumPy partial sums (count, sum of x, sum of x x^T) inside an
Arrow-batched ``mapInPandas`` task; one small row per partition comes back and a Spark aggregate adds
them.  The d x d result is model-sized; the data never leaves the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def moments(df: DataFrame, col: str, dim: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sum of x, Gram matrix sum of x x^T) over rows of an array<double> column of length ``dim``."""

    def part(batches):
        n = 0
        s = np.zeros(dim)
        g = np.zeros((dim, dim))
        for b in batches:
            if len(b) == 0:
                continue
            x = np.stack(b[col].to_numpy()).astype("float64")
            n += x.shape[0]
            s += x.sum(axis=0)
            g += x.T @ x
        yield pd.DataFrame({"n": [n], "s": [s.tolist()], "g": [g.ravel().tolist()]})

    parts = df.select(col).mapInPandas(part, "n long, s array<double>, g array<double>")
    flat = parts.select(F.posexplode(F.concat(F.array(F.col("n").cast("double")), F.col("s"), F.col("g"))).alias("i", "v"))
    tot = dict(flat.groupBy("i").agg(F.sum("v").alias("v")).collect())
    vals = np.array([tot.get(i, 0.0) for i in range(1 + dim + dim * dim)], dtype=float)
    return int(vals[0]), vals[1:1 + dim], vals[1 + dim:].reshape(dim, dim)


def sign_fixed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out
