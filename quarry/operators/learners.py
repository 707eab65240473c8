"""Hand-written iterative learners: Lloyd k-means, batch gradient descent for a line and for logistic
regression, and mini-batch k-means.  Each round is one distributed aggregate; the model (a few small
vectors) lives on the driver and enters the next round as literals."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import const_array
from quarry.operators.sampling import number_rows
from quarry.session import scratch_path

BLOCK_ROWS = 100_000


def nearest_centre(x: Column, centres: dict[int, list[float]]) -> Column:
    """Number of the centre with the smallest squared distance to ``x``; the lowest number on ties."""
    ids = sorted(centres)
    cand = [F.named_struct(F.lit("d"), F.aggregate(F.zip_with(x, const_array(centres[c]), lambda a, b: (a - b) * (a - b)),
                                                   F.lit(0.0), lambda s, v: s + v), F.lit("c"), F.lit(c)) for c in ids]
    return F.array_min(F.array(*cand))["c"]


def sum_vectors(df: DataFrame, fn, width: int) -> np.ndarray:
    """Sum over all rows of ``fn(pandas batch) -> vector of length width``.

    Each partition folds its Arrow batches into one NumPy vector inside ``mapInPandas`` and Spark adds
    them, so the driver gets one vector however many partitions there are.
    """
    import pandas as pd

    def part(batches):
        acc = np.zeros(width)
        for b in batches:
            if len(b):
                acc += fn(b)
        yield pd.DataFrame({"v": [acc.tolist()]})

    sums = df.mapInPandas(part, "v array<double>").select(F.posexplode("v").alias("i", "v")).groupBy("i").agg(F.sum("v"))
    total = dict(sums.collect())
    return np.array([total.get(i, 0.0) for i in range(width)])


def assign(xs: np.ndarray, ids: np.ndarray, cmat: np.ndarray) -> np.ndarray:
    """Nearest centre number per row (squared distance; the lowest number on ties), one centre at a
    time so memory stays at one distance column per centre."""
    d = np.empty((xs.shape[0], cmat.shape[0]))
    for j in range(cmat.shape[0]):
        diff = xs - cmat[j]
        d[:, j] = (diff * diff).sum(axis=1)
    return ids[np.argmin(d, axis=1)]


def assign_clusters(df: DataFrame, x: str, centres: dict[int, list[float]], keep: list[str], out: str = "cluster") -> DataFrame:
    """``keep`` columns plus the nearest centre number of each row, computed per Arrow batch."""
    ids = np.array(sorted(centres))
    cmat = np.array([centres[c] for c in ids], dtype=float)
    fields = [f for f in df.schema.fields if f.name in keep]
    from pyspark.sql import types as T
    schema = T.StructType(fields + [T.StructField(out, T.IntegerType())])

    def run(batches):
        for b in batches:
            xs = np.stack(b[x].to_numpy()).astype(float) if len(b) else np.zeros((0, cmat.shape[1]))
            res = b[keep].copy()
            res[out] = assign(xs, ids, cmat).astype("int32") if len(b) else np.zeros(0, dtype="int32")
            yield res

    return df.select(*keep, x).mapInPandas(run, schema)


def cluster_sums(df: DataFrame, x: str, centres: dict[int, list[float]]) -> dict[int, tuple[int, np.ndarray]]:
    """Per nearest centre: (count, vector sum) of the rows of array column ``x``."""
    ids = np.array(sorted(centres))
    cmat = np.array([centres[c] for c in ids], dtype=float)
    k, dim = cmat.shape

    def fn(b):
        xs = np.stack(b[x].to_numpy()).astype(float)
        a = np.searchsorted(ids, assign(xs, ids, cmat))
        out = np.zeros((k, dim + 1))
        np.add.at(out[:, :dim], a, xs)
        np.add.at(out[:, dim], a, 1.0)
        return out.ravel()

    tot = sum_vectors(df.select(x), fn, k * (dim + 1)).reshape(k, dim + 1)
    return {int(ids[i]): (int(round(tot[i, dim])), tot[i, :dim]) for i in range(k) if tot[i, dim] > 0}


def lloyd_kmeans(points: DataFrame, x: str, centres: dict[int, list[float]], rounds: int = 10) -> dict[int, list[float]]:
    """``rounds`` Lloyd rounds from the given centres; centres that receive no point are dropped."""
    for _ in range(rounds):
        sums = cluster_sums(points, x, centres)
        centres = {c: (s / n).tolist() for c, (n, s) in sums.items()}
    return centres


def _arrays(rows: pa.Table) -> dict[str, np.ndarray]:
    """The columns as arrays; one of vectors becomes a matrix."""
    columns = {c: rows.column(c).combine_chunks() for c in rows.column_names}
    return {c: v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), -1) if pa.types.is_list(v.type) else v.to_numpy(zero_copy_only=False)
            for c, v in columns.items()}


def learn_in_batches(rows: DataFrame, order: list[str], batch_rows: int, model: np.ndarray,
                     learn: Callable[[np.ndarray, dict[str, np.ndarray]], tuple[np.ndarray, list[float]]],
                     block_rows: int = BLOCK_ROWS) -> tuple[np.ndarray, DataFrame]:
    """Move ``model`` by every batch of ``batch_rows`` rows in ``order``, each starting from the model of the one before.

    ``learn(model, columns of the batch)`` gives the next model and a few numbers about the batch.  Returns the
    last model and those numbers as (batch, report).  Batches can only follow one another, so a task takes
    the batches of about ``block_rows`` rows and leaves its model in storage, where the next task's start is read.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "batches")
    block_batches = max(1, block_rows // batch_rows)
    block = F.floor((F.col("place") - 1) / (block_batches * batch_rows)).cast("int")
    number_rows(rows, order, "place").withColumn("block", block).write.partitionBy("block").parquet(f"{path}/rows")
    placed = spark.read.parquet(f"{path}/rows")
    last, kinds = placed.agg(F.max("block")).first()[0], "batch long, report array<double>, model array<double>"
    if last is None:
        return model, spark.createDataFrame([], "batch long, report array<double>")

    def learn_block(number: int, start: np.ndarray):
        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            columns, now, reports = _arrays(pa.Table.from_batches(parts)), start, []
            n = len(columns["place"])
            for at in range(0, n, batch_rows):
                now, report = learn(now, {c: v[at:at + batch_rows] for c, v in columns.items()})
                reports.append(report)
            batches = np.arange(len(reports)) + number * block_batches
            models = [None] * (len(reports) - 1) + [now.tolist()]
            yield pa.RecordBatch.from_pydict({"batch": pa.array(batches, pa.int64()), "report": pa.array(reports, pa.list_(pa.float64())),
                                              "model": pa.array(models, pa.list_(pa.float64()))})
        return run

    for number in range(last + 1):
        done = f"{path}/learnt/block={number}"
        (placed.where(F.col("block") == number).drop("block").coalesce(1).sortWithinPartitions("place")
         .mapInArrow(learn_block(number, model), kinds).write.parquet(done))
        model = np.array(spark.read.schema(kinds).parquet(done).where("model IS NOT NULL").first()["model"], float)
    return model, spark.read.schema(kinds).parquet(*(f"{path}/learnt/block={i}" for i in range(last + 1))).select("batch", "report")


def line_gd(points: DataFrame, x: str, y: str, rate: float = 0.01, rounds: int = 10) -> tuple[float, float]:
    """Batch gradient descent for y ~ theta0 + theta1 x from zero, both updated from the old values."""
    t0 = t1 = 0.0
    for _ in range(rounds):
        e = F.lit(t0) + F.lit(t1) * F.col(x) - F.col(y)
        g = points.agg(F.avg(e).alias("g0"), F.avg(e * F.col(x)).alias("g1")).first()
        t0, t1 = t0 - rate * g["g0"], t1 - rate * g["g1"]
    return t0, t1


def logistic_gd(points: DataFrame, x: str, y: str, dim: int, rounds: int = 10, w0=None) -> np.ndarray:
    """Full-batch steps w -= sum(x * y * (sigmoid(y w.x) - 1)) with labels y in {-1, +1}, step 1."""
    w = np.zeros(dim) if w0 is None else np.asarray(w0, dtype=float)
    for _ in range(rounds):
        wk = w.copy()

        def fn(b, wk=wk):
            xs = np.stack(b[x].to_numpy()).astype(float)
            ys = b[y].to_numpy(dtype=float)
            coef = ys * (1 / (1 + np.exp(-ys * (xs @ wk))) - 1)
            return (xs * coef[:, None]).sum(axis=0)

        w = w - sum_vectors(points.select(x, y), fn, dim)
    return w
