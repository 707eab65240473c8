"""Ordered replay of a table as a file stream, and sinks keyed by micro-batch id.

A batch sink writes each micro-batch to ``<base>/batch=<id>`` with overwrite, so a batch replayed after
a failure replaces its own output instead of duplicating it; together with the query checkpoint this
gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stage_table(df: DataFrame, path: str, order: str, files: int) -> str:
    """Write ``df`` as ``files`` Parquet files, one write per contiguous range of ``order``, oldest
    range first, so a file stream reading one file per trigger sees the rows in ``order`` ranges."""
    num = F.unix_micros(F.col(order)) if dict(df.dtypes)[order] == "timestamp" else F.col(order)
    lo, hi = df.agg(F.min(num), F.max(num)).first()
    if lo is None:
        df.limit(0).write.mode("overwrite").parquet(path)
        return path
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / files or 1.0
    chunk = F.least(F.floor((num.cast("double") - lo) / width), F.lit(files - 1)).cast("int")
    tagged = df.withColumn("__chunk", chunk)
    for i in range(files):
        tagged.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.mode("append").parquet(path)
    return path


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def batch_sink(base: str, transform=None):
    """foreachBatch function writing each batch (after ``transform(df, batch_id)``) to its own folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = transform(df, batch_id) if transform else df
        if out is not None:
            out.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, base: str) -> DataFrame:
    """All batch folders of a batch sink, with the batch id as column ``batch``."""
    return spark.read.parquet(base)


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """The row of the highest ``order`` per key (the final value of an update-mode aggregate)."""
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__r")).select(*keys, "__r.*")


def run_available(writer, name: str | None = None):
    """Start a stream on everything available now and wait for it to finish."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q
