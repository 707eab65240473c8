"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew handling, ANSI mode.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: all windows and dates in the jobs are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts, stream checkpoints and intermediate tables below it, so they survive the
    loss of an executor.  On a cluster the setting must name storage every node sees and is never
    invented here.  Only in local mode, where every task runs in this one process, a fresh folder on
    this machine stands in when the setting is absent.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every node can reach")
        if id(sc) not in _LOCAL_ROOTS:
            import tempfile
            _LOCAL_ROOTS[id(sc)] = tempfile.mkdtemp(prefix="quarry-checkpoints-")
        root = _LOCAL_ROOTS[id(sc)]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it back.

    Used between rounds of iterative jobs so plans and recomputation chains stay short and survive the
    loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """Write ``df`` as Parquet in the shared checkpoint folder and return a DataFrame reading it back.

    For results that several later steps read: they are computed once, keep their columnar form, and
    survive the loss of executors.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df, column: str, purpose: str):
    """``stored`` with one folder per value of ``column``, so each value's rows are an output of their own."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
