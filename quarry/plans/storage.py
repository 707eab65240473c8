"""Storage jobs: every file format round trip, partitioned export with partition discovery, bucketed
and managed/external catalog tables, and a parallel folder copy.

Folders and tables go below the shared checkpoint root (``spark.checkpoint.dir``) in a fresh folder
per run, so reruns never collide and nothing is written to the working directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, scratch_path
from quarry.sources import files
from quarry.sources.tables import TABLE_SCHEMAS, Tables

FORMATS = ["csv", "json", "parquet", "orc", "avro", "text", "sequence"]


def format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit records written in each format and read back with the declared schema; one row per format
    with rows written, rows read, and whether the read-back multiset equals the input."""
    src = Tables(spark, data_dir).web_visits
    schema = TABLE_SCHEMAS["web_visits"]
    base = scratch_path(spark, "formats")
    n = src.count()
    rows = []
    for fmt in FORMATS:
        path = f"{base}/{fmt}"
        files.write_format(src, fmt, path)
        back = files.read_format(spark, fmt, path, schema)
        read = back.count()
        same = read == n and same_rows(src, back)
        rows.append((fmt, n, read, bool(same)))
    return spark.createDataFrame(rows, "format string, rows_written bigint, rows_read bigint, identical boolean")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables of the same columns hold the same rows equally often, found in one pass over both."""
    both = a.withColumn("_side", F.lit(1)).union(b.withColumn("_side", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).where(F.col("_more") != 0).isEmpty()


def partitioned_view_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views written one folder per (view_date, status) and read back with partition discovery.

    Rows are rebalanced, not only sent by day and status: a folder with many rows gets several files of similar
    size from several tasks.  A small folder whose rows were sent with those of a large one is split along with it.
    """
    v = Tables(spark, data_dir).page_views.withColumn("view_date", F.to_date("ts"))
    path = scratch_path(spark, "views-by-day")
    (v.hint("rebalance", "view_date", "status").write.mode("overwrite").partitionBy("view_date", "status").parquet(path))
    back = spark.read.option("mergeSchema", True).parquet(path)
    return back.select("view_id", "ts", "user_id", "url", F.col("status").cast("int"), "zip", F.col("view_date").cast("date"))


def _job_database(spark: SparkSession) -> str:
    """The catalog database of these jobs, stored below the checkpoint root in a folder of this
    application, so a table rewritten in the same application replaces itself."""
    name = "quarry_jobs"
    app = spark.sparkContext.applicationId
    files.ensure_database(spark, name, f"{checkpoint_root(spark).rstrip('/')}/warehouse-{app}")
    return name


def bucketed_view_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views saved as a catalog table in 16 buckets by user, sorted by time, partitioned by
    status (overwritten on rerun), then read back by name."""
    v = Tables(spark, data_dir).page_views
    table = f"{_job_database(spark)}.page_views_bucketed"
    save_bucketed(v, table, "status", "user_id", "ts")
    return spark.table(table).select(*v.columns)


def save_bucketed(df: DataFrame, table: str, folder: str, key: str, order: str, buckets: int = 16) -> None:
    """Save ``df`` as a catalog table with a folder per value of ``folder`` and ``buckets`` buckets by ``key``.

    Rows are first brought together by folder and bucket, so that a bucket is one file, or a few if it is large, and
    not one of every task.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    together = df.withColumn("_bucket", bucket).hint("rebalance", folder, "_bucket").drop("_bucket")
    (together.write.mode("overwrite").format("parquet").partitionBy(folder).bucketBy(buckets, key).sortBy(order)
     .saveAsTable(table))


def warehouse_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks loaded into a managed table (loaded twice, the second time with overwrite) and exposed as
    an external table over written files; row counts per page_rank from both."""
    ranks = Tables(spark, data_dir).web_ranks
    db = _job_database(spark)
    managed = f"{db}.web_ranks_managed"
    external = f"{db}.web_ranks_external"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {managed} (page_rank INT, url STRING, avg_duration INT) USING parquet")
    ranks.write.insertInto(managed, overwrite=True)
    ranks.write.insertInto(managed, overwrite=True)
    loc = scratch_path(spark, "ranks-files")
    ranks.write.mode("overwrite").parquet(loc)
    spark.sql(f"DROP TABLE IF EXISTS {external}")
    spark.sql(f"CREATE TABLE {external} (page_rank INT, url STRING, avg_duration INT) USING parquet LOCATION '{loc}'")
    m = spark.table(managed).groupBy("page_rank").agg(F.count(F.lit(1)).alias("managed_rows"))
    e = spark.table(external).groupBy("page_rank").agg(F.count(F.lit(1)).alias("external_rows"))
    return m.join(e, "page_rank", "full").select("page_rank", F.coalesce("managed_rows", F.lit(0)).alias("managed_rows"),
                                                 F.coalesce("external_rows", F.lit(0)).alias("external_rows"))


WAREHOUSE_RANK_TABLE_SQL = """
SELECT page_rank, count(*) AS managed_rows, count(*) AS external_rows FROM web_ranks GROUP BY page_rank
"""


def copy_tree(spark: SparkSession, src: str, dst: str, parallelism: int = 10) -> DataFrame:
    """Copy every file below ``src`` to the same relative path below ``dst``, ``parallelism`` tasks at
    a time, overwriting; returns the manifest (relative_path, bytes) of copied files.

    Listing reads no file contents; each task streams its files through the storage client.
    """
    import pandas as pd

    listing = files.list_files(spark, src).withColumn("_n", F.monotonically_increasing_id())
    src_root = src.rstrip("/")
    dst_root = dst.rstrip("/")

    def copy(batches):
        from pyarrow import fs as pafs
        for b in batches:
            out = []
            for p, _ in zip(b["path"], b["length"]):
                s_fs, s_path = pafs.FileSystem.from_uri(p)
                rel = s_path.split(pafs.FileSystem.from_uri(src_root)[1].rstrip("/") + "/", 1)[-1]
                d_fs, d_root = pafs.FileSystem.from_uri(dst_root)
                target = f"{d_root}/{rel}"
                d_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                n = 0
                with s_fs.open_input_stream(s_path) as fin, d_fs.open_output_stream(target) as fout:
                    while True:
                        chunk = fin.read(1 << 20)
                        if not chunk:
                            break
                        fout.write(chunk)
                        n += len(chunk)
                out.append((rel, n))
            yield pd.DataFrame(out, columns=["relative_path", "bytes"])

    return listing.repartition(parallelism, "_n").mapInPandas(copy, "relative_path string, bytes long")
