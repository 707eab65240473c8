from pyspark.sql import functions as F

from quarry.plans import storage as ST
from quarry.sources.tables import Tables
from tests.compare import assert_same
from tests.conftest import sf_dir


def test_format_round_trip(spark):
    got = {r.format: r for r in ST.format_round_trip(spark, sf_dir()).collect()}
    assert set(got) == set(ST.FORMATS)
    for r in got.values():
        assert r.identical, r
        assert r.rows_written == r.rows_read


def test_text_lines_escape_odd_values(spark, tmp_dir):
    from quarry.sources import files
    rows = [("a|b", "x\\py", None), ("", "\\N", "line\nbreak"), (None, "é|\\b", "\\")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    files.write_text_lines(df, f"{tmp_dir}/t")
    back = files.read_text_lines(spark, f"{tmp_dir}/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_partitioned_export(spark):
    got = ST.partitioned_view_export(spark, sf_dir())
    src = Tables(spark, sf_dir()).page_views.withColumn("view_date", F.to_date("ts"))
    assert got.schema == src.schema
    assert got.exceptAll(src).isEmpty() and src.exceptAll(got).isEmpty()


def test_bucketed_table(spark):
    got = ST.bucketed_view_table(spark, sf_dir())
    again = ST.bucketed_view_table(spark, sf_dir())
    src = Tables(spark, sf_dir()).page_views
    assert again.count() == src.count()
    assert got.exceptAll(src).isEmpty() and src.exceptAll(got).isEmpty()


def test_buckets_have_one_file_each(spark):
    """Rows of a bucket come from every task, but are written by one."""
    ST.bucketed_view_table(spark, sf_dir())  # makes the database
    rows = spark.range(4000).selectExpr("id % 3 AS status", "id AS user_id", "id AS ts").repartition(7)
    ST.save_bucketed(rows, "quarry_jobs.few_files", "status", "user_id", "ts", 4)
    table = spark.table("quarry_jobs.few_files")
    assert len(table.inputFiles()) == 12 and table.count() == 4000


def test_warehouse_table(spark, duck):
    assert_same(ST.warehouse_rank_table(spark, sf_dir()), duck, ST.WAREHOUSE_RANK_TABLE_SQL)


def test_copy_tree(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    Tables(spark, sf_dir()).web_docs.repartition(3).write.partitionBy("page_id").mode("overwrite").parquet(src)
    listing = {r.path.split("/src/", 1)[1]: r.length for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(src).select("path", "length").collect()}
    man = {r.relative_path: r.bytes for r in ST.copy_tree(spark, src, f"{tmp_dir}/dst", 4).collect()}
    assert man == listing
    copied = spark.read.parquet(f"{tmp_dir}/dst")
    assert copied.count() == Tables(spark, sf_dir()).web_docs.count()


def test_large_folders_get_several_files(spark, tmp_dir):
    """A day and status with most rows is written by several tasks, in files of similar size."""
    rows = spark.range(200_000).select(F.col("id").alias("view_id"), F.sha2(F.col("id").cast("string"), 256).alias("url"), F.timestamp_seconds("id").alias("ts"),
                                       F.when(F.col("id") % 50 == 0, 404).otherwise(200).alias("status"), F.lit(1).cast("long").alias("user_id"), F.lit(None).cast("int").alias("zip"))
    rows.repartition(8).write.parquet(f"{tmp_dir}/page_views.parquet")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    try:
        named = ST.partitioned_view_export(spark, tmp_dir).where("view_date = '1970-01-02'").select("status", F.input_file_name().alias("file"))
        files = {r["status"]: r["count"] for r in named.distinct().groupBy("status").count().collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert files[200] > 2 and files[404] <= files[200]


def test_same_rows_counts_copies(spark):
    def table(*values):
        return spark.createDataFrame([(v, 1.5) for v in values], "s string, d double")

    assert ST.same_rows(table("a", None, "a"), table(None, "a", "a"))
    assert not ST.same_rows(table("a", "b", "b"), table("a", "a", "b")) and not ST.same_rows(table(""), table(None))
