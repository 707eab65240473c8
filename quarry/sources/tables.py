"""Declared schemas of the input tables and a loader that applies them.

Reading with a declared schema skips inference, fixes the types (time columns become ``timestamp``,
read as UTC wall-clock time) and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _F, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType(), T.TimestampType()
_CHANGE_COL = T.ArrayType(T.StructType([
    T.StructField("name", _S), T.StructField("value", _S),
    T.StructField("is_key", T.BooleanType()), T.StructField("updated", T.BooleanType())]))


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
                        ("c_mktsegment", _S)),
    "supplier": _schema(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _D)),
    "part": _schema(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
                    ("p_retailprice", _D)),
    "orders": _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
                      ("o_orderdate", _TS), ("o_orderpriority", _S)),
    "lineitem": _schema(("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
                        ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
                        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS)),
    "events": _schema(("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D),
                      ("props", _S)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(_F)), ("label", _I)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "benchmark": _schema(("item_id", _L), ("text", _S)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
    "conversations": _schema(("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
    "page_views": _schema(("view_id", _L), ("ts", _TS), ("user_id", _L), ("url", _S), ("status", _I),
                          ("zip", _I)),
    "access_lines": _schema(("line_id", _L), ("line", _S)),
    "car_readings": _schema(("car_id", _I), ("speed", _I), ("distance", _D), ("ts_ms", _L)),
    "machine_events": _schema(("kafka_partition", _I), ("kafka_offset", _L), ("ts", _TS),
                              ("payload", T.BinaryType())),
    "row_changes": _schema(("log_file", _S), ("log_pos", _L), ("executed_at", _TS), ("schema_name", _S),
                           ("table_name", _S), ("entry_type", _S), ("event_type", _S),
                           ("before_columns", _CHANGE_COL), ("after_columns", _CHANGE_COL)),
    "ticket_messages": _schema(("kafka_partition", _I), ("kafka_offset", _L), ("ts", _TS), ("value", _S)),
    "web_docs": _schema(("page_id", _L), ("url", _S), ("contents", _S)),
    "web_ranks": _schema(("page_rank", _I), ("url", _S), ("avg_duration", _I)),
    "web_visits": _schema(("ip", _S), ("url", _S), ("visit_date", _S), ("ad_revenue", _D), ("user_agent", _S),
                          ("country_code", _S), ("language_code", _S), ("search_word", _S), ("duration", _I)),
    "page_links": _schema(("src_page", _L), ("dst_page", _L)),
    "movie_ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _F), ("rated_at", _L)),
    "person_ticks": _schema(("seq", _L), ("source", _S), ("name", _S), ("value", _I), ("tick_ts", _TS)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    Stored times are UTC wall-clock values; the session clock is pinned to UTC so that reading them as
    instants, and every date, hour and window derived from them, means UTC whatever the session had.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).orders`` reads ``orders.parquet`` with its schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def spread(df: DataFrame) -> DataFrame:
    """At least one input partition per core before CPU-heavy per-row work (tokenising, regular
    expressions, JSON parsing).  A table stored as one small file scans as a single task; large inputs
    already have many splits and pass through unchanged, without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
