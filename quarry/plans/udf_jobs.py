"""Jobs written with user-defined functions where custom code is the point: a SQL-registered scalar
function and table function, Arrow-batched column functions, grouped, co-grouped and per-partition
maps, a user aggregate with mergeable partial results, and a custom pipeline stage that saves and
loads.  Each computes something a built-in could also state, which is how the tests check them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from quarry.functions.text import ASCII_WHITESPACE
from quarry.sources.tables import Tables


def _range_of(key: str, keys: int = 4096):
    """Number of the range of ``keys`` successive key values: a grouped map then handles many keys per Python
    call, and a group stays as small however long the table grows."""
    return F.floor(F.col(key) / keys)


@udtf(returnType="position: int, word: string")
class NameWords:
    """Table function: one row per space-separated word of a part name."""

    def eval(self, name: str | None):
        if name is None:
            return
        for i, w in enumerate(w for w in name.split(" ") if w):
            yield i, w


def _brand_number(brand: str | None) -> int | None:
    """Scalar function: the number in a brand label such as 'Brand#13'."""
    if brand is None or "#" not in brand:
        return None
    tail = brand.rsplit("#", 1)[1]
    return int(tail) if tail.isdigit() else None


def part_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every part name, through a table function and a scalar function registered for SQL
    (lateral join in SQL over the part table, filtered on the brand number)."""
    spark.udtf.register("name_words", NameWords)
    spark.udf.register("brand_number", _brand_number, T.IntegerType())
    Tables(spark, data_dir).part.createOrReplaceTempView("quarry_part")
    return spark.sql("""
        SELECT p.p_partkey, brand_number(p.p_brand) AS brand_number, w.position, w.word
        FROM quarry_part p, LATERAL name_words(p.p_name) w
        WHERE brand_number(p.p_brand) IS NOT NULL""")


PART_NAME_WORDS_SQL = """
SELECT p_partkey, CAST(split_part(p_brand, '#', -1) AS INTEGER) AS brand_number, CAST(i - 1 AS INTEGER) AS position, ws[i] AS word
FROM (SELECT p_partkey, p_brand, list_filter(string_split(p_name, ' '), lambda w: w <> '') AS ws FROM part
      WHERE p_name IS NOT NULL AND contains(p_brand, '#') AND regexp_full_match(split_part(p_brand, '#', -1), '[0-9]+')),
     range(1, len(ws) + 1) r(i)
"""


@F.pandas_udf(T.DoubleType())
def discounted(price: pd.Series, discount: pd.Series) -> pd.Series:
    """Arrow-batched column function: price * (1 - discount)."""
    return price * (1 - discount)


@F.pandas_udf(T.DoubleType())
def taxed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Iterator form: each batch of (amount, tax) gives amount * (1 + tax)."""
    for amount, tax in batches:
        yield amount * (1 + tax)


@F.pandas_udf(T.DoubleType())
def sum_of(v: pd.Series) -> float:
    """Grouped-aggregate function: the sum of a group's values."""
    return float(v.sum())


@F.pandas_udf(T.LongType())
def size_of(v: pd.Series) -> int:
    """Grouped-aggregate function: the number of rows of a group."""
    return int(len(v))


def flag_charge_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean discounted and taxed charge per return flag and line status, computed with Arrow column
    functions and grouped-aggregate functions.  These see the lines of one range of orders at a time."""
    li = Tables(spark, data_dir).lineitem.na.drop(subset=["l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_linestatus"])
    charged = li.select("l_returnflag", "l_linestatus", _range_of("l_orderkey").alias("b"),
                        taxed(discounted("l_extendedprice", "l_discount"), F.col("l_tax")).alias("charge"))
    parts = charged.groupBy("l_returnflag", "l_linestatus", "b").agg(sum_of("charge").alias("charge"), size_of("charge").alias("lines"))
    return parts.groupBy("l_returnflag", "l_linestatus").agg((F.sum("charge") / F.sum("lines")).alias("mean_charge"), F.sum("lines").alias("lines"))


FLAG_CHARGE_MEANS_SQL = """
SELECT l_returnflag, l_linestatus, avg(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS mean_charge, count(*) AS lines
FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL
  AND l_returnflag IS NOT NULL AND l_linestatus IS NOT NULL
GROUP BY 1, 2
"""


def nation_mean_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean customer balance per nation from a user aggregate: each partition folds its rows into
    (sum, count) partials per nation, and the partials of a nation are merged and finished."""
    c = Tables(spark, data_dir).customer.select("c_nationkey", "c_acctbal").where(F.col("c_acctbal").isNotNull())

    def partial(batches):
        acc: dict = {}
        for b in batches:
            for k, g in b.groupby("c_nationkey", dropna=False):
                s, n = acc.get(k, (0.0, 0))
                acc[k] = (s + float(g["c_acctbal"].sum()), n + len(g))
        yield pd.DataFrame([(None if pd.isna(k) else int(k), s, n) for k, (s, n) in acc.items()],
                           columns=["c_nationkey", "s", "n"])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"c_nationkey": [pdf["c_nationkey"].iat[0]], "customers": [int(pdf["n"].sum())],
                             "mean_balance": [pdf["s"].sum() / pdf["n"].sum()]})

    parts = c.mapInPandas(partial, "c_nationkey int, s double, n long")
    return parts.groupBy("c_nationkey").applyInPandas(merge, "c_nationkey int, customers long, mean_balance double")


NATION_MEAN_BALANCE_SQL = """
SELECT c_nationkey, count(*) AS customers, avg(c_acctbal) AS mean_balance FROM customer WHERE c_acctbal IS NOT NULL GROUP BY 1
"""


def order_line_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's extended price minus the mean of its order's lines, through a grouped map."""
    li = Tables(spark, data_dir).lineitem.select("l_orderkey", "l_linenumber", "l_extendedprice").where(
        F.col("l_extendedprice").isNotNull())

    def centre(pdf: pd.DataFrame) -> pd.DataFrame:
        mean = pdf.groupby("l_orderkey", dropna=False)["l_extendedprice"].transform("mean")
        return pdf.drop(columns=["b"]).assign(deviation=pdf["l_extendedprice"] - mean)

    return li.withColumn("b", _range_of("l_orderkey")).groupBy("b").applyInPandas(
        centre, "l_orderkey long, l_linenumber int, l_extendedprice double, deviation double")


ORDER_LINE_PRICE_DEVIATION_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice, l_extendedprice - avg(l_extendedprice) OVER (PARTITION BY l_orderkey) AS deviation
FROM lineitem WHERE l_extendedprice IS NOT NULL
"""


def order_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order with lines: the order's total price against the sum of its lines' extended prices,
    through a co-grouped map of orders and lines."""
    t = Tables(spark, data_dir)
    o = t.orders.select("o_orderkey", "o_totalprice").withColumn("b", _range_of("o_orderkey"))
    li = t.lineitem.select(F.col("l_orderkey").alias("o_orderkey"), "l_extendedprice").withColumn("b", _range_of("o_orderkey"))
    cols = ["o_orderkey", "o_totalprice", "lines", "line_total"]

    def gap(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame(columns=cols)
        per = right.groupby("o_orderkey").agg(lines=("l_extendedprice", "size"),
                                              line_total=("l_extendedprice", lambda v: v.sum(min_count=1))).reset_index()
        return left.drop(columns=["b"]).merge(per, on="o_orderkey", how="inner")[cols]

    return o.groupBy("b").cogroup(li.groupBy("b")).applyInPandas(
        gap, "o_orderkey long, o_totalprice double, lines long, line_total double")


ORDER_PRICE_GAP_SQL = """
SELECT o_orderkey, any_value(o_totalprice) AS o_totalprice, count(*) AS lines, sum(l_extendedprice) AS line_total
FROM orders JOIN lineitem ON o_orderkey = l_orderkey GROUP BY o_orderkey
"""


class TokenCounter(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: number of tokens of at least ``minLength`` characters in a text column."""

    minLength = Param(Params._dummy(), "minLength", "shortest token counted", typeConverter=TypeConverters.toInt)

    def __init__(self, inputCol: str = "text", outputCol: str = "tokens", minLength: int = 1):
        super().__init__()
        self._setDefault(minLength=1)
        self._set(inputCol=inputCol, outputCol=outputCol, minLength=minLength)

    def _transform(self, df: DataFrame) -> DataFrame:
        n = self.getOrDefault(self.minLength)
        toks = F.filter(F.split(F.col(self.getInputCol()), ASCII_WHITESPACE + "+"), lambda w: F.length(w) >= n)
        return df.withColumn(self.getOutputCol(), F.size(toks))


def document_token_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of at least three characters per document from a custom pipeline stage that is saved
    and loaded back before scoring."""
    from quarry.session import scratch_path
    docs = Tables(spark, data_dir).documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = Pipeline(stages=[TokenCounter("text", "long_tokens", 3)]).fit(docs)
    path = scratch_path(spark, "token-stage")
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(docs).select("doc_id", "long_tokens")


DOCUMENT_TOKEN_STAGE_SQL = """
SELECT doc_id, CAST(len(list_filter(regexp_split_to_array(coalesce(text, ''), '[ \\t\\n\\v\\f\\r]+'), lambda w: length(w) >= 3)) AS INTEGER) AS long_tokens
FROM documents
"""
