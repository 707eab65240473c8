"""SQL over files and views, set subtraction, a SQL pipeline stage, and regression metrics."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import Tables, table_path


def nations_per_region_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nations per region by SQL written directly over the Parquet files, with the region names
    published as a global view that any session of the application can read."""
    region_path = table_path(data_dir, "region")
    nation_path = table_path(data_dir, "nation")
    spark.sql(f"SELECT r_regionkey, r_name FROM parquet.`{region_path}`").createOrReplaceGlobalTempView("quarry_regions")
    other = spark.newSession()
    return other.sql(f"""
        SELECT r.r_name, count(n.n_nationkey) AS nations
        FROM global_temp.quarry_regions r LEFT JOIN parquet.`{nation_path}` n ON n.n_regionkey = r.r_regionkey
        GROUP BY r.r_name""")


NATIONS_PER_REGION_SQL_SQL = """
SELECT r_name, count(n_nationkey) AS nations FROM region LEFT JOIN nation ON n_regionkey = r_regionkey GROUP BY r_name
"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose key appears in no order (a null key matches a null key), duplicates kept: a
    null-safe anti join, which neither EXCEPT nor EXCEPT ALL expresses."""
    t = Tables(spark, data_dir)
    c = t.customer.select("c_custkey", "c_name", "c_mktsegment")
    o = t.orders.select("o_custkey").distinct()
    return c.join(o, c.c_custkey.eqNullSafe(o.o_custkey), "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c_custkey, c_name, c_mktsegment FROM customer c
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey IS NOT DISTINCT FROM c.c_custkey)
"""


def lineitem_revenue_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per return flag, line revenue computed by a SQL pipeline stage over the line table."""
    li = Tables(spark, data_dir).lineitem
    stage = SQLTransformer(statement="""
        SELECT l_returnflag, sum(l_extendedprice * (1 - l_discount)) AS revenue, count(*) AS lines
        FROM __THIS__ GROUP BY l_returnflag""")
    return stage.transform(li)


LINEITEM_REVENUE_STAGE_SQL = """
SELECT l_returnflag, sum(l_extendedprice * (1 - l_discount)) AS revenue, count(*) AS lines FROM lineitem GROUP BY l_returnflag
"""


def price_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE, R^2 and explained variance of the least-squares price model on its lines."""
    cols = ["l_quantity", "l_discount"]
    li = Tables(spark, data_dir).lineitem.na.drop(subset=["l_extendedprice"] + cols)
    v = VectorAssembler(inputCols=cols, outputCol="f").transform(li)
    m = LinearRegression(featuresCol="f", labelCol="l_extendedprice", regParam=0.0, solver="normal").fit(v)
    p = m.transform(v)
    ev = RegressionEvaluator(labelCol="l_extendedprice", predictionCol="prediction")
    vals = [(name, float(ev.evaluate(p, {ev.metricName: name}))) for name in ["mse", "rmse", "mae", "r2", "var"]]
    return spark.createDataFrame(vals, "metric string, value double")
