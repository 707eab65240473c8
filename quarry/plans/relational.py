"""Relational report jobs over the order tables and the crawled site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.sources.files import stored_as_text
from quarry.sources.tables import Tables


def shipping_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per unshipped AUTOMOBILE order placed before 1995-03-12 (TPC-H Q3 shape), written as text lines."""
    t = Tables(spark, data_dir)
    return stored_as_text(rel.shipping_priority(t.customer, t.orders, t.lineitem, "AUTOMOBILE", "1995-03-12"), "shipping-priority")


SHIPPING_PRIORITY_SQL = """
SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS revenue, o_orderdate, o_orderpriority
FROM customer JOIN orders ON c_custkey = o_custkey JOIN lineitem ON l_orderkey = o_orderkey
WHERE c_mktsegment = 'AUTOMOBILE' AND o_orderdate < TIMESTAMP '1995-03-12'
  AND l_shipdate > TIMESTAMP '1995-03-12'
GROUP BY l_orderkey, o_orderdate, o_orderpriority
"""


def returned_items_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lost to returned lines per customer for orders after 1990 (TPC-H Q10 shape), written as
    text lines."""
    t = Tables(spark, data_dir)
    return stored_as_text(rel.returned_items(t.customer, t.orders, t.lineitem, t.nation, 1990), "returned-items")


RETURNED_ITEMS_REVENUE_SQL = """
SELECT c_custkey, c_name, sum(l_extendedprice * (1 - l_discount)) AS revenue, c_acctbal, n_name
FROM customer JOIN orders ON c_custkey = o_custkey JOIN lineitem ON l_orderkey = o_orderkey
LEFT JOIN nation ON c_nationkey = n_nationkey
WHERE year(o_orderdate) > 1990 AND l_returnflag = 'R'
GROUP BY c_custkey, c_name, c_acctbal, n_name
"""


def unvisited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with ' editors ' and ' oscillations ', rank above 40 and no visit in 2007, written as
    text lines."""
    t = Tables(spark, data_dir)
    return stored_as_text(rel.unvisited_pages(t.web_docs, t.web_ranks, t.web_visits, (" editors ", " oscillations "), 40, 2007),
                          "unvisited-pages")


UNVISITED_PAGES_SQL = """
SELECT r.page_rank, r.url, r.avg_duration
FROM web_ranks r JOIN web_docs d ON r.url = d.url
WHERE contains(d.contents, ' editors ') AND contains(d.contents, ' oscillations ') AND r.page_rank > 40
  AND NOT EXISTS (SELECT 1 FROM web_visits v WHERE v.url = r.url
                  AND regexp_matches(v.visit_date, '^[0-9]{4}') AND substr(v.visit_date, 1, 4) = '2007')
"""


def supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of all sold lines per nation of their supplier.  Lines are summed per supplier before the joins, so
    a busy supplier or nation never gathers its lines in one task."""
    t = Tables(spark, data_dir)
    sold = (t.lineitem.where("l_extendedprice IS NOT NULL AND l_discount IS NOT NULL").groupBy("l_suppkey")
            .agg(F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue")))
    return (sold.join(t.supplier, F.col("l_suppkey") == F.col("s_suppkey")).join(t.nation, F.col("s_nationkey") == F.col("n_nationkey"))
            .groupBy("n_nationkey", "n_name").agg(F.sum("revenue").alias("revenue")))


SUPPLIER_REVENUE_SQL = """
SELECT n_nationkey, n_name, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey
WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL GROUP BY n_nationkey, n_name
"""


def ticks_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salary tick with the latest grade tick of the same person at or before it."""
    ticks = Tables(spark, data_dir).person_ticks
    sal = (ticks.where((ticks.source == "salaries") & ticks.name.isNotNull())
           .selectExpr("seq", "name", "tick_ts", "value AS salary"))
    grades = ticks.where(ticks.source == "grades").select("name", "value", "tick_ts", "seq")
    return rel.asof_join_split(sal, grades, ["name"], "tick_ts", "tick_ts", {"value": "grade", "tick_ts": "grade_ts"},
                               "seq", "seq").select("seq", "name", "tick_ts", "salary", "grade", "grade_ts")


TICKS_ASOF_SQL = """
SELECT s.seq, s.name, s.tick_ts, s.value AS salary, g.value AS grade, g.tick_ts AS grade_ts
FROM (SELECT * FROM person_ticks WHERE source = 'salaries' AND name IS NOT NULL) s
LEFT JOIN LATERAL (SELECT value, tick_ts FROM person_ticks g
                   WHERE g.source = 'grades' AND g.name = s.name AND g.tick_ts <= s.tick_ts
                   ORDER BY g.tick_ts DESC, g.seq DESC LIMIT 1) g ON TRUE
"""


def fibonacci_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part with p_size >= 1: steps of (a, b) -> (b, a + b) from (p_size, p_partkey mod 49 + 1)
    until either value reaches 100 (at least one step), with the final pair."""
    from quarry.operators.folds import iterate_pairs
    p = Tables(spark, data_dir).part.where(F.col("p_size") >= 1)
    a = F.col("p_size").cast("bigint")
    b = F.pmod(F.col("p_partkey"), F.lit(49)) + 1
    r = p.select("p_partkey", a.alias("a"), b.alias("b"), iterate_pairs(a, b, 100).alias("r"))
    return r.select("p_partkey", "a", "b", F.col("r.steps").cast("int").alias("steps"),
                    F.col("r.a").alias("final_a"), F.col("r.b").alias("final_b"))


FIBONACCI_STEPS_SQL = """
WITH RECURSIVE s(p_partkey, a, b, x, y, steps) AS (
  SELECT p_partkey, CAST(p_size AS BIGINT), CAST(p_partkey % 49 + 1 AS BIGINT), CAST(p_size AS BIGINT),
         CAST(p_partkey % 49 + 1 AS BIGINT), 0
  FROM part WHERE p_size >= 1
  UNION ALL
  SELECT p_partkey, a, b, y, x + y, steps + 1 FROM s WHERE steps = 0 OR (x < 100 AND y < 100))
SELECT p_partkey, a, b, CAST(max(steps) AS INTEGER) AS steps, arg_max(x, steps) AS final_a, arg_max(y, steps) AS final_b
FROM s GROUP BY p_partkey, a, b
"""
