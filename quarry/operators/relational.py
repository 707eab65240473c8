"""Joins and relational report queries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import contains_all


def shipping_priority(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                      segment: str = "AUTOMOBILE", date: str = "1995-03-12") -> DataFrame:
    """Revenue of not-yet-shipped orders of one market segment (TPC-H Q3 shape).

    Orders placed strictly before ``date`` by customers of ``segment``, lines shipped strictly after it;
    one row per order with revenue = sum(extendedprice * (1 - discount)).  All three filters reach the
    Parquet scans; the aggregate runs map-side before its shuffle.
    """
    cutoff = F.lit(_dt.datetime.fromisoformat(date))
    c = customer.where(F.col("c_mktsegment") == segment).select(F.col("c_custkey"))
    o = (orders.where(F.col("o_orderdate") < cutoff)
         .select("o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority"))
    li = (lineitem.where(F.col("l_shipdate") > cutoff)
          .select("l_orderkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("rev")))
    co = o.join(c, o.o_custkey == c.c_custkey, "left_semi")
    return (li.join(co, li.l_orderkey == co.o_orderkey, "inner")
            .groupBy("l_orderkey", "o_orderdate", "o_orderpriority")
            .agg(F.sum("rev").alias("revenue"))
            .select("l_orderkey", "revenue", "o_orderdate", "o_orderpriority"))


def returned_items(customer: DataFrame, orders: DataFrame, lineitem: DataFrame, nation: DataFrame,
                   after_year: int = 1990) -> DataFrame:
    """Revenue lost to returned lines per customer (TPC-H Q10 shape), with name, balance and nation.

    Aggregates to one row per customer before joining the customer table, so the join input is the
    number of customers, not the number of lines.  ``nation`` is a fixed 25-row dimension and is broadcast.
    """
    o = orders.where(F.year("o_orderdate") > after_year).select("o_orderkey", "o_custkey")
    li = (lineitem.where(F.col("l_returnflag") == "R")
          .select("l_orderkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("rev")))
    per_cust = (li.join(o, li.l_orderkey == o.o_orderkey)
                .groupBy("o_custkey").agg(F.sum("rev").alias("revenue")))
    n = F.broadcast(nation.select("n_nationkey", "n_name"))
    c = customer.select("c_custkey", "c_name", "c_acctbal", "c_nationkey")
    return (per_cust.join(c, per_cust.o_custkey == c.c_custkey)
            .join(n, c.c_nationkey == n.n_nationkey, "left")
            .select("c_custkey", "c_name", "revenue", "c_acctbal", "n_name"))


def unvisited_pages(docs: DataFrame, ranks: DataFrame, visits: DataFrame,
                    keywords=(" editors ", " oscillations "), min_rank: int = 40,
                    year: int = 2007) -> DataFrame:
    """Pages holding every keyword, ranked above ``min_rank``, with no visit in ``year``.

    The NOT EXISTS over visits is a left anti join on url; visit dates are text whose first four
    characters must be the year.
    """
    d = docs.where(contains_all("contents", list(keywords))).select("url")
    r = ranks.where(F.col("page_rank") > min_rank).select("page_rank", "url", "avg_duration")
    v = (visits.where(F.col("visit_date").rlike(r"^[0-9]{4}") & (F.substring("visit_date", 1, 4) == str(year)))
         .select("url"))
    return r.join(d, "url").join(v, "url", "left_anti").select("page_rank", "url", "avg_duration")


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_ts: str, right_ts: str,
              right_cols: dict[str, str], left_order: str, right_order: str) -> DataFrame:
    """Attach to each left row the latest right row with the same ``by`` keys at or before its time.

    ``right_cols`` maps right column names to output names (the right time column may be among them).
    Both sides are unioned, tagged, and one window per key ordered by (time, side, order) carries the
    last right row forward with ``last(..., ignorenulls)``.  Right rows sort before left rows at equal
    time, so "at or before" holds, and ties among right rows go to the larger ``right_order``.  Left rows
    with a null key or time get no match (keys compare as in SQL equality).  The whole operator is one shuffle on ``by``.
    """
    payload = F.struct(*[F.col(c).alias(a) for c, a in right_cols.items()])
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    rtype = right.select(payload.alias("p")).schema["p"].dataType
    ltype = left.select(left_struct.alias("p")).schema["p"].dataType
    l = left.select(*by, F.col(left_ts).alias("__t"), F.lit(1).alias("__side"), F.col(left_order).alias("__o"),
                    left_struct.alias("__left"), F.lit(None).cast(rtype).alias("__right"))
    keyed = F.lit(True)
    for k in by:
        keyed = keyed & F.col(k).isNotNull()
    r = right.where(F.col(right_ts).isNotNull() & keyed).select(*by, F.col(right_ts).alias("__t"), F.lit(0).alias("__side"), F.col(right_order).alias("__o"),
                     F.lit(None).cast(ltype).alias("__left"), payload.alias("__right"))
    w = (Window.partitionBy(*by).orderBy("__t", "__side", "__o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = l.unionByName(r).withColumn("__match", F.last("__right", ignorenulls=True).over(w))
    return u.where(F.col("__side") == 1).select(
        "__left.*", *[F.col(f"__match.{a}").alias(a) for a in right_cols.values()])


def asof_join_split(left: DataFrame, right: DataFrame, by: list[str], left_ts: str, right_ts: str,
                    right_cols: dict[str, str], left_order: str, right_order: str,
                    block_micros: int = 3_600_000_000, strict: bool = False) -> DataFrame:
    """``asof_join`` for keys that may hold a large share of rows.

    Time is cut into blocks of ``block_micros``; the carrying window runs per (key, block), so one busy
    key spreads over many tasks.  A left row with no right row earlier in its own block takes the last
    right row of the key's earlier blocks, found from a small table with one row per (key, block).
    With ``strict`` the match must come strictly before in (time, order): a table joined with itself
    then finds each row's predecessor.
    """
    payload = F.struct(*[F.col(c).alias(a) for c, a in right_cols.items()])
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    rtype = right.select(payload.alias("p")).schema["p"].dataType
    ltype = left.select(left_struct.alias("p")).schema["p"].dataType

    def blk(c):
        return F.floor(F.unix_micros(F.col(c)) / block_micros)

    l = left.select(*by, F.col(left_ts).alias("__t"), blk(left_ts).alias("__b"), F.lit(1).alias("__side"),
                    F.col(left_order).alias("__o"), left_struct.alias("__left"), F.lit(None).cast(rtype).alias("__right"))
    keyed = F.lit(True)
    for k in by:
        keyed = keyed & F.col(k).isNotNull()
    r = right.where(F.col(right_ts).isNotNull() & keyed).select(
        *by, F.col(right_ts).alias("__t"), blk(right_ts).alias("__b"), F.lit(0).alias("__side"),
        F.col(right_order).alias("__o"), F.lit(None).cast(ltype).alias("__left"), payload.alias("__right"))
    sort = ([F.col("__t"), F.col("__o"), F.col("__side").desc()] if strict
            else [F.col("__t"), F.col("__side"), F.col("__o")])
    w = (Window.partitionBy(*by, "__b").orderBy(*sort)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = l.unionByName(r).withColumn("__match", F.last("__right", ignorenulls=True).over(w)).where(F.col("__side") == 1)
    last_in_block = r.groupBy(*by, "__b").agg(F.max_by("__right", F.struct("__t", "__o")).alias("__lastr"))
    # Left rows may sit in blocks without right rows; find their carry from the nearest earlier block.
    lb = local.select(*by, "__b").distinct()
    spine = lb.unionByName(last_in_block.select(*by, "__b")).distinct()
    spine = spine.join(last_in_block, by + ["__b"], "left").withColumn("__carry", F.last("__lastr", ignorenulls=True).over(
        Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1))).select(*by, "__b", "__carry")
    out = local.join(spine, by + ["__b"], "left").withColumn("__m", F.coalesce("__match", "__carry"))
    return out.select("__left.*", *[F.col(f"__m.{a}").alias(a) for a in right_cols.values()])
