"""Event-time windows, sessions, count windows and ordered running aggregates.

The time-window functions accept batch or streaming DataFrames alike; they are plain ``groupBy`` over
Spark's ``window``/``session_window`` expressions, so partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_window(ts, size: str, slide: str | None = None, offset: str | None = None) -> Column:
    """Epoch-aligned [start, end) windows; sliding when ``slide`` is given, shifted by ``offset``."""
    if slide is None and offset is None:
        return F.window(_c(ts), size)
    return F.window(_c(ts), size, slide or size, offset) if offset else F.window(_c(ts), size, slide)


def windowed_agg(df: DataFrame, keys: list[str], ts, size: str, slide: str | None, aggs: list[Column],
                 offset: str | None = None) -> DataFrame:
    """Aggregate per (window, keys); output is window_start, window_end, keys, aggregates."""
    g = df.groupBy(time_window(ts, size, slide, offset).alias("w"), *keys).agg(*aggs)
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *[c for c in g.columns if c != "w"])


def sessionize(df: DataFrame, keys: list[str], ts: str, gap_seconds, order: str | None = None,
               session_col: str = "session_id") -> DataFrame:
    """Assign each row a session number per key; ``gap_seconds`` is a number or a per-row expression.

    Each row covers [ts, ts + gap]; rows whose intervals overlap or touch, directly or through a chain,
    share a session.  One window over the keys finds the largest end among earlier rows; a row starts a
    new session when its ts lies strictly after it.  The later group-by on (keys, session) needs no
    further shuffle: the data is already partitioned by the keys.
    """
    gap = F.lit(gap_seconds) if isinstance(gap_seconds, (int, float)) else gap_seconds
    start_us = F.unix_micros(F.col(ts))
    end_us = start_us + (gap * F.lit(1_000_000)).cast("bigint")
    order_cols = [F.col(ts)] + ([F.col(order)] if order else [])
    w_prev = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    w_run = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    marked = (df.withColumn("__end_us", end_us)
              .withColumn("__prev_end", F.max("__end_us").over(w_prev))
              .withColumn("__new", F.when(F.col("__prev_end").isNull() | (start_us > F.col("__prev_end")), 1)
                          .otherwise(0)))
    return marked.withColumn(session_col, F.sum("__new").over(w_run)).drop("__prev_end", "__new")


def session_summary(sessions: DataFrame, keys: list[str], session_col: str, aggs: list[Column]) -> DataFrame:
    """One row per (keys, session) of ``sessionize`` output; ``__end_us`` gives the session end."""
    return (sessions.groupBy(*keys, session_col)
            .agg(F.timestamp_micros(F.max("__end_us")).alias("session_end"), *aggs).drop(session_col))


def count_blocks(df: DataFrame, keys: list[str], order: str, size: int, aggs: list[Column],
                 block_col: str = "block") -> DataFrame:
    """Tumbling count windows: per key, rows 1..size form block 0, and so on; an unfinished last block
    is not emitted."""
    w = Window.partitionBy(*keys).orderBy(order)
    numbered = df.withColumn(block_col, F.floor((F.row_number().over(w) - 1) / size).cast("bigint"))
    return (numbered.groupBy(*keys, block_col).agg(F.count(F.lit(1)).alias("__n"), *aggs)
            .where(F.col("__n") == size).drop("__n"))


def sliding_count_window(df: DataFrame, keys: list[str], order: str, size: int, slide: int,
                         value: str, n_col: str = "n") -> DataFrame:
    """Sliding count windows: per key, every ``slide``-th row fires over the last min(size, n) rows.

    Returns keys, n, readings (window length), the window's sum of ``value`` and its values concatenated
    in order as text.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(-(size - 1), 0)
    return (df.withColumn(n_col, F.row_number().over(w).cast("bigint"))
            .withColumn("readings", F.count(F.lit(1)).over(frame).cast("int"))
            .withColumn("value_sum", F.sum(value).over(frame).cast("bigint"))
            .withColumn("values_text", F.array_join(F.collect_list(F.col(value).cast("string")).over(frame), ""))
            .where(F.col(n_col) % slide == 0))


def running_count(df: DataFrame, keys: list[str], order: list[str], count_col: str = "count") -> DataFrame:
    """Rolling keyed count: one output per input row, counting the key's rows so far in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(count_col, F.count(F.lit(1)).over(w))


def prefix_max_before(df: DataFrame, order: str, value: str, out: str, block: int = 1 << 16) -> DataFrame:
    """For each row, the largest ``value`` among rows earlier in the global ``order`` (NULL for the first).

    A global running maximum is computed in two levels so no single task sees all rows: rows are cut into
    blocks of ``block`` consecutive order values; each block's running maximum runs in its own window
    partition, and the maxima of earlier blocks come from a small per-block table (one row per block).
    """
    b = df.withColumn("__blk", F.floor(F.col(order) / block))
    blk_max = b.groupBy("__blk").agg(F.max(value).alias("__bmax"))
    carried = blk_max.withColumn(
        "__carry", F.max("__bmax").over(Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)))
    within = b.withColumn("__local", F.max(value).over(
        Window.partitionBy("__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)))
    j = within.join(carried.select("__blk", "__carry"), "__blk")
    return j.withColumn(out, F.greatest("__local", "__carry")).drop("__blk", "__local", "__carry")


def running_count_split(df: DataFrame, keys: list[str], order: list[str], block, count_col: str = "count") -> DataFrame:
    """Rolling keyed count (one output per row) that splits hot keys.

    Rows are cut into blocks by the ``block`` expression, which must be non-decreasing in ``order``.
    Counts per (key, block) form a small table whose running sum per key gives each block's starting
    count; the row-level running count then only runs inside a (key, block) partition, so a key holding
    a large share of rows is spread over many tasks.
    """
    b = df.withColumn("__blk", block)
    per = b.groupBy(*keys, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    per = per.withColumn("__base", F.coalesce(F.sum("__n").over(
        Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w = Window.partitionBy(*keys, "__blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("__local", F.count(F.lit(1)).over(w))
    return (local.join(per.select(*keys, "__blk", "__base"), keys + ["__blk"])
            .withColumn(count_col, F.col("__base") + F.col("__local")).drop("__blk", "__base", "__local"))


def number_within_key(df: DataFrame, keys: list[str], order: str, block, out: str = "n") -> DataFrame:
    """1-based position of each row within its key in ``order`` (unique per key), computed with the
    block-split running count so a key with very many rows is numbered by many tasks."""
    return running_count_split(df, keys, [order], block, out)


def count_blocks_split(df: DataFrame, keys: list[str], order: str, size: int, aggs: list[Column], block,
                       block_col: str = "block") -> DataFrame:
    """``count_blocks`` without a per-key window: rows are numbered per key in order blocks, then full
    blocks of ``size`` consecutive rows are plain grouped aggregates."""
    n = number_within_key(df, keys, order, block, "__n")
    numbered = n.withColumn(block_col, F.floor((F.col("__n") - 1) / size).cast("bigint"))
    return (numbered.groupBy(*keys, block_col).agg(F.count(F.lit(1)).alias("__c"), *aggs)
            .where(F.col("__c") == size).drop("__c"))


def sliding_count_window_split(df: DataFrame, keys: list[str], order: str, size: int, slide: int, value: str,
                               block, n_col: str = "n") -> DataFrame:
    """``sliding_count_window`` as grouped aggregates: row n belongs to the firings at multiples of
    ``slide`` in [n, n + size - 1], so each row is copied to at most ceil(size / slide) firings and
    every firing is one group; no per-key window is needed."""
    n = number_within_key(df, keys, order, block, "__n")
    first = F.ceil(F.col("__n") / slide) * slide
    fires = F.sequence(first.cast("bigint"), (F.col("__n") + size - 1).cast("bigint"), F.lit(slide).cast("bigint"))
    tagged = n.withColumn(n_col, F.explode(fires))
    g = tagged.groupBy(*keys, n_col).agg(
        F.count(F.lit(1)).cast("int").alias("readings"), F.sum(value).cast("bigint").alias("value_sum"),
        F.array_sort(F.collect_list(F.struct(F.col("__n"), F.col(value).cast("string").alias("v")))).alias("__vals"),
        F.max("__n").alias("__last"))
    total = n.groupBy(*keys).agg(F.max("__n").alias("__total"))
    return (g.join(total, keys).where(F.col(n_col) <= F.col("__total"))
            .withColumn("values_text", F.array_join(F.transform("__vals", lambda x: x["v"]), ""))
            .drop("__vals", "__last", "__total"))


def sessionize_split(df: DataFrame, keys: list[str], ts: str, gap_seconds, order: str | None = None,
                     block_seconds: int = 3600, session_col: str = "session_start_us", partitions: int | None = None) -> DataFrame:
    """``sessionize`` with the per-key windows cut into time blocks, for keys with very many rows.

    A row starts a session when its time lies after the largest end among the key's earlier rows; that
    largest end is the greater of the running maximum inside the row's block and the maximum over the
    key's earlier blocks (a small (key, block) table).  The session of a row is named by its start
    time, found the same way from the latest session start at or before the row.  Adds ``__end_us``
    and ``session_col`` (microseconds of the session start).  With ``partitions`` the blocks are dealt out to so many
    tasks; a number that follows the number of rows keeps what one task sorts the same for tables of any size.
    """
    gap = F.lit(gap_seconds) if isinstance(gap_seconds, (int, float)) else gap_seconds
    s_us = F.unix_micros(F.col(ts))
    e = (df.withColumn("__s_us", s_us).withColumn("__end_us", s_us + (gap * F.lit(1_000_000)).cast("bigint"))
         .withColumn("__b", F.floor(F.col("__s_us") / (block_seconds * 1_000_000))))
    if partitions:
        e = e.repartition(partitions, *keys, "__b")
    order_cols = [F.col("__s_us")] + ([F.col(order)] if order else [])
    w_blocks = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    w_prev = Window.partitionBy(*keys, "__b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    w_run = Window.partitionBy(*keys, "__b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    ends = e.groupBy(*keys, "__b").agg(F.max("__end_us").alias("__bm")).withColumn("__cm", F.max("__bm").over(w_blocks))
    flagged = (e.join(ends.select(*keys, "__b", "__cm"), keys + ["__b"])
               .withColumn("__prev_end", F.greatest(F.max("__end_us").over(w_prev), F.col("__cm")))
               .withColumn("__start", F.when(F.col("__prev_end").isNull() | (F.col("__s_us") > F.col("__prev_end")),
                                             F.col("__s_us"))))
    starts = (flagged.groupBy(*keys, "__b").agg(F.max("__start").alias("__bs"))
              .withColumn("__cs", F.max("__bs").over(w_blocks)))
    named = (flagged.join(starts.select(*keys, "__b", "__cs"), keys + ["__b"])
             .withColumn(session_col, F.coalesce(F.max("__start").over(w_run), F.col("__cs"))))
    return named.drop("__s_us", "__b", "__cm", "__prev_end", "__start", "__cs")
