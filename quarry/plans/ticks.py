"""Jobs over the two person tick streams (grades and salaries): late-row windows, window joins and
co-groups.  The as-of attachment lives with the relational jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import windows as win
from quarry.sources.tables import Tables


def late_tick_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s tumbling totals per source with a 3 s watermark over arrival (seq) order; rows arriving after
    their window closed are dropped."""
    t = Tables(spark, data_dir).person_ticks
    kept = mark_late_ticks(t).where(~F.col("late"))
    g = win.windowed_agg(kept, ["source"], "tick_ts", "5 seconds", None, [
        F.count(F.lit(1)).alias("ticks"), F.sum("value").cast("bigint").alias("value_sum"),
        F.count_distinct("name").alias("names")])
    return g.select("source", "window_start", "window_end", "ticks", "value_sum", "names")


def mark_late_ticks(ticks: DataFrame, delay_s: int = 3, size_s: int = 5) -> DataFrame:
    """Flag rows whose window end is at or before the watermark (max earlier tick_ts - delay)."""
    p = win.prefix_max_before(ticks.withColumn("__t", F.unix_micros("tick_ts")), "seq", "__t", "__wm")
    wend = (F.floor(F.col("__t") / (size_s * 1_000_000)) + 1) * (size_s * 1_000_000)
    return p.withColumn("late", F.coalesce(F.col("__wm") - delay_s * 1_000_000 >= wend, F.lit(False))).drop("__t", "__wm")


def late_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of dropped late rows per source."""
    t = mark_late_ticks(Tables(spark, data_dir).person_ticks)
    return t.groupBy("source").agg(F.count_if("late").alias("dropped"))


LATE_TICK_WINDOWS_SQL = """
WITH m AS (SELECT *, max(epoch_us(tick_ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
                  (epoch_us(tick_ts) // 5000000 + 1) * 5000000 AS wend FROM person_ticks),
k AS (SELECT * FROM m WHERE wm IS NULL OR wm - 3000000 < wend)
SELECT source, make_timestamp(wend - 5000000) AS window_start, make_timestamp(wend) AS window_end,
       count(*) AS ticks, CAST(sum(value) AS BIGINT) AS value_sum, count(DISTINCT name) AS names
FROM k GROUP BY source, wend
"""


def window_join_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade and salary ticks of the same person in the same 2 s tumbling window, paired."""
    t = Tables(spark, data_dir).person_ticks.where(F.col("name").isNotNull())
    w = F.window("tick_ts", "2 seconds").start
    g = t.where(F.col("source") == "grades").select("name", w.alias("window_start"), F.col("seq").alias("grade_seq"),
                                                   F.col("value").alias("grade"))
    s = t.where(F.col("source") == "salaries").select("name", w.alias("window_start"), F.col("seq").alias("salary_seq"),
                                                     F.col("value").alias("salary"))
    return g.join(s, ["name", "window_start"]).select("name", "window_start", "grade_seq", "grade", "salary_seq", "salary")


WINDOW_JOIN_TICKS_SQL = """
WITH t AS (SELECT *, make_timestamp(epoch_us(tick_ts) // 2000000 * 2000000) AS window_start
           FROM person_ticks WHERE name IS NOT NULL)
SELECT g.name, g.window_start, g.seq AS grade_seq, g.value AS grade, s.seq AS salary_seq, s.value AS salary
FROM t g JOIN t s ON g.name = s.name AND g.window_start = s.window_start
WHERE g.source = 'grades' AND s.source = 'salaries'
"""


def window_cogroup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and 10 s window, the grade values and the salary values in time order."""
    t = Tables(spark, data_dir).person_ticks.where(F.col("name").isNotNull())
    item = F.struct("tick_ts", "seq", "value")

    def side(src):
        return F.transform(F.array_sort(F.collect_list(F.when(F.col("source") == src, item))), lambda x: x["value"])

    g = t.groupBy("name", F.window("tick_ts", "10 seconds").start.alias("window_start")).agg(
        side("grades").alias("grades"), side("salaries").alias("salaries"))
    return g.select("name", "window_start", "grades", "salaries")


WINDOW_COGROUP_TICKS_SQL = """
SELECT name, make_timestamp(epoch_us(tick_ts) // 10000000 * 10000000) AS window_start,
       coalesce(list(value ORDER BY tick_ts, seq) FILTER (WHERE source = 'grades'), []) AS grades,
       coalesce(list(value ORDER BY tick_ts, seq) FILTER (WHERE source = 'salaries'), []) AS salaries
FROM person_ticks WHERE name IS NOT NULL GROUP BY 1, 2
"""
