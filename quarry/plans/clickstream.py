"""Click-stream jobs over page views: sliding counts, error rates, active users, sessions, numbering,
sampling and splitting.  Sessions are found per (user, hour) block so a very active user spreads over
many tasks.  Re-delivered views (equal view_id) are removed first, with one shuffle on
view_id, so every later count can be a plain, map-side-combinable count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import sampling as smp
from quarry.operators import windows as win
from quarry.sources.tables import Tables

TASK_VIEWS = 250_000


def _views(spark, data_dir, *cols) -> DataFrame:
    """Distinct views.  Re-delivered rows are whole-row copies, so a hash ``distinct`` over just the
    needed columns (which include view_id) removes them and prunes the shuffle to those columns."""
    v = Tables(spark, data_dir).page_views
    return (v.select(*cols) if cols else v).distinct()


def _user_views(spark, data_dir, *cols) -> tuple[DataFrame, int]:
    """Distinct views of known users, and the number of parts that leaves each task ``TASK_VIEWS`` of them on average,
    however large the table is."""
    views = Tables(spark, data_dir).page_views
    parts = max(spark.sparkContext.defaultParallelism, views.count() // TASK_VIEWS + 1)
    return views.where(F.col("user_id").isNotNull()).select(*cols).repartition(parts, "view_id").distinct(), parts


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct views per url in 10 s windows sliding by 2 s."""
    v = _views(spark, data_dir, "view_id", "ts", "url")
    g = win.windowed_agg(v, ["url"], "ts", "10 seconds", "2 seconds", [F.count(F.lit(1)).alias("views")])
    return g.select("url", "window_start", "window_end", "views")


def _sliding_sql(table_sql: str, size_s: int, slide_s: int) -> str:
    n = -(-size_s // slide_s)
    return (f"SELECT *, make_timestamp((epoch_us(ts) // {slide_s * 1000000} - i) * {slide_s * 1000000}) AS window_start, "
            f"make_timestamp((epoch_us(ts) // {slide_s * 1000000} - i) * {slide_s * 1000000} + {size_s * 1000000}) AS window_end "
            f"FROM ({table_sql}) x, range(0, {n}) r(i) "
            f"WHERE epoch_us(ts) < (epoch_us(ts) // {slide_s * 1000000} - i) * {slide_s * 1000000} + {size_s * 1000000}")


PAGE_VIEW_COUNTS_SQL = f"""
SELECT url, window_start, window_end, count(DISTINCT view_id) AS views
FROM ({_sliding_sql("SELECT DISTINCT view_id, ts, url FROM page_views", 10, 2)})
GROUP BY url, window_start, window_end
"""


def zip_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-200 views per zip in 30 s windows sliding by 2 s, flagged above 5 %."""
    v = _views(spark, data_dir, "view_id", "ts", "zip", "status").where(F.col("zip").isNotNull())
    g = win.windowed_agg(v, ["zip"], "ts", "30 seconds", "2 seconds",
                         [F.count(F.lit(1)).alias("views"), F.count_if(F.col("status") != 200).alias("errors")])
    return g.select("zip", "window_start", "views", "errors",
                    (F.col("errors") / F.col("views")).alias("error_rate"),
                    (F.col("errors") / F.col("views") > 0.05).alias("flagged"))


ZIP_ERROR_RATE_SQL = f"""
SELECT zip, window_start, count(*) AS views, count_if(status <> 200) AS errors,
       count_if(status <> 200) / count(*) AS error_rate, count_if(status <> 200) / count(*) > 0.05 AS flagged
FROM ({_sliding_sql("SELECT DISTINCT view_id, ts, zip, status FROM page_views WHERE zip IS NOT NULL", 30, 2)})
GROUP BY zip, window_start
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per 15 s window sliding by 2 s."""
    v = Tables(spark, data_dir).page_views.where(F.col("user_id").isNotNull()).select("ts", "user_id")
    g = win.windowed_agg(v, [], "ts", "15 seconds", "2 seconds", [F.count_distinct("user_id").alias("users")])
    return g.select("window_start", "window_end", "users")


ACTIVE_USERS_SQL = f"""
SELECT window_start, window_end, count(DISTINCT user_id) AS users
FROM ({_sliding_sql("SELECT ts, user_id FROM page_views WHERE user_id IS NOT NULL", 15, 2)})
GROUP BY window_start, window_end
"""


def local_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and users per status in local days starting 16:00 UTC (UTC+8 midnight)."""
    v = _views(spark, data_dir, "view_id", "ts", "user_id", "status")
    # A shift of -8 h is the same window grid as +16 h modulo one day.
    g = win.windowed_agg(v, ["status"], "ts", "1 day", "1 day",
                         [F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")],
                         offset="16 hours")
    return g.select("window_start", "status", "views", "users")


LOCAL_DAY_VIEWS_SQL = """
SELECT make_timestamp(((epoch_us(ts) + 8 * 3600000000) // 86400000000) * 86400000000 - 8 * 3600000000) AS window_start,
       status, count(DISTINCT view_id) AS views, count(DISTINCT user_id) AS users
FROM page_views GROUP BY 1, 2
"""


def view_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, sessions closed by 30 s of inactivity: start, end (last view + 30 s), views, first url."""
    v, parts = _user_views(spark, data_dir, "view_id", "ts", "user_id", "url")
    s = win.sessionize_split(v, ["user_id"], "ts", 30, order="view_id", session_col="session_id", partitions=parts)
    return win.session_summary(s, ["user_id"], "session_id", [
        F.min("ts").alias("session_start"), F.count(F.lit(1)).alias("views"),
        F.min_by("url", F.struct("ts", "view_id")).alias("first_url")]).select(
        "user_id", "session_start", "session_end", "views", "first_url")


def _sessions_sql(gap_expr: str, cols: str, extra: str) -> str:
    return f"""
WITH v AS (SELECT DISTINCT {cols} FROM page_views WHERE user_id IS NOT NULL),
e AS (SELECT *, epoch_us(ts) + CAST(({gap_expr}) * 1000000 AS BIGINT) AS end_us FROM v),
m AS (SELECT *, max(end_us) OVER (PARTITION BY user_id ORDER BY ts, view_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM e),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR epoch_us(ts) > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts, view_id ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT user_id, min(ts) AS session_start, make_timestamp(max(end_us)) AS session_end,
       count(DISTINCT view_id) AS views{extra}
FROM g GROUP BY user_id, sid
"""


VIEW_SESSIONS_SQL = _sessions_sql("30", "view_id, ts, user_id, url", ", arg_min(url, (ts, view_id)) AS first_url")


def dynamic_view_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions where a view keeps its user's session open 30 s after status 200, 5 s otherwise."""
    v, parts = _user_views(spark, data_dir, "view_id", "ts", "user_id", "status")
    gap = F.when(F.col("status") == 200, 30).otherwise(5)
    s = win.sessionize_split(v, ["user_id"], "ts", gap, order="view_id", session_col="session_id", partitions=parts)
    return win.session_summary(s, ["user_id"], "session_id", [
        F.min("ts").alias("session_start"), F.count(F.lit(1)).alias("views")]).select(
        "user_id", "session_start", "session_end", "views")


DYNAMIC_VIEW_SESSIONS_SQL = _sessions_sql("CASE WHEN status = 200 THEN 30 ELSE 5 END", "view_id, ts, user_id, status", "")


def timeout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of 10 s event-time timeout sessions: start, duration, size, expired."""
    v, parts = _user_views(spark, data_dir, "view_id", "ts", "user_id")
    s = win.sessionize_split(v, ["user_id"], "ts", 10, order="view_id", session_col="session_id", partitions=parts)
    g = s.groupBy("user_id", "session_id").agg(F.min("ts").alias("session_start"), F.max("ts").alias("last_ts"),
                                                F.count(F.lit(1)).alias("num_events"))
    return g.select("user_id", "session_start",
                    ((F.unix_micros("last_ts") - F.unix_micros("session_start")) / 1000).cast("bigint").alias("duration_ms"),
                    "num_events", F.lit(True).alias("expired"))


TIMEOUT_SESSIONS_SQL = f"""
SELECT user_id, session_start, CAST((epoch_us(last_ts) - epoch_us(session_start)) // 1000 AS BIGINT) AS duration_ms,
       views AS num_events, TRUE AS expired
FROM ({_sessions_sql("10", "view_id, ts, user_id", ", max(ts) AS last_ts")})
"""


def numbered_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive numbers 1..n for distinct views in (ts, view_id) order, without a global window."""
    v = _views(spark, data_dir, "view_id", "ts")
    return smp.number_rows(v, ["ts", "view_id"], "row_number").select("row_number", "view_id", "ts")


NUMBERED_PAGE_VIEWS_SQL = """
SELECT row_number() OVER (ORDER BY ts, view_id) AS row_number, view_id, ts
FROM (SELECT DISTINCT view_id, ts FROM page_views)
"""


def event_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, value sum and distinct event types per 1-day window hopping by 6 hours."""
    e = Tables(spark, data_dir).events.where(F.col("ts").isNotNull())
    g = win.windowed_agg(e, [], "ts", "1 day", "6 hours", [
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum"),
        F.count_distinct("event_type").alias("event_types")])
    return g.select("window_start", "window_end", "events", "value_sum", "event_types")


EVENT_WINDOW_STATS_SQL = f"""
SELECT window_start, window_end, count(*) AS events, sum(value) AS value_sum,
       count(DISTINCT event_type) AS event_types
FROM ({_sliding_sql("SELECT ts, value, event_type FROM events WHERE ts IS NOT NULL", 86400, 21600)})
GROUP BY window_start, window_end
"""


def page_view_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct view joined to the rank rows of its url (the streaming job joins the same way)."""
    t = Tables(spark, data_dir)
    v = _views(spark, data_dir, "view_id", "ts", "user_id", "url")
    return v.join(t.web_ranks, "url").select("view_id", "ts", "user_id", "url", "page_rank", "avg_duration")


PAGE_VIEW_ENRICH_SQL = """
SELECT v.view_id, v.ts, v.user_id, v.url, r.page_rank, r.avg_duration
FROM (SELECT DISTINCT view_id, ts, user_id, url FROM page_views) v JOIN web_ranks r ON v.url = r.url
"""


def successive_views(views: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """(url, next_url) of every view that its user follows by another within ``gap_seconds``.

    Users are cut into hours, which run on separate tasks.  The views in the first seconds of an hour also
    stand at the end of the hour before, where only they can follow a view.
    """
    hour, at = 3_600_000_000, F.unix_micros("ts")
    block = F.floor(at / hour)
    early = (at % hour) <= gap_seconds * 1_000_000
    places = F.when(early, F.array(block, block - 1)).otherwise(F.array(block))
    placed = views.where("user_id IS NOT NULL").select("user_id", "ts", "view_id", "url", block.alias("own"), F.explode(places).alias("block"))
    order = Window.partitionBy("user_id", "block").orderBy("ts", "view_id")
    return (placed.withColumn("next", F.lead(F.struct("ts", "url")).over(order))
            .where((F.col("own") == F.col("block")) & (F.unix_micros("next.ts") - at <= gap_seconds * 1_000_000))
            .select("url", F.col("next.url").alias("next_url")))


def link_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors follow each link of the site, and its share of the moves away from the source page."""
    t = Tables(spark, data_dir)
    moves = successive_views(_views(spark, data_dir, "view_id", "ts", "user_id", "url")).groupBy("url", "next_url").agg(F.count(F.lit(1)).alias("clicks"))
    leaving = moves.groupBy("url").agg(F.sum("clicks").alias("moves")).withColumnRenamed("url", "src_url")
    source = t.web_docs.select(F.col("page_id").alias("src_page"), F.col("url").alias("src_url"))
    target = t.web_docs.select(F.col("page_id").alias("dst_page"), F.col("url").alias("dst_url"))
    links = t.page_links.distinct().join(source, "src_page").join(target, "dst_page")
    followed = links.join(moves.select(F.col("url").alias("src_url"), F.col("next_url").alias("dst_url"), "clicks"), ["src_url", "dst_url"], "left")
    clicks = F.coalesce("clicks", F.lit(0))
    return followed.join(leaving, "src_url", "left").select("src_page", "dst_page", clicks.alias("clicks"), (clicks / F.col("moves")).alias("share"))


LINK_CLICK_THROUGH_SQL = """
WITH v AS (SELECT DISTINCT view_id, ts, user_id, url FROM page_views WHERE user_id IS NOT NULL),
n AS (SELECT url, ts, lead(url) OVER w AS next_url, lead(ts) OVER w AS next_ts FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, view_id)),
m AS (SELECT url, next_url FROM n WHERE epoch_us(next_ts) - epoch_us(ts) <= 30000000),
c AS (SELECT url, next_url, count(*) AS k FROM m GROUP BY 1, 2), a AS (SELECT url, count(*) AS k FROM m GROUP BY 1)
SELECT l.src_page, l.dst_page, coalesce(c.k, 0) AS clicks, coalesce(c.k, 0) / a.k AS share
FROM (SELECT DISTINCT * FROM page_links) l JOIN web_docs s ON s.page_id = l.src_page JOIN web_docs d ON d.page_id = l.dst_page
LEFT JOIN c ON c.url = s.url AND c.next_url = d.url LEFT JOIN a ON a.url = s.url
"""


def stratified_view_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(f * n) views per status: 1 % of 200s, 10 % of 301s, half the 404s, all 500s."""
    v = _views(spark, data_dir, "view_id", "status", "ts", "url")
    s = smp.exact_stratified_sample(v, "status", {200: 0.01, 301: 0.1, 404: 0.5, 500: 1.0}, "view_id", seed=7)
    return s.select("view_id", "status", "ts", "url")


def random_split_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view in 'train' (about 80 %) or 'test' (about 20 %), copies of a view together."""
    v = Tables(spark, data_dir).page_views.select("view_id", "ts")
    return smp.hash_split(v, "view_id", {"train": 0.8, "test": 0.2}, seed=11, out="part")
