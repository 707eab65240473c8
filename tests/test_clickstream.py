import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import clickstream as C
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    (C.page_view_counts, C.PAGE_VIEW_COUNTS_SQL),
    (C.zip_error_rate, C.ZIP_ERROR_RATE_SQL),
    (C.active_users, C.ACTIVE_USERS_SQL),
    (C.local_day_views, C.LOCAL_DAY_VIEWS_SQL),
    (C.view_sessions, C.VIEW_SESSIONS_SQL),
    (C.dynamic_view_sessions, C.DYNAMIC_VIEW_SESSIONS_SQL),
    (C.timeout_sessions, C.TIMEOUT_SESSIONS_SQL),
    (C.numbered_page_views, C.NUMBERED_PAGE_VIEWS_SQL),
    (C.event_window_stats, C.EVENT_WINDOW_STATS_SQL),
    (C.page_view_enrich, C.PAGE_VIEW_ENRICH_SQL),
    (C.link_click_through, C.LINK_CLICK_THROUGH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, sf_dir()), duck, sql)


def test_stratified_sample_takes_exact_quota(spark, duck):
    got = C.stratified_view_sample(spark, sf_dir())
    counts = dict(got.groupBy("status").count().collect())
    n = dict(duck.execute("SELECT status, count(DISTINCT view_id) FROM page_views GROUP BY 1").fetchall())
    frac = {200: 0.01, 301: 0.1, 404: 0.5, 500: 1.0}
    for s, k in n.items():
        want = math.ceil(round(frac.get(s, 0) * k, 9))
        assert counts.get(s, 0) == want
    assert got.select("view_id").distinct().count() == got.count()
    again = C.stratified_view_sample(spark, sf_dir())
    assert sorted(r[0] for r in got.select("view_id").collect()) == sorted(r[0] for r in again.select("view_id").collect())


def test_random_split_share_and_copies(spark):
    got = C.random_split_views(spark, sf_dir())
    per_view = got.groupBy("view_id").agg(F.count_distinct("part").alias("p"), F.max("part").alias("part"))
    assert per_view.where("p > 1").count() == 0
    n = per_view.count()
    test = per_view.where("part = 'test'").count()
    assert abs(test / n - 0.2) <= 0.01 + 3 * math.sqrt(0.16 / n)


def test_split_sessions_equal_single_window(spark):
    from quarry.operators import windows as W
    v = C._views(spark, sf_dir(), "view_id", "ts", "user_id", "status").where(F.col("user_id").isNotNull())
    gap = F.when(F.col("status") == 200, 30).otherwise(5)
    one = W.sessionize(v, ["user_id"], "ts", gap, order="view_id").groupBy("user_id", "session_id").agg(
        F.min("ts").alias("s"), F.max("__end_us").alias("e"), F.count(F.lit(1)).alias("n")).drop("session_id")
    want = sorted(map(tuple, one.collect()))
    for block in (7, 600, 3600):
        two = W.sessionize_split(v, ["user_id"], "ts", gap, order="view_id", block_seconds=block).groupBy(
            "user_id", "session_start_us").agg(F.min("ts").alias("s"), F.max("__end_us").alias("e"), F.count(F.lit(1)).alias("n")).drop("session_start_us")
        assert sorted(map(tuple, two.collect())) == want


def test_successive_views_cross_the_hour(spark):
    import datetime
    start = datetime.datetime(2026, 3, 1, 0, 59, 40)
    # Seconds after the start, user and url of made-up views; the hour ends after 20 seconds.
    views = [(0, 1, "a"), (19, 1, "b"), (20, 1, "c"), (49, 1, "d"), (80, 1, "e"), (80, 1, "f"), (25, 2, "x"), (55, 2, "y"), (60, None, "z")]
    rows = [(i, start + datetime.timedelta(seconds=s), u, url) for i, (s, u, url) in enumerate(views)]
    df = spark.createDataFrame(rows, "view_id long, ts timestamp, user_id long, url string")
    assert sorted(map(tuple, C.successive_views(df).collect())) == [("a", "b"), ("b", "c"), ("c", "d"), ("e", "f"), ("x", "y")]


def test_sample_sends_no_stratum_to_one_task(spark):
    from quarry.operators.sampling import exact_stratified_sample
    rows = spark.range(1000).selectExpr("id", "1 AS status")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = exact_stratified_sample(rows, "status", {1: 0.1}, "id")
        assert sample.count() == 100 and "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_session_tasks_follow_the_number_of_views(spark, monkeypatch):
    """More views are dealt out to more tasks, so one task sorts no more of them."""
    from quarry.operators import windows as W
    whole = sorted(map(tuple, C.view_sessions(spark, sf_dir()).collect()))
    monkeypatch.setattr(C, "TASK_VIEWS", 1000)
    views, parts = C._user_views(spark, sf_dir(), "view_id", "ts", "user_id")
    assert parts > spark.read.parquet(f"{sf_dir()}/page_views.parquet").count() / 1000
    assert views.rdd.getNumPartitions() == parts
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # large tables are not broadcast
    try:
        assert W.sessionize_split(views, ["user_id"], "ts", 30, order="view_id", partitions=parts).rdd.getNumPartitions() == parts
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, C.view_sessions(spark, sf_dir()).collect())) == whole
