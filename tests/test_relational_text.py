import pytest

from quarry.plans import relational as R
from quarry.plans import text as X
from tests.compare import assert_same
from tests.conftest import sf_dir

CASES = [
    (R.shipping_priority, R.SHIPPING_PRIORITY_SQL),
    (R.returned_items_revenue, R.RETURNED_ITEMS_REVENUE_SQL),
    (R.unvisited_pages, R.UNVISITED_PAGES_SQL),
    (R.supplier_revenue, R.SUPPLIER_REVENUE_SQL),
    (R.ticks_asof, R.TICKS_ASOF_SQL),
    (X.word_count, X.WORD_COUNT_SQL),
    (X.top_words, X.TOP_WORDS_SQL),
    (X.numeric_token_routing, X.NUMERIC_TOKEN_ROUTING_SQL),
    (X.access_log_stats, X.ACCESS_LOG_STATS_SQL),
    (X.empty_field_audit, X.EMPTY_FIELD_AUDIT_SQL),
    (X.distinct_visitors_per_url, X.DISTINCT_VISITORS_PER_URL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql):
    assert_same(job(spark, sf_dir()), duck, sql)


def test_asof_split_equals_single_window(spark):
    from quarry.operators.relational import asof_join, asof_join_split
    from quarry.sources.tables import Tables
    t = Tables(spark, sf_dir()).person_ticks
    sal = t.where("source = 'salaries'").selectExpr("seq", "name", "tick_ts", "value AS salary")
    gr = t.where("source = 'grades'").select("name", "value", "tick_ts", "seq")
    args = (["name"], "tick_ts", "tick_ts", {"value": "grade", "tick_ts": "grade_ts"}, "seq", "seq")
    one = sorted(map(tuple, asof_join(sal, gr, *args).collect()), key=repr)
    for block in (1_000_000, 60_000_000, 3_600_000_000):
        got = sorted(map(tuple, asof_join_split(sal, gr, *args, block_micros=block).collect()), key=repr)
        assert got == one


def test_spread_only_widens_narrow_inputs(spark):
    from quarry.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide


def test_complete_rows_are_written(spark, tmp_dir):
    rows = spark.newSession().createDataFrame([("a", 1), (" ", 2), (None, 3), ("b", None), ("a", 1)], "name string, n int")
    counts = X.write_complete_rows(rows, f"{tmp_dir}/rows")
    assert dict(counts) == {"name": 2, "n": 1}
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_dir}/rows").collect())) == [("a", 1), ("a", 1)]


def test_text_lines_keep_every_value(spark):
    from quarry.sources.files import stored_as_text
    rows = spark.createDataFrame([("a|b", 0.1, None), ("\\N", 1e300, 2), (None, None, 3), ("x\ny", -0.0, 4), ("", 1 / 3, 5)], "s string, d double, n int")
    assert sorted(map(str, stored_as_text(rows, "text-lines").collect())) == sorted(map(str, rows.collect()))
