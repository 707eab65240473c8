import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.enrich import async_enrich
from quarry.operators.learners import learn_in_batches
from quarry.plans import online as ON
from tests.conftest import sf_dir


def test_windowed_model_scoring_uses_closed_windows(spark):
    got = ON.windowed_model_scoring(spark, sf_dir())
    assert got.where(F.col("model_window_end") > F.col("tick_ts")).count() == 0
    assert got.where(F.col("prediction").isNotNull()).count() > 0


def test_ab_test_stops_at_significance_or_limit(spark):
    rows = ON.streaming_ab_test(spark, sf_dir()).collect()
    assert rows
    assert all(not r.significant for r in rows[:-1])
    assert all(0 <= r.p_value <= 1 for r in rows)


def test_t_p_value_known():
    from quarry.functions.distributions import t_two_sided_p
    assert math.isclose(t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(0.0, 5), 1.0)


def test_bridge_round_trips_payloads(spark):
    from quarry.functions.binary import decode_machine_event
    got = ON.kafka_event_bridge(spark, sf_dir(), {0: 5})
    assert got.where((F.col("source_partition") == 0) & (F.col("source_offset") < 5)).count() == 0
    d = got.select(decode_machine_event(F.col("value")).alias("d"), "key")
    assert d.where(~F.col("d.valid") | (F.col("d.address").cast("string") != F.col("key"))).count() == 0


def test_socket_word_count_and_enrich(spark):
    assert ON.socket_word_count(spark, sf_dir()).count() > 0
    e = ON.async_lookup_enrich(spark, sf_dir())
    assert e.count() == spark.read.parquet(f"{sf_dir()}/web_visits.parquet").count()
    assert ON.network_of("10.1.2.3") == "10.1.0.0/16 private" and ON.network_of("junk") is None


def test_online_linear_models(spark):
    rows = ON.streaming_linear_models(spark, sf_dir()).collect()
    lin = [r.score_before_update for r in rows if r.model == "linear"]
    assert len(lin) >= 2 and lin[-1] < lin[0]


def test_models_pass_from_task_to_task(spark):
    """Tasks of two batches each end with the same model as one task with all batches."""
    rows = spark.range(95).selectExpr("id", "array(cast(id AS double)) AS x").repartition(3)

    def learn(model, batch):
        return model * 0.5 + batch["x"].sum(axis=0), [len(batch["x"]), model[0]]

    want, now = [], 0.0
    for at in range(0, 95, 10):
        want.append((at // 10, [len(range(at, min(at + 10, 95))), now]))
        now = now * 0.5 + sum(range(at, min(at + 10, 95)))
    for block_rows in (20, 1000):
        model, reports = learn_in_batches(rows, ["id"], 10, np.zeros(1), learn, block_rows)
        assert model.tolist() == [now] and sorted(map(tuple, reports.collect())) == want


def test_windowed_model_scoring_brute_force(spark, duck):
    want = dict(duck.execute("""
        WITH m AS (SELECT make_timestamp(epoch_us(tick_ts) // 5000000 * 5000000 + 5000000) AS we, avg(value) AS mm
                   FROM person_ticks WHERE tick_ts IS NOT NULL AND source = 'grades' GROUP BY 1)
        SELECT t.seq, (SELECT mm FROM m WHERE m.we <= t.tick_ts ORDER BY m.we DESC LIMIT 1)
        FROM person_ticks t WHERE tick_ts IS NOT NULL AND source = 'salaries'""").fetchall())
    got = dict((r.seq, r.prediction) for r in ON.windowed_model_scoring(spark, sf_dir()).collect())
    assert set(got) == set(want)
    assert all((got[k] is None and want[k] is None) or math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_failed_lookups_keep_their_records(spark):
    def lookup(key, timeout):
        if key == "slow":
            raise TimeoutError(f"no answer in {timeout} s")
        return {"a": "1"}[key]

    rows = spark.createDataFrame([("a",), ("slow",), ("b",)], "k string").coalesce(1)
    got = async_enrich(rows, "k", lookup, "v", timeout=2.0).collect()
    assert [tuple(r) for r in got] == [("a", "1", None), ("slow", None, "TimeoutError: no answer in 2.0 s"), ("b", None, "KeyError: 'b'")]
