import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_sf_value, kolmogorov_p
from quarry.operators import folds, stats
from quarry.plans import cars as K
from quarry.plans import machines as M
from quarry.plans import relational as R
from tests.compare import assert_same
from tests.conftest import sf_dir


def test_top_speed_rules(spark):
    rows = [(1, 70, 0.0, 0), (1, 40, 50.0, 4000),  # exactly the distance does not fire
            (1, 70, 50.5, 10_000),                 # the first reading is ten seconds old and no longer counts
            (2, 80, 0.0, 0), (2, 80, 60.0, 1000)]  # of equal speeds the earlier reading is reported
    df = spark.createDataFrame(rows, "car_id int, speed int, distance double, ts_ms long")
    got = folds.delta_trigger_max(df, "car_id", "ts_ms", "distance", "speed").collect()
    assert sorted((r.car_id, r.fire_ts_ms, r.speed, r.distance) for r in got) == [(1, 10_000, 70, 50.5), (2, 1000, 80, 0.0)]


def _top_speed_brute(pdf):
    out = []
    for car, g in pdf.groupby("car_id"):
        g = g.sort_values("ts_ms").to_dict("records")
        anchor = g[0]["distance"]
        for r in g[1:]:
            if r["distance"] - anchor > 50:
                anchor = r["distance"]
                cands = [c for c in g if r["ts_ms"] - 10000 < c["ts_ms"] <= r["ts_ms"]]
                best = max(cands, key=lambda c: (c["speed"], -c["ts_ms"]))
                out.append((car, r["ts_ms"], best["speed"], best["distance"], best["ts_ms"]))
    return sorted(out)


def test_top_speed_matches_brute_force(spark, duck):
    pdf = duck.execute("SELECT DISTINCT * FROM car_readings").df()
    want = _top_speed_brute(pdf)
    got = sorted(tuple(r) for r in K.top_speed_alerts(spark, sf_dir()).collect())
    assert got == want


def test_top_speed_of_one_busy_car_in_blocks(spark):
    """Blocks of ten to sixty seconds fire like the whole history, whatever the distances do."""
    luck = np.random.default_rng(4)
    t = np.cumsum(luck.integers(500, 4000, 1500))
    for steps in (luck.exponential(12, 1500), luck.normal(4, 30, 1500), np.full(1500, 10.1)):
        pdf = pd.DataFrame({"car_id": 7, "speed": luck.integers(30, 40, 1500), "distance": np.cumsum(steps), "ts_ms": t})
        df = spark.createDataFrame(pdf).repartition(3)
        want = _top_speed_brute(pdf)
        for block in (10_000, 60_000):
            got = folds.delta_trigger_max(df, "car_id", "ts_ms", "distance", "speed", block_ms=block)
            assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 50


def test_automaton_examples(spark):
    seqs = {1: "abegcdg", 2: "agbeg"}
    rows = [(k, i, e) for k, s in seqs.items() for i, e in enumerate(s)]
    df = spark.createDataFrame(rows, "address int, kafka_offset long, event_type string")
    got = folds.automaton_alerts(df, "address", "kafka_offset", "event_type", keep=["kafka_offset"]).collect()
    assert [(r.address, r.state, r.event_type, r.kafka_offset) for r in got] == [(2, "W", "g", 1)]


def test_state_machine_alerts_brute_force(spark, duck):
    dec = M.machine_event_decode(spark, sf_dir()).toPandas()
    want = []
    for addr, g in dec.groupby("address"):
        state = "Initial"
        for r in g.sort_values("kafka_offset").itertuples():
            nxt = folds.MACHINE_TRANSITIONS.get((state, r.event_type))
            if nxt is None:
                want.append((addr, r.kafka_partition, r.kafka_offset, state, r.event_type))
            else:
                state = "Initial" if nxt == "Terminal" else nxt
    got = sorted(tuple(r) for r in M.state_machine_alerts(spark, sf_dir()).collect())
    assert got == sorted(want)
    assert len(want) > 0


def test_fleet_status_brute_force(spark):
    events = M.machine_event_decode(spark, sf_dir()).toPandas()
    want = {}
    for addr, g in events.groupby("address"):
        state, since, runs, bad = "Initial", None, 0, 0
        for r in g.sort_values("kafka_offset").itertuples():
            after = folds.MACHINE_TRANSITIONS.get((state, r.event_type))
            if after is None:
                bad += 1
                continue
            state, since, runs = ("Initial", r.ts, runs + 1) if after == "Terminal" else (after, r.ts, runs)
        want[addr] = (state, since, len(g), runs, bad)
    decoded = M.decoded_events(spark, sf_dir()).where("valid")
    for block in (7, 1 << 16):
        rows = folds.automaton_status_split(decoded, "address", "kafka_offset", "event_type", "ts", block=block).collect()
        assert {r.address: (r.state, r.state_since, r.events, r.completed_runs, r.invalid_events) for r in rows} == want
    assert M.machine_fleet_status(spark, sf_dir()).count() == len(want)


def test_invalid_machine_events_are_written_apart(spark):
    import datetime
    at = datetime.datetime(2026, 3, 1)
    rows = [(0, 0, at, b"\x01\x00\x00\x7f\x00\x00\x00\x00"), (0, 1, at, b"short"), (0, 2, at, b"\x00" * 4 + b"\xff" * 4)]
    raw = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, ts timestamp, payload binary")
    decoded = raw.withColumn("d", M.decode_machine_event(F.col("payload"))).select("*", "d.*").drop("d")
    bad = M.split_events(decoded).where("NOT valid").collect()
    assert sorted((r.kafka_offset, bytes(r.payload)) for r in bad) == [(1, rows[1][3]), (2, rows[2][3])]


def test_machine_event_round_trip(spark):
    from quarry.functions.binary import encode_machine_event
    d = M.decoded_events(spark, sf_dir()).where("valid")
    bad = d.where(encode_machine_event(F.col("address"), F.col("event_type")) != F.col("payload")).count()
    assert bad == 0


def test_chi2_tail_closed_form():
    for x in [0.5, 3.0, 12.6, 40.0, 300.0]:
        for m in [1, 3, 5]:
            k = 2 * m
            closed = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(m))
            assert math.isclose(chi2_sf_value(x, k), closed, rel_tol=1e-9, abs_tol=1e-300)


def test_event_type_uniformity(spark):
    dec = M.machine_event_decode(spark, sf_dir()).toPandas()
    n = len(dec)
    counts = [int((dec.event_type == t).sum()) for t in "abcdefg"]
    stat = sum((c - n / 7) ** 2 / (n / 7) for c in counts)
    r = M.event_type_uniformity(spark, sf_dir()).collect()[0]
    assert r.events == n and r.dof == 6
    assert math.isclose(r.statistic, stat, rel_tol=1e-9)
    assert math.isclose(r.p_value, chi2_sf_value(stat, 6), rel_tol=1e-9)


def test_speed_ks_statistic(spark, duck):
    s = duck.execute("SELECT speed FROM (SELECT DISTINCT * FROM car_readings)").df()["speed"].to_numpy(float)
    z = np.sort((s - s.mean()) / s.std(ddof=1))
    n = len(z)
    cdf = np.array([0.5 * (1 + math.erf(v / math.sqrt(2))) for v in z])
    d = max(np.max(np.arange(1, n + 1) / n - cdf), np.max(cdf - np.arange(0, n) / n))
    r = K.speed_normality_ks(spark, sf_dir()).collect()[0]
    assert r.readings == n
    assert math.isclose(r.statistic, d, rel_tol=1e-9)
    assert 0.0 <= r.p_value <= 1.0


def test_kolmogorov_p_values():
    # Known values: the exact distribution for 10 and 100 values, the limiting one for very many.
    assert math.isclose(kolmogorov_p(0.40925, 10), 0.05, rel_tol=0.03)
    assert math.isclose(kolmogorov_p(0.13403, 100), 0.05, rel_tol=0.01)
    assert math.isclose(kolmogorov_p(1.3581e-4, 10**8), 0.05, rel_tol=0.001)
    assert kolmogorov_p(0.0, 50) == 1.0 and kolmogorov_p(1.0, 10**6) == 0.0


def test_correlation_of_constant_and_tied_columns(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 7.0), (1.0, 6.0, 7.0), (2.0, 9.0, 7.0), (None, 1.0, 7.0)], "a double, b double, c double")
    ranked = stats.with_average_ranks(rows, {"a": "ra", "b": "rb"})
    assert sorted((r.ra, r.rb) for r in ranked.collect()) == [(1.5, 1.0), (1.5, 2.0), (3.0, 3.0)]
    got = ranked.agg(stats.correlation("ra", "rb"), stats.correlation("a", "c")).first()
    assert math.isclose(got[0], 0.75 ** 0.5) and got[1] is None


def test_fibonacci_steps(spark, duck):
    assert_same(R.fibonacci_steps(spark, sf_dir()), duck, R.FIBONACCI_STEPS_SQL)
    df = spark.createDataFrame([(1, 40), (29, 38), (11, 15), (1, 1), (10, 6), (7, 9), (150, 3)], "a long, b long")
    got = [r.s for r in df.select(folds.iterate_pairs(F.col("a"), F.col("b")).steps.alias("s")).collect()]
    assert got == [3, 2, 4, 10, 6, 5, 1]


def test_folds_with_keys_spanning_batches(spark, duck):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        test_state_machine_alerts_brute_force(spark, duck)
        test_top_speed_matches_brute_force(spark, duck)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_split_automaton_equals_single_pass(spark):
    from quarry.plans import machines as MM
    d = MM.machine_event_decode(spark, sf_dir())
    one = folds.automaton_alerts(d, "address", "kafka_offset", "event_type", keep=["kafka_partition", "kafka_offset"])
    for blk in (7, 64, 1 << 16):
        split = folds.automaton_alerts_split(d, "address", "kafka_offset", "event_type", keep=["kafka_partition", "kafka_offset"], block=blk)
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, one.collect()))


def test_split_automaton_hot_key(spark):
    seq = "abegcdgagbegxcb" * 40
    rows = [(1, i, e) for i, e in enumerate(seq)] + [(2, i, e) for i, e in enumerate("agbeg")]
    df = spark.createDataFrame(rows, "address int, kafka_offset long, event_type string")
    one = folds.automaton_alerts(df, "address", "kafka_offset", "event_type", keep=["kafka_offset"])
    split = folds.automaton_alerts_split(df, "address", "kafka_offset", "event_type", keep=["kafka_offset"], block=5)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, one.collect()))


def test_split_count_windows_equal_window_forms(spark):
    from pyspark.sql import functions as F

    from quarry.operators import windows as W
    # Made-up readings: one car with many readings (a hot key) and two small ones, including a tail.
    rows = [(1, i * 37 % 101, i * 1000) for i in range(257)] + [(2, 5, 0), (2, 7, 1000)] + [(3, i, i) for i in range(12)]
    df = spark.createDataFrame(rows, "car_id int, speed int, ts_ms long")
    blk = F.floor(F.col("ts_ms") / 3000)
    aggs = [F.min("ts_ms").alias("first"), F.sum("speed").alias("s")]
    a = W.count_blocks(df, ["car_id"], "ts_ms", 10, aggs)
    b = W.count_blocks_split(df, ["car_id"], "ts_ms", 10, aggs, blk)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))
    c = W.sliding_count_window(df, ["car_id"], "ts_ms", 10, 5, "speed").select("car_id", "n", "readings", "value_sum", "values_text")
    d = W.sliding_count_window_split(df, ["car_id"], "ts_ms", 10, 5, "speed", blk).select(*c.columns)
    assert sorted(map(tuple, c.collect())) == sorted(map(tuple, d.collect()))


def test_cumulative_sums_across_partitions(spark):
    import random

    from quarry.operators.sampling import cumulative_sums
    rnd = random.Random(3)
    rows = [(i, float(rnd.randint(0, 9))) for i in rnd.sample(range(100000), 5000)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(7)
    got = {r.k: r.cum_v for r in cumulative_sums(df, ["k"], ["v"]).collect()}
    acc = 0.0
    for k, v in sorted(rows):
        acc += v
        assert got[k] == acc
    down = {r.k: r.cum_v for r in cumulative_sums(df, ["k"], ["v"], descending=True).collect()}
    acc = 0.0
    for k, v in sorted(rows, reverse=True):
        acc += v
        assert down[k] == acc
