"""Jobs that treat a table as a sequence of batches: per-window models scoring later records, online
linear models, a sequential A/B test, message-broker bridge records, socket-style windowed word
counts and concurrent lookup enrichment."""

from __future__ import annotations

import ipaddress

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import text as tx
from quarry.functions.binary import decode_machine_event, encode_machine_event
from quarry.functions.distributions import t_two_sided_p
from quarry.operators import windows as win
from quarry.operators.enrich import async_enrich
from quarry.operators.learners import learn_in_batches
from quarry.operators.relational import asof_join_split
from quarry.plans.features import DIM, embedding_rows
from quarry.sources.tables import Tables


def windowed_model_scoring(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """A model per five-second window of the grade ticks (their mean) predicts the grade that belongs to each
    salary tick: the latest model whose window closed at or before the tick; none yet gives NULL."""
    ticks = Tables(spark, data_dir).person_ticks.where(F.col("tick_ts").isNotNull()).withColumn("stream", F.lit(0))
    models = win.windowed_agg(ticks.where("source = 'grades'"), ["stream"], "tick_ts", size, None, [F.avg("value").alias("mean_grade")])
    models = models.withColumn("model_seq", F.unix_micros("window_end"))
    # All ticks share one model at a time, so the as-of attachment is split by minutes.
    scored = asof_join_split(ticks.where("source = 'salaries'"), models, ["stream"], "tick_ts", "window_end",
                             {"mean_grade": "prediction", "window_end": "model_window_end"}, "seq", "model_seq",
                             block_micros=600_000_000)
    return scored.select("seq", "name", "tick_ts", F.col("value").alias("salary"), "prediction", "model_window_end")


def streaming_linear_models(spark: SparkSession, data_dir: str, batch_rows: int = 100, steps: int = 5,
                            rate: float = 0.1) -> DataFrame:
    """Linear (label from the 64 slots) and logistic (label < 5) models updated by gradient steps on each
    batch of 100 embeddings in id order, each batch first scored with the model so far."""
    e = embedding_rows(spark, data_dir).where(F.col("label").isNotNull()).select(
        "vec_id", "x", F.col("label").cast("double").alias("y"), F.when(F.col("label") < 5, 1.0).otherwise(0.0).alias("b"))

    def learn(model: np.ndarray, batch: dict[str, np.ndarray]) -> tuple[np.ndarray, list[float]]:
        linear, logistic = np.split(model, 2)
        x, y, b = np.column_stack([np.ones(len(batch["y"])), batch["x"]]), batch["y"], batch["b"]
        scores = [len(y), ((x @ linear - y) ** 2).mean(), ((1 / (1 + np.exp(-(x @ logistic))) >= 0.5) == (b == 1)).mean()]
        for _ in range(steps):
            linear = linear - rate * (x.T @ (x @ linear - y)) / len(y)
            logistic = logistic - rate * (x.T @ (1 / (1 + np.exp(-(x @ logistic))) - b)) / len(y)
        return np.concatenate([linear, logistic]), scores

    _, reports = learn_in_batches(e, ["vec_id"], batch_rows, np.zeros(2 * (DIM + 1)), learn)
    scores = F.explode(F.create_map(F.lit("linear"), F.col("report")[1], F.lit("logistic"), F.col("report")[2])).alias("model", "score_before_update")
    return (reports.select(F.col("batch").cast("int"), F.col("report")[0].cast("int").alias("rows"), scores)
            .select("model", "batch", "rows", "score_before_update").orderBy("batch", "model"))


def streaming_ab_test(spark: SparkSession, data_dir: str, batch: str = "1 hour", max_batches: int = 48,
                      alpha: float = 0.05) -> DataFrame:
    """Welch t-test of the failed-view rate between users with even (A) and odd (B) ids over all views
    seen so far, batch after batch (hourly), stopping at the first significant batch or the limit."""
    v = Tables(spark, data_dir).page_views.select("view_id", "ts", "user_id", "status").distinct().where(F.col("user_id").isNotNull())
    v = v.select(F.window("ts", batch).start.alias("b"), F.when(F.pmod("user_id", F.lit(2)) == 0, "A").otherwise("B").alias("g"),
                 F.when(F.col("status") != 200, 1.0).otherwise(0.0).alias("x"))
    per = v.groupBy("b", "g").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("s2"))
    w = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.select("b", "g", F.sum("n").over(w).alias("n"), F.sum("s").over(w).alias("s"), F.sum("s2").over(w).alias("s2"))
    rows = sorted(cum.collect(), key=lambda r: r["b"])
    batches = sorted({r["b"] for r in rows})
    last = {}
    out = []
    for i, b in enumerate(batches[:max_batches]):
        for r in rows:
            if r["b"] == b:
                last[r["g"]] = r
        if len(last) < 2 or any(last[g]["n"] < 2 for g in "AB"):
            continue
        m = {g: last[g]["s"] / last[g]["n"] for g in "AB"}
        var = {g: (last[g]["s2"] - last[g]["n"] * m[g] ** 2) / (last[g]["n"] - 1) for g in "AB"}
        se2 = {g: var[g] / last[g]["n"] for g in "AB"}
        den = se2["A"] + se2["B"]
        if den <= 0:
            continue
        t = (m["A"] - m["B"]) / den ** 0.5
        dof = den ** 2 / sum(se2[g] ** 2 / (last[g]["n"] - 1) for g in "AB")
        p = t_two_sided_p(t, dof)
        out.append((i, b, int(last["A"]["n"]), int(last["B"]["n"]), float(t), float(dof), float(p), p < alpha))
        if p < alpha:
            break
    return spark.createDataFrame(out, "batch int, batch_start timestamp, n_a bigint, n_b bigint, t double, dof double, "
                                      "p_value double, significant boolean")


def kafka_event_bridge(spark: SparkSession, data_dir: str, start_offsets: dict[int, int] | None = None,
                       out_topic: str = "machine-events-decoded") -> DataFrame:
    """The records the bridge writes: valid automaton events from the source topic (from the chosen
    start offset of each partition), re-encoded, keyed by source address, for ``out_topic``.

    The source topic's rows have the broker record layout (partition, offset, timestamp, value);
    ``quarry.sources.brokers`` builds the reader and writer options for a live broker.
    """
    m = Tables(spark, data_dir).machine_events.distinct()
    if start_offsets:
        cond = F.lit(False)
        for p, o in start_offsets.items():
            cond = cond | ((F.col("kafka_partition") == p) & (F.col("kafka_offset") >= o))
        m = m.where(cond)
    d = m.withColumn("e", decode_machine_event(F.col("payload"))).where("e.valid")
    return d.select(F.lit(out_topic).alias("topic"), F.col("e.address").cast("string").alias("key"),
                    encode_machine_event(F.col("e.address"), F.col("e.event_type")).alias("value"),
                    F.col("kafka_partition").alias("source_partition"), F.col("kafka_offset").alias("source_offset"))


def socket_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Word counts per 5 s window over text lines stamped with their arrival time; the server log lines
    stand in for the socket feed, stamped with the time each line carries."""
    lines = Tables(spark, data_dir).access_lines
    stamp = F.try_to_timestamp(F.regexp_extract("line", r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2}) [+\-]\d{4}\]", 1),
                               F.lit("dd/MMM/yyyy:HH:mm:ss"))
    stamped = lines.select(stamp.alias("arrival"), "line").where(F.col("arrival").isNotNull())
    return windowed_line_words(stamped, "line", "arrival", size)


def windowed_line_words(lines: DataFrame, text: str, ts: str, size: str) -> DataFrame:
    """Whitespace words per tumbling window of ``ts``; works on batch and streaming lines alike."""
    words = lines.select(ts, F.explode(tx.whitespace_tokens(text)).alias("word"))
    return win.windowed_agg(words, ["word"], ts, size, None, [F.count(F.lit(1)).alias("count")]).select(
        "window_start", "window_end", "word", "count")


def network_of(ip: str | None, timeout: float | None = None) -> str | None:
    """Stand-in lookup service: the /16 network and address class of an IPv4 address.  It answers at once,
    so ``timeout`` never runs out."""
    if not ip:
        return None
    try:
        a = ipaddress.IPv4Address(ip.strip())
    except ValueError:
        return None
    kind = "private" if a.is_private else "public"
    net = ipaddress.IPv4Network(f"{a}/16", strict=False)
    return f"{net} {kind}"


def async_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit enriched with its client network through concurrent lookups (20 in flight per task,
    10 s timeout); ``network_error`` names what kept a lookup from answering."""
    v = Tables(spark, data_dir).web_visits.select("ip", "url", "visit_date")
    return async_enrich(v, "ip", network_of, "network", T.StringType(), capacity=20, timeout=10.0)
