"""Streaming jobs.  Each takes a streaming DataFrame and output/checkpoint locations, runs on what is
available (``availableNow``) and can be stopped and restarted from its checkpoint at any batch.

Stateful steps use ``applyInPandasWithState``: Spark shuffles rows by key, keeps the per-key state in
the checkpointed state store and hands each key's new rows to the function once per micro-batch.
Rows of a key are assumed to arrive in order across micro-batches (as from a partitioned topic);
within a micro-batch they are sorted by the order column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.functions import text as tx
from quarry.operators import folds
from quarry.streaming.replay import batch_sink, run_available


def _start(df_or_writer, checkpoint: str, sink: str | None = None, transform=None, mode: str = "append"):
    w = df_or_writer.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(batch_sink(sink, transform))
    return run_available(w)


def state_machine_stream(decoded: DataFrame, checkpoint: str, sink: str, transitions=None, initial="Initial",
                         terminal="Terminal"):
    """Per-address automaton over a stream of decoded events; alerts go to ``sink`` per batch."""
    transitions = transitions or folds.MACHINE_TRANSITIONS
    out = "address int, kafka_partition int, kafka_offset long, state string, event_type string"

    def step(key, pdfs, state):
        cur = state.get[0] if state.exists else initial
        pdf = pd.concat(list(pdfs)).sort_values("kafka_offset", kind="stable")
        rows = []
        for p, o, e in zip(pdf["kafka_partition"], pdf["kafka_offset"], pdf["event_type"]):
            nxt = transitions.get((cur, e))
            if nxt is None:
                rows.append((key[0], p, o, cur, e))
            else:
                cur = initial if nxt == terminal else nxt
        state.update((cur,))
        yield pd.DataFrame(rows, columns=["address", "kafka_partition", "kafka_offset", "state", "event_type"])

    alerts = decoded.select("address", "kafka_partition", "kafka_offset", "event_type").groupBy("address").applyInPandasWithState(
        step, out, "state string", "append", GroupStateTimeout.NoTimeout)
    return _start(alerts, checkpoint, sink)


def top_speed_stream(readings: DataFrame, checkpoint: str, sink: str, threshold: float = 50.0, keep_ms: int = 10_000):
    """Top-speed trigger per car over a reading stream.  State: the anchor distance and the readings of
    the last ``keep_ms`` (all a future firing can choose from)."""
    out = "car_id int, fire_ts_ms long, speed int, distance double, ts_ms long"
    st = "anchor double, ts array<long>, speed array<int>, dist array<double>"

    def step(key, pdfs, state):
        pdf = pd.concat(list(pdfs)).drop_duplicates(["ts_ms"]).sort_values("ts_ms", kind="stable")
        if state.exists:
            anchor, ts0, sp0, di0 = state.get
            ts0, sp0, di0 = list(ts0 or []), list(sp0 or []), list(di0 or [])
            last = ts0[-1] if ts0 else None
            if last is not None:
                pdf = pdf[pdf["ts_ms"] > last]
            start = len(ts0)
        else:
            anchor, ts0, sp0, di0, start = None, [], [], [], 1
        t = np.array(ts0 + pdf["ts_ms"].tolist(), dtype="int64")
        s = np.array(sp0 + pdf["speed"].tolist())
        d = np.array(di0 + pdf["distance"].tolist(), dtype="float64")
        if len(t) == 0:
            return
        if anchor is None:
            anchor = float(d[0])
        fires, anchor = folds.delta_fires(t, d, s, anchor, start, threshold, keep_ms)
        keep = t > t[-1] - keep_ms
        state.update((float(anchor), t[keep].tolist(), [int(x) for x in s[keep]], d[keep].tolist()))
        yield pd.DataFrame([(key[0], *f) for f in fires], columns=["car_id", "fire_ts_ms", "speed", "distance", "ts_ms"])

    fired = readings.select("car_id", "speed", "distance", "ts_ms").groupBy("car_id").applyInPandasWithState(
        step, out, st, "append", GroupStateTimeout.NoTimeout)
    return _start(fired, checkpoint, sink)


def timeout_sessions_stream(views: DataFrame, checkpoint: str, sink: str, timeout_s: int = 10):
    """Event-time sessions per user that expire after ``timeout_s`` without a view.  Every change emits
    an update row (expired false); a session that times out emits a final row (expired true)."""
    out = "user_id long, session_start timestamp, duration_ms long, num_events long, expired boolean"
    to_us = timeout_s * 1_000_000

    def row(u, s, last, n, expired):
        return (u, pd.Timestamp(s, unit="us", tz="UTC"), (last - s) // 1000, n, expired)

    def step(key, pdfs, state):
        u = key[0]
        if state.hasTimedOut:
            s, last, n = state.get
            state.remove()
            yield pd.DataFrame([row(u, s, last, n, True)], columns=out_cols)
            return
        s, last, n = state.get if state.exists else (None, None, 0)
        rows = []
        pdf = pd.concat(list(pdfs)).drop_duplicates(["view_id"]).sort_values(["ts", "view_id"], kind="stable")
        for t in (pdf["ts"].astype("int64") // 1000).tolist():
            if s is None:
                s, last, n = t, t, 1
            elif t - last > to_us:
                rows.append(row(u, s, last, n, True))
                s, last, n = t, t, 1
            else:
                s, last, n = min(s, t), max(last, t), n + 1
        state.update((s, last, n))
        state.setTimeoutTimestamp(last // 1000 + to_us // 1000)
        rows.append(row(u, s, last, n, False))
        yield pd.DataFrame(rows, columns=out_cols)

    out_cols = ["user_id", "session_start", "duration_ms", "num_events", "expired"]
    v = views.where(F.col("user_id").isNotNull()).withWatermark("ts", f"{timeout_s} seconds").dropDuplicates(["view_id", "ts"])
    sess = v.select("user_id", "view_id", "ts").groupBy("user_id").applyInPandasWithState(
        step, out, "start long, last long, n long", "update", GroupStateTimeout.EventTimeTimeout)
    return _start(sess, checkpoint, sink, mode="update")


def running_word_count_stream(messages: DataFrame, checkpoint: str, sink: str):
    """Rolling count per word, one output per occurrence in (offset, position) order, kept across
    restarts in keyed state."""
    from quarry.plans.tickets import descriptions
    occ = descriptions(messages).select("kafka_offset", F.posexplode(tx.word_tokens("description")).alias("position", "word"))
    out = "kafka_offset long, position int, word string, count long"

    def step(key, pdfs, state):
        c = state.get[0] if state.exists else 0
        pdf = pd.concat(list(pdfs)).sort_values(["kafka_offset", "position"], kind="stable")
        counts = np.arange(c + 1, c + 1 + len(pdf))
        state.update((int(c + len(pdf)),))
        yield pd.DataFrame({"kafka_offset": pdf["kafka_offset"].to_numpy(), "position": pdf["position"].astype("int32").to_numpy(),
                            "word": key[0], "count": counts})

    r = occ.groupBy("word").applyInPandasWithState(step, out, "count long", "append", GroupStateTimeout.NoTimeout)
    return _start(r, checkpoint, sink)


def word_totals_stream(messages: DataFrame, checkpoint: str, sink: str):
    """Running word totals (split on single spaces) as an update-mode aggregate; combine with a seed
    table through ``seeded_totals``."""
    from quarry.plans.tickets import descriptions
    words = descriptions(messages).select(F.explode(tx.space_tokens("description")).alias("word"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    return _start(totals, checkpoint, sink, transform=lambda df, b: df.withColumn("batch", F.lit(b)), mode="update")


def seeded_totals(latest: DataFrame, seed: DataFrame) -> DataFrame:
    """Seed counts plus the latest streamed totals, per word."""
    return (seed.withColumnRenamed("n", "seed").join(latest.select("word", "total"), "word", "full")
            .select("word", (F.coalesce("seed", F.lit(0)) + F.coalesce("total", F.lit(0))).cast("bigint").alias("total")))


def blocklist_stream(texts: DataFrame, checkpoint: str, sink: str, blocklist: list[str]):
    """Word counts of space-separated words with blocked words kept apart (to report the dropped
    total), as an update-mode aggregate written per batch."""
    words = texts.select(F.explode(tx.space_tokens("text")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, checkpoint, sink,
                  transform=lambda df, b: df.withColumn("blocked", F.col("word").isin(*blocklist)).withColumn("batch", F.lit(b)),
                  mode="update")


def ticket_ingest_stream(messages: DataFrame, checkpoint: str, table: str, quarantine: str):
    """Typed tickets appended to a table partitioned by day; bad messages quarantined with their
    offsets; empty batches skipped.  Redeliveries are dropped by a watermarked de-duplication whose
    state lives in the checkpoint; each batch overwrites only its own (day, batch) partitions."""
    from quarry.plans.tickets import bad_messages, parse_tickets
    m = messages.withWatermark("ts", "1 hour").dropDuplicates(["kafka_partition", "kafka_offset", "ts"])

    def write(df, batch_id):
        if df.isEmpty():
            return
        df.persist()
        good = parse_tickets(df).withColumn("batch", F.lit(batch_id))
        (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(table))
        bad_messages(df).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        df.unpersist()

    w = m.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_available(w)


def cdc_replay_stream(changes: DataFrame, checkpoint: str, snapshots: str, cut):
    """Replays the change stream into a new snapshot version per batch (``<snapshots>/v=<batch>``),
    starting from the latest earlier version.  Entries at or before that version's high-water
    position are redeliveries and are skipped; a replayed batch rewrites its own version."""
    from quarry.operators import cdc

    def write(df, batch_id):
        spark = df.sparkSession
        prev = _latest_version(spark, snapshots, batch_id)
        snap = spark.read.parquet(f"{snapshots}/v={prev}/rows") if prev is not None else None
        hwm = spark.read.parquet(f"{snapshots}/v={prev}/hwm").first() if prev is not None else None
        entries = df
        if hwm is not None and hwm["log_file"] is not None:
            lf, lp = F.lit(hwm["log_file"]), F.lit(int(hwm["log_pos"])).cast("bigint")
            entries = df.where((F.col("log_file") > lf) | ((F.col("log_file") == lf) & (F.col("log_pos") > lp)))
        result = cdc.replay(entries, cut, snap)
        result.write.mode("overwrite").parquet(f"{snapshots}/v={batch_id}/rows")
        top = df.agg(F.max(F.struct("log_file", "log_pos")).alias("m")).first()["m"]
        cand = [x for x in [top, (hwm["log_file"], hwm["log_pos"]) if hwm is not None else None] if x is not None and x[0] is not None]
        hi = max((tuple(x) for x in cand), default=(None, None))
        spark.createDataFrame([hi], "log_file string, log_pos long").write.mode("overwrite").parquet(f"{snapshots}/v={batch_id}/hwm")

    w = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_available(w)


def _latest_version(spark, base: str, before: int):
    from pyarrow import fs as pafs
    f, p = pafs.FileSystem.from_uri(base)
    try:
        infos = f.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    except Exception:
        return None
    versions = []
    for i in infos:
        name = i.path.rsplit("/", 1)[-1]
        if name.startswith("v=") and name[2:].isdigit() and int(name[2:]) < before:
            if f.get_file_info(f"{i.path}/hwm/_SUCCESS").type != pafs.FileType.NotFound:
                versions.append(int(name[2:]))
    return max(versions) if versions else None


def latest_snapshot(spark, snapshots: str) -> DataFrame:
    v = _latest_version(spark, snapshots, 1 << 62)
    return spark.read.parquet(f"{snapshots}/v={v}/rows")


def kmeans_stream(points: DataFrame, checkpoint: str, models: str, initial: dict[int, list[float]]):
    """Mini-batch k-means without forgetting: each batch updates the centres of the latest earlier
    model version and writes version ``<models>/v=<batch>`` (a replayed batch rewrites its own)."""
    from quarry.operators import learners

    def write(df, batch_id):
        spark = df.sparkSession
        prev = _model_version(spark, models, batch_id)
        if prev is None:
            cent = {c: (np.array(v, dtype=float), 0.0) for c, v in initial.items()}
        else:
            cent = {r["centre"]: (np.array(r["vector"]), r["weight"]) for r in spark.read.parquet(f"{models}/v={prev}").collect()}
        sums = learners.cluster_sums(df, "x", {c: v.tolist() for c, (v, _) in cent.items()})
        for c, (m, s) in sums.items():
            v, n = cent[c]
            cent[c] = ((v * n + s) / (n + m), n + m)
        rows = [(c, v.tolist(), float(n)) for c, (v, n) in sorted(cent.items())]
        spark.createDataFrame(rows, "centre int, vector array<double>, weight double").write.mode("overwrite").parquet(f"{models}/v={batch_id}")

    w = points.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_available(w)


def _model_version(spark, base, before):
    from pyarrow import fs as pafs
    f, p = pafs.FileSystem.from_uri(base)
    infos = f.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    vs = [int(i.path.rsplit("/", 1)[-1][2:]) for i in infos if i.path.rsplit("/", 1)[-1].startswith("v=")
          and f.get_file_info(f"{i.path}/_SUCCESS").type != pafs.FileType.NotFound]
    vs = [v for v in vs if v < before]
    return max(vs) if vs else None


def latest_model(spark, models: str) -> DataFrame:
    return spark.read.parquet(f"{models}/v={_model_version(spark, models, 1 << 62)}")


def score_with_latest_model(points: DataFrame, checkpoint: str, models: str, sink: str):
    """Second stream: each batch of points is assigned to the nearest centre of the latest model."""
    from quarry.operators import learners

    def score(df, batch_id):
        m = latest_model(df.sparkSession, models).collect()
        cent = {r["centre"]: list(r["vector"]) for r in m}
        return learners.assign_clusters(df, "x", cent, ["vec_id"], "centre")

    return _start(points, checkpoint, sink, transform=score)


def watermarked_window_totals(ticks: DataFrame, checkpoint: str, sink: str, delay: str = "3 seconds", size: str = "5 seconds"):
    """Tumbling totals per source with a watermark; rows behind the watermark are dropped by Spark and
    counted in the query progress (see ``dropped_by_watermark``).  Returns the finished query."""
    g = (ticks.withWatermark("tick_ts", delay).groupBy("source", F.window("tick_ts", size).alias("w"))
         .agg(F.count(F.lit(1)).alias("ticks"), F.sum("value").cast("bigint").alias("value_sum"),
              F.approx_count_distinct("name").alias("names_estimate"))
         .select("source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ticks", "value_sum",
                 "names_estimate"))
    return _start(g, checkpoint, sink)


def window_join_stream(grades: DataFrame, salaries: DataFrame, checkpoint: str, sink: str, size: str = "2 seconds",
                       delay: str = "2 seconds"):
    """Stream-stream join of grade and salary ticks of the same person in the same tumbling window."""
    g = grades.withWatermark("tick_ts", delay).select("name", F.window("tick_ts", size).start.alias("window_start"),
                                                     F.col("seq").alias("grade_seq"), F.col("value").alias("grade"))
    s = salaries.withWatermark("tick_ts", delay).select("name", F.window("tick_ts", size).start.alias("window_start"),
                                                       F.col("seq").alias("salary_seq"), F.col("value").alias("salary"))
    return _start(g.join(s, ["name", "window_start"]), checkpoint, sink)


def enrich_stream(views: DataFrame, ranks: DataFrame, checkpoint: str, sink: str):
    """Stream-static inner join of page views with the rank table on url."""
    v = views.dropDuplicates(["view_id"]) if not views.isStreaming else views.withWatermark("ts", "1 hour").dropDuplicates(["view_id", "ts"])
    return _start(v.join(ranks, "url").select("view_id", "ts", "user_id", "url", "page_rank", "avg_duration"), checkpoint, sink)


def per_batch_sql(stream: DataFrame, checkpoint: str, sink: str, statement: str, view: str = "batch"):
    """Run a SQL statement over each micro-batch (registered as view ``view``) and write its result
    with the batch id."""
    def run(df, batch_id):
        df.createOrReplaceTempView(view)
        return df.sparkSession.sql(statement).withColumn("batch_id", F.lit(batch_id))
    return _start(stream, checkpoint, sink, transform=run)



def dropped_by_watermark(query) -> int:
    """Rows the stateful operators of a finished query dropped as late, summed over its batches."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
            total += int(op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark)
    return total


def grep_stream(streams: dict[str, DataFrame], needle: str, checkpoint: str, sink: str):
    """Running count per source of text records containing ``needle`` over several text streams read
    as one union (each stream has a ``text`` column); written per batch in update mode."""
    tagged = None
    for name, s in streams.items():
        t = s.select(F.lit(name).alias("source"), "text")
        tagged = t if tagged is None else tagged.unionByName(t)
    counts = tagged.groupBy("source").agg(F.count_if(F.col("text").contains(needle)).alias("records"))
    return _start(counts, checkpoint, sink, transform=lambda df, b: df.withColumn("batch", F.lit(b)), mode="update")


def view_counts_stream(views: DataFrame, checkpoint: str, sink: str, size: str = "10 seconds", slide: str = "2 seconds",
                       lateness: str = "1 hour"):
    """Distinct views per url in sliding windows over a view stream.  Re-deliveries are dropped by a
    de-duplication whose state expires with the watermark; window counts are emitted in update mode and
    the latest row per (url, window) is the result."""
    from quarry.operators import windows as win
    v = views.withWatermark("ts", lateness).dropDuplicates(["view_id", "ts"]).select("view_id", "ts", "url")
    counts = win.windowed_agg(v, ["url"], "ts", size, slide, [F.count(F.lit(1)).alias("views")])
    return _start(counts, checkpoint, sink, transform=lambda df, b: df.withColumn("batch", F.lit(b)), mode="update")


def zip_error_stream(views: DataFrame, checkpoint: str, sink: str, size: str = "30 seconds", slide: str = "2 seconds",
                     limit: float = 0.05, lateness: str = "1 hour"):
    """Failed-view share per zip in sliding windows over a view stream (update mode; the latest row per
    (zip, window) is the result), flagged above ``limit``."""
    from quarry.operators import windows as win
    v = (views.withWatermark("ts", lateness).dropDuplicates(["view_id", "ts"]).where(F.col("zip").isNotNull())
         .select("view_id", "ts", "zip", "status"))
    g = win.windowed_agg(v, ["zip"], "ts", size, slide, [F.count(F.lit(1)).alias("views"),
                                                         F.count_if(F.col("status") != 200).alias("errors")])
    out = g.select("zip", "window_start", "views", "errors", (F.col("errors") / F.col("views")).alias("error_rate"),
                   (F.col("errors") / F.col("views") > limit).alias("flagged"))
    return _start(out, checkpoint, sink, transform=lambda df, b: df.withColumn("batch", F.lit(b)), mode="update")


def event_window_stream(events: DataFrame, checkpoint: str, sink: str, size: str = "1 day", slide: str = "6 hours"):
    """Hopping-window count, value sum and distinct event types over an event stream.  Streaming
    aggregates reject exact distinct counts, so the distinct types are the size of the set kept in
    state (bounded by the number of types per window)."""
    from quarry.operators import windows as win
    e = events.where(F.col("ts").isNotNull())
    g = win.windowed_agg(e, [], "ts", size, slide, [F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum"),
                                                   F.size(F.collect_set("event_type")).cast("bigint").alias("event_types")])
    return _start(g, checkpoint, sink, transform=lambda df, b: df.withColumn("batch", F.lit(b)), mode="update")
