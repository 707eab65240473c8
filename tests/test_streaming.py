from pyspark.sql import functions as F

from quarry.plans import cars, clickstream, machines, streams, text
from quarry.session import cut_lineage
from quarry.sources.tables import TABLE_SCHEMAS, Tables
from quarry.streaming import jobs, replay
from tests.conftest import sf_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resumable_source_exactly_once(spark):
    got = streams.resumable_source_replay(spark, sf_dir(), stops=2)
    src = Tables(spark, sf_dir()).machine_events
    assert got.count() == src.count()
    assert got.exceptAll(src).isEmpty() and src.exceptAll(got).isEmpty()


def test_per_batch_stats(spark):
    views = Tables(spark, sf_dir()).page_views.toPandas()
    first, last = views.ts.min(), views.ts.max()
    batch = ((views.ts - first) * 6 // (last - first)).clip(upper=5).fillna(5).astype(int)
    want = {(int(b), s): (len(g), g.user_id.nunique()) for (b, s), g in views.groupby([batch, "status"])}
    rows = streams.per_batch_stats(spark, sf_dir()).where("status IS NOT NULL").collect()
    assert {(r.batch_id, r.status): (r.views, r.users) for r in rows} == want


def test_state_machine_stream_equals_batch(spark, tmp_dir):
    dec = machines.machine_event_decode(spark, sf_dir())
    staged = replay.stage_table(dec, f"{tmp_dir}/in", "kafka_offset", 4)
    schema = dec.schema
    ck, sink = f"{tmp_dir}/ck", f"{tmp_dir}/out"
    jobs.state_machine_stream(replay.file_stream(spark, staged, schema), ck, sink)
    jobs.state_machine_stream(replay.file_stream(spark, staged, schema), ck, sink)
    got = spark.read.parquet(sink).drop("batch")
    assert rows(got) == rows(machines.state_machine_alerts(spark, sf_dir()))


def test_state_machine_stream_restart(spark, tmp_dir):
    dec = machines.machine_event_decode(spark, sf_dir())
    schema = dec.schema
    first = replay.stage_table(dec.where(F.col("kafka_offset") < 600), f"{tmp_dir}/in", "kafka_offset", 2)
    ck, sink = f"{tmp_dir}/ck", f"{tmp_dir}/out"
    jobs.state_machine_stream(replay.file_stream(spark, first, schema), ck, sink)
    dec.where(F.col("kafka_offset") >= 600).coalesce(1).write.mode("append").parquet(first)
    jobs.state_machine_stream(replay.file_stream(spark, first, schema), ck, sink)
    got = spark.read.parquet(sink).drop("batch")
    assert rows(got) == rows(machines.state_machine_alerts(spark, sf_dir()))


def test_top_speed_stream_restart(spark, tmp_dir):
    r = Tables(spark, sf_dir()).car_readings.dropDuplicates(["car_id", "ts_ms"])
    cut = r.agg(F.expr("percentile(ts_ms, 0.5)")).first()[0]
    path = replay.stage_table(r.where(F.col("ts_ms") <= cut), f"{tmp_dir}/in", "ts_ms", 2)
    ck, sink = f"{tmp_dir}/ck", f"{tmp_dir}/out"
    schema = TABLE_SCHEMAS["car_readings"]
    jobs.top_speed_stream(replay.file_stream(spark, path, schema), ck, sink)
    r.where(F.col("ts_ms") > cut).coalesce(1).write.mode("append").parquet(path)
    jobs.top_speed_stream(replay.file_stream(spark, path, schema), ck, sink)
    got = spark.read.parquet(sink).drop("batch")
    assert rows(got) == rows(cars.top_speed_alerts(spark, sf_dir()))


def test_blocklist_stream_restart(spark, tmp_dir):
    d = Tables(spark, sf_dir()).documents
    path = replay.stage_table(d.where(F.col("doc_id") < 500), f"{tmp_dir}/in", "doc_id", 2)
    ck, sink = f"{tmp_dir}/ck", f"{tmp_dir}/out"
    schema = TABLE_SCHEMAS["documents"]
    jobs.blocklist_stream(replay.file_stream(spark, path, schema), ck, sink, text.BLOCKLIST)
    d.where(F.col("doc_id") >= 500).coalesce(1).write.mode("append").parquet(path)
    jobs.blocklist_stream(replay.file_stream(spark, path, schema), ck, sink, text.BLOCKLIST)
    latest = replay.latest_per_key(spark.read.parquet(sink), ["word"])
    kept = latest.where(~F.col("blocked")).select("word", "count")
    assert rows(kept) == rows(text.blocklist_word_counts(spark, sf_dir()))
    dropped = latest.where("blocked").agg(F.sum("count")).first()[0] or 0
    assert dropped == text.blocked_word_total(spark, sf_dir()).first()[0]


def test_cdc_stream_equals_batch(spark, tmp_dir):
    from quarry.plans import cdc
    ch = Tables(spark, sf_dir()).row_changes
    path = replay.stage_table(ch, f"{tmp_dir}/in", "log_pos", 3)
    ck, snaps = f"{tmp_dir}/ck", f"{tmp_dir}/snap"
    jobs.cdc_replay_stream(replay.file_stream(spark, path, TABLE_SCHEMAS["row_changes"]), ck, snaps, cut_lineage)
    got = jobs.latest_snapshot(spark, snaps)
    want = cdc.cdc_replay_tables(spark, sf_dir())
    key = lambda df: sorted((r.schema_name, r.table_name, r.row_key, tuple(sorted(r.columns.items())), r.log_file, r.log_pos) for r in df.collect())
    assert key(got) == key(want)


def test_kmeans_stream_equals_batch(spark, tmp_dir):
    from quarry.plans import models
    from quarry.plans.features import embedding_rows
    pts = embedding_rows(spark, sf_dir()).select("vec_id", "x")
    init = models._start_centres(pts)
    path = replay.stage_table(pts, f"{tmp_dir}/in", "vec_id", 5)
    ck, mdl = f"{tmp_dir}/ck", f"{tmp_dir}/models"
    jobs.kmeans_stream(replay.file_stream(spark, path, pts.schema), ck, mdl, init)
    got = {r.centre: r.weight for r in jobs.latest_model(spark, mdl).collect()}
    assert sum(got.values()) == pts.count()
    scored = f"{tmp_dir}/scored"
    jobs.score_with_latest_model(replay.file_stream(spark, path, pts.schema), f"{tmp_dir}/ck2", mdl, scored)
    assert spark.read.parquet(scored).count() == pts.count()


def test_window_join_and_enrich_streams(spark, tmp_dir):
    from quarry.plans import ticks
    t = Tables(spark, sf_dir()).person_ticks.where(F.col("name").isNotNull())
    gp = replay.stage_table(t.where(F.col("source") == "grades"), f"{tmp_dir}/g", "tick_ts", 1)
    sp = replay.stage_table(t.where(F.col("source") == "salaries"), f"{tmp_dir}/s", "tick_ts", 1)
    sch = TABLE_SCHEMAS["person_ticks"]
    jobs.window_join_stream(replay.file_stream(spark, gp, sch), replay.file_stream(spark, sp, sch), f"{tmp_dir}/ck", f"{tmp_dir}/out")
    got = spark.read.parquet(f"{tmp_dir}/out").drop("batch")
    assert rows(got.select("name", "window_start", "grade_seq", "grade", "salary_seq", "salary")) == rows(ticks.window_join_ticks(spark, sf_dir()))
    v = Tables(spark, sf_dir()).page_views
    vp = replay.stage_table(v, f"{tmp_dir}/v", "ts", 2)
    jobs.enrich_stream(replay.file_stream(spark, vp, TABLE_SCHEMAS["page_views"]), Tables(spark, sf_dir()).web_ranks,
                       f"{tmp_dir}/ck3", f"{tmp_dir}/out3")
    got = spark.read.parquet(f"{tmp_dir}/out3").drop("batch")
    assert rows(got) == rows(clickstream.page_view_enrich(spark, sf_dir()))


def test_timeout_sessions_stream(spark, tmp_dir):
    v = Tables(spark, sf_dir()).page_views
    path = replay.stage_table(v, f"{tmp_dir}/in", "ts", 4)
    jobs.timeout_sessions_stream(replay.file_stream(spark, path, TABLE_SCHEMAS["page_views"]), f"{tmp_dir}/ck", f"{tmp_dir}/out")
    got = spark.read.parquet(f"{tmp_dir}/out")
    final = {(r.user_id, r.session_start): (r.duration_ms, r.num_events) for r in
             replay.latest_per_key(got.withColumn("o", F.struct("batch", "num_events")), ["user_id", "session_start"], "o").collect()}
    want = {(r.user_id, r.session_start): (r.duration_ms, r.num_events) for r in clickstream.timeout_sessions(spark, sf_dir()).collect()}
    assert set(final) <= set(want)
    assert sum(1 for k in final if final[k] == want[k]) >= 0.95 * len(want)


def test_watermarked_window_totals(spark, tmp_dir):
    t = Tables(spark, sf_dir()).person_ticks
    path = replay.stage_table(t, f"{tmp_dir}/in", "seq", 4)
    q = jobs.watermarked_window_totals(replay.file_stream(spark, path, TABLE_SCHEMAS["person_ticks"]), f"{tmp_dir}/ck", f"{tmp_dir}/out")
    dropped = jobs.dropped_by_watermark(q)
    got = spark.read.parquet(f"{tmp_dir}/out")
    emitted = got.agg(F.sum("ticks")).first()[0] or 0
    assert dropped >= 0 and emitted + dropped <= t.count()


def test_grep_stream_equals_batch(spark, tmp_dir):
    t = Tables(spark, sf_dir())
    dp = replay.stage_table(t.documents, f"{tmp_dir}/d", "doc_id", 3)
    cp = replay.stage_table(t.conversations, f"{tmp_dir}/c", "conv_id", 2)
    streams = {"documents": replay.file_stream(spark, dp, TABLE_SCHEMAS["documents"]),
               "conversations": replay.file_stream(spark, cp, TABLE_SCHEMAS["conversations"])}
    jobs.grep_stream(streams, "the", f"{tmp_dir}/ck", f"{tmp_dir}/out")
    latest = replay.latest_per_key(spark.read.parquet(f"{tmp_dir}/out"), ["source"]).select("source", "records")
    assert rows(latest) == rows(text.stream_grep(spark, sf_dir()))


def test_view_counts_stream_equals_batch(spark, tmp_dir):
    v = Tables(spark, sf_dir()).page_views
    path = replay.stage_table(v, f"{tmp_dir}/in", "ts", 3)
    jobs.view_counts_stream(replay.file_stream(spark, path, TABLE_SCHEMAS["page_views"]), f"{tmp_dir}/ck", f"{tmp_dir}/out")
    latest = replay.latest_per_key(spark.read.parquet(f"{tmp_dir}/out"), ["url", "window_start"])
    got = latest.select("url", "window_start", "window_end", "views")
    assert rows(got) == rows(clickstream.page_view_counts(spark, sf_dir()))


def test_zip_error_stream_equals_batch(spark, tmp_dir):
    v = Tables(spark, sf_dir()).page_views
    path = replay.stage_table(v, f"{tmp_dir}/in", "ts", 3)
    jobs.zip_error_stream(replay.file_stream(spark, path, TABLE_SCHEMAS["page_views"]), f"{tmp_dir}/ck", f"{tmp_dir}/out")
    latest = replay.latest_per_key(spark.read.parquet(f"{tmp_dir}/out"), ["zip", "window_start"])
    got = latest.select("zip", "window_start", "views", "errors", "error_rate", "flagged")
    assert rows(got) == rows(clickstream.zip_error_rate(spark, sf_dir()))


def test_event_window_stream_equals_batch(spark, tmp_dir):
    e = Tables(spark, sf_dir()).events
    path = replay.stage_table(e, f"{tmp_dir}/in", "event_id", 3)
    jobs.event_window_stream(replay.file_stream(spark, path, TABLE_SCHEMAS["events"]), f"{tmp_dir}/ck", f"{tmp_dir}/out")
    latest = replay.latest_per_key(spark.read.parquet(f"{tmp_dir}/out"), ["window_start"])
    got = {r.window_start: (r.events, r.event_types, round(r.value_sum, 6)) for r in latest.collect()}
    want = {r.window_start: (r.events, r.event_types, round(r.value_sum, 6)) for r in clickstream.event_window_stats(spark, sf_dir()).collect()}
    assert got == want


def test_fleet_status_stream_equals_batch(spark):
    """The stream is stopped and restarted half way; its state equals a fold over all stored events."""
    got = machines.machine_fleet_status(spark, sf_dir())
    assert rows(got) == rows(machines.machine_fleet_history(spark, sf_dir())) and got.count() > 50


def test_machine_moves_by_records_in_offset_order():
    from quarry.streaming.fleet import MachineStatus

    class Held:  # one machine's state, held here instead of in a query
        kept = None

        def getValueState(self, name, schema):
            return self

        def get(self):
            return self.kept

        def update(self, value):
            self.kept = value

    machine, held = MachineStatus(), Held()
    machine.init(held)
    records = [(7, 2, 20, "0.0.0.7", "b"), (7, 1, 10, "0.0.0.7", "a"), (7, 2, 20, "0.0.0.7", "b")]
    assert [tuple(r) for r in machine.handleInputRows((7,), iter(records), None)] == [(7, 2)]
    first = held.kept
    assert list(machine.handleInputRows((7,), iter(records), None)) and held.kept == first  # repeats change nothing


def test_fleet_status_where_offsets_have_gaps(spark, tmp_dir):
    events = Tables(spark, sf_dir()).machine_events.limit(500).withColumn("kafka_offset", F.col("kafka_offset") * 10_000_000_000)
    events.write.parquet(f"{tmp_dir}/machine_events.parquet")
    assert rows(machines.machine_fleet_status(spark, tmp_dir)) == rows(machines.machine_fleet_history(spark, tmp_dir))


def test_long_topic_ranges_are_split():
    from quarry.streaming.topic_source import TopicReplayReader
    reader = TopicReplayReader({"path": "", "ends_file": "", "starting_offsets": '{"0": 5}', "task_records": "10"})
    ranges = [(r.partition, r.start, r.end) for r in reader.partitions({"0": 5}, {"0": 28, "1": 4})]
    assert ranges == [(0, 5, 15), (0, 15, 25), (0, 25, 28), (1, 0, 4)]


def test_ranges_follow_records_where_offsets_have_gaps(spark, tmp_dir):
    from quarry.streaming.topic_source import TopicReplayReader
    options = {"path": "", "ends_file": "", "starting_offsets": '{"0": 5}', "range_starts": '{"0": [5, 40, 4000000000000]}'}
    ranges = [(r.partition, r.start, r.end) for r in TopicReplayReader(options).partitions({"0": 5}, {"0": 9_000_000_000_000, "1": 4})]
    assert ranges == [(0, 5, 40), (0, 40, 4_000_000_000_000), (0, 4_000_000_000_000, 9_000_000_000_000), (1, 0, 4)]
    events = Tables(spark, sf_dir()).machine_events.limit(500).withColumn("kafka_offset", F.col("kafka_offset") * 10_000_000_000)
    events.write.parquet(f"{tmp_dir}/machine_events.parquet")
    assert rows(streams.resumable_source_replay(spark, tmp_dir)) == rows(spark.read.parquet(f"{tmp_dir}/machine_events.parquet"))


def test_failed_batches_stay_invisible(spark, tmp_dir):
    import pyarrow as pa

    from quarry.streaming.committed_sink import CommittedWriter, read_committed
    writer, batch = CommittedWriter(tmp_dir), pa.RecordBatch.from_pydict({"n": pa.array([1, 2], pa.int64())})
    ended, lost = writer.write(iter([batch])), writer.write(iter([batch, batch]))  # the message of ``lost`` never arrives
    writer.abort([ended, None], 0)
    assert read_committed(spark, tmp_dir, "n long").count() == 0 and len(lost.files) == 1
    for _ in range(2):  # a batch that is written again after a restart
        writer.commit([writer.write(iter([batch])), writer.write(iter([]))], 0)
    writer.commit([writer.write(iter([batch]))], 1)
    assert sorted(r.n for r in read_committed(spark, tmp_dir, "n long").collect()) == [1, 1, 2, 2]
