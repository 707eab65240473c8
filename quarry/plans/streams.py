"""Jobs that run real streams over the tables: a resumable topic replay and per-batch statistics."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.tables import TABLE_SCHEMAS, Tables
from quarry.streaming import replay
from quarry.streaming.committed_sink import CommittedSink, read_committed
from quarry.streaming.topic_source import TASK_RECORDS, TOPIC_SCHEMA, TopicReplaySource, write_text_file

LOG_BLOCK_BYTES = 8 << 20


def topic_steps(spark: SparkSession, data_dir: str, base: str, stops: int = 1) -> Iterator[DataFrame]:
    """The machine-event topic as a stream, ``stops + 1`` times: each time it reaches further.  A query that is run
    on every step with the same checkpoint is thus stopped and restarted as the topic grows.

    The records are first laid out by partition and offset, so a task reads little besides its own range.
    """
    spark.dataSource.register(TopicReplaySource)
    place = ["kafka_partition", "kafka_offset"]
    (Tables(spark, data_dir).machine_events.repartitionByRange(*place).sortWithinPartitions(*place)
     .write.option("parquet.block.size", LOG_BLOCK_BYTES).parquet(f"{base}/topic"))
    partitions = spark.read.schema(TOPIC_SCHEMA).parquet(f"{base}/topic").groupBy("kafka_partition")
    bounds = partitions.agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi"), F.count(F.lit(1)).alias("n")).collect()
    start = {str(r["kafka_partition"]): int(r["lo"]) for r in bounds}
    tasks = 1 + max((r["n"] for r in bounds), default=0) // TASK_RECORDS
    shares = F.percentile_approx("kafka_offset", [i / tasks for i in range(tasks)])
    starts = {str(r["kafka_partition"]): sorted(set(r["starts"])) for r in partitions.agg(shares.alias("starts")).collect()}
    for step in range(1, stops + 2):
        ends = {str(r["kafka_partition"]): int(r["lo"] + (r["hi"] + 1 - r["lo"]) * step // (stops + 1)) for r in bounds}
        write_text_file(f"{base}/ends.json", json.dumps(ends))
        yield (spark.readStream.format(TopicReplaySource.name()).option("path", f"{base}/topic").option("ends_file", f"{base}/ends.json")
               .option("starting_offsets", json.dumps(start)).option("range_starts", json.dumps(starts)).load())


def resumable_source_replay(spark: SparkSession, data_dir: str, stops: int = 1) -> DataFrame:
    """Machine events read through the resumable topic source: the topic is revealed in ``stops + 1``
    steps, the query is stopped after each step and restarted from its checkpoint; the sink, whose batches
    become visible as a whole, ends with every record exactly once."""
    spark.dataSource.register(CommittedSink)
    base = scratch_path(spark, "topic-replay")
    for stream in topic_steps(spark, data_dir, base, stops):
        replay.run_available(stream.writeStream.option("checkpointLocation", f"{base}/checkpoint")
                             .format(CommittedSink.name()).option("path", f"{base}/sink"))
    return read_committed(spark, f"{base}/sink", TOPIC_SCHEMA)


def per_batch_stats(spark: SparkSession, data_dir: str, batches: int = 6) -> DataFrame:
    """Page views that arrive in ``batches`` time ranges of equal length, each a micro-batch of as many files as there
    are tasks; a SQL statement computes views and distinct users per status on each micro-batch alone.  Views without a
    time arrive last."""
    from quarry.streaming.jobs import per_batch_sql
    base = scratch_path(spark, "per-batch")
    views = Tables(spark, data_dir).page_views
    first, last = views.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    cuts = [F.timestamp_micros(F.lit(first + (last - first) * i // batches)) for i in range(1, batches)] if first is not None else []
    for i in range(len(cuts) + 1):
        since = F.col("ts") >= cuts[i - 1] if i else F.lit(True)
        arrived = since & (F.col("ts") < cuts[i]) if i < len(cuts) else since | F.col("ts").isNull()
        views.where(arrived).write.mode("append").parquet(f"{base}/in")
        per_batch_sql(spark.readStream.schema(TABLE_SCHEMAS["page_views"]).parquet(f"{base}/in"), f"{base}/checkpoint", f"{base}/out",
                      "SELECT status, count(*) AS views, count(DISTINCT user_id) AS users FROM batch GROUP BY status")
    return spark.read.parquet(f"{base}/out").select("batch_id", "status", "views", "users")
