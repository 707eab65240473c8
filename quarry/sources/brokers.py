"""Reader and writer settings for message brokers and sockets.

The broker connector is a separate package that must be on the cluster's class path; these helpers
only assemble the documented options, so a job states its topics, start offsets and security in one
place.  Sockets are for development feeds only (no replay, no fault tolerance).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def kafka_reader_options(brokers: str, topics: list[str] | None = None, pattern: str | None = None,
                         starting: str | dict = "latest", security: dict | None = None,
                         max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``; ``starting`` is earliest, latest or
    {topic: {partition: offset}}; ``security`` holds kafka.security.protocol, kafka.sasl.* settings."""
    opts = {"kafka.bootstrap.servers": brokers}
    if topics:
        opts["subscribe"] = ",".join(topics)
    elif pattern:
        opts["subscribePattern"] = pattern
    opts["startingOffsets"] = starting if isinstance(starting, str) else json.dumps(starting)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else f"kafka.{k}"] = str(v)
    return opts


def read_kafka(spark: SparkSession, **kw) -> DataFrame:
    return spark.readStream.format("kafka").options(**kafka_reader_options(**kw)).load()


def write_kafka(records: DataFrame, brokers: str, checkpoint: str, topic: str | None = None):
    """Start writing (key, value[, topic]) records to the broker; returns the running query."""
    w = records.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("checkpointLocation", checkpoint)
    if topic:
        w = w.option("topic", topic)
    return w.start()


def read_socket(spark: SparkSession, host: str, port: int, with_arrival_time: bool = False) -> DataFrame:
    """Lines from a text socket as a stream (column ``value``, plus ``timestamp`` when asked)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", with_arrival_time).load())
