"""Machine-event jobs: decode the binary topic, run the per-address automaton, test type uniformity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.binary import EVENT_TYPES, decode_machine_event
from quarry.functions.distributions import chi2_sf
from quarry.operators import folds
from quarry.plans.streams import topic_steps
from quarry.session import scratch_path, stored_by
from quarry.sources.tables import Tables
from quarry.streaming.fleet import fleet_status, track_machines


def decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records with their decoded fields and a ``valid`` flag (copies removed)."""
    return _decoded(Tables(spark, data_dir).machine_events.distinct())


def _decoded(records: DataFrame) -> DataFrame:
    return records.withColumn("__d", decode_machine_event(F.col("payload"))).select(
        "kafka_partition", "kafka_offset", "ts", "payload", "__d.*")


def _valid(decoded: DataFrame) -> DataFrame:
    return decoded.where("valid").select("kafka_partition", "kafka_offset", "ts", "address", "address_text", "event_type")


def split_events(decoded: DataFrame) -> DataFrame:
    """The decoded records, written with the invalid ones and their payloads in a folder of their own: those
    whose payload is not 8 bytes or names no known type."""
    return stored_by(decoded, "valid", "machine-events")


def machine_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records decoded into address, dotted address text and event type; the others are quarantined."""
    return _valid(split_events(decoded_events(spark, data_dir)))


MACHINE_EVENT_DECODE_SQL = """
WITH h AS (SELECT *, hex(payload) AS hx FROM (SELECT DISTINCT * FROM machine_events)
           WHERE octet_length(payload) = 8),
p AS (SELECT *,
        CAST(CAST(('0x' || substr(hx, 15, 2) || substr(hx, 13, 2) || substr(hx, 11, 2) || substr(hx, 9, 2)) AS UBIGINT) AS BIGINT) AS ord,
        CAST(CAST(('0x' || substr(hx, 7, 2) || substr(hx, 5, 2) || substr(hx, 3, 2) || substr(hx, 1, 2)) AS UBIGINT) AS BIGINT) AS u
      FROM h)
SELECT kafka_partition, kafka_offset, ts,
       CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS address,
       concat_ws('.', CAST(('0x' || substr(hx, 7, 2)) AS INTEGER), CAST(('0x' || substr(hx, 5, 2)) AS INTEGER),
                      CAST(('0x' || substr(hx, 3, 2)) AS INTEGER), CAST(('0x' || substr(hx, 1, 2)) AS INTEGER)) AS address_text,
       chr(CAST(97 + ord AS INTEGER)) AS event_type
FROM p WHERE ord BETWEEN 0 AND 6
"""


def state_machine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid transition of the per-address automaton, in offset order per address.  A busy
    address is cut into offset blocks that run on separate tasks (see ``automaton_alerts_split``)."""
    d = _valid(decoded_events(spark, data_dir))
    return folds.automaton_alerts_split(d, "address", "kafka_offset", "event_type",
                                        keep=["kafka_partition", "kafka_offset"]).select(
        "address", "kafka_partition", "kafka_offset", "state", "event_type")


def machine_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's live status from the event stream: state, since when, events, completed runs and invalid events.

    The topic is read as a stream, whose query is stopped and restarted on the way; each machine's automaton is
    state of the query, and the result is read from there.
    """
    base = scratch_path(spark, "machine-fleet")
    for stream in topic_steps(spark, data_dir, base):
        track_machines(_valid(_decoded(stream)), f"{base}/checkpoint")
    return fleet_status(spark, f"{base}/checkpoint")


def machine_fleet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same status computed from the stored events at once, a busy machine's blocks on separate tasks."""
    d = _valid(decoded_events(spark, data_dir))
    status = folds.automaton_status_split(d, "address", "kafka_offset", "event_type", "ts")
    names = d.groupBy("address").agg(F.first("address_text").alias("address_text"))
    return status.join(names, "address").select("address", "address_text", "state", "state_since", "events", "completed_runs", "invalid_events")


def event_type_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square goodness of fit of the seven event type counts against a uniform distribution."""
    d = _valid(decoded_events(spark, data_dir))
    counts = d.groupBy("event_type").agg(F.count(F.lit(1)).alias("c"))
    types = spark.createDataFrame([(t,) for t in EVENT_TYPES], "event_type string")
    full = types.join(counts, "event_type", "left").select(F.coalesce("c", F.lit(0)).alias("c"))
    k = len(EVENT_TYPES)
    s = full.agg(F.sum("c").alias("events"), F.sum(F.col("c") * F.col("c")).alias("sq"))
    stat = (F.col("sq") * k / F.col("events") - F.col("events")).cast("double")
    return s.select(F.col("events").cast("bigint").alias("events"), stat.alias("statistic"),
                    F.lit(k - 1).alias("dof")).withColumn("p_value", chi2_sf(F.col("statistic"), F.col("dof").cast("double")))
