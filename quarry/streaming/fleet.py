"""Live status of machines: one typed state per address, kept by the query and read from its checkpoint."""

from __future__ import annotations

from collections.abc import Iterator
from sys import intern

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from quarry.operators.folds import MACHINE_TRANSITIONS
from quarry.streaming.replay import run_available

STATUS = "address_text string, state string, since long, events long, completed_runs long, invalid_events long, last_offset long"
_STORE = "spark.sql.streaming.stateStore.providerClass"


class MachineStatus(StatefulProcessor):
    """Moves each machine's automaton by its new events, in offset order.

    Records up to the last offset seen are repeats and change nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.status = handle.getValueState("status", STATUS)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values: object) -> Iterator[Row]:
        name, state, since, events, runs, invalid, last = self.status.get() or (None, "Initial", None, 0, 0, 0, -1)
        new = {}
        for _, offset, micros, name, event in rows:
            if offset > last:
                new[offset] = intern(event), micros
        for last in sorted(new):
            event, micros = new[last]
            after = MACHINE_TRANSITIONS.get((state, event))
            events += 1
            if after is None:
                invalid += 1
            else:
                since, runs = micros, runs + (after == "Terminal")
                state = "Initial" if after == "Terminal" else after
        self.status.update((name, state, since, events, runs, invalid, last))
        yield Row(address=key[0], events=events)

    def close(self) -> None:
        pass


def track_machines(events: DataFrame, checkpoint: str) -> None:
    """Run decoded machine events that are available now through each machine's automaton.

    A later call with the same checkpoint goes on where this one ended.
    """
    spark = events.sparkSession
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        moved = (events.select("address", "kafka_offset", F.unix_micros("ts").alias("micros"), "address_text", "event_type").groupBy("address")
                 .transformWithState(MachineStatus(), "address int, events long", "Update", "None"))
        run_available(moved.writeStream.outputMode("update").option("checkpointLocation", checkpoint).format("noop"))
    finally:
        spark.conf.set(_STORE, before)


def fleet_status(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each machine's status as the last batch left it, read from the state in the checkpoint."""
    kept = spark.read.format("statestore").option("stateVarName", "status").load(checkpoint)
    return kept.select("key.address", "value.address_text", "value.state", F.timestamp_micros("value.since").alias("state_since"),
                       "value.events", "value.completed_runs", "value.invalid_events")
