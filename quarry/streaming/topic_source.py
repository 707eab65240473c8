"""A resumable stream source over a table laid out like a message topic.

Records are served per ``kafka_partition`` in ``kafka_offset`` order.  The source's position is a map
partition -> next offset, stored by Spark in the query checkpoint, so a restarted query continues
exactly where the last committed batch ended: nothing is lost or read twice.  How far the topic
reaches is read from a small JSON file of end offsets (the role of the broker's latest offsets), so
the topic can grow between batches.  A long range of a partition is split over several tasks, which
hand their records over as Arrow batches.  Where offsets have gaps, as in a compacted topic, the ranges
begin at given offsets, so their number follows that of the records and not the width of the gaps.
"""

from __future__ import annotations

import json

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

TOPIC_SCHEMA = "kafka_partition int, kafka_offset long, ts timestamp, payload binary"
TASK_RECORDS = 200_000


def write_text_file(uri: str, text: str) -> None:
    from pyarrow import fs as pafs
    f, p = pafs.FileSystem.from_uri(uri)
    f.create_dir(p.rsplit("/", 1)[0], recursive=True)
    with f.open_output_stream(p) as out:
        out.write(text.encode())


def read_text_file(uri: str) -> str:
    from pyarrow import fs as pafs
    f, p = pafs.FileSystem.from_uri(uri)
    with f.open_input_stream(p) as inp:
        return inp.read().decode()


class _Range(InputPartition):
    def __init__(self, partition: int, start: int, end: int):
        self.partition, self.start, self.end = partition, start, end


class TopicReplayReader(DataSourceStreamReader):
    def __init__(self, options):
        self.path = options["path"]
        self.ends_file = options["ends_file"]
        self.start = {str(k): int(v) for k, v in json.loads(options["starting_offsets"]).items()}
        self.task_records = int(options.get("task_records", TASK_RECORDS))
        self.range_starts = {str(k): sorted(v) for k, v in json.loads(options["range_starts"]).items()} if "range_starts" in options else None

    def initialOffset(self):
        return dict(self.start)

    def latestOffset(self):
        ends = {str(k): int(v) for k, v in json.loads(read_text_file(self.ends_file)).items()}
        return {p: max(ends.get(p, s), s) for p, s in self.start.items()} | {p: e for p, e in ends.items() if p not in self.start}

    def partitions(self, start, end):
        """Ranges that begin at the given offsets, or ranges of at most ``task_records`` offsets."""
        ranges = []
        for p, last in end.items():
            first, last = int(start.get(p, self.start.get(p, 0))), int(last)
            if self.range_starts is None:
                begins = range(first, last, self.task_records)
            else:
                begins = [first, *(o for o in self.range_starts.get(p, []) if first < o < last)] if first < last else []
            ranges += [_Range(int(p), a, b) for a, b in zip(begins, [*begins[1:], last], strict=False)]
        return ranges

    def read(self, partition):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.dataset as ds
        inside = ((pc.field("kafka_partition") == partition.partition) & (pc.field("kafka_offset") >= partition.start)
                  & (pc.field("kafka_offset") < partition.end))
        columns = ["kafka_partition", "kafka_offset", "ts", "payload"]
        layout = ds.ParquetFileFormat(coerce_int96_timestamp_unit="us")
        records = ds.dataset(self.path, format=layout).to_table(filter=inside, columns=columns).sort_by("kafka_offset")
        kinds = pa.schema([("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()), ("ts", pa.timestamp("us", "UTC")), ("payload", pa.binary())])
        yield from records.cast(kinds).to_batches()

    def commit(self, end):
        pass


class TopicReplaySource(DataSource):
    """Options: path (Parquet folder of topic records), ends_file (JSON partition -> end offset,
    exclusive), starting_offsets (JSON partition -> first offset), task_records (most offsets of one task),
    range_starts (JSON partition -> offsets at which tasks begin, in place of task_records)."""

    @classmethod
    def name(cls):
        return "quarry_topic_replay"

    def schema(self):
        return TOPIC_SCHEMA

    def streamReader(self, schema):
        return TopicReplayReader(self.options)
