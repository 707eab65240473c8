"""A stream sink whose batches become visible as a whole or not at all.

Tasks write Parquet files under names of their own.  Only when all tasks of a batch have ended does the batch's
manifest list them, and readers open listed files alone.  So a failed or repeated task leaves nothing visible,
and a batch that is replayed after a restart replaces its own manifest instead of adding to it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from quarry.streaming.topic_source import read_text_file, write_text_file


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class CommittedWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator: Iterator) -> _Written:
        """Write this task's rows as one file; a task without rows writes none."""
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        storage, folder = pafs.FileSystem.from_uri(f"{self.path}/files")
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if batch.num_rows:
                if writer is None:
                    storage.create_dir(folder, recursive=True)
                    writer = pq.ParquetWriter(f"{folder}/{name}", batch.schema, filesystem=storage)
                writer.write_batch(batch)
        if writer is None:
            return _Written([])
        writer.close()
        return _Written([name])

    def commit(self, messages: list, batchId: int) -> None:
        write_text_file(f"{self.path}/batches/{batchId}.json", json.dumps([f for m in messages if m for f in m.files]))

    def abort(self, messages: list, batchId: int) -> None:
        """Remove the files of tasks that did end; those of a failed task stay unlisted."""
        from pyarrow import fs as pafs
        storage, folder = pafs.FileSystem.from_uri(f"{self.path}/files")
        for name in (f for m in messages if m for f in m.files):
            storage.delete_file(f"{folder}/{name}")


class CommittedSink(DataSource):
    """Option: path, the folder that holds ``files`` and ``batches``."""

    @classmethod
    def name(cls) -> str:
        return "quarry_committed"

    def streamWriter(self, schema: StructType, overwrite: bool) -> CommittedWriter:
        return CommittedWriter(self.options["path"])


def read_committed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows of all committed batches."""
    from pyarrow import fs as pafs
    storage, folder = pafs.FileSystem.from_uri(f"{path.rstrip('/')}/batches")
    manifests = [i.base_name for i in storage.get_file_info(pafs.FileSelector(folder, allow_not_found=True))]
    files = [f for m in manifests for f in json.loads(read_text_file(f"{path.rstrip('/')}/batches/{m}"))]
    return spark.read.schema(schema).parquet(*(f"{path.rstrip('/')}/files/{f}" for f in files)) if files else spark.createDataFrame([], schema)
