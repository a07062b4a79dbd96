"""Streaming source for a tracked table's change feed, using committed versions as offsets.

The table's writer only commits a version to the change log. Any number of streams, including those
in other applications, can then consume it independently, each resuming from its own checkpoint.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promptframe.session import register_source
from promptframe.sources.change_log import COMMITS_SUFFIX, END_MARKER
from promptframe.sources.tracking import open_change_log
from promptframe.workspace import arrow_file_system

ROWS_PER_BATCH = 4096


def stream_changes(
    spark: SparkSession, table: str, after_version: int | None = None
) -> DataFrame:
    """Stream a table's change log; see :func:`promptframe.sources.tracking.enable_change_log`.

    Each micro-batch contains complete versions, with one input partition per file. By default the
    stream starts with all rows of the log's first version, as inserts. It fails if the table's
    columns or embedder change, because downstream outputs must then be rebuilt. The table's file
    system must be supported by PyArrow.
    """
    register_source(spark, ChangeFeedSource)
    log = open_change_log(spark, table)
    if (
        after_version is not None
        and not log.first_version <= after_version <= log.version
    ):
        raise ValueError(f"The log of {table} does not hold version {after_version}")
    options = {
        "folder": log.table.properties["batch_folder"],
        "first_version": log.first_version,
        "after_version": (
            log.first_version - 1 if after_version is None else after_version
        ),
    }
    return (
        spark.readStream.format(ChangeFeedSource.name())
        .schema(log.table.schema)
        .load(**options)
    )


class ChangeFeedSource(DataSource):
    """Python data source that backs :func:`stream_changes`."""

    @classmethod
    def name(cls) -> str:
        return "table_changes"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ChangeFeedStreamReader(self.options, schema)


class _ChangeFeedStreamReader(DataSourceStreamReader):
    """Discovers versions from commit marker files, because it runs without catalog access."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.folder = options["folder"]
        self.schema = to_arrow_schema(schema)
        self.first_version = int(options["first_version"])
        self.after_version = int(options["after_version"])

    def initialOffset(self) -> dict:
        return {"log": self.folder, "version": self.after_version}

    def latestOffset(self) -> dict:
        return {
            "log": self.folder,
            "version": max([self.after_version, *self._committed()]),
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if start["log"] != self.folder:
            raise ValueError("The table's log has begun afresh; use a new checkpoint")
        (fs, folder), version_dirs = arrow_file_system(self.folder), self._committed()
        return [
            InputPartition(entry.path)
            for version in range(start["version"] + 1, end["version"] + 1)
            for entry in fs.get_file_info(
                FileSelector(f"{folder}/{version_dirs[version]}")
            )
            if entry.extension == "parquet"
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, _ = arrow_file_system(self.folder)
        with pq.ParquetFile(partition.value, filesystem=fs) as file:
            for batch in file.iter_batches(ROWS_PER_BATCH, use_threads=False):
                yield batch.cast(self.schema)

    def _committed(self) -> dict[int, str]:
        """Map each committed version to its directory name."""
        fs, folder = arrow_file_system(self.folder + COMMITS_SUFFIX)
        entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
        markers = [
            entry.base_name for entry in entries if not entry.base_name.startswith(".")
        ]
        if END_MARKER in markers:
            raise ValueError("The table has other columns or another embedder now")
        return {
            self.first_version + int(marker.partition("-")[0]) - 1: marker
            for marker in markers
        }
