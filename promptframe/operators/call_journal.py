"""Checkpoint model responses so that task retries do not pay for the same calls twice.

Spark discards all output from a failed task. With a journal, the task writes its responses to the
shared directory incrementally, a few rows per entry. Each entry is keyed by partition ID, chunk
index and a hash of the requests, so it is only reused for identical requests. A retry that receives
different rows finds no entry and calls the model.
"""

import hashlib
import itertools
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from promptframe.workspace import arrow_file_system, new_work_dir

BatchCall = Callable[..., pa.Array]
"""Takes a batch of requests as columns and returns one outcome per request."""

Batches = Iterable[Sequence[pa.Array]]


def make_journaled_starmap(
    spark: SparkSession, rows_per_entry: int | None
) -> Callable[[BatchCall, Batches], Iterator]:
    """Return a ``starmap`` for tasks, backed by a new journal unless ``rows_per_entry`` is None."""
    if rows_per_entry is None:
        return itertools.starmap
    return CallJournal(new_work_dir(spark, "call_journal"), rows_per_entry).starmap


@dataclass(frozen=True)
class CallJournal:
    """Response journal for a single use of a model. ``folder`` must be a URI PyArrow supports."""

    folder: str
    rows_per_entry: int

    def starmap(self, call_model: BatchCall, batches: Batches) -> Iterator[pa.Array]:
        """Yield all outcomes in row order, calling the model only for chunks with no entry."""
        fs, root = arrow_file_system(self.folder)
        partition_dir = f"{root}/{TaskContext.get().partitionId()}"
        fs.create_dir(partition_dir)
        for chunk_index, columns in enumerate(self._pieces(batches)):
            path = f"{partition_dir}/{chunk_index}-{_digest(columns)}.arrow"
            if fs.get_file_info(path).is_file:
                yield _read(fs, path)
            else:
                _write_entry_atomically(fs, path, outcomes := call_model(*columns))
                yield outcomes

    def _pieces(self, batches: Batches) -> Iterator[list[pa.Array]]:
        for columns in batches:
            for start in range(0, len(columns[0]), self.rows_per_entry):
                yield [column.slice(start, self.rows_per_entry) for column in columns]


def _digest(columns: Sequence[pa.Array]) -> str:
    serialized = json.dumps([column.to_pylist() for column in columns])
    return hashlib.sha256(serialized.encode()).hexdigest()


def _read(fs: FileSystem, path: str) -> pa.Array:
    with fs.open_input_file(path) as source:
        return pa.ipc.open_file(source).get_batch(0).column(0)


def _write_entry_atomically(fs: FileSystem, path: str, outcomes: pa.Array) -> None:
    """Write to a temporary file and rename it, so that a partial entry is never read."""
    entry = pa.record_batch({"outcome": outcomes})
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, entry.schema
    ) as writer:
        writer.write(entry)
    fs.move(temp_path, path)
