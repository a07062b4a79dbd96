"""Helpers for vectorised processing of text columns in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from promptframe.session import session_settings

CHUNK_SIZE = 2 << 20
# Added to the length of each row, so that the row count of a chunk is bounded too.
ROW_OVERHEAD = 512
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_into_chunks(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.Array]:
    """Chunk strings or lists by about ``chunk_size`` bytes or elements. No value is split."""
    return (chunk for _, chunk in _enumerate_chunk_slices([values], chunk_size))


def rechunk_batches(
    batches: Iterable[pa.Array], chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.Array]:
    """Like :func:`split_into_chunks`, but across batches, ignoring the input batch boundaries."""
    for _, slices in groupby(
        _enumerate_chunk_slices(batches, chunk_size), itemgetter(0)
    ):
        yield pa.concat_arrays([chunk_slice for _, chunk_slice in slices])


def _enumerate_chunk_slices(
    batches: Iterable[pa.Array], chunk_size: int
) -> Iterator[tuple[int, pa.Array]]:
    offset = 0
    for values in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        row_sizes = (
            length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD
        )
        chunk_ids = (offset + np.cumsum(row_sizes)) // chunk_size
        offset = offset + row_sizes.sum()
        boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*boundaries.tolist(), len(values)]):
            yield chunk_ids[start], values[start:stop]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables, yielding each one as soon as it reaches ``target_rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int = CHUNK_SIZE
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which returns one result per value of a chunk, as an Arrow UDF.

    The UDF is marked non-deterministic only to stop Spark from duplicating it in the query plan,
    as it would for a filter on its result.
    """

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_into_chunks(batch, chunk_size))

    return F.arrow_udf(apply_to_chunks, return_type).asNondeterministic()


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to two chunks, unless a batch size is already configured.

    Spark holds several copies of each batch off-heap, where they count against the executor's
    limited memory overhead.
    """
    spark.conf.set(BATCH_BYTES_CONF_KEY, _get_batch_bytes(spark))


def scoped_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Like :func:`set_default_batch_size`, but only for jobs run inside a ``with`` block."""
    return session_settings(spark, {BATCH_BYTES_CONF_KEY: _get_batch_bytes(spark)})


def _get_batch_bytes(spark: SparkSession) -> str:
    return spark.conf.get(BATCH_BYTES_CONF_KEY, str(2 * CHUNK_SIZE))


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded value, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)
