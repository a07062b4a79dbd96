"""Spark session utilities."""

import threading
import uuid
import weakref
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# With only a row limit, a batch of 768-dimensional vectors is 30 MB, and Python holds several copies.
BATCH_BYTES = 4 << 20

_registered_sources: weakref.WeakKeyDictionary[SparkSession, set[type]] = (
    weakref.WeakKeyDictionary()
)


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Create a local-mode session for development. On a cluster, provide your own session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("promptframe")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit the Arrow batch size inside a ``with`` block, unless the session already sets one."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    return session_settings(
        spark, {conf_key: spark.conf.get(conf_key, str(BATCH_BYTES))}
    )


def scale_shuffle_partitions(
    spark: SparkSession, factor: int
) -> AbstractContextManager:
    """Multiply the number of shuffle partitions by ``factor`` inside a ``with`` block."""
    conf_key = "spark.sql.shuffle.partitions"
    return session_settings(
        spark, {conf_key: str(factor * int(spark.conf.get(conf_key)))}
    )


@contextmanager
def cancel_after(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the jobs this thread starts inside the block after a timeout of ``seconds``."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        # A query runs as a series of jobs and may be between two of them, so keep cancelling.
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(tag)
            wait_seconds = 1.0

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register a data source with the session if it is not already registered."""
    if source not in (registered := _registered_sources.setdefault(spark, set())):
        spark.dataSource.register(source)
        registered.add(source)


def create_arrow_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that scanning it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
