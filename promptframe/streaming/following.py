"""Keep an index in sync with a table whose writers are unaware of the index.

A stream polls the table on every trigger. After a write completes, the synchronizer diffs the table
against the previous version's digests, commits the changes to its own change log and applies the
log to the index. The committed versions serve as offsets: the log records the last write it
captured, and the index records the last version it applied. Both steps are idempotent, so no change
is lost or duplicated if the synchronizer is interrupted at any point.
"""

import logging
import threading
import time
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from promptframe.sources.catalog import (
    table_properties,
    with_suffix,
    get_write_fingerprint,
)
from promptframe.sources.change_log import ChangeLog, get_vector_space
from promptframe.sources.tracking import (
    LOG_SUFFIX,
    sync_index_to_latest,
    resolve_vector_space,
)
from promptframe.sources.vector_index import IndexSettings, require_primary_key
from promptframe.workspace import materialize, new_work_dir

logger = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 0.1


class IndexSynchronizer:
    """Syncs the index ``name`` with inserts into and overwrites of the table ``source``.

    A write is complete once Spark has written its ``_SUCCESS`` marker. Until then, or if the job
    fails, the index stays at the last complete version. Dropping or truncating the table and
    dynamic partition overwrites leave no marker, so they are picked up with the next write that
    does. An index supports only one synchronizer at a time.
    """

    def __init__(
        self, spark: SparkSession, source: str, name: str, settings: IndexSettings
    ):
        """Build the initial index unless a previous synchronizer did. Does not start the stream.

        Raises:
            ValueError: If the table has no valid primary key, or declares a different embedder or
                dimension.
        """
        self.spark = spark
        self.source = source
        self.name = name
        self.settings = settings
        self.stream: StreamingQuery | None = None
        self._log_name = with_suffix(name, LOG_SUFFIX)
        self._reached = None
        self._working = threading.Lock()
        self._stopping = threading.Event()
        if not spark.catalog.tableExists(self._log_name):
            vector_space = resolve_vector_space(
                settings, table_properties(spark, source)
            )
            fingerprint = get_write_fingerprint(spark, source)
            source_df = self._current_rows()
            require_primary_key(source_df, settings.key)
            log = ChangeLog.start(
                source_df, self._log_name, settings.key, vector_space, fingerprint
            )
            sync_index_to_latest(log, name, settings)

    def start(self, interval: str = "1 minute") -> Self:
        """Start syncing in the background, polling the table once per ``interval``."""

        def on_trigger(batch_df: DataFrame, batch_id: int) -> None:
            with self._working:
                if not self._stopping.is_set():
                    self.poll()

        self._stopping.clear()
        rate_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        self.stream = (
            rate_df.writeStream.foreachBatch(on_trigger)
            .option("checkpointLocation", new_work_dir(self.spark, "follower"))
            .trigger(processingTime=interval)
            .start()
        )
        return self

    def poll(self) -> bool:
        """Sync once. Returns False if a write is in progress, deferring it to the next poll.

        Raises:
            ValueError: If a completed write left a null or duplicate key.
        """
        fingerprint = get_write_fingerprint(self.spark, self.source)
        if fingerprint is None or fingerprint == self._reached:
            return fingerprint is not None
        log = ChangeLog(self.spark, self._log_name)
        if not log.holds(fingerprint):
            try:
                log = self._record(log, fingerprint)
            except Exception:
                if get_write_fingerprint(self.spark, self.source) == fingerprint:
                    raise
                logger.info("%s was written to while it was being read", self.source)
                return False
        sync_index_to_latest(log, self.name, self.settings)
        self._reached = fingerprint
        return True

    def await_caught_up(self, timeout: float | None = None) -> None:
        """Block until no write is in progress and the index reflects the latest write.

        Raises:
            TimeoutError: If the index has not caught up within ``timeout`` seconds.
            StreamingQueryException: If the streaming query has failed.
        """
        deadline = time.monotonic() + (float("inf") if timeout is None else timeout)
        while self._reached is None or self._reached != get_write_fingerprint(
            self.spark, self.source
        ):
            if self.stream is None or self.stream.awaitTermination(
                POLL_INTERVAL_SECONDS
            ):
                raise RuntimeError(f"Nothing follows {self.source}; start the follower")
            if time.monotonic() > deadline:
                raise TimeoutError(f"{self.name} has not caught up with {self.source}")

    def stop(self) -> None:
        """Wait for any in-progress update to finish, then stop the stream."""
        self._stopping.set()
        with self._working:
            stream, self.stream = self.stream, None
        if stream:
            stream.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *failure: object) -> None:
        self.stop()

    def _record(self, log: ChangeLog, fingerprint: str) -> ChangeLog:
        """Read the source first, then commit to the log only if no concurrent write has started."""
        source_df = self._current_rows()
        vector_space = get_vector_space(table_properties(self.spark, self.source))
        if log.continues_with(source_df, vector_space):
            pending = log.compare(source_df, preimages=False)
            self._require_stamp(fingerprint)
            log.commit(pending, fingerprint)
            return log
        snapshot_df = materialize(source_df)
        require_primary_key(snapshot_df, log.key)
        self._require_stamp(fingerprint)
        return log.restart(snapshot_df, vector_space, fingerprint)

    def _require_stamp(self, fingerprint: str) -> None:
        if get_write_fingerprint(self.spark, self.source) != fingerprint:
            raise InterruptedError(f"{self.source} has changed")

    def _current_rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.source)
        return self.spark.table(self.source)
