"""Start streaming queries whose micro-batches are committed exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from promptframe.session import session_settings
from promptframe.sources.batch_tables import BatchTable, KeyedTable

CommitFn = Callable[[DataFrame, str], object]

# State is never evicted, so keep it on disk. Changelog checkpointing uploads only what changed.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. A restarted query resumes from it.
        interval: Trigger interval, such as '1 minute'. If None, the query processes all
            available data and then stops.
        state_partitions: Number of state store partitions for an aggregation, fixed on its
            first run. If None, defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


def start_stream(
    df: DataFrame,
    table: BatchTable,
    commit_fn: CommitFn,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch to ``table`` via ``commit_fn(batch_df, label)``.

    A batch replayed after a restart keeps its label, so the table skips it. If the table was
    lost but the checkpoint still exists, the query fails rather than leave a gap in the data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not table.batches():
            raise RuntimeError(
                f"{table.name} lacks the earlier batches; use a new checkpoint"
            )
        # The query ID is stored in the checkpoint, so a new checkpoint's batch 0 is not a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        commit_fn(batch_df, f"{query_id or options.checkpoint}/{batch_id}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_aggregation(
    aggregated_df: DataFrame,
    table: KeyedTable,
    options: StreamOptions,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch's updated groups and upsert them into ``table``."""

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        if not table.upsert(transform(updates_df), label):
            # State only advances when the batch is evaluated, so run it even if the write is skipped.
            updates_df.write.format("noop").mode("append").save()

    spark = aggregated_df.sparkSession
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _ROCKSDB_STATE_CONF.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with session_settings(spark, settings):
        return start_stream(
            aggregated_df, table, upsert_batch, options, output_mode="update"
        )
