"""Change tracking: log a table's changes and keep its bound indexes in sync.

A write swaps the table, commits a version to the change log, then updates the indexes. Each step
resumes from the state persisted downstream, so after an interruption the next write or
:func:`propagate_changes` catches up on everything missed. An index is rebuilt when its table's
columns or its ``embedder`` or ``dimension`` property change; the old index stays searchable until
then.

To update an index outside the writer's job, see :mod:`promptframe.streaming.change_source`. For
tables written without this library, see :mod:`promptframe.streaming.following`.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import SparkSession

from promptframe.sources.catalog import (
    annotate_table,
    table_properties,
    with_suffix,
    get_write_fingerprint,
)
from promptframe.sources.change_log import ChangeLog, get_vector_space
from promptframe.sources.staging import complete_table_swap
from promptframe.sources.vector_index import (
    IndexSettings,
    VectorIndex,
    require_primary_key,
)

# Table property required before indexes can be bound to a table.
CHANGE_TRACKING = {"change_tracking": "true"}
LOG_SUFFIX = "_changes"
_ALWAYS_LOG_PROPERTIES = {"logs_changes": "true"}


def enable_change_log(spark: SparkSession, source: str, key: str = "id") -> int:
    """Log all future writes to ``source``, even with no bound index. Returns the current version.

    Raises:
        ValueError: If change tracking is not enabled, or ``key`` is not a valid primary key.
    """
    properties = table_properties(spark, source)
    version = _initialize_change_log(
        spark, source, key, properties, get_vector_space(properties)
    )
    annotate_table(spark, source, properties=_ALWAYS_LOG_PROPERTIES)
    return version


def create_synced_index(
    spark: SparkSession, source: str, name: str, settings: IndexSettings
) -> VectorIndex:
    """Build an index on the table ``source`` and bind it so that future writes keep it in sync.

    Raises:
        ValueError: If the table does not have change tracking enabled, has no valid primary key,
            or declares an embedder or dimension that differs from ``settings``.
    """
    properties = table_properties(spark, source)
    vector_space = resolve_vector_space(settings, properties)
    version = _initialize_change_log(
        spark, source, settings.key, properties, vector_space
    )
    index = VectorIndex.build(
        spark.table(source), name, _with_vector_space(settings, vector_space), version
    )
    index.table.annotate(followed_version=str(version))
    bound_indexes = sorted({*_get_bound_indexes(spark, properties), name})
    annotate_table(spark, source, properties={"followed_by": json.dumps(bound_indexes)})
    return index


def propagate_changes(spark: SparkSession, source: str) -> int | None:
    """Log any unlogged changes to a tracked table and sync its indexes.

    The writers in :mod:`promptframe.sources.tables` do this automatically. Call it after an
    interrupted job or an external write; incomplete writes are skipped. Returns the current
    version, or None if the table's change log is not enabled.
    """
    complete_table_swap(spark, source)
    properties = table_properties(spark, source)
    if not _is_change_log_enabled(spark, properties):
        return None
    log = open_change_log(spark, source)
    fingerprint = get_write_fingerprint(spark, source)
    if fingerprint is None or log.holds(fingerprint):
        for name in _get_bound_indexes(spark, properties):
            sync_index_to_latest(log, name)
        return log.version
    spark.catalog.refreshTable(source)
    with tracked_write(spark, source, source, {}):
        return log.version + 1


@contextmanager
def tracked_write(
    spark: SparkSession, source: str, incoming: str, properties: Mapping[str, str]
) -> Iterator[None]:
    """Wrap the step that publishes ``properties`` and the rows of ``incoming`` to ``source``.

    The rows are validated on entry. On exit, the changes are logged and bound indexes are synced.

    Raises:
        ValueError: If an index is bound and the rows lack its primary key or vector column.
    """
    properties = {**table_properties(spark, source), **properties}
    if not _is_change_log_enabled(spark, properties):
        yield
        return
    log = open_change_log(spark, source)
    incoming_df = spark.table(incoming)
    vector_space = get_vector_space(properties)
    fingerprint = get_write_fingerprint(spark, incoming)
    bound_indexes = _get_bound_indexes(spark, properties)
    if log.continues_with(incoming_df, vector_space):
        previous_df = (
            spark.table(source)
            if log.holds(get_write_fingerprint(spark, source))
            else None
        )
        pending = log.compare(incoming_df, previous_df)
        yield
        log.commit(pending, fingerprint)
    else:
        required_columns = {
            log.key,
            *(VectorIndex(spark, name).settings.vector for name in bound_indexes),
        }
        if not required_columns <= set(incoming_df.columns):
            raise ValueError(
                f"The indexes of {source} need the columns {sorted(required_columns)}"
            )
        require_primary_key(incoming_df, log.key)
        yield
        log = log.restart(spark.table(source), vector_space, fingerprint)
    for name in bound_indexes:
        sync_index_to_latest(log, name)


def sync_index_to_latest(
    log: ChangeLog, name: str, settings: IndexSettings | None = None
) -> None:
    """Sync an index to the log's latest version, building it from ``settings`` if it is missing."""
    index = (
        VectorIndex(log.spark, name) if log.spark.catalog.tableExists(name) else None
    )
    synced_version = (
        int(index.table.properties.get("followed_version", -1)) if index else -1
    )
    latest_version = log.version
    if synced_version == latest_version:
        return
    if not log.first_version <= synced_version < latest_version:
        settings = _with_vector_space(index.settings if index else settings, log.space)
        synced_version = log.first_version
        index = VectorIndex.build(log.first_rows(), name, settings, synced_version)
    if (
        synced_version < latest_version
        and not (changes := log.since(synced_version)).isEmpty()
    ):
        index.apply(changes, label=f"versions up to {latest_version}")
    index.table.annotate(followed_version=str(latest_version))


def open_change_log(spark: SparkSession, source: str) -> ChangeLog:
    """Open the change log of a tracked table."""
    return ChangeLog(spark, with_suffix(source, LOG_SUFFIX))


def resolve_vector_space(
    settings: IndexSettings, properties: Mapping[str, str]
) -> dict[str, str]:
    """Resolve the embedder and dimension from the index settings and source table properties.

    Raises:
        ValueError: If the settings and properties conflict.
    """
    table_vector_space = get_vector_space(properties)
    embedder = settings.embedder or table_vector_space.get("embedder", "")
    vector_space = {"embedder": embedder, "dimension": str(settings.dimension)}
    if not table_vector_space.items() <= vector_space.items():
        raise ValueError(
            f"The table was embedded with {table_vector_space}, not {vector_space}"
        )
    return vector_space


def _initialize_change_log(
    spark: SparkSession,
    source: str,
    key: str,
    properties: Mapping[str, str],
    vector_space: Mapping[str, str],
) -> int:
    """Ensure that a change log contains the table's current rows, and return their version."""
    if not CHANGE_TRACKING.items() <= properties.items():
        raise ValueError(f"{source} is not marked for change tracking")
    if (version := propagate_changes(spark, source)) is not None:
        return version
    source_df = spark.table(source)
    fingerprint = get_write_fingerprint(spark, source)
    require_primary_key(source_df, key)
    return ChangeLog.start(
        source_df, with_suffix(source, LOG_SUFFIX), key, vector_space, fingerprint
    ).first_version


def _is_change_log_enabled(spark: SparkSession, properties: Mapping[str, str]) -> bool:
    return _ALWAYS_LOG_PROPERTIES.items() <= properties.items() or bool(
        _get_bound_indexes(spark, properties)
    )


def _with_vector_space(
    settings: IndexSettings, vector_space: Mapping[str, str]
) -> IndexSettings:
    dimension = int(vector_space.get("dimension", settings.dimension))
    return replace(
        settings,
        embedder=vector_space.get("embedder", settings.embedder),
        dimension=dimension,
    )


def _get_bound_indexes(spark: SparkSession, properties: Mapping[str, str]) -> list[str]:
    """Return the bound indexes listed in a table's properties, skipping any that were dropped."""
    index_names = json.loads(properties.get("followed_by", "[]"))
    return [name for name in index_names if spark.catalog.tableExists(name)]
