"""Embed and index table descriptions, and update them incrementally as they change."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promptframe.functions.vectors import is_valid_vector
from promptframe.models.base import Embedder
from promptframe.models.calls import CallPolicy
from promptframe.operators.changes import (
    CHANGE_ORDER,
    apply_changes,
    to_baseline_changes,
    compact_changes,
    diff_versions,
    get_latest_changes,
)
from promptframe.operators.inference import embed_text
from promptframe.operators.relational import filter_by_keys
from promptframe.operators.table_metadata import filter_permanent_tables
from promptframe.plans.catalog_docs import store_descriptions
from promptframe.sources.batch_tables import BatchTable, KeyedTable
from promptframe.sources.catalog import table_properties
from promptframe.sources.embedding_cache import EmbeddingCache
from promptframe.sources.staging import complete_table_swap
from promptframe.sources.tables import replace_table
from promptframe.sources.tracking import CHANGE_TRACKING, propagate_changes
from promptframe.sources.vector_index import IndexSettings, VectorIndex
from promptframe.workspace import materialize

CATALOG_INDEX_TABLES = ("descriptions", "embedded_descriptions", "description_index")


def embed_descriptions(
    descriptions: DataFrame,
    embedder: Embedder,
    table: str,
    policy: CallPolicy = CallPolicy(),
    cache: EmbeddingCache | None = None,
) -> DataFrame:
    """Replace ``table`` with the descriptions and new ``embeddings``, e.g. after a model change."""
    return _embed_and_store(
        _select_description_columns(descriptions), embedder, table, policy, cache
    )


def switch_embedder(
    spark: SparkSession,
    table: str,
    embedder: Embedder,
    extra_cols: Mapping[str, Column] | None = None,
    policy: CallPolicy = CallPolicy(),
    cache: EmbeddingCache | None = None,
) -> DataFrame:
    """Re-embed a stored table's descriptions and add ``extra_cols`` to it.

    Indexes bound to the table keep their names and inherit its embedder, dimension and columns.
    Each index accepts the old embedder until its final migration step and rejects it afterwards.

    Call this again to resume after an interruption. If the table has already switched, only its
    indexes are updated and no text is sent to the embedder. With a ``cache``, an interruption
    during embedding also repeats few calls.
    """
    complete_table_swap(spark, table)
    df = spark.table(table)
    extra_cols = dict(extra_cols or {})
    has_switched = (
        _get_embedder_properties(embedder).items()
        <= table_properties(spark, table).items()
    )
    if has_switched and extra_cols.keys() <= set(df.columns):
        propagate_changes(spark, table)
        return df
    return _embed_and_store(df.withColumns(extra_cols), embedder, table, policy, cache)


def index_descriptions(
    descriptions: DataFrame,
    embedder: Embedder,
    name: str,
    policy: CallPolicy = CallPolicy(),
) -> VectorIndex:
    """Embed the descriptions directly into the index ``name``, which uses the cosine metric."""
    embedded_df = embed_text(
        _select_description_columns(descriptions),
        "table_description",
        embedder,
        policy=policy,
    )
    return VectorIndex.build(
        materialize(embedded_df), name, IndexSettings.for_embedder(embedder)
    )


def index_catalog(
    table_listing: DataFrame,
    metadata_lines: DataFrame,
    embedder: Embedder,
    namespace: str,
    include: Sequence[str] | None = None,
    policy: CallPolicy = CallPolicy(),
) -> VectorIndex:
    """Describe, embed and index a catalog's tables, or those named in ``include``.

    Replaces ``descriptions``, ``embedded_descriptions`` and ``description_index`` in ``namespace``.
    """
    descriptions_table, embeddings_table, index_name = (
        f"{namespace}.{table}" for table in CATALOG_INDEX_TABLES
    )
    descriptions_df = store_descriptions(
        table_listing, metadata_lines, descriptions_table, include
    )
    embedded_df = embed_descriptions(
        descriptions_df, embedder, embeddings_table, policy
    )
    return VectorIndex.build(
        embedded_df, index_name, IndexSettings.for_embedder(embedder)
    )


def update_index(
    index: VectorIndex,
    descriptions: DataFrame,
    embedder: Embedder,
    log_table: str,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Sync an index with the current descriptions, embedding only the changed rows.

    The changes are appended to ``log_table``, which tracks the index's versions, and returned.
    They are computed by diffing against the index itself, so an interrupted run is safe to retry.
    """
    index.require_embedder(embedder)
    changes_df = record_changes(
        _select_description_columns(index.rows()),
        _select_description_columns(descriptions),
        log_table,
    )
    is_upsert = F.col("change_type").isin("insert", "update_postimage")
    new_text = F.when(is_upsert, F.col("table_description"))
    index.apply(materialize(embed_text(changes_df, new_text, embedder, policy=policy)))
    return changes_df


def create_embedded_table(
    descriptions: DataFrame,
    embedder: Embedder,
    table: str,
    policy: CallPolicy = CallPolicy(),
) -> KeyedTable:
    """Embed all descriptions into a table that :func:`refresh_embeddings` can then update."""
    baseline_df = to_baseline_changes(descriptions.select("id", "table_description"))
    embedded_df = embed_text(baseline_df, "table_description", embedder, policy=policy)
    return KeyedTable.replace(
        embedded_df.withColumn("refreshed", F.lit(False)),
        table,
        key_columns="id",
        version_columns=",".join(CHANGE_ORDER),
        embedder=embedder.name,
    )


def refresh_embeddings(
    target: KeyedTable,
    changes: DataFrame,
    embedder: Embedder,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Merge a batch of changes into ``target``, calling the embedder only for new or changed text.

    ``refreshed`` indicates whether a row's latest change introduced new text. Already applied and
    stale changes are skipped. Previously failed rows are retried.

    Raises:
        ValueError: If the target was embedded with a different embedder.
    """
    repair_embeddings(target, embedder, policy)
    version = F.struct(*CHANGE_ORDER)
    result_cols = ("embeddings", "error")
    stored_row = F.struct(
        version.alias("version"), "is_deleted", "table_description", *result_cols
    )
    affected_df = filter_by_keys(target.read(with_deletes=True), changes.select("id"))
    is_new_text = (
        F.isnull("held")
        | F.col("held.is_deleted")
        | ~F.col("held.table_description").eqNullSafe(F.col("table_description"))
    )
    pending_df = (
        get_latest_changes(changes, ["id", "table_description"])
        .join(affected_df.select("id", stored_row.alias("held")), "id", "left")
        .filter(F.isnull("held") | (version > F.col("held.version")))
        .withColumn("refreshed", ~F.col("is_deleted") & is_new_text)
    )
    new_text = F.when(F.col("refreshed"), F.col("table_description"))
    reuse_embedding = ~F.col("refreshed") & ~F.col("is_deleted")
    merged_cols = {
        c: F.when(reuse_embedding, F.col("held")[c]).otherwise(F.col(c))
        for c in result_cols
    }
    embedded_df = embed_text(pending_df, new_text, embedder, policy=policy)
    _upsert_if_not_empty(target, embedded_df.withColumns(merged_cols).drop("held"))
    return target.read()


def repair_embeddings(
    target: KeyedTable, embedder: Embedder, policy: CallPolicy = CallPolicy()
) -> None:
    """Retry embedding the rows of ``target`` that have an ``error``.

    Raises:
        ValueError: If the target was embedded with a different embedder.
    """
    require_embedder(target, embedder)
    failed_df = target.read(with_deletes=True).filter(F.isnotnull("error"))
    if not failed_df.isEmpty():
        target.upsert(
            embed_text(failed_df, "table_description", embedder, policy=policy)
        )


def embed_missing(
    descriptions: DataFrame,
    embedder: Embedder,
    table: str,
    policy: CallPolicy = CallPolicy(on_failure="record"),
) -> DataFrame:
    """Upsert the descriptions into ``table``, embedding new, changed and previously failed rows.

    ``status`` is 'skipped' for null text, 'failed' with the reason in ``error``, 'repaired' if the
    row failed in an earlier run, and otherwise 'embedded'.
    """
    schema = StructType.fromDDL(
        "id bigint, table_description string, status string, embeddings array<float>, error string"
    )
    target = KeyedTable.open_or_create(
        descriptions.sparkSession,
        table,
        schema,
        key_columns="id",
        embedder=embedder.name,
    )
    require_embedder(target, embedder)
    stored_df = target.read().select(
        "id", F.struct("table_description", "error").alias("held")
    )
    previously_failed = F.isnotnull("held.error")
    is_changed = ~F.col("held.table_description").eqNullSafe(F.col("table_description"))
    joined_df = descriptions.select("id", "table_description").join(
        stored_df, "id", "left"
    )
    pending_df = joined_df.filter(F.isnull("held") | is_changed | previously_failed)
    status = (
        F.when(F.isnull("table_description"), "skipped")
        .when(F.isnotnull("error"), "failed")
        .when(previously_failed, "repaired")
        .otherwise("embedded")
    )
    embedded_df = embed_text(pending_df, "table_description", embedder, policy=policy)
    _upsert_if_not_empty(target, embedded_df.withColumn("status", status).drop("held"))
    return target.read()


def require_embedder(table: BatchTable, embedder: Embedder) -> None:
    """Raise ValueError if ``table`` uses a different embedder, to avoid mixing their vectors."""
    stored_embedder = table.properties.get("embedder")
    if stored_embedder != embedder.name:
        raise ValueError(
            f"{table.name} was embedded with {stored_embedder!r}, not {embedder.name!r}"
        )


def record_changes(
    old_df: DataFrame, new_df: DataFrame, log_table: str, key: str = "id"
) -> DataFrame:
    """Append the diff from ``old_df`` to ``new_df`` as the log's next version, and return it."""
    changes_df = diff_versions(old_df, new_df, key).withColumn(
        "commit_timestamp", F.current_timestamp()
    )
    schema = changes_df.withColumn("commit_version", F.lit(None).cast("long")).schema
    change_log = BatchTable.open_or_create(old_df.sparkSession, log_table, schema)
    version = max((batch.number for batch in change_log.batches()), default=0) + 1
    change_log.append(
        changes_df.withColumn("commit_version", F.lit(version).cast("long"))
    )
    return change_log.read().filter(F.col("commit_version") == version)


def compact_log(changes: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Compact a change feed into ``table``, keeping the latest entry for each key.

    The entries are committed as one batch, so an interruption leaves the previous state readable.
    """
    columns = changes.drop("change_type", "commit_version").columns
    compacted_df = compact_changes(changes, columns, key)
    change_log = KeyedTable.open_or_create(
        changes.sparkSession,
        table,
        compacted_df.schema,
        key_columns=key,
        version_columns=",".join(CHANGE_ORDER),
        shows_deletes="true",
    )
    change_log.upsert(compacted_df)
    change_log.compact()
    return change_log.read(with_deletes=True).drop("precedence")


def find_drift(
    table_listing: DataFrame, indexed_df: DataFrame, changes: DataFrame, dimension: int
) -> DataFrame:
    """List the tables that a search would miss or wrongly return once the changes are applied.

    ``problem`` is the first that applies of 'missing', 'orphan', 'moved', 'bad_vector', 'no_text'.
    """
    # Validate the rows first to keep their vectors and text out of the shuffle.
    validation_error = F.when(
        ~is_valid_vector("embeddings", dimension), "bad_vector"
    ).when(F.coalesce("table_description", F.lit("")) == "", "no_text")
    validation_cols = [
        "id",
        F.col("namespace").alias("indexed_in"),
        validation_error.alias("flaw"),
    ]
    synced_df = apply_changes(
        indexed_df.select(validation_cols),
        changes.select(*validation_cols, "change_type", "commit_version"),
    )
    problem = (
        F.when(F.isnull("indexed_in"), "missing")
        .when(F.isnull("namespace"), "orphan")
        .when(F.col("namespace") != F.col("indexed_in"), "moved")
        .otherwise(F.col("flaw"))
    )
    return (
        filter_permanent_tables(table_listing)
        .withColumnRenamed("table_id", "id")
        .join(synced_df, "id", "full")
        .withColumns(
            {"problem": problem, "namespace": F.coalesce("namespace", "indexed_in")}
        )
        .filter(F.isnotnull("problem"))
        .select("id", "namespace", "problem")
    )


def _embed_and_store(
    df: DataFrame,
    embedder: Embedder,
    table: str,
    policy: CallPolicy,
    cache: EmbeddingCache | None,
) -> DataFrame:
    if cache:
        result = cache.embed(df, "table_description", embedder, policy=policy)
        embedded_df = result.rows.drop("cached")
    else:
        embedded_df = embed_text(df, "table_description", embedder, policy=policy)
    return replace_table(
        embedded_df, table, {**CHANGE_TRACKING, **_get_embedder_properties(embedder)}
    )


def _get_embedder_properties(embedder: Embedder) -> dict[str, str]:
    return {"embedder": embedder.name, "dimension": str(embedder.dimension)}


def _upsert_if_not_empty(table: KeyedTable, df: DataFrame) -> None:
    materialized_df = materialize(df)
    if not materialized_df.isEmpty():
        table.upsert(materialized_df)


def _select_description_columns(descriptions: DataFrame) -> DataFrame:
    return descriptions.select("id", "namespace", "table_description")
