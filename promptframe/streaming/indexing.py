"""Incrementally update table descriptions, embeddings and the index as the catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from promptframe.models.base import Embedder
from promptframe.models.calls import CallPolicy
from promptframe.operators.changes import CHANGE_ORDER, get_latest_changes
from promptframe.operators.inference import embed_text
from promptframe.operators.table_metadata import (
    collect_lines,
    filter_permanent_tables,
    parse_collected_lines,
    build_table_documents,
)
from promptframe.plans.cell_index import CellIndex
from promptframe.plans.indexing import repair_embeddings
from promptframe.sources.batch_tables import KeyedTable
from promptframe.sources.vector_index import VectorIndex
from promptframe.streaming.runner import StreamOptions, start_aggregation, start_stream


def sync_index(
    changes: DataFrame, index: VectorIndex | CellIndex, options: StreamOptions
) -> StreamingQuery:
    """Apply the source's change feed to an index. Cost scales with batch size, not index size."""
    return start_stream(changes, index.table, index.apply, options)


def start_text_embedding_stream(
    changes: DataFrame,
    embedder: Embedder,
    table: str,
    options: StreamOptions,
    policy: CallPolicy = CallPolicy(),
) -> StreamingQuery:
    """Maintain a :class:`KeyedTable` of descriptions and vectors, embedding only changed texts.

    Each batch embeds only the latest text per id, skipping deletes and preimages. Failures recorded
    by the policy are stored in ``error`` and retried each time the stream starts.
    """

    def embed_latest_changes(changes_df: DataFrame) -> DataFrame:
        latest_df = get_latest_changes(
            changes_df, ["id", "namespace", "table_description"]
        )
        return embed_text(latest_df, "table_description", embedder, policy=policy)

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        target_table.upsert(embed_latest_changes(batch_df), label)

    target_table = KeyedTable.open_or_create(
        changes.sparkSession,
        table,
        embed_latest_changes(changes).schema,
        key_columns="id",
        version_columns=",".join(CHANGE_ORDER),
        embedder=embedder.name,
    )
    repair_embeddings(target_table, embedder, policy)
    return start_stream(changes, target_table, commit_batch, options)


def start_table_description_stream(
    lines: DataFrame, listing: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain a :class:`KeyedTable` of table descriptions from lines that arrive in any order.

    The streaming state holds the distinct lines of the permanent tables in ``listing``; all other
    lines are filtered out on arrival. Each batch upserts the descriptions of the affected tables.
    Lines initially parsed as columns can be reclassified later, so a description can also be
    deleted.
    """
    schema = StructType.fromDDL(
        "id bigint, namespace string, table_description string, is_deleted boolean"
    )
    target_table = KeyedTable.open_or_create(
        lines.sparkSession, table, schema, key_columns="id"
    )
    tables = filter_permanent_tables(listing)

    def build_descriptions(collected_df: DataFrame) -> DataFrame:
        documents = build_table_documents(
            parse_collected_lines(collected_df).join(tables, "table_id", "left")
        )
        is_deleted = F.isnull("table_name") | (F.size("column_names") == 0)
        return documents.withColumn("is_deleted", is_deleted).select(schema.names)

    matched_lines = lines.join(tables, "table_id", "left_semi")
    return start_aggregation(
        collect_lines(matched_lines), target_table, options, build_descriptions
    )
