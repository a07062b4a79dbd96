"""Generate table descriptions for a catalog and report on the comments that retrieval depends on.

See :mod:`promptframe.operators.table_metadata` for the ``table_listing`` and ``metadata_lines``
inputs. They come from a catalog export or from :mod:`promptframe.sources.live_catalog`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.operators.table_metadata import (
    join_column_lines,
    collect_columns,
    filter_permanent_tables,
    parse_table_comments,
    build_table_documents,
)
from promptframe.sources.tables import create_table, replace_table
from promptframe.sources.tracking import CHANGE_TRACKING


def list_tables(
    table_listing: DataFrame,
    metadata_lines: DataFrame,
    include: Sequence[str] | None = None,
) -> DataFrame:
    """List the permanent tables, or those named in ``include``, each with its comment or null."""
    return filter_permanent_tables(table_listing, include).join(
        parse_table_comments(metadata_lines), "table_id", "left"
    )


def describe_tables(
    table_listing: DataFrame,
    metadata_lines: DataFrame,
    include: Sequence[str] | None = None,
) -> DataFrame:
    """Build a document per permanent table that has columns; see :func:`build_table_documents`."""
    return build_table_documents(
        collect_columns(filter_permanent_tables(table_listing, include), metadata_lines)
    )


def store_descriptions(
    table_listing: DataFrame,
    metadata_lines: DataFrame,
    table: str,
    include: Sequence[str] | None = None,
) -> DataFrame:
    """Replace ``table`` with the full description of each table and enable change tracking."""
    descriptions_df = describe_tables(table_listing, metadata_lines, include).drop(
        "table_sentence"
    )
    return replace_table(descriptions_df, table, CHANGE_TRACKING)


def store_sentences(
    table_listing: DataFrame,
    metadata_lines: DataFrame,
    table: str,
    include: Sequence[str] | None = None,
) -> DataFrame:
    """Create ``table`` with the short description of each table and enable change tracking."""
    sentences_df = describe_tables(table_listing, metadata_lines, include).select(
        "id", "namespace", F.col("table_sentence").alias("table_description")
    )
    return create_table(sentences_df, table, properties=CHANGE_TRACKING)


def compute_comment_coverage(
    table_listing: DataFrame, metadata_lines: DataFrame
) -> DataFrame:
    """Count the permanent tables and their columns per namespace, and how many have comments."""

    def count_comments(
        df: DataFrame, comment_col: str, total_alias: str, commented_alias: str
    ) -> DataFrame:
        counts = F.count("*").alias(total_alias), F.count_if(
            F.col(comment_col) != ""
        ).alias(commented_alias)
        return df.groupBy("namespace").agg(*counts)

    tables_df = list_tables(table_listing, metadata_lines)
    columns_df = join_column_lines(
        filter_permanent_tables(table_listing), metadata_lines
    )
    return (
        count_comments(tables_df, "table_comment", "table_count", "commented_tables")
        .join(
            count_comments(columns_df, "comment", "column_count", "commented_columns"),
            "namespace",
            "left",
        )
        .fillna(0)
    )
