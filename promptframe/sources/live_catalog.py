"""Read a namespace's metadata from the session catalog into DataFrames."""

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from promptframe.operators.table_metadata import (
    join_column_lines,
    filter_permanent_tables,
    parse_table_comments,
)
from promptframe.session import create_arrow_dataframe
from promptframe.sources.catalog import HIDDEN_SUFFIX, qualify
from promptframe.sources.datasets import SCHEMAS
from promptframe.workspace import new_work_dir

CATALOG_THREADS = 8
TABLES_PER_CHUNK = 500


class CatalogSnapshot(NamedTuple):
    """The table listing and DESCRIBE output used by :mod:`promptframe.operators.table_metadata`."""

    listing: DataFrame
    lines: DataFrame


def list_table_names(
    spark: SparkSession, namespace: str, include: Sequence[str] | None = None
) -> list[str]:
    """List a namespace's permanent tables, optionally restricted to those in ``include``."""
    table_rows = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:name)", {"name": namespace}
    ).collect()
    names = [row.tableName for row in table_rows if not row.isTemporary]
    names = [name for name in names if not HIDDEN_SUFFIX.search(name)]
    return [name for name in names if include is None or name in include]


def snapshot_namespace(
    spark: SparkSession, namespace: str, include: Sequence[str] | None = None
) -> CatalogSnapshot:
    """Snapshot the metadata of a namespace's permanent tables without reading their data.

    A table's ID is a hash of its qualified name, so it is stable as other tables are added or
    dropped. Only the driver can query the catalog. It holds the DESCRIBE output for one chunk of
    tables at a time, and writes it to the shared work directory if there are multiple chunks.
    """

    def get_table_id(table: str) -> int:
        return int(hashlib.sha256(f"{namespace}.{table}".encode()).hexdigest()[:15], 16)

    def describe_table(table: str) -> list[tuple]:
        qualified_name = qualify(namespace, table)
        describe_df = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": qualified_name}
        )
        return [
            (get_table_id(table), line_no, *row)
            for line_no, row in enumerate(describe_df.collect())
        ]

    def snapshot_tables(tables: Sequence[str]) -> CatalogSnapshot:
        with ThreadPoolExecutor(CATALOG_THREADS) as pool:
            lines = [
                line
                for table_lines in pool.map(describe_table, tables)
                for line in table_lines
            ]
        listing = [(get_table_id(table), namespace, table, False) for table in tables]
        return CatalogSnapshot(
            create_arrow_dataframe(spark, listing, SCHEMAS["catalog_listing"]),
            create_arrow_dataframe(spark, lines, SCHEMAS["describe_lines"]),
        )

    table_names = list_table_names(spark, namespace, include)
    if len(table_names) <= TABLES_PER_CHUNK:
        return snapshot_tables(table_names)
    staging_dirs = [new_work_dir(spark, field) for field in CatalogSnapshot._fields]
    for chunk in batched(table_names, TABLES_PER_CHUNK):
        for df, staging_dir in zip(snapshot_tables(chunk), staging_dirs):
            df.coalesce(1).write.parquet(staging_dir, mode="append")
    return CatalogSnapshot(*map(spark.read.parquet, staging_dirs))


def describe_namespace(
    spark: SparkSession, namespace: str, include: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per column of a namespace's permanent tables, with types and comments."""
    listing_df, lines_df = snapshot_namespace(spark, namespace, include)
    tables_df = filter_permanent_tables(listing_df).join(
        parse_table_comments(lines_df), "table_id", "left"
    )
    columns_df = join_column_lines(tables_df, lines_df)
    return columns_df.select(
        "table_name", "col_name", "data_type", "comment", "table_comment"
    )
