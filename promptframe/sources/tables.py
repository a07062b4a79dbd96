"""Create, overwrite and replace file-based catalog tables, such as Parquet tables.

Writes are atomic: after an interruption, the table has either all of its old rows or all of its new
ones, along with its comment and properties; see :mod:`promptframe.sources.staging`. A table
supports only one writer at a time.

Every writer returns a fresh read of the stored table, so using the result does not recompute its
lineage or repeat model calls. Indexes bound to a table are updated as part of the write; see
:mod:`promptframe.sources.tracking`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promptframe.sources.catalog import align_to_schema, qualify
from promptframe.sources.staging import (
    StagedTable,
    create_table_staged,
    resolve_current_table,
    complete_table_swap,
)
from promptframe.sources.tracking import tracked_write


def read_table(
    spark: SparkSession, name: str, namespace: str | None = None
) -> DataFrame:
    """Read a table by its qualified name, or by its unqualified name within ``namespace``."""
    return spark.table(
        resolve_current_table(spark, qualify(namespace, name) if namespace else name)
    )


def create_table(
    rows: DataFrame,
    name: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a new table in the session's default format. Fails if the table already exists."""
    complete_table_swap(rows.sparkSession, name)
    create_table_staged(rows, name, comment, properties, partition_by)
    return rows.sparkSession.table(name)


def overwrite_table(rows: DataFrame, name: str) -> DataFrame:
    """Overwrite a table's rows, preserving its schema, comment and properties.

    The table is created if it does not exist. ``rows`` may read from the table being overwritten.

    Raises:
        SchemaMismatchError: If the columns or types of ``rows`` do not match the table's.
        ConcurrentWriteError: If another job wrote to the table concurrently. Its rows are kept.
    """
    return _write_table(rows, name, {}, keep_layout=True)


def replace_table(
    rows: DataFrame, name: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Like :func:`overwrite_table`, but also replace the schema and add ``properties``."""
    return _write_table(rows, name, properties or {}, keep_layout=False)


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: str, comment: str | None = None
) -> None:
    """Register existing Parquet files as a table without copying. ``path`` must be absolute."""
    spark.catalog.createTable(
        name, path, "parquet", StructType.fromDDL(schema), comment
    )


def _write_table(
    rows: DataFrame, name: str, properties: Mapping[str, str], keep_layout: bool
) -> DataFrame:
    spark = rows.sparkSession
    complete_table_swap(spark, name)
    if not spark.catalog.tableExists(name):
        create_table_staged(rows, name, properties=properties)
        return spark.table(name)
    if keep_layout:
        rows = align_to_schema(rows, spark.table(name).schema, name)
    staged = StagedTable.write(rows, name, keep_layout)
    try:
        with tracked_write(spark, name, staged.name, properties):
            staged.publish(properties)
    finally:
        staged.discard()
    return spark.table(name)
