"""Utilities for catalog table names, properties, schemas and write fingerprints."""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Name suffix of a storage table, which holds the batches behind a view.
STORAGE_SUFFIX = re.compile(r"_batches_[0-9a-f]{12}\b")
# Name suffix of any internal table. These tables are excluded from listings.
HIDDEN_SUFFIX = re.compile(r"_(batches|staged|retired)_[0-9a-f]{12}$")

_LAST_NAME_PART = re.compile(r"(?:^|\.)(`(?:[^`]|``)*`|[^.`]+)$")
# Spark creates the marker in a table's directory after a write, and the temp directories during one.
_SUCCESS_MARKER = "_SUCCESS"
_TEMP_DIR_PATTERNS = "_temporary,.spark-staging-*"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types do not match the target table."""


def quote(identifier: str) -> str:
    """Backtick-quote a single identifier so that it can contain any character."""
    return "`" + identifier.replace("`", "``") + "`"


def qualify(namespace: str, table: str) -> str:
    """Return the qualified name of a table in a namespace."""
    return f"{namespace}.{quote(table)}"


def split_name(name: str) -> tuple[str, str]:
    """Split a name into its namespace (empty if unqualified) and table name, preserving quotes."""
    match = _LAST_NAME_PART.search(name)
    return name[: match.start()], match[1]


def with_suffix(name: str, suffix: str) -> str:
    """Append ``suffix`` to a quoted or unquoted table name."""
    return f"{name[:-1]}{suffix}`" if name.endswith("`") else name + suffix


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace})


def namespace_details(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Return namespace metadata, including 'Catalog Name', 'Namespace Name' and 'Location'."""
    return dict(spark.sql("DESCRIBE NAMESPACE IDENTIFIER(?)", [namespace]).collect())


def annotate_table(
    spark: SparkSession,
    name: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Set a table's comment and add or update its properties."""
    if comment is not None:
        spark.sql(
            "COMMENT ON TABLE IDENTIFIER(:name) IS :text",
            {"name": name, "text": comment},
        )
    if properties:
        clause, params = properties_clause(properties)
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET {clause}", {"name": name, **params}
        )


def properties_clause(properties: Mapping[str, str]) -> tuple[str, dict[str, str]]:
    """Return a parameterized TBLPROPERTIES clause and its bind parameters."""
    key_params = {f"key{i}": key for i, key in enumerate(properties)}
    value_params = {f"value{i}": value for i, value in enumerate(properties.values())}
    assignments = ", ".join(
        f":{key} = :{value}" for key, value in zip(key_params, value_params)
    )
    return f"TBLPROPERTIES ({assignments})", key_params | value_params


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties."""
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}).collect()
    )


def table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Return table metadata, including 'Provider', 'Location' and 'Comment'.

    The 'Partitioned' key is present only if the table has partition columns.
    """
    describe_rows = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [name]).collect()
    labels = [row.col_name for row in describe_rows]
    details = {
        row[0]: row[1]
        for row in describe_rows[labels.index("# Detailed Table Information") :]
    }
    return (
        {**details, "Partitioned": "true"}
        if "# Partition Information" in labels
        else details
    )


def get_write_fingerprint(spark: SparkSession, name: str) -> str | None:
    """Return a fingerprint that changes with every completed write to a file-based table.

    Returns None if the table does not exist, a write is in progress or crashed, or the last writer
    left no success marker. Spark's readers hide these files, so this queries the file system.
    """
    try:
        location = table_details(spark, name)["Location"]
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            return None
        raise
    escaped_location = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)
    glob_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{escaped_location}/{{{_SUCCESS_MARKER},{_TEMP_DIR_PATTERNS}}}"
    )
    statuses = (
        glob_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob_path)
        or []
    )
    mtimes = {
        status.getPath().getName(): status.getModificationTime() for status in statuses
    }
    return (
        f"{location}@{mtimes[_SUCCESS_MARKER]}"
        if mtimes.keys() == {_SUCCESS_MARKER}
        else None
    )


def align_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Reorder the columns of ``df`` to match ``schema``, raising if names or types differ."""
    actual, expected = (
        {field.name: field.dataType.simpleString() for field in fields}
        for fields in (df.schema, schema)
    )
    if actual != expected:
        raise SchemaMismatchError(
            f"{table_name} has the columns {expected}, not {actual}"
        )
    return df.select([quote(column) for column in expected])
