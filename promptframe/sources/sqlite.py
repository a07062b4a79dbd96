"""Query the tables of a SQLite database in place, or import them into the catalog.

The file must be available at the same path on every node, such as on a shared mount. It is opened
read-only and must not change during a query. Each table is partitioned by key range, with one task
per range, and query filters are pushed down to SQLite.
"""

import hashlib
import json
import logging
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from promptframe.session import register_source
from promptframe.sources.catalog import qualify, quote
from promptframe.sources.sqlite_filters import Condition, combine_conditions, translate
from promptframe.sources.sqlite_ranges import compute_key_ranges
from promptframe.sources.tables import create_table
from promptframe.workspace import arrow_file_system, new_work_dir

logger = logging.getLogger(__name__)

ROWS_PER_TASK = 100_000
ROWS_PER_FETCH = 10_000
PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
# Longer conditions could exceed SQLite's statement limits, so they are not pushed down.
MAX_CONDITION_LENGTH = 10_000

# Maps a substring of a declared column type to its Arrow type. The first match wins, as in
# SQLite's type affinity rules. Unmatched types are read as strings.
_DECLARED_TYPES = (
    ("INT", pa.int64()),
    ("CHAR", pa.string()),
    ("CLOB", pa.string()),
    ("TEXT", pa.string()),
    ("BLOB", pa.binary()),
    ("REAL", pa.float64()),
    ("FLOA", pa.float64()),
    ("DOUB", pa.float64()),
    ("NUMERIC", pa.float64()),
    ("DECIMAL", pa.float64()),
    ("BOOL", pa.bool_()),
)
# A constant column (always 1) that every scan filters on; see ``_SqlitePushdownReader``.
_SCAN_MARKER = "_sqlite_scan"


def read_sqlite(
    spark: SparkSession, path: str, table: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return a table as a DataFrame with its declared column types, without copying the data.

    Comparisons, IN lists, null checks, and prefix and substring matches on a column are pushed down
    to SQLite, so only matching rows are fetched. A reused DataFrame fetches the rows needed by any
    of its scans so far, so create a new one for each query. The read fails if a fetched value cannot
    be cast to its column type.

    This permanently enables ``spark.sql.python.filterPushdown.enabled`` for the session, since Spark
    reads it at planning time. Spark re-evaluates the filters, so the plan does not list them as
    pushed. If PyArrow cannot open the shared work directory, filters are not pushed down.
    """
    scans_dir = new_work_dir(spark, "sqlite_scans")
    try:
        arrow_file_system(scans_dir)
    except (pa.ArrowException, OSError) as error:
        logger.warning("All rows of %s will be fetched: %s", table, error)
        return _load_table(spark, path, table, rows_per_task=rows_per_task)
    spark.conf.set(PUSHDOWN_SETTING, "true")
    df = _load_table(spark, path, table, rows_per_task=rows_per_task, scans=scans_dir)
    return df.where(F.col(_SCAN_MARKER) == 1).drop(_SCAN_MARKER)


def import_database(
    spark: SparkSession, path: str, namespace: str, include: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Copy every table, or those in ``include``, to a new catalog table of the same name.

    Returns the imported tables, keyed by name.

    Raises:
        ValueError: If a target table already exists, in which case nothing is copied.
    """
    tables = [
        table for table in list_tables(path) if include is None or table in include
    ]
    existing_tables = [
        table
        for table in tables
        if spark.catalog.tableExists(qualify(namespace, table))
    ]
    if existing_tables:
        raise ValueError(f"{namespace} already has the tables {existing_tables}")
    return {
        table: create_table(_load_table(spark, path, table), qualify(namespace, table))
        for table in tables
    }


def list_tables(path: str) -> list[str]:
    """Return the names of a database's tables, excluding SQLite's internal tables."""
    with _connect(path) as connection:
        cursor = connection.execute(
            "SELECT tbl_name FROM sqlite_schema WHERE type = ? AND tbl_name NOT GLOB ?",
            ["table", "sqlite_*"],
        )
        return sorted(name for (name,) in cursor)


class SqliteSource(DataSource):
    """The 'sqlite' data source, with the options ``path``, ``table`` and ``rows_per_task``.

    Filter pushdown requires the ``scans`` option, a shared directory set by :func:`read_sqlite`.
    """

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> StructType:
        path = self.options["path"]
        table = self.options["table"]
        with _connect(path) as connection:
            column_info = connection.execute(
                "SELECT name, type FROM pragma_table_xinfo(?)", [table]
            )
            fields = [
                (name, _to_arrow_type(declared_type))
                for name, declared_type in column_info
            ]
        if not fields:
            raise ValueError(f"{path} has no table {table!r}")
        marker_fields = [(_SCAN_MARKER, pa.int64())] if "scans" in self.options else []
        return from_arrow_schema(pa.schema(fields + marker_fields))

    def reader(self, schema: StructType) -> DataSourceReader:
        return (_SqlitePushdownReader if "scans" in self.options else _SqliteReader)(
            self.options, schema
        )


class _SqliteReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.options = options
        self.schema = to_arrow_schema(schema)
        self.path = options["path"]
        self.table = options["table"]
        self.wanted = combine_conditions([], "AND")

    def partitions(self) -> list[InputPartition]:
        rows_per_task = int(self.options.get("rows_per_task", ROWS_PER_TASK))
        with _connect(self.path) as connection:
            ranges = compute_key_ranges(
                connection, self.table, self.schema.names, rows_per_task
            )
        return [InputPartition(tuple(key_range)) for key_range in ranges]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        condition = combine_conditions(
            [Condition(*partition.value), self.wanted], "AND"
        )
        select_list = ", ".join(map(_select_expr, self.schema))
        with _connect(self.path) as connection:
            query = (
                f"SELECT {select_list} FROM {quote(self.table)} WHERE {condition.sql}"
            )
            cursor = connection.execute(query, condition.values)
            while rows := cursor.fetchmany(ROWS_PER_FETCH):
                columns = [pa.array(values) for values in zip(*rows)]
                yield pa.record_batch(columns, self.schema.names).cast(self.schema)


class _SqlitePushdownReader(_SqliteReader):
    """Fetches the rows needed by any scan of the relation, and lets Spark reapply the filters.

    Spark 4.1 reuses one reader for all scans of a relation: the last one that received filters. That
    would drop rows from a self-join or a later unfiltered query. As a workaround, every scan has a
    marker filter that triggers ``pushFilters``, which saves its condition to a shared directory so
    that the other scans can include it.
    """

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        with _connect(self.path) as connection:
            is_utf8 = connection.execute("PRAGMA encoding").fetchone() == ("UTF-8",)
        column_exprs = {field.name: _comparison_expr(field) for field in self.schema}
        del column_exprs[_SCAN_MARKER]
        conditions = filter(
            None,
            (
                translate(spark_filter, column_exprs, is_utf8)
                for spark_filter in filters
            ),
        )
        combined = combine_conditions(
            self._with_other_scans(combine_conditions(list(conditions), "AND")), "OR"
        )
        if len(combined.sql) <= MAX_CONDITION_LENGTH:
            self.wanted = combined
        return filters

    def _with_other_scans(self, condition: Condition) -> list[Condition]:
        fs, scans_dir = arrow_file_system(self.options["scans"])
        payload = json.dumps(condition).encode()
        fs.create_dir(scans_dir)
        paths = [entry.path for entry in fs.get_file_info(FileSelector(scans_dir))]
        if (
            condition_path := f"{scans_dir}/{hashlib.sha256(payload).hexdigest()}"
        ) not in paths:
            with fs.open_output_stream(condition_path) as file:
                file.write(payload)
            paths.append(condition_path)
        conditions = []
        for path in paths:
            with fs.open_input_stream(path) as file:
                conditions.append(Condition(*json.load(file)))
        return conditions


def _load_table(
    spark: SparkSession, path: str, table: str, **options: object
) -> DataFrame:
    register_source(spark, SqliteSource)
    options = {"path": str(Path(path).resolve()), "table": table, **options}
    return (
        spark.read.format("sqlite")
        .schema(SqliteSource(options).schema())
        .load(**options)
    )


def _connect(path: str) -> closing:
    return closing(
        sqlite3.connect(f"{Path(path).resolve().as_uri()}?mode=ro", uri=True)
    )


def _to_arrow_type(declared_type: str) -> pa.DataType:
    matches = (
        arrow_type
        for substring, arrow_type in _DECLARED_TYPES
        if substring in declared_type.upper()
    )
    return next(matches, pa.string())


def _select_expr(field: pa.Field) -> str:
    if field.name == _SCAN_MARKER:
        return "1"
    return (
        f"CAST({quote(field.name)} AS TEXT)"
        if field.type == pa.string()
        else quote(field.name)
    )


def _comparison_expr(field: pa.Field) -> str:
    """Return a column expression that compares as in Spark, ignoring any declared collation."""
    if field.type == pa.bool_():
        return f"({_select_expr(field)} <> 0)"
    return (
        f"{_select_expr(field)} COLLATE BINARY"
        if field.type == pa.string()
        else _select_expr(field)
    )
