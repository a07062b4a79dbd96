"""Parquet tables with atomic batch commits, for resumable jobs.

Each batch is written to a new directory and then added to an external table as a partition. That
single catalog call is the commit: readers never see a partial batch, and a failure before it leaves
the table unchanged. A batch label makes the write idempotent. Directories are never rewritten or
deleted, so a DataFrame is a snapshot of the table at read time. Concurrent writers are unsupported.

The table's public name is a view of its current rows, backed by a storage table of batches.
SQL queries therefore return the same rows as :meth:`BatchTable.read`, and a table is replaced
atomically by pointing the view at a new storage table.
"""

import hashlib
import math
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promptframe.operators.relational import BROADCAST_KEYS, union_all, upsert_latest
from promptframe.sources.catalog import (
    STORAGE_SUFFIX,
    annotate_table,
    align_to_schema,
    namespace_details,
    properties_clause,
    quote,
    table_properties,
    with_suffix,
)

MERGE_FAN_IN = 16
CROWDED_SHARE = 0.1
# Internal columns of a keyed table, used only to resolve its current rows.
BOOKKEEPING = ("is_deleted", "precedence")


class Batch(NamedTuple):
    """A committed batch. Its string form is both its partition value and its directory name."""

    number: int
    label_hash: str
    write_id: str

    def __str__(self) -> str:
        return f"{self.number:09d}-{self.label_hash}-{self.write_id}"


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, name: str, storage: str | None = None):
        """Open an existing table."""
        self.spark, self.name = spark, name
        self.storage = storage or _resolve_storage_table(spark, name)
        self.properties = table_properties(spark, self.storage)
        self.schema = spark.table(self.storage).drop("batch").schema

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, name: str, schema: StructType, **properties: str
    ) -> Self:
        """Open a table, creating an empty one in its namespace's location if it does not exist."""
        if spark.catalog.tableExists(name):
            return cls(spark, name)
        table = cls._with_new_storage(spark, name, schema, properties)
        spark.sql(f"CREATE VIEW {name} AS {table._current_rows_sql()}")
        return table

    @classmethod
    def replace(cls, rows: DataFrame, name: str, **properties: str) -> Self:
        """Create or replace a table with ``rows``. Readers see the old rows until the view swap."""
        spark = rows.sparkSession
        old_table = cls(spark, name) if spark.catalog.tableExists(name) else None
        table = cls._with_new_storage(spark, name, rows.schema, properties)
        table.append(rows)
        spark.sql(
            f"{'ALTER' if old_table else 'CREATE'} VIEW {name} AS {table._current_rows_sql()}"
        )
        if old_table:
            old_table._command("DROP TABLE IDENTIFIER(:name)")
        return table

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        partitions = self._command("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        batch_fields = (
            row.partition.removeprefix("batch=").split("-") for row in partitions
        )
        return sorted(Batch(int(number), *rest) for number, *rest in batch_fields)

    def append(self, rows: DataFrame, label: str | None = None) -> bool:
        """Commit ``rows`` as one batch. Skip the write and return False if ``label`` exists."""
        committed = self.batches()
        batch = _new_batch(committed[-1].number + 1 if committed else 1, label)
        if any(existing.label_hash == batch.label_hash for existing in committed):
            return False
        align_to_schema(rows, self.schema, self.name).write.parquet(self._folder(batch))
        self._commit(batch)
        return True

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._scan(self.batches())

    def read_range(self, first: int, last: float = math.inf) -> DataFrame:
        """Return the rows of batches ``first`` to ``last`` (1-based, inclusive)."""
        return self._scan(
            [batch for batch in self.batches() if first <= batch.number <= last]
        )

    def annotate(self, **properties: str) -> None:
        """Set table ``properties``. They persist until the table is replaced."""
        annotate_table(self.spark, self.storage, properties=properties)
        self.properties.update(properties)

    @classmethod
    def _with_new_storage(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        properties: Mapping[str, str],
    ) -> Self:
        storage = with_suffix(name, f"_batches_{_new_write_id()}")
        namespace, _, table_name = storage.rpartition(".")
        details = namespace_details(spark, namespace or spark.catalog.currentDatabase())
        location = f"{details['Location']}/{table_name.strip('`')}"
        clause, params = properties_clause({**properties, "batch_folder": location})
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}, batch string)"
            f" USING parquet PARTITIONED BY (batch) LOCATION :folder {clause}",
            {"name": storage, "folder": location, **params},
        )
        return cls(spark, name, storage)

    def _current_rows_sql(self) -> str:
        return f"SELECT {_format_column_list(self.schema.names)} FROM {self.storage}"

    def _folder(self, batch: Batch) -> str:
        return f"{self.properties['batch_folder']}/{batch}"

    def _command(self, text: str, **params: str) -> DataFrame:
        return self.spark.sql(text, {"name": self.storage, **params})

    def _commit(self, batch: Batch) -> None:
        self._command(
            "ALTER TABLE IDENTIFIER(:name) ADD PARTITION (batch = :batch) LOCATION :folder",
            batch=str(batch),
            folder=self._folder(batch),
        )

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        if not batches:
            return self.spark.table(self.storage).drop("batch").limit(0)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, batches))


class KeyedTable(BatchTable):
    """A merge-on-read table whose upserts and deletes have a cost proportional to the batch size.

    Reads return the latest row for each key. Two properties hold comma-separated column names:
    ``key_columns``, and the optional ``version_columns``, which order the rows of a key. Ties go to
    the later batch. If the table has a boolean ``is_deleted`` column, a row where it is true is a
    tombstone that deletes its key. The ``shows_deletes`` property exposes tombstones to readers.
    """

    def upsert(self, rows: DataFrame, label: str | None = None) -> bool:
        """Commit ``rows`` like :meth:`append`. There must be at most one row per key.

        Compaction is tiered: every 16th batch merges the last 16, every 256th the last 256, and so
        on. This keeps both the batch count and the write amplification logarithmic.
        """
        if not self.append(rows, label):
            return False
        committed, merge_span = self.batches(), 1
        latest_number = committed[-1].number
        while latest_number % (merge_span * MERGE_FAN_IN) == 0:
            merge_span *= MERGE_FAN_IN
        self._merge(
            [batch for batch in committed if batch.number > latest_number - merge_span]
        )
        return True

    def compact(self) -> None:
        """Merge all batches into one so that reads need no shuffle. Tombstones are retained."""
        self._merge(self.batches())

    def compact_if_crowded(self) -> None:
        """Compact if the update count exceeds the broadcast limit and 10% of the first batch."""
        committed = self.batches()
        num_updates = self._scan(committed[1:]).count()
        if (
            num_updates > BROADCAST_KEYS
            and num_updates > CROWDED_SHARE * self._scan(committed[:1]).count()
        ):
            self._merge(committed)

    def read(
        self, with_deletes: bool = False, without: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest row for each key, including tombstones if ``with_deletes`` is set.

        The columns in ``without`` are dropped before the shuffle.
        """
        latest_df = self._newest(self.batches(), without)
        if with_deletes or not self._hides_deletes():
            return latest_df
        return latest_df.filter("NOT is_deleted").drop(*BOOKKEEPING)

    def _hides_deletes(self) -> bool:
        return (
            "is_deleted" in self.schema.names and "shows_deletes" not in self.properties
        )

    def _columns(self, property_key: str) -> list[str]:
        return [
            column
            for column in self.properties.get(property_key, "").split(",")
            if column
        ]

    def _current_rows_sql(self) -> str:
        key_cols = self._columns("key_columns")
        version_cols = self._columns("version_columns")
        hidden_cols = BOOKKEEPING if self._hides_deletes() else ()
        select_list = ", ".join(
            (
                quote(name)
                if name in key_cols
                else f"_newest.{quote(name)} AS {quote(name)}"
            )
            for name in self.schema.names
            if name not in hidden_cols
        )
        row_sql = _format_column_list(self.schema.names)
        order_sql = _format_column_list([*version_cols, "batch"])
        latest_sql = (
            f"SELECT {_format_column_list(key_cols)}, max_by(struct({row_sql}), struct({order_sql})) AS _newest"
            f" FROM {self.storage} GROUP BY {_format_column_list(key_cols)}"
        )
        return (
            f"SELECT {select_list} FROM ({latest_sql})"
            + " WHERE NOT _newest.is_deleted" * bool(hidden_cols)
        )

    def _newest(
        self, batches: Sequence[Batch], without: Sequence[str] = ()
    ) -> DataFrame:
        if len(batches) < 2:
            return self._scan(batches).drop(*without)
        key_cols = self._columns("key_columns")
        version_cols = self._columns("version_columns")
        batch_dfs = [
            self._scan([batch]).withColumn("batch", F.lit(batch.number))
            for batch in batches
        ]
        base_df, *update_dfs = (df.drop(*without) for df in batch_dfs)
        return upsert_latest(
            base_df, union_all(update_dfs), key_cols, [*version_cols, "batch"]
        ).drop("batch")

    def _merge(self, batches: Sequence[Batch]) -> None:
        if len(batches) < 2:
            return
        merged_batch = batches[-1]._replace(write_id=_new_write_id())
        self._newest(batches).write.parquet(self._folder(merged_batch))
        # Rows are duplicated until the old partitions are dropped, but reads deduplicate by key.
        self._commit(merged_batch)
        partition_specs = ", ".join(
            f"PARTITION (batch = '{batch}')" for batch in batches
        )
        self._command(f"ALTER TABLE IDENTIFIER(:name) DROP {partition_specs}")


def _new_write_id() -> str:
    return uuid.uuid4().hex[:12]


def _new_batch(number: int, label: str | None) -> Batch:
    label_hash = hashlib.sha256((label or uuid.uuid4().hex).encode()).hexdigest()[:20]
    return Batch(number, label_hash, _new_write_id())


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(quote, columns))


def _resolve_storage_table(spark: SparkSession, name: str) -> str:
    describe_rows = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [name]).collect()
    suffix_match = STORAGE_SUFFIX.search(
        {row[0]: row[1] for row in describe_rows}.get("View Text", "")
    )
    if not suffix_match:
        raise ValueError(f"{name} is not written in batches")
    return with_suffix(name, suffix_match[0])
