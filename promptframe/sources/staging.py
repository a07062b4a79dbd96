"""Write a table's new data to a staging location, then swap it in.

The data is written once, to its own directory, and no file is ever overwritten or deleted. A query
that started before the swap therefore completes against the old data.

An unpartitioned, unbucketed Parquet or ORC table gets its new location, schema and properties in
one catalog call. That call cannot relocate partitions registered in the catalog, and a Hive
metastore applies schema changes separately. In those cases a complete new table is renamed to
replace the old one instead. If a job stops between the two renames, :func:`resolve_current_table`
finds the new data and the next write completes the swap.

Staging can take hours. If another job writes to the table in the meantime, the swap is rejected,
since it would silently discard that write. This is an optimistic concurrency check, not a lock.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promptframe.sources.catalog import (
    HIDDEN_SUFFIX,
    annotate_table,
    namespace_details,
    properties_clause,
    quote,
    split_name,
    table_details,
    table_properties,
    with_suffix,
    get_write_fingerprint,
)

logger = logging.getLogger(__name__)

SELF_DESCRIBING_FORMATS = ("parquet", "orc")
FILE_FORMATS = (*SELF_DESCRIBING_FORMATS, "avro", "csv", "json")
# Name suffix of a fully written staging table that is ready to be renamed to its target.
_READY_SUFFIX = "_staged_" + "0" * 12


class ConcurrentWriteError(RuntimeError):
    """Raised when another job wrote to a table while its new data was being staged."""


def create_table_staged(
    rows: DataFrame,
    name: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    file_format: str | None = None,
) -> None:
    """Write ``rows`` to a new directory, and only then register it as the new table ``name``."""
    spark = rows.sparkSession
    properties_sql, params = properties_clause(properties) if properties else ("", {})
    clauses = [
        f"USING {file_format or spark.conf.get('spark.sql.sources.default')}",
        properties_sql,
    ]
    if partition_by:
        partition_cols = (
            ", ".join(map(quote, partition_by)).replace("{", "{{").replace("}", "}}")
        )
        clauses.append(f"PARTITIONED BY ({partition_cols})")
    if comment is not None:
        clauses.append("COMMENT :comment")
        params["comment"] = comment
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) {' '.join(clauses)} LOCATION :folder AS TABLE {{rows}}",
        {"name": name, "folder": _new_data_dir(spark, name), **params},
        rows=rows,
    )


@dataclass(frozen=True)
class StagedTable:
    """A fully written, hidden staging table ``name``, ready to replace the data in ``target``."""

    spark: SparkSession
    name: str
    target: str
    target_details: Mapping[str, str]
    target_stamp: str | None

    @classmethod
    def write(cls, rows: DataFrame, target: str, keep_layout: bool) -> Self:
        """Stage ``rows`` in the target's format, and with ``keep_layout`` in its schema and layout.

        Raises:
            ValueError: If the target is a view or uses a transactional table format.
        """
        spark = rows.sparkSession
        name = with_suffix(target, f"_staged_{_new_id()}")
        details = table_details(spark, target)
        if details.get("Provider", "").lower() not in FILE_FORMATS:
            raise ValueError(
                f"{target} is not a table of plain files; use its own writer"
            )
        fingerprint = get_write_fingerprint(spark, target)
        if keep_layout:
            # CREATE TABLE LIKE accepts neither catalog-qualified nor parameterized table names.
            staging_name, target_name = (
                f"{quote(details['Database'])}.{split_name(n)[1]}"
                for n in (name, target)
            )
            spark.sql(
                f"CREATE TABLE {staging_name} LIKE {target_name} LOCATION ?",
                [_new_data_dir(spark, target)],
            )
            rows.write.insertInto(name)
        else:
            create_table_staged(rows, name, file_format=details["Provider"])
        return cls(spark, name, target, details, fingerprint)

    def publish(self, properties: Mapping[str, str]) -> None:
        """Swap in the staged data and set ``properties``, keeping the comment and other properties.

        Raises:
            ConcurrentWriteError: If the target has been written to since staging began.
        """
        spark = self.spark
        details = table_details(self.spark, self.target)
        location_changed = details["Location"] != self.target_details["Location"]
        if (
            location_changed
            or get_write_fingerprint(spark, self.target) != self.target_stamp
        ):
            staging_dir = table_details(spark, self.name)["Location"]
            raise ConcurrentWriteError(
                f"{self.target} has changed; the new rows lie in {staging_dir}"
            )
        old_schema, new_schema = (
            spark.table(name).schema for name in (self.target, self.name)
        )
        has_flat_layout = (
            not {"Partition Provider", "Partitioned", "Num Buckets"} & details.keys()
        )
        can_apply_schema = (
            old_schema == new_schema
            or spark.conf.get("spark.sql.catalogImplementation") != "hive"
        )
        if (
            has_flat_layout
            and can_apply_schema
            and details["Provider"].lower() in SELF_DESCRIBING_FORMATS
        ):
            self._repoint(old_schema, new_schema, properties, details)
        else:
            merged_properties = {**table_properties(spark, self.target), **properties}
            annotate_table(spark, self.name, details.get("Comment"), merged_properties)
            _rename(spark, self.name, with_suffix(self.target, _READY_SUFFIX))
            complete_table_swap(spark, self.target)
        logger.info("%s no longer uses %s", self.target, details["Location"])

    def discard(self) -> None:
        """Drop the staging table from the catalog without deleting its data files."""
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [self.name])

    def _repoint(
        self,
        old_schema: StructType,
        new_schema: StructType,
        properties: Mapping[str, str],
        details: Mapping[str, str],
    ) -> None:
        spark = self.spark
        jvm_sql = spark._jvm.org.apache.spark.sql
        table_change = jvm_sql.connector.catalog.TableChange
        new_properties = {
            **properties,
            "location": table_details(spark, self.name)["Location"],
        }
        changes = [
            table_change.setProperty(key, value)
            for key, value in new_properties.items()
        ]
        if old_schema != new_schema:
            changes += [
                table_change.deleteColumn(_java_string_array(spark, name), False)
                for name in old_schema.names
            ]
            for field in new_schema:
                data_type = jvm_sql.types.DataType.fromJson(field.dataType.json())
                comment = field.metadata.get("comment")
                changes.append(
                    table_change.addColumn(
                        _java_string_array(spark, field.name), data_type, True, comment
                    )
                )
        try:
            _alter_table(spark, details, changes)
        finally:
            spark.catalog.refreshTable(self.target)
        # The catalog also stores the location as a property, which would undo a later SET LOCATION.
        _alter_table(spark, details, [table_change.removeProperty("location")])
        if "Statistics" in details:
            spark.sql(
                "ANALYZE TABLE IDENTIFIER(?) COMPUTE STATISTICS NOSCAN", [self.target]
            )


def resolve_current_table(spark: SparkSession, name: str) -> str:
    """Return ``name``, or its staging table if a swap was interrupted between the two renames."""
    ready_table = with_suffix(name, _READY_SUFFIX)
    is_mid_swap = not spark.catalog.tableExists(name) and spark.catalog.tableExists(
        ready_table
    )
    return ready_table if is_mid_swap else name


def complete_table_swap(spark: SparkSession, name: str) -> None:
    """Rename the ready staging table, if any, to ``name``. The old table is kept but hidden."""
    ready_table = with_suffix(name, _READY_SUFFIX)
    if spark.catalog.tableExists(ready_table):
        if spark.catalog.tableExists(name):
            _rename(spark, name, with_suffix(name, f"_retired_{_new_id()}"))
        _rename(spark, ready_table, name)


def _alter_table(
    spark: SparkSession, details: Mapping[str, str], changes: Sequence
) -> None:
    """Apply several changes in one ``TableCatalog.alterTable`` call; SQL allows one at a time."""
    jvm_catalog = spark._jvm.org.apache.spark.sql.connector.catalog
    catalog = (
        spark._jsparkSession.sessionState().catalogManager().catalog(details["Catalog"])
    )
    identifier = jvm_catalog.Identifier.of(
        _java_string_array(spark, details["Database"]), details["Table"]
    )
    if "Comment" in details:
        # The session catalog drops the table comment unless the call sets it again.
        changes = [
            *changes,
            jvm_catalog.TableChange.setProperty("comment", details["Comment"]),
        ]
    catalog.alterTable(identifier, _java_array(spark, jvm_catalog.TableChange, changes))


def _java_string_array(spark: SparkSession, *values: str) -> object:
    return _java_array(spark, spark._jvm.java.lang.String, values)


def _java_array(spark: SparkSession, java_class: object, values: Sequence) -> object:
    array = spark.sparkContext._gateway.new_array(java_class, len(values))
    for index, value in enumerate(values):
        array[index] = value
    return array


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)",
        [name, split_name(new_name)[1]],
    )


def _new_data_dir(spark: SparkSession, name: str) -> str:
    namespace, table = split_name(name)
    location = namespace_details(spark, namespace or spark.catalog.currentDatabase())[
        "Location"
    ]
    return f"{location}/{HIDDEN_SUFFIX.sub('', table.strip('`'))}_rows_{_new_id()}"


def _new_id() -> str:
    return uuid.uuid4().hex[:12]
