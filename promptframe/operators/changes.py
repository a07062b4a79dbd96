"""Derive, compact and apply change data capture (CDC) feeds for keyed tables.

A feed has the table's columns plus ``change_type`` and ``commit_version``. It may contain duplicate
and out-of-order records: the highest version for each key wins, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.operators.relational import (
    get_latest_per_key,
    add_running_aggregates,
    get_page_number,
)

# Change types that modify a table, in ascending precedence. The highest precedence wins within a
# version, so an overwrite, which appears as a delete and an insert, keeps the row.
EFFECTIVE_CHANGE_TYPES = ("delete", "insert", "update_postimage")
CHANGE_ORDER = ("commit_version", "precedence")


def get_effective_changes(
    changes: DataFrame, columns: list[str], key: str = "id"
) -> DataFrame:
    """Return ``columns``, the ``CHANGE_ORDER`` columns and ``is_deleted`` for each change.

    Preimages and unknown change types are dropped. For deletes, the old values are set to null.
    """
    precedence = F.array_position(
        F.lit(list(EFFECTIVE_CHANGE_TYPES)), F.col("change_type")
    )
    is_deleted = F.col("change_type") == "delete"
    value_cols = [
        (
            name
            if name in (key, "commit_timestamp")
            else F.when(~is_deleted, F.col(name)).alias(name)
        )
        for name in columns
    ]
    return changes.filter(F.col("change_type").isin(*EFFECTIVE_CHANGE_TYPES)).select(
        *value_cols,
        "commit_version",
        precedence.cast("int").alias("precedence"),
        is_deleted.alias("is_deleted"),
    )


def to_baseline_changes(table: DataFrame, version: int | None = None) -> DataFrame:
    """Convert table rows to the schema of :func:`get_effective_changes`.

    Rows with a null version are superseded by any change.
    """
    return table.withColumns(
        {
            "commit_version": F.lit(version).cast("long"),
            "precedence": F.lit(0),
            "is_deleted": F.lit(False),
        }
    )


def get_latest_changes(
    changes: DataFrame, columns: list[str], key: str = "id"
) -> DataFrame:
    """Return the latest change per key, including deletes; see :func:`get_effective_changes`."""
    return get_latest_per_key(
        get_effective_changes(changes, columns, key), [key], CHANGE_ORDER
    )


def compact_changes(
    changes: DataFrame, columns: list[str], key: str = "id"
) -> DataFrame:
    """Compact a change feed into an equivalent feed with one record per key.

    Deletes are retained as tombstones so that a late-arriving older update cannot restore a key.
    ``superseded`` counts the distinct changes that each record replaces.
    """
    superseded_count = (F.count_distinct(*CHANGE_ORDER) - 1).alias("superseded")
    counts_df = (
        get_effective_changes(changes, [key], key).groupBy(key).agg(superseded_count)
    )
    change_type = F.element_at(F.lit(list(EFFECTIVE_CHANGE_TYPES)), F.col("precedence"))
    latest_df = get_latest_changes(changes, columns, key).withColumn(
        "change_type", change_type
    )
    return latest_df.join(counts_df, key)


def apply_changes(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Return ``table`` with the upserts and deletes in ``changes`` applied."""
    versions_df = to_baseline_changes(table).unionByName(
        get_effective_changes(changes, table.columns, key)
    )
    latest_df = get_latest_per_key(versions_df, [key], CHANGE_ORDER)
    return latest_df.filter("NOT is_deleted").select(table.columns)


def diff_versions(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Return the changes between two versions of a table, labelled with ``change_type``.

    An update produces a preimage and a postimage. Values are compared exactly, using null-safe
    equality and treating NaN as equal to NaN.
    """
    value_struct = F.struct(*old.drop(key).columns)
    before, after = F.col("before"), F.col("after")

    def build_change(change_type: str, row: Column) -> Column:
        return F.struct(F.lit(change_type).alias("change_type"), row.alias("row"))

    changes = (
        F.when(before.isNull(), F.array(build_change("insert", after)))
        .when(after.isNull(), F.array(build_change("delete", before)))
        .otherwise(
            F.array(
                build_change("update_preimage", before),
                build_change("update_postimage", after),
            )
        )
    )
    return (
        old.select(key, value_struct.alias("before"))
        .join(new.select(key, value_struct.alias("after")), key, "full")
        .filter(~before.eqNullSafe(after))
        .select(key, F.inline(changes))
        .select(key, "row.*", "change_type")
    )


def build_row_history(
    table: DataFrame, changes: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the SCD Type 2 history of each row, with ``commit_version`` and a validity interval.

    A version is valid from ``valid_from``, its ``commit_timestamp``, until ``valid_to``, the
    earliest commit timestamp of a superseding change. A null bound means the interval is open-ended.
    """
    changes_df = get_effective_changes(
        changes, [*table.columns, "commit_timestamp"], key
    )
    versions_df = to_baseline_changes(table).unionByName(
        changes_df.dropDuplicates([key, *CHANGE_ORDER]), allowMissingColumns=True
    )
    history_df = add_running_aggregates(
        versions_df.withColumnRenamed("commit_timestamp", "valid_from"),
        keys=[key],
        order=[F.desc_nulls_last(column) for column in CHANGE_ORDER],
        page=F.struct(F.isnull("commit_version"), -get_page_number("commit_version")),
        valid_to=(F.min, F.col("valid_from")),
    )
    is_empty_interval = F.coalesce(
        F.col("valid_to") <= F.col("valid_from"), F.lit(False)
    )
    return history_df.filter(~F.col("is_deleted") & ~is_empty_interval).drop(
        "precedence", "is_deleted"
    )
