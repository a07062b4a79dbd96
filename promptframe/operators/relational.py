"""Relational operators that are robust to key skew."""

import operator
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

Aggregate = Callable[[str], Column]

BROADCAST_KEYS = 1_000_000
PUSHED_VALUES = 1_000
PAGE_BITS = 14
# Limits for skipping deduplication: the fraction of duplicate rows, and the duplicates per key.
FEW_COPIES_SHARE = 0.1
FEW_COPIES_OF_KEY = 100


def union_all(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column position, keeping duplicates."""
    if not inputs:
        raise ValueError("There are no inputs to stack")
    return reduce(lambda acc, df: acc.union(df), inputs)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate on the integer ``key``, assuming rows with the same key are identical."""
    if not rows.isStreaming:
        return rows.distinct()

    # Streaming deduplication has no partial aggregation, so deduplicate batches before the shuffle.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([key])


def deduplicate_if_needed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys`` unless duplicates are rare. The check reads only the key columns.

    Intended for wide rows that the next shuffle deduplicates anyway. Keeping a few duplicates is
    cheaper than an extra full shuffle, but keeping many would skew the downstream tasks.
    """
    duplicates = F.col("count") - 1
    max_duplicates = FEW_COPIES_SHARE * F.sum("count")
    can_skip = (F.sum(duplicates) <= max_duplicates) & (
        F.max(duplicates) <= FEW_COPIES_OF_KEY
    )
    return (
        rows
        if rows.groupBy(keys).count().agg(can_skip).first()[0]
        else rows.dropDuplicates(keys)
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    latest = F.max_by(F.struct(*rows.drop(*keys).columns), F.struct(*order)).alias(
        "_newest"
    )
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_newest.*").select(rows.columns)
    )


def upsert_latest(
    rows: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``rows``, resolving conflicts with :func:`get_latest_per_key`.

    Keys must be unique in ``rows``. Both inputs are counted first. With many rows and few updates,
    the update keys are broadcast and only the matching rows are shuffled.
    """
    if rows.count() <= BROADCAST_KEYS or updates.count() > BROADCAST_KEYS:
        return get_latest_per_key(rows.union(updates), keys, order)
    update_keys = F.broadcast(updates.select(F.struct(*keys).alias("_key")))
    key_matches = F.struct(*keys) == F.col("_key")
    affected_df = rows.join(update_keys, key_matches, "left_semi").union(updates)
    return rows.join(update_keys, key_matches, "left_anti").union(
        get_latest_per_key(affected_df, keys, order)
    )


def get_top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows for each key, with a 1-based ``rank`` column.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit before the shuffle too, so each task sends at most ``k`` rows of a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def join_lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a lookup table with unique keys.

    Adaptive query execution measures ``table`` and either broadcasts it or splits the skewed
    partitions. It only splits when both sides come directly from a shuffle, which rebalancing the
    table ensures even if it was just aggregated by the same key. Also rebalance the result before
    grouping it by ``on``, or Spark skips the skew optimization to avoid that extra shuffle.
    """
    return rows.join(table.hint("rebalance"), on, how)


def join_small_lookup(rows: DataFrame, table: pa.Table, on: Sequence[str]) -> DataFrame:
    """Like :func:`join_lookup`, but broadcast a small Arrow table to avoid shuffling ``rows``.

    A single-row table is inlined as literals, so no join is planned.
    """
    if table.num_rows != 1:
        return rows.join(
            F.broadcast(rows.sparkSession.createDataFrame(table)), list(on), "left"
        )
    (record,) = table.to_pylist()
    matches = reduce(operator.and_, (F.col(column) == record[column] for column in on))
    schema = from_arrow_schema(table.drop_columns(list(on)).schema)
    return rows.withColumns(
        {
            field.name: F.when(matches, record[field.name]).cast(field.dataType)
            for field in schema
        }
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``. The keys are counted, and broadcast if small enough."""
    is_small = keys.count() <= BROADCAST_KEYS
    return rows.join(
        F.broadcast(keys) if is_small else keys.distinct(), keys.columns, "left_semi"
    )


def filter_by_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Like :func:`filter_by_keys` for one column, with predicate pushdown for small value sets."""
    (column,), distinct_df = values.columns, values.dropna().distinct()
    filter_values = distinct_df.limit(PUSHED_VALUES + 1).toArrow()[column].to_pylist()
    if len(filter_values) > PUSHED_VALUES:
        return filter_by_keys(rows, distinct_df).select(rows.columns)
    return rows.where(F.col(column).isin(filter_values))


def get_page_number(position_col: str) -> Column:
    """Bucket an integer position into fixed-size pages for :func:`add_running_aggregates`."""
    return F.shiftright(position_col, PAGE_BITS)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    page: Column,
    **measures: tuple[Aggregate, Column],
) -> DataFrame:
    """Add aggregates over the preceding rows of each key. They are null for a key's first row.

    Unlike a plain running window, this never sends a whole key to one task. ``page`` must be
    non-decreasing along ``order`` and split each key into bounded chunks. Each page is aggregated,
    the page totals are accumulated, and each page's window starts from the total of earlier pages.

    Pass each measure as ``name=(aggregate, value)``, using ``F.sum``, ``F.min`` or ``F.max``.
    """
    values = {name: value for name, (_, value) in measures.items()}
    aggs = {name: aggregate(name) for name, (aggregate, _) in measures.items()}

    def accumulate(
        df: DataFrame, partition_by: Sequence[str], order_by: Sequence
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})

    paged_df = rows.withColumns({"_page": page, "_is_row": F.lit(True), **values})
    page_totals = paged_df.groupBy(*keys, "_page").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    page_offsets = accumulate(page_totals, keys, ["_page"]).withColumn(
        "_is_row", F.lit(False)
    )
    combined_df = paged_df.unionByName(page_offsets, allowMissingColumns=True)
    running_df = accumulate(combined_df, [*keys, "_page"], ["_is_row", *order])
    return running_df.where("_is_row").drop("_page", "_is_row")


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], page: Column, name: str
) -> DataFrame:
    """Add a 1-based row number per key as column ``name``; see :func:`add_running_aggregates`."""
    counted_df = add_running_aggregates(
        rows, keys, order, page, **{name: (F.sum, F.lit(1))}
    )
    return counted_df.withColumn(name, (F.coalesce(name, F.lit(0)) + 1).cast("int"))


def rank_by_count(rows: DataFrame, count: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a higher ``count``.

    Only the distinct counts are sorted and broadcast, never the rows. Counts that sum to N take
    at most sqrt(2N) distinct values, which is under five million for ten trillion occurrences.
    """
    histogram = (
        rows.groupBy(count).agg(F.count("*").alias("_tied")).toArrow().sort_by(count)
    )
    tie_counts = histogram["_tied"].to_numpy()
    ranks = pa.table(
        {count: histogram[count], "rank": 1 + tie_counts.sum() - np.cumsum(tie_counts)}
    )
    return join_small_lookup(rows, ranks, [count]).select(*rows.columns, "rank")


def count_entries(rows: DataFrame, entries: Column) -> DataFrame:
    """Count each array ``entry``'s occurrences (``mentions``) and containing arrays (``lists``).

    Each array is concatenated with its distinct entries and exploded, so one aggregation gives both
    counts. This avoids the extra shuffle of a distinct count and also works on streams.
    """
    is_mention = F.col("position") < F.col("length")
    return (
        rows.select(entries.alias("entries"))
        .select(
            F.array_size("entries").alias("length"),
            F.concat("entries", F.array_distinct("entries")).alias("both"),
        )
        .select("length", F.posexplode_outer("both").alias("position", "entry"))
        .where(F.col("entry").isNotNull())
        .groupBy("entry")
        .agg(
            F.count_if(is_mention).alias("mentions"),
            F.count_if(~is_mention).alias("lists"),
        )
    )
