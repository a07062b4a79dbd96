"""Partition a corpus into shards of roughly equal byte size using a k-d tree over its metadata.

Each node is split along its widest dimension at the weighted median or, for an odd number of
leaves, at the nearest quantile that keeps them balanced. This co-locates documents with similar
metadata. All nodes of a level are split together. Medians are found by iteratively refining
histograms that are aggregated map-side, so rows are not sorted and one row per node is collected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from promptframe.llm.frames import row_key, unique_column_name, store
from promptframe.operators.relational import (
    join_lookup,
    add_row_numbers,
    add_running_aggregates,
    get_page_number,
)

ROW_BYTES = 8
DIMENSIONS = ("lang", "source", "size")
ROWS_PER_PAGE = 100_000
# Bit layout of each dimension's sort key, from high to low: coordinate, text hash, row hash.
COORDINATE_BITS, TEXT_BITS, ROW_BITS = 16, 28, 18
HISTOGRAM_BITS = 10
# Allowed split error as a fraction of shard size: by default, and to keep duplicate texts together.
TOLERANCE, TOLERANCE_FOR_COPIES = 0.002, 0.02


def assign_shards(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Assign each row to a shard, replacing ``text`` with ``size``, ``shard`` and ``slot``.

    Pass either the number of ``shards`` or ``target_bytes`` per shard. A row's size is the UTF-8
    byte length of its text (zero for null) plus 8. ``slot`` is the row's zero-based index within
    its shard, in a deterministic pseudorandom order.

    ``dimensions`` are column names or ``size``. Numeric columns are log-scaled, with null as zero.
    Other columns are categorical, with null as its own category. Identical texts, including
    duplicate rows, share a position and a shard, unless that would skew the shards by more than a
    single document could. The output has one row per input row, so empty input gives empty output.
    Some shards are empty if there are fewer rows than shards.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or their target bytes"
        )
    points = _build_points(documents, dimensions)
    total_bytes, max_row_bytes, num_rows = points.agg(
        F.sum("size"), F.max("size"), F.count("*")
    ).first()
    shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))
    tree = _KDTree(
        len(dimensions), shards, (total_bytes or 0) / shards, max_row_bytes or 0
    )
    while tree.has_wide_nodes():
        tree.split_level(points)
    sharded = points.withColumn("shard", tree.node_of_row())
    # Limit pages to a few hundred thousand rows so that no task has to number an entire shard.
    page = F.shiftright(
        "draw", 64 - max(6, (num_rows // shards // ROWS_PER_PAGE).bit_length())
    )
    numbered = add_running_aggregates(
        sharded, ["shard"], ["draw"], page, slot=(F.sum, F.lit(1))
    )
    slot = F.coalesce("slot", F.lit(0))
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(documents: DataFrame, path: str, **shard_options) -> None:
    """Write the documents to ``path`` as Parquet, partitioned by ``shard``.

    Each file holds a sorted, contiguous range of slots. ``shard_options`` are passed to
    :func:`assign_shards`, which determines the shard and slot of every row.
    """
    key_col, fields_col = (
        unique_column_name(documents, name) for name in ("key", "fields")
    )
    rows = documents.drop("shard", "slot")
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    assignments = assign_shards(
        rows.withColumns({key_col: row_key(), fields_col: metadata}), **shard_options
    )
    texts = rows.select(row_key().alias(key_col), "text").distinct()
    full_row = F.col(fields_col).withField("text", F.col("text")).alias("row")
    sharded = join_lookup(assignments, texts, key_col).select(full_row, "shard", "slot")
    page = F.floor(F.col("slot") / ROWS_PER_PAGE)
    partitioned = sharded.select("row.*", "shard", "slot").repartition("shard", page)
    writer = partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", ROWS_PER_PAGE).parquet(path)


def _build_points(documents: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each ``row`` with its ``size``, row hash (``draw``) and a sort key per dimension."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    with_size = documents.withColumn("size", size)
    metadata = with_size.select(
        F.struct("*").dropFields("text").alias("row"),
        "size",
        F.xxhash64("text").alias("digest"),
        F.xxhash64("doc_id", "text").alias("draw"),
        F.array(*(_coordinate(with_size, name) for name in dimensions)).alias(
            "position"
        ),
        F.monotonically_increasing_id().alias("arrival"),
    )
    metadata = store(metadata, "document_metadata")
    axes = [F.col("position")[i] for i in range(len(dimensions))]
    bounds = (F.array(*map(agg_func, axes)) for agg_func in (F.min, F.max))
    lows, highs, num_duplicates = metadata.agg(
        *bounds, F.count("*") - F.count_distinct("draw")
    ).first()
    tiebreaker = F.shiftleft(F.shiftrightunsigned("digest", 64 - TEXT_BITS), ROW_BITS)
    tiebreaker += F.shiftrightunsigned("draw", 64 - ROW_BITS)

    def build_sort_key(axis: Column, low: float | None, high: float | None) -> Column:
        scale = 0 if low == high else (2**COORDINATE_BITS - 1) / (high - low)
        return (
            F.shiftleft(
                ((axis - (low or 0)) * scale).cast("long"), TEXT_BITS + ROW_BITS
            )
            + tiebreaker
        )

    keys = {
        f"key{n}": build_sort_key(*axis)
        for n, axis in enumerate(zip(axes, lows, highs, strict=True))
    }
    positions = metadata.groupBy("digest").agg(F.min("position").alias("position"))
    rehashed = _rehash_duplicates(metadata) if num_duplicates else metadata
    points = join_lookup(
        rehashed.drop("position", "arrival"), positions, "digest"
    ).withColumns(keys)
    return store(points.drop("digest", "position"), "points")


def _rehash_duplicates(metadata: DataFrame) -> DataFrame:
    """Salt the hash of each duplicate row after the first, so duplicates can be split apart."""
    numbered = add_row_numbers(
        metadata, ["draw"], ["arrival"], get_page_number("arrival"), "repeat"
    )
    salted_hash = F.when(F.col("repeat") > 1, F.xxhash64("draw", "repeat")).otherwise(
        F.col("draw")
    )
    return numbered.withColumn("draw", salted_hash).drop("repeat")


def _coordinate(df: DataFrame, col_name: str) -> Column:
    if isinstance(df.schema[col_name].dataType, NumericType):
        scaled = F.asinh(F.col(col_name).cast("double"))
        return F.when(F.abs(scaled) < math.inf, scaled).otherwise(0.0)
    return F.xxhash64(col_name).cast("double")


@dataclass
class _MedianSearch:
    """The key range containing a node's median, and how many of its bytes the left child needs."""

    dimension: int
    low: int
    high: int
    goal: float

    def is_one_text(self) -> bool:
        return self.low >> ROW_BITS == self.high >> ROW_BITS

    def bin_bits(self) -> int:
        """Return the next bin width in bits. Duplicates share a bin until only one text remains."""
        min_bits = 0 if self.is_one_text() else ROW_BITS
        return max(min_bits, (self.high - self.low).bit_length() - HISTOGRAM_BITS)


class _KDTree:
    """A k-d tree built level by level. A node's id is the index of its first shard."""

    def __init__(
        self, dimensions: int, shards: int, target: float, max_row_bytes: int
    ) -> None:
        self.keys = [f"key{i}" for i in range(dimensions)]
        self.leaves = np.zeros(shards, np.int64)
        self.leaves[0] = shards
        self.tolerance = TOLERANCE * target
        self.tolerance_for_copies = max(
            TOLERANCE_FOR_COPIES * target, max_row_bytes / 2
        )
        # Per level and node: split dimension, split key (inclusive on the left), left leaf count.
        self.levels: list[np.ndarray] = []

    def has_wide_nodes(self) -> bool:
        return self.leaves.max() > 1

    def node_of_row(self) -> Column:
        levels = list(self.levels)

        def find_node(*keys: pa.Array) -> pa.Array:
            return pa.array(_traverse_tree(levels, np.stack(keys)), pa.int32())

        return F.arrow_udf(find_node, "int")(*self.keys)

    def split_level(self, points: DataFrame) -> None:
        level = np.stack([np.zeros_like(self.leaves)] * 2 + [self.leaves // 2])
        searches = self._along_widest_dimensions(points)
        while searches:
            for median_bin in self._median_bins(points, searches):
                search = searches[median_bin.node]
                if (split_key := self._narrow(search, median_bin)) is not None:
                    level[:2, median_bin.node] = search.dimension, split_key
                    del searches[median_bin.node]
        self.levels.append(level)
        parents = np.flatnonzero(self.leaves > 1)
        self.leaves[parents + level[2, parents]] = (
            self.leaves[parents] - level[2, parents]
        )
        self.leaves[parents] = level[2, parents]

    def _along_widest_dimensions(self, points: DataFrame) -> dict[int, _MedianSearch]:
        bounding_boxes = points.groupBy(self.node_of_row()).agg(
            F.sum("size"),
            F.array(*map(F.min, self.keys)),
            F.array(*map(F.max, self.keys)),
        )
        searches = {}
        for node, size, lows, highs in bounding_boxes.collect():
            widest_dim = int(np.argmax(np.subtract(highs, lows)))
            num_leaves = int(self.leaves[node])
            if num_leaves > 1:
                left_bytes = size * (num_leaves // 2) / num_leaves
                searches[node] = _MedianSearch(
                    widest_dim, lows[widest_dim], highs[widest_dim], left_bytes
                )
        return searches

    def _median_bins(
        self, points: DataFrame, searches: dict[int, _MedianSearch]
    ) -> list[Row]:
        """Return, for each search, the histogram bin where the cumulative size reaches ``goal``."""
        levels = list(self.levels)
        search_params = np.full((5, len(self.leaves)), -1)
        for node, s in searches.items():
            search_params[:, node] = (
                s.dimension,
                s.low,
                s.high,
                s.bin_bits(),
                math.ceil(s.goal),
            )

        def assign_bin(*keys: pa.Array) -> pa.Array:
            node = _traverse_tree(levels, key_matrix := np.stack(keys))
            dimension, low, high, bin_bits, left_bytes = search_params[:, node]
            key = key_matrix[dimension, np.arange(len(node))]
            fields = {
                "node": node,
                "goal": left_bytes,
                "bin": key >> bin_bits.clip(0),
                "key": key,
            }
            out_of_range = pa.array((key < low) | (key > high))
            return pa.StructArray.from_arrays(
                list(fields.values()), list(fields), mask=out_of_range
            )

        bin_udf = F.arrow_udf(
            assign_bin, "node long, goal long, bin long, key long"
        ).asNondeterministic()
        cumulative_size = F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        return (
            points.select(bin_udf(*self.keys).alias("place"), "size")
            .filter("place IS NOT NULL")
            .select("place.*", "size")
            .groupBy("node", "goal", "bin")
            .agg(
                F.sum("size").alias("size"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
            .withColumn("before", cumulative_size - F.col("size"))
            .filter("before < goal AND goal <= before + size")
            .collect()
        )

    def _narrow(self, search: _MedianSearch, median_bin: Row) -> int | None:
        """Narrow the search to a bin. Return the split key if it has converged, otherwise None."""
        search.low, search.high = median_bin.low, median_bin.high
        search.goal -= median_bin.before
        error, split_key = min(
            (search.goal, search.low - 1), (median_bin.size - search.goal, search.high)
        )
        tolerance = (
            self.tolerance_for_copies if search.is_one_text() else self.tolerance
        )
        return split_key if error <= tolerance or search.low == search.high else None


def _traverse_tree(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    row_indices = np.arange(keys.shape[1])
    node = np.zeros_like(row_indices)
    for dimension, split_key, left_leaves in levels:
        node += left_leaves[node] * (
            keys[dimension[node], row_indices] > split_key[node]
        )
    return node
