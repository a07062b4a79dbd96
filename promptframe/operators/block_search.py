"""Partitioning strategies for the exact nearest-neighbour join.

Each task scores one query block against one candidate block with a matrix product and emits only
the top ``k`` hits per query, so query-candidate pairs are never materialized as rows. Group sizes
are counted first, without reading the vectors, and determine the strategy:

- Queries and candidates are shuffled by group, and a small group forms a single block pair.
- A large group is split into blocks on both sides. Each block pair is scored independently and the
  partial results are merged, which spreads a skewed group across the cluster.
- If all queries fit in one block and there are many candidates, the queries are broadcast and the
  candidates are scored without a shuffle.

When the candidates exceed one block, groups with no queries are filtered out before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from promptframe.operators.matrices import (
    Metric,
    closest,
    from_matrix,
    group_row_indices,
    to_matrix,
)
from promptframe.operators.relational import (
    join_lookup,
    join_small_lookup,
    get_top_k_per_key,
    filter_by_values,
)
from promptframe.workspace import materialize

# A block of 4,096 vectors of 768 floats is 12 MB; scoring a block pair takes about half a second.
BLOCK_ROWS = 4096
MAX_BLOCK_GROWTH = 4
TASKS_PER_CORE = 4
# Broadcast the block counts for up to this many large groups; above that, use a shuffle join.
BROADCAST_GROUPS = 50_000
# With at least this many candidate blocks, broadcasting one query block is cheaper than a shuffle.
BLOCKS_TO_SCAN = 4

_VALIDITY = ("valid_from", "valid_to")


@dataclass(frozen=True)
class Vectors:
    """A DataFrame of vectors with the names of its key column and vector column."""

    rows: DataFrame
    key: str
    vector: str


@dataclass(frozen=True)
class VectorExtension:
    """Extends query and candidate vectors inside the scoring task to keep shuffled rows narrow.

    Each function takes a block's vectors and rows. ``query_columns`` lists the query columns read.
    """

    queries: Callable[[np.ndarray, pa.Table], np.ndarray]
    candidates: Callable[[np.ndarray, pa.Table], np.ndarray]
    query_columns: Sequence[str] = ()


NO_EXTENSION = VectorExtension(
    lambda vectors, rows: vectors, lambda vectors, rows: vectors
)


@dataclass(frozen=True)
class Notes:
    """Narrow metadata rows that are matched to candidates in the shuffle that forms the blocks.

    Joining them to the candidates beforehand would require an extra shuffle of every vector.

    Attributes:
        rows: The metadata rows. Each matches candidates on group, key and ``on``, using null-safe
            equality.
        on: The columns that distinguish candidates with the same key.
        read: Takes the union of candidates and metadata rows, flagged by ``is_note``, and a window
            that orders each metadata row before its candidates. It may filter rows and change
            columns.
        complete: Whether every candidate retained by ``read`` has its own metadata row. If so,
            blocks are sized from the metadata, so dropped rows do not inflate the block count.
    """

    rows: DataFrame
    on: Sequence[str]
    read: Callable[[DataFrame, WindowSpec], DataFrame]
    complete: bool = False

    def stacked_on(self, candidates: DataFrame) -> DataFrame:
        metadata_df = self.rows.withColumn("is_note", F.lit(True))
        candidates_df = candidates.withColumn("is_note", F.lit(False))
        return candidates_df.unionByName(metadata_df, allowMissingColumns=True)

    def applied(self, combined: Vectors, groups: Sequence[str]) -> DataFrame:
        """Apply ``read`` and drop rows with a null vector, which includes all metadata rows."""
        window = Window.partitionBy(*groups, combined.key, *self.on).orderBy(
            F.desc("is_note")
        )
        annotated_df = self.read(combined.rows, window)
        return annotated_df.where(F.isnotnull(combined.vector)).drop("is_note")


@dataclass(frozen=True)
class BlockScorer:
    """Scores one query block against one candidate block inside a task."""

    query_vector: str
    candidate_vector: str
    dimension: int
    k: int
    metric: Metric
    as_of: str | None
    extension: VectorExtension
    per: str | None = field(default=None, kw_only=True)

    def score(
        self, queries: pa.Table, candidates: pa.Table, schema: pa.Schema
    ) -> pa.Table:
        hit_fields = schema.field("hits").type.value_type.names
        _, key, *payload_fields = hit_fields
        candidates = self._sorted(candidates, key)
        has_vector = queries[self.query_vector].is_valid().to_numpy()
        valid_queries = self._filtered(queries, has_vector)
        if self.per:
            indices, distances = self._nearest_per_part(valid_queries, candidates, key)
        else:
            indices, distances = self.nearest(valid_queries, candidates)
        is_hit = np.isfinite(distances)
        matches = candidates.select([key, *payload_fields]).take(indices[is_hit])
        values = [
            distances[is_hit],
            *(column.combine_chunks() for column in matches.columns),
        ]
        hit_counts = np.zeros(queries.num_rows + 1, np.int32)
        hit_counts[1:][has_vector] = is_hit.sum(axis=1)
        hits = pa.ListArray.from_arrays(
            hit_counts.cumsum(dtype=np.int32),
            pa.StructArray.from_arrays(values, hit_fields),
        )
        return queries.append_column("hits", hits).select(schema.names).cast(schema)

    def nearest(
        self, queries: pa.Table, candidates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each query's hits; see :func:`closest`."""
        query_matrix = to_matrix(queries[self.query_vector], self.dimension)
        candidate_matrix = to_matrix(candidates[self.candidate_vector], self.dimension)
        return closest(
            self.extension.queries(query_matrix, queries),
            self.extension.candidates(candidate_matrix, candidates),
            self.k,
            self.metric,
            self._out_of_date(queries, candidates) if self.as_of else None,
        )

    def _nearest_per_part(
        self, queries: pa.Table, candidates: pa.Table, key: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the top ``k`` hits for each ``per`` value, then sort them by distance and key."""
        sizes = pc.value_counts(candidates[self.per]).field("counts").to_pylist() or [0]
        offsets = np.cumsum(sizes) - sizes
        results = [
            self.nearest(queries, candidates.slice(*span))
            for span in zip(offsets, sizes)
        ]
        indices = np.hstack(
            [offset + idx for offset, (idx, _) in zip(offsets, results)]
        )
        distances = np.hstack([part_distances for _, part_distances in results])
        order = np.lexsort((pc.rank(candidates[key]).to_numpy()[indices], distances))
        return np.take_along_axis(indices, order, 1), np.take_along_axis(
            distances, order, 1
        )

    def _sorted(self, candidates: pa.Table, key: str) -> pa.Table:
        """Sort candidates, reordering vectors in NumPy since Arrow would index every element."""
        sort_keys = [(name, "ascending") for name in (self.per, key) if name]
        vector_col = self.candidate_vector
        order = pc.sort_indices(candidates, sort_keys)
        matrix = to_matrix(candidates[vector_col], self.dimension)[order.to_numpy()]
        payload = candidates.drop_columns(vector_col).take(order)
        return payload.append_column(vector_col, from_matrix(matrix))

    def _filtered(self, queries: pa.Table, has_vector: np.ndarray) -> pa.Table:
        vector_col = self.query_vector
        payload = queries.drop_columns(self.query_vector)
        matrix = (
            pc.list_flatten(queries[vector_col]).to_numpy().reshape(-1, self.dimension)
        )
        return payload.filter(has_vector).append_column(vector_col, from_matrix(matrix))

    def _out_of_date(self, queries: pa.Table, candidates: pa.Table) -> Callable:
        def to_int64(column: pa.ChunkedArray, fill_value: int) -> np.ndarray:
            return column.cast(pa.int64()).fill_null(fill_value).to_numpy()

        limits = np.iinfo(np.int64)
        as_of = to_int64(queries[self.as_of], limits.max)[:, None]
        valid_from = to_int64(candidates["valid_from"], limits.min)
        valid_to = to_int64(candidates["valid_to"], limits.max)
        return lambda i, j: (as_of[i] < valid_from[j]) | (as_of[i] >= valid_to[j])


@dataclass(frozen=True)
class BlockSearch:
    """Implements the three partitioning strategies described in the module docstring.

    If ``notes`` is set, its rows must already be unioned with the candidates.
    """

    queries: Vectors
    candidates: Vectors
    groups: list[str]
    scorer: BlockScorer
    notes: Notes | None = None

    def run(self, block_counts: DataFrame) -> DataFrame:
        """Choose and run a strategy based on the result of :func:`count_large_group_blocks`."""
        counts = (
            block_counts.orderBy(F.desc("_is_total"))
            .limit(BROADCAST_GROUPS + 2)
            .toArrow()
        )
        (total,) = counts[:1].to_pylist() or [None]
        large_groups = counts[1:]
        if (
            total
            and total["_query_blocks"] == 1
            and total["_candidate_blocks"] >= BLOCKS_TO_SCAN
        ):
            return self._by_broadcast()
        should_prune = total and total["_candidate_blocks"] > 1
        search = self._without_unasked_groups() if should_prune else self
        if large_groups.num_rows == 0:
            return search._cogroup(
                search.queries.rows, search.candidates.rows, self.groups
            )
        if large_groups.num_rows <= BROADCAST_GROUPS:
            return search._by_block(
                lambda rows: join_small_lookup(rows, large_groups, self.groups)
            )
        large_groups_df = materialize(block_counts.where("NOT _is_total"))
        return search._by_block(
            lambda rows: join_lookup(rows, large_groups_df, self.groups)
        )

    def _without_unasked_groups(self) -> "BlockSearch":
        pruned_df = filter_by_values(
            self.candidates.rows, self.queries.rows.select(self.groups[0])
        )
        return replace(self, candidates=replace(self.candidates, rows=pruned_df))

    def _by_block(
        self, add_block_counts: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        def assign_blocks(side: Vectors, own_col: str, other_col: str) -> DataFrame:
            """Hash each row to a block on its side and replicate it for every opposite block."""
            own_count, other_count = (
                F.coalesce(f"{name}s", F.lit(1)) for name in (own_col, other_col)
            )
            return add_block_counts(side.rows).select(
                *side.rows.columns,
                F.pmod(F.xxhash64(side.key, *self._versions(side)), own_count).alias(
                    own_col
                ),
                F.explode(F.sequence(F.lit(0), other_count - 1)).alias(other_col),
            )

        hits_df = self._cogroup(
            assign_blocks(self.queries, "_query_block", "_candidate_block"),
            assign_blocks(self.candidates, "_candidate_block", "_query_block"),
            [*self.groups, "_query_block", "_candidate_block"],
        )
        return merge_hits(
            hits_df, [*self.groups, self.queries.key], self.scorer.k, self.scorer.per
        )

    def _by_broadcast(self) -> DataFrame:
        scorer = self.scorer
        spark = self.queries.rows.sparkSession
        join_keys = [*self.groups, self.queries.key]
        columns = [
            *join_keys,
            self.queries.vector,
            *([scorer.as_of] if scorer.as_of else []),
        ]
        query_table = self.queries.rows.select(
            *columns, *scorer.extension.query_columns
        ).toArrow()
        group_rows = (
            query_table.append_column("_row", [np.arange(query_table.num_rows)])
            .group_by(self.groups)
            .aggregate([("_row", "list")])
        )
        blocks = [
            query_table.take(indices.values) for indices in group_rows["_row_list"]
        ]
        group_ids = group_rows.select(self.groups).append_column(
            "_group", [np.arange(len(blocks))]
        )
        blocks_bc = spark.sparkContext.broadcast(blocks)
        schema = self._schema(join_keys)
        arrow_schema = to_arrow_schema(schema)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group_id, indices in group_row_indices(batch["_group"]):
                    block = pa.table(batch.take(indices))
                    yield from scorer.score(
                        blocks_bc.value[group_id], block, arrow_schema
                    ).to_batches()

        # Unlike the join below, this filter is pushed down to the scan and enables file skipping.
        leading_col = self.groups[0]
        pruned_df = self.candidates.rows.where(
            F.col(leading_col).isin(group_ids[leading_col].to_pylist())
        )
        annotated_df = self._noted(pruned_df, self.groups)
        matched_df = join_small_lookup(annotated_df, group_ids, self.groups).dropna(
            subset="_group"
        )
        hits_df = matched_df.sortWithinPartitions("_group").mapInArrow(
            score_batches, schema
        )
        merged_df = merge_hits(hits_df, join_keys, scorer.k, scorer.per)
        joined_df = self.queries.rows.join(merged_df, join_keys, "left")
        return joined_df.withColumn("hits", F.coalesce("hits", F.array()))

    def _cogroup(
        self, left: DataFrame, right: DataFrame, group_cols: list[str]
    ) -> DataFrame:
        scorer = self.scorer
        schema = self._schema(self.queries.rows.drop(self.queries.vector).columns)
        arrow_schema = to_arrow_schema(schema)

        def score(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return scorer.score(queries, candidates, arrow_schema)

        if self.notes:
            # Repartition by block first so the metadata window and the cogroup share one shuffle.
            right = self._noted(right.repartition(*group_cols), group_cols)
        return (
            left.groupBy(group_cols)
            .cogroup(right.groupBy(group_cols))
            .applyInArrow(score, schema)
        )

    def _noted(self, rows: DataFrame, group_cols: list[str]) -> DataFrame:
        return (
            self.notes.applied(replace(self.candidates, rows=rows), group_cols)
            if self.notes
            else rows
        )

    def _versions(self, side: Vectors) -> Sequence[str]:
        """Return the columns that distinguish versions of the same key."""
        if side is not self.candidates:
            return ()
        return self.notes.on if self.notes else self._validity()

    def _validity(self) -> Sequence[str]:
        return _VALIDITY if self.scorer.as_of else ()

    def _schema(self, query_columns: list[str]) -> StructType:
        df = self._noted(self.candidates.rows, self.groups)
        key = self.candidates.key
        excluded_cols = [key, self.candidates.vector, *self.groups, *self._validity()]
        hit_schema = build_hit_schema(df.select(key, *df.drop(*excluded_cols).columns))
        query_schema = self.queries.rows.select(query_columns).schema
        return StructType(
            [*query_schema, StructField("hits", ArrayType(hit_schema))]
        ).toNullable()


def merge_hits(
    hits_df: DataFrame, keys: Sequence[str], k: int, per: str | None = None
) -> DataFrame:
    """Merge each query's partial results into its top ``k`` hits.

    If ``per`` is set, keep the top ``k`` for each value of that hit field.
    """
    passthrough_cols = hits_df.drop(*keys, "hits").columns
    exploded_df = hits_df.select(
        *keys, *passthrough_cols, F.explode_outer("hits").alias("hit")
    )
    partition_cols = [*keys, f"hit.{per}"] if per else keys
    top_k_df = get_top_k_per_key(
        exploded_df, partition_cols, [F.asc_nulls_last("hit")], k
    )
    return top_k_df.groupBy(*keys).agg(
        *(F.min_by(column, "rank").alias(column) for column in passthrough_cols),
        F.sort_array(F.collect_list("hit")).alias("hits"),
    )


def build_hit_schema(payload_df: DataFrame) -> StructType:
    return StructType([StructField("distance", DoubleType()), *payload_df.schema])


def count_large_group_blocks(
    queries: DataFrame, candidates: DataFrame, groups: list[str], block_rows: int
) -> DataFrame:
    """Count query and candidate blocks per group and in total, where either count exceeds one."""
    is_query = F.col("_is_query")
    is_total = F.grouping_id() > 0
    row_counts = {
        "_query_blocks": F.count_if(is_query),
        "_candidate_blocks": F.count_if(~is_query),
    }
    # Larger blocks replicate fewer rows, so grow them as long as the group keeps every core busy.
    num_tasks = TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    target_size = F.sqrt(
        row_counts["_query_blocks"] / num_tasks * row_counts["_candidate_blocks"]
    )
    clamped_size = F.least(
        F.greatest(target_size, F.lit(block_rows)), F.lit(block_rows * MAX_BLOCK_GROWTH)
    )
    block_size = F.when(is_total, block_rows).otherwise(clamped_size)
    block_counts = [
        F.greatest(F.ceil(n / block_size), F.lit(1)).alias(name)
        for name, n in row_counts.items()
    ]
    return (
        queries.select(*groups, F.lit(True).alias("_is_query"))
        .union(candidates.select(*groups, F.lit(False)))
        .groupingSets([groups, []], *groups)
        .agg(*block_counts, is_total.alias("_is_total"))
        .where("_query_blocks > 1 OR _candidate_blocks > 1")
    )
