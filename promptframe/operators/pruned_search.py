"""An exact nearest-neighbour search that prunes most distance computations in large groups.

The candidates of each large group are clustered into cells of similar vectors. A query first
searches its ``k`` nearest cells, which gives an upper bound on the distance to its neighbours. It
then probes only the cells within that bound; see :mod:`promptframe.operators.cell_bounds`. The
result matches a brute-force search for any clustering, ties included. Compact cells are faster.

Each of the two passes first counts the blocks of cells that its queries need. If the average is
low, each query is shuffled to each of its blocks. Otherwise the queries are materialized once and
the blocks are scanned against them, as they are for any query that needs many blocks; see
:mod:`promptframe.operators.block_sweep`. This bounds the shuffle size when little can be pruned.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.functions.vectors import is_valid_vector
from promptframe.operators.block_search import (
    BLOCK_ROWS,
    NO_EXTENSION,
    BlockSearch,
    count_large_group_blocks,
)
from promptframe.operators.block_sweep import BlockSweep
from promptframe.operators.cell_bounds import CellMap, CellScorer
from promptframe.operators.clustering import init_group_centroids
from promptframe.operators.matrices import (
    Metric,
    closest,
    from_matrix,
    normalize_for_metric,
    group_row_indices,
    squared_norms,
    to_matrix,
)
from promptframe.operators.neighbours import Notes, Vectors, merge_hits, with_nearest
from promptframe.operators.relational import join_lookup, join_small_lookup
from promptframe.session import limit_arrow_batch_size
from promptframe.workspace import materialize

logger = logging.getLogger(__name__)

# With fewer candidates, cells are too small for pruning to speed up the matrix multiplication.
PRUNE_FROM = 250_000
# A group of n candidates gets CELLS_PER_ROOT * sqrt(n) cells.
CELLS_PER_ROOT = 4
MIN_CELLS = 64
# Size limit for the broadcast of all centroids. Larger tables get larger cells.
CENTRE_BYTES = 64 << 20
# Maximum blocks a query is shuffled to per pass. Queries that need more use the block sweep.
SHUFFLED_VISITS = 8
# The sweep shuffles and materializes each query once, regardless of how many blocks it needs.
SWEEP_COPIES = 2
# The sweep reads every block, so prefer the shuffle if queries probe under one block in this many.
SWEEP_READS_PER_VISIT = 128


def search_exactly(
    queries: Vectors,
    candidates: Vectors,
    *,
    dimension: int,
    k: int,
    within: Sequence[str] = (),
    metric: Metric = "euclidean",
    prune_from: int = PRUNE_FROM,
    per: str | None = None,
    notes: Notes | None = None,
) -> DataFrame:
    """Return the same result as :func:`with_nearest`, using pruning for large searches.

    Candidate keys must be unique within their group. With at least ``prune_from`` candidates, the
    queries are materialized first so that their vectors are computed only once. The search then
    uses only keys and vectors, and the other columns are joined to the ``k`` hits per query.

    With ``per`` or ``notes``, pruning needs extra shuffles, so it applies only when a single group
    has ``prune_from`` candidates. Keys then need to be unique only within each partition.
    """
    settings = {"dimension": dimension, "k": k, "within": within, "metric": metric}
    if (
        k < 1
        or _max_group_size(candidates.rows, within if per or notes else ()) < prune_from
    ):
        return with_nearest(queries, candidates, per=per, notes=notes, **settings)
    if notes:
        combined = replace(candidates, rows=notes.stacked_on(candidates.rows))
        candidates = replace(
            candidates, rows=materialize(notes.applied(combined, within))
        )
    if per:
        return _search_each_partition(queries, candidates, per, prune_from, settings)
    query_df = materialize(
        queries.rows.withColumn("_query", F.monotonically_increasing_id())
    )
    keyed_queries = Vectors(query_df, "_query", queries.vector)
    hits_df = with_nearest_pruned(
        keyed_queries, candidates, prune_from=prune_from, **settings
    )
    hits_with_groups = hits_df.join(query_df.select("_query", *within), "_query")
    enriched_df = _join_candidate_columns(hits_with_groups, candidates, within)
    empty_hits = F.array().cast(enriched_df.schema["hits"].dataType)
    return query_df.join(enriched_df, "_query", "left").select(
        *queries.rows.drop(queries.vector).columns,
        F.coalesce("hits", empty_hits).alias("hits"),
    )


def with_nearest_pruned(
    queries: Vectors,
    candidates: Vectors,
    *,
    dimension: int,
    k: int,
    within: Sequence[str] = (),
    metric: Metric = "euclidean",
    prune_from: int = PRUNE_FROM,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's unique key, its ``hits`` and the ``skipped_share`` of its candidates.

    The hits contain ``distance`` and key, and match those of :func:`with_nearest`. A group is
    pruned if it has at least ``prune_from`` candidates and enough queries to amortize the cost of
    clustering. Other groups use a brute-force search.
    """
    group_cols = list(within) or ["_everything"]

    def select_search_columns(side: Vectors) -> Vectors:
        rows = side.rows.withColumn("_everything", F.lit(True))
        return replace(side, rows=rows.select(side.key, side.vector, *group_cols))

    def search_brute_force(left: Vectors, right: Vectors) -> DataFrame:
        settings = {
            "dimension": dimension,
            "k": k,
            "metric": metric,
            "block_rows": block_rows,
        }
        hits_df = with_nearest(left, right, within=group_cols, **settings)
        return hits_df.select(queries.key, "hits", F.lit(0.0).alias("skipped_share"))

    queries, candidates = select_search_columns(queries), select_search_columns(
        candidates
    )
    plan = _select_groups_to_prune(
        queries.rows, candidates.rows, group_cols, dimension, prune_from
    )
    if plan.num_rows == 0:
        return search_brute_force(queries, candidates)

    def split_prunable(side: Vectors) -> tuple[Vectors, Vectors]:
        tagged_df = join_small_lookup(side.rows, plan, group_cols)
        is_prunable = F.isnotnull("_group") & is_valid_vector(side.vector, dimension)
        other_df = tagged_df.filter(~is_prunable).select(side.rows.columns)
        return replace(side, rows=tagged_df.filter(is_prunable)), replace(
            side, rows=other_df
        )

    (prunable_queries, other_queries), (prunable_candidates, other_candidates) = (
        split_prunable(queries),
        split_prunable(candidates),
    )
    with limit_arrow_batch_size(queries.rows.sparkSession):
        search = _PrunedSearch(
            *_cut(prunable_candidates, plan.num_rows, dimension, block_rows, metric), k
        )
        pruned_hits = search.run(prunable_queries)
    return pruned_hits.union(search_brute_force(other_queries, other_candidates))


def _max_group_size(rows: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    if not group_cols:
        return rows.count()
    return rows.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0


def _search_each_partition(
    queries: Vectors, candidates: Vectors, per: str, prune_from: int, settings: dict
) -> DataFrame:
    """Run every query against each ``per`` partition as a separate group, and merge the hits."""
    within = settings["within"]
    partitioned_df = candidates.rows.withColumn("_part", F.col(per))
    partitions = (
        partitioned_df.select("_part").distinct().toArrow()["_part"].to_pylist()
    )
    if not partitions:
        return with_nearest(queries, candidates, **settings)
    hits_df = search_exactly(
        replace(
            queries, rows=queries.rows.withColumn("_part", F.explode(F.lit(partitions)))
        ),
        replace(candidates, rows=partitioned_df),
        prune_from=prune_from // len(partitions),
        **settings | {"within": [*within, "_part"]},
    )
    merged_df = merge_hits(
        hits_df.drop("_part"), [*within, queries.key], settings["k"], per
    )
    return merged_df.select(*queries.rows.drop(queries.vector).columns, "hits")


def _join_candidate_columns(
    hits_df: DataFrame, candidates: Vectors, within: Sequence[str]
) -> DataFrame:
    """Join the remaining candidate columns to each hit. Queries without hits are dropped."""
    key = candidates.key
    payload_df = candidates.rows.drop(candidates.vector)
    payload = F.struct(key, *payload_df.drop(key, *within).columns).alias("_payload")
    exploded_df = hits_df.select("_query", *within, F.inline("hits"))
    return (
        join_lookup(
            exploded_df,
            payload_df.select(*within, key, payload),
            [*within, key],
            "inner",
        )
        .select("_query", F.struct("distance", "_payload.*").alias("hit"))
        .groupBy("_query")
        .agg(F.sort_array(F.collect_list("hit")).alias("hits"))
    )


def _select_groups_to_prune(
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: list[str],
    dimension: int,
    prune_from: int,
) -> pa.Table:
    """Assign IDs to the groups with the most pairs, and split the centroid budget among them."""
    max_cells = max(CENTRE_BYTES // (4 * dimension), 2 * MIN_CELLS)
    target_cells = F.least("_rows", F.ceil(CELLS_PER_ROOT * F.sqrt("_rows")))
    selected = (
        queries.select(*group_cols, F.lit(True).alias("_asks"))
        .union(candidates.select(*group_cols, F.lit(False)))
        .dropna()
        .groupBy(group_cols)
        .agg(
            F.count_if("_asks").alias("_queries"),
            F.count_if(~F.col("_asks")).alias("_rows"),
        )
        .filter(
            (F.col("_rows") >= max(prune_from, 1))
            & (F.col("_queries") >= 2 * target_cells)
        )
        .orderBy(F.desc(F.log("_rows") + F.log("_queries")), *group_cols)
        .limit(max_cells // MIN_CELLS)
        .select(*group_cols, "_rows", target_cells.alias("_cells"))
        .toArrow()
    )
    cell_counts = selected["_cells"].to_numpy()
    if cell_counts.sum() > max_cells:
        cell_counts = (
            cell_counts * (max_cells - len(cell_counts)) // cell_counts.sum() + 1
        )
    with_ids = selected.append_column(
        "_group", [np.arange(len(cell_counts), dtype=np.int32)]
    )
    return with_ids.drop_columns("_cells").append_column("_cells", [cell_counts])


def _cut(
    candidates: Vectors, n_groups: int, dimension: int, block_rows: int, metric: Metric
) -> tuple[Vectors, CellMap]:
    """Assign each candidate to the ``_cell`` of its group's nearest centroid and a ``_block``."""
    seeds_df = init_group_centroids(candidates, dimension, metric=metric)
    seed_table = seeds_df.withColumn(
        "centre", F.col("centre").cast("array<float>")
    ).toArrow()
    seed_table = seed_table.sort_by([("_group", "ascending"), ("place", "ascending")])
    cell_groups = seed_table["_group"].to_numpy()
    # A group with very few valid vectors may have no sampled centroid, so use the origin.
    unseeded_groups = np.setdiff1d(np.arange(n_groups), cell_groups)
    insert_at = np.searchsorted(cell_groups, unseeded_groups)
    matrix = np.insert(to_matrix(seed_table["centre"], dimension), insert_at, 0, axis=0)
    cell_groups = np.insert(cell_groups, insert_at, unseeded_groups)
    centroids = seeds_df.sparkSession.sparkContext.broadcast(matrix)

    @F.arrow_udf("_cell bigint, _offset double")
    def assign_cells(group_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        points = normalize_for_metric(to_matrix(vectors, dimension), metric)
        cell_ids = np.empty(len(vectors), np.int64)
        for group_id, rows in group_row_indices(group_ids):
            start, end = np.searchsorted(cell_groups, [group_id, group_id + 1])
            cell_ids[rows] = (
                start + closest(points[rows], centroids.value[start:end], 1)[0][:, 0]
            )
        distances = np.sqrt(
            squared_norms(points.astype(np.float64) - centroids.value[cell_ids])
        )
        return pa.StructArray.from_arrays([cell_ids, distances], ["_cell", "_offset"])

    key, vector = candidates.key, candidates.vector
    assigned_df = candidates.rows.select(
        key, vector, assign_cells("_group", vector).alias("_place")
    )
    members_df = materialize(assigned_df).select(key, vector, "_place.*")
    cell_stats = (
        members_df.groupBy("_cell").agg(F.max("_offset"), F.count("*")).toArrow()
    )
    radii = np.zeros(len(cell_groups))
    sizes = np.zeros(len(cell_groups), np.int64)
    non_empty = cell_stats["_cell"].to_numpy()
    radii[non_empty], sizes[non_empty] = (
        cell_stats[1].to_numpy(),
        cell_stats[2].to_numpy(),
    )
    cells = CellMap.pack(centroids, cell_groups, radii, sizes, block_rows, metric)
    logger.info("%d candidates lie in %d cells", sizes.sum(), len(non_empty))

    slots = pa.table(
        {"_cell": np.arange(len(sizes)), "_first": cells.first_slots, "_size": sizes}
    )
    slot = F.col("_first") + F.pmod(F.xxhash64(key), "_size")
    block = F.floor(slot / block_rows).alias("_block")
    blocked_df = join_small_lookup(members_df, slots, ["_cell"]).select(
        key, vector, "_cell", block
    )
    return replace(candidates, rows=blocked_df), cells


@dataclass(frozen=True)
class _PrunedSearch:
    members: Vectors
    cells: CellMap
    k: int

    def run(self, queries: Vectors) -> DataFrame:
        key = queries.key
        query_df = queries.rows.select(queries.key, queries.vector, "_group")
        first_pass = materialize(self._routed(replace(queries, rows=query_df)))
        first_hits = merge_hits(
            self._visit(replace(queries, rows=first_pass)), [key], self.k
        )
        search_radius = F.coalesce(F.get("hits", self.k - 1)["distance"], F.lit(np.inf))
        bounded_df = first_pass.join(first_hits, key, "left").withColumn(
            "_reach", search_radius
        )
        second_pass = materialize(self._routed(replace(queries, rows=bounded_df)))
        second_hits = self._visit(
            replace(queries, rows=second_pass.drop("hits")), "skipped_share"
        )
        merged_df = merge_hits(
            second_pass.select(second_hits.columns).union(second_hits), [key], self.k
        )
        hits = F.transform("hits", lambda hit: hit.dropFields("_cell"))
        return merged_df.select(key, hits.alias("hits"), "skipped_share")

    def _routed(self, queries: Vectors) -> DataFrame:
        """Add the ``_blocks`` that each query must probe.

        The first pass probes the nearest cells (``_homes``), and the second probes the cells within
        the search radius (``_reach``). ``_blocks`` is null if a query needs too many. Queries whose
        nearest cells have nearby ``_slots`` tend to need the same blocks.
        """
        cells = self.cells
        k = self.k
        dimension = self._dimension
        bound_cols = [
            name for name in ("_homes", "_reach") if name in queries.rows.columns
        ]
        route_cols = ["_homes", "_slots", "_blocks", "skipped_share"]

        def route(
            group_ids: pa.Array, vectors: pa.Array, *bounds: pa.Array
        ) -> pa.Array:
            points = to_matrix(vectors, dimension)
            radii = None
            nearest_cells = (
                to_matrix(bounds[0], k) if bounds else np.full((len(points), k), -1)
            )
            blocks = [None] * len(points)
            skipped_share = np.zeros(len(points))
            for rows, cell_ids in cells.by_group(group_ids):
                if bounds:
                    radii = bounds[1].to_numpy()[rows]
                else:
                    nearest_cells[rows, : len(cell_ids)] = cells.homes(
                        points[rows], cell_ids, k
                    )
                probed = cells.due(points[rows], cell_ids, nearest_cells[rows], radii)
                pruned = ~(
                    probed
                    | cells.due(points[rows], cell_ids, nearest_cells[rows], None)
                )
                skipped_share[rows] = (
                    pruned @ cells.sizes[cell_ids] / max(cells.sizes[cell_ids].sum(), 1)
                )
                for row, probe_mask in zip(rows, probed):
                    if (
                        len(block_ids := cells.blocks_of(cell_ids[probe_mask]))
                        <= SHUFFLED_VISITS
                    ):
                        blocks[row] = block_ids
            cell_arrays = from_matrix(nearest_cells), from_matrix(
                cells.first_slots[nearest_cells]
            )
            columns = [
                *cell_arrays,
                pa.array(blocks, pa.list_(pa.int64())),
                skipped_share,
            ]
            return pa.StructArray.from_arrays(columns, route_cols)

        schema = (
            "_homes array<bigint>, _slots array<bigint>, _blocks array<bigint>,"
            " skipped_share double"
        )
        routes = F.arrow_udf(route, schema)(
            "_group", queries.vector, *bound_cols
        ).alias("_route")
        passthrough_cols = queries.rows.drop(*route_cols).columns
        return queries.rows.select(*passthrough_cols, routes).select(
            *passthrough_cols, "_route.*"
        )

    def _visit(self, queries: Vectors, *passthrough_cols: str) -> DataFrame:
        """Search each query's blocks and return its key and hits, possibly across several rows."""
        bound_cols = [
            name for name in ("_homes", "_reach") if name in queries.rows.columns
        ]
        columns = (queries.key, queries.vector, *bound_cols, *passthrough_cols)
        use_sweep = self._is_swept(queries.rows)
        shuffle_df = queries.rows.filter(~use_sweep)
        sweep_df = queries.rows.filter(use_sweep)
        probes_df = shuffle_df.select(*columns, F.explode("_blocks").alias("_block"))
        scorer = CellScorer(
            queries.vector,
            self.members.vector,
            self._dimension,
            self.k,
            metric=self.cells.metric,
            as_of=None,
            extension=replace(NO_EXTENSION, query_columns=bound_cols),
            cells=self.cells,
        )
        search = BlockSearch(
            replace(queries, rows=probes_df), self.members, ["_block"], scorer
        )
        # Hashing makes block sizes approximate, so avoid counting a slightly oversized one as two.
        block_counts = count_large_group_blocks(
            probes_df, self.members.rows, ["_block"], 2 * self.cells.block_rows
        )
        hits_df = search.run(block_counts).select(
            queries.key, *passthrough_cols, "hits"
        )
        if self._sweep.blocks <= SWEEP_COPIES:
            return hits_df
        sort_key = F.struct(F.isnull("_blocks").alias("_needs_many"), "_slots").alias(
            "_order"
        )
        sweep_queries = replace(queries, rows=sweep_df.select(*columns, sort_key))
        return hits_df.union(
            self._sweep.run(sweep_queries, scorer, F.col("_order"), passthrough_cols)
        )

    def _is_swept(self, routed_df: DataFrame) -> Column:
        """Return a predicate for the queries that should use the block sweep.

        It matches queries that need many blocks or, if the sweep moves less data than the shuffle,
        all queries that need at least one.
        """
        total_blocks = self._sweep.blocks
        query_blocks = F.array_size("_blocks")
        if total_blocks <= SWEEP_COPIES:
            return F.lit(False)
        n_probes = F.coalesce(query_blocks, F.lit(SHUFFLED_VISITS))
        mean_probes = routed_df.agg(F.avg(n_probes)).first()[0] or 0
        sweep_all = mean_probes > max(
            SWEEP_COPIES, total_blocks / SWEEP_READS_PER_VISIT
        )
        return n_probes > 0 if sweep_all else F.isnull(query_blocks)

    @cached_property
    def _sweep(self) -> BlockSweep:
        block_rows = self.cells.block_rows
        return BlockSweep(
            self.members, math.ceil(self.cells.sizes.sum() / block_rows), block_rows
        )

    @property
    def _dimension(self) -> int:
        return self.cells.centres.value.shape[1]
