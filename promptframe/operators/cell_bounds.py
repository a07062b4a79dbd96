"""Distance bounds for the pruned search, which determine the cells that may contain neighbours.

By the triangle inequality, the distance from a query to any vector in a cell is at least the
distance to the centroid minus the cell's radius. A cell can be pruned when this lower bound exceeds
the query's search radius, ``reach``.

For cosine similarity, cells contain unit vectors and a similarity s maps to a distance of
sqrt(2 - 2s). A zero vector stays at the origin, which is closer to every query than its similarity
of 0 implies, so it is never pruned incorrectly. For the dot product, a vector's score exceeds the
centroid's by at most the cell's radius times the query norm (Ram and Gray, "Maximum Inner-Product
Search Using Cone Trees", 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from promptframe.operators.block_search import BlockScorer
from promptframe.operators.matrices import (
    QUERIES_PER_STEP,
    SIMILARITY_DECIMALS,
    Metric,
    closest,
    normalize_for_metric,
    make_radius_prefilter,
    group_row_indices,
    squared_norms,
    to_matrix,
)

# Tolerance well above the relative error of a double-precision distance, so ties are never pruned.
SLACK = 1e-9
# Similarities that differ by up to this amount may tie after rounding.
ROUNDING = 10.0**-SIMILARITY_DECIMALS


@dataclass(frozen=True)
class CellMap:
    """Cell metadata indexed by cell ID and ordered by group. The per-cell arrays have bounded size.

    The vectors of all cells occupy one logical sequence of slots, which is split into blocks. Small
    cells therefore share a block, while a large cell spans several.
    """

    centres: Broadcast
    groups: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    first_slots: np.ndarray
    block_rows: int
    metric: Metric

    @classmethod
    def pack(
        cls,
        centroids: Broadcast,
        groups: np.ndarray,
        radii: np.ndarray,
        sizes: np.ndarray,
        block_rows: int,
        metric: Metric,
    ) -> Self:
        """Assign nearby cells to adjacent slots so that each query reads few blocks."""
        anchors = np.empty(len(groups), np.int64)
        for _, cells in group_row_indices(pa.array(groups)):
            group_centroids = centroids.value[cells]
            num_blocks = sizes[cells].sum() // block_rows + 1
            anchors[cells] = cells[
                closest(group_centroids, group_centroids[:num_blocks], 1)[0][:, 0]
            ]
        order = anchors.argsort(kind="stable")
        first_slots = np.empty(len(groups), np.int64)
        first_slots[order] = np.cumsum(sizes[order]) - sizes[order]
        return cls(centroids, groups, radii, sizes, first_slots, block_rows, metric)

    def by_group(self, group_ids: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices for each group, along with the group's non-empty cells."""
        for group_id, indices in group_row_indices(group_ids):
            cells = np.flatnonzero((self.groups == group_id) & (self.sizes > 0))
            for start in range(0, len(indices), QUERIES_PER_STEP):
                yield indices[start : start + QUERIES_PER_STEP], cells

    def homes(self, queries: np.ndarray, cells: np.ndarray, k: int) -> np.ndarray:
        """Return each query's home cells: the ``k`` cells with the best-scoring centroids."""
        is_dot = self.metric == "dot"
        distances = (
            -(queries @ self._centres(cells).T) if is_dot else self.gaps(queries, cells)
        )
        return cells[distances.argsort()[:, :k]]

    def gaps(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return query-to-centroid distances, biased low to allow for floating-point error."""
        queries = normalize_for_metric(queries, self.metric)
        centroids = self._centres(cells)
        squared_norm_sums = np.add.outer(
            squared_norms(queries), squared_norms(centroids)
        )
        return np.sqrt(
            (squared_norm_sums * (1 - SLACK) - 2 * (queries @ centroids.T)).clip(0)
        )

    def due(
        self,
        queries: np.ndarray,
        cells: np.ndarray,
        home_cells: np.ndarray,
        reach: np.ndarray | None,
    ) -> np.ndarray:
        """Return a query-by-cell mask of the cells to search.

        The first pass, where ``reach`` is None, selects ``home_cells``. The second pass selects
        the remaining cells within the search radius.
        """
        is_home = (home_cells[:, :, None] == cells).any(axis=1)
        if reach is None:
            return is_home
        # Both candidate blocks and query blocks may span multiple groups.
        is_same_group = self.groups[home_cells[:, :1]] == self.groups[cells]
        return is_same_group & ~is_home & self._in_reach(queries, cells, reach)

    def blocks_of(self, cells: np.ndarray) -> np.ndarray:
        """Return the IDs of the blocks that contain vectors from the given non-empty ``cells``."""
        first_blocks = self.first_slots[cells] // self.block_rows
        block_counts = (
            (self.first_slots[cells] + self.sizes[cells] - 1) // self.block_rows
            - first_blocks
            + 1
        )
        offsets = np.repeat(
            first_blocks - np.cumsum(block_counts) + block_counts, block_counts
        )
        return np.unique(offsets + np.arange(len(offsets)))

    def _in_reach(
        self, queries: np.ndarray, cells: np.ndarray, reach: np.ndarray
    ) -> np.ndarray:
        radii = self.radii[cells]
        if self.metric == "dot":
            centroids = self._centres(cells)
            margins = radii + SLACK * (radii + np.sqrt(squared_norms(centroids)))
            upper_bounds = queries @ centroids.T + np.outer(
                np.sqrt(squared_norms(queries)), margins
            )
            return -upper_bounds <= (reach + ROUNDING)[:, None]
        if self.metric == "cosine":
            reach = np.sqrt(2 + 2 * (reach + ROUNDING))
        return self.gaps(queries, cells) <= np.add.outer(reach, radii) * (1 + SLACK)

    def _centres(self, cells: np.ndarray) -> np.ndarray:
        return self.centres.value[cells].astype(np.float64)


@dataclass(frozen=True)
class CellScorer(BlockScorer):
    """Scores each cell in a block against only the queries that need to search it."""

    cells: CellMap

    def blocks_due(self, queries: pa.Table) -> np.ndarray:
        """Return the IDs of the blocks any query needs to search. All queries need home cells."""
        cell_map, (query_matrix, home_cells, reach) = self.cells, self._routes(queries)
        is_required = np.zeros(len(cell_map.sizes), bool)
        for idx, group_cells in cell_map.by_group(
            pa.array(cell_map.groups[home_cells[:, 0]])
        ):
            search_mask = cell_map.due(
                query_matrix[idx],
                group_cells,
                home_cells[idx],
                None if reach is None else reach[idx],
            )
            is_required[group_cells] |= search_mask.any(axis=0)
        return cell_map.blocks_of(np.flatnonzero(is_required))

    def nearest(
        self, queries: pa.Table, candidates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        query_matrix, home_cells, reach = self._routes(queries)
        candidate_matrix = to_matrix(candidates[self.candidate_vector], self.dimension)
        rows_by_cell = dict(group_row_indices(candidates["_cell"]))
        search_mask = self.cells.due(
            query_matrix, np.fromiter(rows_by_cell, np.int64), home_cells, reach
        )
        search_radii = np.full(len(query_matrix), np.inf) if reach is None else reach
        indices = np.zeros((len(query_matrix), self.k), np.int64)
        distances = np.full((len(query_matrix), self.k), np.inf)
        prefilter = make_radius_prefilter(query_matrix, candidate_matrix, self.metric)
        for cell_rows, query_mask in zip(rows_by_cell.values(), search_mask.T):
            query_rows = np.flatnonzero(query_mask)
            cutoffs = np.minimum(search_radii[query_rows], distances[query_rows, -1])
            if not (in_range := prefilter(query_rows, cell_rows, cutoffs)).any():
                continue
            query_rows = query_rows[in_range]
            cutoffs = cutoffs[in_range]
            hit_indices, hit_distances = closest(
                query_matrix[query_rows],
                candidate_matrix[cell_rows],
                self.k,
                self.metric,
                reach=cutoffs,
            )
            merged_indices = np.hstack([indices[query_rows], cell_rows[hit_indices]])
            merged_distances = np.hstack([distances[query_rows], hit_distances])
            top_k = np.lexsort((merged_indices, merged_distances))[:, : self.k]
            indices[query_rows] = np.take_along_axis(merged_indices, top_k, axis=1)
            distances[query_rows] = np.take_along_axis(merged_distances, top_k, axis=1)
        return indices, distances

    def _routes(
        self, queries: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Return the query vectors, home cells and search radii (None if not yet computed)."""
        query_matrix = to_matrix(queries[self.query_vector], self.dimension)
        reach = (
            queries["_reach"].to_numpy() if "_reach" in queries.column_names else None
        )
        return query_matrix, to_matrix(queries["_homes"], self.k), reach
