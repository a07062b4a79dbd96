"""NumPy routines that vector operators run within a task, on one bounded block of rows."""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Metric = Literal["euclidean", "cosine", "dot"]
DistanceFunction = Callable[[np.ndarray, np.ndarray | None, np.ndarray], np.ndarray]
QueryPrefilter = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

SIMILARITY_DECIMALS = 6
QUERIES_PER_STEP = 256
CANDIDATES_PER_STEP = 1024
PAIRS_PER_STEP = 128
MAX_SCANS_PER_ROW = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """View an Arrow list column as the rows of a matrix. A null vector becomes a row of NaN."""
    non_null = pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)
    if vectors.null_count == 0:
        return non_null
    matrix = np.full((len(vectors), dimension), np.nan, non_null.dtype)
    matrix[np.asarray(vectors.is_valid())] = non_null
    return matrix


def from_matrix(
    matrix: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to an Arrow list column, with nulls where ``null_mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def group_row_indices(
    keys: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value of an integer column with its row indices."""
    values = keys.to_numpy()
    order = values.argsort(kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row in double precision."""
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def normalize_for_metric(vectors: np.ndarray, metric: Metric) -> np.ndarray:
    """L2-normalize non-zero rows for 'cosine'; return the vectors unchanged for other metrics."""
    if metric != "cosine":
        return vectors
    norms = np.sqrt(squared_norms(vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def closest(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    metric: Metric = "euclidean",
    hidden: Callable[[slice, slice], np.ndarray] | None = None,
    reach: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest candidates, nearest first.

    Ties are broken by lowest candidate index. For 'cosine' and 'dot', the distance is the negated
    similarity, rounded half up to six decimals. ``hidden`` takes a query slice and a candidate
    slice and returns a mask of the pairs to exclude. ``reach`` is each query's search radius;
    candidates outside it may be omitted. Unfilled result slots have an infinite distance.

    Both inputs are processed in chunks, so working memory does not grow with either.
    """

    def search_chunk(
        start: int, radius: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_slice = slice(start, start + CANDIDATES_PER_STEP)
        mask_fn = (
            (lambda query_slice: hidden(query_slice, candidate_slice))
            if hidden
            else None
        )
        return _find_top_k_neighbours(
            queries, candidates[candidate_slice], k, metric, mask_fn, radius
        )

    indices, distances = search_chunk(0, reach)
    for start in range(CANDIDATES_PER_STEP, len(candidates), CANDIDATES_PER_STEP):
        chunk_indices, chunk_dists = search_chunk(
            start, np.minimum(reach, distances[:, -1]) if k <= start else reach
        )
        merged_indices = np.hstack([indices, start + chunk_indices])
        merged_dists = np.hstack([distances, chunk_dists])
        top_k = merged_dists.argsort(axis=1, kind="stable")[:, :k]
        indices = np.take_along_axis(merged_indices, top_k, axis=1)
        distances = np.take_along_axis(merged_dists, top_k, axis=1)
    return indices, distances


def make_radius_prefilter(
    queries: np.ndarray, candidates: np.ndarray, metric: Metric
) -> QueryPrefilter:
    """Build a cheap prefilter for the queries that need exact distances to a subset of candidates.

    The prefilter takes query indices, candidate indices and those queries' search radii. It returns
    a mask of the queries with at least one of those candidates within their radius. It uses a
    single-precision product with a margin for rounding error, so it may give false positives but
    no false negatives. Squared norms are precomputed and reused across calls.
    """
    float32_info = np.finfo(np.float32)
    dimension = queries.shape[1]
    rel_error = (dimension + 8) * float(float32_info.eps)
    query_sq_norms = squared_norms(queries)
    candidate_sq_norms = squared_norms(candidates)
    may_overflow = (
        max(candidate_sq_norms.max(initial=0), query_sq_norms.max(initial=0))
        > float(float32_info.max) / 8
    )
    dtype = np.float64 if may_overflow else np.float32

    def prefilter(
        query_indices: np.ndarray, candidate_indices: np.ndarray, reach: np.ndarray
    ) -> np.ndarray:
        # A pair passes if its dot product plus the candidate's bias meets the query's threshold.
        sq_norms = query_sq_norms[query_indices]
        min_similarity = -reach - 10.0**-SIMILARITY_DECIMALS
        passes = np.isinf(reach)
        if metric == "euclidean":
            bias_scale = (rel_error - 1) / 2
            threshold = (sq_norms * (1 - rel_error) - reach**2 * (1 + rel_error)) / 2
        elif metric == "dot":
            bias_scale = rel_error
            threshold = min_similarity - rel_error * sq_norms
        else:
            bias_scale = 0
            threshold = np.where(passes, 0, min_similarity - rel_error) * np.sqrt(
                sq_norms
            )
        threshold -= dimension * float(float32_info.tiny)
        for offset in range(0, len(candidate_indices), CANDIDATES_PER_STEP):
            candidate_chunk = candidate_indices[offset : offset + CANDIDATES_PER_STEP]
            pending = np.flatnonzero(~passes)
            chunk_vectors = normalize_for_metric(
                candidates[candidate_chunk], metric
            ).astype(dtype, copy=False)
            biases = (bias_scale * candidate_sq_norms[candidate_chunk, None]).astype(
                dtype
            )
            for start in range(0, len(pending), QUERIES_PER_STEP):
                query_chunk = pending[start : start + QUERIES_PER_STEP]
                products = (
                    chunk_vectors
                    @ queries[query_indices[query_chunk]].astype(dtype, copy=False).T
                )
                products += biases
                passes[query_chunk] = ~(products.max(axis=0) < threshold[query_chunk])
        return passes

    return prefilter


def _find_top_k_neighbours(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    metric: Metric,
    hidden: Callable[[slice], np.ndarray] | None,
    reach: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    k = min(k, len(candidates))
    indices = np.zeros((len(queries), k), np.int64)
    distances = np.full((len(queries), k), np.inf)
    if distances.size == 0:
        return indices, distances
    distance_fn = (
        _make_euclidean_distance(candidates, k)
        if metric == "euclidean"
        else _make_angular_distance(candidates, metric)
    )
    reach = np.broadcast_to(reach, len(queries))
    for start in range(0, len(queries), QUERIES_PER_STEP):
        chunk = slice(start, start + QUERIES_PER_STEP)
        distance_matrix = distance_fn(
            queries[chunk], hidden(chunk) if hidden else None, reach[chunk]
        )
        indices[chunk], distances[chunk] = _select_k_smallest(distance_matrix, k)
    return indices, distances


def _select_k_smallest(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` smallest entries. May mutate ``matrix``."""
    if k > MAX_SCANS_PER_ROW:
        indices = matrix.argsort(axis=1, kind="stable")[:, :k]
        return indices, np.take_along_axis(matrix, indices, axis=1)
    row_indices = np.arange(len(matrix))
    indices = []
    values = []
    for _ in range(k):
        min_indices = matrix.argmin(axis=1)
        indices.append(min_indices)
        values.append(matrix[row_indices, min_indices])
        matrix[row_indices, min_indices] = np.inf
    return np.column_stack(indices), np.column_stack(values)


def _make_angular_distance(candidates: np.ndarray, metric: Metric) -> DistanceFunction:
    candidates_f64 = candidates.astype(np.float64, copy=False)
    candidate_sq_norms = squared_norms(candidates)
    scale = 10.0**SIMILARITY_DECIMALS

    def compute_distances(
        queries: np.ndarray, hidden: np.ndarray | None, reach: np.ndarray
    ) -> np.ndarray:
        scores = queries.astype(np.float64) @ candidates_f64.T
        if metric == "cosine":
            norm_products = np.outer(squared_norms(queries), candidate_sq_norms)
            np.divide(
                scores,
                np.sqrt(norm_products, out=norm_products),
                out=scores,
                where=scores != 0,
            )
        scores *= scale
        scores += 0.5
        np.floor(scores, out=scores)
        scores /= -scale
        if hidden is not None:
            scores[hidden] = np.inf
        return scores

    return compute_distances


def _make_euclidean_distance(candidates: np.ndarray, k: int) -> DistanceFunction:
    """Build a distance function that is exact for possible top-``k`` pairs and infinite elsewhere.

    A fast single-precision product bounds each squared distance to within its rounding error. Only
    pairs whose lower bound is at most the k-th smallest upper bound are computed in double
    precision, and duplicate candidate vectors are computed only once.
    """
    candidate_sq_norms = squared_norms(candidates)
    first_seen: dict[bytes, int] = {}
    canonical_ids = np.array(
        [first_seen.setdefault(row.tobytes(), i) for i, row in enumerate(candidates)]
    )
    float32_info = np.finfo(np.float32)
    rel_error = (candidates.shape[1] + 8) * float(float32_info.eps)

    def compute_distances(
        queries: np.ndarray, hidden: np.ndarray | None, reach: np.ndarray
    ) -> np.ndarray:
        query_sq_norms = squared_norms(queries)
        may_overflow = (
            max(candidate_sq_norms.max(), query_sq_norms.max())
            > float(float32_info.max) / 8
        )
        dtype = np.float64 if may_overflow else np.float32
        bounds = (-2 * queries.astype(dtype)) @ candidates.astype(dtype, copy=False).T
        bounds += (candidate_sq_norms * (1 + rel_error)).astype(dtype)
        if hidden is not None:
            bounds[hidden] = np.inf
        kth_upper = np.partition(bounds, k - 1, axis=1)[:, k - 1]
        radius_bound = reach**2 * (1 + rel_error) - query_sq_norms
        threshold = (
            np.minimum(kth_upper, radius_bound)
            + 2 * rel_error * query_sq_norms
            + float32_info.tiny
        )
        bounds -= (2 * rel_error * candidate_sq_norms).astype(dtype)
        needs_exact = (bounds <= threshold[:, None]) & np.isfinite(bounds)
        rows, columns = np.divmod(np.flatnonzero(needs_exact), len(canonical_ids))

        unique_pairs, inverse = np.unique(
            rows * len(canonical_ids) + canonical_ids[columns], return_inverse=True
        )
        sq_dists = np.empty(len(unique_pairs))
        for start in range(0, len(unique_pairs), PAIRS_PER_STEP):
            chunk = slice(start, start + PAIRS_PER_STEP)
            query_indices, candidate_indices = np.divmod(
                unique_pairs[chunk], len(canonical_ids)
            )
            sq_dists[chunk] = squared_norms(
                queries[query_indices].astype(np.float64)
                - candidates[candidate_indices]
            )
        distances = np.full(bounds.shape, np.inf)
        distances[rows, columns] = np.sqrt(sq_dists)[inverse]
        return distances

    return compute_distances
