"""K-means clustering that partitions a table of vectors into cells (clusters) of similar rows.

Centroids are initialized with k-means++ (Arthur and Vassilvitskii, 2007) on a lightweight coreset
(Bachem, Lucic and Krause, 2018), then refined by Lloyd iterations over all rows. Tasks assign rows
using matrix products and shuffle one partial sum per cell, so large cells do not cause task skew.

Spark's KMeans is not used because it initializes on one machine and always broadcasts the
centroids, whereas here the number of centroids grows with the table.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.operators.matrices import (
    Metric,
    closest,
    from_matrix,
    normalize_for_metric,
    group_row_indices,
    squared_norms,
    to_matrix,
)
from promptframe.operators.neighbours import Vectors, with_nearest
from promptframe.workspace import materialize

logger = logging.getLogger(__name__)

CORESET_ROWS_PER_CELL = 16
CORESET_PASSES = 5
CELLS_PER_SHARD = 512
CELLS_PER_FLUSH = 10_000

_SUMS_SCHEMA = "cell int, size bigint, total array<double>, marks array<bigint>"


@dataclass(frozen=True)
class CellSettings:
    """Settings for clustering vectors into cells.

    Attributes:
        cells: Target number of cells. Defaults to the square root of the row count, rounded up.
        metric: Distance metric for cell assignment. For embeddings, 'cosine' gives far more
            balanced cells, because a centroid near the origin cannot attract all the outliers.
        settled_share: Convergence threshold. Stop once this fraction of the rows is nearest to
            the mean of its own cell.
        max_passes: Raise an error if clustering has not converged after this many iterations.
        broadcast_bytes: Centroid tables up to this size are broadcast; larger ones are joined.
    """

    dimension: int
    seed: int = 0
    cells: int | None = None
    metric: Metric = "euclidean"
    settled_share: float = 0.96
    max_passes: int = 300
    broadcast_bytes: int = 64 << 20


class Centroids:
    """A table of at most ``count`` centroids (``cell``, ``centre``) for assigning vectors to cells."""

    def __init__(self, rows: DataFrame, count: int, settings: CellSettings):
        self.count = count
        self.settings = settings
        self._shared = None
        if count * settings.dimension * 8 > settings.broadcast_bytes:
            self.rows = materialize(rows)
            return
        table = rows.toArrow().sort_by("cell")
        self.rows = rows.sparkSession.createDataFrame(table)
        local_centroids = table["cell"].to_numpy(), to_matrix(
            table["centre"], settings.dimension
        )
        self._shared = rows.sparkSession.sparkContext.broadcast(local_centroids)

    def assign(self, points: Vectors, output: str, count: int = 1) -> DataFrame:
        """Add the array column ``output`` with each point's ``count`` nearest cells, nearest first."""
        broadcast = self._shared
        dimension = self.settings.dimension
        metric = self.settings.metric
        if broadcast is None:
            neighbours_df = with_nearest(
                replace(points, rows=points.rows.select(points.key, points.vector)),
                Vectors(self.rows.select("cell", "centre"), "cell", "centre"),
                dimension=dimension,
                k=count,
                metric=metric,
            )
            assignments_df = neighbours_df.select(
                points.key, F.col("hits.cell").alias(output)
            )
            return points.rows.join(assignments_df, points.key)

        @F.arrow_udf("array<int>")
        def nearest_cells(vectors: pa.Array) -> pa.Array:
            cell_ids, centroids = broadcast.value
            indices, _ = closest(
                to_matrix(vectors, dimension), centroids, count, metric
            )
            return from_matrix(cell_ids[indices])

        return points.rows.withColumn(output, nearest_cells(points.vector))


def fit_cells(points: Vectors, settings: CellSettings) -> tuple[DataFrame, DataFrame]:
    """Cluster ``points``, whose vectors must all be valid. Identical vectors share a cell.

    Returns:
        The points with their assigned ``cell``, and one row per non-empty cell with its ``size``
        and ``centre`` (the mean of its points).
    """
    dimension = settings.dimension

    @F.arrow_udf("double")
    def squared_norm(vectors: pa.Array) -> pa.Array:
        return pa.array(squared_norms(to_matrix(vectors, dimension)))

    rebalanced_df = points.rows.hint("rebalance").withColumn(
        "_square", squared_norm(points.vector)
    )
    points = replace(points, rows=materialize(rebalanced_df))
    count, sq_norm_sum = points.rows.agg(F.count("*"), F.sum("_square")).first()
    num_cells = settings.cells or max(math.ceil(math.sqrt(count)), 1)

    # Loop invariant: ``means`` holds the means of the cells that ``centroids`` assigns points to.
    centroids = Centroids(
        _init_centroids(points, count, sq_norm_sum, num_cells, settings),
        num_cells,
        settings,
    )
    means, hashes_df = _run_lloyd_iteration(points, centroids)
    for _ in range(settings.max_passes - 1):
        next_means, next_hashes_df = _run_lloyd_iteration(points, means)
        num_reassigned = next_hashes_df.exceptAll(hashes_df).count()
        logger.info(
            "%d of %d rows lie nearer to another cell's mean", num_reassigned, count
        )
        if num_reassigned <= (1 - settings.settled_share) * count:
            break
        centroids = means
        means = next_means
        hashes_df = next_hashes_df
    else:
        raise RuntimeError(
            f"The cells have not settled after {settings.max_passes} passes"
        )
    assigned_df = centroids.assign(points, "cell").withColumn("cell", F.col("cell")[0])
    return assigned_df.drop("_square"), means.rows.select("cell", "size", "centre")


def init_group_centroids(
    points: Vectors, dimension: int, seed: int = 0, metric: Metric = "euclidean"
) -> DataFrame:
    """Initialize centroids for many groups at once, sampling about 16 points per centroid.

    Each point must carry its group's ID (``_group``), row count (``_rows``) and target cell count
    (``_cells``). Returns ``_group``, the zero-based index ``place`` and ``centre``. Groups with few
    distinct points get fewer centroids. Samples are processed one bounded shard at a time.
    """

    def init_shard_centroids(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        (group, num_cells, shard), sample = (
            field.as_py() for field in key
        ), sample.sort_by("draw")
        cell_indices = np.arange(
            shard, num_cells, math.ceil(num_cells / CELLS_PER_SHARD), dtype=np.int32
        )
        vectors = normalize_for_metric(
            to_matrix(sample["vector"], dimension).astype(np.float64), metric
        )
        rng = np.random.default_rng([seed % 2**64, shard])
        centroids = _kmeans_plus_plus(
            vectors, np.ones(len(vectors)), len(cell_indices), rng
        )
        columns = [
            np.full(len(centroids), group, np.int32),
            cell_indices[: len(centroids)],
            from_matrix(centroids),
        ]
        return pa.table(columns, ["_group", "place", "centre"])

    row_hash = F.xxhash64(F.lit(seed).cast("long"), "_group", points.key)
    sample_df = points.rows.select(
        "_group",
        "_cells",
        F.pmod(row_hash, F.ceil(F.col("_cells") / CELLS_PER_SHARD)).alias("shard"),
        (F.shiftrightunsigned(row_hash, 11) / 2.0**53 * F.col("_rows")).alias("draw"),
        F.col(points.vector).alias("vector"),
    ).filter(F.col("draw") < F.col("_cells") * CORESET_ROWS_PER_CELL)
    shards = sample_df.groupBy("_group", "_cells", "shard")
    return shards.applyInArrow(
        init_shard_centroids, "_group int, place int, centre array<double>"
    )


def _run_lloyd_iteration(
    points: Vectors, centroids: Centroids
) -> tuple[Centroids, DataFrame]:
    """Assign each point to its nearest centroid and compute the mean of each cell.

    Also returns a hash of each point's key and cell. Comparing the hashes from two iterations
    detects reassigned points without recomputing assignments or storing their vectors.
    """
    dimension = centroids.settings.dimension
    cell = F.col("_cells")[0]
    assigned_df = centroids.assign(points, "_cells").select(
        cell.alias("cell"),
        F.lit(1).alias("size"),
        F.col(points.vector).alias("total"),
        F.array(F.xxhash64(points.key, cell)).alias("marks"),
    )
    partial_sums_df = materialize(
        assigned_df.mapInArrow(
            lambda batches: _sum_by_cell(batches, dimension), _SUMS_SCHEMA
        )
    )
    totals_df = (
        partial_sums_df.withColumn("marks", F.array().cast("array<bigint>"))
        .repartition("cell")
        .mapInArrow(
            lambda batches: _sum_by_cell(batches, dimension, math.inf), _SUMS_SCHEMA
        )
    )
    centroid = F.transform("total", lambda x: x / F.col("size")).alias("centre")
    means = Centroids(
        totals_df.select("cell", "size", centroid), centroids.count, centroids.settings
    )
    return means, partial_sums_df.select(F.explode("marks"))


def _sum_by_cell(
    batches: Iterator[pa.RecordBatch],
    dimension: int,
    flush_threshold: float = CELLS_PER_FLUSH,
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's rows by cell, flushing whenever ``flush_threshold`` cells are buffered."""
    sums: dict[int, np.ndarray] = {}
    hashes: dict[int, list[pa.Array]] = {}

    def flush() -> pa.RecordBatch:
        cell_ids = np.array(list(sums), np.int32)
        totals = np.stack(list(sums.values()))
        cell_hashes = [pa.concat_arrays(hashes.pop(cell)).to_numpy() for cell in sums]
        sums.clear()
        columns = [
            cell_ids,
            totals[:, 0].astype(np.int64),
            from_matrix(totals[:, 1:]),
            pa.array(cell_hashes),
        ]
        return pa.record_batch(columns, ["cell", "size", "total", "marks"])

    for batch in batches:
        sizes = batch["size"].to_numpy()
        vectors = to_matrix(batch["total"], dimension)
        for cell, indices in group_row_indices(batch["cell"]):
            batch_sum = np.r_[
                sizes[indices].sum(), vectors[indices].sum(0, dtype=np.float64)
            ]
            sums[cell] = sums.get(cell, 0) + batch_sum
            hashes.setdefault(cell, []).append(batch["marks"].take(indices).flatten())
        if len(sums) >= flush_threshold:
            yield flush()
    if sums:
        yield flush()


def _init_centroids(
    points: Vectors, count: int, sq_norm_sum: float, cells: int, settings: CellSettings
) -> DataFrame:
    """Sample a weighted coreset and initialize a subset of the centroids from each bounded shard."""
    num_shards = math.ceil(cells / CELLS_PER_SHARD)

    def init_shard_centroids(key: tuple[pa.Scalar, ...], coreset: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        coreset = coreset.sort_by("draw")
        cell_ids = np.arange(shard, cells, num_shards, dtype=np.int32)
        centroids = _kmeans_plus_plus(
            to_matrix(coreset["vector"], settings.dimension).astype(np.float64),
            coreset["weight"].to_numpy(),
            len(cell_ids),
            np.random.default_rng([settings.seed % 2**64, shard]),
        )
        return pa.table(
            {"cell": cell_ids[: len(centroids)], "centre": from_matrix(centroids)}
        )

    # Sampling is half uniform and half proportional to the squared norm, to capture outliers.
    importance = 0.5 / max(count, 1) + 0.5 * F.col("_square") / (sq_norm_sum or 1.0)
    sample_prob = F.least(importance * cells * CORESET_ROWS_PER_CELL, F.lit(1.0))
    row_hash = F.xxhash64(F.lit(settings.seed).cast("long"), points.key)
    coreset_df = points.rows.select(
        F.pmod(row_hash, F.lit(num_shards)).alias("shard"),
        (F.shiftrightunsigned(row_hash, 11) / 2.0**53).alias("draw"),
        (1 / sample_prob).alias("weight"),
        F.col(points.vector).alias("vector"),
    ).filter(F.col("draw") * F.col("weight") < 1)
    return coreset_df.groupBy("shard").applyInArrow(
        init_shard_centroids, "cell int, centre array<double>"
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` centroids with k-means++ and refine each to its cluster's weighted mean."""
    sq_norms = squared_norms(points)
    selected = []
    min_sq_dists = np.full(len(points), np.inf)
    sample_weights = weights
    while len(selected) < k and sample_weights.sum() > 0:
        index = rng.choice(len(points), p=sample_weights / sample_weights.sum())
        selected.append(index)
        min_sq_dists = np.minimum(
            min_sq_dists,
            (sq_norms - 2 * (points @ points[index]) + sq_norms[index]).clip(0),
        )
        sample_weights = weights * min_sq_dists

    # Assign points by mean squared distance to a cluster's members. Distance to the centroid would
    # favour large clusters, whose noise has averaged out, until one cluster absorbs all the others.
    centroids = points[selected]
    mean_sq_norms = sq_norms[selected]
    for _ in range(CORESET_PASSES):
        labels = (mean_sq_norms - 2 * (points @ centroids.T)).argmin(axis=1)
        for cell in np.unique(labels):
            in_cell = labels == cell
            centroids[cell] = np.average(
                points[in_cell], axis=0, weights=weights[in_cell]
            )
            mean_sq_norms[cell] = np.average(
                sq_norms[in_cell], weights=weights[in_cell]
            )
    return centroids
