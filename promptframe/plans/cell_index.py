"""Approximate nearest-neighbour index for catalog-wide search, where exact search is too costly.

Vectors are partitioned into k-means cells, and each query probes only its few nearest cells (an
inverted file or IVF index; see Jégou, Douze and Schmid, 2011). The number of probes required
depends on the data and the queries, so it is calibrated against exact search.

Source changes are applied incrementally, without a rebuild. A changed row is assigned to the
nearest centroid, and any cell that becomes oversized is split, rewriting only that cell's rows.
"""

import json
import logging
import math
from dataclasses import asdict, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.vectors import is_valid_vector, valid_vector_or_null
from promptframe.operators.changes import (
    CHANGE_ORDER,
    to_baseline_changes,
    get_latest_changes,
)
from promptframe.operators.clustering import (
    CellSettings,
    Centroids,
    fit_cells,
    init_group_centroids,
)
from promptframe.operators.matrices import squared_norms, to_matrix
from promptframe.operators.neighbours import (
    Vectors,
    merge_hits,
    ranked_hits,
    with_nearest,
)
from promptframe.operators.relational import (
    join_lookup,
    join_small_lookup,
    filter_by_keys,
)
from promptframe.session import limit_arrow_batch_size
from promptframe.sources.batch_tables import KeyedTable
from promptframe.sources.catalog import with_suffix
from promptframe.sources.tables import overwrite_table, replace_table
from promptframe.workspace import materialize

logger = logging.getLogger(__name__)

CENTRES_SUFFIX = "_centres"
CALIBRATION_QUERIES = 256
# A cell is split once it exceeds this multiple of the target cell size.
OVERFULL = 2.0
# It must also have grown by this factor since fitting, as identical vectors cannot be separated.
REGROWTH = 1.5


class CellIndex:
    """An IVF index in two tables: vectors (``id``, ``embeddings``, ``cell``) and cell centroids.

    The cell count is roughly the square root of the row count. Concurrent writers are unsupported.
    """

    def __init__(self, spark: SparkSession, name: str):
        """Open an existing index."""
        self.spark = spark
        self.table = KeyedTable(spark, name)
        self.settings = CellSettings(
            **json.loads(self.table.properties["cell_settings"])
        )
        self._centres_name = with_suffix(name, CENTRES_SUFFIX)

    @classmethod
    def build(cls, source: DataFrame, name: str, settings: CellSettings) -> Self:
        """Cluster the valid ``embeddings`` in ``source`` and replace the index ``name``."""
        valid_df = source.select("id", "embeddings").filter(
            is_valid_vector("embeddings", settings.dimension)
        )
        with limit_arrow_batch_size(source.sparkSession):
            members_df, centroids_df = fit_cells(_to_vectors(valid_df), settings)
            KeyedTable.replace(
                _sort_by_cell(to_baseline_changes(members_df)),
                name,
                key_columns="id",
                version_columns=",".join(CHANGE_ORDER),
                cell_settings=json.dumps(asdict(settings)),
            )
        replace_table(centroids_df, with_suffix(name, CENTRES_SUFFIX))
        return cls(source.sparkSession, name)

    @property
    def members(self) -> Vectors:
        """The current vectors, each with its ``cell``."""
        return _to_vectors(self.table.read().drop("commit_version"))

    @property
    def centres(self) -> DataFrame:
        """Each ``cell`` with its centroid (``centre``) and its ``size`` at fit time."""
        return self.spark.table(self._centres_name)

    def spread(self) -> DataFrame:
        """Return each row's ``cell`` and its Euclidean ``distance`` from that cell's centroid."""
        dimension = self.settings.dimension

        @F.arrow_udf("double")
        def euclidean_distance(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
            residuals = to_matrix(vectors, dimension) - to_matrix(centroids, dimension)
            return pa.array(np.sqrt(squared_norms(residuals)))

        joined_df = join_lookup(self.members.rows, self.centres, "cell")
        return joined_df.select(
            "id", "cell", euclidean_distance("embeddings", "centre").alias("distance")
        )

    def apply(self, changes: DataFrame, label: str | None = None) -> bool:
        """Apply one batch of the source's change feed and return whether it had any new changes.

        Already applied and stale changes are skipped. A change with an invalid vector deletes its
        key. The index remains searchable throughout, and the same batch can safely be reapplied
        after an interruption.
        """
        latest_df = materialize(get_latest_changes(changes, ["id", "embeddings"]))
        stored_df = self.table.read(with_deletes=True, without=["embeddings"])
        version = F.struct(*CHANGE_ORDER)
        stored_versions_df = filter_by_keys(stored_df, latest_df.select("id")).select(
            "id", version.alias("_held")
        )
        pending_df = latest_df.join(stored_versions_df, "id", "left").filter(
            F.isnull("_held") | (version > F.col("_held"))
        )
        valid_vector = valid_vector_or_null("embeddings", self.settings.dimension)
        pending_df = materialize(
            pending_df.withColumn("embeddings", valid_vector).drop("_held")
        )
        with limit_arrow_batch_size(self.spark):
            has_new_changes = not pending_df.isEmpty() and self.table.upsert(
                _sort_by_cell(self._placed(pending_df)), label
            )
        self._split_overfull_cells()
        self.table.compact_if_crowded()
        return has_new_changes

    def tune(self, queries: Vectors, k: int, recall: float = 0.97) -> int:
        """Calibrate and store the probe count for similar queries, valid until the index changes.

        Raises:
            ValueError: If there are fewer than 256 valid queries, too few for a reliable estimate.
        """
        probes, sample_size = self._calibrate(
            self._usable(queries), self._occupied(), k, recall
        )
        if sample_size < CALIBRATION_QUERIES:
            raise ValueError(
                f"Tuning takes {CALIBRATION_QUERIES} usable queries, not {sample_size}"
            )
        calibration = {
            "probes": probes,
            "queries": sample_size,
            "batch": self.table.batches()[-1].number,
        }
        self.table.annotate(
            **{_probes_property_key(k, recall): json.dumps(calibration)}
        )
        return probes

    def search(
        self, queries: Vectors, k: int, recall: float = 0.97, probes: int | None = None
    ) -> DataFrame:
        """Find approximate nearest neighbours, with ``rank``, ``id`` and Euclidean ``distance``.

        A search persists no state, so it never affects later searches.

        Args:
            recall: The target fraction of the true ``k`` nearest neighbours to find.
            probes: The number of cells to probe per query. Defaults to the value stored by
                :meth:`tune`, or else is calibrated for ``recall`` on a sample of these queries. At
                least ``k`` cells are probed, which ensures ``k`` hits as empty cells are skipped.
        """
        key = queries.key
        valid_queries = self._usable(queries)
        centroids = self._occupied()
        probes = (
            probes
            or self._tuned(k, recall)
            or self._calibrate(valid_queries, centroids, k, recall)[0]
        )
        logger.info("Each query visits %d of %d cells", max(probes, k), centroids.count)
        with limit_arrow_batch_size(self.spark):
            probe_cells_df = materialize(
                centroids.assign(valid_queries, "cell", max(probes, k))
            )
        cell_queries = replace(
            queries, rows=probe_cells_df.withColumn("cell", F.explode("cell"))
        )
        merged_df = merge_hits(
            self._nearest(cell_queries, k, "cell").drop("cell"), [key], k
        )
        return ranked_hits(merged_df).select(key, "rank", "id", "distance")

    def _placed(self, changes: DataFrame) -> DataFrame:
        """Assign each new vector to its nearest cell, or to cell 0 if there are no centroids."""
        flagged_df = changes.withColumn("is_deleted", F.isnull("embeddings"))
        centroids = Centroids(self.centres, max(self.centres.count(), 1), self.settings)
        nearest_df = centroids.assign(
            _to_vectors(flagged_df.filter("NOT is_deleted")), "cell"
        )
        assigned_df = nearest_df.withColumn(
            "cell", F.coalesce(F.get("cell", 0), F.lit(0))
        )
        return assigned_df.unionByName(
            flagged_df.filter("is_deleted"), allowMissingColumns=True
        )

    def _split_overfull_cells(self) -> None:
        """Split oversized cells.

        Adds the new centroids, reassigns the rows and only then drops the old centroids, so every
        row has a centroid at each step.
        """
        plan = self._plan_splits()
        if plan.num_rows == 0:
            return
        logger.info("Splitting %d overfull cells", plan.num_rows)
        is_split = F.col("cell").isin(plan["cell"].to_pylist())
        dimension = self.settings.dimension
        stored_df = self.table.read(with_deletes=True).filter(is_split)
        split_df = materialize(
            join_small_lookup(stored_df, plan, ["cell"]).withColumn(
                "_group", F.col("cell")
            )
        )
        seeds_df = init_group_centroids(
            _to_vectors(split_df), dimension, self.settings.seed
        )
        planned_seeds_df = join_small_lookup(
            seeds_df.withColumn("cell", F.col("_group")), plan, ["cell"]
        )
        subcell_id = (F.col("_first_part") + F.col("place")).cast("int").alias("part")
        subcells_df = materialize(planned_seeds_df.select(subcell_id, "cell", "centre"))
        nearest_df = with_nearest(
            _to_vectors(split_df.select("id", "embeddings", "cell")),
            Vectors(subcells_df, "part", "centre"),
            dimension=dimension,
            k=1,
            within=["cell"],
            metric=self.settings.metric,
        )
        assignments_df = materialize(
            nearest_df.select("id", F.col("hits")[0]["part"].alias("cell"))
        )
        sizes_df = assignments_df.groupBy("cell").agg(F.count("*").alias("size"))
        new_centroids_df = sizes_df.join(
            subcells_df.select(F.col("part").alias("cell"), "centre"), "cell"
        )
        all_centroids_df = overwrite_table(
            self.centres.union(new_centroids_df), self._centres_name
        )
        self.table.upsert(
            _sort_by_cell(
                split_df.drop("cell")
                .join(assignments_df, "id")
                .select(stored_df.columns)
            )
        )
        overwrite_table(all_centroids_df.filter(~is_split), self._centres_name)

    def _plan_splits(self) -> pa.Table:
        """List the cells to split, each with its ``_rows``, ``_cells`` and ``_first_part``."""
        fitted_df = self.centres.select("cell", "size")
        counts = (
            self._sizes()
            .join(fitted_df, "cell", "full")
            .fillna(0)
            .toArrow()
            .sort_by("cell")
        )
        cell_ids, sizes, fitted_sizes = (
            counts[name].to_numpy() for name in ("cell", "count", "size")
        )
        target_size = max(
            sizes.sum() / (self.settings.cells or math.isqrt(sizes.sum()) + 1), 1
        )
        needs_split = (sizes > REGROWTH * fitted_sizes) & (
            (sizes > OVERFULL * target_size) | (fitted_sizes == 0)
        )
        subcell_counts = np.ceil(sizes[needs_split] / target_size).astype(np.int64)
        first_subcell_ids = (
            cell_ids.max(initial=0) + 1 + np.cumsum(subcell_counts) - subcell_counts
        )
        column_names = ["cell", "_rows", "_cells", "_first_part"]
        return pa.table(
            [
                cell_ids[needs_split],
                sizes[needs_split],
                subcell_counts,
                first_subcell_ids,
            ],
            column_names,
        )

    def _sizes(self) -> DataFrame:
        return self.table.read(without=["embeddings"]).groupBy("cell").count()

    def _occupied(self) -> Centroids:
        non_empty_df = self.centres.join(self._sizes(), "cell", "left_semi")
        return Centroids(non_empty_df, max(self.centres.count(), 1), self.settings)

    def _usable(self, queries: Vectors) -> Vectors:
        queries_df = queries.rows.select(queries.key, queries.vector)
        return replace(
            queries,
            rows=queries_df.filter(
                is_valid_vector(queries.vector, self.settings.dimension)
            ),
        )

    def _nearest(self, queries: Vectors, k: int, *within: str) -> DataFrame:
        dimension = self.settings.dimension
        return with_nearest(
            queries, self.members, dimension=dimension, k=k, within=within
        )

    def _tuned(self, k: int, recall: float) -> int | None:
        calibration = json.loads(
            self.table.properties.get(_probes_property_key(k, recall), "{}")
        )
        return (
            calibration["probes"]
            if calibration.get("batch") == self.table.batches()[-1].number
            else None
        )

    def _calibrate(
        self, queries: Vectors, centroids: Centroids, k: int, recall: float
    ) -> tuple[int, int]:
        """Estimate the probe count needed for ``recall`` by exact search on a sample of queries.

        Returns the probe count and the sample size.
        """
        sample_df = queries.rows.orderBy(F.xxhash64(queries.key)).limit(
            CALIBRATION_QUERIES
        )
        sample = replace(queries, rows=materialize(sample_df))
        probe_order_df = centroids.assign(sample, "route", centroids.count).select(
            queries.key, "route"
        )
        neighbours_df = ranked_hits(self._nearest(sample, k)).join(
            probe_order_df, queries.key
        )
        required_probes = F.percentile_approx(
            F.array_position("route", F.col("cell")), recall
        )
        with limit_arrow_batch_size(self.spark):
            probes, sample_size = neighbours_df.agg(
                required_probes, F.count_if(F.col("rank") == 1)
            ).first()
        return probes or 1, sample_size


def _to_vectors(rows: DataFrame) -> Vectors:
    return Vectors(rows, "id", "embeddings")


def _sort_by_cell(rows: DataFrame) -> DataFrame:
    """Cluster rows by cell for writing, so a search with few queries reads only probed cells."""
    return rows.hint("rebalance", "cell").sortWithinPartitions("cell")


def _probes_property_key(k: int, recall: float) -> str:
    return f"probes.k{k}.recall{recall}"
