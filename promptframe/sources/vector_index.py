"""A persistent, searchable vector index with a primary key."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.functions.vectors import is_valid_vector, l2_norm, vector_error_reason
from promptframe.models.base import Embedder
from promptframe.models.calls import CallPolicy
from promptframe.operators.changes import (
    CHANGE_ORDER,
    to_baseline_changes,
    get_effective_changes,
)
from promptframe.operators.inference import embed_text
from promptframe.operators.matrices import Metric
from promptframe.operators.neighbours import Vectors, nearest_to_vector
from promptframe.operators.pruned_search import PRUNE_FROM, search_exactly
from promptframe.operators.relational import get_latest_per_key
from promptframe.sources.batch_tables import KeyedTable
from promptframe.sources.catalog import with_suffix
from promptframe.workspace import materialize

QUARANTINE_SUFFIX = "_quarantine"


@dataclass(frozen=True)
class IndexSettings:
    """Settings persisted with an index. ``embedder`` is the embedding model's name, if known."""

    dimension: int
    metric: Metric = "euclidean"
    embedder: str = ""
    key: str = "id"
    vector: str = "embeddings"

    @classmethod
    def for_embedder(cls, embedder: Embedder) -> Self:
        """Return the settings for an index that serves text search with ``embedder``."""
        return cls(embedder.dimension, "cosine", embedder.name)


class VectorIndex:
    """A keyed table of valid vectors, paired with a quarantine table of rejected rows."""

    def __init__(self, spark: SparkSession, name: str):
        """Open an existing index. If it is later rebuilt, searches switch to the new index."""
        self._open(spark, name)

    def _open(self, spark: SparkSession, name: str) -> None:
        self.table = KeyedTable(spark, name)
        stored_settings = {
            setting.removeprefix("index_"): value
            for setting, value in self.table.properties.items()
            if setting.startswith("index_")
        }
        if not stored_settings:
            raise ValueError(f"{name} is not a vector index")
        self.settings = IndexSettings(
            **{**stored_settings, "dimension": int(stored_settings["dimension"])}
        )
        self.quarantine = KeyedTable(spark, with_suffix(name, QUARANTINE_SUFFIX))

    @classmethod
    def build(
        cls,
        source: DataFrame,
        name: str,
        settings: IndexSettings,
        version: int | None = None,
    ) -> Self:
        """Create or replace the index ``name`` from the rows of ``source``.

        All columns are indexed except the embedding ``error``, which becomes the row's quarantine
        reason. ``version`` is the initial ``commit_version`` of the rows.

        Raises:
            ValueError: If a key is null or duplicated. Any existing index is left unchanged.
        """
        require_primary_key(source, settings.key)
        baseline_df = to_baseline_changes(source, version)
        KeyedTable.replace(
            _get_rejected_rows(baseline_df, settings),
            with_suffix(name, QUARANTINE_SUFFIX),
            key_columns=",".join([settings.key, *CHANGE_ORDER]),
        )
        KeyedTable.replace(
            baseline_df.filter(
                is_valid_vector(settings.vector, settings.dimension)
            ).drop("error"),
            name,
            key_columns=settings.key,
            version_columns=",".join(CHANGE_ORDER),
            **{
                f"index_{setting}": str(value)
                for setting, value in asdict(settings).items()
            },
        )
        return cls(source.sparkSession, name)

    def rows(self) -> DataFrame:
        """Return the indexed rows, each with the ``commit_version`` of its last change."""
        return self.table.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined rows and changes, each with its ``reason``."""
        return self.quarantine.read().drop("precedence")

    def apply(self, changes: DataFrame, label: str | None = None) -> bool:
        """Apply one batch of the source's change feed; see :meth:`KeyedTable.upsert`.

        A change with an invalid vector is quarantined and its key is deleted from the index,
        because the previous vector is now stale.
        """
        key = self.settings.key
        metadata_columns = (*CHANGE_ORDER, "is_deleted")
        data_columns = [
            column
            for column in self.table.schema.names
            if column not in metadata_columns
        ]
        error_columns = [column for column in changes.columns if column == "error"]
        effective_df = materialize(
            get_effective_changes(changes, data_columns + error_columns, key)
        )
        rejected_df = _get_rejected_rows(effective_df, self.settings)
        self.quarantine.upsert(rejected_df.dropDuplicates([key, *CHANGE_ORDER]), label)
        is_deleted = ~is_valid_vector(self.settings.vector, self.settings.dimension)
        latest_df = get_latest_per_key(effective_df.drop("error"), [key], CHANGE_ORDER)
        is_new = self.table.upsert(
            latest_df.withColumn("is_deleted", is_deleted), label
        )
        self.table.compact_if_crowded()
        return is_new

    def search(
        self, vector: Sequence[float], k: int, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``rank``, key, ``columns`` and ``distance`` for the ``k`` nearest neighbours."""
        self._follow_rebuild()
        return nearest_to_vector(
            self._vectors(columns),
            vector,
            dimension=self.settings.dimension,
            k=k,
            metric=self.settings.metric,
        )

    def search_text(
        self,
        queries: DataFrame,
        embedder: Embedder,
        k: int,
        columns: Sequence[str] = (),
        within: Sequence[str] = (),
        key: str = "question_id",
        text: str = "question",
        policy: CallPolicy = CallPolicy(),
    ) -> DataFrame:
        """Embed each query's ``text`` and add ``error`` and ``hits``; see :func:`search_exactly`.

        Raises:
            ValueError: If the index was built with a different embedder.
        """
        self.require_embedder(embedder)
        query_vectors = Vectors(
            embed_text(queries, text, embedder, "_vector", policy), key, "_vector"
        )
        return self.search_vectors(query_vectors, embedder.name, k, columns, within)

    def search_vectors(
        self,
        queries: Vectors,
        embedder_name: str,
        k: int,
        columns: Sequence[str] = (),
        within: Sequence[str] = (),
        prune_from: int = PRUNE_FROM,
    ) -> DataFrame:
        """Like :meth:`search_text`, but for queries already embedded with ``embedder_name``."""
        self._require_space(embedder_name)
        return search_exactly(
            queries,
            self._vectors([*within, *columns]),
            dimension=self.settings.dimension,
            k=k,
            within=within,
            metric=self.settings.metric,
            prune_from=prune_from,
        )

    def require_embedder(self, embedder: Embedder) -> None:
        """Raise if ``embedder`` differs from the index's, as the vectors would not be comparable."""
        self._require_space(embedder.name, embedder.dimension)

    def report(self) -> DataFrame:
        """Return key, ``status``, ``dimension`` and ``norm`` of every indexed or rejected row."""
        key = self.settings.key
        vector = F.col(self.settings.vector)
        dimension = F.array_size(vector).alias("dimension")
        indexed_df = self.rows().select(
            key,
            F.lit("indexed").alias("status"),
            dimension,
            l2_norm(vector).alias("norm"),
        )
        return indexed_df.union(
            self.rejected().select(key, "reason", dimension, F.lit(None))
        )

    def _require_space(self, embedder_name: str, dimension: int | None = None) -> None:
        self._follow_rebuild()
        index_embedder = self.settings.embedder
        if embedder_name != index_embedder or dimension not in (
            None,
            self.settings.dimension,
        ):
            raise ValueError(
                f"{self.table.name} was embedded with {index_embedder!r}, not {embedder_name!r}"
            )

    def _follow_rebuild(self) -> None:
        if not self.table.spark.catalog.tableExists(self.table.storage):
            self._open(self.table.spark, self.table.name)

    def _vectors(self, columns: Sequence[str]) -> Vectors:
        key = self.settings.key
        vector = self.settings.vector
        return Vectors(self.rows().select(key, vector, *columns), key, vector)


def require_primary_key(source: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if the ``key`` column contains nulls or duplicates."""
    violation = (
        source.groupBy(key).count().filter(F.isnull(key) | (F.col("count") > 1)).first()
    )
    if violation:
        value, count = violation
        raise ValueError(
            f"{key} must be unique and not null, but {count} rows have {value}"
        )


def _get_rejected_rows(changes: DataFrame, settings: IndexSettings) -> DataFrame:
    reason = vector_error_reason(settings.vector, settings.dimension)
    if "error" in changes.columns:
        reason = F.coalesce("error", reason)
    validated_df = changes.filter("NOT is_deleted").withColumn("reason", reason)
    return validated_df.filter("reason IS NOT NULL").drop("is_deleted", "error")
