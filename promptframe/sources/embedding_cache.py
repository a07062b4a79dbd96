"""A persistent cache of embeddings, so each distinct text is billed once per embedder."""

from pyspark.sql import Column, DataFrame, SparkSession

from promptframe.models.base import Embedder
from promptframe.models.calls import CallPolicy
from promptframe.operators.inference import embed_text
from promptframe.sources.call_cache import (
    REQUESTS_PER_COMMIT,
    CachedRun,
    CallCache,
    RequestSpec,
    hash_settings,
)


class EmbeddingCache(CallCache):
    """A :class:`CallCache` of embedding vectors."""

    def __init__(self, spark: SparkSession, name: str):
        """Open the cache, creating an empty one if it does not exist."""
        super().__init__(spark, name, "vector", "array<float>")

    def embed(
        self,
        df: DataFrame,
        text_col: Column | str,
        embedder: Embedder,
        output_col: str = "embeddings",
        policy: CallPolicy = CallPolicy(),
        texts_per_commit: int = REQUESTS_PER_COMMIT,
    ) -> CachedRun:
        """Like :func:`embed_text`, but send only the distinct texts that are not already cached.

        Lookups use exact matching, and nulls are neither sent nor cached; see :meth:`answer`.
        """

        def embed_misses(misses_df: DataFrame) -> DataFrame:
            return embed_text(misses_df, "request", embedder, self.result, policy)

        requests = RequestSpec(model_id(embedder), content=text_col, spelled=text_col)
        return self.answer(df, requests, embed_misses, output_col, texts_per_commit)


def model_id(embedder: Embedder) -> str:
    """Hash the name, dimension and ``settings`` that determine an embedder's output."""
    settings = dict(getattr(embedder, "settings", {}))
    return hash_settings(embedder.name, embedder.dimension, settings)
