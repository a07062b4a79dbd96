"""A persistent LLM response cache, usable by any job that accepts a :class:`TextModel`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.operators.inference import TextModel
from promptframe.sources.call_cache import (
    REQUESTS_PER_COMMIT,
    CallCache,
    RequestSpec,
    hash_settings,
)
from promptframe.workspace import materialize


@dataclass(frozen=True)
class CachedModel:
    """A :class:`TextModel` that calls ``model`` only for distinct requests not cached in ``table``.

    A cache hit requires an exact match on prompt, temperature and token limit. This suits SQL
    generation, which runs at temperature 0: a question is billed again only if its context changes.

    Attributes:
        name: Identifies the model and its version, so that several models can share one table.
        vary_by: Additional columns to include in the cache key. When sampling, pass the row ID
            column so that identical prompts get different replies. Reruns still hit the cache.
    """

    model: TextModel
    name: str
    table: str
    vary_by: Sequence[str] = ()
    requests_per_commit: int = REQUESTS_PER_COMMIT

    def reply(
        self,
        df: DataFrame,
        prompt: Column,
        temperature: Column | float | None = None,
        max_tokens: int | None = None,
    ) -> DataFrame:
        """Eagerly call the model for cache misses and add ``cached``; see :meth:`CallCache.answer`.

        The input is materialized first, so the upstream plan that builds the prompts runs once.
        """
        request_cols = prompt.alias("_prompt"), F.lit(temperature).cast("double").alias(
            "_temperature"
        )
        vary_by_values = F.array(
            *(F.col(column).cast("string") for column in self.vary_by)
        )
        request_spec = RequestSpec(
            hash_settings(self.name, max_tokens, list(self.vary_by)),
            content=F.when(prompt.isNotNull(), F.struct(*request_cols, *self.vary_by)),
            spelled=F.to_json(
                F.struct(
                    *request_cols,
                    vary_by_values.cast("array<string>").alias("variation")
                )
            ),
        )

        def call_model(misses_df: DataFrame) -> DataFrame:
            requests_df = misses_df.select("digest", "request.*")
            return self.model.reply(
                requests_df, F.col("_prompt"), F.col("_temperature"), max_tokens
            )

        cache = CallCache(df.sparkSession, self.table, "reply", "string")
        result = cache.answer(
            materialize(df), request_spec, call_model, "reply", self.requests_per_commit
        )
        return result.rows
