"""A persistent cache of model responses, so each distinct request is billed once per model."""

import hashlib
import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promptframe.operators.relational import join_lookup, filter_by_keys
from promptframe.operators.repetition import instalments
from promptframe.sources.batch_tables import BatchTable
from promptframe.workspace import materialize, new_work_dir

REQUESTS_PER_COMMIT = 1_000_000

Call = Callable[[DataFrame], DataFrame]
"""Adds the cache's result column and ``error`` to a DataFrame with a ``request`` column."""


@dataclass(frozen=True)
class CachedRun:
    """The result ``rows``, readable without more model calls, and the count of requests ``sent``."""

    rows: DataFrame
    sent: int


@dataclass(frozen=True)
class RequestSpec:
    """A per-row request to a ``model``: the ``content`` to send and its serialized form.

    ``spelled`` is the serialized form used in the cache key, so it must differ for different
    content. No request is sent for rows with null content.
    """

    model: str
    content: Column | str
    spelled: Column | str

    @property
    def digest(self) -> Column:
        return F.unhex(F.sha2(F.concat(F.lit(self.model), self.spelled), 256))


class CallCache:
    """An append-only table of results, keyed by the SHA-256 of model, settings and request.

    Requests are not stored. The cache supports multiple models but not concurrent writers.
    """

    def __init__(self, spark: SparkSession, name: str, result: str, result_type: str):
        """Open the cache, creating an empty one if it does not exist."""
        self.result = result
        self._entry = f"digest binary, {result} {result_type}"
        schema = StructType.fromDDL(f"model string, {self._entry}")
        self.table = BatchTable.open_or_create(spark, name, schema)

    def answer(
        self,
        df: DataFrame,
        requests: RequestSpec,
        call: Call,
        output_col: str,
        batch_size: int,
    ) -> CachedRun:
        """Add ``output_col``, ``error`` and ``cached``, making one call per distinct cache miss.

        ``cached`` is true for results from a previous run. Failed calls are not cached, so the next
        run retries them. New results are committed in batches of about ``batch_size``, so an
        interruption loses at most one batch. ``df`` is read twice.
        """
        requests_df = df.select(requests.digest, requests.content).toDF(
            "digest", "request"
        )
        distinct_df = materialize(requests_df.dropna().distinct())
        cache_df = self.table.read().filter(F.col("model") == requests.model)
        hits_df = filter_by_keys(cache_df, distinct_df.select("digest"))
        misses_df = materialize(distinct_df.join(hits_df, "digest", "left_anti"))
        responses_df = hits_df.select(
            "digest", self._reply(F.lit(None).cast("string"), cached=True)
        )
        if num_misses := misses_df.count():
            fetched_df = self._fetch(
                misses_df, requests.model, call, math.ceil(num_misses / batch_size)
            )
            responses_df = responses_df.union(
                fetched_df.select("digest", self._reply(F.col("error"), False))
            )
        keyed_df = df.withColumn("_digest", requests.digest)
        result_cols = {
            output_col: F.col("_reply")[self.result],
            "error": F.col("_reply.error"),
            "cached": F.coalesce("_reply.cached", F.lit(False)),
        }
        result_df = join_lookup(
            keyed_df, responses_df.toDF("_digest", "_reply"), "_digest"
        ).withColumns(result_cols)
        return CachedRun(result_df.drop("_digest", "_reply"), num_misses)

    def _fetch(
        self, misses_df: DataFrame, model: str, call: Call, num_batches: int
    ) -> DataFrame:
        """Call the model, cache successful results, and return all responses including failures."""
        spark = self.table.spark
        staging_dir = new_work_dir(self.table.spark, "model_replies")
        schema = StructType.fromDDL(f"{self._entry}, error string")
        for batch_index, batch_df in enumerate(
            instalments(misses_df, "digest", num_batches)
        ):
            call(batch_df).select(schema.names).write.parquet(
                f"{staging_dir}/{batch_index}"
            )
            staged_df = spark.read.schema(schema).parquet(
                f"{staging_dir}/{batch_index}"
            )
            successful_df = staged_df.filter(F.isnull("error")).drop("error")
            self.table.append(successful_df.withColumn("model", F.lit(model)))
        return spark.read.schema(schema).parquet(staging_dir, recursiveFileLookup=True)

    def _reply(self, error: Column, cached: bool) -> Column:
        return F.struct(
            self.result, error.alias("error"), F.lit(cached).alias("cached")
        )


def hash_settings(*settings: object) -> str:
    """Hash the JSON-serializable settings that determine a model's responses into a model ID."""
    return hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()
