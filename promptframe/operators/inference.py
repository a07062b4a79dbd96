"""Run language model and embedding inference over DataFrames.

Only the prompt is sent to Python, in Arrow batches; all other columns stay in the JVM. Calls have
at-least-once semantics: a second action on the result or a task retry calls the model again, so
jobs persist model output before reusing it. If the policy sets ``journal_every``, both cases replay
completed calls from a journal instead; see :mod:`promptframe.operators.call_journal`.
"""

import inspect
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.models.base import Embedder, PermanentError, ModelRequest, TextClient
from promptframe.models.calls import ModelCaller, CallPolicy, as_async
from promptframe.operators.call_journal import make_journaled_starmap
from promptframe.operators.matrices import from_matrix

TEXTS_PER_CALL = 64
# Vectors are far larger than their input texts and are copied several times in transfer to Spark.
VECTORS_PER_CHUNK = 512


class TextModel(Protocol):
    """The language model interface used by jobs."""

    def reply(
        self,
        df: DataFrame,
        prompt: Column,
        temperature: Column | float | None = None,
        max_tokens: int | None = None,
    ) -> DataFrame:
        """Add the columns ``reply`` and ``error``; ``error`` is set if the call failed permanently.

        ``prompt`` holds chat messages or a completion prompt. Where it is null, no call is made
        and both new columns are null.
        """


@dataclass(frozen=True)
class ClientModel:
    """A :class:`TextModel` that calls a client once per row.

    All rows in a task share one copy of the client and one rate limiter. With ``count_refusals``,
    each row also gets ``refusals``: the number of times the service throttled its call.
    """

    client: TextClient
    policy: CallPolicy = CallPolicy()
    count_refusals: bool = False

    def reply(
        self,
        df: DataFrame,
        prompt: Column,
        temperature: Column | float | None = None,
        max_tokens: int | None = None,
    ) -> DataFrame:
        client, policy = self.client, self.policy
        journaled_starmap = make_journaled_starmap(
            df.sparkSession, policy.journal_every
        )

        @F.arrow_udf("reply string, error string, refusals int")
        def call_model(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            async_client = as_async(client)
            caller = ModelCaller(policy)

            async def send_request(request_args: tuple, attempt: int) -> bytes:
                reply = await async_client(
                    ModelRequest(*request_args, max_tokens, attempt, policy.timeout)
                )
                if not isinstance(reply, str):
                    raise TypeError(
                        f"The model returned {type(reply).__name__} instead of text"
                    )
                return reply.encode(errors="replace")

            def process_batch(prompts: pa.Array, temperatures: pa.Array) -> pa.Array:
                pairs = zip(_to_python(prompts), temperatures.to_pylist())
                outcomes = caller.call_all(
                    send_request, [None if pair[0] is None else pair for pair in pairs]
                )
                columns = [
                    pa.array([outcome.result for outcome in outcomes], pa.string()),
                    pa.array([outcome.error for outcome in outcomes], pa.string()),
                    pa.array([outcome.refusals for outcome in outcomes], pa.int32()),
                ]
                return pa.StructArray.from_arrays(
                    columns, ["reply", "error", "refusals"]
                )

            yield from journaled_starmap(process_batch, batches)

        request_cols = prompt, F.lit(temperature).cast("double")
        # Declared non-deterministic so that the optimizer never duplicates the call.
        outcome = call_model.asNondeterministic()(*request_cols)
        result_df = _distribute_requests(df, policy, *request_cols).withColumn(
            "_outcome", outcome
        )
        output_names = (
            ("reply", "error", "refusals")
            if self.count_refusals
            else ("reply", "error")
        )
        output_cols = {name: F.col("_outcome")[name] for name in output_names}
        return result_df.withColumns(output_cols).drop("_outcome")


@dataclass(frozen=True)
class RecordedModel:
    """A :class:`TextModel` that replays a call log, so a job can be rerun without new model costs.

    Attributes:
        replies: The call log, with the ``on`` columns and ``reply``, one row per key.
        on: The join keys that identify a request. Requests missing from the log count as failed.
        overrides: Additional log columns whose non-null values override those of matching rows.
    """

    replies: DataFrame
    on: Sequence[str]
    overrides: Sequence[str] = ()

    def reply(
        self,
        df: DataFrame,
        prompt: Column,
        temperature: Column | float | None = None,
        max_tokens: int | None = None,
    ) -> DataFrame:
        log_entry = F.struct("reply", *self.overrides).alias("_recorded")
        recorded_df = self.replies.select(*self.on, log_entry)
        has_prompt = prompt.isNotNull()
        output_cols = {
            **{
                name: F.coalesce(F.col("_recorded")[name], name)
                for name in self.overrides
            },
            "reply": F.when(has_prompt, F.col("_recorded.reply")),
            "error": F.when(
                has_prompt & F.isnull("_recorded"), "No reply was recorded"
            ),
        }
        return (
            df.join(recorded_df, list(self.on), "left")
            .withColumns(output_cols)
            .drop("_recorded")
        )


def embed_text(
    df: DataFrame,
    text: Column | str,
    embedder: Embedder,
    output: str = "embeddings",
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Embed each row's full text into the column ``output``, and add an ``error`` column.

    Null texts are not sent and produce null. A permanent failure also produces null if the policy
    records failures, with the details in ``error``. Texts are deduplicated within each Arrow batch;
    to avoid repeat calls across tasks and runs, see :mod:`promptframe.sources.embedding_cache`.
    """
    journaled_starmap = make_journaled_starmap(df.sparkSession, policy.journal_every)

    @F.arrow_udf("vector array<float>, error string")
    def call_embedder(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        caller = ModelCaller(policy)

        def process_batch(texts: pa.Array) -> pa.Array:
            encoded = texts.dictionary_encode()
            distinct_outcomes = _embed_all(
                encoded.dictionary.to_pylist(), embedder, caller
            )
            return pa.DictionaryArray.from_arrays(encoded.indices, distinct_outcomes)

        yield from itertools.chain.from_iterable(
            map(_iter_decoded_chunks, journaled_starmap(process_batch, zip(batches)))
        )

    outcome = call_embedder.asNondeterministic()(text)
    result_df = _distribute_requests(df, policy, text).withColumn("_outcome", outcome)
    output_cols = {output: F.col("_outcome.vector"), "error": F.col("_outcome.error")}
    return result_df.withColumns(output_cols).drop("_outcome")


def _distribute_requests(
    df: DataFrame, policy: CallPolicy, *request_cols: Column | str
) -> DataFrame:
    partitioned_df = df.repartition(policy.tasks) if policy.tasks else df
    if policy.journal_every is None or df.isStreaming:
        return partitioned_df
    # Shuffle order is non-deterministic, but a retried task must see its requests in the same order.
    return partitioned_df.sortWithinPartitions(F.xxhash64(*request_cols))


def _to_python(prompts: pa.Array) -> list:
    # Several times faster than to_pylist, which wraps every nested value in a scalar first.
    values = prompts.to_numpy(zero_copy_only=False)
    return [
        value.tolist() if isinstance(value, np.ndarray) else value for value in values
    ]


def _iter_decoded_chunks(outcomes: pa.DictionaryArray) -> Iterator[pa.Array]:
    for start in range(0, len(outcomes), VECTORS_PER_CHUNK):
        yield outcomes.dictionary.take(outcomes.indices.slice(start, VECTORS_PER_CHUNK))


def _embed_all(texts: list[str], embedder: Embedder, caller: ModelCaller) -> pa.Array:
    embed, policy = embedder.embed, caller.policy
    accepts_timeout = "timeout" in inspect.signature(embed).parameters
    async_embed = as_async(
        partial(embed, timeout=policy.timeout) if accepts_timeout else embed
    )
    matrix = np.zeros((len(texts), embedder.dimension), np.float32)
    missing = np.ones(len(texts), bool)

    async def embed_batch(indices: Sequence[int], attempt: int) -> None:
        vectors = await async_embed([texts[i] for i in indices])
        dimensions = {len(vector) for vector in vectors if vector is not None}
        if len(vectors) != len(indices) or dimensions - {embedder.dimension}:
            raise PermanentError(
                f"Expected {len(indices)} vectors of length {embedder.dimension}"
            )
        for i, vector in zip(indices, vectors):
            if vector is not None:
                matrix[i] = vector
                if not np.isfinite(matrix[i]).all():
                    raise PermanentError(
                        "A vector holds something other than finite numbers"
                    )
                missing[i] = False

    batch_size = getattr(embedder, "texts_per_call", TEXTS_PER_CALL)
    batches = list(itertools.batched(range(len(texts)), batch_size))
    outcomes = caller.call_all(embed_batch, batches)
    errors = [
        outcome.error for indices, outcome in zip(batches, outcomes) for _ in indices
    ]
    if batch_size > 1:
        # Retry failed texts individually, so one rejected text does not fail the rest of its batch.
        retry_batches = [[i] if error else None for i, error in enumerate(errors)]
        errors = [
            outcome.error for outcome in caller.call_all(embed_batch, retry_batches)
        ]
    error_array = pa.array(errors, pa.string())
    vectors = from_matrix(matrix, missing | np.asarray(error_array.is_valid()))
    return pa.StructArray.from_arrays([vectors, error_array], ["vector", "error"])
