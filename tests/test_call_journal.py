"""Tests that a retried task repeats only unjournaled model calls. All prompts are synthetic."""

import uuid
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from promptframe.models.base import PermanentError, ModelRequest
from promptframe.models.calls import CallPolicy
from promptframe.models.lexical import WordCountEmbedder
from promptframe.models.offline import digest_client
from promptframe.operators.inference import ClientModel, embed_text
from tests.support import CallLog, RecordingEmbedder, to_multiset


@dataclass(frozen=True)
class FailOnceModel:
    """Fake client that returns unique replies and fails the task once, after ``calls`` replies."""

    log: CallLog
    mark: Path
    calls: int

    async def __call__(self, request: ModelRequest) -> str:
        if len(self.log.entries()) == self.calls and not self.mark.exists():
            self.mark.touch()
            raise PermanentError("lost")
        self.log.add(reply := f"{request.prompt} {uuid.uuid4()}")
        return reply


def test_retried_task_repeats_only_unjournaled_calls(spark, tmp_path):
    log = CallLog(tmp_path / "calls")
    policy = CallPolicy(tasks=1, max_in_flight=1, journal_every=10)
    prompts_df = spark.range(0, 100, 1, 4).withColumn(
        "prompt", (F.col("id") % 3).cast("string")
    )
    model = ClientModel(FailOnceModel(log, tmp_path / "mark", calls=57), policy)
    replies_df = model.reply(prompts_df, F.col("prompt"), temperature=0.8)
    with pytest.raises(PythonException, match="lost"):
        replies_df.collect()

    # A DataFrame caches its execution failure, so rerun the task under a new query plan.
    retried_rows = replies_df.select("prompt", "reply").collect()
    assert all(row.reply.startswith(row.prompt) for row in retried_rows)
    assert sorted(row.reply for row in retried_rows) == sorted(
        log.entries()[:50] + log.entries()[57:]
    )
    assert to_multiset(replies_df.select("reply")) == to_multiset(
        (row.reply,) for row in retried_rows
    )
    assert len(log.entries()) == 107


def test_vectors_and_nulls_are_restored_from_journal(frame, tmp_path):
    texts_df = frame("text string", *zip([None, "", "?!", *map(str, range(40))]))
    embedder = RecordingEmbedder(8, log=CallLog(tmp_path / "calls"))
    embedded_df = embed_text(
        texts_df, "text", embedder, policy=CallPolicy(tasks=3, journal_every=4)
    )
    assert (
        to_multiset(embedded_df)
        == to_multiset(embedded_df)
        == to_multiset(embed_text(texts_df, "text", WordCountEmbedder(8)))
    )
    assert len(embedder.log.entries()) == 42
    assert embed_text(
        texts_df.limit(0), "text", embedder, policy=CallPolicy(journal_every=4)
    ).isEmpty()


def test_journal_entry_is_not_reused_for_different_requests(spark):
    random_text_udf = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    messages = F.array(
        F.struct(F.lit("user").alias("role"), F.col("text").alias("content"))
    )
    random_df = spark.range(0, 9, 1, 1).select(random_text_udf().alias("text"))
    replies_df = ClientModel(digest_client, CallPolicy(journal_every=2)).reply(
        random_df, messages
    )
    both_runs = replies_df.collect() + replies_df.collect()
    texts_df = spark.createDataFrame([(row.text,) for row in both_runs], "text string")
    assert len({row.text for row in both_runs}) == 18
    assert to_multiset(both_runs) == to_multiset(
        ClientModel(digest_client).reply(texts_df, messages)
    )


def test_journal_every_must_be_positive():
    with pytest.raises(ValueError, match="journal_every"):
        CallPolicy(journal_every=0)
