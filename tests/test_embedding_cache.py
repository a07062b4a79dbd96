"""Tests that the persistent cache embeds each distinct text once. All texts are synthetic."""

from dataclasses import dataclass, field

import pytest
from pyspark.errors import PythonException

from promptframe.models.base import PermanentError
from promptframe.models.calls import CallPolicy
from promptframe.models.lexical import WordCountEmbedder
from promptframe.operators.inference import embed_text
from promptframe.sources.embedding_cache import EmbeddingCache, model_id
from tests.support import CallLog, RecordingEmbedder, to_multiset

RECORD_FAILURES_POLICY = CallPolicy(backoff=0, on_failure="record")


@dataclass(frozen=True, kw_only=True)
class RejectingEmbedder(RecordingEmbedder):
    refuses: str = ""
    budget: int = 10**6
    settings: dict = field(default_factory=dict)

    async def embed(self, texts: list[str]) -> list:
        if self.refuses in texts or len(self.log.entries()) >= self.budget:
            raise PermanentError("refused")
        return await super().embed(texts)


def test_duplicate_texts_are_embedded_once_across_tasks_and_runs(
    spark, frame, namespace, tmp_path
):
    texts = ["red kite", "Red kite", "red kite ", "", "?!", None]
    df = frame("text string", *zip(texts * 20)).repartition(5)
    embedder = RecordingEmbedder(8, log=CallLog(tmp_path / "calls"))
    cache_table = f"{namespace}.cache"
    uncached_rows = to_multiset(embed_text(df, "text", WordCountEmbedder(8)))
    for expected_sent, expected_cached in ((5, 0), (0, 100)):
        result = EmbeddingCache(spark, cache_table).embed(df, "text", embedder)
        rows = result.rows.collect()
        assert to_multiset(row[:-1] for row in rows) == uncached_rows
        assert (result.sent, sum(row.cached for row in rows)) == (
            expected_sent,
            expected_cached,
        )
        assert sorted(embedder.log.entries()) == sorted(texts[:-1])


def test_cache_is_keyed_by_model_settings_and_excludes_failures(
    spark, frame, namespace, tmp_path
):
    df = frame("text string", ("a",), ("b",))
    call_log = CallLog(tmp_path / "calls")
    cache = EmbeddingCache(spark, f"{namespace}.cache")
    partial_result = cache.embed(
        df,
        "text",
        RejectingEmbedder(8, log=call_log, refuses="b"),
        policy=RECORD_FAILURES_POLICY,
    )
    outcomes_df = partial_result.rows.selectExpr(
        "text", "isnull(embeddings)", "isnull(error)"
    )
    assert to_multiset(outcomes_df) == to_multiset(
        [("a", False, True), ("b", True, False)]
    )

    retried_df = cache.embed(df, "text", RejectingEmbedder(8, log=call_log)).rows
    assert to_multiset(retried_df.select("text", "cached", "error")) == to_multiset(
        [("a", True, None), ("b", False, None)]
    )
    prefixed_embedder = RejectingEmbedder(
        8, log=call_log, settings={"prefix": "query: "}
    )
    assert cache.embed(df, "text", prefixed_embedder).sent == 2
    assert (
        len(
            {
                model_id(prefixed_embedder),
                *map(model_id, map(WordCountEmbedder, (8, 9))),
            }
        )
        == 3
    )


def test_failure_loses_only_the_uncommitted_batch(spark, frame, namespace, tmp_path):
    df = frame("text string", *zip(map(str, range(60))))
    call_log = CallLog(tmp_path / "calls")
    cache = EmbeddingCache(spark, f"{namespace}.cache")
    single_task_policy = CallPolicy(tasks=1)
    with pytest.raises(PythonException, match="refused"):
        limited_embedder = RejectingEmbedder(8, log=call_log, budget=1)
        cache.embed(
            df, "text", limited_embedder, policy=single_task_policy, texts_per_commit=30
        )
    embedded_count = len(call_log.entries())
    result = cache.embed(
        df, "text", RejectingEmbedder(8, log=call_log), texts_per_commit=20
    )
    assert 0 < embedded_count == 60 - result.sent < 60
    assert (
        result.rows.dropna(subset="embeddings").count() == len(call_log.entries()) == 60
    )
