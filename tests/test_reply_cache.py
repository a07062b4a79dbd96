"""Tests that CachedModel calls the model once per distinct request. All prompts are synthetic."""

from dataclasses import replace

from pyspark.sql import functions as F

from promptframe.models.offline import digest_client
from promptframe.operators.inference import ClientModel, RecordedModel
from promptframe.sources.reply_cache import CachedModel
from tests.support import CallLog, to_multiset


def test_duplicate_prompts_call_model_once_across_tasks_and_runs(
    frame, namespace, tmp_path
):
    prompts = ["count kites", "Count kites", "count kites ", "", None]
    log = CallLog(tmp_path / "l")
    df = frame(
        "prompt string, request int", *zip(prompts * 20, range(100))
    ).repartition(5)
    uncached = to_multiset(
        ClientModel(digest_client).reply(df, F.col("prompt"), 0.0, 50)
    )
    for expected_hits in (0, 80):
        model = CachedModel(ClientModel(log.client), "m", f"{namespace}.cache")
        result = model.reply(df, F.col("prompt"), 0.0, 50).collect()
        assert to_multiset(row[:-1] for row in result) == uncached
        assert sum(row.cached for row in result) == expected_hits
        assert sorted(entry["prompt"] for entry in log.entries()) == sorted(
            prompts[:-1]
        )


def test_cache_key_includes_model_name_settings_and_prompt_format(
    frame, namespace, tmp_path
):
    log = CallLog(tmp_path / "calls")
    text = F.col("prompt")
    df = frame(
        "prompt string, heat double", ("a", 0.0), ("a", 0.5), ("a", None), ("a", 0.5)
    )
    model = CachedModel(ClientModel(log.client), "m", f"{namespace}.cache")
    chat = F.array(F.struct(F.lit("user").alias("role"), text.alias("content")))
    cases = [(model, text, 9), (model, text, None), (replace(model, name="n"), text, 9)]
    for case_number, (case_model, prompt, max_tokens) in enumerate(
        [*cases, (model, chat, 9)], 1
    ):
        expected_df = ClientModel(digest_client).reply(
            df, prompt, F.col("heat"), max_tokens
        )
        assert to_multiset(
            case_model.reply(df, prompt, F.col("heat"), max_tokens).drop("cached")
        ) == to_multiset(expected_df)
        assert len(log.entries()) == 3 * case_number


def test_vary_by_caches_replies_separately_and_failures_are_retried(frame, namespace):
    df = frame("id int, prompt string", (1, "a"), (2, "a"), (2, "a"))

    def run(*replies):
        recorded_model = RecordedModel(
            frame("id int, reply string", *replies), on=["id"]
        )
        model = CachedModel(recorded_model, "m", f"{namespace}.cache", vary_by=["id"])
        return to_multiset(
            model.reply(df, F.col("prompt"), 0.8).select("id", "reply", "cached")
        )

    assert run((1, "one")) == to_multiset([(1, "one", False), *[(2, None, False)] * 2])
    assert run((1, "new"), (2, "two")) == to_multiset(
        [(1, "one", True), *[(2, "two", False)] * 2]
    )
