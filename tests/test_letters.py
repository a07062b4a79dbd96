"""Test vocabulary building and letter generation. All names, prompts and replies are synthetic."""

import hashlib
import json
import re
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException

from promptframe.models.base import PermanentError
from promptframe.models.calls import CallPolicy
from promptframe.operators import repetition
from promptframe.operators.inference import ClientModel
from promptframe.plans import letters, vocabulary
from promptframe.queries import letters as queries
from promptframe.queries.vocabulary import (
    BUILD_NAME_VOCABULARY_SQL,
    BUILD_TOPIC_VOCABULARY_SQL,
    GENERATE_VOCABULARY_SQL,
)
from promptframe.sources.batch_tables import BatchTable
from promptframe.sources.catalog import SchemaMismatchError
from promptframe.sources.datasets import SCHEMAS, read_dataset
from promptframe.workspace import materialize
from tests.support import (
    CallLog,
    assert_proportional_sample,
    to_multiset,
    run_duckdb,
    get_physical_plan,
)

SYSTEM_PROMPT = "Write a kind wish letter."
USER_PROMPT = "Child's name: {} Christmas present category: {}"
CHAT_REQUEST_TEMPLATE = f"{SYSTEM_PROMPT}|{USER_PROMPT}|0.8|1500"
COMPLETION_REQUEST_TEMPLATE = (
    f"[INST] <<SYS>>\n{SYSTEM_PROMPT}\n<</SYS>>\n{USER_PROMPT} [/INST]\n|0.8|1500"
)


def fetch_last_column(data_dir, sql):
    return [row[-1] for row in run_duckdb(data_dir, sql).fetchall()]


def assert_letters_match(result, request_template, names, themes, expected_count):
    row_ids, sampled_names, sampled_themes, texts = zip(*result.collect())
    assert sorted(row_ids) == list(range(expected_count))
    assert_proportional_sample(
        sampled_names, [name for name in names if name is not None]
    )
    assert_proportional_sample(
        sampled_themes, [theme for theme in themes if theme is not None]
    )
    requests = (
        request_template.format(*pair) for pair in zip(sampled_names, sampled_themes)
    )
    assert texts == tuple(
        hashlib.md5(request.encode()).hexdigest() for request in requests
    )


@pytest.mark.parametrize(
    ("query", "layout"),
    [
        (queries.generate_letters_chat, CHAT_REQUEST_TEMPLATE),
        (queries.generate_letters_completion, COMPLETION_REQUEST_TEMPLATE),
    ],
    ids=["chat", "completion"],
)
def test_letters_use_proportionally_sampled_names_and_themes(
    spark, any_data, query, layout
):
    names, themes = (
        fetch_last_column(any_data, f"FROM {table}")
        for table in ("kid_names", "gift_topics")
    )
    assert_letters_match(query(spark, any_data), layout, names, themes, 10 * len(names))


def test_letters_from_replies_sample_from_parsed_lists(spark, any_data):
    names = fetch_last_column(any_data, BUILD_NAME_VOCABULARY_SQL)
    themes = fetch_last_column(any_data, BUILD_TOPIC_VOCABULARY_SQL)
    result = queries.generate_letters_from_replies(spark, any_data)
    assert_letters_match(result, CHAT_REQUEST_TEMPLATE, names, themes, len(names))


def test_rerun_overwrites_tables_and_reads_do_not_call_model(
    spark, small_data, namespace, tmp_path
):
    log = CallLog(tmp_path / "calls")
    replies = read_dataset(spark, small_data, "list_replies")
    letters.generate_letters_from_list_replies(
        replies, ClientModel(log.client), namespace, seed=1, n=5
    )
    names = to_multiset(spark.table(f"{namespace}.names"))
    stored = letters.generate_letters_from_list_replies(
        replies, ClientModel(log.client), namespace, seed=2, n=3
    )
    assert len(stored.collect()) == len(stored.collect()) == 3
    assert len(log.entries()) == 8
    assert to_multiset(spark.table(f"{namespace}.names")) == names
    with pytest.raises(SchemaMismatchError):
        vocabulary.store_themes(replies, f"{namespace}.names")


def test_letters_from_prompts_sample_from_generated_lists(spark, any_data):
    names, themes = (
        fetch_last_column(
            any_data, f"FROM ({GENERATE_VOCABULARY_SQL}) WHERE kind = '{kind}'"
        )
        for kind in ("names", "topics")
    )
    result = queries.generate_letters_from_prompts(spark, any_data)
    assert_letters_match(result, CHAT_REQUEST_TEMPLATE, names, themes, 10 * len(names))


def test_failed_list_prompt_is_recorded(spark, frame, namespace):
    def client(request):
        if request.prompt[-1]["content"] == "bad":
            raise PermanentError("refused")
        return "1. Ann"

    model = ClientModel(client, CallPolicy(on_failure="record"))
    prompts = frame("kind string, prompt string", ("names", "good"), ("topics", "bad"))
    assert (
        vocabulary.generate_vocabulary(prompts, model, f"{namespace}.words").count()
        == 1
    )
    with pytest.raises(ValueError, match="is empty"):
        letters.generate_letters_from_list_prompts(
            prompts, model, namespace, seed=1, n=1
        )
    for table in ("words_calls", "list_calls"):
        failed = spark.table(f"{namespace}.{table}").filter("error LIKE '%refused%'")
        assert to_multiset(failed.select("prompt")) == to_multiset([("bad",)])


def test_resume_does_not_cap_the_number_of_commit_batches(
    spark, frame, namespace, monkeypatch
):
    mock_append = Mock()
    monkeypatch.setattr(BatchTable, "append", mock_append)
    requests = spark.range(140).selectExpr(
        "id AS request_id", "'Ann' name", "'Kites' gift_list"
    )
    calls = frame(SCHEMAS["letter_calls"])
    model = ClientModel(str)
    letters.resume_generation(
        requests, calls, model, f"{namespace}.t", calls_per_commit=2
    )
    assert mock_append.call_count == 70
    assert re.search(
        r"PartitionFilters: \[.*= 69\)",
        get_physical_plan(mock_append.call_args.args[0]),
    )


def test_all_null_vocabulary_is_rejected(frame, namespace):
    names = frame("v string", (None,))
    themes = frame("v string", ("Kites",))
    with pytest.raises(ValueError, match="is empty"):
        letters.generate_letters(
            names, themes, ClientModel(str), f"{namespace}.t", n=1, seed=1
        )


def test_resume_calls_model_once_per_missing_letter(spark, frame, namespace, tmp_path):
    table_name = f"{namespace}.letters"
    log = CallLog(tmp_path / "calls")
    request_rows = [(i, f"Kid{i}" if i else None, "Kites") for i in range(12)]
    requests = frame("request_id bigint, name string, gift_list string", *request_rows)
    body = json.dumps({"candidates": [{"text": "paid for"}]})
    calls = frame(SCHEMAS["letter_calls"], (1, "completion", 1, 200, 5, body, None))

    async def failing_client(request):
        if len(log.entries()) >= 6:
            raise PermanentError("outage")
        return await log.client(request)

    def resume(model):
        return letters.resume_generation(
            requests, calls, model, table_name, calls_per_commit=3
        )

    with pytest.raises(PythonException, match="outage"):
        resume(ClientModel(failing_client, CallPolicy(tasks=1)))
    committed_count = (
        BatchTable(spark, table_name).read().filter("origin = 'new'").count()
    )
    assert 0 < committed_count <= 6
    assert (
        resume(ClientModel(failing_client, CallPolicy(on_failure="record"))).count()
        == 2 + committed_count
    )

    result = resume(ClientModel(log.client))
    expected_origins = ["skipped", "kept", *["new"] * 10]
    assert to_multiset(result.select("request_id", "origin")) == to_multiset(
        enumerate(expected_origins)
    )
    assert to_multiset(resume(ClientModel(log.client))) == to_multiset(result)
    assert len(log.entries()) == 6 + (10 - committed_count)


def test_top_up_repeats_only_prompts_below_target_count(frame, tmp_path):
    log = CallLog(tmp_path / "calls")

    def client(request):
        count = int(request.prompt[-1]["content"])
        log.add(count)
        return "\n".join(f"{i}. Theme {i}" for i in range(count))

    prompts = frame(
        "kind string, prompt string", ("topics", "25"), *[("topics", "2")] * 2
    )
    result = vocabulary.top_up_vocabulary(prompts, ClientModel(client), max_rounds=3)
    assert to_multiset(result.groupBy("prompt").count()) == to_multiset(
        [("25", 20), ("2", 2)]
    )
    assert sorted(log.entries()) == [2, 2, 2, 25]


def test_replaying_skewed_log_needs_few_materializations(frame, monkeypatch):
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(repetition, "materialize", materialize_spy)
    messages = {0: None, 40: "1. Bo\n2. Ann", 41: "1. Cy", 700: "1. Di, , Bo"}
    start = datetime(2025, 11, 1, tzinfo=UTC)
    log_rows = [
        (-i, "names", "p", messages.get(i, "1. Ann"), start + timedelta(seconds=i))
        for i in range(1000)
    ]
    replies = frame(SCHEMAS["list_replies"], *log_rows)
    result = vocabulary.top_up_vocabulary(
        replies, vocabulary.replay_logged_lists(replies), None
    )
    expected = [(0, "Ann", 2), (1, "Bo", 41), (2, "Cy", 42), (3, "Di", 701)]
    assert to_multiset(result.drop("kind", "prompt")) == to_multiset(expected)
    assert materialize_spy.call_count < 20
