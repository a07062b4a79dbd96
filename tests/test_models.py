"""Test the call policy, clients and embedders. Prompts, replies and tokens are synthetic."""

import asyncio
import hashlib
import io
import json
import threading
import time
from email.utils import formatdate
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from promptframe.functions.prompts import chat_messages
from promptframe.models import calls, hosted
from promptframe.models.base import OverloadedError, PermanentError, ModelRequest
from promptframe.models.calls import ModelCaller, CallPolicy, ModelCallError, as_async
from promptframe.models.lexical import WordCountEmbedder
from promptframe.operators.inference import ClientModel, RecordedModel, embed_text
from tests.support import CallLog, RecordingEmbedder, to_multiset

RECORD_FAILURES_POLICY = CallPolicy(backoff=0, on_failure="record")


def call_all(call, inputs, policy):
    outcomes = ModelCaller(policy).call_all(call, inputs)
    return [outcome.result for outcome in outcomes], [
        outcome.error for outcome in outcomes
    ]


def test_retries_are_bounded_and_failures_are_isolated():
    attempted_inputs = []

    async def call(succeeds_on, attempt):
        attempted_inputs.append(succeeds_on)
        if attempt < succeeds_on:
            raise OSError("down")
        return attempt

    results, errors = call_all(call, [1, 3, None, 4], RECORD_FAILURES_POLICY)
    assert results == [1, 3, None, None]
    assert errors == [None, None, None, "OSError('down') on try 3"]
    assert sorted(attempted_inputs) == [1, 3, 3, 3, 4, 4, 4]


def test_permanent_error_raises_without_retry():
    async def call(value, attempt):
        raise PermanentError("refused")

    with pytest.raises(ModelCallError, match="refused.* on try 1"):
        call_all(call, ["x"], CallPolicy())


def test_concurrency_is_limited_to_max_in_flight():
    in_flight, in_flight_counts = set(), []

    async def call(value, attempt):
        in_flight.add(value)
        in_flight_counts.append(len(in_flight))
        await asyncio.sleep(0.001)
        in_flight.remove(value)

    call_all(call, range(50), CallPolicy(max_in_flight=3))
    assert max(in_flight_counts) == 3


def test_timed_out_blocking_calls_count_toward_concurrency_limit():
    in_flight, in_flight_counts = [], []

    def client(seconds):
        in_flight.append(seconds)
        in_flight_counts.append(len(in_flight))
        time.sleep(seconds)
        return in_flight.pop()

    async_client = as_async(client)
    policy = CallPolicy(2, timeout=0.2, backoff=0, max_in_flight=2, on_failure="record")
    _, errors = call_all(
        lambda value, attempt: async_client(value), [0.6] * 4 + [0], policy
    )
    assert max(in_flight_counts) == 2 and not in_flight
    assert errors == ["TimeoutError() on try 2"] * 4 + [None]


def test_hung_call_fails_only_its_row_until_all_workers_are_stuck(monkeypatch):
    monkeypatch.setattr(calls, "STUCK_AFTER", 0.1)
    release_event = threading.Event()
    async_client = as_async(release_event.wait)
    caller = ModelCaller(CallPolicy(timeout=0.5, max_in_flight=2, on_failure="record"))
    outcomes = caller.call_all(
        lambda value, attempt: async_client(value), [0, 60, 0, 0]
    )
    assert [outcome.result for outcome in outcomes] == [False, None, False, False]
    assert "ignores its timeout" in outcomes[1].error
    with pytest.raises(calls.StuckClientError):
        caller.call_all(lambda value, attempt: async_client(value), [60, 0])
    release_event.set()


@pytest.mark.parametrize(
    "settings", [{"max_attempts": 0}, {"timeout": 0}, {"on_failure": "skip"}]
)
def test_policy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        CallPolicy(**settings)


def test_each_prompt_is_sent_once_despite_downstream_filter(frame, tmp_path):
    log = CallLog(tmp_path / "calls")
    df = frame("id int, text string", (1, "a"), (2, None))
    replies = ClientModel(log.client).reply(
        df, chat_messages("S", F.col("text")), 0.5, 9
    )
    assert to_multiset(replies.filter("reply IS NOT NULL")) == to_multiset(
        [(1, "a", hashlib.md5(b"S|a|0.5|9").hexdigest(), None)]
    )
    messages = [{"role": "system", "content": "S"}, {"role": "user", "content": "a"}]
    assert log.entries() == [
        ModelRequest(messages, 0.5, 9, 1, CallPolicy().timeout)._asdict()
    ]


def test_persistent_failure_is_raised_or_recorded(frame):
    df = frame("text string", ("good",), ("bad",))

    def client(request):
        return "ok" if request.prompt == "good" else None

    with pytest.raises(PythonException, match="instead of text"):
        ClientModel(client, CallPolicy(backoff=0)).reply(df, F.col("text")).collect()
    recorded = ClientModel(client, RECORD_FAILURES_POLICY).reply(df, F.col("text"))
    assert to_multiset(recorded.select("reply", F.isnull("error"))) == to_multiset(
        [("ok", True), (None, False)]
    )


def test_policy_tasks_sets_partition_count(frame):
    model = ClientModel(lambda request: "", CallPolicy(tasks=3))
    assert (
        model.reply(frame("text string", ("a",)), F.col("text")).rdd.getNumPartitions()
        == 3
    )


def test_recorded_model_distinguishes_null_from_missing_reply(frame):
    model = RecordedModel(
        frame("id int, reply string", (1, "r"), (2, None), (4, "r")), on=["id"]
    )
    df = frame("id int, text string", (1, "a"), (2, "b"), (3, "c"), (4, None))
    replies = model.reply(df, F.col("text")).select("id", "reply", F.isnotnull("error"))
    assert to_multiset(replies) == to_multiset(
        [(1, "r", False), (2, None, False), (3, None, True), (4, None, False)]
    )


def test_embedding_skips_nulls_and_deduplicates_texts(frame, tmp_path):
    embedder = RecordingEmbedder(dimension=4, log=CallLog(tmp_path / "calls"))
    df = frame("text string", ("b A a",), (None,), ("b A a",), ("é",)).coalesce(1)
    vectors = [row.embeddings for row in embed_text(df, "text", embedder).collect()]
    assert [vector and sum(vector) for vector in vectors] == [3, None, 3, None]
    assert embedder.log.entries() == ["b A a", "é"]
    assert (
        embed_text(frame("text string", (None,)), "text", embedder).first().embeddings
        is None
    )


def test_rejected_text_does_not_fail_rest_of_batch(frame):
    class RejectingEmbedder(WordCountEmbedder):
        def embed(self, texts):
            if "bad" in texts:
                raise PermanentError("refused")
            return [[len(text)] for text in texts]

    df = frame("text string", ("a",), ("bad",), ("cc",)).coalesce(1)
    embedded = embed_text(
        df, "text", RejectingEmbedder(dimension=1), policy=RECORD_FAILURES_POLICY
    )
    expected_error = "PermanentError('refused') on try 1"
    assert to_multiset(embedded) == to_multiset(
        [("a", [1], None), ("bad", None, expected_error), ("cc", [2], None)]
    )


def test_vectors_with_wrong_dimension_are_rejected(frame):
    class WrongDimensionEmbedder(WordCountEmbedder):
        def embed(self, texts):
            return [[1.0] for _ in texts]

    with pytest.raises(PythonException, match="vectors of length 768"):
        embed_text(
            frame("text string", ("a",)), "text", WrongDimensionEmbedder()
        ).collect()


@pytest.fixture
def service(monkeypatch):
    """Stub ``urlopen`` to reply with ``response`` and record the request body in ``sent``."""

    def fake_urlopen(request, timeout):
        fake_urlopen.sent, fake_urlopen.headers = (
            json.loads(request.data),
            request.headers,
        )
        fake_urlopen.timeout = timeout
        if isinstance(fake_urlopen.response, int):
            raise HTTPError(
                request.full_url, fake_urlopen.response, "no", fake_urlopen.extra, None
            )
        return io.StringIO(json.dumps(fake_urlopen.response))

    fake_urlopen.extra = {}
    monkeypatch.setattr(hosted.http, "urlopen", fake_urlopen)
    return fake_urlopen


# The URL and credential are dummy test values.
ENDPOINT = hosted.Endpoint(
    "https://models.invalid/v1", lambda: {"Authorization": "made-up"}
)


def test_hosted_client_supports_completion_and_chat_formats(service):
    client = hosted.HostedClient(ENDPOINT, "m")
    service.response = {"candidates": [{"text": "first"}, {"text": "second"}]}
    assert client(ModelRequest("p", temperature=0.0)) == "first"
    assert service.sent == {"model": "m", "prompt": "p", "temperature": 0.0}
    assert service.headers["Authorization"] == "made-up"

    service.response, messages = {"message": "hello"}, [
        {"role": "user", "content": "hi"}
    ]
    assert client(ModelRequest(messages, max_tokens=5)) == "hello"
    assert service.sent == {"model": "m", "messages": messages, "max_tokens": 5}


def test_service_embedder_sends_single_text_and_forwards_timeout(service):
    service.response = {"embeddings": [1, 2]}
    assert hosted.ServiceEmbedder(ENDPOINT.post, "e", 2).embed(["a"], timeout=3) == [
        [1, 2]
    ]
    assert (service.sent, service.timeout) == ({"text": "a"}, 3)


def test_hosted_embedder_sends_a_batch(service):
    service.response = {"embeddings": [[1], [2]]}
    assert hosted.HostedEmbedder(ENDPOINT, "e", 1).embed(["a", "b"]) == [[1], [2]]
    assert service.sent == {"model": "e", "text": ["a", "b"]}


@pytest.mark.parametrize(
    ("status", "error"),
    [(400, PermanentError), (408, HTTPError), (500, HTTPError)]
    + [(status, OverloadedError) for status in (429, 503, 504)],
)
def test_only_transient_http_errors_are_retryable(service, status, error):
    service.response = status
    with pytest.raises(error):
        ENDPOINT.post({})


def test_retry_after_is_parsed_as_seconds_or_http_date(service):
    def get_retry_after(header):
        service.response, service.extra = 429, {"Retry-After": header}
        with pytest.raises(OverloadedError) as exc_info:
            ENDPOINT.post({})
        return exc_info.value.retry_after

    assert list(map(get_retry_after, ["7", "0.25", "-1", "soon", "inf"])) == [
        7,
        0.25,
        0,
        None,
        None,
    ]
    assert get_retry_after(formatdate(time.time() + 90, usegmt=True)) == pytest.approx(
        90, abs=5
    )
