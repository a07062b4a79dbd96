"""Test adaptive rate limiting against an overloaded service. All prompts are synthetic."""

import hashlib
import heapq
import time
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from promptframe.models.base import OverloadedError, ModelRequest
from promptframe.models.calls import ModelCaller, CallPolicy, ModelCallError
from promptframe.models.offline import RateLimitedClient
from promptframe.models.pacing import AdaptiveRateLimiter
from promptframe.operators.inference import ClientModel
from promptframe.queries import letters as queries
from promptframe.queries.sql_fragments import LETTER_PROMPT
from promptframe.session import session_settings
from tests.support import assert_matches_sql


def simulate_rate_limited_traffic(
    num_tasks: int, quota_at, duration_seconds: float, names_wait: bool
) -> tuple[list, int]:
    """Simulate tasks sharing a per-second quota on a virtual clock.

    If ``names_wait`` is true, rejections include a Retry-After delay. Returns the
    ``(time, task)`` pairs of accepted requests and the number of rejections.
    """
    limiters = [AdaptiveRateLimiter() for _ in range(num_tasks)]
    sliding_window = deque()
    accepted = []
    rejections = 0
    event_queue = [(task / 1000, task) for task in range(num_tasks)]
    while event_queue[0][0] < duration_seconds:
        now, task = event_queue[0]
        while sliding_window and sliding_window[0] <= now - 1:
            sliding_window.popleft()
        if not (delay := limiters[task].acquire(now)):
            if len(sliding_window) < quota_at(now):
                sliding_window.append(now)
                accepted.append((now, task))
                limiters[task].admitted()
            else:
                rejections += 1
                limiters[task].refused(
                    now, now, sliding_window[0] + 1 - now if names_wait else None
                )
        heapq.heapreplace(event_queue, (now + max(delay, 0.001), task))
    return accepted, rejections


@pytest.mark.parametrize("names_wait", [True, False])
@pytest.mark.parametrize(("tasks", "quota"), [(1, 5), (1, 200), (16, 200)])
def test_tasks_use_most_of_shared_quota_with_few_rejections(tasks, quota, names_wait):
    accepted, rejections = simulate_rate_limited_traffic(
        tasks, lambda now: quota, 300, names_wait
    )
    assert len(accepted) >= 0.75 * quota * 300
    assert rejections <= 0.1 * len(accepted)
    assert (
        min(Counter(task for _, task in accepted).values())
        >= 0.1 * len(accepted) / tasks
    )


def test_rate_recovers_after_throttling_and_outage():
    def quota_at(now):
        return 20 if now < 60 else 0 if 200 <= now < 300 else 400

    accepted, _ = simulate_rate_limited_traffic(1, quota_at, 400, names_wait=False)
    for start in (180, 380):
        assert sum(start <= now < start + 20 for now, _ in accepted) >= 0.7 * 400 * 20


def test_no_call_is_made_before_retry_after_elapses():
    call_times = []

    async def call(value, attempt):
        call_times.append(time.monotonic())
        if len(call_times) == 3:
            raise OverloadedError(429, retry_after=0.3)
        return attempt

    outcomes = ModelCaller(CallPolicy(max_attempts=1)).call_all(call, range(10))
    assert min(call_times[3:]) - call_times[2] >= 0.3
    assert [(outcome.result, outcome.refusals) for outcome in outcomes[1:3]] == [
        (1, 0),
        (1, 1),
    ]


def test_all_calls_succeed_under_rate_limit():
    client = RateLimitedClient(quota=40, window=0.02)
    outcomes = ModelCaller(CallPolicy()).call_all(
        lambda n, _: client(ModelRequest(str(n))), range(3000)
    )
    digests = [hashlib.md5(f"{n}||".encode()).hexdigest() for n in range(3000)]
    assert [outcome.result for outcome in outcomes] == digests
    assert 0 < sum(outcome.refusals for outcome in outcomes) == client.refusals <= 300


def test_fails_in_bounded_time_when_service_rejects_all_requests():
    client = RateLimitedClient(quota=0)
    start_time = time.monotonic()
    caller = ModelCaller(CallPolicy(on_failure="record", patience=0.2))
    outcomes = caller.call_all(
        lambda prompt, _: client(ModelRequest(prompt)), ["p"] * 5000
    )
    assert all(outcome.error for outcome in outcomes)
    assert client.refusals < 100 and time.monotonic() - start_time < 20
    with pytest.raises(ModelCallError):
        ModelCaller(CallPolicy(patience=0.1)).call_all(
            lambda prompt, _: client(ModelRequest(prompt)), ["p"]
        )


def test_persistently_rejected_request_does_not_fail_others():
    async def call(value, attempt):
        if value == "too long":
            raise OverloadedError(504)
        return value

    caller = ModelCaller(CallPolicy(on_failure="record", patience=0.3))
    for batch in (["a", "too long", "b"], ["too long"], ["c"] * 30):
        results = [outcome.result for outcome in caller.call_all(call, batch)]
        assert results == [None if value == "too long" else value for value in batch]


def test_task_reuses_client_and_rate_limiter_across_batches(spark):
    model = ClientModel(
        RateLimitedClient(quota=20), CallPolicy(tasks=1), count_refusals=True
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        replies = model.reply(spark.range(1000), F.col("id").cast("string"))
        reply_count, rejections = replies.agg(
            F.count("reply"), F.sum("refusals")
        ).first()
    assert reply_count == 1000 and 0 < rejections <= 70


def test_all_letters_are_generated_under_rate_limit(spark, large_data):
    stored = queries.generate_letters_under_quota(spark, large_data)
    sql = f"SELECT request_id, md5({LETTER_PROMPT} || '|0.8|1500') AS letters FROM letter_requests"
    assert_matches_sql(stored.drop("refusals"), large_data, sql)
    letter_count, rejections = stored.agg(F.count("letters"), F.sum("refusals")).first()
    assert 0 < rejections <= 0.05 * letter_count
    assert stored.filter("letters IS NULL AND NOT refusals <=> 0").isEmpty()
