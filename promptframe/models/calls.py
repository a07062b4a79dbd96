"""Make the model calls of one task, with bounded concurrency, rate, time and retries."""

import asyncio
import inspect
import math
import random
import threading
import time
from collections.abc import Awaitable, Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from typing import Any, Literal

from promptframe.models.base import OverloadedError, PermanentError
from promptframe.models.pacing import MAX_BACKOFF_SECONDS, AdaptiveRateLimiter

# Seconds that a blocking call may stay open after its timeout before its lane is written off.
STUCK_AFTER = 600.0


class ModelCallError(RuntimeError):
    """A call failed on every try and the policy says to stop."""


class StuckClientError(RuntimeError):
    """A blocking call does not end, so its place among the calls in flight is lost."""


@dataclass(frozen=True)
class CallPolicy:
    """How hard a job may press a model service, and what happens when a call keeps failing.

    Attributes:
        max_attempts: Tries per call. One that an overloaded service refuses does not count.
        timeout: Seconds after which a try is given up.
        backoff: Longest pause in seconds before the second try; it doubles with each further one.
        max_in_flight: Calls that one task has open at a time.
        tasks: Spread the rows over this many tasks, so that the service sees at most
            ``tasks * max_in_flight`` calls at once. None keeps the input's partitions.
        on_failure: 'raise' stops the job at a lasting failure; 'record' notes it in that row.
        patience: Seconds for which a call that is refused as one too many is offered again. If
            nothing is admitted for about twice as long, a task fails its other rows uncalled.
        journal_every: A task stores its replies after this many rows, so that it repeats at most so
            many calls if it is run again. None keeps no journal.
    """

    max_attempts: int = 3
    timeout: float = 120.0
    backoff: float = 1.0
    max_in_flight: int = 8
    tasks: int | None = None
    on_failure: Literal["raise", "record"] = "raise"
    patience: float = 600.0
    journal_every: int | None = None

    def __post_init__(self) -> None:
        if min(self.max_attempts, self.max_in_flight) < 1 or self.timeout <= 0:
            raise ValueError("max_attempts, max_in_flight and timeout must be positive")
        if self.journal_every is not None and self.journal_every < 1:
            raise ValueError("journal_every must be positive or None")
        if self.on_failure not in ("raise", "record"):
            raise ValueError(
                f"on_failure must be 'raise' or 'record', not {self.on_failure!r}"
            )


AsyncCall = Callable[[Any, int], Awaitable[Any]]
"""Takes an input and the number of the try, from 1."""


@dataclass
class CallOutcome:
    """A call's ``result`` or lasting ``error``, and how often the service had no room for it."""

    result: Any = None
    error: str | None = None
    refusals: int = 0


class ModelCaller:
    """Makes one task's calls, and keeps what it has learned of the service from batch to batch."""

    def __init__(self, policy: CallPolicy):
        self.policy = policy
        self.pacer = AdaptiveRateLimiter()
        self._lanes = policy.max_in_flight
        self._given_up_in_a_row = 0

    def call_all(self, call: AsyncCall, inputs: Sequence[Any]) -> list[CallOutcome]:
        """Make a call for every input that is not None, and return an outcome for each input.

        A blocking call that never ends fails its own row and takes one lane out of use.

        Raises:
            StuckClientError: If that has happened to every lane and calls remain.
        """
        outcomes = [CallOutcome() for _ in inputs]
        waiting = (pair for pair in zip(inputs, outcomes) if pair[0] is not None)

        async def lane() -> None:
            for value, outcome in waiting:
                if isinstance(
                    await self._settle(call, value, outcome), StuckClientError
                ):
                    self._lanes -= 1
                    return

        async def all_lanes() -> None:
            await asyncio.gather(*(lane() for _ in range(self._lanes)))

        asyncio.run(all_lanes())
        if next(waiting, None):
            raise StuckClientError("Every call in flight hangs")
        return outcomes

    async def _settle(
        self, call: AsyncCall, value: Any, outcome: CallOutcome
    ) -> Exception | None:
        """Fill in ``outcome``, and return the lasting failure if there is one."""
        policy = self.policy
        for attempt in range(1, policy.max_attempts + 1):
            if attempt > 1:
                await asyncio.sleep(
                    random.uniform(0, policy.backoff * 2 ** (attempt - 2))
                )
            try:
                outcome.result = await self._when_admitted(
                    call, value, attempt, outcome
                )
                return None
            except Exception as error:
                failure = error
            if isinstance(failure, PermanentError | OverloadedError | StuckClientError):
                break
        outcome.error = f"{failure!r} on try {attempt}"
        if policy.on_failure == "raise":
            raise ModelCallError(outcome.error) from failure
        return failure

    async def _when_admitted(
        self, call: AsyncCall, value: Any, attempt: int, outcome: CallOutcome
    ) -> Any:
        """Offer one try at the pacer's rate until the service takes it or patience runs out."""
        pacer, deadline = self.pacer, math.inf
        while True:
            if self._given_up_in_a_row > self.policy.max_in_flight:
                raise PermanentError("The service admits no calls")
            if delay := pacer.acquire(sent_at := time.monotonic()):
                if (
                    min(
                        deadline - sent_at,
                        max(self.policy.patience, MAX_BACKOFF_SECONDS),
                    )
                    < delay
                ):
                    self._given_up_in_a_row += 1
                    raise PermanentError("The service has no room for the call in time")
                await asyncio.sleep(delay)
                continue
            try:
                async with asyncio.timeout(self.policy.timeout):
                    result = await call(value, attempt)
            except OverloadedError as refusal:
                now = time.monotonic()
                pacer.refused(
                    sent_at, now, refusal.retry_after, repeat=outcome.refusals > 0
                )
                outcome.refusals += 1
                deadline = min(deadline, now + self.policy.patience)
                if now >= deadline:
                    self._given_up_in_a_row += 1
                    raise
                # A request that is refused again and again stands back for the others.
                rest = random.uniform(0, pacer.pause(outcome.refusals - 1))
                await asyncio.sleep(min(rest, deadline - now))
            else:
                pacer.admitted()
                self._given_up_in_a_row = 0
                return result


def as_async(function: Callable[[Any], Any]) -> Callable[[Any], Awaitable[Any]]:
    """Return an ``async`` function as it is, and make a blocking one run on its own thread.

    A thread cannot be cancelled. A blocking call that times out counts as failed, but keeps its
    place among the calls in flight until it ends, so a slow service is never sent more.
    """
    if inspect.iscoroutinefunction(function) or inspect.iscoroutinefunction(
        function.__call__
    ):
        return function

    async def on_thread(argument: Any) -> Any:
        outcome: Future = Future()
        outcome.set_running_or_notify_cancel()

        def run() -> None:
            try:
                outcome.set_result(function(argument))
            except Exception as error:
                outcome.set_exception(error)

        threading.Thread(target=run, daemon=True).start()
        ended = asyncio.wrap_future(outcome)
        try:
            return await asyncio.shield(ended)
        except asyncio.CancelledError:
            await asyncio.wait([ended], timeout=STUCK_AFTER)
            if not ended.done():
                raise StuckClientError(
                    "A blocking client ignores its timeout"
                ) from None
            ended.exception()
            raise

    return on_thread
