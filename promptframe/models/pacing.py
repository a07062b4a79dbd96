"""Adaptive client-side rate limiting for services whose quota is unknown.

Calls draw from a token bucket, which is unlimited until the service first throttles one. Throttling
pauses all calls and cuts the rate to 85% of the observed throughput, and each accepted call raises
it by 0.25%. Recovering from a cut takes about 60 accepted calls, which bounds the fraction of
throttled calls for any quota. As in TCP congestion control, tasks that share a quota need no
coordination.
"""

import math
from dataclasses import dataclass

RATE_DECREASE_FACTOR = 0.85
RATE_GROWTH = 0.0025
# Additive increase in calls per second for each accepted call, so that a very slow task catches up.
RATE_STEP = 0.002
MIN_RATE = 0.05
BURST_WINDOW_SECONDS = 0.01
MIN_BACKOFF_SECONDS = 0.01
MAX_BACKOFF_SECONDS = 60.0


@dataclass
class AdaptiveRateLimiter:
    """A per-task token bucket. All times are in seconds on the same monotonic clock."""

    rate: float = math.inf
    _tokens: float = 1.0
    _refilled_at: float = -math.inf
    _resumes_at: float = -math.inf
    _refused_at: float = -math.inf
    _refusals_in_a_row: int = 0
    _admitted: int = 0
    _counting_since: float = math.inf

    def acquire(self, now: float) -> float:
        """Consume a token and return 0, or return the seconds to wait before trying again."""
        if now < self._resumes_at:
            return self._resumes_at - now
        if self.rate < math.inf:
            new_tokens = (now - self._refilled_at) * self.rate
            self._tokens = min(
                self._tokens + new_tokens, 1 + self.rate * BURST_WINDOW_SECONDS
            )
            self._refilled_at = now
            if self._tokens < 1:
                return (1 - self._tokens) / self.rate
            self._tokens -= 1
        self._counting_since = min(self._counting_since, now)
        return 0.0

    def admitted(self) -> None:
        """Record an accepted call and increase the rate."""
        self._refusals_in_a_row = 0
        self._admitted += 1
        self.rate += self.rate * RATE_GROWTH + RATE_STEP

    def refused(
        self,
        sent_at: float,
        now: float,
        retry_after: float | None = None,
        repeat: bool = False,
    ) -> None:
        """Record a throttled call and pause for at least ``retry_after`` seconds.

        Calls already in flight at the last throttling event carry no new information, so they do
        not cut the rate. Neither does a ``repeat`` rejection of the same request, since the request
        itself may be the cause. While no calls are accepted, the backoff doubles but the rate is
        not cut further, so it is still accurate when an outage ends.
        """
        delay = retry_after or 0.0
        if sent_at > self._refused_at:
            if not (repeat or self._refusals_in_a_row):
                self._cut(now)
            delay = max(delay, self.pause(self._refusals_in_a_row))
            self._refused_at = now
            self._refusals_in_a_row += 1
        if now + delay > max(self._resumes_at, now):
            self._tokens, self._resumes_at, self._refilled_at = (
                1.0,
                now + delay,
                now + delay,
            )

    def pause(self, exponent: int) -> float:
        """Return the backoff: the call interval times ``2 ** exponent``, capped at one minute."""
        return min(
            max(1 / self.rate, MIN_BACKOFF_SECONDS) * 2 ** min(exponent, 32),
            MAX_BACKOFF_SECONDS,
        )

    def _cut(self, now: float) -> None:
        observed_rate = (self._admitted + 1) / max(
            now - self._counting_since, MIN_BACKOFF_SECONDS
        )
        if self.rate < math.inf:
            # Clamp the estimate, since an outage after the last cut would understate the quota.
            observed_rate = min(max(observed_rate, self.rate / 2), self.rate)
        self.rate, self._admitted, self._counting_since = (
            max(RATE_DECREASE_FACTOR * observed_rate, MIN_RATE),
            0,
            now,
        )
