"""Clients for models served over HTTP with JSON payloads.

:class:`HostedClient` and :class:`ServiceEmbedder` use the payload formats that
:mod:`promptframe.functions.responses` parses from call logs. For a service with a different
format, write a thin wrapper around :meth:`Endpoint.post`.
"""

import json
import math
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from typing import Any, ClassVar
from urllib import request as http
from urllib.error import HTTPError

from promptframe.models.base import OverloadedError, PermanentError, ModelRequest

# Too Many Requests, Service Unavailable and Gateway Timeout.
_OVERLOAD_STATUSES = (429, 503, 504)
# The only retryable 4xx status other than 429.
_REQUEST_TIMEOUT = 408


@dataclass(frozen=True)
class Endpoint:
    """The HTTP endpoint of a hosted model.

    ``headers`` is called inside the task for every request. Fetch credentials in that callback
    so that they are never serialized with the job.
    """

    url: str
    headers: Callable[[], Mapping[str, str]] = dict
    socket_timeout: float = 100.0

    def post(self, body: Mapping[str, Any], timeout: float | None = None) -> Any:
        """POST ``body`` as JSON, omitting None fields, and return the decoded response."""
        payload = json.dumps(
            {key: value for key, value in body.items() if value is not None}
        )
        headers = {"Content-Type": "application/json", **self.headers()}
        http_request = http.Request(self.url, payload.encode(), headers)
        effective_timeout = min(self.socket_timeout, timeout or self.socket_timeout)
        try:
            with http.urlopen(http_request, timeout=effective_timeout) as response:
                return json.load(response)
        except HTTPError as error:
            if error.code in _OVERLOAD_STATUSES:
                retry_after = _parse_retry_after(error.headers.get("Retry-After", ""))
                raise OverloadedError(error.code, retry_after) from error
            if error.code < 500 and error.code != _REQUEST_TIMEOUT:
                raise PermanentError(f"HTTP {error.code} {error.reason}") from error
            raise


@dataclass(frozen=True)
class HostedClient:
    """Sends a message list as a chat request and a string prompt as a completion request."""

    endpoint: Endpoint
    model: str | None = None

    def __call__(self, request: ModelRequest) -> str:
        body = {
            "model": self.model,
            "temperature": request.temperature,
            "max_tokens": request.max_tokens,
        }
        prompt_key = "prompt" if isinstance(request.prompt, str) else "messages"
        response = self.endpoint.post(
            {**body, prompt_key: request.prompt}, request.timeout
        )
        return (
            response["candidates"][0]["text"]
            if prompt_key == "prompt"
            else response["message"]
        )


@dataclass(frozen=True)
class ServiceEmbedder:
    """Sends ``{"text": text}`` and expects ``{"embeddings": [numbers]}``, one text per request.

    ``post`` takes the request body and a timeout in seconds, like :meth:`Endpoint.post`.
    """

    post: Callable[[Mapping[str, Any], float | None], Any]
    name: str
    dimension: int
    texts_per_call: ClassVar[int] = 1

    def embed(
        self, texts: list[str], timeout: float | None = None
    ) -> list[list[float]]:
        return [
            list(self.post({"text": text}, timeout)["embeddings"]) for text in texts
        ]


@dataclass(frozen=True)
class HostedEmbedder:
    """Sends a batch of texts per request and expects one vector per text."""

    endpoint: Endpoint
    name: str
    dimension: int

    def embed(
        self, texts: list[str], timeout: float | None = None
    ) -> list[list[float]]:
        return self.endpoint.post({"model": self.name, "text": texts}, timeout)[
            "embeddings"
        ]


def _parse_retry_after(retry_after: str) -> float | None:
    """Parse a Retry-After header (seconds or an HTTP date) into seconds, or None if invalid."""
    try:
        seconds = float(retry_after)
    except ValueError:
        date = parsedate_tz(retry_after)
        seconds = mktime_tz(date) - time.time() if date else math.nan
    return max(seconds, 0.0) if math.isfinite(seconds) else None
