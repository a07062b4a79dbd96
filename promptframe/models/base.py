"""Interfaces for plugging in a custom language model or embedder."""

from collections.abc import Awaitable, Callable, Sequence
from typing import NamedTuple, Protocol

Messages = list[dict[str, str]]


class ModelRequest(NamedTuple):
    """A single attempt at a text generation request.

    ``prompt`` is a string for a completion model and a list of ``{"role", "content"}`` messages
    for a chat model. Settings left as None use the model's defaults. ``attempt`` is 1-based.
    A blocking client should enforce ``timeout`` (in seconds), since it cannot be interrupted.
    """

    prompt: str | Messages
    temperature: float | None = None
    max_tokens: int | None = None
    attempt: int = 1
    timeout: float | None = None


TextClient = Callable[[ModelRequest], str | Awaitable[str]]
"""A picklable callable, blocking or ``async``, that returns the response to one request."""


class Embedder(Protocol):
    """A picklable object that converts texts to fixed-length vectors.

    ``name`` identifies the vector space. It is stored with an index, and searching that index with
    a differently named embedder is rejected. An embedder can cap its batch size with
    ``texts_per_call``, and receives the call timeout in seconds if ``embed`` has a ``timeout``
    parameter. Anything else that affects its output belongs in a ``settings`` mapping, which is
    part of the cache key.
    """

    name: str
    dimension: int

    def embed(self, texts: list[str]) -> Sequence[Sequence[float] | None]:
        """Return one vector per text, or None for a text with nothing to embed."""


class PermanentError(Exception):
    """Raised by a client for a non-retryable failure, such as a rejected prompt."""


class OverloadedError(Exception):
    """Raised by a client when the service throttles a call, which makes the job back off.

    ``retry_after`` is the delay in seconds requested by the service, if any.
    """

    def __init__(self, status: int, retry_after: float | None = None):
        super().__init__(status, retry_after)
        self.status = status
        self.retry_after = retry_after
