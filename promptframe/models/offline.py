"""Deterministic clients for dry runs, which exercise a whole job without a model service.

Responses are hashes of the request, so any change to a prompt or setting shows up in the
output. Jobs never fall back to these clients; the caller always specifies the model explicitly.
"""

import hashlib
import re
import time
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
from pyspark import Accumulator

from promptframe.models.base import OverloadedError, PermanentError, ModelRequest
from promptframe.models.lexical import WordCountEmbedder


async def digest_client(request: ModelRequest) -> str:
    """Return the MD5 of the prompt texts and generation settings, joined by '|'."""
    prompt = request.prompt
    texts = (
        [prompt]
        if isinstance(prompt, str)
        else [message["content"] for message in prompt]
    )
    return _digest(*texts, request.temperature, request.max_tokens)


async def unreliable_client(request: ModelRequest) -> str:
    """Respond like :func:`digest_client`, but simulate timeouts from an overloaded service.

    One in 16 requests always times out, and another one in 16 times out on its first attempt only.
    """
    digest = await digest_client(request)
    if digest[0] == "0" or (digest[0] == "1" and request.attempt == 1):
        raise TimeoutError("the model did not answer in time")
    return digest


async def list_client(request: ModelRequest) -> str:
    """Respond to a chat request with a two-item numbered list derived from the user's message."""
    digest = _digest(
        request.prompt[-1]["content"], request.temperature, request.max_tokens
    )
    return f"Sure:\n1. {digest[:8]} {digest[8:16]}\n2. {digest[16:24]}, {digest[24:]}"


async def list_or_digest_client(request: ModelRequest) -> str:
    """Respond like :func:`list_client` if asked for a numbered list, otherwise with a digest."""
    wants_list = "numbered list" in request.prompt[0]["content"]
    return await (list_client if wants_list else digest_client)(request)


async def sql_client(request: ModelRequest) -> str:
    """Respond to a completion prompt with a code-fenced SQL query that selects the prompt's MD5."""
    return f"```SELECT\n'{_digest(request.prompt)}';```"


async def item_client(request: ModelRequest) -> str:
    """Return the words that follow 'a' or 'an' in the last chat message, comma-separated."""
    words = [
        word.lower()
        for word in re.findall("[A-Za-z0-9]+", request.prompt[-1]["content"])
    ]
    return ",".join(
        word for previous, word in pairwise(words) if previous in ("a", "an")
    )


@dataclass
class RateLimitedClient:
    """Responds like :func:`digest_client`, limited to ``quota`` calls in any ``window`` seconds.

    Excess calls are throttled, alternating between a 429 with a retry delay and a 504 without one.
    """

    quota: int = 100
    window: float = 0.05
    refusals: int = 0
    _admitted_at: deque[float] = field(default_factory=deque)

    async def __call__(self, request: ModelRequest) -> str:
        now = time.monotonic()
        admitted_at = self._admitted_at
        while admitted_at and admitted_at[0] <= now - self.window:
            admitted_at.popleft()
        if len(admitted_at) >= self.quota:
            self.refusals += 1
            retry_after = next(iter(admitted_at), now) + self.window - now
            raise (
                OverloadedError(429, retry_after)
                if self.refusals % 2
                else OverloadedError(504)
            )
        admitted_at.append(now)
        return await digest_client(request)


@dataclass(frozen=True)
class MeteredEmbedder:
    """Returns word count vectors (zeros if a text has no words) and counts texts in ``meter``."""

    dimension: int
    meter: Accumulator
    name: str = "metered-word-counts"

    async def embed(self, texts: list[str]) -> list[np.ndarray]:
        self.meter.add(len(texts))
        vectors = await WordCountEmbedder(self.dimension).embed(texts)
        return [
            np.zeros(self.dimension) if vector is None else vector for vector in vectors
        ]


@dataclass(frozen=True)
class ScriptedClient:
    """Returns a fixed response after checking that the prompt contains ``required_text``."""

    required_text: str | tuple[str, ...]
    reply: str

    async def __call__(self, request: ModelRequest) -> str:
        is_single = isinstance(self.required_text, str)
        for text in [self.required_text] if is_single else self.required_text:
            if text not in request.prompt:
                raise PermanentError(f"The prompt lacks {text!r}")
        return self.reply


@dataclass(frozen=True)
class UnreliableEmbeddingService:
    """Simulates a faulty embedding service that returns word counts for one text per call.

    One in 16 texts always gets a vector of the wrong dimension. If ``outage`` is set, another one
    in 16 times out.
    """

    dimension: int
    outage: bool = False

    def __call__(self, body: Mapping, timeout: float | None = None) -> dict:
        if body.keys() != {"text"} or not isinstance(body["text"], str):
            raise PermanentError("The request must hold one text and nothing else")
        hash_bucket = _digest(body["text"])[0]
        if hash_bucket == "0":
            return {"embeddings": [0.0] * (self.dimension + 256)}
        if hash_bucket == "1" and self.outage:
            raise TimeoutError("the service did not answer in time")
        counts = WordCountEmbedder(self.dimension).vector(body["text"])
        return {
            "embeddings": [0.0] * self.dimension if counts is None else counts.tolist()
        }


def _digest(*parts: object) -> str:
    text = "|".join(["" if part is None else str(part) for part in parts])
    return hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()
