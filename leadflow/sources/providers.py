"""External service definitions and built-in JSON-over-HTTP providers. The caller supplies the API keys."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem
from typing import Any, NamedTuple
from urllib import parse, request

# Request timeouts and the delay between calls to the rate-limited verifier, in seconds.
VERIFY_TIMEOUT = 10.0
VERIFY_PAUSE = 0.3
RESEARCH_TIMEOUT = 15.0
SCORING_TIMEOUT = 60.0

# JSON path to the message text in a standard chat-completion response.
CHAT_TEXT_PATH = ("choices", 0, "message", "content")


@dataclass(frozen=True)
class Provider:
    """An external service with its timeout, rate limit and concurrency settings.

    ``call`` takes one request row as a mapping and returns the response body, or raises. It runs on
    the executors, so it must be picklable. Each of the ``workers`` tasks (one per core by default) makes
    one call at a time, with a timeout of ``timeout`` seconds and ``pause`` seconds between calls. This
    caps the rate at ``workers / pause`` calls per second. At most ``workers * slots`` calls are in flight,
    including those that timed out but are still running. If a task has more than ``calls_per_wave``
    calls to make, the replies are committed in multiple batches.
    """

    call: Callable[[Mapping[str, Any]], str]
    timeout: float | None = None
    pause: float = 0.0
    workers: int | None = None
    calls_per_wave: int = 20_000
    slots: int = 1


class Providers(NamedTuple):
    """The three services used for lead qualification."""

    verifier: Provider
    researcher: Provider
    scorer: Provider


def http_verifier(
    url: str,
    params: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
    workers: int | None = None,
) -> Provider:
    """Create an email verifier that sends ``GET url?email=...`` with ``params`` added to the query string."""

    def verify(row: Mapping[str, Any]) -> str:
        query = parse.urlencode({**(params or {}), "email": row["email"]})
        return _fetch(
            request.Request(f"{url}?{query}", headers=dict(headers or {})),
            VERIFY_TIMEOUT,
        )

    return Provider(verify, VERIFY_TIMEOUT, VERIFY_PAUSE, workers)


def http_researcher(
    url: str,
    model: str,
    headers: Mapping[str, str] | None = None,
    workers: int | None = None,
) -> Provider:
    """Create a research provider for a chat-completion endpoint. The full response body is logged."""
    return Provider(
        lambda row: _post_chat_request(url, model, headers, row, RESEARCH_TIMEOUT),
        RESEARCH_TIMEOUT,
        workers=workers,
    )


def http_scorer(
    url: str,
    model: str,
    headers: Mapping[str, str] | None = None,
    text_path: Sequence[str | int] = CHAT_TEXT_PATH,
    workers: int | None = None,
) -> Provider:
    """Create a scoring provider for an LLM chat endpoint. Only the response text at ``text_path`` is logged."""

    def score(row: Mapping[str, Any]) -> str:
        return reduce(
            getitem,
            text_path,
            json.loads(_post_chat_request(url, model, headers, row, SCORING_TIMEOUT)),
        )

    return Provider(score, SCORING_TIMEOUT, workers=workers)


def _post_chat_request(
    url: str,
    model: str,
    headers: Mapping[str, str] | None,
    row: Mapping[str, Any],
    timeout: float,
) -> str:
    message = {"role": "user", "content": row["prompt"]}
    payload = {"model": model, "max_tokens": row["max_tokens"], "messages": [message]}
    all_headers = {"Content-Type": "application/json", **(headers or {})}
    return _fetch(
        request.Request(url, json.dumps(payload).encode(), all_headers), timeout
    )


def _fetch(http_request: request.Request, timeout: float) -> str:
    with request.urlopen(http_request, timeout=timeout) as response:
        return response.read().decode(errors="replace")
