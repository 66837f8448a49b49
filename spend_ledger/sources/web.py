"""Minimal HTTP client shared by the cash service and the chat classifier. Runs on executors."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException

# POSTs a JSON payload to a URL with the given headers. Returns (status, body), or (None, None) if
# no response was received.
Transport = Callable[[str, Mapping[str, str], dict], tuple[int | None, str | None]]

TIMEOUT_SECONDS = 60


def post_json(
    url: str, headers: Mapping[str, str], payload: dict
) -> tuple[int | None, str | None]:
    """POST a JSON payload using urllib. This is the default transport."""
    request = urllib.request.Request(
        url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
    )
    for name, value in headers.items():
        # Credentials must not be forwarded on a redirect to another host.
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class RetryingClient:
    """A transport with a retry policy."""

    transport: Transport = post_json
    attempts: int = 4
    first_pause_seconds: float = 1.0

    def responses(
        self, url: str, headers: Mapping[str, str], payload: dict
    ) -> Iterator[tuple[int | None, str | None]]:
        """Yield each attempt's response, retrying with exponential backoff while the caller keeps iterating.

        Stops early on a non-retryable client error, such as a revoked token.
        """
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            status, body = self.transport(url, headers, payload)
            yield status, body
            if status is not None and 400 <= status < 500 and status not in (408, 429):
                return
