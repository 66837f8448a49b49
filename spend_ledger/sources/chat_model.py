"""Merchant classifier backed by a hosted chat model."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from spend_ledger.operators.review import QUESTION_TEMPLATE
from spend_ledger.sources.web import RetryingClient


@dataclass(frozen=True)
class ChatClassifier:
    """Classify a single description by calling a chat-completions endpoint.

    ``instruction`` is the system prompt, usually built by :func:`spend_ledger.operators.review.instruction`.
    ``headers`` is called on the executors, so the API key never appears in a table or query plan.
    """

    url: str
    model: str
    instruction: str
    headers: Callable[[], Mapping[str, str]]
    temperature: float = 0.1
    client: RetryingClient = RetryingClient()

    def __call__(self, description: str) -> str:
        payload = {
            "model": self.model,
            "temperature": self.temperature,
            "messages": [
                {"role": "system", "content": self.instruction},
                {"role": "user", "content": QUESTION_TEMPLATE % description},
            ],
        }
        status = None
        for status, body in self.client.responses(self.url, self.headers(), payload):
            if status == 200:
                return json.loads(body)["choices"][0]["message"]["content"]
        raise ConnectionError(
            "the model did not respond"
            if status is None
            else f"the model responded with {status}"
        )
