"""Client for the web service where households record their cash spending."""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from spend_ledger.session import ship_package
from spend_ledger.sources.cash_pages import ENTRIES_PER_PAGE
from spend_ledger.sources.web import RetryingClient


@dataclass(frozen=True)
class CashService:
    """Paginated client for the cash spending API.

    ``headers_for`` returns a household's authentication headers. It is called on the executors,
    so tokens never appear in a table or query plan.
    """

    headers_for: Callable[[int], Mapping[str, str]]
    client: RetryingClient = RetryingClient()

    def read_all(
        self, household_id: int, url: str
    ) -> Iterator[tuple[str | None, int | None, str | None]]:
        """Paginate from the first page, yielding ``(cursor, status, body)`` for every request, including failures."""
        headers = self.headers_for(household_id)
        cursor = None
        seen_cursors = set()
        while cursor not in seen_cursors:
            seen_cursors.add(cursor)
            payload = {"page_size": ENTRIES_PER_PAGE} | (
                {} if cursor is None else {"start_cursor": cursor}
            )
            for status, body in self.client.responses(url, headers, payload):
                yield cursor, status, body
                if page := _parse_page(status, body):
                    cursor = page.get("next_cursor")
                    break


def _parse_page(status: int | None, body: str | None) -> dict | None:
    try:
        page = json.loads(body) if status == 200 and body else None
    except ValueError:
        return None
    well_formed = isinstance(page, dict) and isinstance(
        page.get("next_cursor"), str | None
    )
    return page if well_formed and isinstance(page.get("results"), list) else None


def request_pages(
    accounts: DataFrame, service: CashService, concurrency: int
) -> DataFrame:
    """Fetch all pages for each ``(household_id, url)`` account and return one row per request.

    Pagination is sequential within an account, so accounts are distributed across ``concurrency`` tasks,
    each holding one page in memory at a time. Every action on the result calls the service again.
    """

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "household_id": pa.int64(),
                "start_cursor": pa.string(),
                "http_status": pa.int32(),
                "response_body": pa.string(),
            }
        )
        for batch in batches:
            for account in batch.to_pylist():
                for response in service.read_all(**account):
                    yield pa.record_batch(
                        [[value] for value in (account["household_id"], *response)],
                        schema=schema,
                    )

    ship_package(accounts.sparkSession)
    output_schema = (
        "household_id long, start_cursor string, http_status int, response_body string"
    )
    return (
        accounts.select("household_id", "url")
        .repartition(concurrency, "household_id")
        .mapInArrow(fetch_pages, output_schema)
    )
