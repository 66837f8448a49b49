"""Ingest raw responses from the cash service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from spend_ledger.jobs import outputs
from spend_ledger.schemas import CASH_PAGES
from spend_ledger.sources.cash_service import CashService, request_pages
from spend_ledger.sources.store import Store


def fetch_cash_pages(
    store: Store,
    accounts: DataFrame,
    service: CashService,
    concurrency: int | None = None,
) -> None:
    """Fetch all pages of each ``household_id, url`` account (one per household) under a new ``fetch_id``.

    Failed requests are stored too, so that an audit can distinguish a truncated fetch from a short one.
    """
    num_tasks = concurrency or store.spark.sparkContext.defaultParallelism
    responses = request_pages(accounts, service, num_tasks).withColumns(
        {
            "response_id": store.fresh_ids(outputs.CASH_PAGES, "response_id"),
            "fetch_id": lit(store.version + 1).cast("long"),
            "fetched_at": current_timestamp(),
        }
    )
    store.commit(
        [store.extend(outputs.CASH_PAGES, responses.select(*CASH_PAGES.names))]
    )
