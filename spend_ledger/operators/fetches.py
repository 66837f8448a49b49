"""Completeness checks and page ordering for paginated fetches from the cash service.

``pages`` always refers to the output of :func:`spend_ledger.sources.cash_pages.parse_responses`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from spend_ledger.operators.keyed import first_per_key, add_row_number, skew_join
from spend_ledger.schemas import FETCH_KEY
from spend_ledger.session import Scratch

# Fetches with at most this many pages are collected into a single row and traversed as an array.
MAX_SHORT_FETCH_PAGES = 256

_CHAIN_COLUMNS = (*FETCH_KEY, "page_no", "response_id", "entries", "entries_before")


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Compute counts, start time and ``is_complete`` for each fetch.

    A fetch is complete if its usable responses include a first page, a last page and a page for
    every cursor they return. Each response is exploded into facts about itself, its cursors and
    its entries, so the audit needs only one parse and two aggregations.
    """

    def make_fact(topic: str, value: Column, answered: bool = False) -> Column:
        return struct(
            lit(topic).alias("topic"),
            value.alias("value"),
            lit(answered).alias("answered"),
        )

    is_usable = col("results").isNotNull()
    topic = col("topic")
    response_facts = array(
        make_fact("response", lit(None).cast("string")),
        make_fact("cursor", when(is_usable, col("start_cursor")), answered=True),
        make_fact("cursor", col("next_cursor")),
    )
    entry_facts = transform("results", lambda entry: make_fact("entry", entry["id"]))
    facts = pages.select(
        *FETCH_KEY,
        "fetched_at",
        is_usable.alias("usable"),
        (is_usable & col("start_cursor").isNull()).alias("opens"),
        (is_usable & col("next_cursor").isNull()).alias("closes"),
        inline(
            when(is_usable, concat(response_facts, entry_facts)).otherwise(
                response_facts
            )
        ),
    )
    boundary_aggs = [bool_or("opens").alias("opens"), bool_or("closes").alias("closes")]
    per_value = facts.groupBy(*FETCH_KEY, "topic", "value").agg(
        count_if(topic == "response").alias("responses"),
        count_if((topic == "response") & ~col("usable")).alias("unusable_responses"),
        bool_or("answered").alias("answered"),
        F.min("fetched_at").alias("started_at"),
        *boundary_aggs,
    )
    has_value = col("value").isNotNull()
    per_fetch = per_value.groupBy(*FETCH_KEY).agg(
        F.sum("responses").alias("responses"),
        F.sum("unusable_responses").alias("unusable_responses"),
        count_if((topic == "entry") & has_value).alias("entries"),
        bool_or((topic == "cursor") & has_value & ~col("answered")).alias("dangling"),
        F.min("started_at").alias("started_at"),
        *boundary_aggs,
    )
    is_complete = col("opens") & col("closes") & ~col("dangling")
    return per_fetch.withColumn("is_complete", is_complete).drop(
        "opens", "closes", "dangling"
    )


def get_complete_fetches(pages: DataFrame) -> DataFrame:
    return audit_fetches(pages).filter("is_complete").select(*FETCH_KEY, "started_at")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each household."""
    latest = F.max(struct("started_at", "fetch_id")).alias("last")
    return fetches.groupBy("household_id").agg(latest).select("household_id", "last.*")


def pair_consecutive_fetches(fetches: DataFrame) -> DataFrame:
    """Pair each fetch with its ``previous_fetch_id``, omitting each household's first fetch."""
    numbered = add_row_number(
        fetches, ["household_id"], ["started_at", "fetch_id"], "turn"
    )
    previous = numbered.select(
        "household_id",
        (col("turn") + 1).alias("turn"),
        col("fetch_id").alias("previous_fetch_id"),
    )
    return numbered.join(previous, ["household_id", "turn"]).select(
        *FETCH_KEY, "previous_fetch_id"
    )


def follow_cursors(
    pages: DataFrame, max_short_fetch_pages: int = MAX_SHORT_FETCH_PAGES
) -> DataFrame:
    """Number the pages reachable by cursor from each fetch's first page, dropping retries and orphaned pages."""
    usable_pages = pages.filter(col("results").isNotNull()).select(
        *FETCH_KEY,
        "start_cursor",
        "next_cursor",
        "response_id",
        size("results").cast("long").alias("entries"),
    )
    scratch = Scratch.of_job(pages.sparkSession)
    links = scratch.stage(
        first_per_key(usable_pages, [*FETCH_KEY, "start_cursor"], col("response_id"))
    )
    long_fetches = (
        links.groupBy(*FETCH_KEY).count().filter(col("count") > max_short_fetch_pages)
    )
    if long_fetches.isEmpty():
        return _follow_sequentially(links)
    short_chains = _follow_sequentially(
        skew_join(links, long_fetches, FETCH_KEY, "left_anti")
    )
    return short_chains.unionByName(
        _follow_by_pointer_doubling(
            skew_join(links, long_fetches, FETCH_KEY, "left_semi"), scratch
        )
    )


def _follow_sequentially(links: DataFrame) -> DataFrame:
    """Follow each fetch's cursors one page at a time. Each fetch must be short enough to collect into one row."""

    def append_next_page(chain: Column, _: Column) -> Column:
        next_cursor = try_element_at(chain, lit(-1))["next_cursor"]
        next_pages = F.filter(
            "pages",
            lambda page: (page["start_cursor"] == next_cursor)
            & ~array_contains(chain, page),
        )
        return concat(chain, next_pages)

    page = struct("start_cursor", "next_cursor", "response_id", "entries")
    chain = aggregate(
        "pages",
        F.filter("pages", lambda page: page["start_cursor"].isNull()),
        append_next_page,
    )
    cumulative_window = Window.partitionBy(*FETCH_KEY).orderBy("page_no")
    return (
        links.groupBy(*FETCH_KEY)
        .agg(collect_list(page).alias("pages"))
        .select(*FETCH_KEY, posexplode(chain).alias("index", "page"))
        .select(
            *FETCH_KEY,
            (col("index") + 1).alias("page_no"),
            "page.response_id",
            "page.entries",
        )
        .withColumn(
            "entries_before", F.sum("entries").over(cumulative_window) - col("entries")
        )
    )


def _follow_by_pointer_doubling(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow cursors by pointer doubling, which takes log2(pages) joins and never collects a fetch into one row.

    Each page tracks the cursor ``stride`` pages ahead and the entry count up to that cursor. In each
    iteration, numbered pages propagate a position to that page and the stride doubles. A page keeps
    the first position it is assigned, so the traversal terminates on cycles.
    """

    def make_position(page_no: Column, entries_before: Column) -> Column:
        return struct(
            page_no.alias("page_no"),
            entries_before.cast("long").alias("entries_before"),
        )

    state = links.withColumnRenamed("next_cursor", "ahead").withColumns(
        {
            "on_the_way": col("entries"),
            "at": when(col("start_cursor").isNull(), make_position(lit(1), lit(0))),
        }
    )
    stride = 1
    while True:
        target_position = make_position(
            col("at.page_no") + stride, col("at.entries_before") + col("on_the_way")
        )
        new_positions = (
            state.filter(col("at").isNotNull())
            .groupBy(*FETCH_KEY, col("ahead").alias("start_cursor"))
            .agg(F.min(target_position).alias("arrival"))
        )
        next_hops = state.select(
            *FETCH_KEY,
            col("start_cursor").alias("ahead"),
            col("ahead").alias("further"),
            col("on_the_way").alias("further_entries"),
        )
        joined = skew_join(
            state.join(new_positions, [*FETCH_KEY, "start_cursor"], "left"),
            next_hops,
            [*FETCH_KEY, "ahead"],
            "left",
        )
        next_state = joined.withColumns(
            {
                "at": coalesce("at", "arrival"),
                "ahead": col("further"),
                "on_the_way": col("on_the_way") + col("further_entries"),
            }
        )
        state = scratch.stage(next_state.select(*state.columns), replacing=state)
        stride *= 2
        if state.filter(col("at.page_no") == stride).isEmpty():
            return (
                state.filter(col("at").isNotNull())
                .select("*", "at.*")
                .select(*_CHAIN_COLUMNS)
            )
