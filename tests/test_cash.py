import random
from decimal import Decimal

import pytest

from spend_ledger.operators import cash, fetches
from spend_ledger.plans import cash_sql
from spend_ledger.schemas import CASH_PAGES
from spend_ledger.sources.cash_pages import (
    select_failures,
    flatten_entries,
    parse_responses,
    explode_responses,
)
from spend_ledger.sources.tables import Tables
from tests.support import (
    VOCABULARY,
    assert_matches_sql,
    entry,
    make_cash_page_row,
    table,
    values,
)


def parse_cash_pages(spark, *pages):
    return parse_responses(table(spark, CASH_PAGES, pages))


def test_reports_failed_responses_but_not_empty_pages(spark):
    # The malformed response bodies are synthetic.
    bodies = [
        '{"results": [{"id": "a"}',
        '{"results": []} x',
        "{'results': []}",
        '[{"results": []}]',
        '{"results":{}}',
    ]
    bodies += ['{"results": [], "next_cursor": nul}', '{"results": [], "size": NaN}']
    pages = [
        make_cash_page_row(1),
        make_cash_page_row(2, http_status=None),
        make_cash_page_row(3, entry("a"), http_status=429),
    ]
    pages += [
        make_cash_page_row(response_id, response_body=body)
        for response_id, body in enumerate(bodies, 4)
    ]
    reasons = values(
        select_failures(explode_responses(parse_cash_pages(spark, *pages))),
        "response_id",
        "reason",
    )
    assert reasons == [
        (2, "no_response"),
        (3, "http_error"),
        *((n, "unreadable_body") for n in range(4, 11)),
    ]


def test_malformed_entry_does_not_invalidate_page(spark):
    incomplete_entry = {
        "id": "b",
        "properties": {
            "person_or_business": {"title": []},
            "date": {"date": None},
            "category": 5,
        },
    }
    entries_df = flatten_entries(
        parse_cash_pages(
            spark,
            make_cash_page_row(
                1, entry("a", debit="about 5"), incomplete_entry, entry("c", debit=7)
            ),
        )
    )
    checks = cash.entry_checks(VOCABULARY)
    assert values(
        checks.violations(entries_df, "entry_id"), "entry_id", "column_name", "rule"
    ) == [
        ("a", "debit", "type"),
        ("b", "category", "missing"),
        ("b", "payee", "missing"),
        ("b", "txn_date", "missing"),
    ]
    ledger_df = cash.to_ledger_rows(checks.accepted(entries_df))
    assert values(
        ledger_df, "business_or_person", "category", "debit", "card_number"
    ) == [("stall 7", "dining", 7, -1)]


def test_duplicate_json_key_uses_last_value(spark):
    body = '{"results": [{"id": "a", "id": "b", "properties": {"debit": {"number": 2.5}, "credit": {"number": null}}}]}'
    entries_df = flatten_entries(
        parse_cash_pages(spark, make_cash_page_row(1, response_body=body))
    )
    assert values(entries_df, "entry_id", "debit", "credit_json") == [("b", 2.5, None)]


def test_amounts_are_parsed_without_float_precision_loss(spark):
    body = '{"results": [{"properties": {"debit": {"number": 1234567890123456.785}, "credit": {"number": 2.675}}}]}'
    entries_df = flatten_entries(
        parse_cash_pages(spark, make_cash_page_row(1, response_body=body))
    )
    assert values(entries_df, "debit", "credit") == [
        (Decimal("1234567890123456.79"), Decimal("2.68"))
    ]


@pytest.mark.parametrize("short_fetch_pages", [0, 3])
def test_pointer_doubling_matches_sequential_traversal(
    spark, awkward_dir, short_fetch_pages
):
    chains_df = fetches.follow_cursors(
        parse_responses(Tables(spark, awkward_dir).cash_pages), short_fetch_pages
    )
    assert_matches_sql(chains_df, awkward_dir, cash_sql.FOLLOW_CASH_CURSORS)


def test_long_cyclic_cursor_chain_visits_each_page_once(spark):
    response_ids = random.Random(1).sample(range(10_000), 700)
    cursors = [None, *map(str, response_ids[1:]), str(response_ids[300])]
    pages = [
        make_cash_page_row(
            i, entry("a"), start_cursor=cursors[n], next_cursor=cursors[n + 1]
        )
        for n, i in enumerate(response_ids)
    ]
    chain_df = fetches.follow_cursors(parse_cash_pages(spark, *pages))
    assert values(chain_df, "page_no", "response_id", "entries_before") == [
        (n + 1, i, n) for n, i in enumerate(response_ids)
    ]


@pytest.mark.parametrize("repeated", ['"x": 1, "x": 2, ', ""])
@pytest.mark.parametrize(
    "tail", [',"has_more":false', ", {}", "]}", ',{"seal":"0"}]}', "}", " x"]
)
def test_rejects_response_with_trailing_data_after_json(spark, repeated, tail):
    # The malformed response bodies are synthetic.
    body = f'{{{repeated}"results": [{{"id": "a"}}]}}'
    pages_df = parse_cash_pages(
        spark,
        make_cash_page_row(1, response_body=body + " \n"),
        make_cash_page_row(2, response_body=body + tail),
    )
    assert values(select_failures(explode_responses(pages_df)), "response_id") == [2]


@pytest.mark.parametrize("place", ['"results"', '"id"', '"number"'])
def test_unrelated_duplicate_json_key_does_not_change_entries(spark, place):
    malformed_entry = {
        "id": "b",
        "properties": {
            "person_or_business": {"title": 3},
            "category": 5,
            "debit": {"number": "2.5"},
        },
    }
    base_page = make_cash_page_row(
        1,
        entry("a", debit=0.125, credit="1e3"),
        malformed_entry,
        7,
        None,
        entry("c", 'say "number": 1', debit=[1]),
    )
    body = base_page["response_body"].replace("0.125", "1234567890123456.785")
    bodies = [body, body.replace("{" + place, '{"x": 1, "x": 2, ' + place)]
    baseline, with_duplicate_key = (
        values(
            flatten_entries(
                parse_cash_pages(spark, make_cash_page_row(1, response_body=text))
            )
        )
        for text in bodies
    )
    assert len(baseline) == 5 and with_duplicate_key == baseline
