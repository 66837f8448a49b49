"""Test the web service jobs with mock transports. All tokens, URLs and responses are synthetic."""

import io
import json
import subprocess
import sys
import urllib.error
import urllib.request
from pathlib import Path

import pytest
from pyspark import SparkFiles, cloudpickle

from spend_ledger.jobs import outputs
from spend_ledger.jobs.fetch import fetch_cash_pages
from spend_ledger.jobs.merchants import classify_requests
from spend_ledger.operators.cards import clean_purchases
from spend_ledger.operators.fetches import audit_fetches
from spend_ledger.operators.review import (
    build_requests,
    summarize_merchants,
    instruction,
)
from spend_ledger.schemas import MERCHANT_MAP, STATEMENT_ROWS
from spend_ledger.session import ship_package
from spend_ledger.sources.cash_pages import parse_responses
from spend_ledger.sources.cash_service import CashService
from spend_ledger.sources.chat_model import ChatClassifier
from spend_ledger.sources.web import RetryingClient, post_json
from tests.support import (
    VOCABULARY,
    make_mapping_row,
    make_statement_row,
    table,
    values,
)


def make_mock_client(*responses):
    """Return a client that replays the given responses in order, and the list that records its requests."""
    recorded_requests = []
    pending_responses = list(responses)

    def transport(url, headers, payload):
        recorded_requests.append((url, headers, payload))
        return pending_responses.pop(0)

    return (
        RetryingClient(transport, attempts=3, first_pause_seconds=0),
        recorded_requests,
    )


def make_empty_page_response(next_cursor=None):
    return 200, json.dumps({"results": [], "next_cursor": next_cursor})


@pytest.mark.parametrize(
    ("responses", "cursors"),
    [
        (
            [
                make_empty_page_response("p"),
                (429, "wait"),
                (200, '{"results": ['),
                make_empty_page_response("q"),
                make_empty_page_response(),
            ],
            [None, "p", "p", "p", "q"],
        ),
        (
            [make_empty_page_response("p"), (None, None), (502, ""), (503, "")],
            [None, "p", "p", "p"],
        ),
        ([(401, "withdrawn")], [None]),
        (
            [
                make_empty_page_response("p"),
                make_empty_page_response("q"),
                make_empty_page_response("p"),
            ],
            [None, "p", "q"],
        ),
    ],
    ids=["retries", "gives up", "refused", "loop"],
)
def test_cursor_pagination(responses, cursors):
    client, recorded_requests = make_mock_client(*responses)
    service = CashService(
        lambda household_id: {"Authorization": f"token {household_id}"}, client
    )
    pages = list(service.read_all(7, "https://cash.invalid/7"))
    assert pages == [
        (cursor, *response) for cursor, response in zip(cursors, responses, strict=True)
    ]
    assert [
        payload.get("start_cursor") for _, _, payload in recorded_requests
    ] == cursors
    assert all(
        headers == {"Authorization": "token 7"} for _, headers, _ in recorded_requests
    )


def test_ingested_fetches_can_be_audited(spark, store):
    def transport(url, headers, payload):
        page_number = int(payload.get("start_cursor", 0))
        if url == "broken" and page_number:
            return 500, None
        next_cursor = str(page_number + 1) if page_number < 2 else None
        return 200, json.dumps(
            {"results": [{"id": str(page_number)}], "next_cursor": next_cursor}
        )

    accounts_df = spark.createDataFrame(
        [(1, "whole"), (2, "broken")], "household_id long, url string"
    )
    for _ in range(2):
        fetch_cash_pages(
            store,
            accounts_df,
            CashService(lambda household_id: {}, RetryingClient(transport, 2, 0)),
            concurrency=2,
        )
    pages_df = store.read(outputs.CASH_PAGES)
    audit_rows = values(
        audit_fetches(parse_responses(pages_df)),
        "household_id",
        "responses",
        "entries",
        "is_complete",
    )
    assert audit_rows == [(1, 3, 3, True)] * 2 + [(2, 3, 1, False)] * 2
    assert len(set(values(pages_df, "response_id"))) == 12


def test_chat_classifier_sends_system_prompt_and_description():
    client, recorded_requests = make_mock_client(
        (429, ""), (200, '{"choices": [{"message": {"content": "Dining"}}]}'), (400, "")
    )
    classifier = ChatClassifier(
        "https://chat.invalid",
        "small",
        "Be brief.",
        lambda: {"Key": "x"},
        client=client,
    )
    assert classifier("100% café 12") == "Dining"
    system_message, user_message = recorded_requests[-1][2]["messages"]
    assert (
        system_message == {"role": "system", "content": "Be brief."}
        and "'100% café 12'" in user_message["content"]
    )
    with pytest.raises(ConnectionError, match="400"):
        classifier("another")


def test_pickled_client_runs_without_package_installed(spark, tmp_path):
    ship_package(spark)
    ship_package(spark)
    (archive,) = Path(SparkFiles.getRootDirectory()).glob("spend_ledger-*.zip")
    service = CashService(
        lambda household_id: {},
        RetryingClient(lambda *request: (200, '{"results": []}')),
    )
    script = f"import pickle, sys; sys.path.append({str(archive)!r}); "
    script += "print(len(list(pickle.load(sys.stdin.buffer).read_all(1, 'url'))))"
    output = subprocess.check_output(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(service),
        cwd=tmp_path,
    )
    assert output.strip() == b"1"


def test_system_prompt_lists_each_category_once_with_hints():
    prompt = instruction(VOCABULARY)
    assert [prompt.count(category) for category in VOCABULARY.categories] == [1] * 4
    assert all(
        substring in prompt
        for substring in ("café, bistro", "more specific", "'no category'")
    )


def test_classifies_each_unmapped_merchant_once_and_retries_only_errors(
    spark, store, tmp_path
):
    log_path = tmp_path / "calls"

    def classifier(description):
        with log_path.open("a") as log_file:
            log_file.write(description + "\n")
        return {"new 1": "home", "silent": None}[description]

    rows = [
        make_statement_row(n, name)
        for n, name in enumerate(["KNOWN", "NEW 1", "NEW 2", "BOOM", "SILENT"])
    ]
    merchants_df = summarize_merchants(
        clean_purchases(table(spark, STATEMENT_ROWS, rows))
    )
    requests_df = build_requests(
        merchants_df,
        table(spark, MERCHANT_MAP, [make_mapping_row("known", "home")]),
        VOCABULARY,
    )
    classify_requests(store, requests_df, classifier)
    for _ in range(2):
        assert values(
            store.read(outputs.MODEL_REPLIES),
            "business_or_person",
            "answer",
            "error_text",
        ) == [
            ("boom", None, "KeyError: 'boom'"),
            ("new ", "home", None),
            ("silent", None, "the answer is not text: None"),
        ]
    assert sorted(log_path.read_text().splitlines()) == ["boom", "new 1", "silent"]
    classify_requests(store, requests_df, classifier)
    assert sorted(log_path.read_text().splitlines()) == [
        "boom",
        "boom",
        "new 1",
        "silent",
        "silent",
    ]


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"wait")), (429, "wait")),
        (TimeoutError(), (None, None)),
    ],
)
def test_default_transport_converts_exceptions_to_responses(
    monkeypatch, failure, expected
):
    def mock_urlopen(request, timeout):
        assert (
            request.get_method(),
            request.data,
            request.get_header("Authorization"),
        ) == ("POST", b'{"a": 1}', "x")
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert (
        post_json("https://cash.invalid", {"Authorization": "x"}, {"a": 1}) == expected
    )


def test_requests_are_classified_and_committed_in_batches(spark, store, monkeypatch):
    monkeypatch.setattr("spend_ledger.jobs.merchants.CALLS_PER_TASK", 5)
    requests_df = spark.range(30).selectExpr(
        "id AS household_id", "'shop' AS business_or_person", "'shop' AS description"
    )
    classify_requests(store, requests_df, str.upper, concurrency=2)
    assert store.versions() == [0, 1, 2]
    assert values(store.read(outputs.MODEL_REPLIES), "household_id", "answer") == [
        (n, "SHOP") for n in range(30)
    ]
