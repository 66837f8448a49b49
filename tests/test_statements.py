import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spend_ledger.plans import cards, cards_sql
from spend_ledger.schemas import STATEMENT_FIELDS, STATEMENT_FILES, STATEMENT_HEADINGS
from spend_ledger.sources import statements
from tests.support import (
    STATEMENT_CSV_HEADER,
    assert_matches_sql,
    line,
    statement_file,
    table,
    values,
)

_CSV_FIELD_STRATEGY = st.text('a",\n\r\\ \t\x85é\0', max_size=5)
_CSV_FILE_STRATEGY = st.tuples(
    st.permutations([*STATEMENT_HEADINGS.values(), "Memo", "Debit"]),
    st.lists(st.lists(_CSV_FIELD_STRATEGY, max_size=11), max_size=6),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(_CSV_FILE_STRATEGY, min_size=8, max_size=8))
def test_read_records_round_trips_csv_writer_output(spark, file_specs):
    files, expected = [], []
    for file_id, (header, records, quoting) in enumerate(file_specs):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([header, *records])
        files.append(
            statement_file(file_id, file_bytes=buffer.getvalue().encode("latin-1"))
        )
        for row_no, record in enumerate(filter(None, records), 1):
            padded_record = record + [""] * len(header)
            fields = [
                padded_record[header.index(name)] or None
                for name in STATEMENT_HEADINGS.values()
            ]
            expected.append((file_id, row_no, *fields))
    records_df = statements.read_records(table(spark, STATEMENT_FILES, files))
    assert values(records_df, "file_id", "row_no", *STATEMENT_FIELDS.names) == expected


def test_validate_files_reports_status_and_missing_columns(spark):
    files = [
        statement_file(1, file_name="A.CSV"),
        statement_file(2, file_name="bcsv", header="\r\n\n" + STATEMENT_CSV_HEADER),
        statement_file(3, file_name="notes.txt"),
        statement_file(4, file_bytes=b"\r\n\n"),
        statement_file(
            5,
            line("SHOP"),
            header=STATEMENT_CSV_HEADER.replace("Description", "Payee").replace(
                "Debit", "debit"
            ),
        ),
    ]
    files = table(spark, STATEMENT_FILES, files)
    assert values(
        statements.validate_files(files), "file_id", "verdict", "missing_columns"
    ) == [
        (1, "accepted", None),
        (2, "accepted", None),
        (3, "ignored", None),
        (4, "empty", None),
        (5, "bad_header", "Description|Debit"),
    ]
    assert statements.read_records(files).isEmpty()


def test_unescaped_quote_does_not_corrupt_other_records(spark):
    files_df = table(
        spark,
        STATEMENT_FILES,
        [statement_file(1, line('12" PIZZA'), line("SHOP"), line('7" VINYL'))],
    )
    assert values(statements.read_records(files_df), "description") == [
        '12" PIZZA',
        '7" VINYL',
        "SHOP",
    ]


def test_large_file_with_large_field_is_read_completely_in_order(spark):
    large_field = 'a""\n,' * 100_000
    files = [
        statement_file(
            1,
            *(line(f"N{row_no}") for row_no in range(1, 9000)),
            line(f'"{large_field}"'),
        )
    ]
    actual = values(
        statements.read_records(table(spark, STATEMENT_FILES, files)),
        "row_no",
        "description",
    )
    assert actual == [
        *((row_no, f"N{row_no}") for row_no in range(1, 9000)),
        (9000, large_field.replace('""', '"')),
    ]


def test_chunk_boundaries_do_not_affect_parsing(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(statements, "_SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(statements, "_RECORDS_PER_RUN", 2)
    assert_matches_sql(
        cards.read_card_statements(spark, awkward_dir),
        awkward_dir,
        cards_sql.READ_CARD_STATEMENTS,
    )


def test_read_records_supports_custom_headers_and_encoding(spark):
    content = "\n".join(
        [STATEMENT_CSV_HEADER.replace("Description", "Payee"), line("CAFÉ")]
    ).encode("utf-8-sig")
    files_df = table(spark, STATEMENT_FILES, [statement_file(1, file_bytes=content)])
    layout = statements.CsvLayout(
        STATEMENT_HEADINGS | {"description": "Payee"}, "UTF-8"
    )
    assert values(statements.read_records(files_df, layout), "description") == ["CAFÉ"]
