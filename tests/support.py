"""Test data builders and assertion helpers. All names, card numbers and amounts are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spend_ledger import schemas
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.sources.store import Store

TABLES = {
    "transaction_history": schemas.TRANSACTION_HISTORY,
    "import_batches": schemas.IMPORT_BATCHES,
    "statement_files": schemas.STATEMENT_FILES,
    "statement_rows": schemas.STATEMENT_ROWS,
    "cash_pages": schemas.CASH_PAGES,
    "merchant_map": schemas.MERCHANT_MAP,
    "model_replies": schemas.MODEL_REPLIES,
    "category_corrections": schemas.CATEGORY_CORRECTIONS,
    "spend_categories": schemas.SPEND_CATEGORIES,
}

CATEGORY_HINTS = {
    "car/bike/metro": "fuel, transit",
    "dining": "café, bistro",
    "groceries": "grocer",
    "home": None,
}
VOCABULARY = Vocabulary(
    {category: (hint,) if hint else () for category, hint in CATEGORY_HINTS.items()}
)
STATEMENT_CSV_HEADER = (
    "Transaction Date,Posted Date,Card No.,Description,Category,Debit,Credit"
)
TEST_DATE = date(2024, 5, 9)

_DUCKDB_TO_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def make_timestamp(hours: float = 0) -> datetime:
    return datetime(2024, 6, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def ledger_row(
    row_id: int, merchant: str = "shop", amount: str | None = "5.00", **overrides
) -> dict:
    return {
        "row_id": row_id,
        "household_id": 1,
        "txn_date": TEST_DATE,
        "card_number": 1111,
        "business_or_person_original": merchant,
        "category_original": "retail",
        "debit": amount and Decimal(amount),
        "credit": None,
        "business_or_person": merchant,
        "category": "home",
        "sequence_no": 1,
    } | overrides


def make_batch_row(
    row_id: int, merchant: str = "shop", amount: str | None = "5.00", **overrides
) -> dict:
    return (
        ledger_row(row_id, merchant, amount, batch_id=1, imported_at=make_timestamp())
        | overrides
    )


def make_statement_row(
    row_id: int,
    description: str | None = "SHOP",
    debit: str | None = "5.00",
    **overrides,
) -> dict:
    return {
        "row_id": row_id,
        "file_id": 1,
        "household_id": 1,
        "arrived_at": make_timestamp(),
        "transaction_date": str(TEST_DATE),
        "posted_date": str(TEST_DATE),
        "card_no": "1111",
        "description": description,
        "category": "Retail",
        "debit": debit,
        "credit": None,
    } | overrides


def line(
    description: str,
    debit: str = "5.00",
    credit: str = "",
    card: str = "1111",
    label: str = "Retail",
) -> str:
    return f"{TEST_DATE},{TEST_DATE},{card},{description},{label},{debit},{credit}"


def statement_file(
    file_id: int, *lines: str, header: str = STATEMENT_CSV_HEADER, **overrides
) -> dict:
    content = "\n".join([header, *lines]).encode("latin-1")
    return {
        "file_id": file_id,
        "household_id": 1,
        "file_name": "export.csv",
        "arrived_at": make_timestamp(),
        "file_bytes": content,
    } | overrides


def entry(
    entry_id: str | None,
    payee: str = "Stall 7",
    debit=5,
    credit=None,
    category="Dining",
    day=str(TEST_DATE),
) -> dict:
    properties = {
        "person_or_business": {"title": [{"plain_text": payee}]},
        "date": {"date": {"start": day}},
        "category": {"select": {"name": category}},
        "debit": {"number": debit},
        "credit": {"number": credit},
    }
    return {"id": entry_id, "properties": properties}


def make_cash_page_row(
    response_id: int, *entries, next_cursor: str | None = None, **overrides
) -> dict:
    return {
        "response_id": response_id,
        "fetch_id": 1,
        "household_id": 1,
        "fetched_at": make_timestamp(),
        "start_cursor": None,
        "http_status": 200,
        "response_body": json.dumps({"results": entries, "next_cursor": next_cursor}),
    } | overrides


def make_mapping_row(
    merchant: str | None, category: str | None, household_id: int = 1
) -> dict:
    return {
        "household_id": household_id,
        "business_or_person": merchant,
        "category": category,
    }


def make_reply_row(
    reply_id: int, merchant: str | None, answer: str | None, **overrides
) -> dict:
    base_row = {
        "reply_id": reply_id,
        "household_id": 1,
        "business_or_person": merchant,
        "replied_at": make_timestamp(),
    }
    return base_row | {"answer": answer, "error_text": None} | overrides


def make_correction_row(
    correction_id: int, merchant: str | None, typed_category: str | None, **overrides
) -> dict:
    base_row = {
        "correction_id": correction_id,
        "household_id": 1,
        "business_or_person": merchant,
        "entered_at": make_timestamp(),
    }
    return base_row | {"typed_category": typed_category} | overrides


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def write_input_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except `spend_categories`, which has defaults."""
    rows_by_table.setdefault(
        "spend_categories",
        [
            {"category": name, "hint_terms": hint}
            for name, hint in CATEGORY_HINTS.items()
        ],
    )
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all), sorted nulls first: scalars if one is named, otherwise tuples."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_published_tables(store: Store) -> dict[str, list]:
    """Return the rows of every published table in the store, excluding the `row_id` assigned on write."""
    return {name: values(store.read(name).drop("row_id")) for name in store.tables()}


def run_duckdb_query(folder: str, sql: str):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(sql)


def _to_row_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result, ignoring row order."""
    relation = run_duckdb_query(folder, sql)
    expected_types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in relation.types
    ]
    assert result_df.dtypes == list(zip(relation.columns, expected_types))
    actual = _to_row_multiset(
        zip(*(column.to_pylist() for column in result_df.toArrow().columns))
    )
    expected = _to_row_multiset(relation.fetchall())
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:3]}, surplus {unexpected[:3]}"
