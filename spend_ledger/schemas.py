"""Table schemas and key columns."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
INSTANT = TimestampType()
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)

# Sentinel card number for cash transactions.
CASH_CARD_NUMBER = -1


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        new_fields + [field for schema in base_schemas for field in schema]
    )


LEDGER = _build_schema(
    household_id=ID,
    txn_date=DAY,
    card_number=INT,
    business_or_person_original=TEXT,
    category_original=TEXT,
    debit=MONEY,
    credit=MONEY,
    business_or_person=TEXT,
    category=TEXT,
    sequence_no=INT,
)
LEDGER_COLUMNS = tuple(LEDGER.names)

# Deduplication key for ledger transactions. The full key also distinguishes identical purchases
# on different cards, and different credits from the same payer on the same day.
LEDGER_KEY = (
    "household_id",
    "txn_date",
    "business_or_person_original",
    "debit",
    "sequence_no",
)
FULL_LEDGER_KEY = (*LEDGER_KEY, "card_number", "credit")

MERCHANT_KEY = ("household_id", "business_or_person")
FILE_KEY = ("household_id", "file_id")
FETCH_KEY = ("household_id", "fetch_id")
BATCH = ("household_id", "batch_id")

# Rows of a transaction table are uniquely identified by whichever of these columns it contains.
ROW_IDS = ("row_id", "file_id", "row_no", "response_id", "entry_no")

# Maps each statement column name to its header in the card issuer's CSV export.
STATEMENT_HEADINGS = {
    "transaction_date": "Transaction Date",
    "posted_date": "Posted Date",
    "card_no": "Card No.",
    "description": "Description",
    "category": "Category",
    "debit": "Debit",
    "credit": "Credit",
}
STATEMENT_FIELDS = _build_schema(**dict.fromkeys(STATEMENT_HEADINGS, TEXT))

CASH_ENTRY_FIELDS = _build_schema(
    payee=TEXT,
    date_text=TEXT,
    txn_date=DAY,
    category_name=TEXT,
    debit_json=TEXT,
    debit=MONEY,
    credit_json=TEXT,
    credit=MONEY,
)

TRANSACTION_HISTORY = _build_schema(LEDGER, row_id=ID)
IMPORT_BATCHES = _build_schema(LEDGER, row_id=ID, batch_id=ID, imported_at=INSTANT)
STATEMENT_ROWS = _build_schema(
    STATEMENT_FIELDS, row_id=ID, file_id=ID, household_id=ID, arrived_at=INSTANT
)
STATEMENT_FILES = _build_schema(
    file_id=ID,
    household_id=ID,
    file_name=TEXT,
    arrived_at=INSTANT,
    file_bytes=BinaryType(),
)
CASH_PAGES = _build_schema(
    response_id=ID,
    fetch_id=ID,
    household_id=ID,
    fetched_at=INSTANT,
    start_cursor=TEXT,
    http_status=INT,
    response_body=TEXT,
)
MERCHANT_MAP = _build_schema(household_id=ID, business_or_person=TEXT, category=TEXT)
MODEL_REPLIES = _build_schema(
    reply_id=ID,
    household_id=ID,
    business_or_person=TEXT,
    replied_at=INSTANT,
    answer=TEXT,
    error_text=TEXT,
)
CATEGORY_CORRECTIONS = _build_schema(
    correction_id=ID,
    household_id=ID,
    business_or_person=TEXT,
    entered_at=INSTANT,
    typed_category=TEXT,
)
SPEND_CATEGORIES = _build_schema(category=TEXT, hint_terms=TEXT)
