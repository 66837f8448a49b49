"""Names of the tables that the jobs write to a store."""

LEDGER = "ledger"
MERCHANT_MAP = "merchant_map"
REVIEW_QUEUE = "review_queue"
RELEASED_PURCHASES = "released_purchases"
CLASSIFIER_REQUESTS = "classifier_requests"
CLASSIFIER_INSTRUCTION = "classifier_instruction"
MODEL_REPLIES = "model_replies"
CORRECTIONS = "category_corrections"
CASH_PAGES = "cash_pages"
ADMITTED_BATCHES = "admitted_batches"
BATCH_VERDICTS = "batch_verdicts"
BATCH_FAILURES = "batch_failures"
REMOVED_ROWS = "removed_rows"
RESTATED_ROWS = "restated_rows"
MOVED_ROWS = "moved_rows"
REPROCESSED_ROWS = "readmitted_rows"
IMPORT_FAILURES = "import_failures"
CATEGORIES = "spend_categories"
REACH_SKETCHES = "reach_sketches"

CONSUMED_FILES = "consumed/statement_files"
CONSUMED_RESPONSES = "consumed/cash_responses"

REJECTED_FILES = "quarantine/statement_files"
REJECTED_CARD_ROWS = "quarantine/card_rows"
REJECTED_RESPONSES = "quarantine/cash_responses"
REJECTED_CASH_ENTRIES = "quarantine/cash_entries"
REJECTED_BATCH_ROWS = "quarantine/batch_rows"
REJECTED_LEDGER_ROWS = "quarantine/ledger_rows"
REJECTED_HISTORY_RECORDS = "quarantine/history_records"
UNEXPORTED_ROWS = "quarantine/unexported_rows"

SNAPSHOTS = "snapshots"
LEDGER_EXPORT = "exports/ledger"
MERCHANT_MAP_EXPORT = "exports/merchant_map"
WORKSHEET_EXPORT = "exports/review_worksheet"
