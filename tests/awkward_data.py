"""Generate small edge-case tables with many ties, duplicates, nulls and malformed strings.

All data is synthetic, including the corrupted files and model responses. Values are drawn from
short lists so that keys collide across all tables.
"""

import csv
import io
import random
import re
from datetime import date, timedelta
from decimal import Decimal

from tests import support
from tests.support import make_timestamp

NAMES = [
    "SHOP #12",
    "shop12",
    "Shop ",
    "#123",
    "NA",
    "null",
    'CAFÉ "LUNA", WIEN',
    "back\\slash\\",
    "two\r\nlines\n",
    "\ttab grocer",
    "corner bistro",
    "corner bistros",
    "korner bistros",
    "korner bístros",
    "Korner Bístro 4",
    "x" * 150 + " fuel",
]
UNICODE_NAMES = ["магазин ٣", "市場 ５", "\U0001f600 party", "～ tilde"]
CATEGORIES = [*support.CATEGORY_HINTS] * 4 + ["Dining", "car", "home ", "", None]
LABELS = [
    *support.CATEGORY_HINTS,
    " Dining\n",
    "\xa0HOME\t",
    "car",
    "(",
    ".*",
    "",
    "no category",
    "din ing",
    None,
    None,
]
DAYS = [
    date(2023, 1, 31) + timedelta(days)
    for days in (0, 27, 60, 90, 91, 120, 150, 334, 335, 394, 486, 487, 800)
]
INSTANTS = [
    make_timestamp(hours)
    for hours in (0, 0, -0.5, 13, 23.9, 61 * 24, 122 * 24, 153 * 24, 300 * 24)
]
AMOUNTS = ["5", "5.00", "4.995", "5.0", "12.5", "0", "-5.005", "999999999999999.99"]
BAD_AMOUNTS = ["$5", "NaN", "1e2", "5.", ".5", " 5", "5\n", "+5", "1234567890123456"]
BAD_DAYS = [
    "2023-02-29",
    "2024",
    "2024-5-9",
    "2024-05-09\n",
    "0000-01-01",
    "05/09/2024",
    "",
    None,
]
JSON_AMOUNTS = [
    5,
    5,
    5.0,
    4.995,
    "5.00",
    12.5,
    -5.005,
    0,
    None,
    None,
    None,
    "1e2",
    "about 5",
    True,
    1e30,
    1e-7,
    [5],
]
BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '{"results": 5}',
    '{"results": [{"id": "a"}',
    '{"results": []} x',
]


class _RandomDataGenerator(random.Random):
    def mostly(
        self, common_values: list, rare_values: list | None = None, chance: float = 0.03
    ):
        return self.choice(
            (rare_values or [None]) if self.random() < chance else common_values
        )

    def household(self) -> int:
        return self.choice([1, 1, 1, 2, 3, -4])

    def key(self) -> str | None:
        name = self.mostly(NAMES + UNICODE_NAMES)
        return name and re.sub(r"[\d#]", "", name.lower())

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-100, 10**12), count)

    def ledger_row(self, row_id: int) -> dict:
        name = self.choice(NAMES + UNICODE_NAMES).lower()
        amounts = ["5", "5", "5", "12.5", "0", "-5.01", "6", "7.5", "4"]
        debit = self.mostly(amounts, [None, None, "9999999999999999.99", "900"], 0.15)
        row = support.ledger_row(
            row_id,
            name,
            debit,
            household_id=self.household(),
            txn_date=self.choice(DAYS),
            card_number=self.choice([7, 7, 1111, -1]),
            category_original=self.choice(["retail", "food", ""]),
            credit=self.mostly([None], [Decimal(0), Decimal(3)], 0.2),
            business_or_person=re.sub(r"[\d#]", "", name),
            category=self.choice(CATEGORIES),
            sequence_no=self.choice([1, 1, 1, 2]),
        )
        nullable_columns = [
            column for column in row if column not in ("row_id", "household_id")
        ]
        return row | (
            {self.choice(nullable_columns): None} if self.random() < 0.05 else {}
        )

    def card_fields(self, names: list[str], days: list[date]) -> dict:
        debit = self.mostly(AMOUNTS + [None, ""], BAD_AMOUNTS)
        return {
            "transaction_date": self.mostly([str(day) for day in days], BAD_DAYS),
            "posted_date": self.mostly([str(day) for day in days], BAD_DAYS),
            "card_no": self.mostly(
                ["7", "007", "1111"], ["", None, "XX11", "1234567890", "7 "]
            ),
            "description": self.mostly(names, ["", None]),
            "category": self.mostly(["Retail", "FOOD", " "], ["", None]),
            "debit": debit,
            "credit": self.mostly(
                [None, ""] if debit else AMOUNTS, AMOUNTS + BAD_AMOUNTS, 0.05
            ),
        }

    def download(self, names: list[str]) -> list[dict]:
        start = self.randrange(len(DAYS))
        merchants = self.sample(names, 3)
        return [
            self.card_fields(merchants, DAYS[start : start + 2])
            for _ in range(self.randrange(25))
        ]

    def statement_file(self, file_id: int) -> dict:
        header = dict(
            zip(self.card_fields(NAMES, DAYS), support.STATEMENT_CSV_HEADER.split(","))
        )
        columns = self.sample(
            list(header), self.mostly([7], [5, 6], 0.1)
        ) + self.choice([[], ["memo"]])
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        header["memo"] = self.choice(["Memo", "Debit", ""])
        for row in [header, *self.download(NAMES)]:
            writer.writerows([[]] * self.mostly([0], [1, 2], 0.1))
            fields = [row.get(column, "x") for column in columns]
            writer.writerow(
                fields
                if row is header
                else self.mostly([fields], [fields[:-1], fields * 2], 0.1)
            )
        content = self.mostly(
            [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")],
            ["", "\r\n\n", " "],
            0.1,
        )
        return support.statement_file(
            file_id,
            household_id=self.household(),
            file_name=self.mostly(
                ["a.csv", "B.CSV", "csv"], ["a.csv.bak", "a.csv\n", ""], 0.1
            ),
            arrived_at=self.choice(INSTANTS),
            file_bytes=content.encode("latin-1"),
        )

    def entry(self):
        entry_id = self.mostly(list("abcdef"), chance=0.1)
        rng = self if self.random() < 0.3 else _RandomDataGenerator(entry_id or "")
        day = rng.mostly(
            [str(day) for day in DAYS[-4:]],
            BAD_DAYS + ["2024-06-01T23:30:00-11:00"],
            0.2,
        )
        amounts = rng.choice(JSON_AMOUNTS), rng.mostly([None], JSON_AMOUNTS, 0.3)
        payee = rng.mostly(NAMES[:4] + UNICODE_NAMES[:1], ["", None])
        base_entry = support.entry(
            entry_id, payee, *amounts, rng.choice(CATEGORIES), day
        )
        bad_property = {
            self.choice(list(base_entry["properties"])): self.choice(
                [None, {}, {"title": []}, "text"]
            )
        }
        malformed = [
            {"id": entry_id, "properties": base_entry["properties"] | bad_property}
        ] * 3 + [None, 5, {"id": entry_id}]
        return self.mostly([base_entry], malformed, 0.1)

    def fetch(self, fetch_id: int) -> list[dict]:
        common_fields = {"fetch_id": fetch_id, "household_id": self.household()}
        started_at = self.choice(INSTANTS)
        cursors = [None, *self.sample(["", *"pqrstu"], self.randrange(6))]
        pages = []
        for cursor, next_cursor in zip(
            cursors, [*cursors[1:], self.mostly([None], ["p", "q", "z"], 0.2)]
        ):
            for _ in range(self.mostly([1], [0, 2, 2, 3], 0.2)):
                entries = [self.entry() for _ in range(self.randrange(6))]
                bad_status = self.choice([None, 429])
                bad_body = self.choice(BAD_BODIES)
                failure = self.choice(
                    [{"http_status": bad_status}, {"response_body": bad_body}]
                )
                page_fields = {
                    "fetched_at": self.mostly([started_at], INSTANTS, 0.1),
                    "start_cursor": cursor,
                }
                overrides = (
                    common_fields | page_fields | self.mostly([{}], [failure], 0.1)
                )
                pages.append(
                    support.make_cash_page_row(
                        self.ids(1)[0], *entries, next_cursor=next_cursor, **overrides
                    )
                )
        return pages


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    batches = [
        rng.ledger_row(row_id)
        | {"batch_id": rng.randrange(40), "imported_at": rng.choice(INSTANTS)}
        for row_id in rng.ids(700)
    ]
    downloads = [
        {
            "file_id": rng.randrange(60),
            "household_id": rng.household(),
            "arrived_at": rng.choice(INSTANTS),
        }
        for _ in range(70)
    ]
    replies = [
        support.make_reply_row(
            reply_id, rng.key(), rng.choice(LABELS), household_id=rng.household()
        )
        | {
            "replied_at": rng.choice(INSTANTS),
            "error_text": rng.mostly([None], ["timeout", ""], 0.3),
        }
        for reply_id in rng.ids(70)
    ]
    corrections = [
        support.make_correction_row(
            correction_id, rng.key(), rng.choice(LABELS), household_id=rng.household()
        )
        | {"entered_at": rng.choice(INSTANTS)}
        for correction_id in rng.ids(60)
    ]
    mappings = [
        support.make_mapping_row(rng.key(), rng.choice(CATEGORIES), rng.household())
        for _ in range(45)
    ]
    category_hints = [
        *support.CATEGORY_HINTS.items(),
        (None, "orphan"),
        ("dining", None),
        ("dining", "na ,, luna"),
        ("home", None),
    ]
    return {
        "transaction_history": [rng.ledger_row(row_id) for row_id in rng.ids(1200)],
        "import_batches": batches,
        "statement_files": [rng.statement_file(file_id) for file_id in rng.ids(60)],
        "statement_rows": [
            {"row_id": rng.ids(1)[0]} | download | fields
            for download in downloads
            for fields in rng.download(NAMES + UNICODE_NAMES)
        ],
        "cash_pages": [
            page for fetch_id in range(40) for page in rng.fetch(fetch_id % 30)
        ],
        "merchant_map": mappings + mappings[:8],
        "model_replies": replies + replies[:10],
        "category_corrections": corrections + corrections[:10],
        "spend_categories": [
            {"category": category, "hint_terms": hint}
            for category, hint in category_hints
        ],
    }
