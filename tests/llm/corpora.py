"""Small synthetic corpora and shared test helpers."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = [
    "text_hash",
    "row",
    "node",
    "count",
    "copies",
    "kept",
    "score",
    "edit",
    "rules",
    "place",
    "_range",
    "key",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "Two  Words",
    "It's 12,345.6 o'clock; we'LL see!!  \n  next\tline \r\n",
    "naïve café ǅ J̌ İstanbul ΟΔΟΣ straße ẞ ﬁne",
    "no break  space  em 　wide\u0085next \x1c\x1f sep\x00nul\x0b\x0c",
    "漢字かな交じり文 한국어 العربية हिन्दी 👩‍👩‍👧 🙂🙂",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "a" * 3000 + " " * 300 + "=" * 700 + "\n" * 90,
    "la di da\n" * 40,
]


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "tur",
        "sen",
        "pra",
        "vo",
        "shi",
        "del",
        "un",
        "ré",
        "bö",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a text longer than one slice, duplicate rows, a duplicate ID and null IDs."""
    sentence = random_text(random.Random(0), 2000)
    rows = list(enumerate([*EDGE_CASE_TEXTS, " ".join([sentence] * 200)]))
    return [
        *rows,
        rows[6],
        rows[6],
        (6, "another text"),
        (None, "no id"),
        (None, "no id"),
        (None, None),
        (-5, "one"),
    ]


def make_documents(spark, rows, add_conflicting_columns: bool = True) -> DataFrame:
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return (
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else docs
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def as_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_extra_columns_kept(result: DataFrame) -> None:
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert as_multiset(result.select(*CONFLICTING_COLUMNS).distinct()) == as_multiset(
        [CONFLICTING_COLUMNS]
    )
