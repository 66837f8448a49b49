import sys
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from spend_ledger.functions import dates, money, text

FUNCTION_TEST_CASES = {
    text.merchant_key: {
        "shop #12": "shop ",
        "shop12": "shop",
        "#123": "",
        "2r g٣５": "r g",
        "m² ½": "m² ½",
        None: None,
    },
    text.normalize_label: {
        "\xa0 Health Care\t\r\n": "health care",
        "a  b": "a  b",
        " ": "",
        None: None,
    },
    text.stem: {"Café #12, Wien!": "caféwien", "12": ""},
    text.words: {"QV *Café 12a": ["qv", "café", "a"], "": []},
    text.triples: {
        "ab": [],
        "aaaa": ["aaa"],
        "a\nb\U0001f600": ["a\nb", "\nb\U0001f600"],
    },
    money.is_amount: {
        "-12.5": True,
        "1" * 15: True,
        "1" * 16: False,
        "5\n": False,
        "1e2": False,
        "5.": False,
    },
    money.to_money: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal(1),
        "": None,
    },
    money.json_money: {
        "1.0E2": Decimal(100),
        '"2.675"': Decimal("2.68"),
        '"1e2"': None,
        "true": None,
        "1e30": None,
    },
    dates.iso_day: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024": None,
        "2024-5-9": None,
    },
}


@pytest.mark.parametrize(
    "function", FUNCTION_TEST_CASES, ids=lambda function: function.__name__
)
def test_column_function_returns_expected_values(spark, function):
    df = spark.createDataFrame(
        [(value,) for value in FUNCTION_TEST_CASES[function]], "given string"
    )
    assert (
        dict(df.select("given", function(col("given"))).collect())
        == FUNCTION_TEST_CASES[function]
    )


def test_whitespace_constant_covers_all_unicode_whitespace():
    information_separators = set("\x1c\x1d\x1e\x1f")
    whitespace_chars = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(text.WHITESPACE) == whitespace_chars - information_separators


@pytest.mark.parametrize(
    "instant",
    [datetime(2024, 6, 1, 23, 59, 59), datetime(1969, 12, 31, 23, 59, 59, 500)],
)
def test_utc_date_ignores_session_time_zone(spark, instant):
    date_col = dates.utc_date(lit(instant.replace(tzinfo=timezone.utc)))
    assert spark.range(1).select(date_col).first()[0] == instant.date()
