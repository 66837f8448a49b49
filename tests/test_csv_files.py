import csv
import itertools
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from spend_ledger.operators.vocabulary import distinct_categories
from spend_ledger.schemas import (
    LEDGER,
    MERCHANT_MAP,
    STATEMENT_ROWS,
    TRANSACTION_HISTORY,
)
from spend_ledger.sources import csv_files
from tests.support import (
    assert_matches_sql,
    ledger_row,
    make_mapping_row,
    make_statement_row,
    table,
    values,
)


def test_read_csv_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException):
        csv_files.read_csv(spark, [str(tmp_path / "absent")], LEDGER)


@pytest.mark.parametrize(
    ("content", "hint"),
    [
        ('category,,hint_terms\r\nhome ,,"a, b"\r\n,,\r\nhome ,,\r\n', "a, b"),
        ('hint_terms,category\n"a, b",home \n,home \nx,\n', "a, b"),
        ("category,\nhome ,\nhome ,\n", None),
    ],
)
def test_read_categories_resolves_columns_by_name(spark, tmp_path, content, hint):
    (tmp_path / "list.csv").write_bytes(content.encode())
    categories_df = csv_files.read_categories(spark, str(tmp_path / "list.csv"))
    assert values(distinct_categories(categories_df)) == [("home ", hint, 2)]
