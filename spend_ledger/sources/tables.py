"""Input tables, stored as one Parquet dataset each under a common directory."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spend_ledger import schemas
from spend_ledger.operators.categorize import CategorySources
from spend_ledger.operators.validation import require_columns
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.session import empty_table, hadoop_path
from spend_ledger.sources.csv_files import read_categories


class Tables:
    """Lazily load ``<folder>/<table>.parquet``, raising if the table or a required column is missing.

    Tables listed in ``optional`` are treated as empty if they do not exist. The manually maintained
    category list may also be provided as ``spend_categories.csv``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, optional: Collection[str] = ()
    ):
        self.spark = spark
        self.folder = folder
        self.optional = optional

    def _exists(self, file_name: str) -> bool:
        fs, path = hadoop_path(self.spark, f"{self.folder}/{file_name}")
        return fs.exists(path)

    def _open(self, name: str, schema: StructType) -> DataFrame:
        if name in self.optional and not self._exists(f"{name}.parquet"):
            return empty_table(self.spark, schema)
        return require_columns(
            self.spark.read.parquet(f"{self.folder}/{name}.parquet"), schema
        )

    @cached_property
    def history(self) -> DataFrame:
        return self._open("transaction_history", schemas.TRANSACTION_HISTORY)

    @cached_property
    def batches(self) -> DataFrame:
        return self._open("import_batches", schemas.IMPORT_BATCHES)

    @cached_property
    def statement_files(self) -> DataFrame:
        return self._open("statement_files", schemas.STATEMENT_FILES)

    @cached_property
    def statement_rows(self) -> DataFrame:
        return self._open("statement_rows", schemas.STATEMENT_ROWS)

    @cached_property
    def cash_pages(self) -> DataFrame:
        return self._open("cash_pages", schemas.CASH_PAGES)

    @cached_property
    def merchant_map(self) -> DataFrame:
        return self._open("merchant_map", schemas.MERCHANT_MAP)

    @cached_property
    def replies(self) -> DataFrame:
        return self._open("model_replies", schemas.MODEL_REPLIES)

    @cached_property
    def corrections(self) -> DataFrame:
        return self._open("category_corrections", schemas.CATEGORY_CORRECTIONS)

    @cached_property
    def categories(self) -> DataFrame:
        if self._exists("spend_categories.csv"):
            return read_categories(self.spark, f"{self.folder}/spend_categories.csv")
        return self._open("spend_categories", schemas.SPEND_CATEGORIES)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.from_table(self.categories)

    @cached_property
    def category_sources(self) -> CategorySources:
        return CategorySources(
            self.vocabulary, self.merchant_map, self.replies, self.corrections
        )
