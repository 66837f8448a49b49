"""Run a classifier over merchant descriptions. This is the only step that calls Python per row."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from spend_ledger.operators.review import NO_CATEGORY
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.session import ship_package

# Takes a lowercase description and returns a category, or raises an exception.
Classifier = Callable[[str], str]


def make_keyword_classifier(
    vocabulary: Vocabulary, max_length: int | None = None
) -> Classifier:
    """Build an offline classifier that returns the first category with a keyword in the description.

    If ``max_length`` is set, longer descriptions raise ``ValueError``, like a hosted model's input limit.
    """
    terms = [
        (term, category)
        for category in vocabulary.categories
        for term in vocabulary.terms(category)
    ]

    def classify(description: str) -> str:
        if max_length is not None and len(description) > max_length:
            raise ValueError(f"description is longer than {max_length} characters")
        return next(
            (category for term, category in terms if term in description), NO_CATEGORY
        )

    return classify


def call_classifier(
    requests: DataFrame, classifier: Classifier, concurrency: int
) -> DataFrame:
    """Add the ``answer`` for each request's ``description``, or the ``error_text`` if the classifier raised.

    At most ``concurrency`` calls run in parallel. Every action on the result calls the
    classifier again, so write it to storage before using it.
    """

    def try_classify(description: str) -> tuple[str | None, str | None]:
        try:
            answer = classifier(description)
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"
        return (
            (answer, None)
            if isinstance(answer, str)
            else (None, f"the answer is not text: {answer!r}")
        )

    @pandas_udf("answer string, error_text string")
    def classify_udf(descriptions: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(try_classify, descriptions), columns=["answer", "error_text"]
        )

    ship_package(requests.sparkSession)
    classified = requests.repartition(concurrency).withColumn(
        "_reply", classify_udf.asNondeterministic()("description")
    )
    return classified.select(*requests.columns, "_reply.*")
