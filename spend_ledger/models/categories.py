"""A naive Bayes classifier that predicts a category from the tokens in a merchant name.

Most of the signal is in brand names, so the token vocabulary is unbounded. The model is therefore
a distributed table of token counts rather than a fixed-size vector: training is one aggregation,
prediction is a join, and the model never has to fit on a single machine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    explode_outer,
    get,
    lit,
    log1p,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_values,
    md5,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    unhex,
)

from spend_ledger.functions.text import words
from spend_ledger.operators.keyed import salted_join, skew_join
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import CASH_CARD_NUMBER, MERCHANT_KEY
from spend_ledger.session import Scratch
from spend_ledger.sources.store import Store, TableWrite

# Pseudocount added to each token, distributed across categories in proportion to their priors.
_SMOOTHING = 1.0

_PRIORS_TABLE = "models/category_priors"
_COUNTS_TABLE = "models/category_counts"


def _to_map_literal(mapping: dict[str, float]) -> Column:
    keys = lit(list(mapping)).cast("array<string>")
    values = lit(list(mapping.values())).cast("array<double>")
    return map_from_arrays(keys, values)


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes model with ``priors`` per allowed category and ``counts`` as a ``token, category, count`` table."""

    priors: dict[str, float]
    counts: DataFrame

    @classmethod
    def fit(
        cls, training_df: DataFrame, tokens: Column, vocabulary: Vocabulary
    ) -> CategoryModel:
        """Fit the model on the rows with an allowed ``category``."""
        # Append a null token to every example so the same aggregation yields the class counts for the priors.
        token = explode(array_append(tokens, lit(None))).alias("token")
        labeled_tokens = training_df.filter(vocabulary.allows(col("category"))).select(
            token, "category"
        )
        counts = Scratch.of_job(training_df.sparkSession).stage(
            labeled_tokens.groupBy("token", "category").count()
        )
        class_counts = dict(
            counts.filter(col("token").isNull()).select("category", "count").collect()
        )
        smoothed_total = sum(class_counts.values()) + len(vocabulary.categories)
        priors = {
            category: (class_counts.get(category, 0) + 1) / smoothed_total
            for category in vocabulary.categories
        }
        return cls(priors, counts.filter(col("token").isNotNull()))

    def save(self, store: Store) -> None:
        single_row_df = store.spark.range(1, numPartitions=1)
        priors = single_row_df.select(
            explode(_to_map_literal(self.priors)).alias("category", "prior")
        )
        store.commit(
            [TableWrite(_PRIORS_TABLE, priors), TableWrite(_COUNTS_TABLE, self.counts)]
        )

    @classmethod
    def load(cls, store: Store) -> CategoryModel:
        return cls(dict(store.read(_PRIORS_TABLE).collect()), store.read(_COUNTS_TABLE))

    def rank(self, df: DataFrame, tokens: Column, leave_out: bool = False) -> DataFrame:
        """Add ``ranking``, an array of all categories sorted by descending ``probability``.

        Each distinct token set is scored once. Rows with no known token fall back to the priors. Set
        ``leave_out`` for leave-one-out scoring of training rows: each row's contribution to the token
        counts of its own ``category`` is subtracted.
        """
        held_out_label = col("category") if leave_out else lit(None).cast("string")
        item_key = unhex(md5(to_json(struct("_tokens", "_own"))))
        keyed_df = df.withColumns(
            {"_tokens": tokens, "_own": held_out_label}
        ).withColumn("_item", item_key)
        keyed_df = Scratch.of_job(df.sparkSession).stage(keyed_df)
        adjusted_count = col("count") - col("category").eqNullSafe(col("_own")).cast(
            "int"
        )
        weight = log1p(
            adjusted_count
            / (_SMOOTHING * _to_map_literal(self.priors)[col("category")])
        )
        evidence_df = (
            keyed_df.select("_item", "_own", "_tokens")
            .distinct()
            .select("_item", "_own", explode_outer("_tokens").alias("token"))
            .transform(skew_join, self.counts, ["token"])
            .groupBy("_item", "category")
            .agg(F.sum(weight).alias("weight"))
            .groupBy("_item")
            .agg(
                map_from_entries(collect_list(struct("category", "weight"))).alias(
                    "evidence"
                )
            )
        )
        sorted_priors = sorted(self.priors.items(), key=lambda entry: -entry[1])
        fallback = array(
            *[struct(lit(prior), lit(category)) for category, prior in sorted_priors]
        )
        ranking = coalesce(
            "ranking",
            fallback.cast("array<struct<probability: double, category: string>>"),
        )
        ranked_df = salted_join(keyed_df, self._softmax(evidence_df), ["_item"], "left")
        return ranked_df.select(*df.columns, ranking.alias("ranking"))

    def _softmax(self, evidence_df: DataFrame) -> DataFrame:
        def compute_score(category: Column, log_prior: Column) -> Column:
            return log_prior + coalesce(try_element_at("evidence", category), lit(0.0))

        def to_prediction(entry: Column) -> Column:
            return struct(
                (entry["value"] / col("sum")).alias("probability"),
                entry["key"].alias("category"),
            )

        log_priors = _to_map_literal(
            {category: math.log(prior) for category, prior in self.priors.items()}
        )
        return (
            evidence_df.withColumn(
                "scores", transform_values(log_priors, compute_score)
            )
            .withColumn("top", array_max(map_values("scores")))
            .withColumn(
                "odds",
                transform_values("scores", lambda _, value: exp(value - col("top"))),
            )
            .withColumn(
                "sum", aggregate(map_values("odds"), lit(0.0), lambda acc, x: acc + x)
            )
            .select(
                "_item",
                sort_array(
                    transform(map_entries("odds"), to_prediction), asc=False
                ).alias("ranking"),
            )
        )


def name_tokens() -> Column:
    """Return the distinct words in the merchant key."""
    return array_distinct(words(col("business_or_person")))


def purchase_tokens() -> Column:
    """Return the merchant name tokens plus one token for the issuer's category."""
    return array_append(
        name_tokens(), concat_ws("", lit("issuer:"), "category_original")
    )


def split_by_date(
    history: DataFrame, vocabulary: Vocabulary, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split labeled card rows into training and test sets at ``cutoff``.

    The test set only includes merchants that are absent from the household's training rows.
    """
    labeled_df = history.filter(
        col("business_or_person").isNotNull()
        & (col("card_number") != CASH_CARD_NUMBER)
        & vocabulary.allows(col("category"))
    )
    training_df = labeled_df.filter(col("txn_date") < cutoff)
    test_df = labeled_df.filter(col("txn_date") >= cutoff)
    return training_df, salted_join(
        test_df, training_df.select(*MERCHANT_KEY).distinct(), MERCHANT_KEY, "left_anti"
    )


def predict(model: CategoryModel, purchases: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` using a model fitted on :func:`purchase_tokens`."""
    top_prediction = get("ranking", 0)
    return model.rank(purchases, purchase_tokens()).select(
        *purchases.columns,
        top_prediction["category"].alias("predicted_category"),
        top_prediction["probability"].alias("confidence"),
    )


def suggest_categories(
    mappings: DataFrame, merchants: DataFrame, vocabulary: Vocabulary, choices: int = 3
) -> DataFrame:
    """Return the top ``choices`` categories per merchant, using a model fitted on all households' ``mappings``."""
    ranked_df = CategoryModel.fit(mappings, name_tokens(), vocabulary).rank(
        merchants.select(*MERCHANT_KEY), name_tokens()
    )
    return ranked_df.select(
        *MERCHANT_KEY,
        posexplode(F.slice("ranking", 1, choices)).alias("index", "choice"),
    ).select(
        *MERCHANT_KEY,
        (col("index") + 1).alias("choice_no"),
        col("choice.category").alias("suggested_category"),
        col("choice.probability").alias("score"),
    )


def suspicion(mappings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Score mappings for likely mislabeling using leave-one-out predictions.

    Adds ``likely_category``, the top prediction, and ``suspicion``, one minus the probability of the stored category.
    """
    ranked_df = CategoryModel.fit(mappings, name_tokens(), vocabulary).rank(
        mappings, name_tokens(), leave_out=True
    )
    stored_category_entry = get(
        F.filter("ranking", lambda entry: entry["category"] == col("category")), 0
    )
    return ranked_df.select(
        *mappings.columns,
        get("ranking", 0)["category"].alias("likely_category"),
        (1 - stored_category_entry["probability"]).alias("suspicion"),
    )
