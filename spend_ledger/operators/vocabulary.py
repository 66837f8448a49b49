"""The allowed categories, used for both validation and the model's system prompt."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, try_element_at, when

# The category list is maintained manually, shared by all households and must fit in a prompt, so it
# does not grow with the data. A larger table is assumed to be the wrong input.
MAX_LISTINGS = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """Category names mapped to their distinct hints, both sorted by code point."""

    hints: dict[str, tuple[str, ...]]

    @classmethod
    def from_table(cls, categories: DataFrame) -> Vocabulary:
        """Load a ``category, hint_terms`` table, ignoring null categories and duplicates."""
        non_null_df = categories.filter(col("category").isNotNull()).select(
            "category", "hint_terms"
        )
        rows = non_null_df.take(MAX_LISTINGS + 1)
        if len(rows) > MAX_LISTINGS:
            rows = non_null_df.distinct().take(MAX_LISTINGS + 1)
        if len(rows) > MAX_LISTINGS:
            raise ValueError(
                f"The category list has more than {MAX_LISTINGS} distinct rows."
            )
        hints: dict[str, set[str | None]] = {}
        for category, hint in rows:
            hints.setdefault(category, set()).add(hint)
        return cls(
            {
                category: tuple(sorted(hints[category] - {None}))
                for category in sorted(hints)
            }
        )

    @property
    def categories(self) -> list[str]:
        return list(self.hints)

    def changed(
        self, adding: Collection[str] = (), dropping: Collection[str] = ()
    ) -> Vocabulary:
        return Vocabulary(
            {
                name: self.hints.get(name, ())
                for name in sorted({*self.hints, *adding} - {*dropping})
            }
        )

    def terms(self, category: str) -> list[str]:
        """Return the distinct example terms from a category's comma-separated hints."""
        terms = (
            term.strip(" ") for hint in self.hints[category] for term in hint.split(",")
        )
        return list(dict.fromkeys(filter(None, terms)))

    def as_array(self) -> Column:
        return lit(self.categories).cast("array<string>")

    def allows(self, category: Column) -> Column:
        """Return true where the value exactly matches an allowed category, and false otherwise, including for null."""
        return category.isNotNull() & category.isin(self.categories)

    def hint_of(self, category: Column) -> Column:
        """Return the category's first hint, or null if there is none."""
        first_hints = lit(
            [hints[0] if hints else None for hints in self.hints.values()]
        )
        return try_element_at(
            map_from_arrays(self.as_array(), first_hints.cast("array<string>")),
            category,
        )


def distinct_categories(categories: DataFrame) -> DataFrame:
    """Deduplicate the category list, keeping each category's first hint in sort order and its row count."""
    non_empty_hint = when(col("hint_terms") != "", col("hint_terms"))
    return (
        categories.filter(col("category") != "")
        .groupBy("category")
        .agg(
            F.min(non_empty_hint).alias("hint_terms"), count("*").alias("times_listed")
        )
    )
