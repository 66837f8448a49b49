"""Schema and data quality checks that report all failures instead of stopping at the first."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType


class ValidationError(ValueError):
    """Raised when a table fails validation. ``problems`` lists every failure."""

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` if it has every column of ``schema`` by exact name and type, or raise. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    problems = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            problems.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            problems.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if problems:
        raise ValidationError(problems)
    return df


@dataclass(frozen=True)
class Rule:
    """A column check. The ``broken`` predicate must never be null. Set ``shown`` to report the invalid value."""

    column: str
    name: str
    broken: Column
    shown: bool = False

    def failure(self) -> Column:
        bad_value = col(self.column) if self.shown else lit(None)
        violation = struct(
            lit(self.column).alias("column_name"),
            lit(self.name).alias("rule"),
            bad_value.cast("string").alias("bad_value"),
        )
        return when(self.broken, violation)


@dataclass(frozen=True)
class Checks:
    """A table's required schema and row-level validation rules."""

    schema: StructType
    rules: list[Rule]

    def failed(self) -> Column:
        return reduce(operator.or_, (rule.broken for rule in self.rules))

    def reasons(self) -> Column:
        """Return a row's violations as an array of ``column_name, rule, bad_value`` structs."""
        return array_compact(array(*[rule.failure() for rule in self.rules]))

    def accepted(self, df: DataFrame) -> DataFrame:
        return require_columns(df, self.schema).filter(~self.failed())

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows to quarantine, with all original columns plus ``reasons``."""
        return (
            require_columns(df, self.schema)
            .filter(self.failed())
            .withColumn("reasons", self.reasons())
        )

    def violations(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Return one row per input row and violated rule, identified by ``id_cols``."""
        return self.rejected(df).select(*id_cols, inline_outer("reasons"))

    def summary(self, df: DataFrame) -> DataFrame:
        """Count ``violations`` per column and rule."""
        return (
            self.violations(df)
            .groupBy("column_name", "rule")
            .agg(count("*").alias("violations"))
        )

    def enforce(self, df: DataFrame) -> int:
        """Return the number of rows checked, or raise a single error listing every violated rule."""
        count_exprs = [count_if(rule.broken) for rule in self.rules]
        row_count, *violation_counts = (
            require_columns(df, self.schema).agg(count("*"), *count_exprs).first()
        )
        problems = [
            f"{rule.column} breaks '{rule.name}' in {n} rows"
            for rule, n in zip(self.rules, violation_counts)
            if n
        ]
        if problems:
            raise ValidationError(sorted(problems))
        return row_count
