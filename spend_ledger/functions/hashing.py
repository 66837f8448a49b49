"""Hash expressions for partitioning and bitsets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType


def key_hash(schema: StructType, key_columns: Sequence[str]) -> Column:
    """Hash the key columns after casting them to their ``schema`` types, so both sides of a join hash alike."""
    return xxhash64(
        *[col(name).try_cast(schema[name].dataType) for name in key_columns]
    )


def hash_to_bitmask(hash_value: Column) -> Column:
    """Return a 64-bit mask with one bit set, selected by the lowest six bits of the hash."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(hash_value, lit(64)).cast("int")
    )
