"""Row-level hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, to_json, xxhash64
from pyspark.sql.types import StructType


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that JSON keys may contain."""
    return col("`" + name.replace("`", "``") + "`")


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Compute a 64-bit hash over all columns in ``schema``.

    ``xxhash64`` skips nulls, so each value is followed by a null flag. Otherwise, moving a value into
    an adjacent null column would not change the hash. Maps are not hashable and are serialized to JSON.
    """
    hash_inputs = [lit(seed).cast("bigint")]
    for field in schema:
        value = column(field.name)
        hash_inputs += [
            to_json(value) if "map<" in field.dataType.simpleString() else value,
            isnull(value),
        ]
    return xxhash64(*hash_inputs)
