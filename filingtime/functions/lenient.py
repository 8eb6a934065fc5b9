"""Lenient casts for JSON values: unparseable values become null instead of failing the job.

Spark's casts are more permissive than the source format (they accept padded numbers, or a bare year
as a date), so values are validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

_INTEGER = r"\A[+-]?\d+\z"
_LEADING_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_BOOLEAN = r"\A(?i:0|1|true|false|t|f|yes|no|y|n)\z"


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``string``, ``int``, ``bigint``, ``date`` or ``boolean``, returning null if invalid.

    Dates are parsed from the first ten characters, so a trailing time component cannot shift the date.
    """
    if data_type == "string":
        return text
    if data_type == "date":
        return when(text.rlike(_LEADING_DATE), substring(text, 1, 10).try_cast("date"))
    pattern = {"int": _INTEGER, "bigint": _INTEGER, "boolean": _BOOLEAN}[data_type]
    return when(text.rlike(pattern), text.try_cast(data_type))
