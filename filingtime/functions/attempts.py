"""Column expressions for classifying and aggregating filing header fetch attempts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

# Error messages in header logs. Other tools share these logs and match on the message text.
MISSING_TAG = "ValueError: ACCEPTANCE-DATETIME tag not found"
BAD_DATE = "ValueError: bad date"

MAX_ATTEMPTS = 2


def is_valid_header() -> Column:
    """Return whether an attempt is usable as evidence: it has an acceptance time and no error. Never null."""
    return col("acceptance_datetime").isNotNull() & col("error").isNull()


def is_missing_tag(error: Column) -> Column:
    """Return whether the header was fetched but has no acceptance time tag. Never null."""
    return coalesce(error.startswith(MISSING_TAG), lit(False))


def is_retryable(error: Column) -> Column:
    """Return whether the attempt failed with a retryable error (anything but a missing tag). Never null."""
    return coalesce((error != "") & ~error.startswith(MISSING_TAG), lit(False))


def is_conclusive() -> Column:
    """Return whether an attempt has a terminal outcome: a valid header or a missing tag."""
    return is_valid_header() | is_missing_tag(col("error"))


def latest_attempt(*extra_cols: str, among: Column | None = None) -> Column:
    """Aggregate to the latest header attempt per group, optionally filtered by the ``among`` condition.

    Returns a struct with ``retrieved_at``, ``error``, ``acceptance_datetime`` and ``extra_cols``.
    Ties are broken by error, then acceptance time (ascending, nulls first), so the result is deterministic.
    """
    sort_key = (-unix_micros("retrieved_at")).alias("age")
    attempt = struct(
        sort_key, "retrieved_at", "error", "acceptance_datetime", *extra_cols
    )
    return F.min(attempt if among is None else when(among, attempt))
