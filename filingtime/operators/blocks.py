"""Select the source documents (*blocks*) to fetch from the live service.

One response covers many filings, so fetching blocks is far cheaper than fetching one header per filing.
"""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, unix_micros

from filingtime.functions.attempts import MAX_ATTEMPTS
from filingtime.functions.clocks import NEW_YORK
from filingtime.functions.labels import is_fallback
from filingtime.relational import salted_join

DEFAULT_SINCE = date(2024, 1, 1)


def find_unresolved_blocks(
    release: DataFrame, raw: DataFrame, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Return the snapshot blocks with a filing accepted on or after ``since`` that is unresolved in the release."""
    cutoff = datetime.combine(since, time(), ZoneInfo(NEW_YORK))
    recent_unresolved = release.filter(
        is_fallback() & (col("acceptance_datetime") >= cutoff)
    )
    return (
        raw.groupBy("source_file")
        .agg(F.min("cik").cast("bigint").alias("cik"), count("*").alias("row_count"))
        .join(
            recent_unresolved.select("source_file").distinct(),
            "source_file",
            "left_semi",
        )
    )


def select_target_rows(raw: DataFrame, blocks: DataFrame) -> DataFrame:
    """Select the snapshot rows to look up. Resolved rows are included because they identify a response's time zone."""
    rows = raw.filter("accession_number IS NOT NULL").selectExpr(
        "source_file",
        "bigint(cik) AS cik",
        "accession_number",
        "acceptance_datetime AS zip_text",
    )
    return salted_join(
        rows, blocks.select("source_file", "cik"), ("source_file", "cik"), "left_semi"
    )


def get_latest_block_attempts(attempts: DataFrame) -> DataFrame:
    """Return each block's latest attempt and ``attempts`` count, preferring a success on timestamp ties."""
    result_cols = ("retrieved_at", "error", "matched_rows", "missing_rows", "requests")
    latest_attempt = F.min(
        struct((-unix_micros("retrieved_at")).alias("age"), *result_cols)
    )
    return (
        attempts.groupBy("block_name")
        .agg(count("*").alias("attempts"), latest_attempt.alias("newest"))
        .select("block_name", "attempts", *(f"newest.{name}" for name in result_cols))
    )


def pending_blocks(
    blocks: DataFrame, attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the blocks that were never attempted, or whose latest attempt failed with retries remaining."""
    latest_attempts = get_latest_block_attempts(attempts).selectExpr(
        "block_name AS source_file", "attempts", "error AS last_error"
    )
    return (
        blocks.join(latest_attempts, "source_file", "left")
        .fillna(0, "attempts")
        .filter(
            (col("attempts") == 0)
            | ((col("attempts") < max_attempts) & isnotnull("last_error"))
        )
    )
