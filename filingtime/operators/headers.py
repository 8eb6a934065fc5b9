"""Parse stored filing header responses and track pending requests and retries."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    decode,
    expr,
    isnull,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    row_number,
    sha2,
    when,
)

from filingtime.functions.attempts import (
    BAD_DATE,
    MAX_ATTEMPTS,
    MISSING_TAG,
    is_valid_header,
    is_retryable,
    latest_attempt,
)
from filingtime.functions.clocks import parse_clock
from filingtime.functions.names import HEADER_BASE_URL, header_url
from filingtime.relational import lookup_join
from filingtime.sources.schemas import HEADER_OBSERVATIONS
from filingtime.sources.scratch import materialize

# Schema of a collection's attempt log: the header observation, attempt number and response ID.
ATTEMPT_LOG_SCHEMA = HEADER_OBSERVATIONS | {"attempt": "int", "response_id": "bigint"}

# Matches the header's acceptance timestamp, formatted as yyyyMMddHHmmss in New York time.
_ACCEPTANCE_TAG_PATTERN = r"<ACCEPTANCE-DATETIME>\s*(\d{14})"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with its decoded text, checksum and acceptance time. Supports streaming.

    Failed requests, missing tags and invalid dates are reported in ``error``; no rows are dropped.
    """
    content = expr("CASE WHEN error IS NULL THEN coalesce(body, X'') END")
    iso_text = regexp_replace(
        "digits", r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    error = coalesce(
        "error",
        when(col("digits") == "", MISSING_TAG).when(
            isnull("acceptance_datetime"), BAD_DATE
        ),
    )
    return (
        responses.withColumns(
            {
                "sgml_header": decode(content, "ISO-8859-1"),
                "content_sha256": sha2(content, 256),
            }
        )
        .withColumn("digits", regexp_extract("sgml_header", _ACCEPTANCE_TAG_PATTERN, 1))
        .withColumn("acceptance_datetime", parse_clock(iso_text))
        .withColumn("error", error)
        .drop("body", "digits")
    )


def targets(queue: DataFrame) -> DataFrame:
    """Deduplicate the queue by accession. The header is available under any of its CIKs, so use the minimum."""
    return (
        queue.filter("accession_number IS NOT NULL")
        .groupBy("accession_number")
        .agg(F.min("cik").alias("cik"))
    )


def requests(queue: DataFrame, base_url: str = HEADER_BASE_URL) -> DataFrame:
    """Return the queue's ``targets`` with their header URLs."""
    return targets(queue).withColumn(
        "source_url", header_url(col("cik"), col("accession_number"), base_url)
    )


def summarize_attempts(
    attempt_log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the attempt count, latest attempt and status for each accession. Supports streaming.

    ``status`` is ``ok``, ``retry``, ``exhausted`` or ``unavailable``.
    """
    status = (
        when(is_valid_header(), "ok")
        .when(_has_retries_left(max_attempts), "retry")
        .when(is_retryable(col("error")), "exhausted")
        .otherwise("unavailable")
    )
    return (
        attempt_log.groupBy("accession_number")
        .agg(count("*").alias("attempts"), latest_attempt().alias("latest"))
        .select(
            "accession_number",
            "attempts",
            "latest.retrieved_at",
            "latest.error",
            "latest.acceptance_datetime",
        )
        .withColumn("status", status)
    )


def pending(
    queue: DataFrame,
    attempt_log: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
    base_url: str = HEADER_BASE_URL,
) -> DataFrame:
    """Return the ``requests`` that have not been attempted or are eligible for retry."""
    return (
        requests(queue, base_url)
        .join(summarize_attempts(attempt_log, max_attempts), "accession_number", "left")
        .filter("status IS NULL OR status = 'retry'")
        .selectExpr(
            "accession_number",
            "cik",
            "source_url",
            "coalesce(attempts, 0) AS attempts",
            "error AS last_error",
        )
    )


def build_next_attempts(
    targets_df: DataFrame,
    responses: DataFrame,
    attempt_log: DataFrame,
    origin: Column,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Build the attempts for ``targets_df`` that follow those in ``attempt_log``, using ``ATTEMPT_LOG_SCHEMA``.

    Each accession's stored responses are assigned to attempts chronologically. Attempts continue
    while the error is retryable, up to ``max_attempts``. Only the bodies selected by
    ``get_earliest_responses`` are parsed; if that set is small, no other bodies are shuffled.
    """
    progress = attempt_log.groupBy("accession_number").agg(
        F.max("attempt").alias("attempts"), max_by("error", "attempt").alias("error")
    )
    pending_targets = (
        targets_df.join(progress, "accession_number", "left")
        .filter(isnull("attempts") | _has_retries_left(max_attempts))
        .selectExpr(
            "accession_number", "cik", "coalesce(attempts, 0) AS earlier_attempts"
        )
    )
    unlogged = find_unlogged_responses(targets_df, responses, attempt_log)
    selected_responses = materialize(
        get_earliest_responses(pending_targets, unlogged, max_attempts), "responses"
    )
    response_window = _response_order_window()
    all_previous_retryable = bool_and(is_retryable(col("error"))).over(
        response_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        responses.drop("cik", "accession_number", "retrieved_at")
        .join(selected_responses, "response_id")
        .withColumn("turn", row_number().over(response_window))
        .transform(parse_responses)
        .withColumn("needed", coalesce(all_previous_retryable, lit(True)))
        .withColumn("attempt", col("earlier_attempts") + col("turn"))
        .filter(col("needed") & (col("attempt") <= max_attempts))
        .withColumn("origin", origin)
        .select(*ATTEMPT_LOG_SCHEMA)
    )


def find_unlogged_responses(
    targets_df: DataFrame, responses: DataFrame, attempt_log: DataFrame
) -> DataFrame:
    """Return the responses for ``targets_df`` that are not in ``attempt_log``.

    If the target set is small, responses for other accessions are not shuffled.
    """
    target_responses = lookup_join(
        responses, targets_df, "accession_number", "left_semi"
    )
    return target_responses.join(
        attempt_log.select("response_id"), "response_id", "left_anti"
    )


def get_earliest_responses(
    targets_df: DataFrame, responses: DataFrame, limit: int
) -> DataFrame:
    """Join each target to the IDs and retrieval times of its first ``limit`` responses.

    Spark applies the limit in each task before the shuffle, so an accession with very many
    responses does not cause partition skew.
    """
    return (
        responses.select("accession_number", "retrieved_at", "response_id")
        .withColumn("turn", row_number().over(_response_order_window()))
        .filter(col("turn") <= limit)
        .drop("turn")
        .distinct()
        .join(targets_df, "accession_number")
    )


def _response_order_window() -> WindowSpec:
    return Window.partitionBy("accession_number").orderBy("retrieved_at", "response_id")


def _has_retries_left(max_attempts: int) -> Column:
    return is_retryable(col("error")) & (col("attempts") < max_attempts)
