"""Streaming jobs for header collection: response routing, retry tracking and health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit, when, window

from filingtime.functions.attempts import MAX_ATTEMPTS, is_valid_header, is_missing_tag
from filingtime.operators.headers import summarize_attempts, parse_responses
from filingtime.relational import union_by_name
from filingtime.sources import files, schemas
from filingtime.sources.runs import BatchLog
from filingtime.sources.tables import write_table
from filingtime.streaming.base import (
    FILES_PER_BATCH,
    UpsertTable,
    drain,
    read_landing_stream,
)

DESTINATIONS = ("evidence", "unavailable", "retry")
WINDOW_SECONDS, SLIDE_SECONDS = 600, 300

# HTTP status codes that indicate rate limiting.
THROTTLING_STATUSES = (429, 503)

_RETRY_STATE = {
    "accession_number": "string",
    "attempts": "bigint",
    "retrieved_at": "timestamp",
    "error": "string",
    "acceptance_datetime": "timestamp_ntz",
    "status": "string",
}
_HEALTH = {
    "window_start": "timestamp",
    "requests": "bigint",
    "failures": "bigint",
    "throttled": "bigint",
    "requests_per_second": "double",
    "mean_elapsed_ms": "double",
}


def route_headers(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse new header responses and route them to the evidence, unavailable and retry tables.

    Returns the union of the three tables, with each row's table name in ``destination``.
    """
    responses_df = read_landing_stream(
        spark, landing, schemas.HEADER_RESPONSES, files_per_batch
    )
    destination = (
        when(is_valid_header(), "evidence")
        .when(col("answered") & is_missing_tag(col("error")), "unavailable")
        .otherwise("retry")
    )
    routed_df = parse_responses(
        responses_df.withColumn("answered", isnull("error"))
    ).withColumn("destination", destination)
    schema = routed_df.drop("answered", "destination").schema
    tables = {
        name: BatchLog(spark, f"{output}/{name}", schema) for name in DESTINATIONS
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with files.private_folder(spark, output) as staging_dir:
            write_table(
                batch_df.drop("answered"),
                f"{staging_dir}/routed",
                partition_by=["destination"],
            )
            for name, table in tables.items():
                partition_path = f"{staging_dir}/routed/destination={name}"
                if files.exists(spark, partition_path) and not table.has(batch_id):
                    files.move(spark, partition_path, table.path(batch_id))

    drain(routed_df, write_batch, output)
    return union_by_name(
        table.read().withColumn("destination", lit(name))
        for name, table in tables.items()
    )


def track_retries(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each filing's latest header attempt and status into a table that a fetcher can poll."""
    attempts_df = read_landing_stream(
        spark, landing, schemas.HEADER_OBSERVATIONS, files_per_batch
    )
    table = UpsertTable(spark, output, _RETRY_STATE, ["accession_number"])
    drain(summarize_attempts(attempts_df, max_attempts), table.upsert, output, "update")
    return table.read()


def watch_fetch_health(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track request rate, failures, throttling and latency over sliding event-time windows."""
    metrics_df = (
        read_landing_stream(spark, landing, schemas.HEADER_RESPONSES, files_per_batch)
        .groupBy(
            window(
                "retrieved_at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
            )
        )
        .agg(
            count("*").alias("requests"),
            count("error").alias("failures"),
            count_if(col("http_status").isin(*THROTTLING_STATUSES)).alias("throttled"),
            avg("elapsed_ms").alias("mean_elapsed_ms"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "requests_per_second": col("requests") / WINDOW_SECONDS,
            }
        )
    )
    table = UpsertTable(spark, output, _HEALTH, ["window_start"])
    drain(metrics_df, table.upsert, output, "update")
    return table.read()
