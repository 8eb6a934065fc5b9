"""Apply corrected timestamps and provenance labels to filing rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from filingtime.functions import labels
from filingtime.functions.clocks import (
    is_midnight,
    parse_utc_reading,
    reread_as_eastern,
    utc_clock,
    infer_zone,
)
from filingtime.functions.hashing import column
from filingtime.operators.facts import get_header_instants
from filingtime.relational import salted_join_with_counts, salted_join, union_by_name

STATUS_COLUMNS = (
    "timestamp_provenance",
    "timestamp_reference_id",
    "timestamp_interpretation",
)


def seed_release(raw: DataFrame) -> DataFrame:
    """Build the initial release from a snapshot whose clock values are known to be in New York time.

    Early filings use midnight as a placeholder for an unknown time, so those rows get a provenance
    label that later releases do not treat as evidence.
    """
    utc_reading = col("_utc_reading")
    label = (
        when(utc_reading.isNull(), "raw_missing")
        .when(is_midnight(utc_clock(utc_reading)), "historical_midnight_unverified")
        .otherwise("trusted_snapshot_eastern")
    )
    return _replace_columns(
        raw.withColumn("_utc_reading", parse_utc_reading("acceptance_datetime")),
        raw.columns,
        acceptance_datetime=reread_as_eastern(utc_reading),
        timestamp_provenance=label,
        timestamp_reference_id=col("accession_number"),
    )


def correct_filings(raw: DataFrame, resolved: DataFrame, facts: DataFrame) -> DataFrame:
    """Replace each row's raw clock string with its filing's resolved timestamp and add status columns.

    Rows of unresolved filings fall back to their clock value in New York time and are labelled unresolved.
    All rows and other columns are preserved. Row counts in the materialized ``facts`` identify skewed join keys.
    """
    corrections = resolved.selectExpr(
        "accession_number", "corrected_instant AS _instant", "provenance AS _label"
    )
    rows = salted_join_with_counts(
        raw,
        corrections,
        "accession_number",
        facts.selectExpr("accession_number", "raw_rows AS count"),
    )
    utc_reading = col("_utc_reading")
    instant = col("_instant")
    return _replace_columns(
        rows.withColumn("_utc_reading", parse_utc_reading("acceptance_datetime")),
        raw.columns,
        acceptance_datetime=coalesce(instant, reread_as_eastern(utc_reading)),
        timestamp_provenance=coalesce("_label", unresolved_label()),
        timestamp_reference_id=when(instant.isNotNull(), col("accession_number")),
        timestamp_interpretation=when(instant.isNull(), "unresolved").otherwise(
            infer_zone(utc_reading, instant, "anomalous")
        ),
    )


def unresolved_label() -> Column:
    """Return the provenance label for a snapshot row whose filing has no resolved timestamp."""
    return F.expr(
        "if(acceptance_datetime <> '', 'unresolved_raw_as_eastern', 'raw_missing')"
    )


def aggregate_late_headers(release: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the min and max of new and released header timestamps for each filing with a valid header."""
    released_instants = release.filter("timestamp_provenance = 'sgml'").selectExpr(
        "accession_number", "acceptance_datetime AS released_instant"
    )
    instant = coalesce("header_instant", "released_instant")
    return (
        union_by_name([get_header_instants(headers), released_instants])
        .groupBy("accession_number")
        .agg(
            F.min(instant).alias("least_instant"),
            F.max(instant).alias("greatest_instant"),
            count("header_instant").alias("good_headers"),
        )
        .filter("good_headers > 0")
    )


def apply_late_headers(release: DataFrame, header_summary: DataFrame) -> DataFrame:
    """Update release rows from ``aggregate_late_headers`` where all of a filing's header timestamps agree."""
    corrections = header_summary.filter("least_instant = greatest_instant").selectExpr(
        "accession_number", "least_instant AS _instant"
    )
    instant = col("_instant")
    rows = salted_join(release, corrections, "accession_number").withColumn(
        "_utc_reading", when(instant.isNotNull(), labels.source_reading())
    )
    updates = {
        "acceptance_datetime": instant,
        "timestamp_provenance": lit("sgml"),
        "timestamp_reference_id": col("accession_number"),
        "timestamp_interpretation": infer_zone(
            col("_utc_reading"), instant, "anomalous"
        ),
    }
    merged = {
        name: when(instant.isNull(), col(name)).otherwise(expr)
        for name, expr in updates.items()
    }
    return _replace_columns(rows, release.columns, **merged)


def _replace_columns(
    rows: DataFrame, original_columns: list[str], **updates: Column
) -> DataFrame:
    """Select ``original_columns`` in order, replacing or appending the columns in ``updates``."""
    selected = {name: column(name) for name in original_columns} | {
        name: expr.alias(name) for name, expr in updates.items()
    }
    return rows.select(*selected.values())
