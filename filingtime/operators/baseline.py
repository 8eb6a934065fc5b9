"""Evaluate a baseline that uses only clock pairs against an already corrected release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from filingtime.operators.facts import build_filing_facts, with_clock_readings
from filingtime.relational import keep, salted_join
from filingtime.sources.schemas import ROW_KEY_COLUMNS

_FALLBACK_MATCHES = (
    "count_if(coalesce(corrected_instant, eastern_reading) = reference_instant)"
)


def pair_overrides(old_raw: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the filings resolved from two raw snapshots alone, with the pair type that resolved each."""
    paired = keep(
        build_filing_facts(raw, earlier_raw=old_raw),
        "coalesce(snapshot_pair, cross_pair) IS NOT NULL",
    )
    return paired.selectExpr(
        "accession_number",
        "coalesce(snapshot_pair, cross_pair) AS corrected_instant",
        """CASE WHEN cross_pair IS NULL THEN 'snapshot_only' WHEN snapshot_pair IS NULL THEN 'duplicates_only'
           ELSE 'both' END AS evidence""",
    )


def coverage_by_step(old_raw: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the filings and rows covered by cross-snapshot pairs and by co-filer pairs."""
    metrics = [
        struct(
            lit(step).alias("step"),
            count(pair_col).alias("accessions"),
            expr(
                f"coalesce(sum(raw_rows) FILTER (WHERE {pair_col} IS NOT NULL), 0) AS row_count"
            ),
        )
        for step, pair_col in (
            ("snapshot", "snapshot_pair"),
            ("duplicates", "cross_pair"),
        )
    ]
    return (
        build_filing_facts(raw, earlier_raw=old_raw)
        .agg(array(*metrics).alias("steps"))
        .select(inline("steps"))
    )


def compare_with_release(
    old_raw: DataFrame, raw: DataFrame, release: DataFrame
) -> DataFrame:
    """Join each snapshot row to its pair override, if any, and to the release by block and filing.

    ``reference_rows`` counts the matching release rows. A row is comparable only if this is 1;
    otherwise ``reference_instant`` and ``reference_provenance`` are null.
    """
    reference = (
        release.filter("accession_number IS NOT NULL")
        .groupBy("source_file", "accession_number")
        .agg(
            expr("count(*) AS reference_rows"),
            expr(
                "if(count(*) = 1, min(acceptance_datetime), NULL) AS reference_instant"
            ),
            expr(
                "if(count(*) = 1, min(timestamp_provenance), NULL) AS reference_provenance"
            ),
        )
    )
    rows = raw.select(*ROW_KEY_COLUMNS, "acceptance_datetime")
    rows = salted_join(rows, reference, ("source_file", "accession_number"))
    rows = salted_join(
        rows, pair_overrides(old_raw, raw), "accession_number", probe=raw
    )
    return with_clock_readings(rows, "acceptance_datetime").selectExpr(
        *ROW_KEY_COLUMNS,
        "utc_reading",
        "eastern_reading",
        "coalesce(evidence, 'unresolved') AS evidence",
        "corrected_instant",
        "coalesce(reference_rows, 0) AS reference_rows",
        "reference_instant",
        "reference_provenance",
    )


def summarize_agreement(comparison: DataFrame) -> DataFrame:
    """Summarize agreement with the release by pair type, with and without the New York time fallback."""
    return (
        _filter_comparable_rows(comparison)
        .groupBy("evidence")
        .agg(
            expr("count(DISTINCT accession_number) AS accessions"),
            expr("count(*) AS row_count"),
            expr("count_if(corrected_instant = reference_instant) AS agree"),
            expr("count_if(disagrees) AS disagree"),
            expr(f"{_FALLBACK_MATCHES} AS fallback_matches"),
        )
    )


def fallback_accuracy(comparison: DataFrame) -> DataFrame:
    """Return a single row with the accuracy of pair overrides plus the New York fallback against the release."""
    counts = _filter_comparable_rows(comparison).selectExpr(
        "count(*) AS row_count", f"{_FALLBACK_MATCHES} AS matches"
    )
    return counts.withColumn("accuracy", try_divide("matches", "row_count"))


def unresolved_profile(comparison: DataFrame) -> DataFrame:
    """Count the unpaired rows that match the release under each time zone, grouped by release provenance."""
    return (
        _filter_comparable_rows(comparison)
        .filter("corrected_instant IS NULL")
        .groupBy("reference_provenance")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(eastern_reading = reference_instant) AS eastern_matches"),
            expr("count_if(utc_reading = reference_instant) AS utc_matches"),
        )
    )


def top_disagreements(comparison: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the (provenance, form) groups with the most mismatches between pairs and the release."""
    return (
        _filter_comparable_rows(comparison)
        .filter("disagrees")
        .groupBy("reference_provenance", "form")
        .agg(count("*").alias("row_count"))
        .orderBy(
            desc("row_count"),
            asc_nulls_last("reference_provenance"),
            asc_nulls_last("form"),
        )
        .limit(top_n)
    )


def count_exclusions(comparison: DataFrame) -> DataFrame:
    """Return a single row counting the compared rows and those with zero or multiple release matches."""
    return comparison.selectExpr(
        "count_if(reference_rows = 1) AS compared_rows",
        "count_if(reference_rows = 0) AS unmatched_rows",
        "count_if(reference_rows > 1) AS ambiguous_rows",
    )


def _filter_comparable_rows(comparison: DataFrame) -> DataFrame:
    disagrees = expr(
        "corrected_instant IS NOT NULL AND NOT corrected_instant <=> reference_instant"
    )
    return comparison.filter("reference_rows = 1").withColumn("disagrees", disagrees)
