"""Detect clock pairs: filings reported in both Eastern time and UTC, which determines their instant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    unix_micros,
    when,
)

from filingtime.functions.clocks import (
    HOUR_MICROS,
    parse_clock,
    parse_utc_reading,
    reread_as_eastern,
    utc_clock,
)
from filingtime.relational import keep, union_by_name


def summarize_clock_sets(raw: DataFrame) -> DataFrame:
    """Count distinct clock values, distinct CIKs and rows without a valid clock value per accession number.

    Each row is expanded into two, one for its clock value and one for its CIK. Spark's default plan
    for two distinct counts alongside other aggregates would expand it into three.
    """
    return (
        raw.filter("accession_number IS NOT NULL")
        .select(
            "accession_number", "cik", parse_clock("acceptance_datetime").alias("clock")
        )
        .selectExpr(
            "accession_number",
            "stack(2, clock, NULL, 1, NULL, cik, 0) AS (clock, cik, rows)",
        )
        .groupBy("accession_number", "clock", "cik")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("accession_number")
        .agg(
            count("clock").alias("clock_count"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            expr("sum(if(clock IS NULL, rows, 0)) AS invalid_rows"),
            count("cik").alias("cik_count"),
            F.sum("rows").alias("row_count"),
        )
    )


def find_cross_cik_pairs(facts: DataFrame) -> DataFrame:
    """Return filings whose co-filers report both time zones within one snapshot."""
    return _select_pairs(facts, "cross_pair", "raw_clocks.first")


def snapshot_pairs(facts: DataFrame) -> DataFrame:
    """Return filings reported in both time zones across the current and previous snapshots."""
    return _select_pairs(
        facts, "snapshot_pair", "least(raw_clocks.first, earlier_clocks.first)"
    )


def live_pairs(facts: DataFrame) -> DataFrame:
    """Return filings reported in both time zones across the snapshot and the live service."""
    return keep(facts, "live_pair IS NOT NULL").selectExpr(
        "accession_number", "live_pair AS corrected_instant"
    )


def find_unexplained_gaps(raw: DataFrame, live: DataFrame) -> DataFrame:
    """Return snapshot filings whose snapshot and live timestamps differ without forming a pair, with the reason."""
    readings = union_by_name(
        df.select(
            "accession_number",
            parse_utc_reading(text_col).alias("reading"),
            lit(in_raw).alias("in_raw"),
        )
        for df, text_col, in_raw in (
            (raw, "acceptance_datetime", True),
            (live, "acceptance_datetime_text", False),
        )
    )
    reading_stats = (
        readings.filter("accession_number IS NOT NULL")
        .groupBy("accession_number")
        .agg(
            count_distinct("reading").alias("clock_count"),
            F.min("reading").alias("first"),
            F.max("reading").alias("last"),
            bool_or(isnull("reading")).alias("has_invalid"),
            bool_or("in_raw").alias("in_raw"),
        )
    )
    gap_micros = unix_micros("last") - unix_micros("first")
    reason = (
        when(col("has_invalid"), "invalid_clock")
        .when(col("clock_count") > 2, "too_many_clocks")
        .when(reread_as_eastern("first") == col("last"), None)
        .when(gap_micros.isin(4 * HOUR_MICROS, 5 * HOUR_MICROS), "wrong_season")
        .otherwise("other_gap")
    )
    return (
        reading_stats.filter("in_raw AND clock_count > 1")
        .select(
            "accession_number",
            "clock_count",
            utc_clock("first").alias("first_clock"),
            utc_clock("last").alias("last_clock"),
            reason.alias("reason"),
        )
        .transform(keep, "reason IS NOT NULL")
    )


def _select_pairs(
    facts: DataFrame, instant_col: str, earlier_reading_sql: str
) -> DataFrame:
    return keep(facts, f"{instant_col} IS NOT NULL").select(
        "accession_number",
        utc_clock(expr(earlier_reading_sql)).alias("eastern_clock"),
        utc_clock(instant_col).alias("utc_clock"),
        col(instant_col).alias("corrected_instant"),
    )
