"""Data profiling reports for a release and its evidence collection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    lit,
    percentile_approx,
    year,
)

from filingtime.functions.clocks import eastern_clock, is_midnight, time_of_day
from filingtime.functions.labels import is_fallback, is_supported
from filingtime.relational import keep, union_by_name, with_previous
from filingtime.sources.schemas import ROW_KEY_COLUMNS
from filingtime.sources.tables import create_small_table

# Filing acceptance hours in New York time, and the only form type issued outside them.
OPENS = timedelta(hours=6)
CLOSES = timedelta(hours=22)
AFTER_HOURS_FORM = "EFFECT"

# A HyperLogLog (HLL) sketch of 2^15 buckets takes 32 KB and has a standard error of about 0.6%.
_SKETCH_BITS = 15


def find_suspect_clocks(
    release: DataFrame, open_time: timedelta = OPENS, close_time: timedelta = CLOSES
) -> DataFrame:
    """Return unresolved rows at midnight or outside filing hours. Diagnostic only; never used to infer a time zone."""
    local_time = col("local_clock")
    outside_hours = ~time_of_day(local_time).between(open_time, close_time) & ~col(
        "form"
    ).eqNullSafe(AFTER_HOURS_FORM)
    return (
        release.filter(is_fallback() & isnotnull("acceptance_datetime"))
        .select(
            *ROW_KEY_COLUMNS, eastern_clock("acceptance_datetime").alias("local_clock")
        )
        .withColumns(
            {"at_midnight": is_midnight(local_time), "outside_hours": outside_hours}
        )
        .transform(keep, "at_midnight OR outside_hours")
    )


def compute_coverage_by_year(release: DataFrame) -> DataFrame:
    """Compute the share of rows supported by evidence, by filing year and provenance, by year, and in total.

    An empty release yields only the grand total row, with a null share.
    """
    return (
        release.withColumns(
            {
                "filing_year": year("filing_date"),
                "supported": is_supported(),
                "row_count": lit(1),
            }
        )
        .transform(_with_placeholder_row)
        .rollup("filing_year", "timestamp_provenance")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'year' ELSE 'total' END AS grain"
            ),
            F.sum("row_count").alias("row_count"),
            count_distinct("accession_number").alias("accessions"),
            count_if("supported").alias("supported_rows"),
        )
        .filter("row_count > 0 OR grain = 'total'")
        .selectExpr(
            "grain",
            "* EXCEPT (grain)",
            "try_divide(supported_rows, row_count) AS supported_share",
        )
    )


def estimate_distinct_counts(release: DataFrame) -> DataFrame:
    """Estimate distinct filings, companies and blocks by provenance and year, by provenance, and in total.

    HLL sketches are built once at the finest grain, then merged for the coarser grains.
    """
    sketch_columns = {
        "accessions": "accession_number",
        "companies": "cik",
        "blocks": "source_file",
    }
    sketches = release.groupBy(
        "timestamp_provenance", year("filing_date").alias("filing_year")
    ).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(source_col, _SKETCH_BITS).alias(name)
            for name, source_col in sketch_columns.items()
        ),
    )
    return (
        _with_placeholder_row(sketches)
        .rollup("timestamp_provenance", "filing_year")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'label' ELSE 'total' END AS grain"
            ),
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
        .filter("row_count > 0 OR grain = 'total'")
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def classify_block_conventions(release: DataFrame) -> DataFrame:
    """Classify each block as using one time zone, switching once, or mixing both, in chronological order.

    Rows are aggregated by instant first; within an instant, eastern is ordered before utc.
    """
    counts_by_instant = (
        release.filter(is_supported())
        .filter(
            "acceptance_datetime IS NOT NULL AND timestamp_interpretation IN ('utc', 'eastern')"
        )
        .groupBy("source_file", "acceptance_datetime")
        .agg(
            expr("count_if(timestamp_interpretation = 'utc') AS utc_rows"),
            expr("count_if(timestamp_interpretation = 'eastern') AS eastern_rows"),
        )
        .withColumns(
            {"starts_utc": expr("eastern_rows = 0"), "ends_utc": expr("utc_rows > 0")}
        )
    )
    convention_sql = """CASE WHEN switches > 1 THEN 'mixed' WHEN switches = 1 THEN 'switched'
        WHEN utc_rows > 0 THEN 'utc' ELSE 'eastern' END"""
    return (
        with_previous(
            counts_by_instant, "source_file", "acceptance_datetime", "ends_utc"
        )
        .withColumn(
            "switches",
            expr("if(previous <> starts_utc, 1, 0) + if(starts_utc <> ends_utc, 1, 0)"),
        )
        .groupBy("source_file")
        .agg(
            F.sum("utc_rows").alias("utc_rows"),
            F.sum("eastern_rows").alias("eastern_rows"),
            F.sum("switches").alias("switches"),
            expr("max(if(switches > 0, acceptance_datetime, NULL)) AS last_switch_at"),
        )
        .withColumn("convention", expr(convention_sql))
    )


def profile_acceptance_hours(release: DataFrame) -> DataFrame:
    """Compute the distribution of New York acceptance hours per form, counting each verified filing once."""
    form_window = Window.partitionBy("form")
    form_total = F.sum("filings").over(form_window)
    return (
        release.filter(is_supported())
        .dropna(subset=["accession_number", "form", "acceptance_datetime"])
        .groupBy("accession_number", "form")
        .agg(F.min("acceptance_datetime").alias("instant"))
        .groupBy("form", hour(eastern_clock("instant")).alias("local_hour"))
        .agg(count("*").alias("filings"))
        .withColumns(
            {
                "share": col("filings") / form_total,
                "cumulative_share": F.sum("filings").over(
                    form_window.orderBy("local_hour")
                )
                / form_total,
            }
        )
    )


def estimate_fetch_latency(attempt_log: DataFrame) -> DataFrame:
    """Estimate latency percentiles of header requests, by origin and HTTP status."""
    return (
        attempt_log.filter("elapsed_ms IS NOT NULL AND NOT isnan(elapsed_ms)")
        .groupBy("origin", "http_status")
        .agg(
            count("*").alias("attempts"),
            percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy=10_000).alias(
                "quantiles"
            ),
            F.max("elapsed_ms").alias("max_ms"),
        )
        .selectExpr(
            "origin",
            "http_status",
            "attempts",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p95_ms",
            "quantiles[2] AS p99_ms",
            "max_ms",
        )
    )


def _with_placeholder_row(counted: DataFrame) -> DataFrame:
    """Append a zero-count row, because a rollup of an empty DataFrame has no grand total."""
    return union_by_name(
        [counted, create_small_table(counted.sparkSession, [(0,)], "row_count bigint")]
    )
