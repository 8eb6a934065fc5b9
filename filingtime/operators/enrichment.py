"""Enrich a release with the company tables for analyses that depend on corrected timestamps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    flatten,
    size,
    sort_array,
    weekday,
    when,
    year,
)

from filingtime.functions.clocks import eastern_clock, time_of_day
from filingtime.functions.labels import is_supported
from filingtime.relational import lookup_join, salted_join

# New York trading hours, and the Form 8-K item used for earnings announcements.
MARKET_OPENS = timedelta(hours=9, minutes=30)
MARKET_CLOSES = timedelta(hours=16)
_EARNINGS_ITEM_PATTERN = r"(?:\A|,) *2\.02 *(?:,|\z)"


def summarize_earnings_sessions(release: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count verified earnings reports by exchange, year and trading session. Holidays are not considered."""
    clock = col("clock")
    trading_session = (
        when(weekday(clock) >= 5, "weekend")
        .when(time_of_day(clock) < MARKET_OPENS, "pre_market")
        .when(time_of_day(clock) < MARKET_CLOSES, "market_hours")
        .otherwise("after_close")
    )
    reports = (
        release.filter(
            is_supported()
            & (col("form") == "8-K")
            & col("item_codes").rlike(_EARNINGS_ITEM_PATTERN)
        )
        .dropna(subset=["accession_number", "acceptance_datetime"])
        .select(
            "cik",
            "accession_number",
            eastern_clock("acceptance_datetime").alias("clock"),
        )
        .distinct()
    )
    return (
        lookup_join(
            reports,
            tickers.select("cik", "exchange").dropna().distinct(),
            "cik",
            "inner",
        )
        .groupBy(
            "exchange",
            year(clock).alias("accepted_year"),
            trading_session.alias("trading_session"),
        )
        .agg(
            count_distinct("accession_number").alias("filings"),
            count_distinct("cik").alias("companies"),
        )
    )


def filing_index(release: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return one row per filing with its minimum date and form, all its filers and their tickers.

    ``time_status`` is ``supported`` if all rows with a supported label have the same timestamp,
    ``conflicting`` if they do not, and ``unverified`` if there are no such rows. ``accepted_at`` and
    its New York ``local_clock`` are set only for supported filings, so a fallback value is never
    mistaken for a verified timestamp.
    """
    supported_instant = when(is_supported(), col("acceptance_datetime"))
    by_filer = (
        release.filter("accession_number IS NOT NULL")
        .groupBy("accession_number", "cik", "form")
        .agg(
            count("*").alias("rows"),
            F.min("filing_date").alias("filing_date"),
            bool_or(when(is_supported(), supported_instant.isNull())).alias(
                "lacks_instant"
            ),
            F.min(supported_instant).alias("earliest"),
            F.max(supported_instant).alias("latest"),
        )
    )
    tickers_by_cik = tickers.groupBy("cik").agg(collect_set("ticker").alias("symbols"))
    return (
        lookup_join(by_filer, tickers_by_cik, "cik")
        .groupBy("accession_number")
        .agg(
            year(F.min("filing_date")).alias("filing_year"),
            F.min("filing_date").alias("filing_date"),
            F.min("form").alias("form"),
            F.sum("rows").alias("appearances"),
            _to_sorted_csv(collect_set("cik")).alias("ciks"),
            _to_sorted_csv(array_distinct(flatten(collect_set("symbols")))).alias(
                "tickers"
            ),
            expr("""CASE WHEN count(lacks_instant) = 0 THEN 'unverified'
                   WHEN bool_or(lacks_instant) OR min(earliest) < max(latest) THEN 'conflicting'
                   ELSE 'supported' END AS time_status"""),
            F.min("earliest").alias("accepted_at"),
        )
        .withColumn(
            "accepted_at", expr("if(time_status = 'supported', accepted_at, NULL)")
        )
        .withColumn("local_clock", eastern_clock("accepted_at"))
    )


def with_name_at_filing(
    filings: DataFrame, companies: DataFrame, former_names: DataFrame
) -> DataFrame:
    """Look up each row's company name as of its filing date.

    If several former names cover the date, the most recently adopted is used, with ties broken
    lexicographically. Names are indexed by company and filing year, so the filing rows are joined
    only once, each to a short list of date ranges.
    """
    current_names = companies.groupBy("cik").agg(
        F.min("company_name").alias("current_name")
    )
    rows = filings.selectExpr(
        "cik",
        "accession_number",
        "filing_date",
        "coalesce(year(filing_date), 0) AS year",
    )
    filing_years = rows.filter("cik IS NOT NULL").select("cik", "year").distinct()
    name_lookup = filing_years.join(
        build_name_ranges_by_year(former_names, filing_years), ["cik", "year"], "left"
    ).join(current_names, "cik", "left")
    rows = salted_join(rows, name_lookup, ("cik", "year"))
    former_name_sql = "array_min(filter(spans, span -> filing_date BETWEEN span.first_day AND span.last_day)).best.former_name"
    return rows.withColumn("former_name", expr(former_name_sql)).selectExpr(
        "cik",
        "accession_number",
        "filing_date",
        "coalesce(former_name, current_name) AS company_name",
        """CASE WHEN former_name IS NOT NULL THEN 'former' WHEN current_name IS NOT NULL THEN 'current'
           ELSE 'unknown' END AS name_source""",
    )


def build_name_ranges_by_year(
    former_names: DataFrame, filing_years: DataFrame
) -> DataFrame:
    """Collect the most recently adopted former name per date range for each given ``cik`` and ``year``.

    Ranges are clipped to the year, which bounds the size of each list.
    """
    return (
        former_names.filter(
            "cik IS NOT NULL AND former_name IS NOT NULL AND valid_from <= valid_to"
        )
        .join(filing_years, "cik")
        .filter("year BETWEEN year(valid_from) AND year(valid_to)")
        .groupBy(
            "cik",
            "year",
            expr("greatest(valid_from, make_date(year, 1, 1)) AS first_day"),
            expr("least(valid_to, make_date(year, 12, 31)) AS last_day"),
        )
        .agg(expr("min(struct(-unix_date(valid_from) AS age, former_name)) AS best"))
        .groupBy("cik", "year")
        .agg(expr("collect_list(struct(best, first_day, last_day)) AS spans"))
    )


def _to_sorted_csv(values: Column) -> Column:
    return when(
        size(values) > 0, array_join(sort_array(values).cast("array<string>"), ",")
    )
