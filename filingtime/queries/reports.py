"""Reports on the previous release and on the evidence logs."""

from pyspark.sql import DataFrame, SparkSession

from filingtime.operators import changes, enrichment, extraction, profiles
from filingtime.queries.dataset import Dataset


def screen_suspect_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return unresolved rows whose local time is midnight or outside filing hours."""
    return profiles.find_suspect_clocks(Dataset(spark, folder).prior)


def provenance_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the release's evidence coverage by filing year and provenance, with subtotals."""
    return profiles.compute_coverage_by_year(Dataset(spark, folder).prior)


def approx_release_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of filings, companies and documents by provenance and year."""
    return profiles.estimate_distinct_counts(Dataset(spark, folder).prior)


def block_convention_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each source document's time zone convention as UTC, Eastern, switched once or mixed."""
    return profiles.classify_block_conventions(Dataset(spark, folder).prior)


def acceptance_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of acceptance hours, in New York time, for each form type."""
    return profiles.profile_acceptance_hours(Dataset(spark, folder).prior)


def earnings_session_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Count earnings reports by exchange, year and the trading session in which they were accepted."""
    data = Dataset(spark, folder)
    return enrichment.summarize_earnings_sessions(
        data.prior, extraction.tickers(data.documents)
    )


def name_at_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the company name as of the filing date for each release row."""
    data = Dataset(spark, folder)
    documents = data.stored_documents("company", "former_names")
    return enrichment.with_name_at_filing(
        data.prior, extraction.companies(documents), extraction.former_names(documents)
    )


def live_clock_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize timestamp changes between consecutive retrievals of each live document."""
    return changes.live_clock_drift(Dataset(spark, folder).live)


def approx_fetch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate header request latency percentiles by origin and HTTP status."""
    return profiles.estimate_fetch_latency(Dataset(spark, folder).headers)
