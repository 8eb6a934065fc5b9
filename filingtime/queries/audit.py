"""Queries for auditing the previous release."""

from pyspark.sql import DataFrame, SparkSession

from filingtime.operators import audit
from filingtime.plans import audit as audit_jobs
from filingtime.queries.dataset import Dataset


def draw_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw and freeze a simple random sample of the release's rows."""
    dataset = Dataset(spark, folder)
    return audit_jobs.freeze_audit_sample(
        spark, dataset.output("audit"), release=dataset.path("prior_release")
    ).sample()


def audit_release(spark: SparkSession, folder: str) -> DataFrame:
    """Complete the audit using the header cache and stored responses, and compute the error rate's upper bound."""
    dataset = Dataset(spark, folder)
    return audit_jobs.audit_release(
        spark,
        dataset.path("header_responses"),
        dataset.output("audit"),
        sample=dataset.path("frozen_sample"),
        cache=[dataset.path("header_observations")],
    ).summary()


def audit_work_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each sampled filing as finished, cached or pending a fetch."""
    dataset = Dataset(spark, folder)
    return audit.work_plan(dataset.sample, dataset.headers)


def audit_cache_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cached header attempts that the audit can reuse instead of making a request."""
    dataset = Dataset(spark, folder)
    hits_df = audit.cache_hits(dataset.sample, dataset.headers)
    return hits_df.select(
        "accession_number",
        "cik",
        "acceptance_datetime",
        "retrieved_at",
        "error",
        "origin",
    )


def audit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sampled prediction with the latest header attempt for its filing."""
    dataset = Dataset(spark, folder)
    return audit.outcomes(
        dataset.sample, audit.latest_observations(dataset.sample, dataset.headers)
    )


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current audit counts and error bound without making further requests."""
    return audit.summary(audit_outcomes(spark, folder))


def audit_unavailable(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sampled rows that could not be verified, by cause."""
    return audit.unavailable(audit_outcomes(spark, folder))


def audit_by_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the audit results by the provenance of each prediction."""
    return audit.by_provenance(audit_outcomes(spark, folder))


def audit_by_filing_year(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the audit results by filing year, breaking down unverified rows by cause."""
    return audit.by_filing_year(
        audit_outcomes(spark, folder), Dataset(spark, folder).prior
    )
