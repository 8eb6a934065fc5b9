"""Evaluate the pair-only baseline on the trusted and current snapshots against the previous release."""

from pyspark.sql import DataFrame, SparkSession

from filingtime.operators import baseline
from filingtime.plans import evaluate
from filingtime.queries.dataset import Dataset


def evaluate_pair_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement with the release for each pair type."""
    dataset = Dataset(spark, folder)
    paths = map(dataset.path, ("trusted_snapshot", "raw_filings", "prior_release"))
    return evaluate.evaluate_pair_baseline(spark, *paths, dataset.output("baseline"))


def baseline_pair_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filings that can be resolved from the two snapshots alone."""
    dataset = Dataset(spark, folder)
    return baseline.pair_overrides(dataset.trusted, dataset.raw)


def baseline_step_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the filings and rows covered by each of the two pairing steps."""
    dataset = Dataset(spark, folder)
    return baseline.coverage_by_step(dataset.trusted, dataset.raw)


def baseline_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Join each snapshot row to its pair override and the release's reference timestamp."""
    dataset = Dataset(spark, folder)
    return baseline.compare_with_release(dataset.trusted, dataset.raw, dataset.prior)


def baseline_fallback_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row-level accuracy of pair overrides with a fallback to New York time."""
    return baseline.fallback_accuracy(baseline_comparison(spark, folder))


def baseline_unresolved_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unpaired rows that match the release under each time zone interpretation."""
    return baseline.unresolved_profile(baseline_comparison(spark, folder))


def baseline_top_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 (provenance, form) groups with the most mismatches between pairs and the release."""
    return baseline.top_disagreements(baseline_comparison(spark, folder))
