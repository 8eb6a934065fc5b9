"""Queries that resolve timestamps using only the snapshot and the previous release."""

from pyspark.sql import DataFrame, SparkSession

from filingtime.operators import bootstrap, pairs
from filingtime.operators.facts import build_filing_facts
from filingtime.plans import correct
from filingtime.queries.dataset import Dataset


def seed_first_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build the first release from the trusted snapshot, which is known to be in New York time."""
    dataset = Dataset(spark, folder)
    return correct.seed_first_release(
        spark, dataset.path("trusted_snapshot"), dataset.output("first-release")
    ).read()


def bootstrap_from_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp overrides inherited from the previous release or derived from clock pairs."""
    dataset = Dataset(spark, folder)
    raw_path = dataset.path("raw_filings")
    prior_path = dataset.path("prior_release")
    return correct.bootstrap_from_prior(
        spark, raw_path, prior_path, dataset.output("bootstrap")
    ).read("overrides")


def accession_clock_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the wall-clock times recorded for each filing in the snapshot."""
    return pairs.summarize_clock_sets(Dataset(spark, folder).raw)


def prior_clock_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the previous snapshot's wall-clock times for filings in the current snapshot."""
    dataset = Dataset(spark, folder)
    return bootstrap.get_prior_clock_sets(dataset.prior, dataset.raw)


def snapshot_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find filings recorded in different time zones in the previous release and the snapshot."""
    dataset = Dataset(spark, folder)
    return pairs.snapshot_pairs(build_filing_facts(dataset.raw, dataset.prior))


def cross_cik_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find filings recorded in different time zones across co-filers in the snapshot."""
    return pairs.find_cross_cik_pairs(build_filing_facts(Dataset(spark, folder).raw))


def prior_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous release's rows for the snapshot's filings, flagging those supported by evidence."""
    dataset = Dataset(spark, folder)
    return bootstrap.get_prior_evidence(dataset.prior, dataset.raw)


def prior_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the previous release's supported timestamps for each filing still in the snapshot."""
    dataset = Dataset(spark, folder)
    return bootstrap.prior_consensus(dataset.prior, dataset.raw)


def prior_clock_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each new wall-clock time against its filing's prior timestamp, as both UTC and New York time."""
    dataset = Dataset(spark, folder)
    return bootstrap.prior_clock_checks(dataset.raw, dataset.prior)


def bootstrap_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filings whose prior timestamp cannot be inherited, with all rejection reasons."""
    return bootstrap.rejections(_build_facts(Dataset(spark, folder)))


def rejected_prior_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous release's timestamp and provenance for each rejected filing."""
    dataset = Dataset(spark, folder)
    return bootstrap.rejected_priors(_build_facts(dataset), dataset.prior)


def prior_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each snapshot row's prospective timestamp with the one in the previous release."""
    dataset = Dataset(spark, folder)
    return bootstrap.prior_comparison(dataset.raw, dataset.prior, _build_facts(dataset))


def evidence_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Count overrides by evidence type, rejections by reason and previous release rows by provenance."""
    dataset = Dataset(spark, folder)
    return bootstrap.count_evidence(_build_facts(dataset), dataset.prior, dataset.raw)


def _build_facts(dataset: Dataset) -> DataFrame:
    return bootstrap.with_bootstrap(build_filing_facts(dataset.raw, dataset.prior))
