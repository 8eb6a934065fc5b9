"""Queries for timestamp correction using all evidence sources, and for its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from filingtime.operators import inference, pairs, propagation, resolution
from filingtime.operators.bootstrap import with_bootstrap
from filingtime.operators.facts import build_filing_facts
from filingtime.plans import correct
from filingtime.queries.dataset import Dataset


def process_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build the candidate release: every snapshot row with its acceptance instant and provenance."""
    data = Dataset(spark, folder)
    raw_path = data.path("raw_filings")
    prior_path = data.path("prior_release")
    return correct.process_release(
        spark, raw_path, prior_path, data.output("candidate"), **data.evidence_paths
    ).read()


def live_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return filings whose snapshot and live timestamps represent the same instant in different time zones."""
    data = Dataset(spark, folder)
    return pairs.live_pairs(build_filing_facts(data.raw, live=data.live))


def unexplained_clock_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return filings with timestamp mismatches that a time zone conversion does not explain."""
    data = Dataset(spark, folder)
    return pairs.find_unexplained_gaps(data.raw, data.live)


def anchor_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return filings whose known instant can be used to infer a live response's time zone."""
    data = Dataset(spark, folder)
    return inference.select_anchors(
        with_bootstrap(build_filing_facts(data.raw, data.prior, data.live))
    )


def known_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known instants that inferred timestamps must not contradict."""
    data = Dataset(spark, folder)
    facts = with_bootstrap(build_filing_facts(data.raw, data.prior, data.live))
    return inference.get_known_instants(facts, data.prior, data.raw, data.headers)


def version_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time zone implied by each filing with a known instant, for each response containing it."""
    evidence = Dataset(spark, folder).evidence
    return inference.version_evidence(
        evidence.sightings, evidence.rules, evidence.headers
    )


def header_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return filings with header evidence for responses whose time zone the anchor filings do not determine."""
    evidence = Dataset(spark, folder).evidence
    anchors = inference.select_header_anchors(evidence.sightings, evidence.rules)
    return anchors.select(
        *inference.VERSION_COLUMNS, "accession_number", "header_first", "header_last"
    ).distinct()


def version_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each live response's time zone from its filings with known instants."""
    data = Dataset(spark, folder)
    return inference.version_rules(
        inference.sightings(data.live, _build_facts(data))
    ).drop("anchored")


def version_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Interpret each distinct live timestamp in its response's time zone, before any rejection checks."""
    proposals = Dataset(spark, folder).evidence.proposals()
    return proposals.select(
        *inference.VERSION_COLUMNS, "accession_number", "interpretation", "instant"
    )


def vetoed_inferences(spark: SparkSession, folder: str) -> DataFrame:
    """Return filings for which inference from a response's time zone was rejected, with the reasons."""
    return inference.vetoes(Dataset(spark, folder).evidence.weighed)


def inferred_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return instants inferred from a response's time zone that do not conflict with any evidence."""
    return inference.inferred(
        inference.evaluate_proposals(Dataset(spark, folder).evidence.proposals())
    )


def evidence_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return every candidate instant for each filing, with its provenance and priority."""
    evidence = Dataset(spark, folder).evidence
    return resolution.ledger(evidence.facts, evidence.weighed, evidence.headers)


def evidence_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return filings whose evidence contains conflicting instants."""
    data = Dataset(spark, folder)
    return resolution.disagreements(_build_facts(data), data.headers)


def resolve_accessions(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each filing to one instant and provenance label using its highest-priority evidence."""
    return Dataset(spark, folder).evidence.resolved.select(
        "accession_number", "corrected_instant", "provenance"
    )


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with a resolved instant before and after applying live and header evidence."""
    return Dataset(spark, folder).evidence.coverage()


def propagate_version_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time zone each response would be assigned if inferred instants were reused as anchors."""
    data = Dataset(spark, folder)
    return propagation.propagate_zones(data.live, data.prior, data.headers)


def _build_facts(data: Dataset) -> DataFrame:
    return with_bootstrap(
        build_filing_facts(data.raw, data.prior, data.live, data.headers)
    )
