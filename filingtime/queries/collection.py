"""Queries that plan evidence collection and parse stored responses into evidence."""

from pyspark.sql import DataFrame, SparkSession

from filingtime.operators import anchoring, blocks, cofilers, headers
from filingtime.operators.bootstrap import with_bootstrap
from filingtime.operators.facts import build_filing_facts
from filingtime.operators.live_search import LiveSearch
from filingtime.plans import collect
from filingtime.queries.dataset import Dataset
from filingtime.sources.scratch import materialize


def unresolved_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents to refetch because they contain recent filings that are unresolved in the release."""
    return _blocks(Dataset(spark, folder))


def sample_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Draw and freeze a reproducible sample of 200 unresolved blocks for a trial collection."""
    dataset = Dataset(spark, folder)
    return collect.sample_blocks(
        spark,
        dataset.path("prior_release"),
        dataset.path("raw_filings"),
        dataset.output("trial"),
    )


def wanted_block_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshot rows targeted by a live collection."""
    dataset = Dataset(spark, folder)
    return blocks.select_target_rows(dataset.raw, _blocks(dataset))


def collect_live_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Extract live wall-clock times from the stored responses for filings in unresolved blocks."""
    dataset = Dataset(spark, folder)
    paths = map(dataset.path, ("prior_release", "raw_filings", "live_responses"))
    return collect.collect_live_evidence(
        spark, *paths, dataset.output("live-evidence"), allow_empty=True
    )


def live_block_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the live collection's matches, cost and failure reasons per block."""
    dataset = Dataset(spark, folder)
    return LiveSearch(
        materialize(_blocks(dataset), "blocks"), dataset.raw, dataset.live_responses
    ).report()


def latest_block_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest live collection attempt for each block."""
    return blocks.get_latest_block_attempts(Dataset(spark, folder).block_attempts)


def pending_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unresolved blocks that an interrupted live collection has yet to fetch."""
    dataset = Dataset(spark, folder)
    return blocks.pending_blocks(_blocks(dataset), dataset.block_attempts)


def retry_pending_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted live collection and return the attempts made, at most two per block."""
    dataset = Dataset(spark, folder)
    paths = map(
        dataset.path,
        ("prior_release", "raw_filings", "block_attempts", "live_responses"),
    )
    return collect.retry_pending_blocks(spark, *paths, dataset.output("retries"))


def followup_header_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Write a header queue of the unresolved filings with conflicting evidence or no live match."""
    dataset = Dataset(spark, folder)
    paths = map(dataset.path, ("raw_filings", "prior_release", "block_attempts"))
    return collect.queue_followup_headers(
        spark, *paths, dataset.output("followups"), **dataset.evidence_paths
    )


def header_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build one request, including its URL, per queued filing."""
    return headers.requests(Dataset(spark, folder).header_queue)


def latest_header_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing's latest header attempt and whether it needs a retry."""
    return headers.summarize_attempts(Dataset(spark, folder).headers)


def pending_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header requests still pending after the recorded attempts."""
    dataset = Dataset(spark, folder)
    return headers.pending(dataset.header_queue, dataset.headers)


def parse_header_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each stored header response into an observation, including failures."""
    parsed_df = headers.parse_responses(Dataset(spark, folder).header_responses)
    result_cols = ("acceptance_datetime", "content_sha256", "sgml_header", "error")
    return parsed_df.select(
        "response_id", "accession_number", "retrieved_at", *result_cols
    )


def collect_header_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Process the header queue against the stored responses and return every attempt."""
    dataset = Dataset(spark, folder)
    queue_path = dataset.path("header_queue")
    responses_path = dataset.path("header_responses")
    attempts_df = collect.collect_header_evidence(
        spark, queue_path, responses_path, dataset.output("header-evidence")
    )
    result_cols = (
        "acceptance_datetime",
        "source_url",
        "retrieved_at",
        "http_status",
        "content_sha256",
        "error",
        "origin",
    )
    return attempts_df.select("accession_number", "attempt", "cik", *result_cols)


def consolidate_header_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Merge existing and newly fetched header attempts into one deduplicated table for the next update."""
    dataset = Dataset(spark, folder)
    logs = [dataset.path("header_observations")]
    responses = [dataset.path("header_responses")]
    return collect.consolidate_header_evidence(
        spark, dataset.output("headers"), logs=logs, responses=responses
    )


def consolidate_live_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the live observations into one deduplicated table for the next update."""
    dataset = Dataset(spark, folder)
    return collect.consolidate_live_evidence(
        spark, dataset.output("live"), logs=[dataset.path("live_observations")]
    )


def anchor_header_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Select the first and last eligible filing of each live response that has no anchor."""
    return anchoring.select_first_and_last(
        _find_anchor_candidates(Dataset(spark, folder))
    )


def plan_anchor_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Select a small set of headers that covers all unanchored live responses, using their shared filings."""
    return anchoring.minimal_cover(_find_anchor_candidates(Dataset(spark, folder)))


def cofiler_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of companies linked by shared filings, with the size of each."""
    return cofilers.find_cofiler_groups(Dataset(spark, folder).raw)


def _blocks(dataset: Dataset) -> DataFrame:
    return blocks.find_unresolved_blocks(dataset.prior, dataset.raw)


def _find_anchor_candidates(dataset: Dataset) -> DataFrame:
    facts_df = with_bootstrap(
        build_filing_facts(dataset.raw, dataset.prior, dataset.live)
    )
    return anchoring.anchor_candidates(dataset.live, facts_df, dataset.raw)
