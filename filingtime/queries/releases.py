"""Queries that validate, compare, update and export releases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filingtime.operators import changes, correction, extraction, gates
from filingtime.plans import extract, index, publish, update
from filingtime.queries.dataset import Dataset
from filingtime.relational import union_by_name
from filingtime.session import run_concurrently
from filingtime.sources.bundles import export_bundle
from filingtime.sources.inputs import read_filings
from filingtime.sources.release_store import ReleaseStore
from filingtime.sources.schemas import ROW_KEY_COLUMNS
from filingtime.sources.tables import (
    Fingerprint,
    read_table,
    write_fingerprinted,
    write_table,
)

_FILING_TABLES = ("raw_filings", "trusted_snapshot", "prior_release")


def validate_filing_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Check each filings table against the raw snapshot and prior release schemas, and count data quality issues."""
    data = Dataset(spark, folder)
    return gates.input_report(
        {name: read_filings(spark, data.path(name)) for name in _FILING_TABLES}
    )


def table_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count and order-independent hash of each filings table, for comparing copies."""
    tables = {
        name: read_table(spark, Dataset(spark, folder).path(name))
        for name in _FILING_TABLES
    }
    return union_by_name(
        df.agg(lit(name).alias("table_name"), *Fingerprint.measures(df.schema))
        for name, df in tables.items()
    )


def release_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the release checks on two candidates: the corrected snapshot (the audited table) and the first release."""
    data = Dataset(spark, folder)
    processed_path = data.output("candidate")
    audited_fingerprint, seed_profile = run_concurrently(
        spark,
        lambda: write_fingerprinted(data.evidence.corrected(), processed_path),
        partial(gates.ReleaseProfile.of, correction.seed_release(data.trusted)),
    )
    candidates = {
        "processed": gates.ReleaseProfile.of(read_table(spark, processed_path)),
        "first_release": seed_profile,
    }
    return gates.release_gate(
        candidates, read_filings(spark, data.path("prior_release")), audited_fingerprint
    )


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filing listings added, removed or changed between the trusted and current snapshots."""
    data = Dataset(spark, folder)
    return changes.snapshot_changes(data.trusted, data.raw)


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the differences between the previous release and the new candidate."""
    data = Dataset(spark, folder)
    return changes.release_changes(data.prior, data.evidence.corrected())


def merge_late_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Install the previous release in a store, merge in late-arriving headers and return the result."""
    data = Dataset(spark, folder)
    store_path = data.output("store")
    ReleaseStore(spark, store_path).install(data.prior)
    merged = publish.merge_late_headers(
        spark, store_path, headers=[data.path("header_observations")]
    )
    return merged.read().select(
        *ROW_KEY_COLUMNS, "acceptance_datetime", *correction.STATUS_COLUMNS
    )


def update_release_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full update cycle on the latest archive and report the changes caused by the collected evidence."""
    data = Dataset(spark, folder)
    paths = map(
        data.path,
        (
            "archive_members",
            "prior_release",
            "live_responses",
            "header_queue",
            "header_responses",
        ),
    )
    return update.update_release_cycle(
        spark, *paths, data.output("update"), **data.evidence_paths
    )


def replay_release_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the releases for the trusted snapshot, current snapshot and latest archive, in that order."""
    data = Dataset(spark, folder)
    latest_snapshot = extract.extract_archive(
        spark, data.path("archive_members"), data.output("snapshot")
    )
    snapshot_paths = [data.path("raw_filings"), latest_snapshot.path("filings")]
    return update.replay_release_chain(
        spark,
        data.path("trusted_snapshot"),
        data.output("chain"),
        snapshots=snapshot_paths,
        **data.evidence_paths
    )


def build_filing_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index partitioned by filing year: one row per filing, with its filers, tickers and resolved time."""
    data = Dataset(spark, folder)
    tickers_path = data.output("tickers")
    write_table(extraction.tickers(data.documents), tickers_path)
    return index.build_filing_index(
        spark, data.path("prior_release"), tickers_path, data.output("index")
    )


def export_evidence_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Export the evidence logs and the previous release as a bundle, and return its manifest."""
    data = Dataset(spark, folder)
    names = (
        "live_observations",
        "header_observations",
        "block_attempts",
        "prior_release",
    )
    manifest = export_bundle(
        spark,
        {name: read_table(spark, data.path(name)) for name in names},
        data.output("bundle"),
    )
    return manifest.selectExpr(
        "table_name",
        "filename",
        "array_join(column_names, ',') AS column_names",
        "row_count",
        "row_hash",
        "sha256",
    )
