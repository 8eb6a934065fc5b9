"""Jobs that convert wall-clock timestamps to instants: seeding, bootstrapping, and the full correction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filingtime import __version__
from filingtime.errors import InputError
from filingtime.operators import bootstrap, correction, resolution
from filingtime.operators.evidence import Evidence
from filingtime.operators.facts import build_filing_facts
from filingtime.session import hash_joins, run_concurrently
from filingtime.sources import files, lineage
from filingtime.sources.inputs import (
    read_header_log,
    read_live_log,
    read_prior,
    read_snapshot,
)
from filingtime.sources.runs import RUN_RECORD, utc_now
from filingtime.sources.scratch import materialize
from filingtime.sources.tables import read_table, write_and_verify, write_table

BOOTSTRAP_POLICY = "Unanimous supported instants that every new clock reproduces, and exact clock pairs"
CORRECTION_POLICY = "Headers, then carried-over instants and exact clock pairs, then the zone of a live version"


@dataclass(frozen=True)
class JobOutput:
    """The output directory of a job in this module, containing its tables and run record."""

    spark: SparkSession
    folder: str

    def path(self, table: str = "filings") -> str:
        """Return the path of an output table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str = "filings") -> DataFrame:
        """Read an output table."""
        return read_table(self.spark, self.path(table))

    def record(self) -> dict:
        """Read the run record, which states when and under which policy the tables were built."""
        return files.read_json(self.spark, f"{self.folder}/{RUN_RECORD}")


def seed_first_release(spark: SparkSession, raw: str, output: str) -> JobOutput:
    """Build the first release from a snapshot whose timestamps are known to be in New York time.

    Writes ``filings``; the run record reports the row count per provenance label.
    """
    snapshot = read_snapshot(spark, raw)
    with files.staged(spark, output) as staging_dir:
        started_at = utc_now()
        release = write_and_verify(
            correction.seed_release(snapshot), f"{staging_dir}/filings.parquet"
        )
        rows_per_label = dict(
            sorted(release.groupBy("timestamp_provenance").count().collect())
        )
        _write_run_record(
            spark, staging_dir, started_at, raw=raw, rows_per_label=rows_per_label
        )
    return JobOutput(spark, output)


def bootstrap_from_prior(
    spark: SparkSession, raw: str, prior: str, output: str
) -> JobOutput:
    """Carry resolved instants over from the previous release to a snapshot, and add clock pairs.

    Writes ``overrides``, ``rejections``, ``coverage`` and ``inputs`` atomically.
    """
    snapshot = read_snapshot(spark, raw)
    release = read_prior(spark, prior)
    with files.staged(spark, output) as staging_dir:
        started_at = utc_now()
        input_files = lineage.list_files(spark, {"current": [raw], "previous": [prior]})
        facts = materialize(
            bootstrap.with_bootstrap(build_filing_facts(snapshot, release)), "facts"
        )
        tables = {
            "inputs": input_files,
            "overrides": bootstrap.overrides(facts),
            "rejections": bootstrap.rejections(facts),
            "coverage": resolution.coverage(
                snapshot, {"bootstrap": facts.filter("bootstrap_instant IS NOT NULL")}
            ),
        }
        run_concurrently(spark, *_build_write_actions(tables, staging_dir))
        _write_run_record(spark, staging_dir, started_at, policy=BOOTSTRAP_POLICY)
    return JobOutput(spark, output)


def process_release(
    spark: SparkSession,
    raw: str,
    prior: str,
    output: str,
    *,
    live: Sequence[str] = (),
    headers: Sequence[str] = (),
    strict: bool = False,
) -> JobOutput:
    """Resolve the instant of each filing in a snapshot using all evidence, and write a candidate release.

    ``live`` and ``headers`` accept any number of evidence files, directories or glob patterns. The
    candidate ``filings`` is committed together with ``inputs`` and the ``Evidence.diagnostics`` tables,
    and only if its row count matches the snapshot and the snapshot did not change during the run.
    With ``strict``, the job fails if any row with timestamp text stays unresolved.
    """
    with hash_joins(spark), files.staged(spark, output) as staging_dir:
        started_at = utc_now()
        paths_by_role = {
            "current": [raw],
            "previous": [prior],
            "live": live,
            "sgml": headers,
        }
        input_files = lineage.list_files(spark, paths_by_role)
        manifest, *tables = run_concurrently(
            spark,
            partial(write_table, input_files, f"{staging_dir}/inputs.parquet"),
            partial(read_snapshot, spark, raw),
            partial(read_prior, spark, prior),
            partial(read_live_log, spark, live),
            partial(read_header_log, spark, headers),
        )
        evidence = Evidence(*tables)
        if strict and (
            blocking_rows := evidence.coverage()
            .filter("stage = 'final'")
            .first()["blocking_rows"]
        ):
            raise InputError(
                f"{blocking_rows} rows with clock text stay unresolved; collect evidence or drop strict mode"
            )

        run_concurrently(
            spark,
            lambda: write_and_verify(
                evidence.corrected(),
                f"{staging_dir}/filings.parquet",
                evidence.raw.count(),
            ),
            *_build_write_actions(evidence.diagnostics(), staging_dir),
        )
        lineage.require_unchanged(manifest, {"current": [raw]})
        _write_run_record(
            spark, staging_dir, started_at, policy=CORRECTION_POLICY, strict=strict
        )
    return JobOutput(spark, output)


def _build_write_actions(
    tables: Mapping[str, DataFrame], output_dir: str
) -> list[partial]:
    return [
        partial(write_table, table, f"{output_dir}/{name}.parquet")
        for name, table in tables.items()
    ]


def _write_run_record(
    spark: SparkSession, output_dir: str, started_at: str, **details
) -> None:
    record = {
        "started_at": started_at,
        "finished_at": utc_now(),
        "package_version": __version__,
        **details,
    }
    files.write_json(spark, f"{output_dir}/{RUN_RECORD}", record)
