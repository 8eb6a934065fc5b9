"""Pipelines that chain the other jobs: a full update cycle, and a replay of releases from stored snapshots."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from filingtime.operators.blocks import DEFAULT_SINCE
from filingtime.operators.changes import compare_candidates
from filingtime.plans.collect import (
    OBSERVATIONS,
    collect_header_evidence,
    collect_live_evidence,
)
from filingtime.plans.correct import JobOutput, process_release, seed_first_release
from filingtime.plans.extract import extract_archive
from filingtime.relational import union_by_name
from filingtime.session import run_concurrently
from filingtime.sources.inputs import with_status_columns
from filingtime.sources.lineage import inputs_identity
from filingtime.sources.runs import Run


def update_release_cycle(
    spark: SparkSession,
    archive: str,
    prior: str,
    live_responses: str,
    header_queue: str,
    header_responses: str,
    output: str,
    *,
    live: Sequence[str] = (),
    headers: Sequence[str] = (),
    since: date = DEFAULT_SINCE,
    resume: bool = False,
) -> DataFrame:
    """Extract a new archive, correct its timestamps, collect evidence for unresolved filings, and reprocess it.

    The stages are written to ``snapshot``, ``candidate-1``, ``evidence/live``, ``evidence/headers``
    and ``candidate-2``; a resumed run skips completed stages. Returns the effect of the new evidence:
    row counts grouped by their label in both candidates, and the number of changed timestamps.
    """
    inputs = {
        "archive": [archive],
        "previous": [prior],
        "live": live,
        "sgml": headers,
        "queue": [header_queue],
    }
    inputs |= {
        "live_responses": [live_responses],
        "header_responses": [header_responses],
    }
    run = Run.open(
        spark,
        output,
        {"inputs": inputs_identity(spark, inputs), "since": since},
        resume,
    )
    live_folder = run.path("evidence/live")
    header_folder = run.path("evidence/headers")

    def build_candidate(
        name: str, raw_path: str, **evidence_paths: Sequence[str]
    ) -> JobOutput:
        return _run_if_missing(
            run,
            name,
            partial(process_release, spark, raw_path, prior, **evidence_paths),
        )

    def run_first_pass() -> tuple:
        snapshot = extract_archive(spark, archive, run.path("snapshot"), resume=True)
        raw_path = snapshot.path("filings")
        first_candidate = build_candidate(
            "candidate-1", raw_path, live=live, headers=headers
        )
        collect_live_evidence(
            spark,
            first_candidate.path(),
            raw_path,
            live_responses,
            live_folder,
            since=since,
            allow_empty=True,
            resume=True,
        )
        return snapshot, first_candidate

    (snapshot, first_candidate), _ = run_concurrently(
        spark,
        run_first_pass,
        partial(
            collect_header_evidence,
            spark,
            header_queue,
            header_responses,
            header_folder,
            resume=True,
        ),
    )
    second_candidate = build_candidate(
        "candidate-2",
        snapshot.path("filings"),
        live=[*live, f"{live_folder}/{OBSERVATIONS}"],
        headers=[*headers, f"{header_folder}/{OBSERVATIONS}"],
    )
    return compare_candidates(first_candidate.read(), second_candidate.read())


def replay_release_chain(
    spark: SparkSession,
    trusted: str,
    output: str,
    *,
    snapshots: Sequence[str],
    live: Sequence[str] = (),
    headers: Sequence[str] = (),
    resume: bool = False,
) -> DataFrame:
    """Rebuild releases in order, using each as the prior for the next, and count their rows by label.

    ``release-0`` is seeded from the ``trusted`` snapshot, followed by one release per entry in ``snapshots``.
    A resumed run continues after the last complete release.
    """
    inputs = {"trusted": [trusted], "live": live, "sgml": headers}
    inputs |= {
        f"snapshot-{number}": [raw_path] for number, raw_path in enumerate(snapshots, 1)
    }
    run = Run.open(spark, output, {"inputs": inputs_identity(spark, inputs)}, resume)
    releases = [
        _run_if_missing(run, "release-0", partial(seed_first_release, spark, trusted))
    ]
    for number, raw_path in enumerate(snapshots, 1):
        build_release = partial(
            process_release,
            spark,
            raw_path,
            releases[-1].path(),
            live=live,
            headers=headers,
        )
        releases.append(_run_if_missing(run, f"release-{number}", build_release))

    group_cols = ("timestamp_provenance", "timestamp_interpretation")
    releases_df = union_by_name(
        with_status_columns(release.read()).select(
            lit(number).alias("release_number"), *group_cols, "accession_number"
        )
        for number, release in enumerate(releases)
    )
    return releases_df.groupBy("release_number", *group_cols).agg(
        count("*").alias("row_count"),
        count_distinct("accession_number").alias("accessions"),
    )


def _run_if_missing(run: Run, name: str, job: Callable[[str], JobOutput]) -> JobOutput:
    """Run a job unless its output already exists. The job must write its output atomically."""
    return (
        JobOutput(run.spark, run.path(name)) if run.has(name) else job(run.path(name))
    )
