"""Tests for the timestamp correction rules and jobs, using cases with known ground truth."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filingtime.errors import InputError, VerificationError
from filingtime.functions.attempts import MISSING_TAG
from filingtime.operators.evidence import Evidence
from filingtime.plans import correct
from filingtime.plans.evaluate import evaluate_pair_baseline
from filingtime.sources import files
from tests.building import (
    FETCHED_AT,
    header_row,
    live_row,
    raw_row,
    released_row,
    collect_sorted_rows,
    utc,
    write,
)

TRUE_TIMESTAMP = utc("2025-07-01T16:00")
EASTERN = "2025-07-01T12:00:00Z"
UTC = "2025-07-01T16:00:00Z"
STRAY = "2025-07-01T16:07:00Z"
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
FALLBACK = ("unresolved_raw_as_eastern", "unresolved")

# Snapshot rows per filing, as (CIK, raw timestamp, expected timestamp, provenance, interpretation).
CASES = {
    "label of the prior beats a pair": [(1, UTC, TRUE_TIMESTAMP, "sgml", "utc")],
    "inherited": [(1, EASTERN, TRUE_TIMESTAMP, "trusted_snapshot_eastern", "eastern")],
    "fallback clock pairs": [(1, UTC, TRUE_TIMESTAMP, "snapshot_pair", "utc")],
    "co-filers": [
        (1, EASTERN, TRUE_TIMESTAMP, "cross_cik_pair", "eastern"),
        (2, UTC, TRUE_TIMESTAMP, "cross_cik_pair", "utc"),
    ],
    "one company": [
        (1, EASTERN, TRUE_TIMESTAMP, *FALLBACK),
        (1, UTC, TRUE_TIMESTAMP + 4 * HOUR, *FALLBACK),
    ],
    "live pair": [(1, EASTERN, TRUE_TIMESTAMP, "live_pair", "eastern")],
    "inferred from an anchor": [(1, UTC, TRUE_TIMESTAMP, "live_file_inferred", "utc")],
    "vetoed by its header": [(1, EASTERN, TRUE_TIMESTAMP, "sgml", "eastern")],
    "header as anchor": [(1, EASTERN, TRUE_TIMESTAMP, "sgml", "eastern")],
    "inferred from a header": [
        (1, EASTERN, TRUE_TIMESTAMP, "live_file_inferred", "eastern")
    ],
    "looks utc": [(1, EASTERN, TRUE_TIMESTAMP, "live_pair", "eastern")],
    "looks eastern": [(1, UTC, TRUE_TIMESTAMP, "live_pair", "utc")],
    "in a mixed version": [(1, UTC, TRUE_TIMESTAMP + 4 * HOUR, *FALLBACK)],
    "matches neither zone": [
        (1, STRAY, TRUE_TIMESTAMP + 4 * HOUR + 7 * MINUTE, *FALLBACK)
    ],
    "prior not unanimous": [(1, EASTERN, TRUE_TIMESTAMP, *FALLBACK)],
    "headers tie above a pair": [
        (1, EASTERN, TRUE_TIMESTAMP, *FALLBACK),
        (2, UTC, TRUE_TIMESTAMP + 4 * HOUR, *FALLBACK),
    ],
    "header beats a pair": [
        (cik, text, TRUE_TIMESTAMP + MINUTE, "sgml", "anomalous")
        for cik, text in ((1, EASTERN), (2, UTC))
    ],
    "rejection is not final": [(1, STRAY, TRUE_TIMESTAMP, "sgml", "anomalous")],
    "least label wins": [(1, UTC, TRUE_TIMESTAMP, "live_pair", "utc")],
    "no clock": [
        (1, "", None, "raw_missing", "unresolved"),
        (2, None, None, "raw_missing", "unresolved"),
    ],
    "unreadable clock": [(1, "n/a", None, *FALLBACK)],
    "error is no evidence": [(1, EASTERN, TRUE_TIMESTAMP, *FALLBACK)],
    None: [
        (1, EASTERN, TRUE_TIMESTAMP, *FALLBACK),
        (2, UTC, TRUE_TIMESTAMP + 4 * HOUR, *FALLBACK),
    ],
}
RAW_ROWS = [
    raw_row(name, text, cik=cik)
    for name, rows in CASES.items()
    for cik, text, *_ in rows
]
PRIOR_ROWS = [
    released_row("label of the prior beats a pair", TRUE_TIMESTAMP, "sgml"),
    released_row("inherited", TRUE_TIMESTAMP, "trusted_snapshot_eastern"),
    released_row("fallback clock pairs", TRUE_TIMESTAMP, *FALLBACK),
    released_row("least label wins", TRUE_TIMESTAMP, *FALLBACK),
    released_row("matches neither zone", TRUE_TIMESTAMP, "sgml"),
    released_row("rejection is not final", TRUE_TIMESTAMP, "live_pair"),
    released_row("prior not unanimous", TRUE_TIMESTAMP, "live_pair"),
    released_row("prior not unanimous", TRUE_TIMESTAMP + HOUR, "live_pair"),
]
VERSIONS = {
    None: {
        "live pair": UTC,
        "inferred from an anchor": UTC,
        "vetoed by its header": EASTERN,
        None: STRAY,
    },
    FETCHED_AT: {"header as anchor": EASTERN, "inferred from a header": EASTERN},
    FETCHED_AT
    + HOUR: {
        "looks utc": UTC,
        "looks eastern": EASTERN,
        "in a mixed version": UTC,
        "least label wins": EASTERN,
    },
}
LIVE_ROWS = [
    live_row(name, text, retrieved_at=ts)
    for ts, filings in VERSIONS.items()
    for name, text in filings.items()
]
HEADER_ROWS = [
    *(
        header_row(name, "2025-07-01T12:00")
        for name in ("vetoed by its header", "header as anchor")
    ),
    *(
        header_row(name, "2025-07-01T12:00")
        for name in ("rejection is not final", "headers tie above a pair")
    ),
    *(
        header_row(name, "2025-07-01T12:01")
        for name in ("headers tie above a pair", "header beats a pair")
    ),
    header_row("error is no evidence", "2025-07-01T09:00", error=MISSING_TAG),
]
OUTCOME_COLUMNS = (
    "accession_number",
    "cik",
    "acceptance_datetime",
    "timestamp_provenance",
    "timestamp_interpretation",
)


@pytest.fixture(scope="module")
def paths(tmp_path_factory) -> dict[str, str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    tables = {
        "raw_filings": RAW_ROWS,
        "prior_release": PRIOR_ROWS,
        "live_observations": LIVE_ROWS,
        "header_observations": HEADER_ROWS,
    }
    return {
        name.split("_")[0]: write(input_dir / f"{name}.parquet", name, rows)
        for name, rows in tables.items()
    }


@pytest.fixture(scope="module")
def candidate(spark, paths, tmp_path_factory) -> correct.JobOutput:
    output_dir = str(tmp_path_factory.mktemp("run") / "candidate")
    evidence_paths = {"live": [paths["live"]], "headers": [paths["header"]]}
    return correct.process_release(
        spark, paths["raw"], paths["prior"], output_dir, **evidence_paths
    )


@pytest.fixture(scope="module")
def outcomes(candidate) -> list[tuple]:
    return collect_sorted_rows(candidate.read(), *OUTCOME_COLUMNS)


@pytest.mark.parametrize("name", CASES)
def test_correction_matches_expected_outcome(outcomes, name):
    assert [row[1:] for row in outcomes if row[0] == name] == [
        (cik, *expected) for cik, _, *expected in CASES[name]
    ]


def test_writes_candidate_diagnostics(candidate):
    assert collect_sorted_rows(candidate.read("rejections")) == [
        ("matches neither zone", "current_clock_matches_neither_timezone"),
        ("prior not unanimous", "conflicting_prior_instants"),
        ("rejection is not final", "current_clock_matches_neither_timezone"),
    ]
    assert candidate.read("rejected_priors").count() == 3
    assert collect_sorted_rows(candidate.read("vetoes")) == [
        ("vetoed by its header", False, False, True)
    ]
    rules_df = candidate.read("version_rules")
    evidence_df = candidate.read("version_evidence")
    assert collect_sorted_rows(rules_df, "retrieved_at", "interpretation") == [
        (None, "utc"),
        (FETCHED_AT, "eastern"),
    ]
    assert collect_sorted_rows(
        evidence_df.filter("pass_number = 2"), "accession_number"
    ) == [("header as anchor",)]
    assert collect_sorted_rows(candidate.read("disagreements"), "accession_number") == [
        ("header beats a pair",),
        ("headers tie above a pair",),
    ]
    assert collect_sorted_rows(candidate.read("coverage")) == [
        ("bootstrap", 29, 10, 19, 17, False),
        ("final", 29, 16, 13, 11, False),
    ]
    assert collect_sorted_rows(candidate.read("inputs"), "role") == [
        ("current",),
        ("live",),
        ("previous",),
        ("sgml",),
    ]
    assert candidate.record()["policy"] == correct.CORRECTION_POLICY


def test_pyarrow_reads_timestamps_as_utc(candidate):
    assert pq.read_table(candidate.path()).schema.field(
        "acceptance_datetime"
    ).type == pa.timestamp("us", "UTC")


def test_rerun_with_only_prior_release_preserves_resolved_timestamps(
    spark, paths, candidate, tmp_path
):
    rerun_output = correct.process_release(
        spark, paths["raw"], candidate.path(), str(tmp_path / "again")
    )
    resolved_rows = collect_sorted_rows(
        candidate.read().filter("timestamp_interpretation IN ('utc', 'eastern')"),
        *OUTCOME_COLUMNS,
    )
    assert set(resolved_rows) <= set(
        collect_sorted_rows(rerun_output.read(), *OUTCOME_COLUMNS)
    )


def test_rejects_existing_output_dir(spark, paths, candidate):
    with pytest.raises(FileExistsError):
        correct.process_release(spark, paths["raw"], paths["prior"], candidate.folder)
    with pytest.raises(FileExistsError):
        correct.bootstrap_from_prior(
            spark, paths["raw"], paths["prior"], candidate.folder
        )
    with pytest.raises(FileExistsError):
        correct.seed_first_release(spark, paths["raw"], candidate.folder)


def test_rejects_schema_mismatches_and_missing_inputs(spark, paths, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(InputError, match="acceptance_datetime must be string"):
        correct.seed_first_release(spark, paths["prior"], output_dir)
    with pytest.raises(
        InputError, match="timestamp_provenance must be string but is absent"
    ):
        correct.bootstrap_from_prior(spark, paths["raw"], paths["raw"], output_dir)
    with pytest.raises(InputError, match="header observations"):
        correct.process_release(
            spark, paths["raw"], paths["prior"], output_dir, headers=[paths["live"]]
        )
    with pytest.raises(FileNotFoundError):
        correct.process_release(
            spark, paths["raw"], paths["prior"], output_dir, live=[f"{tmp_path}/typo-*"]
        )
    assert os.listdir(tmp_path) == []


def test_strict_mode_fails_only_on_unresolved_non_empty_timestamps(
    spark, paths, tmp_path
):
    with pytest.raises(InputError, match="stay unresolved"):
        correct.process_release(
            spark, paths["raw"], paths["prior"], str(tmp_path / "strict"), strict=True
        )
    assert os.listdir(tmp_path) == []
    raw_path = write(
        tmp_path / "raw.parquet",
        "raw_filings",
        [raw_row("inherited", UTC), raw_row("no clock", "")],
    )
    strict_output = correct.process_release(
        spark, raw_path, paths["prior"], str(tmp_path / "strict"), strict=True
    )
    assert strict_output.read().count() == 2


def test_writes_no_candidate_if_snapshot_changes_during_run(
    spark, paths, tmp_path, monkeypatch
):
    write(tmp_path / "raw" / "first.parquet", "raw_filings", RAW_ROWS)
    original_corrected = Evidence.corrected

    def add_file_then_correct(evidence):
        write(tmp_path / "raw" / "second.parquet", "raw_filings", RAW_ROWS)
        return original_corrected(evidence)

    monkeypatch.setattr(Evidence, "corrected", add_file_then_correct)
    with pytest.raises(VerificationError, match=r"second.parquet \(added\)"):
        correct.process_release(
            spark, str(tmp_path / "raw"), paths["prior"], str(tmp_path / "candidate")
        )
    assert os.listdir(tmp_path) == ["raw"]


def test_seeded_release_with_source_column_names_serves_as_prior(spark, tmp_path):
    def write_snapshot(path: Path, rows: list[tuple]) -> str:
        ciks, accessions, raw_timestamps = zip(*rows)
        columns = {
            "cik": pa.array(ciks, pa.int32()),
            "accessionNumber": accessions,
            "acceptanceDateTime": raw_timestamps,
        }
        pq.write_table(
            pa.table(
                columns
                | dict.fromkeys(("source_file", "form", "odd.`name"), ["x"] * len(rows))
            ),
            path,
        )
        return str(path)

    trusted_rows = [
        (1, "known", EASTERN),
        (1, "early", "1996-01-02T00:00:00Z"),
        (1, "bad", "n/a"),
    ]
    old_path = write_snapshot(tmp_path / "old.parquet", trusted_rows)
    new_path = write_snapshot(
        tmp_path / "new.parquet",
        [(1, "known", UTC), (2, "pair", EASTERN), (3, "pair", UTC)],
    )
    seed_output = correct.seed_first_release(spark, old_path, str(tmp_path / "seeded"))
    labels = (
        "historical_midnight_unverified",
        "raw_missing",
        "trusted_snapshot_eastern",
    )
    assert seed_output.record()["rows_per_label"] == dict.fromkeys(labels, 1)
    assert "odd.`name" in seed_output.read().columns

    bootstrap_output = correct.bootstrap_from_prior(
        spark, new_path, seed_output.path(), str(tmp_path / "carried")
    )
    assert collect_sorted_rows(bootstrap_output.read("overrides")) == [
        ("known", TRUE_TIMESTAMP, "prior_only", "trusted_snapshot_eastern"),
        ("pair", TRUE_TIMESTAMP, "cross_cik_pair", "cross_cik_pair"),
    ]
    assert collect_sorted_rows(bootstrap_output.read("coverage")) == [
        ("bootstrap", 3, 3, 0, 0, True)
    ]
    assert bootstrap_output.read("rejections").count() == 0


def test_baseline_excludes_unmatched_and_ambiguous_rows(spark, paths, tmp_path):
    args = (
        spark,
        paths["raw"],
        paths["raw"],
        paths["prior"],
        str(tmp_path / "baseline"),
    )
    with pytest.raises(InputError, match="exactly one row"):
        evaluate_pair_baseline(*args, strict=True)
    assert collect_sorted_rows(evaluate_pair_baseline(*args)) == [
        ("unresolved", 6, 6, 0, 0, 1)
    ]
    run_metadata = files.read_json(spark, f"{tmp_path}/baseline/run.json")
    assert (
        run_metadata["compared_rows"],
        run_metadata["unmatched_rows"],
        run_metadata["ambiguous_rows"],
    ) == (6, 22, 1)
