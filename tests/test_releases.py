"""Tests for release publishing, staging and chained jobs."""

import json
import os
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from filingtime.errors import CandidateRejectedError
from filingtime.plans import correct, publish, update
from filingtime.queries.dataset import Dataset
from filingtime.sources import files, lineage
from filingtime.sources.release_store import ReleaseStore
from tests.building import (
    header_response,
    header_row,
    raw_row,
    released_row,
    collect_sorted_rows,
    utc,
    write,
)
from tests.comparing import get_dataset_dir

NOON = utc("2025-07-01T16:00")


def write_test_release(path: Path, row_count: int) -> str:
    return write(
        path, "prior_release", [released_row("same", NOON, "live_pair")] * row_count
    )


def get_stored_counts(spark, store_path: str) -> tuple:
    store = ReleaseStore(spark, store_path)
    recent_counts = [
        release and release.read().count()
        for release in (store.current, store.previous)
    ]
    return (*recent_counts, [release.read().count() for release in store.archived])


def test_publish_rotates_current_previous_and_archived_releases(spark, tmp_path):
    store_path = str(tmp_path / "store")
    count_history = []
    for row_count in (1, 2, 3, 4):
        publish.publish_release(
            spark,
            write_test_release(tmp_path / f"{row_count}.parquet", row_count),
            store_path,
        )
        count_history.append(get_stored_counts(spark, store_path))
    assert count_history == [(1, None, []), (2, 1, []), (3, 2, [1]), (4, 3, [1, 2])]
    assert ReleaseStore(spark, store_path).sizes() == (4, 3, 2, 3)


def test_rejected_candidates_leave_store_unchanged(spark, tmp_path):
    store_path = str(tmp_path / "store")
    raw_path = write(tmp_path / "raw.parquet", "raw_filings", [raw_row("a", "")])

    def get_rejection_reason(candidate_path: str) -> str:
        with pytest.raises(CandidateRejectedError) as exc_info:
            publish.publish_release(spark, candidate_path, store_path)
        return exc_info.value.reason

    assert [
        get_rejection_reason(raw_path),
        get_rejection_reason(write_test_release(tmp_path / "empty.parquet", 0)),
    ] == ["not_instant", "empty"]
    assert not os.path.exists(store_path)
    publish.publish_release(
        spark, write_test_release(tmp_path / "first.parquet", 1), store_path
    )
    assert get_rejection_reason(raw_path) == "columns"
    assert get_stored_counts(spark, store_path) == (1, None, [])


def test_failed_or_stale_install_leaves_store_unchanged(spark, tmp_path):
    store_path = str(tmp_path / "store")
    stale_store = ReleaseStore(spark, store_path)
    current_df = publish.publish_release(
        spark, write_test_release(tmp_path / "first.parquet", 2), store_path
    ).read()
    with pytest.raises(Exception, match="disk full"):
        ReleaseStore(spark, store_path).install(
            current_df.withColumn("form", raise_error("disk full").cast("string"))
        )
    assert len(os.listdir(f"{store_path}/releases")) == 1
    with pytest.raises(FileExistsError):
        stale_store.install(current_df.limit(1))
    assert get_stored_counts(spark, store_path) == (2, None, [])


def test_merging_late_headers_creates_exactly_one_new_version(spark, tmp_path):
    release_rows = [
        released_row(
            "guessed", NOON, "unresolved_raw_as_eastern", "unresolved", act="34"
        ),
        released_row("disputed", NOON, "sgml"),
        released_row("untouched", NOON, "live_pair"),
    ]
    late_rows = [
        header_row(name, "2025-07-01T08:00")
        for name in ("guessed", "disputed", "unknown")
    ]
    store_path = str(tmp_path / "store")
    header_paths = [write(tmp_path / "late.parquet", "header_observations", late_rows)]
    original = publish.publish_release(
        spark,
        write(tmp_path / "release.parquet", "prior_release", release_rows),
        store_path,
    )

    merged = publish.merge_late_headers(spark, store_path, headers=header_paths)
    assert merged.read().columns == original.read().columns
    changed_df = merged.read().exceptAll(original.read())
    columns = (
        "accession_number",
        "acceptance_datetime",
        "timestamp_provenance",
        "timestamp_interpretation",
        "act",
    )
    assert collect_sorted_rows(changed_df, *columns) == [
        ("guessed", NOON - timedelta(hours=4), "sgml", "utc", "34")
    ]
    assert collect_sorted_rows(merged.read("header_conflicts"), "accession_number") == [
        ("disputed",)
    ]
    assert publish.merge_late_headers(spark, store_path, headers=header_paths) == merged
    assert ReleaseStore(spark, store_path).previous == original


def test_streamed_checksum_matches_whole_file_checksum(spark, tmp_path, monkeypatch):
    (tmp_path / "small").write_bytes(b"a" * 10)
    (tmp_path / "large one").write_bytes(b"b" * 1000)
    whole_file_checksums = lineage.compute_checksums(spark, {"table": str(tmp_path)})
    monkeypatch.setattr(lineage, "WHOLE_FILE_BYTES", 100)
    assert (
        lineage.compute_checksums(spark, {"table": str(tmp_path)})
        == whole_file_checksums
    )


@pytest.fixture
def corrections(monkeypatch) -> list[str]:
    """Record the output name of each ``process_release`` call and interrupt the chain on the second call."""
    output_names = []

    def process_release(spark, raw, prior, output, **evidence):
        output_names.append(os.path.basename(output))
        if len(output_names) == 2:
            raise KeyboardInterrupt
        return correct.process_release(spark, raw, prior, output, **evidence)

    monkeypatch.setattr(update, "process_release", process_release)
    return output_names


def test_replay_resumes_from_last_complete_release(spark, tmp_path, corrections):
    dataset = Dataset(spark, get_dataset_dir("sf0.001"))
    args = (spark, dataset.path("trusted_snapshot"), f"{tmp_path}/chain")
    snapshots = [dataset.path("raw_filings")] * 2
    with pytest.raises(KeyboardInterrupt):
        update.replay_release_chain(*args, snapshots=snapshots)
    counts_df = update.replay_release_chain(*args, snapshots=snapshots, resume=True)
    assert corrections == ["release-1", "release-2", "release-2"]
    expected_counts = [
        dataset.trusted.count(),
        dataset.raw.count(),
        dataset.raw.count(),
    ]
    assert collect_sorted_rows(
        counts_df.groupBy("release_number").sum("row_count")
    ) == list(enumerate(expected_counts))
