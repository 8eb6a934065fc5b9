"""Tests for streaming jobs across restarts, including a crash between writing a micro-batch and committing it."""

import os
import time
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from filingtime.errors import ResumeError
from filingtime.functions.attempts import MISSING_TAG
from filingtime.sources.tables import create_small_table
from filingtime.streaming import base, headers, live, members
from tests.building import (
    FETCHED_AT,
    filing_arrays,
    header_response,
    header_row,
    live_row,
    member_row,
    make_non_object_values,
    primary,
    raw_row,
    collect_sorted_rows,
    utc,
    list_scratch_tables,
    write,
)

EASTERN = "2025-07-01T12:00:00Z"
UTC = "2025-07-01T16:00:00Z"
OLD_FETCHED_AT = FETCHED_AT - timedelta(days=400)


class StreamHarness:
    """Write input rows to a landing directory and run a streaming job on them."""

    def __init__(self, spark, folder: Path, table: str, job):
        self.landing = folder / "landing"
        self.table = table
        self.files = 0
        self.run = partial(
            job, spark, landing=str(self.landing), output=str(folder / "output")
        )

    def land(self, *rows: dict, age: timedelta = timedelta()):
        self.files += 1
        path = write(self.landing / f"{self.files}.parquet", self.table, list(rows))
        os.utime(path, (time.time() - age.total_seconds(),) * 2)
        return self.run()

    def land_and_crash_once(self, *rows: dict):
        def drain_and_crash(stream, write_batch, *args):
            def write_batch_and_crash(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise OSError("power cut")

            base.drain(stream, write_batch_and_crash, *args)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            for module in (headers, live, members):
                patch.setattr(module, "drain", drain_and_crash)
            self.land(*rows)
        return self.run()


def test_history_members_can_arrive_before_or_after_primary(spark, tmp_path):
    early, late, same_batch, unlisted = (
        f"CIK0000000001-submissions-00{index}.json" for index in range(4)
    )
    harness = StreamHarness(spark, tmp_path, "archive_members", members.ingest_members)
    initial_df = harness.land(
        member_row(early, {"accessionNumber": ["early"], "isPaper": [1]}),
        member_row("CIK2.json", "[]"),
    )
    assert initial_df.count() == 0
    harness.land_and_crash_once(
        member_row(
            "CIK0000000001.json",
            primary(7, filing_arrays(("own", "")), (early, late, same_batch, early)),
        ),
        member_row(same_batch, filing_arrays(("together", ""))),
    )
    filings_df = harness.land(
        member_row(late, filing_arrays(("late", ""))),
        member_row(unlisted, filing_arrays(("unlisted", ""))),
    )
    assert collect_sorted_rows(filings_df, "cik", "accession_number") == [
        (7, name) for name in ("early", "late", "own", "together")
    ]
    assert filings_df.filter("accession_number = 'early'").first()["other_fields"] == {
        "isPaper": "1"
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/quarantine"), "member_name"
    ) == [("CIK2.json",)]


@pytest.mark.parametrize(
    "job, table, row, tally",
    [
        (
            members.ingest_members,
            "archive_members",
            lambda n: member_row(f"CIK{n}.json", primary(n, {"form": ["4"]})),
            "1",
        ),
        (
            headers.route_headers,
            "header_responses",
            lambda n: header_response(n, "a"),
            "1",
        ),
        (
            headers.track_retries,
            "header_observations",
            lambda n: header_row("a", None),
            "attempts",
        ),
        (
            headers.watch_fetch_health,
            "header_responses",
            lambda n: header_response(n, "a"),
            "requests / 2",
        ),
        (
            live.consolidate_live,
            "live_observations",
            lambda n: live_row(str(n), UTC),
            "1",
        ),
        (
            live.track_live_pairs,
            "live_observations",
            lambda n: live_row("a", UTC),
            "observations",
        ),
    ],
    ids=["members", "headers", "retries", "health", "live", "pairs"],
)
def test_backdated_file_is_processed_once_without_leaking_scratch_tables(
    spark, tmp_path, job, table, row, tally
):
    if job is live.track_live_pairs:
        job = partial(
            job,
            raw=write(tmp_path / "raw.parquet", "raw_filings", [raw_row("a", EASTERN)]),
        )
    harness = StreamHarness(spark, tmp_path, table, job)
    initial_scratch_tables = list_scratch_tables(spark)
    harness.land(row(1))
    harness.land(row(2), age=timedelta(days=30))
    assert collect_sorted_rows(harness.run().selectExpr(f"sum({tally})")) == [(2,)]
    assert list_scratch_tables(spark) == initial_scratch_tables


def test_buffers_only_unmatched_links_and_ignores_non_object_links(spark, tmp_path):
    present, late, unlisted = (f"CIK1-submissions-00{index}.json" for index in range(3))
    document = primary(7, {}, (present, late))
    document["filings"]["files"] += make_non_object_values({"name": unlisted})
    harness = StreamHarness(spark, tmp_path, "archive_members", members.ingest_members)
    harness.land(
        member_row("CIK1.json", document),
        member_row(present, filing_arrays(("present", ""))),
    )
    filings_df = harness.land(
        member_row(late, filing_arrays(("late", ""))),
        member_row(unlisted, filing_arrays(("unlisted", ""))),
    )
    assert collect_sorted_rows(filings_df, "accession_number") == [
        ("late",),
        ("present",),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/waiting"), "member_name"
    ) == [(late,)]


def test_each_header_response_is_routed_exactly_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "header_responses", headers.route_headers)
    harness.land_and_crash_once(
        header_response(1, "a", "20250701120000"), header_response(2, "b")
    )
    routed_df = harness.land(
        header_response(3, "c", "20251301120000"),
        header_response(4, "d", error=MISSING_TAG),
    )
    destinations = collect_sorted_rows(routed_df, "response_id", "destination")
    assert destinations == [
        (1, "evidence"),
        (2, "unavailable"),
        (3, "retry"),
        (4, "retry"),
    ]
    evidence_df = spark.read.parquet(f"{tmp_path}/output/evidence")
    assert collect_sorted_rows(evidence_df, "acceptance_datetime") == [
        (datetime(2025, 7, 1, 12),)
    ]


def test_late_attempt_is_counted_once_without_overwriting_latest_result(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, "header_observations", headers.track_retries
    )
    columns = ("attempts", "status")
    assert collect_sorted_rows(
        harness.land(header_row("a", None, error="timeout")), *columns
    ) == [(1, "retry")]
    late_row = header_row("a", "2025-07-01T12:00", retrieved_at=OLD_FETCHED_AT)
    assert collect_sorted_rows(harness.land_and_crash_once(late_row), *columns) == [
        (2, "exhausted")
    ]
    assert collect_sorted_rows(
        harness.land(header_row("a", "2025-07-01T12:00")), *columns
    ) == [(3, "ok")]


def test_late_responses_update_old_health_windows(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "header_responses", headers.watch_fetch_health
    )
    harness.land(
        header_response(1, "a", retrieved_at=OLD_FETCHED_AT, elapsed_ms=10),
        header_response(2, "b"),
    )
    window_starts = [
        OLD_FETCHED_AT + timedelta(minutes=minutes) for minutes in (-5, 0, 5)
    ]
    throttled = header_response(
        3, "c", retrieved_at=window_starts[2], http_status=429, error="slow down"
    )
    windows = collect_sorted_rows(
        harness.land_and_crash_once(throttled),
        "window_start",
        "requests",
        "throttled",
        "mean_elapsed_ms",
    )
    assert windows[:3] == [
        (window_starts[0], 1, 0, 10),
        (window_starts[1], 2, 1, 10),
        (window_starts[2], 1, 1, None),
    ]


def test_deduplicates_observations_regardless_of_lateness(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "live_observations", live.consolidate_live)
    null_row = live_row(None, None, retrieved_at=None)
    old_row = live_row("a", UTC, retrieved_at=OLD_FETCHED_AT)
    harness.land(null_row, null_row, old_row)
    harness.land_and_crash_once(live_row("a", UTC), null_row)
    merged_df = harness.land(old_row | {"cik": 5}, live_row("a", UTC))
    assert collect_sorted_rows(merged_df, "accession_number", "retrieved_at") == [
        (None, None),
        ("a", OLD_FETCHED_AT),
        ("a", FETCHED_AT),
    ]


def test_pair_is_invalidated_by_later_conflicting_timestamp(spark, tmp_path):
    raw_path = write(tmp_path / "raw.parquet", "raw_filings", [raw_row("a", EASTERN)])
    harness = StreamHarness(
        spark,
        tmp_path,
        "live_observations",
        partial(live.track_live_pairs, raw=raw_path),
    )
    assert collect_sorted_rows(
        harness.land(live_row("a", EASTERN), live_row("withdrawn", UTC))
    ) == [("a", "waiting", None, 1)]
    assert collect_sorted_rows(harness.land_and_crash_once(live_row("a", UTC))) == [
        ("a", "paired", utc("2025-07-01T16:00"), 2)
    ]
    assert collect_sorted_rows(harness.land(live_row("a", "2025-07-01T14:00:00Z"))) == [
        ("a", "spoiled", None, 3)
    ]
    with pytest.raises(ResumeError):
        harness.run(raw=write(tmp_path / "newer.parquet", "raw_filings", []))


def test_upsert_table_reads_latest_snapshot_and_subsequent_changes(spark, tmp_path):
    table = base.UpsertTable(
        spark, str(tmp_path), {"key": "int", "value": "int"}, ["key"], compact_every=2
    )
    assert table.read().count() == 0
    for batch_id, rows in enumerate(
        [[(1, 0), (2, 0), (3, 0)], [(1, 1)], [(2, None)], [(4, 3)], [(1, 4)]]
    ):
        table.upsert(create_small_table(spark, rows, "key int, value int"), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 4), (2, None), (3, 0), (4, 3)]
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert input_dirs == {"snapshots/batch=3", "changes/batch=4"}
