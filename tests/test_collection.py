"""Tests for searching live responses, processing header queues and reading evidence logs."""

import json
import os
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filingtime.errors import InputError, ResumeError
from filingtime.functions.attempts import BAD_DATE, MISSING_TAG
from filingtime.plans import collect
from filingtime.sources import schemas
from filingtime.sources.inputs import read_header_log
from filingtime.sources.runs import Run
from tests.building import (
    FETCHED_AT,
    LIVE_URL,
    make_arrow_table,
    filing_arrays,
    header_response,
    header_row,
    make_non_object_values,
    primary,
    raw_row,
    released_row,
    collect_sorted_rows,
    write,
)

# Snapshot contents: block name -> (CIK, accession numbers).
BLOCKS = {
    "CIK0000000001.json": (1, ["own", "moved", "moved"]),
    "CIK0000000001-submissions-001.json": (1, ["back", "behind a failure"]),
    "CIK0000000002.json": (2, ["unequal"]),
    "CIK0000000003.json": (3, ["gone"]),
    "CIK0000000004.json": (4, ["never fetched"]),
}
LISTED_FILES = (
    "../CIK1.json",
    *(f"CIK0000000001-submissions-00{number}.json" for number in (1, 2, 3, 4, 5)),
)
DOCUMENTS = {
    "CIK0000000001.json": primary(
        1,
        filing_arrays(
            ("own", "first"), ("back", "first"), ("own", "last"), ("back", "last")
        ),
        LISTED_FILES,
    ),
    "CIK0000000001-submissions-001.json": filing_arrays(),
    "CIK0000000001-submissions-002.json": {"accessionNumber": ["moved"]},
    "CIK0000000001-submissions-003.json": filing_arrays(("moved", None)),
    "CIK0000000001-submissions-004.json": "<html>",
    "CIK0000000001-submissions-005.json": filing_arrays(("behind a failure", "x")),
    "CIK0000000002.json": primary(
        2, {"accessionNumber": ["unequal"], "acceptanceDateTime": ["x", "y"]}
    ),
    "CIK0000000003.json": primary(3, filing_arrays()),
}
EXPECTED_LIVE_ROWS = [
    ("back", "first", LIVE_URL + "CIK0000000001.json"),
    *[("moved", None, LIVE_URL + "CIK0000000001-submissions-003.json")] * 2,
    ("own", "last", LIVE_URL + "CIK0000000001.json"),
]


def live_responses(named_documents) -> list[dict]:
    return [
        {
            "response_id": response_id,
            "source_url": LIVE_URL + name,
            "body": json.dumps(document),
        }
        for response_id, (name, document) in enumerate(named_documents)
    ]


@pytest.fixture
def live_inputs(tmp_path) -> list[str]:
    raw_rows = [
        raw_row(accession, "", cik=cik, source_file=block)
        for block, (cik, accessions) in BLOCKS.items()
        for accession in accessions
    ]
    release_rows = [
        released_row("x", FETCHED_AT, "unresolved_raw_as_eastern", source_file=block)
        for block in BLOCKS
    ]
    responses = live_responses(DOCUMENTS.items())
    stale_response = {
        "response_id": 99,
        "retrieved_at": FETCHED_AT - timedelta(days=1),
        "error": "timeout",
    }
    tables = {
        "prior_release": release_rows,
        "raw_filings": raw_rows,
        "live_responses": [*responses, stale_response],
    }
    return [
        write(tmp_path / f"{name}.parquet", name, rows) for name, rows in tables.items()
    ]


def fail_before_write(monkeypatch, table_name: str) -> None:
    """Interrupt the next job just before it writes the table ``table_name``."""
    original_table = Run.table

    def write_or_interrupt(run, name, build):
        if name == table_name:
            monkeypatch.undo()
            raise KeyboardInterrupt
        return original_table(run, name, build)

    monkeypatch.setattr(Run, "table", write_or_interrupt)


def test_live_search_follows_history_files_until_first_error(
    spark, live_inputs, tmp_path
):
    observations_df = collect.collect_live_evidence(
        spark, *live_inputs, str(tmp_path / "live")
    )
    assert (
        collect_sorted_rows(
            observations_df,
            "accession_number",
            "acceptance_datetime_text",
            "source_url",
        )
        == EXPECTED_LIVE_ROWS
    )
    results_df = spark.read.parquet(f"{tmp_path}/live/{collect.RESULTS}")
    assert collect_sorted_rows(
        results_df, "block_name", "matched_rows", "missing_rows", "requests", "error"
    ) == [
        ("CIK0000000001-submissions-001.json", 1, 1, 5, "bad_json"),
        ("CIK0000000001.json", 3, 0, 4, None),
        ("CIK0000000002.json", 0, 1, 1, "unequal_arrays"),
        ("CIK0000000003.json", 0, 1, 1, None),
        ("CIK0000000004.json", 0, 1, 1, "no_response"),
    ]


def test_ignores_file_references_with_invalid_types(spark, live_inputs, tmp_path):
    document = primary(3, filing_arrays())
    document["filings"]["files"] = make_non_object_values(
        {"name": "CIK3-submissions-1.json"}
    )
    documents = {
        "CIK0000000003.json": document,
        "CIK3-submissions-1.json": filing_arrays(("gone", "x")),
    }
    responses_path = write(
        tmp_path / "mistyped.parquet",
        "live_responses",
        live_responses(documents.items()),
    )
    assert (
        collect.collect_live_evidence(
            spark, *live_inputs[:2], responses_path, str(tmp_path / "live")
        ).count()
        == 0
    )


def test_retries_only_pending_blocks_and_resumes_after_interrupt(
    spark, live_inputs, tmp_path, monkeypatch
):
    completed, exhausted, failed_once, unattempted, no_response = BLOCKS
    future_ts = FETCHED_AT + timedelta(days=40_000)
    prior_attempts = [
        {"block_name": completed},
        *[{"block_name": exhausted, "error": "timeout"}] * 2,
    ]
    prior_attempts.append(
        {"block_name": failed_once, "error": "timeout", "retrieved_at": future_ts}
    )
    documents = [
        "no object",
        *(
            filing_arrays(("gone", text), ("unequal", text))
            for text in ("second", "third")
        ),
    ]
    responses = live_responses(
        (block, document)
        for block in (failed_once, unattempted)
        for document in documents
    )
    args = (
        *live_inputs[:2],
        write(tmp_path / "attempts.parquet", "block_attempts", prior_attempts),
        write(tmp_path / "responses.parquet", "live_responses", responses),
        str(tmp_path / "retries"),
    )
    fail_before_write(monkeypatch, collect.OBSERVATIONS)
    with pytest.raises(KeyboardInterrupt):
        collect.retry_pending_blocks(spark, *args)

    monkeypatch.setattr(collect, "LiveSearch", None)
    with pytest.raises(ResumeError, match="since"):
        collect.retry_pending_blocks(spark, *args, since=date(2020, 1, 1), resume=True)
    assert collect_sorted_rows(
        collect.retry_pending_blocks(spark, *args, resume=True)
    ) == [
        (failed_once, 2, 0, 1, 1, "bad_json"),
        (unattempted, 1, 0, 1, 1, "bad_json"),
        (unattempted, 2, 1, 0, 1, None),
        (no_response, 1, 0, 1, 1, "no_response"),
        (no_response, 2, 0, 1, 1, "no_response"),
    ]
    observations_df, results_df = (
        spark.read.parquet(f"{args[-1]}/{name}")
        for name in (collect.OBSERVATIONS, collect.RESULTS)
    )
    assert collect_sorted_rows(
        observations_df, "accession_number", "acceptance_datetime_text"
    ) == [("gone", "second")]
    expected = [
        (2, "timeout"),
        (1, None),
        (2, "bad_json"),
        (2, None),
        (2, "no_response"),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(results_df, "block_name", "attempts", "error")
    ] == expected


@pytest.mark.parametrize("column", ["error", "acceptance_datetime"])
def test_rejects_log_shard_missing_required_column(spark, tmp_path, column):
    valid_shard = make_arrow_table(
        "header_observations", [header_row("a", "2025-07-01T12:00")]
    )
    for name, shard in (
        ("a", valid_shard),
        ("b", valid_shard.drop_columns(column)),
        ("c", valid_shard),
    ):
        pq.write_table(shard, tmp_path / f"{name}.parquet")
    with pytest.raises(InputError, match=f"b.parquet lacks {column}"):
        read_header_log(spark, [str(tmp_path)])


def test_live_collection_resumes_without_reprocessing_blocks(
    spark, live_inputs, tmp_path, monkeypatch
):
    args = (spark, *live_inputs, str(tmp_path / "live"))
    fail_before_write(monkeypatch, collect.OBSERVATIONS)
    with pytest.raises(KeyboardInterrupt):
        collect.collect_live_evidence(*args, blocks_per_batch=3)
    assert sorted(os.listdir(tmp_path / "live" / "log" / "results")) == [
        "batch=0",
        "batch=1",
    ]

    monkeypatch.setattr(collect, "LiveSearch", None)
    with pytest.raises(FileExistsError):
        collect.collect_live_evidence(*args, blocks_per_batch=3)
    with pytest.raises(ResumeError, match="since"):
        collect.collect_live_evidence(
            *args, blocks_per_batch=3, since=date(2020, 1, 1), resume=True
        )
    observations_df = collect.collect_live_evidence(
        *args, blocks_per_batch=3, resume=True
    )
    assert (
        collect_sorted_rows(
            observations_df,
            "accession_number",
            "acceptance_datetime_text",
            "source_url",
        )
        == EXPECTED_LIVE_ROWS
    )


def test_empty_block_selection_is_an_error(spark, live_inputs, tmp_path):
    with pytest.raises(InputError, match="No block"):
        collect.collect_live_evidence(
            spark, *live_inputs, str(tmp_path / "live"), since=date(2030, 1, 1)
        )
    assert not (tmp_path / "live").exists()


RESPONSES = [
    header_response(1, "good", "20260930123456"),
    header_response(2, "good", "20260930000000"),
    header_response(3, "no tag"),
    header_response(4, "no tag", "20260930123456"),
    header_response(6, "retried", "20260930123456"),
    header_response(5, "retried", "20261330123456"),
    *(
        header_response(response_id, "given up", error="HTTPError: 404")
        for response_id in (7, 8)
    ),
    header_response(9, "given up", "20260930123456"),
    header_response(10, "slow", error="TimeoutError"),
    header_response(11, "not queued", "20260930123456"),
]
ACCEPTED_AT = datetime(2026, 9, 30, 12, 34, 56)
EXPECTED_ATTEMPTS = [
    ("given up", 1, None, "HTTPError: 404"),
    ("given up", 2, None, "HTTPError: 404"),
    ("good", 1, ACCEPTED_AT, None),
    ("no tag", 1, None, MISSING_TAG),
    ("retried", 1, None, BAD_DATE),
    ("retried", 2, ACCEPTED_AT, None),
    ("slow", 1, None, "TimeoutError"),
]
ATTEMPT_COLUMNS = ("accession_number", "attempt", "acceptance_datetime", "error")


@pytest.fixture
def queue(tmp_path) -> str:
    accessions = [
        "good",
        "good",
        "no tag",
        "retried",
        "given up",
        "slow",
        "no response",
        None,
    ]
    pq.write_table(
        pa.table({"cik": ["10", "9", *"x34567"], "accessionNumber": accessions}),
        tmp_path / "queue.parquet",
    )
    return str(tmp_path / "queue.parquet")


def test_only_retryable_failures_are_retried_up_to_max_attempts(spark, queue, tmp_path):
    responses_path = write(
        tmp_path / "responses.parquet", "header_responses", RESPONSES
    )
    log_df = collect.collect_header_evidence(
        spark, queue, responses_path, str(tmp_path / "twice")
    )
    assert collect_sorted_rows(log_df, *ATTEMPT_COLUMNS) == EXPECTED_ATTEMPTS
    assert collect_sorted_rows(
        log_df.filter("accession_number IN ('good', 'no tag')"), "cik"
    ) == [(None,), (9,)]
    assert log_df.dtypes[: len(schemas.HEADER_OBSERVATIONS)] == list(
        schemas.HEADER_OBSERVATIONS.items()
    )

    extra_retry_df = collect.collect_header_evidence(
        spark, queue, responses_path, str(tmp_path / "thrice"), max_attempts=3
    )
    assert set(collect_sorted_rows(extra_retry_df, *ATTEMPT_COLUMNS)) - set(
        EXPECTED_ATTEMPTS
    ) == {("given up", 3, ACCEPTED_AT, None)}


def test_header_collection_picks_up_new_responses_on_resume(
    spark, queue, tmp_path, monkeypatch
):
    write(tmp_path / "responses" / "1.parquet", "header_responses", RESPONSES)
    args = (spark, queue, str(tmp_path / "responses"), str(tmp_path / "headers"))
    fail_before_write(monkeypatch, collect.OBSERVATIONS)
    with pytest.raises(KeyboardInterrupt):
        collect.collect_header_evidence(*args)

    new_responses = [
        header_response(response_id, accession, "20260930123456")
        for response_id, accession in enumerate(("slow", "given up"), 20)
    ]
    write(tmp_path / "responses" / "2.parquet", "header_responses", new_responses)
    with pytest.raises(FileExistsError):
        collect.collect_header_evidence(*args)
    with pytest.raises(ResumeError, match="max_attempts"):
        collect.collect_header_evidence(*args, max_attempts=3, resume=True)
    log_df = collect.collect_header_evidence(*args, resume=True)
    assert collect_sorted_rows(log_df, *ATTEMPT_COLUMNS) == [
        *EXPECTED_ATTEMPTS,
        ("slow", 2, ACCEPTED_AT, None),
    ]


def test_rejects_queue_missing_required_columns(spark, tmp_path):
    pq.write_table(pa.table({"accession_number": ["a"]}), tmp_path / "queue.parquet")
    with pytest.raises(InputError, match="needs cik"):
        collect.collect_header_evidence(
            spark, str(tmp_path / "queue.parquet"), "unused", str(tmp_path / "out")
        )


def test_merges_shards_by_column_name(spark, tmp_path):
    shard = make_arrow_table(
        "header_observations",
        [header_row("a", "2025-03-30T02:30", cik=5, origin="network")],
    )
    pq.write_table(
        shard.select(list(schemas.HEADER_EVIDENCE)), tmp_path / "log-1.parquet"
    )
    pq.write_table(shard.select(shard.column_names[::-1]), tmp_path / "log-2.parquet")
    pq.write_table(
        shard.set_column(1, "cik", pa.array([5], pa.int32())),
        tmp_path / "log-3.parquet",
    )
    merged_df = collect.merge_header_shards(
        spark, str(tmp_path / "merged"), logs=[f"{tmp_path}/log-*"]
    )
    accepted_at = datetime(2025, 3, 30, 2, 30)
    expected = [
        (None, accepted_at, FETCHED_AT),
        (5, accepted_at, FETCHED_AT),
        (5, accepted_at, FETCHED_AT),
    ]
    assert (
        collect_sorted_rows(merged_df, "cik", "acceptance_datetime", "retrieved_at")
        == expected
    )

    first_run_df = collect.consolidate_header_evidence(
        spark, str(tmp_path / "once"), logs=[f"{tmp_path}/log-*"]
    )
    second_run_df = collect.consolidate_header_evidence(
        spark, str(tmp_path / "twice"), logs=[f"{tmp_path}/{{once,log-*}}"]
    )
    assert (
        collect_sorted_rows(first_run_df) == collect_sorted_rows(second_run_df)
        and first_run_df.count() == 1
    )


def test_no_shards_returns_empty_log_but_unmatched_glob_raises(spark, tmp_path):
    empty_df = read_header_log(spark, [])
    assert (empty_df.count(), dict(empty_df.dtypes)) == (0, schemas.HEADER_OBSERVATIONS)
    with pytest.raises(FileNotFoundError):
        read_header_log(spark, [f"{tmp_path}/log-*"])
