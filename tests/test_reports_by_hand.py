"""Tests that check reports against hand-computed results on small datasets with ties, nulls and duplicates."""

from datetime import date, datetime, timedelta

import pytest

from filingtime.functions.attempts import MISSING_TAG
from filingtime.queries.catalog import find_query
from tests.building import (
    FETCHED_AT,
    header_row,
    live_row,
    member_row,
    primary,
    raw_row,
    released_row,
    collect_sorted_rows,
    utc,
    write_dataset,
)

EASTERN, UTC, OTHER = (f"2025-07-01T{hour}:00:00Z" for hour in ("12", "16", "09"))
NOON = utc("2025-07-01T16:00")
NOON_CLOCK = datetime(2025, 7, 1, 12)
HOUR = timedelta(hours=1)
FIRST = "CIK0000000001.json"
SECOND = "CIK0000000002.json"
FALLBACK = "unresolved_raw_as_eastern"


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to run a named query and collect its rows."""

    def make_query_runner(**tables):
        dataset_dir = write_dataset(tmp_path, **tables)
        return lambda name, *columns: collect_sorted_rows(
            find_query(name)(spark, dataset_dir), *columns
        )

    return make_query_runner


def test_bootstrap_reports(given):
    run_query = given(
        raw_filings=[
            *[raw_row("kept", EASTERN)] * 2,
            raw_row("kept", "2025-07-01 12:00:00.000+02:00", cik=None),
            *(raw_row("off", text) for text in (UTC, None)),
            *(
                raw_row("pair", text, cik=cik)
                for cik, text in enumerate((EASTERN, UTC))
            ),
            raw_row("torn", UTC),
            raw_row(None, EASTERN),
        ],
        prior_release=[
            released_row("kept", NOON, "sgml"),
            *[released_row("kept", NOON, "live_pair", timestamp_reference_id="a twin")]
            * 2,
            released_row("off", NOON, "live_pair"),
            *(released_row("torn", instant, "sgml") for instant in (NOON, None)),
            released_row("pair", NOON + HOUR, "legacy_block_rule"),
            released_row("withdrawn", NOON, "sgml"),
        ],
    )
    utc_clock = NOON_CLOCK + 4 * HOUR
    assert run_query("accession_clock_sets") == [
        ("kept", 1, NOON_CLOCK, NOON_CLOCK, 0, 1, 3),
        ("off", 1, utc_clock, utc_clock, 1, 1, 2),
        ("pair", 2, NOON_CLOCK, utc_clock, 0, 2, 2),
        ("torn", 1, utc_clock, utc_clock, 0, 1, 1),
    ]
    assert run_query("prior_consensus") == [
        ("kept", NOON, 1, 0, "sgml", "live_pair,sgml", "a twin,kept", True),
        ("off", NOON, 1, 0, "live_pair", "live_pair", "off", True),
        ("torn", NOON, 1, 1, "sgml", "sgml", "torn", False),
    ]
    assert run_query(
        "prior_clock_checks",
        "accession_number",
        "raw_clock",
        "utc_matches",
        "eastern_matches",
    ) == [
        *[("kept", NOON_CLOCK, False, True)] * 3,
        ("off", None, False, False),
        ("off", utc_clock, True, False),
    ]
    columns = (
        "accession_number",
        "provenance",
        "prospective_instant",
        "reference_instant",
        "reference_provenance",
    )
    assert run_query("prior_comparison", *columns) == [
        (None, None, NOON, None, None),
        *[("kept", "sgml", NOON, NOON, "live_pair, sgml")] * 3,
        ("off", None, None, NOON, "live_pair"),
        ("off", None, NOON + 4 * HOUR, NOON, "live_pair"),
        *[("pair", "cross_cik_pair", NOON, NOON + HOUR, "legacy_block_rule")] * 2,
        ("torn", None, NOON + 4 * HOUR, None, "sgml"),
    ]
    assert run_query("evidence_tallies") == [
        ("overrides", "cross_cik_pair", None, 1),
        ("overrides", "prior_only", None, 1),
        ("prior_rows", "legacy_block_rule", False, 1),
        ("prior_rows", "live_pair", True, 3),
        ("prior_rows", "sgml", True, 3),
        ("rejections", "conflicting_prior_instants", None, 1),
        ("rejections", "current_clock_matches_neither_timezone", None, 1),
    ]


def test_live_evidence_reports(given):
    undated = {"retrieved_at": None}
    run_query = given(
        raw_filings=[
            *(
                raw_row(name, EASTERN)
                for name in ("paired", "inferred", "gap", "many", "spoiled", "torn")
            ),
            raw_row("winter", "2025-01-10T12:00:00Z", form="UPLOAD"),
            *[raw_row("missed", EASTERN, cik=None)] * 2,
            raw_row("unasked", EASTERN, source_file=SECOND),
        ],
        live_observations=[
            *[live_row("paired", UTC)] * 2,
            live_row("inferred", EASTERN),
            *(live_row("many", text, **undated) for text in (UTC, OTHER)),
            *(live_row("spoiled", text, **undated) for text in (UTC, None)),
            live_row("gap", OTHER, **undated),
            live_row("gap", OTHER, source_url="another"),
            live_row("stated", OTHER, source_url="another"),
            live_row("winter", "2025-01-10T16:00:00Z", **undated),
        ],
        header_observations=[
            *[header_row("stated", "2025-07-01T12:00")] * 2,
            header_row("failed", "2025-07-01T12:00", error="timeout"),
            *(header_row("torn", f"2025-07-01T{hour}:00") for hour in (12, 13)),
        ],
        block_attempts=[{"block_name": FIRST, "error": "timeout"}],
    )
    assert run_query("evidence_ledger") == [
        ("inferred", NOON - 4 * HOUR, "live_file_inferred", 10),
        ("paired", NOON, "live_file_inferred", 10),
        ("paired", NOON, "live_pair", 30),
        *[("stated", NOON, "sgml", 40)] * 2,
        ("torn", NOON, "sgml", 40),
        ("torn", NOON + HOUR, "sgml", 40),
    ]
    assert run_query(
        "unexplained_clock_gaps", "accession_number", "clock_count", "reason"
    ) == [
        ("gap", 2, "other_gap"),
        ("many", 3, "too_many_clocks"),
        ("spoiled", 2, "invalid_clock"),
        ("winter", 2, "wrong_season"),
    ]
    assert run_query("anchor_header_queue") == [("gap", 1, 2), ("spoiled", 1, 1)]
    assert run_query("followup_header_queue") == [
        ("gap", 1, 1, False, False, True),
        ("missed", None, 2, True, False, False),
        ("torn", 1, 1, True, True, False),
    ]


def test_live_clock_drift(given):
    before = {"same": EASTERN, "up": EASTERN, "down": UTC, "odd": OTHER, "lost": UTC}
    after = [
        ("same", UTC),
        ("same", EASTERN),
        *[("up", UTC)] * 2,
        ("down", EASTERN),
        ("odd", UTC),
        ("lost", None),
    ]
    rows = [
        *map(live_row, before, before.values()),
        *(live_row(*args, retrieved_at=FETCHED_AT + HOUR) for args in after),
    ]
    rows += [
        live_row("same", OTHER, retrieved_at=None),
        live_row("new", UTC, retrieved_at=FETCHED_AT + 48 * HOUR),
    ]
    columns = ("previous_at", "unchanged", "to_utc", "to_eastern", "other_changes")
    run_query = given(live_observations=rows)
    assert run_query("live_clock_drift", *columns) == [
        (FETCHED_AT, 1, 1, 1, 1),
        (FETCHED_AT + HOUR, 0, 0, 0, 0),
    ]


def test_pending_blocks_and_headers(given):
    cutoff = utc("2024-01-01T05:00")
    instants = dict.fromkeys(("new", "once", "twice", "done"), cutoff) | {
        "old": cutoff - HOUR,
        "undated": None,
    }
    errors = {
        "once": ["404"],
        "twice": ["404"] * 2,
        "done": [None],
        "untagged": [MISSING_TAG],
    }
    run_query = given(
        raw_filings=[
            raw_row("a", "", source_file=block, cik=cik)
            for block in instants
            for cik in (7, None, 7, 9)
        ],
        prior_release=[
            released_row("a", instant, FALLBACK, source_file=block)
            for block, instant in instants.items()
        ],
        block_attempts=[
            {"block_name": name, "error": error}
            for name in errors
            for error in errors[name]
        ],
        header_queue=[
            {"accession_number": name, "cik": cik}
            for name in errors
            for cik in (3, 2, 2, None)
        ]
        + [{"accession_number": "n-e-w", "cik": None}, {"accession_number": None}],
        header_observations=[
            header_row(name, None, error=error)
            for name in errors
            for error in errors[name]
        ],
    )
    assert run_query("pending_blocks") == [
        ("new", 7, 4, 0, None),
        ("once", 7, 4, 1, "404"),
    ]
    header_url = "https://www.filings.example/data/2/once/once.hdr.sgml"
    assert run_query("pending_headers") == [
        ("n-e-w", None, None, 0, None),
        ("once", 2, header_url, 1, "404"),
    ]


def test_audit_reports(given):
    accessions = [
        "right",
        "right",
        "wrong",
        "untagged",
        "relapsed",
        "exhausted",
        "untried",
        None,
    ]
    sample_rows = [
        {
            "sample_row": index,
            "accession_number": name,
            "predicted": None if name == "wrong" else NOON,
        }
        | ({"timestamp_provenance": FALLBACK} if name in ("wrong", "untried") else {})
        for index, name in enumerate(accessions)
    ]
    years = [
        ("right", 2025),
        ("right", 2026),
        ("right", None),
        ("wrong", 2025),
        ("untagged", 1996),
        ("relapsed", 1996),
    ]
    run_query = given(
        frozen_sample=sample_rows,
        prior_release=[
            released_row(name, NOON, "sgml", filing_date=year and date(year, 1, 1))
            for name, year in years
        ],
        header_observations=[
            header_row("right", "2025-07-01T12:00", origin="audit_fetch"),
            header_row("right", None, error="a tie in time", origin="audit_retry"),
            header_row("wrong", "2025-07-01T12:00", origin="existing_cache"),
            header_row("untagged", None, error=MISSING_TAG),
            header_row("relapsed", "2025-07-01T12:00", retrieved_at=FETCHED_AT - HOUR),
            header_row("relapsed", None, error="timeout"),
            *[header_row("exhausted", None, error="timeout", origin="audit_fetch")] * 2,
        ],
    )
    assert run_query(
        "audit_work_plan",
        "accession_number",
        "attempts",
        "status",
        "cached_clock",
        "cached_at",
    ) == [
        ("exhausted", 2, "finished", None, None),
        ("relapsed", 0, "cached", NOON_CLOCK, FETCHED_AT - HOUR),
        ("right", 2, "finished", None, None),
        ("untagged", 0, "cached", None, FETCHED_AT),
        ("untried", 0, "pending", None, None),
        ("wrong", 0, "finished", None, None),
    ]
    assert run_query("audit_unavailable") == [
        (None, 2, 1),
        (MISSING_TAG, 1, 1),
        ("timeout", 2, 2),
    ]
    assert run_query("audit_by_provenance") == [("sgml", 6, 2, 0), (FALLBACK, 2, 1, 1)]
    assert run_query("audit_by_filing_year") == [
        (None, 3, 0, 0, 2, 1, 0, 1, 0, 0.0),
        (1996, 2, 0, 1, 0, 1, 0, 0, 0, 0.0),
        (2025, 3, 3, 0, 0, 0, 1, 1, 1, 1.0),
    ]


def test_baseline_reports(given):
    run_query = given(
        trusted_snapshot=[
            raw_row(name, EASTERN) for name in ("moved", "both", "still", None)
        ],
        raw_filings=[
            *[raw_row("moved", UTC, form=None)] * 2,
            *(
                raw_row(name, text, cik=cik)
                for name in ("both", "joint")
                for cik, text in enumerate((EASTERN, UTC))
            ),
            *(
                raw_row(name, text)
                for name, text in (
                    ("still", EASTERN),
                    ("new", UTC),
                    ("blank", ""),
                    ("twice", UTC),
                )
            ),
            raw_row(None, UTC),
        ],
        prior_release=[
            released_row("moved", None, "raw_missing"),
            released_row("joint", NOON + HOUR, "sgml"),
            *(
                released_row(name, NOON, "sgml")
                for name in ("both", "still", "new", "blank", "twice", "twice", None)
            ),
        ],
    )
    expected_overrides = [
        ("both", NOON, "both"),
        ("joint", NOON, "duplicates_only"),
        ("moved", NOON, "snapshot_only"),
    ]
    assert run_query("baseline_pair_overrides") == expected_overrides
    assert run_query("baseline_step_reach") == [
        ("duplicates", 2, 4),
        ("snapshot", 2, 4),
    ]
    assert run_query("baseline_unresolved_profile") == [("sgml", 3, 1, 1)]
    assert run_query("baseline_top_disagreements") == [
        ("raw_missing", None, 2),
        ("sgml", "10-K", 2),
    ]
    assert run_query("evaluate_pair_baseline") == [
        ("both", 1, 2, 2, 0, 2),
        ("duplicates_only", 1, 2, 0, 2, 0),
        ("snapshot_only", 1, 2, 0, 2, 0),
        ("unresolved", 3, 3, 0, 0, 1),
    ]


def test_changes_between_snapshots_and_releases(given):
    old_rows = [
        raw_row(name, EASTERN)
        for name in ("same", "same", "clock", "block", "removed", None)
    ]
    new_rows = [
        raw_row("same", "2025-07-01 12:00:00.0"),
        raw_row("same", None, form=None),
        raw_row("clock", OTHER, size_bytes=5),
        raw_row("block", EASTERN, source_file=SECOND, form="8-K"),
        *[raw_row("added", EASTERN)] * 2,
    ]
    release_rows = [
        released_row(name, NOON, "legacy_block_rule")
        for name in ("same", "clock", "block", "removed", None)
    ]
    run_query = given(
        trusted_snapshot=old_rows,
        raw_filings=new_rows,
        prior_release=[*release_rows, released_row("same", None, "z")],
    )
    assert run_query("snapshot_changes") == [
        (1, "added", "added", None, None, None, None),
        (1, "block", "changed", False, True, True, False),
        (1, "clock", "changed", True, False, False, True),
        (1, "removed", "removed", None, None, None, None),
    ]
    assert run_query("release_changes") == [
        (None, FALLBACK, "added", 1),
        ("legacy_block_rule", None, "removed", 1),
        ("legacy_block_rule", "raw_missing", "same_time", 1),
        ("legacy_block_rule", FALLBACK, "moved", 1),
        ("legacy_block_rule", FALLBACK, "same_time", 1),
    ]


def test_release_profiles(given):
    midnight = utc("2025-07-01T04:00")
    dated = {"filing_date": date(2025, 7, 1)}
    run_query = given(
        prior_release=[
            *[released_row("a", NOON, "sgml", "utc", **dated)] * 2,
            released_row("b", NOON, "sgml", "eastern", **dated),
            released_row("a", NOON + HOUR, "live_pair", "utc", source_file=SECOND),
            released_row("c", NOON + HOUR, "live_pair", "anomalous"),
            released_row("d", NOON + HOUR, "live_pair", "utc", source_file=SECOND),
            *[released_row(None, midnight, FALLBACK, form="EFFECT", **dated)] * 2,
            released_row("e", midnight + 6 * HOUR, FALLBACK),
            released_row(
                "f",
                midnight + 22 * HOUR + timedelta(microseconds=1),
                FALLBACK,
                form=None,
            ),
        ]
    )
    assert run_query("block_convention_mix") == [
        (FIRST, 2, 1, 1, NOON, "switched"),
        (SECOND, 2, 0, 0, None, "utc"),
    ]
    assert run_query("acceptance_hour_profile") == [
        ("10-K", 12, 2, 0.5, 0.5),
        ("10-K", 13, 2, 0.5, 1.0),
    ]
    flagged_rows = run_query(
        "screen_suspect_clocks", "accession_number", "at_midnight", "outside_hours"
    )
    assert flagged_rows == [
        (None, True, False),
        (None, True, False),
        ("f", False, True),
    ]
    assert run_query("provenance_coverage_by_year") == [
        ("detail", None, "live_pair", 3, 3, 3, 1.0),
        ("detail", None, FALLBACK, 2, 2, 0, 0.0),
        ("detail", 2025, "sgml", 3, 2, 3, 1.0),
        ("detail", 2025, FALLBACK, 2, 0, 0, 0.0),
        ("total", None, None, 10, 6, 6, 0.6),
        ("year", None, None, 5, 5, 3, 0.6),
        ("year", 2025, None, 5, 2, 3, 0.6),
    ]


def test_empty_release_reports_zero_totals(given):
    run_query = given()
    assert run_query("provenance_coverage_by_year") == [
        ("total", None, None, 0, 0, 0, None)
    ]
    assert run_query("approx_release_counts") == [("total", None, None, 0, 0, 0, 0)]
    assert (
        run_query("build_filing_index")
        == run_query("retry_pending_blocks")
        == run_query("followup_header_queue")
        == []
    )


def test_reports_that_join_company_tables(given):
    name_periods = [
        ("Long", "2000-01-01", "9999-12-31"),
        ("B", "2010-01-01", "2010-06-30"),
        ("A", "2010-01-01", "2010-06-30"),
    ]
    former_names = [
        dict(zip(("name", "from", "to"), period))
        for period in [*name_periods, ("Open", "2011-01-01", None)]
    ]
    company = primary(
        1,
        {},
        name="Now",
        formerNames=former_names,
        tickers=["Z", "Y", None],
        exchanges=["North", "North"],
    )

    def make_8k_row(
        accession, instant, filing_date, provenance="sgml", **overrides
    ) -> dict:
        fields = {
            "form": "8-K",
            "item_codes": "1.01, 2.02",
            "filing_date": filing_date,
        } | overrides
        return released_row(accession, instant, provenance, **fields)

    market_open = utc("2025-07-01T13:30")
    june = date(2010, 6, 30)
    july = date(2010, 7, 1)
    saturday = utc("2025-07-05T15:00")
    run_query = given(
        archive_members=[
            member_row(FIRST, company),
            member_row(SECOND, primary(10, {}, tickers=["Y", "X"])),
        ],
        prior_release=[
            *[make_8k_row("a", market_open, june)] * 2,
            *(make_8k_row("a", NOON, july, FALLBACK, cik=cik) for cik in (10, 2, None)),
            make_8k_row("b", market_open - timedelta(seconds=1), july),
            make_8k_row("b", None, None),
            make_8k_row("c", saturday, date(1999, 1, 1)),
            make_8k_row("d", NOON, None, FALLBACK, cik=None),
        ],
    )
    sessions = ("market_hours", "pre_market", "weekend")
    assert run_query("earnings_session_timing") == [
        ("North", 2025, session, 1, 1) for session in sessions
    ]
    assert run_query(
        "name_at_filing", "accession_number", "company_name", "name_source"
    ) == [
        *[("a", None, "unknown")] * 3,
        *[("a", "A", "former")] * 2,
        ("b", "Long", "former"),
        ("b", "Now", "current"),
        ("c", "Now", "current"),
        ("d", None, "unknown"),
    ]
    assert run_query("build_filing_index") == [
        (
            "a",
            2010,
            june,
            "8-K",
            5,
            "1,2,10",
            "X,Y,Z",
            "supported",
            market_open,
            datetime(2025, 7, 1, 9, 30),
        ),
        ("b", 2010, july, "8-K", 2, "1", "Y,Z", "conflicting", None, None),
        (
            "c",
            1999,
            date(1999, 1, 1),
            "8-K",
            1,
            "1",
            "Y,Z",
            "supported",
            saturday,
            datetime(2025, 7, 5, 11),
        ),
        ("d", None, None, "8-K", 1, None, None, "unverified", None, None),
    ]
