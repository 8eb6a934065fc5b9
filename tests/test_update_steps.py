"""Tests for the update steps that run after corrections: live search and candidate comparison."""

import json

from filingtime.operators import live_search
from filingtime.operators.changes import compare_candidates
from filingtime.relational import join_to_explode
from filingtime.sources.tables import create_small_table
from tests.building import (
    LIVE_URL,
    filing_arrays,
    make_dataframe,
    primary,
    raw_row,
    released_row,
    collect_sorted_rows,
    utc,
)

UNRESOLVED = "unresolved_raw_as_eastern"


def test_routes_are_followed_only_for_companies_with_missing_rows(spark, monkeypatch):
    followed_ciks = set()

    def spy_join_to_explode(steps_df, *args):
        followed_ciks.update(collect_sorted_rows(steps_df, "cik"))
        return join_to_explode(steps_df, *args)

    monkeypatch.setattr(live_search, "join_to_explode", spy_join_to_explode)
    complete_file = "CIK0000000001.json"
    partial_file = "CIK0000000002.json"
    history_file = "CIK0000000002-submissions-001.json"
    documents = {
        complete_file: primary(
            1,
            filing_arrays(("a", "first"), (None, "none"), ("b", "only"), ("a", "last")),
        ),
        partial_file: primary(2, filing_arrays(), (history_file,)),
        history_file: filing_arrays(("c", "first"), ("c", "last")),
    }
    responses = [
        {
            "response_id": response_id,
            "source_url": LIVE_URL + name,
            "body": json.dumps(document),
        }
        for response_id, (name, document) in enumerate(documents.items())
    ]
    raw_rows = [
        raw_row("a", ""),
        raw_row("b", ""),
        *(raw_row(name, "", cik=2, source_file=partial_file) for name in "ccd"),
    ]
    blocks_df = create_small_table(
        spark, [(complete_file, 1), (partial_file, 2)], "source_file string, cik bigint"
    )
    search = live_search.LiveSearch(
        blocks_df,
        make_dataframe(spark, "raw_filings", raw_rows),
        make_dataframe(spark, "live_responses", responses),
    )
    observations = collect_sorted_rows(
        search.observations(), "accession_number", "acceptance_datetime_text"
    )
    assert observations == [
        ("a", "last"),
        ("b", "only"),
        ("c", "first"),
        ("c", "first"),
    ]
    assert collect_sorted_rows(
        search.report(), "block_name", "matched_rows", "missing_rows"
    ) == [(complete_file, 2, 0), (partial_file, 2, 1)]
    assert followed_ciks == {(2,)}


def test_compares_candidates_without_source_snapshot(spark):
    noon = utc("2025-07-01T12:00")
    later = utc("2025-07-01T16:00")
    # Each row holds an accession number, then (timestamp, provenance) for the before and after candidates.
    rows = [
        *[("gained", (noon, UNRESOLVED), (noon, "live_pair"))] * 2,
        ("gained", (later, UNRESOLVED), (noon, "live_pair")),
        ("gained", (None, "raw_missing"), (noon, "live_pair")),
        ("lost", (noon, "sgml"), (noon, UNRESOLVED)),
        ("lost", (noon, "sgml"), (None, UNRESOLVED)),
        *[("moved", (noon, "sgml"), (later, "sgml"))] * 3,
        ("kept", (noon, "sgml"), (noon, "sgml")),
        (None, (None, "raw_missing"), (None, "raw_missing")),
    ]
    before_df, after_df = (
        make_dataframe(
            spark, "prior_release", [released_row(row[0], *row[index]) for row in rows]
        )
        for index in (1, 2)
    )
    assert collect_sorted_rows(compare_candidates(before_df, after_df)) == [
        ("raw_missing", "live_pair", 1, 1),
        ("raw_missing", "raw_missing", 1, 0),
        ("sgml", "sgml", 4, 3),
        ("sgml", UNRESOLVED, 2, 1),
        (UNRESOLVED, "live_pair", 3, 1),
    ]
