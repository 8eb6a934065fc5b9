"""Tests for extraction from Parquet and ZIP archives. Some test documents are intentionally malformed."""

import hashlib
import os
import zipfile

import pytest
from filingtime.operators.documents import parse_members
from tests.building import (
    filing_arrays,
    make_dataframe,
    member_row,
    primary,
    collect_sorted_rows,
    write,
)

TIMESTAMP_TEXT = "2025-07-01T12:34:56.123Z"
HISTORY, UNLISTED, ABSENT = (
    f"CIK0000000001-submissions-00{number}.json" for number in (1, 2, 3)
)
RAGGED_ARRAYS = {
    "accessionNumber": ["a", "b", "c"],
    "acceptanceDateTime": [TIMESTAMP_TEXT],
    "filingDate": ["2025-07-01"],
    "act": [],
}
MEMBERS = [
    member_row(
        "CIK0000000001.json",
        primary(
            7,
            RAGGED_ARRAYS,
            listed=(HISTORY, ABSENT, HISTORY),
            name="First",
            tickers=["A", "B"],
            exchanges=["North"],
            addresses={"mailing": {"city": "Ulm", "floor": 3}, "business": None},
        ),
    ),
    member_row(HISTORY, filing_arrays(("old", ""))),
    member_row(UNLISTED, filing_arrays(("unlisted", TIMESTAMP_TEXT))),
    member_row("CIK0000000002.json", '{"cik": 2, "filings": {"recent": {"form": ["10-'),
    member_row(
        "CIK0000000003.json",
        primary(
            3,
            {"Form": ["x"], "a.b": [{"c": [1]}], "cik": [9]},
            auditExists="yes",
            flags={"k": None},
        ),
    ),
]
EXPECTED_FILINGS = [
    (3, None, "CIK0000000003.json"),
    *((7, accession, "CIK0000000001.json") for accession in "abc"),
    (7, "old", HISTORY),
]


def write_zip(path, members, compression=zipfile.ZIP_DEFLATED) -> None:
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "w", compression) as archive:
        for member in members:
            archive.writestr(member["member_name"], member["body"])


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    archive_dir = tmp_path_factory.mktemp("archive")
    write(archive_dir / "part [1].parquet", "archive_members", MEMBERS[::2])
    write(archive_dir / "part [2].parquet", "archive_members", MEMBERS[1::2])
    return str(archive_dir)


def test_numbers_in_string_column_preserve_value_but_not_formatting(spark):
    body = '{"items": [2.10, 1e3, 12345678901234567890, "2.10"]}'
    parsed = parse_members(
        make_dataframe(spark, "archive_members", [member_row(HISTORY, body)])
    ).first()
    assert parsed.filing_arrays == {
        "items": ["2.1", "1000.0", "12345678901234567890", "2.10"]
    }


def test_parse_status_of_edge_case_documents(spark):
    filings_json = '"filings": {"recent": {"form": ["4"]}}'
    statuses = {
        f'{{"cik": null, {filings_json}}}': "sound",
        f' {{"cik": 1, "tickers": "A", "addresses": [1], {filings_json}}}\n': "sound",
        '{"cik": 1, "filings": {"recent": {}}}': "sound",
        '{"cik": 1, "filings": {"recent": null}}': "non_array_field",
        '{"cik": 1, "filings": {"recent": [1]}}': "non_array_field",
        '{"cik": 1, "filings": {"recent": "{}"}}': "non_array_field",
        f'{{"cik": 1, {filings_json}}} x': "not_json_object",
        f'{{"cik": 1, {filings_json}}}]': "not_json_object",
        f'{{"cik": 1, {filings_json}}}, {{}}': "not_json_object",
        f'{{"cik": 1, "tickers": 5, {filings_json},}}': "not_json_object",
        f"{{'cik': 1, {filings_json}}}": "not_json_object",
        f'{{"cik": NaN, {filings_json}}}': "not_json_object",
        f'{{"CIK": 1, {filings_json}}}': "missing_cik",
        '{"cik": 1, "filings": {}}': "non_array_field",
        '{"cik": 1, "filings": {"recent": {"form": "[]"}}}': "non_array_field",
        '{"cik": 1, "filings": {"recent": {"act": [], "form": null}}}': "non_array_field",
    }
    members_df = make_dataframe(
        spark,
        "archive_members",
        [member_row(f"CIK{n:02d}.json", body) for n, body in enumerate(statuses)],
    )
    assert [
        status
        for _, status in collect_sorted_rows(
            parse_members(members_df), "member_name", "status"
        )
    ] == list(statuses.values())


def test_duplicate_json_keys_use_last_value(spark):
    body = '{"cik": 1, "name": "x", "cik": 2, "name": "y", "filings": {"recent": {"form": [1, 2], "form": [3]}}}'
    parsed = parse_members(
        make_dataframe(spark, "archive_members", [member_row("CIK1.json", body)])
    ).first()
    assert (parsed.cik, parsed.company, parsed.filing_arrays) == (
        "2",
        {"cik": "2", "name": "y"},
        {"form": ["3"]},
    )
