"""Helpers that build small test tables from dictionaries containing only the relevant columns."""

import json
from datetime import UTC, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from filingtime.sources import schemas
from filingtime.sources.scratch import scratch_path

NEW_YORK = ZoneInfo("America/New_York")
LIVE_URL = "https://data.filings.example/docs/"
FETCHED_AT = datetime(2026, 5, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_RAW_SCHEMA = {
    "cik": "bigint",
    **dict(schemas.FILING_FIELDS.values()),
    "source_file": "string",
}
_STATUS_SCHEMA = dict.fromkeys(
    ("timestamp_provenance", "timestamp_reference_id", "timestamp_interpretation"),
    "string",
)
_FILING_DEFAULTS = {"cik": 1, "form": "10-K", "source_file": "CIK0000000001.json"}
_REQUEST_DEFAULTS = {
    "source_url": LIVE_URL + "CIK0000000001.json",
    "retrieved_at": FETCHED_AT,
}

# Maps each standard table to its schema and the default values for omitted columns.
TABLE_SPECS = {
    "archive_members": (schemas.ARCHIVE_MEMBERS, {}),
    "raw_filings": (_RAW_SCHEMA, _FILING_DEFAULTS),
    "trusted_snapshot": (_RAW_SCHEMA, _FILING_DEFAULTS),
    "prior_release": (
        _RAW_SCHEMA | {"acceptance_datetime": "timestamp"} | _STATUS_SCHEMA,
        _FILING_DEFAULTS,
    ),
    "live_observations": (schemas.LIVE_OBSERVATIONS, _REQUEST_DEFAULTS),
    "live_responses": (schemas.LIVE_RESPONSES, _REQUEST_DEFAULTS),
    "block_attempts": (
        schemas.BLOCK_ATTEMPTS,
        {"matched_rows": 0, "missing_rows": 0, "requests": 1} | _REQUEST_DEFAULTS,
    ),
    "header_observations": (schemas.HEADER_OBSERVATIONS, _REQUEST_DEFAULTS),
    "header_queue": ({"cik": "bigint", "accession_number": "string"}, {"cik": 1}),
    "header_responses": (schemas.HEADER_RESPONSES, _REQUEST_DEFAULTS),
    "frozen_sample": (
        schemas.AUDIT_SAMPLE,
        _FILING_DEFAULTS | {"timestamp_provenance": "sgml"},
    ),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build a standard table as an Arrow table, filling in defaults for omitted columns."""
    column_types, defaults = TABLE_SPECS[table_name]
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in column_types.items()
    )
    return pa.Table.from_pylist([defaults | row for row in rows], schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a standard table as a Spark DataFrame from the given rows."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.to_ddl(TABLE_SPECS[table_name][0])
    )


def write(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write a standard table as a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all standard tables to ``folder``. Omitted tables are written empty."""
    for table_name in TABLE_SPECS:
        write(folder / f"{table_name}.parquet", table_name, tables.get(table_name, []))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with TIMESTAMP values as timezone-aware datetimes."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    rows = [tuple(record.values()) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def utc(text: str) -> datetime:
    """Parse an ISO timestamp string as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def eastern_reading(local_time: datetime) -> datetime:
    """Convert New York local time to UTC, treating ambiguous and nonexistent times as standard time."""
    return max(
        local_time.replace(tzinfo=NEW_YORK, fold=fold).astimezone(UTC)
        for fold in (0, 1)
    )


def raw_row(accession: str | None, text: str | None, **others) -> dict:
    """Build a raw snapshot row."""
    return {"accession_number": accession, "acceptance_datetime": text} | others


def released_row(
    accession: str | None,
    timestamp: datetime | None,
    provenance: str,
    zone: str = "eastern",
    **others,
) -> dict:
    """Build a release row."""
    status = {
        "timestamp_provenance": provenance,
        "timestamp_reference_id": accession,
        "timestamp_interpretation": zone,
    }
    return (
        {"accession_number": accession, "acceptance_datetime": timestamp}
        | status
        | others
    )


def live_row(accession: str | None, text: str | None, **others) -> dict:
    """Build a live observation row."""
    return {"accession_number": accession, "acceptance_datetime_text": text} | others


def header_row(accession: str, local_time: str | None, **others) -> dict:
    """Build a header observation row."""
    return {
        "accession_number": accession,
        "acceptance_datetime": local_time and datetime.fromisoformat(local_time),
    } | others


def header_response(
    response_id: int, accession: str, timestamp_digits: str | None = None, **others
) -> dict:
    """Build a stored header response, including the acceptance tag if ``timestamp_digits`` is given."""
    body = f"<FILING-HEADER>\n{f'<ACCEPTANCE-DATETIME>{timestamp_digits}' if timestamp_digits else ''}\n".encode()
    return {
        "response_id": response_id,
        "accession_number": accession,
        "body": body,
    } | others


def filing_arrays(*entries: tuple[str | None, str | None]) -> dict:
    """Build a document's two main filing arrays from (accession number, timestamp string) pairs."""
    return {
        "accessionNumber": [entry[0] for entry in entries],
        "acceptanceDateTime": [entry[1] for entry in entries],
    }


def primary(cik: int, recent: dict, listed: tuple[str, ...] = (), **others) -> dict:
    """Build a company's primary document."""
    return {
        "cik": cik,
        **others,
        "filings": {"recent": recent, "files": [{"name": name} for name in listed]},
    }


def member_row(name: str, document: dict | str) -> dict:
    """Build an archive member row."""
    return {
        "member_name": name,
        "body": document if isinstance(document, str) else json.dumps(document),
    }


def make_non_object_values(record: dict) -> list:
    """Return non-object JSON values that are treated as null in place of ``record``. The strings contain its JSON."""
    return [
        json.dumps(record, separators=(",", ":")),
        f" {json.dumps(record)}",
        5,
        [record],
        None,
    ]


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths currently in the session's scratch directory."""
    return set(Path(scratch_path(spark, "any")).parent.iterdir())
