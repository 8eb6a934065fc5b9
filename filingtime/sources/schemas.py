"""Schemas of the tables shared between jobs, as ``{name: Spark type}``."""

from pyspark.sql import DataFrame

from filingtime.errors import InputError

ColumnTypes = dict[str, str]

# Maps each source JSON key of a filing to its column name and type.
FILING_FIELDS = {
    "accessionNumber": ("accession_number", "string"),
    "filingDate": ("filing_date", "date"),
    "reportDate": ("report_date", "date"),
    "acceptanceDateTime": ("acceptance_datetime", "string"),
    "act": ("act", "string"),
    "form": ("form", "string"),
    "fileNumber": ("file_number", "string"),
    "filmNumber": ("film_number", "string"),
    "items": ("item_codes", "string"),
    "core_type": ("core_type", "string"),
    "size": ("size_bytes", "bigint"),
    "isXBRL": ("is_xbrl", "boolean"),
    "isInlineXBRL": ("is_inline_xbrl", "boolean"),
    "primaryDocument": ("primary_document", "string"),
    "primaryDocDescription": ("primary_doc_description", "string"),
}

# Required columns for each kind of filings table. All jobs pass any other columns through.
RAW_SNAPSHOT = {
    "cik": "bigint",
    "accession_number": "string",
    "source_file": "string",
    "form": "string",
    "acceptance_datetime": "string",
}
RELEASE = {
    "accession_number": "string",
    "timestamp_provenance": "string",
    "acceptance_datetime": "timestamp",
}

# Columns that identify a filing row in reports. Not a unique key: duplicates are possible.
ROW_KEY_COLUMNS = ("cik", "accession_number", "source_file", "form")

ARCHIVE_MEMBERS = {"member_name": "string", "body": "string"}

# *_EVIDENCE holds the log columns retained for later updates; *_OBSERVATIONS is the full log schema.
LIVE_EVIDENCE = {
    "source_url": "string",
    "accession_number": "string",
    "acceptance_datetime_text": "string",
    "retrieved_at": "timestamp",
}
LIVE_OBSERVATIONS = LIVE_EVIDENCE | {
    "cik": "bigint",
    "zip_text": "string",
    "source_file": "string",
}

HEADER_EVIDENCE = {
    "accession_number": "string",
    "acceptance_datetime": "timestamp_ntz",
    "error": "string",
    "source_url": "string",
    "retrieved_at": "timestamp",
}
HEADER_OBSERVATIONS = {
    "accession_number": "string",
    "cik": "bigint",
    "acceptance_datetime": "timestamp_ntz",
    "source_url": "string",
    "retrieved_at": "timestamp",
    "elapsed_ms": "double",
    "http_status": "int",
    "content_sha256": "string",
    "sgml_header": "string",
    "error": "string",
    "origin": "string",
}

BLOCK_ATTEMPTS = {
    "block_name": "string",
    "matched_rows": "bigint",
    "missing_rows": "bigint",
    "error": "string",
    "requests": "bigint",
    "retrieved_at": "timestamp",
}

LIVE_RESPONSES = {
    "response_id": "bigint",
    "source_url": "string",
    "retrieved_at": "timestamp",
    "http_status": "int",
    "elapsed_ms": "double",
    "body": "string",
    "error": "string",
}
HEADER_RESPONSES = LIVE_RESPONSES | {
    "body": "binary",
    "accession_number": "string",
    "cik": "bigint",
}

AUDIT_SAMPLE = {
    "sample_row": "bigint",
    "cik": "bigint",
    "accession_number": "string",
    "source_file": "string",
    "form": "string",
    "predicted": "timestamp",
    "timestamp_provenance": "string",
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def find_schema_mismatches(df: DataFrame, required: ColumnTypes) -> list[str]:
    """Describe each required column that is missing or has the wrong type. ``int`` is accepted for ``bigint``."""
    actual_types = dict(df.dtypes)
    return [
        f"{name} must be {expected_type} but is {actual_types.get(name, 'absent')}"
        for name, expected_type in required.items()
        if actual_types.get(name) != expected_type
        and (actual_types.get(name), expected_type) != ("int", "bigint")
    ]


def require_columns(df: DataFrame, required: ColumnTypes, role: str) -> DataFrame:
    """Return ``df`` if it has the required columns and types; otherwise raise ``InputError``."""
    if mismatches := find_schema_mismatches(df, required):
        raise InputError(f"Not usable as {role}: {'; '.join(mismatches)}")
    return df
