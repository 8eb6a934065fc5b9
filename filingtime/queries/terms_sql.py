"""Shared SQL expressions and query builders in the DuckDB dialect."""

SUPPORTED_LABELS = """['sgml', 'submission_override', 'snapshot_pair', 'cross_cik_pair', 'duplicate_accession_override',
    'live_pair', 'live_file_inferred', 'trusted_snapshot_eastern']"""
IS_SUPPORTED = f"list_contains({SUPPORTED_LABELS}, timestamp_provenance)"
IS_FALLBACK = "timestamp_provenance IN ('unresolved_raw_as_eastern', 'special_form_unresolved_raw_as_eastern')"

MISSING_TAG_ERROR = "'ValueError: ACCEPTANCE-DATETIME tag not found'"
IS_GOOD_HEADER = "(acceptance_datetime IS NOT NULL AND error IS NULL)"
IS_MISSING_TAG = f"coalesce(starts_with(error, {MISSING_TAG_ERROR}), false)"
IS_RETRYABLE = (
    f"coalesce(error <> '' AND NOT starts_with(error, {MISSING_TAG_ERROR}), false)"
)


def clock(column: str) -> str:
    """Return SQL that parses a string column as a naive timestamp, or null if it is invalid."""
    pattern = r"^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$"
    return f"try_cast(if({column} LIKE '0000%', '', regexp_extract({column}, '{pattern}', 1)) AS TIMESTAMP)"


def utc(timestamp: str) -> str:
    """Return SQL that interprets a naive timestamp as UTC, or converts an instant to naive UTC."""
    return f"timezone('UTC', {timestamp})"


def at_new_york_zone(timestamp: str) -> str:
    """Return SQL that interprets a naive timestamp as New York time, or converts an instant to that local time."""
    return f"timezone('America/New_York', {timestamp})"


def matching_zone(wall_clock: str, instant: str, default_label: str) -> str:
    """Return SQL for the time zone in which ``wall_clock`` equals ``instant``: utc, eastern or ``default_label``."""
    return f"""CASE {instant} WHEN {utc(wall_clock)} THEN 'utc' WHEN {at_new_york_zone(wall_clock)} THEN 'eastern'
        ELSE '{default_label}' END"""


def exact_pairs(*tables: str) -> str:
    """Return a query for accessions present in all ``tables`` whose combined ``clock`` values form an exact pair.

    An exact pair is two distinct values, with no nulls, that are the same instant in Eastern time and UTC.
    """
    union_sql = " UNION ALL ".join(
        f"SELECT accession_number, clock, '{table}' AS side FROM {table}"
        for table in tables
    )
    return f"""
    SELECT accession_number, min(clock) AS eastern_clock, max(clock) AS utc_clock,
           {utc("max(clock)")} AS corrected_instant
    FROM ({union_sql}) WHERE accession_number IS NOT NULL GROUP BY accession_number
    HAVING count(DISTINCT side) = {len(tables)} AND count(clock) = count(*) AND count(DISTINCT clock) = 2
       AND {at_new_york_zone("min(clock)")} = {utc("max(clock)")}"""


def latest_attempts(attempts: str) -> str:
    """Return a query for the latest header attempt per accession."""
    return f"""
    SELECT DISTINCT ON (accession_number) * FROM {attempts}
    ORDER BY accession_number, retrieved_at DESC, error NULLS FIRST, acceptance_datetime NULLS FIRST"""


def replace_tables(statement: str, **replacements: str) -> str:
    """Wrap a statement in CTEs that point standard table names at replacement tables."""
    ctes = ", ".join(
        f"{name} AS (FROM {table})" for name, table in replacements.items()
    )
    return f"WITH {ctes} FROM ({statement})"


WAS_UTC = f"({IS_SUPPORTED} AND timestamp_interpretation = 'utc')"
WAS_EASTERN = f"""({IS_SUPPORTED} AND timestamp_interpretation = 'eastern'
    OR {IS_FALLBACK} AND timestamp_interpretation = 'unresolved')"""
SOURCE_CLOCK = f"""CASE WHEN {WAS_UTC} THEN {utc("acceptance_datetime")}
    WHEN {WAS_EASTERN} THEN {at_new_york_zone("acceptance_datetime")} END"""
