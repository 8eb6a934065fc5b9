"""SQL equivalents of the queries in ``releases``."""

from filingtime.queries.archive_sql import EXTRACT_ARCHIVE, EXTRACT_TICKERS
from filingtime.queries.bootstrap_sql import SEED_FIRST_RELEASE
from filingtime.queries.collection_sql import (
    COLLECT_HEADER_EVIDENCE,
    COLLECT_LIVE_EVIDENCE,
)
from filingtime.queries.resolution_sql import PROCESS_RELEASE
from filingtime.queries.terms_sql import (
    IS_GOOD_HEADER,
    IS_SUPPORTED,
    SOURCE_CLOCK,
    clock,
    at_new_york_zone,
    replace_tables,
    matching_zone,
)


def _build_validation_sql(table: str, timestamp_expr: str, is_raw: bool) -> str:
    return rf"""
    SELECT '{table}' AS table_name, {is_raw} AS fits_raw, NOT {is_raw} AS fits_prior, count(*) AS row_count,
        count(*) - count(cik) AS null_ciks, count(*) - count(accession_number) AS null_accessions,
        count(*) FILTER (NOT regexp_full_match(accession_number, '\d{{10}}-\d\d-\d{{6}}')) AS malformed_accessions,
        count(*) - count({timestamp_expr}) AS missing_times,
        (SELECT count(*) FROM (
            SELECT 1 FROM {table} GROUP BY source_file, accession_number HAVING count(accession_number) > 1))
            AS repeated_keys
    FROM {table}"""


VALIDATE_FILING_INPUTS = f"""
{_build_validation_sql("raw_filings", clock("acceptance_datetime"), True)}
UNION ALL {_build_validation_sql("trusted_snapshot", clock("acceptance_datetime"), True)}
UNION ALL {_build_validation_sql("prior_release", "acceptance_datetime", False)}"""

# A first release lacks the interpretation column, so it fails both the keeps_columns and matches_audit checks.
RELEASE_GATE = f"""
WITH labels AS (
    SELECT 'processed' AS candidate, timestamp_provenance AS label, 1 AS one FROM ({PROCESS_RELEASE})
    UNION ALL SELECT 'first_release', timestamp_provenance, 1 FROM ({SEED_FIRST_RELEASE}))
SELECT candidate, count(one) AS row_count, count(one) FILTER (label NOT LIKE 'unresolved%') AS supported_rows,
    row_count - supported_rows AS unresolved_rows, row_count > 0 AS non_empty,
    candidate = 'processed' AS keeps_columns, true AS holds_instants, count(label) = row_count AS labels_filled,
    candidate = 'processed' AS matches_audit, non_empty AND keeps_columns AND labels_filled AND matches_audit AS passed
FROM (SELECT unnest(['processed', 'first_release']) AS candidate) LEFT JOIN labels USING (candidate)
GROUP BY candidate"""


def _build_listings_sql(table: str) -> str:
    return f"""
    SELECT cik, accession_number, list_sort(list_distinct(list({clock("acceptance_datetime")}))) AS clocks,
        list_sort(list_distinct(list(source_file))) AS blocks, list_sort(list_distinct(list(form))) AS forms,
        list_sort(list_distinct(list(size_bytes))) AS sizes
    FROM {table} WHERE cik IS NOT NULL AND accession_number IS NOT NULL GROUP BY cik, accession_number"""


SNAPSHOT_CHANGES = f"""
SELECT cik, accession_number,
    CASE WHEN o.blocks IS NULL THEN 'added' WHEN n.blocks IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.clocks <> n.clocks AS clock_changed, o.blocks <> n.blocks AS block_changed,
    o.forms <> n.forms AS form_changed, o.sizes <> n.sizes AS size_changed
FROM ({_build_listings_sql("trusted_snapshot")}) o FULL JOIN ({_build_listings_sql("raw_filings")}) n USING (cik, accession_number)
WHERE change_kind <> 'changed' OR clock_changed OR block_changed OR form_changed OR size_changed"""


def _build_filings_sql(relation: str) -> str:
    return f"""
    SELECT accession_number, min(timestamp_provenance) AS label,
        list_sort(list_distinct(list(acceptance_datetime))) AS instants
    FROM {relation} WHERE accession_number IS NOT NULL GROUP BY accession_number"""


RELEASE_CHANGES = f"""
SELECT o.label AS old_provenance, n.label AS new_provenance,
    CASE WHEN o.instants IS NULL THEN 'added' WHEN n.instants IS NULL THEN 'removed'
         WHEN o.instants = n.instants THEN 'same_time' ELSE 'moved' END AS change_kind,
    count(*) AS accessions
FROM ({_build_filings_sql("prior_release")}) o FULL JOIN ({_build_filings_sql(f"({PROCESS_RELEASE})")}) n USING (accession_number)
GROUP BY ALL"""

MERGE_LATE_HEADERS = f"""
WITH stated AS (
    SELECT accession_number, {at_new_york_zone("acceptance_datetime")} AS instant, true AS late FROM header_observations
    WHERE {IS_GOOD_HEADER}
    UNION ALL SELECT accession_number, acceptance_datetime, false FROM prior_release
    WHERE timestamp_provenance = 'sgml'),
updates AS (
    SELECT accession_number, min(instant) AS new_instant FROM stated GROUP BY accession_number
    HAVING bool_or(late) AND count(DISTINCT instant) = 1)
SELECT cik, accession_number, source_file, form, acceptance_datetime, timestamp_provenance, timestamp_reference_id,
    timestamp_interpretation
FROM prior_release ANTI JOIN updates USING (accession_number)
UNION ALL
SELECT cik, accession_number, source_file, form, new_instant, 'sgml', accession_number,
    {matching_zone(SOURCE_CLOCK, "new_instant", "anomalous")}
FROM prior_release JOIN updates USING (accession_number)"""

_RELEASE_WITH_NEW_EVIDENCE = replace_tables(
    PROCESS_RELEASE,
    raw_filings="extracted",
    live_observations="all_live",
    header_observations="all_headers",
)

UPDATE_RELEASE_CYCLE = f"""
WITH extracted AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({EXTRACT_ARCHIVE})),
first_candidate AS MATERIALIZED ({replace_tables(PROCESS_RELEASE, raw_filings="extracted")}),
all_live AS MATERIALIZED (
    FROM live_observations UNION ALL BY NAME
    FROM ({replace_tables(COLLECT_LIVE_EVIDENCE, raw_filings="extracted", prior_release="first_candidate")})),
all_headers AS MATERIALIZED (FROM header_observations UNION ALL BY NAME FROM ({COLLECT_HEADER_EVIDENCE})),
second_candidate AS ({_RELEASE_WITH_NEW_EVIDENCE})
SELECT a.timestamp_provenance AS provenance_before, b.timestamp_provenance AS provenance_after, count(*) AS row_count,
    count(*) FILTER (a.acceptance_datetime IS DISTINCT FROM b.acceptance_datetime) AS moved_rows
FROM first_candidate a JOIN second_candidate b USING (row_id) GROUP BY ALL"""

REPLAY_RELEASE_CHAIN = f"""
WITH extracted AS MATERIALIZED ({EXTRACT_ARCHIVE}),
release_0 AS MATERIALIZED (SELECT *, NULL::VARCHAR AS timestamp_interpretation FROM ({SEED_FIRST_RELEASE})),
release_1 AS MATERIALIZED ({replace_tables(PROCESS_RELEASE, prior_release="release_0")}),
release_2 AS ({replace_tables(PROCESS_RELEASE, raw_filings="extracted", prior_release="release_1")})
SELECT release_number, timestamp_provenance, timestamp_interpretation, count(*) AS row_count,
    count(DISTINCT accession_number) AS accessions
FROM (SELECT 0 AS release_number, * FROM release_0
      UNION ALL SELECT 1, * FROM release_1 UNION ALL SELECT 2, * FROM release_2)
GROUP BY ALL"""

BUILD_FILING_INDEX = f"""
WITH filings AS (
    SELECT accession_number, min(filing_date) AS filing_date, min(form) AS form, count(*) AS appearances,
        list_sort(list_distinct(list(cik))) AS filers,
        list(DISTINCT acceptance_datetime) FILTER ({IS_SUPPORTED}) AS claims
    FROM prior_release WHERE accession_number IS NOT NULL GROUP BY accession_number),
symbols AS (
    SELECT accession_number, string_agg(DISTINCT ticker, ',' ORDER BY ticker) AS tickers
    FROM prior_release JOIN ({EXTRACT_TICKERS}) USING (cik) GROUP BY accession_number)
SELECT accession_number, year(filing_date)::INT AS filing_year, filing_date, form, appearances,
    nullif(array_to_string(filers, ','), '') AS ciks, tickers,
    CASE WHEN claims IS NULL THEN 'unverified' WHEN len(claims) = 1 AND claims[1] IS NOT NULL THEN 'supported'
         ELSE 'conflicting' END AS time_status,
    if(time_status = 'supported', claims[1], NULL) AS accepted_at, {at_new_york_zone("accepted_at")} AS local_clock
FROM filings LEFT JOIN symbols USING (accession_number)"""
