"""SQL equivalents of the queries in ``collection``."""

from filingtime.queries.archive_sql import FILING_ARRAYS, JSON_OBJECT
from filingtime.queries.resolution_sql import ANCHOR_FILINGS, RESOLUTION_CTES
from filingtime.queries.terms_sql import (
    IS_FALLBACK,
    IS_GOOD_HEADER,
    IS_RETRYABLE,
    MISSING_TAG_ERROR,
    clock,
    latest_attempts,
)

UNRESOLVED_BLOCKS = f"""
SELECT source_file, min(cik) AS cik, count(*) AS row_count FROM raw_filings
WHERE source_file IN (
    SELECT source_file FROM prior_release
    WHERE {IS_FALLBACK} AND acceptance_datetime >= TIMESTAMPTZ '2024-01-01 05:00:00+00')
GROUP BY source_file"""

WANTED_BLOCK_ROWS = f"""
SELECT source_file, cik, accession_number, acceptance_datetime AS zip_text
FROM raw_filings SEMI JOIN ({UNRESOLVED_BLOCKS}) USING (source_file, cik) WHERE accession_number IS NOT NULL"""

# Search each block's candidate documents in order. The enclosing query must define `blocks` and `responses`.
_LIVE_SEARCH_CTES = f"""
wanted AS (FROM ({WANTED_BLOCK_ROWS}) SEMI JOIN blocks USING (source_file)),
stored AS (
    SELECT DISTINCT ON (source_url) *, {JSON_OBJECT} AS doc FROM responses
    ORDER BY retrieved_at DESC, response_id DESC),
documents AS (
    SELECT *, {FILING_ARRAYS} AS arrays, coalesce(arrays->>'$.accessionNumber[*]', []) AS accessions,
        coalesce(arrays->>'$.acceptanceDateTime[*]', []) AS clocks
    FROM stored),
itineraries AS (
    SELECT source_file, list_prepend(source_file, [
        name FOR name IN list_prepend(printf('CIK%010d.json', cik), doc->>'$.filings.files[*].name')
        IF name LIKE 'CIK%.json' AND name NOT LIKE '%/%' AND name <> source_file]) AS names
    FROM blocks LEFT JOIN documents ON source_url = printf('https://data.filings.example/docs/CIK%010d.json', cik)),
steps AS (
    SELECT source_file, step, source_url, retrieved_at, accessions, clocks,
        CASE WHEN source_url IS NULL THEN 'no_response' WHEN error IS NOT NULL THEN 'request_failed'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN len(accessions) <> len(clocks) AND (step = 1 OR name = printf('CIK%010d.json', cik))
                 THEN 'unequal_arrays' END AS failure
    FROM (SELECT source_file, unnest(names) AS name, generate_subscripts(names, 1) AS step FROM itineraries)
    JOIN blocks USING (source_file) LEFT JOIN documents ON source_url = 'https://data.filings.example/docs/' || name),
reachable AS (
    FROM steps QUALIFY count(failure) OVER (
        PARTITION BY source_file ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
entries AS (
    SELECT source_file, step, source_url, retrieved_at, unnest(accessions) AS accession_number,
        unnest(clocks) AS acceptance_datetime_text, generate_subscripts(clocks, 1) AS position
    FROM reachable WHERE failure IS NULL AND len(accessions) = len(clocks)),
findings AS (
    FROM wanted LEFT JOIN (
        SELECT DISTINCT ON (source_file, accession_number) * FROM entries
        ORDER BY step, if(step = 1, -position, position)) USING (source_file, accession_number))
"""

_FULL_INPUT_CTES = (
    f"WITH blocks AS ({UNRESOLVED_BLOCKS}), responses AS (FROM live_responses),"
)

COLLECT_LIVE_EVIDENCE = f"""{_FULL_INPUT_CTES}{_LIVE_SEARCH_CTES}
SELECT source_url, accession_number, acceptance_datetime_text, retrieved_at, cik, zip_text, source_file
FROM findings WHERE step IS NOT NULL"""

_BLOCK_REPORT_BODY = f"""{_LIVE_SEARCH_CTES},
tallies AS (
    SELECT source_file, count(step) AS matched_rows, count(accession_number) - count(step) AS missing_rows,
        coalesce(max(step), 1) AS deepest
    FROM blocks LEFT JOIN findings USING (source_file) GROUP BY source_file)
SELECT source_file AS block_name, matched_rows, missing_rows, count(*) AS requests, max(failure) AS failure
FROM tallies JOIN reachable USING (source_file) WHERE missing_rows > 0 OR step <= deepest GROUP BY ALL"""

LIVE_BLOCK_REPORT = _FULL_INPUT_CTES + _BLOCK_REPORT_BODY

LATEST_BLOCK_ATTEMPTS = """
SELECT DISTINCT ON (block_name) block_name, count(*) OVER (PARTITION BY block_name) AS attempts,
    retrieved_at, error, matched_rows, missing_rows, requests
FROM block_attempts ORDER BY retrieved_at DESC, error NULLS FIRST, matched_rows, missing_rows, requests"""

PENDING_BLOCKS = f"""
SELECT source_file, cik, row_count, coalesce(attempts, 0) AS attempts, error AS last_error
FROM ({UNRESOLVED_BLOCKS}) LEFT JOIN ({LATEST_BLOCK_ATTEMPTS}) latest ON block_name = source_file
WHERE block_name IS NULL OR latest.attempts < 2 AND error IS NOT NULL"""

_FIRST_RESPONSES = """FROM live_responses
    QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY retrieved_at, response_id) <="""

RETRY_PENDING_BLOCKS = f"""
WITH pending AS ({PENDING_BLOCKS}),
first_round AS (WITH blocks AS (SELECT source_file, cik FROM pending), responses AS ({_FIRST_RESPONSES} 1), {_BLOCK_REPORT_BODY}),
second_round AS (
    WITH blocks AS (
        SELECT source_file, cik FROM pending JOIN first_round ON block_name = source_file
        WHERE attempts = 0 AND failure IS NOT NULL),
    responses AS ({_FIRST_RESPONSES} 2), {_BLOCK_REPORT_BODY})
SELECT block_name, (attempts + turn)::INT AS attempt, matched_rows, missing_rows, requests, failure
FROM (SELECT *, 1 AS turn FROM first_round UNION ALL SELECT *, 2 FROM second_round)
JOIN pending ON block_name = source_file"""

FOLLOWUP_HEADER_QUEUE = f"""{RESOLUTION_CTES},
asked AS (SELECT block_name FROM block_attempts UNION SELECT source_file FROM live_observations),
disputed AS (
    SELECT accession_number FROM rejections UNION SELECT accession_number FROM weighed WHERE vetoed
    UNION SELECT accession_number FROM ledger GROUP BY ALL HAVING count(DISTINCT corrected_instant) > 1),
flagged AS (
    SELECT accession_number, min(cik) AS cik, count(*) AS row_count,
        count(block_name) > 0 AND accession_number NOT IN (SELECT accession_number FROM live) AS missing_live_match,
        accession_number IN (FROM disputed) AS conflicting_evidence,
        accession_number IN (
            SELECT accession_number FROM live SEMI JOIN version_evidence USING (version) ANTI JOIN rules USING (version)
        ) AS contradicted_version
    FROM raw_filings ANTI JOIN resolved USING (accession_number) LEFT JOIN asked ON block_name = source_file
    WHERE accession_number IS NOT NULL GROUP BY accession_number)
FROM flagged WHERE missing_live_match OR conflicting_evidence OR contradicted_version"""

HEADER_REQUESTS = """
SELECT accession_number, min(cik) AS cik,
    'https://www.filings.example/data/' || min(cik) || '/' || replace(accession_number, '-', '') || '/'
        || accession_number || '.hdr.sgml' AS source_url
FROM header_queue WHERE accession_number IS NOT NULL GROUP BY accession_number"""

LATEST_HEADER_ATTEMPTS = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY accession_number) AS attempts FROM header_observations)
SELECT accession_number, attempts, retrieved_at, error, acceptance_datetime,
    CASE WHEN {IS_GOOD_HEADER} THEN 'ok' WHEN NOT {IS_RETRYABLE} THEN 'unavailable'
         WHEN attempts < 2 THEN 'retry' ELSE 'exhausted' END AS status
FROM ({latest_attempts("counted")})"""

PENDING_HEADERS = f"""
SELECT accession_number, r.cik, r.source_url, coalesce(attempts, 0) AS attempts, error AS last_error
FROM ({HEADER_REQUESTS}) r LEFT JOIN ({LATEST_HEADER_ATTEMPTS}) latest USING (accession_number)
WHERE latest.attempts IS NULL OR latest.attempts < 2 AND {IS_RETRYABLE}"""

PARSED_RESPONSES = rf"""
WITH decoded AS (
    SELECT *, if(error IS NULL, coalesce(body, ''::BLOB), NULL) AS content,
        array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '') AS text,
        if(error IS NULL, coalesce(text, ''), NULL) AS sgml_header
    FROM header_responses),
tagged AS (
    SELECT *, regexp_extract(sgml_header, '<ACCEPTANCE-DATETIME>[ \t\n\r\f\v]*(\d{{14}})', 1) AS digits,
        regexp_replace(digits, '(....)(..)(..)(..)(..)(..)', '\1-\2-\3 \4:\5:\6') AS spelled
    FROM decoded)
SELECT response_id, accession_number, retrieved_at, {clock("spelled")} AS acceptance_datetime,
    sha256(content) AS content_sha256, sgml_header,
    CASE WHEN tagged.error IS NOT NULL THEN tagged.error WHEN digits = '' THEN {MISSING_TAG_ERROR}
         WHEN acceptance_datetime IS NULL THEN 'ValueError: bad date' END AS error,
    source_url, http_status
FROM tagged"""

PARSE_HEADER_RESPONSES = (
    f"SELECT * EXCLUDE (source_url, http_status) FROM ({PARSED_RESPONSES})"
)

COLLECT_HEADER_EVIDENCE = f"""
SELECT accession_number, (row_number() OVER turns)::INT AS attempt, cik, acceptance_datetime, p.source_url,
    retrieved_at, http_status, content_sha256, error, 'network' AS origin
FROM ({PARSED_RESPONSES}) p JOIN ({HEADER_REQUESTS}) USING (accession_number)
WINDOW turns AS (PARTITION BY accession_number ORDER BY retrieved_at, response_id)
QUALIFY attempt = 1 OR attempt = 2 AND lag({IS_RETRYABLE}) OVER turns"""

CONSOLIDATE_HEADER_EVIDENCE = f"""
SELECT accession_number, acceptance_datetime, error, source_url, retrieved_at FROM header_observations
UNION SELECT accession_number, acceptance_datetime, error, source_url, retrieved_at FROM ({PARSED_RESPONSES})"""

CONSOLIDATE_LIVE_EVIDENCE = """
SELECT DISTINCT source_url, accession_number, acceptance_datetime_text, retrieved_at FROM live_observations"""

ANCHOR_CANDIDATES = f"""
WITH eligible AS (
    SELECT accession_number, min(cik) AS cik FROM raw_filings GROUP BY accession_number
    HAVING count(*) FILTER (form IN ('CORRESP', 'UPLOAD', 'DRSLTR')) = 0),
unanchored AS (
    SELECT source_url, retrieved_at, accession_number
    FROM live_observations LEFT JOIN ({ANCHOR_FILINGS}) USING (accession_number)
    QUALIFY count(instant) OVER (PARTITION BY source_url, retrieved_at) = 0)
SELECT DISTINCT * FROM unanchored JOIN eligible USING (accession_number)"""

ANCHOR_HEADER_QUEUE = f"""
SELECT accession_number, cik, count(*) AS versions FROM (
    FROM ({ANCHOR_CANDIDATES}) WINDOW version AS (PARTITION BY source_url, retrieved_at)
    QUALIFY accession_number IN (min(accession_number) OVER version, max(accession_number) OVER version))
GROUP BY ALL"""

COFILER_GROUPS = """
WITH RECURSIVE listings AS (SELECT DISTINCT cik, accession_number FROM raw_filings WHERE cik IS NOT NULL),
links AS (SELECT DISTINCT a.cik AS here, b.cik AS there FROM listings a JOIN listings b USING (accession_number)),
reach AS (
    SELECT cik, cik AS origin FROM listings
    UNION SELECT there, origin FROM reach JOIN links ON here = cik WHERE origin < there),
members AS (SELECT cik, min(origin) AS group_cik FROM reach GROUP BY cik),
sizes AS (
    SELECT group_cik, count(DISTINCT cik) AS group_size, count(DISTINCT accession_number) AS group_accessions
    FROM members JOIN listings USING (cik) GROUP BY group_cik)
SELECT cik, group_cik, group_size, group_accessions FROM members JOIN sizes USING (group_cik)"""
