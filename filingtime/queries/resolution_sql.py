"""SQL equivalents of the queries in ``resolution``."""

from filingtime.queries.bootstrap_sql import BOOTSTRAP_CTES
from filingtime.queries.terms_sql import (
    IS_GOOD_HEADER,
    IS_SUPPORTED,
    clock,
    exact_pairs,
    at_new_york_zone,
    utc,
    matching_zone,
)

RESOLUTION_CTES = f"""{BOOTSTRAP_CTES},
live AS (
    SELECT DISTINCT source_url, retrieved_at, accession_number, {clock("acceptance_datetime_text")} AS clock,
        dense_rank() OVER (ORDER BY source_url, retrieved_at) AS version
    FROM live_observations WHERE accession_number IS NOT NULL),
headers AS (
    SELECT accession_number, {at_new_york_zone("acceptance_datetime")} AS instant FROM header_observations
    WHERE {IS_GOOD_HEADER}),
live_pairs AS (SELECT accession_number, corrected_instant FROM ({exact_pairs("raw", "live")})),
established AS (SELECT accession_number, corrected_instant AS instant FROM overrides UNION FROM live_pairs),
anchors AS (FROM established QUALIFY count(*) OVER (PARTITION BY accession_number) = 1),
known AS (
    FROM established UNION FROM headers
    UNION SELECT accession_number, acceptance_datetime FROM prior WHERE {IS_SUPPORTED} AND acceptance_datetime NOTNULL),
comparisons AS (
    SELECT *, {matching_zone("clock", "instant", "contradiction")} AS interpretation
    FROM live
    JOIN (SELECT *, 1 AS pass_number FROM anchors UNION ALL SELECT *, 2 FROM headers) USING (accession_number)),
rules AS (
    SELECT version, source_url, retrieved_at, pass_number, any_value(interpretation) AS interpretation,
        count(DISTINCT accession_number) AS evidence_count
    FROM (FROM comparisons QUALIFY rank() OVER (PARTITION BY version ORDER BY pass_number) = 1) c
    GROUP BY ALL HAVING bool_and(c.interpretation = 'utc') OR bool_and(c.interpretation = 'eastern')),
version_evidence AS (
    FROM comparisons WHERE pass_number = 1 OR version NOT IN (SELECT version FROM rules WHERE pass_number = 1)),
proposals AS (
    SELECT live.source_url, live.retrieved_at, accession_number, interpretation,
        if(interpretation = 'utc', {utc("clock")}, {at_new_york_zone("clock")}) AS instant
    FROM live JOIN rules USING (version)),
weighed AS (
    SELECT accession_number, any_value(p.instant) AS corrected_instant, min(source_url) AS source_url,
        bool_or(p.instant IS NULL) AS has_invalid_clock, count(DISTINCT p.instant) > 1 AS proposals_differ,
        coalesce(bool_or(p.instant <> known.instant), false) AS contradicts_known,
        has_invalid_clock OR proposals_differ OR contradicts_known AS vetoed
    FROM proposals p LEFT JOIN known USING (accession_number) GROUP BY accession_number),
ledger AS (
    SELECT *, if(provenance = 'sgml', 40, 30) AS priority FROM (
        SELECT accession_number, corrected_instant, provenance FROM overrides
        UNION ALL SELECT *, 'sgml' FROM headers
        UNION ALL SELECT *, 'live_pair' FROM live_pairs)
    UNION ALL SELECT accession_number, corrected_instant, 'live_file_inferred', 10 FROM weighed WHERE NOT vetoed),
tiers AS (
    SELECT DISTINCT ON (accession_number) accession_number, list(DISTINCT corrected_instant) AS instants,
        min(provenance) AS provenance
    FROM ledger GROUP BY accession_number, priority ORDER BY priority DESC),
resolved AS (SELECT accession_number, instants[1] AS corrected_instant, provenance FROM tiers WHERE len(instants) = 1)
"""

PROCESS_RELEASE = f"""{RESOLUTION_CTES}
SELECT raw.* EXCLUDE (clock) REPLACE (coalesce(corrected_instant, {at_new_york_zone("clock")}) AS acceptance_datetime),
    coalesce(provenance, if(length(raw.acceptance_datetime) > 0, 'unresolved_raw_as_eastern', 'raw_missing'))
        AS timestamp_provenance,
    if(provenance IS NULL, NULL, accession_number) AS timestamp_reference_id,
    if(provenance IS NULL, 'unresolved', {matching_zone("clock", "corrected_instant", "anomalous")})
        AS timestamp_interpretation
FROM raw LEFT JOIN resolved USING (accession_number)"""

LIVE_PAIRS = f"{RESOLUTION_CTES} FROM live_pairs"
ANCHOR_FILINGS = f"{RESOLUTION_CTES} FROM anchors"
KNOWN_INSTANTS = f"{RESOLUTION_CTES} FROM known"
VERSION_PROPOSALS = f"{RESOLUTION_CTES} FROM proposals"
EVIDENCE_LEDGER = f"{RESOLUTION_CTES} FROM ledger"
RESOLVE_ACCESSIONS = f"{RESOLUTION_CTES} FROM resolved"
VERSION_RULES = f"{RESOLUTION_CTES} SELECT source_url, retrieved_at, interpretation, evidence_count FROM rules"

INFERRED_OVERRIDES = f"""{RESOLUTION_CTES}
SELECT accession_number, corrected_instant, source_url FROM weighed WHERE NOT vetoed"""

VERSION_EVIDENCE = f"""{RESOLUTION_CTES}
SELECT DISTINCT source_url, retrieved_at, accession_number, pass_number, interpretation FROM version_evidence"""

HEADER_ANCHORS = f"""{RESOLUTION_CTES}
SELECT source_url, retrieved_at, accession_number, min(instant) AS header_first, max(instant) AS header_last
FROM version_evidence WHERE pass_number = 2 GROUP BY ALL"""

VETOED_INFERENCES = f"""{RESOLUTION_CTES}
SELECT accession_number, has_invalid_clock, proposals_differ, contradicts_known FROM weighed WHERE vetoed"""

EVIDENCE_DISAGREEMENTS = f"""{RESOLUTION_CTES}
SELECT accession_number, count(DISTINCT corrected_instant) AS instant_count,
    min(corrected_instant) AS least_instant, max(corrected_instant) AS greatest_instant
FROM ledger GROUP BY accession_number HAVING least_instant < greatest_instant"""

COVERAGE_SUMMARY = f"""{RESOLUTION_CTES},
marked AS (
    SELECT unnest(['bootstrap', 'final']) AS stage, acceptance_datetime,
        unnest([overrides.provenance IS NOT NULL, resolved.provenance IS NOT NULL]) AS covered
    FROM raw LEFT JOIN overrides USING (accession_number) LEFT JOIN resolved USING (accession_number))
SELECT stage, count(covered) AS row_count, count(*) FILTER (covered) AS supported_rows,
    count(*) FILTER (NOT covered) AS unresolved_rows,
    count(*) FILTER (NOT covered AND acceptance_datetime <> '') AS blocking_rows, blocking_rows = 0 AS strict_passes
FROM (SELECT unnest(['bootstrap', 'final']) AS stage) LEFT JOIN marked USING (stage) GROUP BY stage"""

UNEXPLAINED_CLOCK_GAPS = f"""{RESOLUTION_CTES},
pooled AS (
    SELECT accession_number, clock FROM raw WHERE accession_number IS NOT NULL
    UNION ALL SELECT accession_number, clock FROM live SEMI JOIN raw USING (accession_number))
SELECT accession_number, count(DISTINCT clock) AS clock_count, min(clock) AS first_clock, max(clock) AS last_clock,
    CASE WHEN count(clock) < count(*) THEN 'invalid_clock' WHEN clock_count > 2 THEN 'too_many_clocks'
         WHEN last_clock - first_clock IN (INTERVAL 4 HOUR, INTERVAL 5 HOUR) THEN 'wrong_season'
         ELSE 'other_gap' END AS reason
FROM pooled ANTI JOIN ({exact_pairs("pooled")}) USING (accession_number)
GROUP BY accession_number HAVING clock_count > 1"""
