"""SQL equivalents of the queries in ``reports``, using exact aggregates."""

from filingtime.queries.archive_sql import (
    EXTRACT_COMPANIES,
    EXTRACT_FORMER_NAMES,
    EXTRACT_TICKERS,
)
from filingtime.queries.terms_sql import (
    IS_FALLBACK,
    IS_SUPPORTED,
    clock,
    at_new_york_zone,
    utc,
)

SCREEN_SUSPECT_CLOCKS = f"""
SELECT cik, accession_number, source_file, form, {at_new_york_zone("acceptance_datetime")} AS local_clock,
    local_clock = date_trunc('day', local_clock) AS at_midnight,
    local_clock::TIME NOT BETWEEN '06:00:00' AND '22:00:00' AND form IS DISTINCT FROM 'EFFECT' AS outside_hours
FROM prior_release WHERE {IS_FALLBACK} AND (at_midnight OR outside_hours)"""

PROVENANCE_COVERAGE_BY_YEAR = f"""
SELECT CASE WHEN grouping(filing_year) = 1 THEN 'total' WHEN grouping(timestamp_provenance) = 1 THEN 'year'
            ELSE 'detail' END AS grain,
    filing_year, timestamp_provenance, count(*) AS row_count, count(DISTINCT accession_number) AS accessions,
    count(*) FILTER (supported) AS supported_rows, avg(supported::INT) AS supported_share
FROM (SELECT *, year(filing_date)::INT AS filing_year, {IS_SUPPORTED} AS supported FROM prior_release)
GROUP BY ROLLUP (filing_year, timestamp_provenance) HAVING row_count > 0"""

# The exact counts that approx_release_counts estimates.
EXACT_RELEASE_COUNTS = """
SELECT CASE WHEN grouping(timestamp_provenance) = 1 THEN 'total' WHEN grouping(filing_year) = 1 THEN 'label'
            ELSE 'detail' END AS grain,
    timestamp_provenance, filing_year, count(*) AS row_count, count(DISTINCT accession_number) AS accessions,
    count(DISTINCT cik) AS companies, count(DISTINCT source_file) AS blocks
FROM (SELECT *, year(filing_date)::INT AS filing_year FROM prior_release)
GROUP BY ROLLUP (timestamp_provenance, filing_year)"""

BLOCK_CONVENTION_MIX = f"""
WITH ordered AS (
    SELECT source_file, acceptance_datetime, timestamp_interpretation AS zone,
        zone <> lag(zone) OVER (PARTITION BY source_file ORDER BY acceptance_datetime, zone) AS switched
    FROM prior_release WHERE {IS_SUPPORTED} AND acceptance_datetime IS NOT NULL AND zone IN ('utc', 'eastern'))
SELECT source_file, count(*) FILTER (zone = 'utc') AS utc_rows, count(*) FILTER (zone = 'eastern') AS eastern_rows,
    count(*) FILTER (switched) AS switches, max(acceptance_datetime) FILTER (switched) AS last_switch_at,
    CASE switches WHEN 0 THEN min(zone) WHEN 1 THEN 'switched' ELSE 'mixed' END AS convention
FROM ordered GROUP BY source_file"""

ACCEPTANCE_HOUR_PROFILE = f"""
WITH filings AS (
    SELECT form, hour({at_new_york_zone("min(acceptance_datetime)")})::INT AS local_hour FROM prior_release
    WHERE {IS_SUPPORTED} AND accession_number NOTNULL AND form NOTNULL AND acceptance_datetime NOTNULL
    GROUP BY accession_number, form)
SELECT form, local_hour, count(*) AS filings, count(*) / sum(count(*)) OVER (PARTITION BY form) AS share,
    sum(count(*)) OVER (PARTITION BY form ORDER BY local_hour) / sum(count(*)) OVER (PARTITION BY form)
        AS cumulative_share
FROM filings GROUP BY form, local_hour"""

EARNINGS_SESSION_TIMING = f"""
WITH reports AS (
    SELECT cik, accession_number, {at_new_york_zone("acceptance_datetime")} AS clock FROM prior_release
    WHERE form = '8-K' AND {IS_SUPPORTED} AND accession_number NOTNULL AND acceptance_datetime NOTNULL
      AND list_contains([trim(code, ' ') FOR code IN string_split(item_codes, ',')], '2.02'))
SELECT exchange, year(clock)::INT AS accepted_year,
    CASE WHEN isodow(clock) > 5 THEN 'weekend' WHEN clock::TIME < '09:30:00' THEN 'pre_market'
         WHEN clock::TIME < '16:00:00' THEN 'market_hours' ELSE 'after_close' END AS trading_session,
    count(DISTINCT accession_number) AS filings, count(DISTINCT cik) AS companies
FROM reports JOIN ({EXTRACT_TICKERS}) USING (cik) WHERE exchange IS NOT NULL GROUP BY ALL"""

NAME_AT_FILING = f"""
WITH former AS ({EXTRACT_FORMER_NAMES}), companies AS ({EXTRACT_COMPANIES}),
named AS (
    SELECT cik, accession_number, filing_date,
        (SELECT former_name FROM former
         WHERE former.cik = r.cik AND former_name IS NOT NULL AND filing_date BETWEEN valid_from AND valid_to
         ORDER BY valid_from DESC, former_name LIMIT 1) AS earlier,
        (SELECT min(company_name) FROM companies WHERE companies.cik = r.cik) AS present
    FROM prior_release r)
SELECT cik, accession_number, filing_date, coalesce(earlier, present) AS company_name,
    CASE WHEN earlier NOTNULL THEN 'former' WHEN present NOTNULL THEN 'current' ELSE 'unknown' END AS name_source
FROM named"""

LIVE_CLOCK_DRIFT = f"""
WITH shown AS (
    SELECT source_url, retrieved_at, accession_number, min({clock("acceptance_datetime_text")}) AS clock
    FROM live_observations WHERE accession_number NOTNULL AND retrieved_at NOTNULL GROUP BY ALL HAVING clock NOTNULL),
versions AS (
    SELECT source_url, retrieved_at,
        lag(retrieved_at) OVER (PARTITION BY source_url ORDER BY retrieved_at) AS previous_at
    FROM shown GROUP BY source_url, retrieved_at),
moves AS (
    SELECT v.*, CASE WHEN o.clock = n.clock THEN 'unchanged' WHEN {at_new_york_zone("o.clock")} = {utc("n.clock")} THEN 'to_utc'
        WHEN {utc("o.clock")} = {at_new_york_zone("n.clock")} THEN 'to_eastern' WHEN o.clock NOTNULL THEN 'other' END AS move
    FROM versions v JOIN shown n USING (source_url, retrieved_at)
    LEFT JOIN shown o
      ON o.source_url = v.source_url AND o.retrieved_at = previous_at AND o.accession_number = n.accession_number
    WHERE previous_at IS NOT NULL)
SELECT source_url, retrieved_at, previous_at, count(*) FILTER (move = 'unchanged') AS unchanged,
    count(*) FILTER (move = 'to_utc') AS to_utc, count(*) FILTER (move = 'to_eastern') AS to_eastern,
    count(*) FILTER (move = 'other') AS other_changes
FROM moves GROUP BY ALL"""
