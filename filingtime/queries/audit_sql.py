"""DuckDB reference SQL for the ``audit`` queries."""

from filingtime.queries.collection_sql import COLLECT_HEADER_EVIDENCE
from filingtime.queries.terms_sql import (
    IS_FALLBACK,
    IS_GOOD_HEADER,
    IS_MISSING_TAG,
    IS_RETRYABLE,
    latest_attempts,
    at_new_york_zone,
    replace_tables,
)

AUDIT_OUTCOMES = f"""
SELECT frozen_sample.*, acceptance_datetime, retrieved_at, error, {at_new_york_zone("acceptance_datetime")} AS sgml_instant,
    {IS_GOOD_HEADER} AS verifiable, if(verifiable, predicted IS NULL OR predicted <> sgml_instant, NULL) AS is_error
FROM frozen_sample LEFT JOIN ({latest_attempts("header_observations")}) USING (accession_number)"""

AUDIT_UNAVAILABLE = f"""
SELECT error, count(*) AS sampled_rows, count(DISTINCT accession_number) AS accessions
FROM ({AUDIT_OUTCOMES}) WHERE NOT verifiable GROUP BY error"""

AUDIT_BY_FILING_YEAR = f"""
SELECT (SELECT year(min(filing_date))::INT FROM prior_release r WHERE r.accession_number = o.accession_number)
        AS filing_year,
    count(*) AS sampled_rows, count(is_error) AS verified_rows, count(*) FILTER ({IS_MISSING_TAG}) AS missing_tag_rows,
    count(*) - count(retrieved_at) AS unattempted_rows,
    sampled_rows - verified_rows - missing_tag_rows - unattempted_rows AS failed_rows,
    count(*) FILTER (is_error) AS errors, count(*) FILTER ({IS_FALLBACK}) AS fallback_rows,
    count(is_error) FILTER ({IS_FALLBACK}) AS verified_fallback_rows, verified_rows / sampled_rows AS verified_share
FROM ({AUDIT_OUTCOMES}) o GROUP BY 1"""

_COUNT_AGGREGATES = "count(*) AS sampled_rows, count(is_error) AS verified_rows, count(nullif(is_error, false)) AS errors"

AUDIT_BY_PROVENANCE = f"SELECT timestamp_provenance, {_COUNT_AGGREGATES} FROM ({AUDIT_OUTCOMES}) GROUP BY timestamp_provenance"

# Compute the upper confidence bound by bisection on the binomial CDF.
AUDIT_SUMMARY = f"""
WITH RECURSIVE counts AS (SELECT {_COUNT_AGGREGATES} FROM ({AUDIT_OUTCOMES})),
halving AS (
    SELECT 0.5::DOUBLE AS rate, 0.25::DOUBLE AS stride, verified_rows AS n, errors FROM counts
    UNION ALL
    SELECT rate + stride * if(list_sum([
            exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(rate) + (n - k) * ln(1 - rate))
            FOR k IN range(errors + 1)]) > 0.05, 1, -1), stride / 2, n, errors
    FROM halving WHERE stride > 1e-15)
SELECT *, sampled_rows - verified_rows AS unavailable_rows,
    CASE WHEN errors < verified_rows THEN (SELECT arg_min(rate, stride) FROM halving) WHEN errors > 0 THEN 1 END
        AS error_upper_95_among_verifiable
FROM counts"""

_CONCLUSIVE_ATTEMPTS = (
    f"(FROM header_observations WHERE {IS_GOOD_HEADER} OR {IS_MISSING_TAG})"
)

AUDIT_CACHE_HITS = f"""
SELECT accession_number, min(frozen_sample.cik) AS cik, acceptance_datetime, retrieved_at, error,
    'existing_cache' AS origin
FROM frozen_sample JOIN ({latest_attempts(_CONCLUSIVE_ATTEMPTS)}) USING (accession_number) GROUP BY ALL"""

AUDIT_RELEASE = f"""
WITH cached AS ({latest_attempts(_CONCLUSIVE_ATTEMPTS)}),
fetched AS (
    SELECT DISTINCT ON (accession_number) * FROM ({replace_tables(COLLECT_HEADER_EVIDENCE, header_queue="frozen_sample")})
    ORDER BY attempt DESC),
observed AS (FROM cached UNION ALL BY NAME FROM fetched ANTI JOIN cached USING (accession_number))
FROM ({replace_tables(AUDIT_SUMMARY, header_observations="observed")})"""

AUDIT_WORK_PLAN = f"""
WITH audit_log AS (
    SELECT *, count(*) FILTER (origin <> 'existing_cache') OVER (PARTITION BY accession_number) AS attempts
    FROM header_observations WHERE origin = 'existing_cache' OR starts_with(origin, 'audit_')),
cache AS (
    FROM {_CONCLUSIVE_ATTEMPTS} WHERE origin IS NULL OR origin <> 'existing_cache' AND NOT starts_with(origin, 'audit_')),
audited AS (
    SELECT accession_number, attempts, attempts >= 2 OR NOT {IS_RETRYABLE} AS finished
    FROM ({latest_attempts("audit_log")})),
sampled AS (SELECT accession_number, min(cik) AS cik FROM frozen_sample WHERE accession_number NOTNULL GROUP BY ALL)
SELECT accession_number, sampled.cik, coalesce(attempts, 0) AS attempts,
    CASE WHEN finished THEN 'finished' WHEN retrieved_at IS NOT NULL THEN 'cached' ELSE 'pending' END AS status,
    if(status = 'cached', acceptance_datetime, NULL) AS cached_clock,
    if(status = 'cached', retrieved_at, NULL) AS cached_at
FROM sampled LEFT JOIN audited USING (accession_number)
LEFT JOIN ({latest_attempts("cache")}) USING (accession_number)"""
