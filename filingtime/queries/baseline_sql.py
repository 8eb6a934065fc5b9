"""DuckDB reference SQL for the ``baseline`` queries."""

from filingtime.queries.bootstrap_sql import SNAPSHOT_CTES
from filingtime.queries.terms_sql import clock, exact_pairs, at_new_york_zone, utc

_BASELINE_CTES = f"""{SNAPSHOT_CTES},
old AS (SELECT accession_number, {clock("acceptance_datetime")} AS clock FROM trusted_snapshot),
found AS (
    SELECT accession_number, corrected_instant, 'snapshot' AS step FROM ({exact_pairs("raw", "old")})
    UNION ALL SELECT accession_number, corrected_instant, 'duplicates' FROM cross_pairs),
paired AS (
    SELECT accession_number, corrected_instant, if(count(*) = 2, 'both', min(step) || '_only') AS evidence
    FROM found GROUP BY accession_number, corrected_instant),
released AS (
    SELECT source_file, accession_number, count(*) AS n, first(acceptance_datetime) AS instant,
        first(timestamp_provenance) AS label
    FROM prior_release GROUP BY ALL),
comparison AS (
    SELECT cik, accession_number, source_file, form, {utc("clock")} AS utc_reading,
        {at_new_york_zone("clock")} AS eastern_reading, coalesce(evidence, 'unresolved') AS evidence, corrected_instant,
        coalesce(n, 0) AS reference_rows, if(n = 1, instant, NULL) AS reference_instant,
        if(n = 1, label, NULL) AS reference_provenance
    FROM raw LEFT JOIN paired USING (accession_number) LEFT JOIN released USING (source_file, accession_number)),
judged AS (
    SELECT *, corrected_instant IS NOT NULL AND corrected_instant IS DISTINCT FROM reference_instant AS disagrees
    FROM comparison WHERE reference_rows = 1)
"""

BASELINE_PAIR_OVERRIDES = f"{_BASELINE_CTES} FROM paired"
BASELINE_COMPARISON = f"{_BASELINE_CTES} FROM comparison"

BASELINE_STEP_REACH = f"""{_BASELINE_CTES}
SELECT step, count(DISTINCT accession_number) AS accessions, count(accession_number) AS row_count
FROM (SELECT unnest(['snapshot', 'duplicates']) AS step)
LEFT JOIN (FROM found JOIN raw USING (accession_number)) USING (step) GROUP BY step"""

EVALUATE_PAIR_BASELINE = f"""{_BASELINE_CTES}
SELECT evidence, count(DISTINCT accession_number) AS accessions, count(*) AS row_count,
    count(*) FILTER (corrected_instant = reference_instant) AS agree, count(*) FILTER (disagrees) AS disagree,
    count(*) FILTER (coalesce(corrected_instant, eastern_reading) = reference_instant) AS fallback_matches
FROM judged GROUP BY evidence"""

BASELINE_FALLBACK_ACCURACY = f"""{_BASELINE_CTES}
SELECT count(*) AS row_count, count(*) FILTER (is_right) AS matches, avg(is_right::INT) AS accuracy
FROM (SELECT (coalesce(corrected_instant, eastern_reading) = reference_instant) IS TRUE AS is_right FROM judged)"""

BASELINE_UNRESOLVED_PROFILE = f"""{_BASELINE_CTES}
SELECT reference_provenance, count(*) AS row_count,
    count(*) FILTER (eastern_reading = reference_instant) AS eastern_matches,
    count(*) FILTER (utc_reading = reference_instant) AS utc_matches
FROM judged WHERE evidence = 'unresolved' GROUP BY reference_provenance"""

BASELINE_TOP_DISAGREEMENTS = f"""{_BASELINE_CTES}
SELECT reference_provenance, form, count(*) AS row_count FROM judged WHERE disagrees
GROUP BY ALL ORDER BY row_count DESC, reference_provenance, form NULLS LAST LIMIT 20"""
