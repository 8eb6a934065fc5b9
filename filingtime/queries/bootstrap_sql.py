"""DuckDB reference SQL for the ``bootstrap`` queries."""

from filingtime.queries.terms_sql import (
    IS_SUPPORTED,
    SOURCE_CLOCK,
    SUPPORTED_LABELS,
    WAS_EASTERN,
    WAS_UTC,
    clock,
    exact_pairs,
    at_new_york_zone,
    utc,
)

SNAPSHOT_CTES = f"""
WITH raw AS (SELECT *, {clock("acceptance_datetime")} AS clock FROM raw_filings),
cofiled AS (FROM raw QUALIFY count(DISTINCT cik) OVER (PARTITION BY accession_number) > 1),
cross_pairs AS ({exact_pairs("cofiled")})"""

BOOTSTRAP_CTES = f"""{SNAPSHOT_CTES},
prior AS (FROM prior_release SEMI JOIN raw USING (accession_number)),
source_clocks AS (SELECT accession_number, {SOURCE_CLOCK} AS clock FROM prior WHERE {WAS_UTC} OR {WAS_EASTERN}),
snapshot_pairs AS ({exact_pairs("raw", "source_clocks")}),
consensus AS (
    SELECT accession_number, min(acceptance_datetime) AS corrected_instant,
        count(DISTINCT acceptance_datetime) AS instant_count, count(*) - count(acceptance_datetime) AS invalid_rows,
        arg_min(timestamp_provenance, list_position({SUPPORTED_LABELS}, timestamp_provenance)) AS provenance,
        string_agg(DISTINCT timestamp_provenance, ',' ORDER BY timestamp_provenance) AS inherited_provenances,
        string_agg(DISTINCT timestamp_reference_id, ',' ORDER BY timestamp_reference_id) AS inherited_reference_ids,
        instant_count = 1 AND invalid_rows = 0 AS unanimous
    FROM prior WHERE {IS_SUPPORTED} GROUP BY accession_number),
clock_checks AS (
    SELECT cik, accession_number, source_file, form, clock AS raw_clock, corrected_instant AS prior_instant,
        {utc("clock")} IS NOT DISTINCT FROM corrected_instant AS utc_matches,
        {at_new_york_zone("clock")} IS NOT DISTINCT FROM corrected_instant AS eastern_matches
    FROM raw JOIN consensus USING (accession_number) WHERE unanimous),
offers AS (
    SELECT accession_number, unanimous, provenance, c.corrected_instant AS carried,
        s.corrected_instant AS by_snapshots, x.corrected_instant AS by_cofilers
    FROM consensus c FULL JOIN snapshot_pairs s USING (accession_number)
    FULL JOIN cross_pairs x USING (accession_number)),
rejections AS (
    FROM (SELECT accession_number, unnest([
        if(NOT unanimous, 'conflicting_prior_instants', NULL),
        if(accession_number IN (SELECT accession_number FROM clock_checks WHERE NOT (utc_matches OR eastern_matches)),
           'current_clock_matches_neither_timezone', NULL),
        if(unanimous AND carried <> by_snapshots, 'prior_conflicts_with_snapshot_pair', NULL),
        if(unanimous AND carried <> by_cofilers, 'prior_conflicts_with_duplicate_pair', NULL)]) AS reason FROM offers)
    WHERE reason IS NOT NULL),
overrides AS (
    SELECT accession_number, coalesce(carried, by_snapshots, by_cofilers) AS corrected_instant,
        CASE WHEN carried IS NOT NULL AND by_snapshots IS NULL AND by_cofilers IS NULL THEN 'prior_only'
             WHEN carried IS NOT NULL THEN 'prior_and_pair'
             WHEN by_cofilers IS NULL THEN 'snapshot_pair'
             WHEN by_snapshots IS NULL THEN 'cross_cik_pair'
             ELSE 'snapshot_and_cross_cik_pair' END AS evidence,
        coalesce(provenance, if(by_snapshots IS NULL, 'cross_cik_pair', 'snapshot_pair')) AS provenance
    FROM offers ANTI JOIN rejections USING (accession_number))"""

SEED_FIRST_RELEASE = f"""
SELECT * EXCLUDE (clock) REPLACE ({at_new_york_zone("clock")} AS acceptance_datetime),
    CASE WHEN clock = date_trunc('day', clock) THEN 'historical_midnight_unverified'
         WHEN clock IS NOT NULL THEN 'trusted_snapshot_eastern' ELSE 'raw_missing' END AS timestamp_provenance,
    accession_number AS timestamp_reference_id
FROM (SELECT *, {clock("acceptance_datetime")} AS clock FROM trusted_snapshot)"""

BOOTSTRAP_FROM_PRIOR = f"{BOOTSTRAP_CTES} FROM overrides"
SNAPSHOT_PAIRS = f"{BOOTSTRAP_CTES} FROM snapshot_pairs"
CROSS_CIK_PAIRS = f"{SNAPSHOT_CTES} FROM cross_pairs"
PRIOR_CONSENSUS = f"{BOOTSTRAP_CTES} FROM consensus"
PRIOR_CLOCK_CHECKS = f"{BOOTSTRAP_CTES} FROM clock_checks"
BOOTSTRAP_REJECTIONS = f"{BOOTSTRAP_CTES} FROM rejections"

_CLOCK_SET_COLUMNS = """accession_number, count(DISTINCT clock) AS clock_count, min(clock) AS first_clock,
    max(clock) AS last_clock, count(*) - count(clock) AS invalid_rows"""

ACCESSION_CLOCK_SETS = f"""{SNAPSHOT_CTES}
SELECT {_CLOCK_SET_COLUMNS}, count(DISTINCT cik) AS cik_count, count(*) AS row_count
FROM raw WHERE accession_number IS NOT NULL GROUP BY accession_number"""

PRIOR_CLOCK_SETS = f"{BOOTSTRAP_CTES} SELECT {_CLOCK_SET_COLUMNS} FROM source_clocks GROUP BY accession_number"

PRIOR_EVIDENCE = f"""{BOOTSTRAP_CTES}
SELECT accession_number, acceptance_datetime AS corrected_instant, timestamp_provenance AS provenance,
    timestamp_reference_id AS reference_id, {IS_SUPPORTED} AS supported
FROM prior"""

REJECTED_PRIOR_EVIDENCE = f"""{BOOTSTRAP_CTES}
SELECT consensus.* EXCLUDE (unanimous), string_agg(reason, ',' ORDER BY reason) AS reasons
FROM consensus JOIN rejections USING (accession_number) GROUP BY ALL"""

PRIOR_COMPARISON = f"""{BOOTSTRAP_CTES},
released AS (
    SELECT accession_number, list(DISTINCT acceptance_datetime) AS instants,
        string_agg(DISTINCT timestamp_provenance, ', ' ORDER BY timestamp_provenance) AS reference_provenance
    FROM prior GROUP BY accession_number)
SELECT cik, accession_number, source_file, form, clock AS raw_clock, evidence, corrected_instant, provenance,
    coalesce(corrected_instant, {at_new_york_zone("clock")}) AS prospective_instant, instants IS NOT NULL AS reference_found,
    if(len(instants) = 1, instants[1], NULL) AS reference_instant, reference_provenance
FROM raw LEFT JOIN overrides USING (accession_number) LEFT JOIN released USING (accession_number)"""

EVIDENCE_TALLIES = f"""{BOOTSTRAP_CTES}
SELECT *, count(*) AS tally FROM (
    SELECT 'overrides' AS report, evidence AS label, NULL::BOOLEAN AS supported FROM overrides
    UNION ALL SELECT 'rejections', reason, NULL FROM rejections
    UNION ALL SELECT 'prior_rows', timestamp_provenance, {IS_SUPPORTED} FROM prior)
GROUP BY ALL"""
