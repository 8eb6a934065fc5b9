"""DuckDB reference SQL for the ``archive`` queries."""


def _cast_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return rf"try_cast(regexp_extract({expr}, '^[+-]?\d+$') AS {sql_type})"


def _cast_date(expr: str) -> str:
    return rf"try_cast(if(({expr}) LIKE '0000%', '', regexp_extract({expr}, '^\d\d\d\d-\d\d-\d\d')) AS DATE)"


def _cast_boolean(expr: str) -> str:
    return f"""CASE WHEN lower({expr}) IN ('1', 'true', 't', 'yes', 'y') THEN true
        WHEN lower({expr}) IN ('0', 'false', 'f', 'no', 'n') THEN false END"""


def _extract_json_array(key: str) -> str:
    return f"json_extract_string(arrays, '$.{key}[*]')"


def _elements(json_path: str) -> str:
    """Return SQL that explodes a JSON array in each valid primary document into one row per element."""
    return f"""SELECT member_name AS source_file, cik, unnest(elements) AS record,
        generate_subscripts(elements, 1)::INT AS list_position
    FROM (SELECT *, json_extract(doc, '{json_path}[*]') AS elements FROM primaries)"""


_FILING_KEYS = (
    "accessionNumber filingDate reportDate acceptanceDateTime act form fileNumber filmNumber items core_type size "
    "isXBRL isInlineXBRL primaryDocument primaryDocDescription"
).split()

MEMBER_KIND = """CASE WHEN NOT (starts_with(member_name, 'CIK') AND ends_with(member_name, '.json')) THEN 'other'
    WHEN contains(member_name, '-submissions-') THEN 'history' ELSE 'primary' END"""
JSON_OBJECT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"
FILING_ARRAYS = "if(json_type(doc, '$.filings.recent') = 'OBJECT', json_extract(doc, '$.filings.recent'), doc)"

_DOCUMENT_CTES = f"""
WITH parsed AS (SELECT member_name, {MEMBER_KIND} AS kind, {JSON_OBJECT} AS doc FROM archive_members),
measured AS (
    SELECT *, {FILING_ARRAYS} AS arrays, coalesce(json_array_length(arrays, '$.*'), []) AS lengths,
        CASE WHEN doc IS NULL THEN 'not_json_object'
             WHEN kind = 'primary' AND NOT json_exists(doc, '$.cik') THEN 'missing_cik'
             WHEN len([t FOR t IN json_type(arrays, '$.*') IF t <> 'ARRAY']) > 0 THEN 'non_array_field'
             ELSE 'sound' END AS status
    FROM parsed),
members AS (
    SELECT *, if(status = 'sound', coalesce(list_max(lengths), 0), NULL)::BIGINT AS filing_rows FROM measured),
primaries AS (
    SELECT *, {_cast_integer("doc->>'$.cik'")} AS cik,
        [k FOR k IN json_keys(doc) IF k NOT IN ('filings', 'addresses', 'tickers', 'exchanges', 'formerNames')]
            AS company_keys
    FROM members WHERE kind = 'primary' AND status = 'sound'),
refs AS (SELECT *, record->>'$.name' AS history_name FROM ({_elements("$.filings.files")})),
names AS ({_elements("$.formerNames")}),
places AS (
    SELECT member_name AS source_file, cik, unnest(json_keys(doc, '$.addresses')) AS address_type,
        unnest(json_extract(doc, '$.addresses.*')) AS record,
        generate_subscripts(json_keys(doc, '$.addresses'), 1) AS list_position
    FROM primaries),
contributions AS (
    SELECT member_name AS primary_name, 0 AS list_position, cik, member_name, arrays, filing_rows FROM primaries
    UNION ALL
    SELECT source_file, list_position, cik, member_name, arrays, filing_rows
    FROM (SELECT source_file, cik, history_name, min(list_position) AS list_position FROM refs GROUP BY ALL)
    JOIN members ON member_name = history_name AND status = 'sound'),
cells AS (
    SELECT cik, member_name AS source_file, unnest(range(filing_rows)) AS position,
        {", ".join(f'unnest({_extract_json_array(key)}) AS "{key}"' for key in _FILING_KEYS)}
    FROM contributions)
"""

EXTRACT_ARCHIVE = f"""{_DOCUMENT_CTES}
SELECT cik, accessionNumber AS accession_number, {_cast_date("filingDate")} AS filing_date,
    {_cast_date("reportDate")} AS report_date, acceptanceDateTime AS acceptance_datetime, act, form,
    fileNumber AS file_number, filmNumber AS film_number, items AS item_codes, core_type,
    {_cast_integer("size")} AS size_bytes, {_cast_boolean("isXBRL")} AS is_xbrl, {_cast_boolean("isInlineXBRL")} AS is_inline_xbrl,
    primaryDocument AS primary_document, primaryDocDescription AS primary_doc_description, source_file
FROM cells"""

VALIDATE_ARCHIVE_MEMBERS = f"""{_DOCUMENT_CTES}
SELECT member_name, kind, status, filing_rows, if(status = 'sound', list_unique(lengths) > 1, NULL) AS ragged
FROM members WHERE kind <> 'other'"""

EXTRACT_COMPANIES = f"""{_DOCUMENT_CTES}
SELECT member_name AS source_file, cik, doc->>'name' AS company_name, doc->>'entityType' AS entity_type,
    {_cast_integer("doc->>'sic'", "INT")} AS sic,
    {_cast_boolean("doc->>'insiderTransactionForOwnerExists'")} AS owner_exists,
    {_cast_boolean("doc->>'insiderTransactionForIssuerExists'")} AS issuer_exists,
    doc->>'fiscalYearEnd' AS fiscal_year_end, doc->>'stateOfIncorporation' AS state_of_incorporation,
    doc->>'category' AS category, len(company_keys)::INT AS field_count
FROM primaries"""

EXTRACT_ADDRESSES = f"""{_DOCUMENT_CTES}
SELECT source_file, address_type, cik, record->>'street1' AS street1, record->>'street2' AS street2,
    record->>'city' AS city, record->>'stateOrCountry' AS state_or_country, record->>'zipCode' AS zip_code,
    record->>'country' AS country, {_cast_boolean("record->>'isForeignLocation'")} AS is_foreign_location
FROM places"""

EXTRACT_TICKERS = f"""{_DOCUMENT_CTES}
SELECT member_name AS source_file,
    unnest(generate_series(1, greatest(len(tickers), len(exchanges))))::INT AS list_position,
    cik, unnest(tickers) AS ticker, unnest(exchanges) AS exchange
FROM (SELECT *, doc->>'$.tickers[*]' AS tickers, doc->>'$.exchanges[*]' AS exchanges FROM primaries)"""

EXTRACT_FORMER_NAMES = f"""{_DOCUMENT_CTES}
SELECT source_file, list_position, cik, record->>'name' AS former_name,
    {_cast_date("record->>'from'")} AS valid_from, {_cast_date("record->>'to'")} AS valid_to
FROM names"""

EXTRACT_HISTORY_REFS = f"""{_DOCUMENT_CTES}
SELECT source_file, list_position, cik, history_name, {_cast_integer("record->>'filingCount'")} AS filing_count,
    {_cast_date("record->>'filingFrom'")} AS filing_from, {_cast_date("record->>'filingTo'")} AS filing_to,
    coalesce(history_name IN (SELECT member_name FROM members), false) AS available
FROM refs"""

DISCOVER_FIELDS = f"""{_DOCUMENT_CTES},
records AS (
    SELECT 'filings' AS table_name, primary_name, list_position, json_keys(arrays) AS keys, filing_rows AS weight
    FROM contributions WHERE filing_rows > 0
    UNION ALL SELECT 'companies', member_name, 0, company_keys, 1 FROM primaries
    UNION ALL SELECT 'addresses', source_file, list_position, json_keys(record), 1 FROM places
    UNION ALL SELECT 'former_names', source_file, list_position, json_keys(record), 1 FROM names
    UNION ALL SELECT 'files', source_file, list_position, json_keys(record), 1 FROM refs),
appearances AS (
    SELECT *, row_number() OVER (ORDER BY primary_name, list_position, key_position) AS turn
    FROM (SELECT *, unnest(keys) AS field, generate_subscripts(keys, 1) AS key_position FROM records))
SELECT table_name, field, sum(weight)::BIGINT AS record_count,
    (row_number() OVER (PARTITION BY table_name ORDER BY min(turn)))::INT AS first_seen
FROM appearances GROUP BY table_name, field"""

CAST_LOSS_REPORT = f"""{_DOCUMENT_CTES},
attempts AS (
    SELECT 'filingDate' AS field, filingDate AS text, {_cast_date("filingDate")} IS NOT NULL AS typed FROM cells
    UNION ALL SELECT 'reportDate', reportDate, {_cast_date("reportDate")} IS NOT NULL FROM cells
    UNION ALL SELECT 'size', size, {_cast_integer("size")} IS NOT NULL FROM cells
    UNION ALL SELECT 'isXBRL', isXBRL, {_cast_boolean("isXBRL")} IS NOT NULL FROM cells
    UNION ALL SELECT 'isInlineXBRL', isInlineXBRL, {_cast_boolean("isInlineXBRL")} IS NOT NULL FROM cells)
SELECT field, count(typed) FILTER (coalesce(text, '') = '') AS blank_values, count(*) FILTER (typed) AS typed_values,
    count(*) FILTER (text <> '' AND NOT typed) AS lost_values, min(text) FILTER (text <> '' AND NOT typed) AS least_lost
FROM (SELECT unnest(['filingDate', 'reportDate', 'size', 'isXBRL', 'isInlineXBRL']) AS field)
LEFT JOIN attempts USING (field) GROUP BY field"""

RECONCILE_HISTORY_MEMBERS = f"""{_DOCUMENT_CTES},
listed AS (
    SELECT DISTINCT ON (source_file, history_name) source_file AS primary_name, history_name,
        {_cast_integer("record->>'filingCount'")} AS listed_count
    FROM refs WHERE history_name IS NOT NULL ORDER BY list_position)
SELECT primary_name, coalesce(history_name, member_name) AS history_name, listed_count, filing_rows AS actual_count,
    CASE WHEN primary_name IS NULL THEN 'unlisted' WHEN member_name IS NULL THEN 'absent'
         WHEN members.status <> 'sound' THEN 'faulty'
         WHEN listed_count IS DISTINCT FROM filing_rows THEN 'count_differs' ELSE 'ok' END AS status
FROM listed FULL JOIN members ON member_name = history_name WHERE primary_name IS NOT NULL OR kind = 'history'"""
