"""Parse source JSON documents from the bulk archive and from live responses.

A document stores its filings as parallel *filing arrays*, one per field. They are read from
``filings.recent`` if it is an object, and from the top level otherwise. Any other field with an
unexpected JSON type is treated as null.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    map_filter,
    map_keys,
    map_values,
    transform,
    when,
)

from filingtime.functions.json_text import (
    map_from_arrays_last_wins,
    parse_document,
    parse_object,
    parse_objects,
    parse_shape,
    deduplicate_keys,
)
from filingtime.functions.names import member_kind
from filingtime.relational import join_to_explode, keep

# Top-level keys of a primary document that are extracted to separate tables. The rest are company attributes.
NESTED_KEYS = ("filings", "addresses", "tickers", "exchanges", "formerNames")

# Objects inside arrays are read as strings first. Spark stops parsing an array at the first element
# of an unexpected type, and would then misparse the rest of the document.
_DOCUMENT_SCHEMA = """cik string, filings struct<recent map<string, array<string>>, files array<string>>,
    tickers array<string>, exchanges array<string>, formerNames array<string>, addresses map<string, string>"""
_RECORD_LISTS_SCHEMA = "filings struct<files array<string>>, formerNames array<string>, addresses map<string, string>"

_STATUS_SQL = """CASE
    WHEN document IS NULL THEN 'not_json_object'
    WHEN kind = 'primary' AND document.cik IS NULL AND NOT array_contains(json_object_keys(body), 'cik')
        THEN 'missing_cik'
    WHEN lengths IS NULL OR exists(lengths, length -> length IS NULL) THEN 'non_array_field'
    ELSE 'sound' END"""


def parse_members(members: DataFrame) -> DataFrame:
    """Parse each ``member_name`` and ``body`` row into one *document* row, without a shuffle.

    ``kind`` is primary, history or other. ``status`` is ``sound`` or a validation error code, and an
    invalid document keeps its raw text in ``faulty_body``. ``filing_arrays`` maps JSON keys to string
    arrays, ``filing_keys`` lists its keys in document order, and ``filing_rows`` is the maximum array
    length. Company fields (``cik``, ``company``, ``tickers``, ``exchanges``, ``addresses``,
    ``former_names``, ``history_refs``) also hold strings; casting happens during extraction.
    """
    parsed = members.select("member_name", "body")
    for name, expr in _parsing_steps().items():
        parsed = parsed.withColumn(name, expr)
    return parsed.select("member_name", "kind", "status", *_document_columns())


def sound(documents: DataFrame) -> DataFrame:
    """Return the documents that passed validation."""
    return keep(documents, "status = 'sound'")


def filter_valid_primaries(documents: DataFrame) -> DataFrame:
    """Return the primary company documents that passed validation."""
    return sound(documents.filter("kind = 'primary'"))


def filter_invalid_documents(documents: DataFrame) -> DataFrame:
    """Return the primary and history documents that failed validation, with their status and raw body."""
    return keep(documents.filter("kind <> 'other'"), "status <> 'sound'").selectExpr(
        "member_name", "kind", "status", "faulty_body AS body"
    )


def extract_history_links(documents: DataFrame) -> DataFrame:
    """Return one row per valid primary document and distinct member name that it references."""
    member_names_sql = (
        "array_distinct(array_compact(transform(history_refs, ref -> ref.name)))"
    )
    return filter_valid_primaries(documents).selectExpr(
        "member_name AS primary_name",
        "cik",
        f"posexplode({member_names_sql}) AS (position, member_name)",
    )


def get_filing_sources(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from each document that supplies filings, once per company it supplies.

    A company's sources are its valid primary document and the valid members that it references. ``cik``
    and ``primary_name`` come from the primary, and ``position`` orders the sources, primary first.

    ``documents`` is scanned several times and should be materialized. Primary documents hold most
    filings, so they are excluded from the join's shuffle unless one of them is itself referenced.
    """
    links = extract_history_links(documents)
    no_primary_referenced = links.filter(
        member_kind(col("member_name")) == "primary"
    ).isEmpty()
    link_targets = (
        documents.filter("kind <> 'primary'") if no_primary_referenced else documents
    )
    return get_primary_filing_sources(documents, *columns).unionByName(
        get_linked_filing_sources(links, link_targets, *columns)
    )


def get_primary_filing_sources(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the ``get_filing_sources`` rows for the primary documents themselves."""
    return filter_valid_primaries(documents).selectExpr(
        "member_name", "member_name AS primary_name", "cik", "-1 AS position", *columns
    )


def get_linked_filing_sources(
    links: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Return the ``get_filing_sources`` rows for ``documents`` referenced by ``extract_history_links``."""
    members = sound(documents).select("member_name", *columns)
    if "filing_arrays" in columns:
        return join_to_explode(links, members, "member_name", col("filing_rows"))
    return links.join(members, "member_name")


@cache
def _parsing_steps() -> dict[str, Column]:
    """Return the intermediate column expressions in dependency order."""
    body = col("body")
    return {
        "kind": member_kind(col("member_name")),
        "document": parse_document(body, _DOCUMENT_SCHEMA),
        "shape": parse_shape(body, _RECORD_LISTS_SCHEMA),
        "filing_arrays": coalesce(
            deduplicate_keys(col("document.filings.recent")),
            parse_object(body, "array<string>"),
        ),
        "lengths": transform(map_values("filing_arrays"), array_size),
        "status": F.expr(_STATUS_SQL),
    }


@cache
def _document_columns() -> tuple[Column, ...]:
    company = map_filter(
        parse_object(col("body")), lambda key, _: ~key.isin(*NESTED_KEYS)
    )
    addresses = parse_objects(
        map_values("document.addresses"), map_values("shape.addresses")
    )
    return (
        F.expr("if(status = 'sound', NULL, body) AS faulty_body"),
        col("filing_arrays"),
        map_keys("filing_arrays").alias("filing_keys"),
        F.expr(
            "if(status = 'sound', bigint(coalesce(array_max(lengths), 0)), NULL) AS filing_rows"
        ),
        F.expr(
            "if(status = 'sound', NOT array_min(lengths) <=> array_max(lengths), NULL) AS ragged"
        ),
        col("document.cik"),
        when(col("kind") == "primary", company).alias("company"),
        col("document.tickers"),
        col("document.exchanges"),
        map_from_arrays_last_wins(map_keys("document.addresses"), addresses).alias(
            "addresses"
        ),
        parse_objects(col("document.formerNames"), col("shape.formerNames")).alias(
            "former_names"
        ),
        parse_objects(col("document.filings.files"), col("shape.filings.files")).alias(
            "history_refs"
        ),
    )
