"""Extract the six archive tables from parsed documents.

The source schema can gain fields without notice. Each table therefore has fixed names and types for
its known fields, plus a column for each extra JSON key passed in; ``discover_fields`` finds those keys.
"""

from collections.abc import Sequence
from functools import cache
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    map_filter,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from filingtime.functions.json_text import array_or_empty, with_value
from filingtime.functions.lenient import try_cast_text
from filingtime.operators.documents import get_filing_sources, filter_valid_primaries
from filingtime.relational import union_by_name
from filingtime.sources.schemas import FILING_FIELDS

FieldMapping = dict[str, tuple[str, str]]

# Source JSON key -> (column name, data type) for each record type.
COMPANY_FIELDS = {
    "cik": ("cik", "bigint"),
    "name": ("company_name", "string"),
    "entityType": ("entity_type", "string"),
    "sic": ("sic", "int"),
    "insiderTransactionForOwnerExists": ("owner_exists", "boolean"),
    "insiderTransactionForIssuerExists": ("issuer_exists", "boolean"),
    "fiscalYearEnd": ("fiscal_year_end", "string"),
    "stateOfIncorporation": ("state_of_incorporation", "string"),
    "category": ("category", "string"),
}
ADDRESS_FIELDS = {
    "street1": ("street1", "string"),
    "street2": ("street2", "string"),
    "city": ("city", "string"),
    "stateOrCountry": ("state_or_country", "string"),
    "zipCode": ("zip_code", "string"),
    "country": ("country", "string"),
    "isForeignLocation": ("is_foreign_location", "boolean"),
}
FORMER_NAME_FIELDS = {
    "name": ("former_name", "string"),
    "from": ("valid_from", "date"),
    "to": ("valid_to", "date"),
}
HISTORY_REF_FIELDS = {
    "name": ("history_name", "string"),
    "filingCount": ("filing_count", "bigint"),
    "filingFrom": ("filing_from", "date"),
    "filingTo": ("filing_to", "date"),
}

# SQL expression that selects a document's record array for each company-level table.
_RECORD_LISTS = {
    "companies": "array(company)",
    "addresses": "map_values(addresses)",
    "former_names": "former_names",
    "files": "history_refs",
}

# Columns not derived from a record's own keys. A key that collides with one gets a numeric suffix.
_RESERVED_NAMES = (
    "cik",
    "source_file",
    "address_type",
    "list_position",
    "field_count",
    "available",
    "other_fields",
)


def filings(
    filing_sources: DataFrame, keys: Sequence[str] = (), keep_others: bool = False
) -> DataFrame:
    """Return one row per index of each document's longest filing array, null-padding shorter arrays.

    ``filing_sources`` is the output of ``get_filing_sources`` with ``filing_arrays`` and ``filing_rows``.
    The acceptance time stays a string because its time zone is not known yet. Throughout this module,
    ``keys`` are the JSON keys to extract as columns. For streaming, ``keep_others`` collects all
    remaining keys in an ``other_fields`` map.
    """
    fields = FILING_FIELDS | _extra_fields(FILING_FIELDS, keys)
    typed_columns = [
        _typed_value(index, *field) for index, field in enumerate(fields.values())
    ]
    known_columns = typed_columns[: len(FILING_FIELDS)]
    extra_columns = typed_columns[len(FILING_FIELDS) :]
    return explode_filing_values(filing_sources, list(fields), keep_others).select(
        "cik",
        *known_columns,
        "source_file",
        *extra_columns,
        *(["other_fields"] if keep_others else []),
    )


def explode_filing_values(
    filing_sources: DataFrame, keys: Sequence[str], keep_others: bool = False
) -> DataFrame:
    """Return the ``filings`` rows before casting, with the string value of ``keys[n]`` in ``value_<n>``.

    The arrays are zipped before exploding to avoid copying the whole document into every row.
    """
    filing_arrays = filing_sources.select(
        _cik(), _source_file(), "filing_arrays", "filing_rows"
    )
    return filing_arrays.select(
        "cik", "source_file", inline(_zipped_arrays(tuple(keys), keep_others))
    )


def companies(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per valid primary document.

    Keys ending in ``Exists`` are cast to boolean; nested values remain JSON strings.
    """
    extra_fields = {
        key: (name, "boolean" if key.endswith("Exists") else data_type)
        for key, (name, data_type) in _extra_fields(COMPANY_FIELDS, keys).items()
    }
    return filter_valid_primaries(documents).select(
        _source_file(),
        *_record_columns("company", COMPANY_FIELDS | extra_fields),
        size("company").alias("field_count"),
    )


def addresses(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per company and address type, even if the address is null."""
    entries = filter_valid_primaries(documents).select(
        _source_file(),
        _cik(),
        explode(coalesce("addresses", create_map())).alias("address_type", "record"),
    )
    fields = ADDRESS_FIELDS | _extra_fields(ADDRESS_FIELDS, keys)
    return entries.select(
        "source_file", "address_type", "cik", *_record_columns("record", fields)
    )


def tickers(documents: DataFrame) -> DataFrame:
    """Pair each company's tickers and exchanges by position, null-padding the shorter list."""
    pairs = arrays_zip(
        array_or_empty(col("tickers")).alias("ticker"),
        array_or_empty(col("exchanges")).alias("exchange"),
    )
    return _explode_records(
        documents, pairs, col("record.ticker"), col("record.exchange")
    )


def former_names(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each company's former names with their effective date ranges."""
    fields = FORMER_NAME_FIELDS | _extra_fields(FORMER_NAME_FIELDS, keys)
    return _explode_records(
        documents, col("former_names"), *_record_columns("record", fields)
    )


def history_refs(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each company's history document references, flagging those present in the archive."""
    fields = HISTORY_REF_FIELDS | _extra_fields(HISTORY_REF_FIELDS, keys)
    refs = _explode_records(
        documents, col("history_refs"), *_record_columns("record", fields)
    )
    archive_members = documents.selectExpr("member_name AS available")
    return refs.join(
        archive_members, expr("history_name = available"), "left"
    ).withColumn("available", isnotnull("available"))


def discover_fields(
    documents: DataFrame, tables: Sequence[str] = ("filings", *_RECORD_LISTS)
) -> DataFrame:
    """Return every JSON key in the given tables with the number of records that contain it.

    ``first_seen`` ranks a table's keys by first occurrence, reading primary documents in name order,
    each followed by the archive members it references. This keeps column order stable across runs.
    """
    key_dfs = [_filing_keys(documents)] if "filings" in tables else []
    if company_tables := [table for table in tables if table in _RECORD_LISTS]:
        key_dfs.append(_company_keys(documents, company_tables))
    # Most records share a few distinct key lists, so aggregate before exploding.
    fields = (
        union_by_name(key_dfs)
        .groupBy("table_name", "keys")
        .agg(
            F.sum("records").alias("records"),
            F.min(struct("primary_name", "position")).alias("first_record"),
        )
        .selectExpr("*", "posexplode(coalesce(keys, array())) AS (key_position, field)")
        .groupBy("table_name", "field")
        .agg(
            F.sum("records").alias("record_count"),
            F.min(struct("first_record", "key_position")).alias("place"),
        )
    )
    rank = row_number().over(Window.partitionBy("table_name").orderBy("place"))
    return fields.select(
        "table_name", "field", "record_count", rank.alias("first_seen")
    )


@cache
def _zipped_arrays(keys: tuple[str, ...], keep_others: bool) -> Column:
    arrays = col("filing_arrays")
    columns = [
        array_or_empty(arrays[key]).alias(f"value_{index}")
        for index, key in enumerate(keys)
    ]
    padding = array_repeat(lit(0), col("filing_rows").cast("int"))

    def transpose_to_maps(arrays_by_key: Column) -> Column:
        maps = transform(
            padding,
            lambda _, i: transform_values(
                arrays_by_key, lambda _, values: get(values, i)
            ),
        )
        return array_or_empty(when(size(arrays_by_key) > 0, maps))

    if keep_others:
        other_arrays = map_filter(arrays, lambda key, _: ~key.isin(*keys))
        columns.append(
            with_value(other_arrays, transpose_to_maps).alias("other_fields")
        )
    return arrays_zip(*columns, padding.alias("padding"))


@cache
def _typed_value(index: int, name: str, data_type: str) -> Column:
    return try_cast_text(col(f"value_{index}"), data_type).alias(name)


def _filing_keys(documents: DataFrame) -> DataFrame:
    """Return each document's filing count and the key list shared by its filings."""
    filing_sources = get_filing_sources(documents, "filing_keys", "filing_rows").filter(
        "filing_rows > 0"
    )
    return filing_sources.selectExpr(
        "'filings' AS table_name",
        "primary_name",
        "position",
        "filing_keys AS keys",
        "filing_rows AS records",
    )


def _company_keys(documents: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the JSON keys of each record of ``tables`` in the valid primary documents."""
    arrays_sql = ", ".join(
        f"""transform(coalesce({_RECORD_LISTS[table]}, array()), (record, position) ->
            struct('{table}' AS table_name, position AS position, map_keys(record) AS keys, 1L AS records))"""
        for table in tables
    )
    return filter_valid_primaries(documents).selectExpr(
        "member_name AS primary_name", f"inline(concat({arrays_sql}))"
    )


def _extra_fields(known_fields: FieldMapping, keys: Sequence[str]) -> FieldMapping:
    """Map unknown keys to string columns of the same name, adding a numeric suffix on collision.

    JSON keys are case-sensitive but Spark column names are not. Leading underscores are stripped
    because Spark and this package reserve such names for internal columns.
    """
    used_names = {*_RESERVED_NAMES, *(name for name, _ in known_fields.values())}
    extra_fields = {}
    for key in keys:
        if key not in known_fields:
            base_name = key.lstrip("_") or "field"
            candidates = (
                base_name if suffix == 1 else f"{base_name}_{suffix}"
                for suffix in count(1)
            )
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
            extra_fields[key] = (name, "string")
    return extra_fields


def _record_columns(record_col: str, fields: FieldMapping) -> list[Column]:
    return [
        try_cast_text(col(record_col)[key], data_type).alias(name)
        for key, (name, data_type) in fields.items()
    ]


def _explode_records(
    documents: DataFrame, records: Column, *columns: Column
) -> DataFrame:
    entries = filter_valid_primaries(documents).select(
        _source_file(),
        _cik(),
        posexplode(array_or_empty(records)).alias("position", "record"),
    )
    return entries.select(
        "source_file", expr("position + 1 AS list_position"), "cik", *columns
    )


def _source_file() -> Column:
    return col("member_name").alias("source_file")


@cache
def _cik() -> Column:
    return try_cast_text(col("cik"), "bigint").alias("cik")
