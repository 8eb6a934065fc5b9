"""Strict JSON parsing for documents that may be truncated or have an unexpected schema."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    element_at,
    expr,
    from_json,
    get,
    ifnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``from_json``, rejecting single quotes and NaN."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_document(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``; null unless it is exactly one JSON object. Mistyped fields are null.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the text in an
    array that ends with a null sentinel forces all of it to be parsed. Spark reports syntax errors and
    type mismatches the same way, so corrupt records are parsed again to check only the syntax.
    """
    wrapped = concat(lit('{"values":['), text, lit(",null]}"))

    def parse_wrapped(struct_fields: str) -> Column:
        schema = f"values array<struct<{struct_fields}>>, trouble string"
        return from_json(
            wrapped,
            schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "trouble"},
        )

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["trouble"].isNull()
            & (size(parsed["values"]) == 2)
            & get(parsed["values"], 1).isNull()
        )

    def extract_object(parsed: Column) -> Column:
        return when(
            is_valid(parsed) | with_value(parse_wrapped("any_field string"), is_valid),
            get(parsed["values"], 0),
        )

    return with_value(parse_wrapped(fields), extract_object)


def parse_object(text: Column, value_type: str = "string") -> Column:
    """Parse a JSON object into a map, preserving key order. Returns null if a value is not of ``value_type``.

    The ``string`` type accepts any value: non-string values are kept as JSON text.
    """
    return deduplicate_keys(parse_json(text, f"map<string,{value_type}>"))


def parse_shape(text: Column, fields: str) -> Column:
    """Parse ``fields`` with escape sequences masked, for ``parse_objects``. Null if ``text`` has no escaped quotes.

    When parsed as a string, a nested object is indistinguishable from a string containing serialized JSON.
    The latter needs escaped quotes, so only real objects remain valid JSON once escapes are masked.
    """
    has_escaped_quotes = text.contains('\\"') | text.contains("\\u0022")
    return when(
        has_escaped_quotes, parse_json(regexp_replace(text, r"\\.", "_"), fields)
    )


def parse_objects(entries: Column, masked_entries: Column) -> Column:
    """Parse an array of JSON texts into maps, with null for each element that is not an object.

    ``masked_entries`` is the corresponding array from ``parse_shape``.
    """

    def parse_entry(text: Column, masked: Column) -> Column:
        return when(
            masked.isNull() | parse_json(masked, "map<string,string>").isNotNull(),
            parse_object(text),
        )

    return zip_with(entries, array_or_empty(masked_entries), parse_entry)


def deduplicate_keys(map_col: Column) -> Column:
    """Deduplicate map keys, keeping the last value. Needed because ``from_json`` preserves duplicate keys."""

    def deduplicate(entries: Column) -> Column:
        keys = map_keys(entries)
        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(
            has_duplicates, map_from_arrays_last_wins(keys, map_values(entries))
        ).otherwise(entries)

    return with_value(map_col, deduplicate)


def map_from_arrays_last_wins(keys: Column, values: Column) -> Column:
    """Build a map like ``map_from_arrays``, keeping the last value for each duplicate key."""
    distinct_keys = array_distinct(keys)
    reverse_positions = transform(
        distinct_keys, lambda key: array_position(reverse(keys), key).cast("int")
    )
    last_values = with_value(
        values,
        lambda values: transform(reverse_positions, lambda n: element_at(values, -n)),
    )
    return map_from_arrays(distinct_keys, last_values)


def array_or_empty(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return ifnull(values, expr("array()"))


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return get(transform(array(value), func), 0)
