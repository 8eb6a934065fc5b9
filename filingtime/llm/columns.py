"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty(col_name).cast("binary")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(text_or_empty()))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of downstream projections and filters.

    Spark inlines an ordinary expression into every filter that references it, but does not inline generators.
    """
    return explode(array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for each element of an array."""
    return transform(array(value), lambda x: func(x))[0]


def binary_search(values: Column, target: Column) -> Column:
    """Return the first 0-based index of ``target`` in a sorted array, or null. Spark's built-ins scan linearly."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(values, next_index - 1) < target, next_index).otherwise(index)

    bits = sequence(log2(size(values) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(
        bits, lit(0), advance, lambda index: when(get(values, index) == target, index)
    )


def scan(
    values: Column, initial: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan: ``initial``, followed by the accumulated result of ``func`` after each element.

    Appending copies the array, so results are built in blocks to reduce copying from O(n^2) to O(n^1.5).
    """

    def scan_in_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 16

        def append_block(acc: Column, block_start: Column) -> Column:
            block = aggregate(
                F.slice(values, block_start, block_size),
                F.slice(acc, -1, 1),
                lambda results, value: concat(
                    results, array(func(element_at(results, -1), value))
                ),
            )
            return concat(acc, F.slice(block, 2, block_size))

        return aggregate(
            sequence(lit(1), size(values) + 1, block_size), array(initial), append_block
        )

    return let(values, scan_in_blocks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``(start, end)`` spans into a sorted array of disjoint spans."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        start_indices = array_compact(
            transform(
                sorted_spans, lambda span, i: when(span["start"] > max_ends[i], i)
            )
        )
        return let(
            array_append(start_indices, size(sorted_spans)),
            lambda bounds: transform(
                F.slice(bounds, 2, size(bounds)),
                lambda stop, i: struct(
                    sorted_spans[bounds[i]]["start"].alias("start"),
                    max_ends[stop].alias("end"),
                ),
            ),
        )

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            scan(sorted_spans["end"], lit(-1), greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def replace_matches(
    text: Column, pattern: Column | str, replacements: Column
) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th replacement. Extra replacements are appended."""
    parts = zip_with(
        split(text, pattern),
        replacements,
        lambda segment, repl: concat_ws("", segment, repl),
    )
    return array_join(parts, "")


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace byte ranges of binary ``data`` with ``replacement``. ``spans`` must come from ``merge_spans``."""

    def extract_gaps(data: Column, spans: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    parts = let(data, lambda data: let(spans, lambda spans: extract_gaps(data, spans)))
    return array_join(parts, replacement).cast("binary")
