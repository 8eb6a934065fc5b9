"""Provenance labels that record how each timestamp in a release was resolved."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    concat_ws,
    from_utc_timestamp,
    get,
    lit,
    nullifzero,
    when,
)

from filingtime.functions.clocks import NEW_YORK

# Evidence-backed values of timestamp_provenance, from most to least trusted.
SUPPORTED_LABELS = (
    "sgml",
    "submission_override",
    "snapshot_pair",
    "cross_cik_pair",
    "duplicate_accession_override",
    "live_pair",
    "live_file_inferred",
    "trusted_snapshot_eastern",
)

# Values of timestamp_provenance for timestamps that default to New York time because evidence is missing.
FALLBACK_LABELS = (
    "unresolved_raw_as_eastern",
    "special_form_unresolved_raw_as_eastern",
)


@cache
def is_supported() -> Column:
    """Return whether a release row's timestamp is backed by evidence."""
    return col("timestamp_provenance").isin(*SUPPORTED_LABELS)


@cache
def is_fallback() -> Column:
    """Return whether a release row's timestamp was assumed to be New York time without evidence."""
    return col("timestamp_provenance").isin(*FALLBACK_LABELS)


def is_reported_unresolved() -> Column:
    """Return whether the release notes count a row as unresolved. Rows with no source timestamp are excluded."""
    return col("timestamp_provenance").startswith("unresolved")


def label_rank() -> Column:
    """Return the 1-based position of a release row's label in ``SUPPORTED_LABELS``, or null if not listed."""
    return nullifzero(
        array_position(_ranked_labels(), col("timestamp_provenance"))
    ).cast("int")


def label_from_rank(rank: Column) -> Column:
    """Return the label for ``rank``. Inverse of ``label_rank``."""
    return get(_ranked_labels(), rank - 1)


def label_bit() -> Column:
    """Encode a release row's supported label as a bit flag, so a filing's labels can be aggregated with ``bit_or``."""
    return call_function("shiftleft", lit(1), label_rank())


def labels_from_bitmask(bitmask: Column) -> Column:
    """Decode a mask of ``label_bit`` flags into an alphabetically sorted, comma-separated string of labels."""
    ranks = {label: rank for rank, label in enumerate(SUPPORTED_LABELS, 1)}
    return concat_ws(
        ",",
        *(
            when(bitmask.bitwiseAND(1 << ranks[label]) > 0, label)
            for label in sorted(ranks)
        )
    )


@cache
def source_reading() -> Column:
    """Return a release row's original wall-clock time interpreted as UTC, or null if it cannot be recovered."""
    instant = col("acceptance_datetime")
    return when(_was_utc(), instant).when(
        _was_eastern(), from_utc_timestamp(instant, NEW_YORK)
    )


def has_source_clock() -> Column:
    """Return whether a release row records the time zone used to interpret its source timestamp."""
    return _was_utc() | _was_eastern()


@cache
def _was_utc() -> Column:
    return is_supported() & (col("timestamp_interpretation") == "utc")


@cache
def _was_eastern() -> Column:
    zone = col("timestamp_interpretation")
    return (is_supported() & (zone == "eastern")) | (
        is_fallback() & (zone == "unresolved")
    )


@cache
def _ranked_labels() -> Column:
    return lit(list(SUPPORTED_LABELS))
