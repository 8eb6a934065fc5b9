"""A fixed-size aggregate of all wall-clock times (clocks) observed for a filing.

Clocks form an *exact pair* if all are valid, there are exactly two distinct values, and the earlier
one interpreted as New York time equals the later one interpreted as UTC. A naive check would collect
an unbounded set of clocks. However, New York's UTC offset is a whole number of hours (since 1883), so
clocks that differ only by time zone share their minutes, seconds and fraction, and are less than a
day apart. Five values are therefore sufficient:

``first``, ``last``
    the minimum and maximum clock, interpreted as UTC;
``least_rest``, ``greatest_rest``
    the minimum and maximum offset within the hour;
``hours``
    a bitmask with one bit per observed hour of the day, plus one for invalid clocks.

All five are min, max or bitwise OR aggregates. They support partial aggregation before the shuffle, so
a heavily skewed filing needs no more state than any other, and they can be reused as streaming state.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from filingtime.functions.clocks import HOUR_MICROS, NEW_YORK, reread_as_eastern

_INVALID_BIT = 1 << 24


def summarize_clocks(utc_ts: Column, among: Column | None = None) -> Column:
    """Aggregate a group's clocks, optionally filtered by the ``among`` condition. Nulls count as invalid."""

    def apply_filter(value: Column) -> Column:
        return value if among is None else when(among, value)

    filtered_ts = apply_filter(utc_ts)
    micros_past_hour = pmod(unix_micros(filtered_ts), lit(HOUR_MICROS))
    return struct(
        F.min(filtered_ts).alias("first"),
        F.max(filtered_ts).alias("last"),
        F.min(micros_past_hour).alias("least_rest"),
        F.max(micros_past_hour).alias("greatest_rest"),
        bit_or(apply_filter(coalesce(_hour_bit(utc_ts), lit(_INVALID_BIT)))).alias(
            "hours"
        ),
    )


def merge_summaries(left: Column, right: Column) -> Column:
    """Merge the summaries of two sources. If either has no clocks, the result satisfies none of the checks below."""
    return struct(
        least(left["first"], right["first"]).alias("first"),
        greatest(left["last"], right["last"]).alias("last"),
        least(left["least_rest"], right["least_rest"]).alias("least_rest"),
        greatest(left["greatest_rest"], right["greatest_rest"]).alias("greatest_rest"),
        left["hours"].bitwiseOR(right["hours"]).alias("hours"),
    )


def has_clocks(summary: Column) -> Column:
    """Return whether the summary includes at least one clock, valid or not."""
    return summary["hours"].isNotNull()


def has_single_clock(summary: Column) -> Column:
    """Return whether all clocks are valid and equal."""
    return _differs_by_whole_hours(summary) & (summary["first"] == summary["last"])


def pair_instant(summary: Column) -> Column:
    """Return the resolved instant if the clocks form an exact pair, otherwise null."""
    has_two_values = _differs_by_whole_hours(summary) & (
        bit_count(summary["hours"]) == 2
    )
    return when(
        has_two_values & (reread_as_eastern(summary["first"]) == summary["last"]),
        summary["last"],
    )


def all_match_instant(summary: Column, instant: Column) -> Column:
    """Return whether every clock equals ``instant`` when interpreted as UTC or New York time. Never null.

    Up to three clocks can match: the UTC time, the New York time, and an earlier one in the spring DST gap.
    """
    min_ts = summary["first"]
    hours_mask = summary["hours"]
    min_matches = (min_ts == instant) | (reread_as_eastern(min_ts) == instant)
    allowed_mask = (
        _hour_bit(min_ts)
        .bitwiseOR(_hour_bit(from_utc_timestamp(instant, NEW_YORK)))
        .bitwiseOR(_hour_bit(instant))
    )
    others_match = (summary["last"] <= instant) & (
        hours_mask.bitwiseAND(allowed_mask) == hours_mask
    )
    return coalesce(
        _differs_by_whole_hours(summary) & min_matches & others_match, lit(False)
    )


def _differs_by_whole_hours(summary: Column) -> Column:
    return (summary["hours"] < _INVALID_BIT) & (
        summary["least_rest"] == summary["greatest_rest"]
    )


def _hour_bit(utc_ts: Column) -> Column:
    hour = pmod(unix_micros(utc_ts), lit(24 * HOUR_MICROS)) / HOUR_MICROS
    return call_function("shiftleft", lit(1), hour.cast("int"))
