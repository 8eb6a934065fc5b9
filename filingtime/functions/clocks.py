"""Time zone conversions between wall-clock times and instants.

A *clock* (``timestamp_ntz``) is a wall-clock time with an unknown time zone; an *instant*
(``timestamp``) is a point in time. Interpreting a clock in a time zone yields an instant, its *reading*
in that zone. Jobs usually represent a clock by its UTC reading (``utc_ts``), which has the same date
and time fields and is cheaper to compute with.

Casts between the two types are avoided because they depend on Spark's session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_utc_timestamp,
    greatest,
    lit,
    regexp_substr,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

NEW_YORK = "America/New_York"
HOUR_MICROS = 3_600_000_000

# Matches the date and time of an ISO timestamp. A zone suffix is allowed but ignored, as it is unreliable.
_CLOCK_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?=(?:Z|[+-]\d\d:\d\d)?\z)"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_clock(text: Column | str) -> Column:
    """Parse ``text`` as a wall-clock time, returning null if it is not a valid ISO timestamp."""
    return regexp_substr(text, lit(_CLOCK_TEXT)).try_cast("timestamp_ntz")


def parse_utc_reading(text: Column | str) -> Column:
    """Parse ``text`` directly as UTC. Equivalent to ``read_as_utc(parse_clock(text))``."""
    return concat(regexp_substr(text, lit(_CLOCK_TEXT)), lit("Z")).try_cast(
        "timestamp_ltz"
    )


def read_as_utc(local_ts: Column) -> Column:
    """Convert a wall-clock time to an instant, interpreting it as UTC."""
    return timestamp_seconds((local_ts - expr(_EPOCH)).cast("decimal(18,6)"))


def read_as_eastern(local_ts: Column) -> Column:
    """Convert a wall-clock time to an instant, interpreting it as New York time."""
    return reread_as_eastern(read_as_utc(local_ts))


def reread_as_eastern(utc_ts: Column | str) -> Column:
    """Reinterpret a wall-clock time that was parsed as UTC as New York time.

    The result is four or five hours later. The DST offset applies only if DST is in effect at both
    candidates, so the ambiguous fall hour and the nonexistent spring hour resolve to standard time.
    ``to_utc_timestamp`` would resolve the ambiguous hour to DST instead.
    """
    micros = unix_micros(utc_ts)
    offsets = [_micros_behind_utc(micros + hours * HOUR_MICROS) for hours in (4, 5)]
    return timestamp_micros(micros + greatest(*offsets))


def is_daylight_time(instant: Column | str) -> Column:
    """Return whether DST is in effect in New York at ``instant``."""
    return _micros_behind_utc(unix_micros(instant)) == 4 * HOUR_MICROS


def utc_clock(instant: Column | str) -> Column:
    """Convert ``instant`` to UTC wall-clock time."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def eastern_clock(instant: Column | str) -> Column:
    """Convert ``instant`` to New York wall-clock time."""
    return utc_clock(from_utc_timestamp(instant, NEW_YORK))


def time_of_day(local_ts: Column) -> Column:
    """Return the interval from midnight to ``local_ts``, including fractional seconds."""
    return local_ts - local_ts.cast("date").cast("timestamp_ntz")


def is_midnight(local_ts: Column) -> Column:
    """Return whether ``local_ts`` is exactly 00:00:00, the placeholder for an unknown time in early filings."""
    return local_ts == local_ts.cast("date").cast("timestamp_ntz")


def infer_zone(utc_ts: Column, instant: Column, default: str) -> Column:
    """Return the zone (``utc`` or ``eastern``) in which the wall-clock time equals ``instant``, else ``default``."""
    return (
        when(utc_ts == instant, "utc")
        .when(reread_as_eastern(utc_ts) == instant, "eastern")
        .otherwise(default)
    )


def _micros_behind_utc(micros: Column) -> Column:
    return micros - unix_micros(from_utc_timestamp(timestamp_micros(micros), NEW_YORK))
