"""Tests for timestamp parsing, time zone conversion and clock summaries, using zoneinfo as the reference."""

from datetime import UTC, datetime, timedelta
from itertools import combinations

from pyspark.sql.functions import col

from filingtime.functions import clock_summary, clocks
from filingtime.sources.tables import create_small_table
from tests.building import NEW_YORK, eastern_reading, collect_sorted_rows, utc

VALID_TIMESTAMPS = {
    "2025-07-01T12:34:56.123Z": datetime(2025, 7, 1, 12, 34, 56, 123000),
    "2025-07-01 12:34:56": datetime(2025, 7, 1, 12, 34, 56),
    "2025-07-01T12:34:56.000001-05:00": datetime(2025, 7, 1, 12, 34, 56, 1),
    "2025-03-30T02:30:00+99:99": datetime(2025, 3, 30, 2, 30),
    "2024-02-29T00:00:00.5": datetime(2024, 2, 29, 0, 0, 0, 500000),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
}
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "2025",
        "2025-07-01",
        "2025-07-01T12:34",
        "2025-02-29T00:00:00",
        "2025-07-01T24:00:00",
    ),
    *(
        "2025-07-01T12:34:60",
        " 2025-07-01T12:34:56",
        "2025-07-01T12:34:56\n",
        "2025-07-01T12:34:56.1234567",
    ),
    *(
        "2025-07-01T12:34:56z",
        "2025-07-01T12:34:56+0500",
        "0000-01-01T00:00:00",
        "２０２５-07-01T12:34:56",
    ),
]


def test_parses_only_valid_iso_timestamps(spark):
    input_df = create_small_table(
        spark,
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
        "text string",
    )
    parsed = collect_sorted_rows(
        input_df.select(
            "text", clocks.parse_clock("text"), clocks.parse_utc_reading("text")
        )
    )
    expected = {
        text: (naive_ts, naive_ts.replace(tzinfo=UTC))
        for text, naive_ts in VALID_TIMESTAMPS.items()
    }
    expected |= dict.fromkeys(INVALID_TIMESTAMPS, (None, None))
    assert {text: (naive_ts, utc_ts) for text, naive_ts, utc_ts in parsed} == expected


def test_conversions_match_zoneinfo_at_half_hour_intervals(spark):
    samples = [
        datetime(year, 1, 1, microsecond=7) + timedelta(minutes=30 * step)
        for year in (1969, 1994, 2007, 2025)
        for step in range(365 * 48)
    ]
    naive_ts = col("clock")
    utc_ts = clocks.read_as_utc(naive_ts)
    converted_df = create_small_table(
        spark, zip(samples), "clock timestamp_ntz"
    ).select(
        naive_ts,
        utc_ts,
        clocks.read_as_eastern(naive_ts),
        clocks.utc_clock(utc_ts),
        clocks.eastern_clock(utc_ts),
    )
    instants = [sample.replace(tzinfo=UTC) for sample in samples]
    assert collect_sorted_rows(converted_df) == [
        (
            sample,
            instant,
            eastern_reading(sample),
            sample,
            instant.astimezone(NEW_YORK).replace(tzinfo=None),
        )
        for sample, instant in zip(samples, instants)
    ]


def test_ambiguous_and_nonexistent_times_use_standard_time():
    assert eastern_reading(datetime(2025, 11, 2, 1, 30)) == utc("2025-11-02T06:30")
    assert eastern_reading(datetime(2025, 3, 9, 2, 30)) == utc("2025-03-09T07:30")


def test_summary_results_match_full_timestamp_set(spark):
    """Check all sets of up to three timestamps, and some of four, near instants on both sides of each DST transition."""
    base_times = ["2025-07-02T01:30", "2025-12-01T13:01:07.25", "1960-01-01T02:00"]
    base_times += [f"2025-03-09T0{hour}:30" for hour in (6, 7, 8)] + [
        f"2025-11-02T0{hour}:30" for hour in (4, 5, 6, 7)
    ]
    offsets = [None, 0, -60, -180, -240, -247, -300, -360, 1440, -1680]
    cases = [
        (
            utc(base_time),
            [
                None if minutes is None else utc(base_time) + timedelta(minutes=minutes)
                for minutes in offset_subset
            ],
        )
        for base_time in base_times
        for size in (1, 2, 3, 4)
        for offset_subset in combinations(offsets if size < 4 else offsets[:8], size)
    ]
    rows = [
        (case_id, instant, ts, index % 2)
        for case_id, (instant, timestamps) in enumerate(cases)
        for index, ts in enumerate([*timestamps, timestamps[0]])
    ]
    ts_col, side_col = col("reading"), col("side")
    full_summary = clock_summary.summarize_clocks(ts_col)
    merged_summary = clock_summary.merge_summaries(
        *(
            clock_summary.summarize_clocks(ts_col, side_col == side_id)
            for side_id in (0, 1)
        )
    )
    result_df = (
        create_small_table(
            spark, rows, "number int, instant timestamp, reading timestamp, side int"
        )
        .groupBy("number", "instant")
        .agg(
            clock_summary.pair_instant(full_summary).alias("pair"),
            clock_summary.pair_instant(merged_summary).alias("pooled_pair"),
            clock_summary.has_single_clock(full_summary).alias("single"),
            clock_summary.all_match_instant(full_summary, col("instant")).alias(
                "shows"
            ),
        )
    )

    def compute_expected(instant, timestamps):
        if None in timestamps:
            return None, None, False, False
        as_eastern = {ts: eastern_reading(ts.replace(tzinfo=None)) for ts in timestamps}
        pair_instant = (
            max(timestamps)
            if len(timestamps) == 2 and as_eastern[min(timestamps)] == max(timestamps)
            else None
        )
        return (
            pair_instant,
            pair_instant,
            len(timestamps) == 1,
            all(instant in candidates for candidates in as_eastern.items()),
        )

    expected = [
        (case_id, case[0], *compute_expected(*case))
        for case_id, case in enumerate(cases)
    ]
    assert collect_sorted_rows(result_df) == expected
    assert any(row[-1] and len(cases[row[0]][1]) == 3 for row in expected)
