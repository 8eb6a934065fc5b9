"""Aggregate per-filing facts from all sources in a single shuffle.

The snapshot, the previous release and both evidence logs are projected to a few fixed-width columns,
unioned, and grouped by accession once. Matching clock pairs, carrying forward prior instants and most
of the final resolution are then plain column expressions over one row per filing.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from filingtime.functions import clock_summary, labels
from filingtime.functions.attempts import is_valid_header
from filingtime.functions.clocks import (
    parse_utc_reading,
    read_as_utc,
    reread_as_eastern,
)
from filingtime.relational import union_by_name

# Source identifiers for the clock_source column.
_RAW, _EARLIER, _LIVE = range(3)


def build_filing_facts(
    raw: DataFrame,
    prior: DataFrame | None = None,
    live: DataFrame | None = None,
    headers: DataFrame | None = None,
    earlier_raw: DataFrame | None = None,
) -> DataFrame:
    """Return one row per non-null accession number across all sources.

    ``raw_rows``, ``timed_rows``, ``cik``
        Snapshot row count, count of those rows with a non-empty timestamp string, and minimum CIK.
    ``raw_clocks``, ``earlier_clocks``
        Summaries of the wall-clock times in the snapshot, and in ``prior`` or ``earlier_raw``.
    ``cross_pair``, ``snapshot_pair``, ``live_pair``
        Instant of the exact clock pair formed by the snapshot times alone across multiple companies,
        with the earlier times, and with the live times, respectively.
    ``prior_first``, ``prior_last``, ``prior_has_null``, ``prior_rank``
        Min and max instants, null flag, and best label rank of the supported rows in ``prior``.
    ``header_first``, ``header_last``
        Min and max instants from valid headers.
    ``seen_live``
        Whether the filing appears in a live response.

    Spark prunes the aggregates for any columns the caller does not use.
    """
    source_dfs = [_from_snapshot(raw)]
    if prior is not None:
        source_dfs.append(_from_release(prior))
    if earlier_raw is not None:
        source_dfs.append(
            earlier_raw.select(*_clock_columns(_EARLIER, "acceptance_datetime"))
        )
    if live is not None:
        source_dfs.append(
            live.select(*_clock_columns(_LIVE, "acceptance_datetime_text"))
        )
    if headers is not None:
        source_dfs.append(get_header_instants(headers))

    return (
        union_by_name(source_dfs)
        .filter("accession_number IS NOT NULL")
        .groupBy("accession_number")
        .agg(*_aggregates())
        .withColumns(_pair_columns())
        .drop("greatest_cik", "live_clocks")
    )


def get_header_instants(headers: DataFrame) -> DataFrame:
    """Return the acceptance instant of each valid header. Header timestamps are always in New York time."""
    return (
        headers.filter(is_valid_header() & col("accession_number").isNotNull())
        .select(
            "accession_number",
            read_as_utc(col("acceptance_datetime")).alias("utc_reading"),
        )
        .select(
            "accession_number", reread_as_eastern("utc_reading").alias("header_instant")
        )
    )


def with_clock_readings(df: DataFrame, text: str) -> DataFrame:
    """Add ``utc_reading`` and ``eastern_reading``, the two interpretations of the timestamp strings in ``text``."""
    parsed = df.withColumn("utc_reading", parse_utc_reading(text))
    return parsed.withColumn("eastern_reading", reread_as_eastern("utc_reading"))


def consensus_instant(*instants: Column | str) -> Column:
    """Return the value shared by all non-null ``instants``, or null if there are none or they differ."""
    return when(least(*instants) == greatest(*instants), least(*instants))


@cache
def _aggregates() -> tuple[Column, ...]:
    utc_reading = col("utc_reading")
    source = col("clock_source")
    return (
        count("has_text").alias("raw_rows"),
        count_if("has_text").alias("timed_rows"),
        F.min("cik").alias("cik"),
        F.max("cik").alias("greatest_cik"),
        clock_summary.summarize_clocks(utc_reading, source == _RAW).alias("raw_clocks"),
        clock_summary.summarize_clocks(utc_reading, source == _EARLIER).alias(
            "earlier_clocks"
        ),
        clock_summary.summarize_clocks(utc_reading, source == _LIVE).alias(
            "live_clocks"
        ),
        F.min("prior_instant").alias("prior_first"),
        F.max("prior_instant").alias("prior_last"),
        bool_or(isnotnull("prior_rank") & isnull("prior_instant")).alias(
            "prior_has_null"
        ),
        F.min("prior_rank").alias("prior_rank"),
        F.min("header_instant").alias("header_first"),
        F.max("header_instant").alias("header_last"),
    )


@cache
def _pair_columns() -> dict[str, Column]:
    raw_clocks = col("raw_clocks")
    earlier_clocks = col("earlier_clocks")
    live_clocks = col("live_clocks")
    return {
        "cross_pair": when(
            col("cik") < col("greatest_cik"), clock_summary.pair_instant(raw_clocks)
        ),
        "snapshot_pair": clock_summary.pair_instant(
            clock_summary.merge_summaries(raw_clocks, earlier_clocks)
        ),
        "live_pair": clock_summary.pair_instant(
            clock_summary.merge_summaries(raw_clocks, live_clocks)
        ),
        "seen_live": clock_summary.has_clocks(live_clocks),
    }


@cache
def _clock_columns(source: int, text: str) -> tuple[Column, ...]:
    return (
        col("accession_number"),
        lit(source).alias("clock_source"),
        parse_utc_reading(text).alias("utc_reading"),
    )


def _from_snapshot(raw: DataFrame) -> DataFrame:
    """Project the snapshot. As the only required source, it also supplies null columns for the optional ones."""
    return raw.select(
        *_clock_columns(_RAW, "acceptance_datetime"),
        col("cik").cast("bigint"),
        expr("coalesce(acceptance_datetime <> '', false)").alias("has_text"),
        lit(None).cast("timestamp").alias("prior_instant"),
        lit(None).cast("int").alias("prior_rank"),
        lit(None).cast("timestamp").alias("header_instant"),
    )


def _from_release(prior: DataFrame) -> DataFrame:
    return prior.filter(labels.is_supported() | labels.is_fallback()).select(
        "accession_number",
        when(labels.has_source_clock(), _EARLIER).alias("clock_source"),
        labels.source_reading().alias("utc_reading"),
        when(labels.is_supported(), col("acceptance_datetime")).alias("prior_instant"),
        labels.label_rank().alias("prior_rank"),
    )
