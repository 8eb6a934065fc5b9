"""DataFrame operations optimized for skewed keys and expensive column expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_seconds,
    when,
    xxhash64,
)

from filingtime.sources.scratch import materialize

# A key with at least this many rows is hot. The hottest keys are each salted across up to NUM_SALT_BUCKETS tasks.
HOT_KEY_THRESHOLD = 50_000
MAX_HOT_KEYS = 1_000
NUM_SALT_BUCKETS = 1_024

_SKEW_SAMPLE_FRACTION = 0.001
_SALTS_PER_TASK = 4
_MAX_PARTITION_COUNT = 2**31 - 1
_COPIES_PER_SLICE = 50_000
_SECONDS_PER_DAY = 86_400


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join distinct, possibly skewed ``rows`` to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits skewed partitions and broadcasts a side that turns out
    small, but only if both sides come directly from a shuffle. The output of ``groupBy`` is already
    partitioned by the join key and would be joined in place, leaving the hot key in one task.
    The ``coalesce`` merges no partitions; it only clears the plan's output partitioning.

    With ``null_safe``, null keys match each other.
    """
    keys = _as_list(on)
    lookup_df = lookup_df.coalesce(_MAX_PARTITION_COUNT)
    if not null_safe:
        return rows.join(lookup_df, keys, how)
    key_aliases = {key: f"{key}_looked_up" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted, preserving any number of duplicate rows.

    AQE detects skew by size in bytes, so it misses duplicate rows that compress well. Hot keys are
    therefore detected up front by sampling the key columns of ``probe`` (by default ``rows``).
    Their rows are salted by input partition ID, which is stable across task retries, and their
    entries in ``lookup_df`` are replicated for every salt. The result never depends on which
    keys were detected.
    """
    keys = _as_list(on)
    key_types = [rows.schema[key].dataType for key in keys]
    key_hash = xxhash64(
        *(col(key).try_cast(data_type) for key, data_type in zip(keys, key_types))
    )
    hot_key_hashes = _find_hot_keys(rows if probe is None else probe, key_hash)
    if not hot_key_hashes:
        return lookup_join(rows, lookup_df, keys, how)
    return _join_with_salt(rows, lookup_df, keys, how, key_hash.isin(hot_key_hashes))


def salted_join_with_counts(
    rows: DataFrame, lookup_df: DataFrame, key: str, counts: DataFrame
) -> DataFrame:
    """Run a salted left join, taking hot keys from a stored table of ``key`` and ``count``.

    Unlike ``salted_join``, this needs no extra scan of ``rows``, and Parquet statistics skip nearly
    all of ``counts``. The null key is always salted, so it need not appear in ``counts``.
    """
    top_counts = (
        counts.filter(col("count") >= HOT_KEY_THRESHOLD)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    is_hot = isnull(key) | col(key).isin([row[key] for row in top_counts])
    return _join_with_salt(rows, lookup_df, [key], "left", is_hot)


def join_to_explode(
    rows: DataFrame, lookup_df: DataFrame, key: str, fanout: Column
) -> DataFrame:
    """Join distinct ``rows`` to a stored lookup table with one row per key, later exploded to ``fanout`` rows.

    A hot key's rows are too small in bytes for AQE to detect, and the expensive work comes after
    the join. Keys are therefore salted based on their output size: row count times ``fanout``.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    duplicate_keys = (
        rows.groupBy(key).agg(count("*").alias("_uses")).filter("_uses > 1")
    )
    hot_keys = lookup_df.join(duplicate_keys, key).filter(
        col("_uses") * fanout >= HOT_KEY_THRESHOLD
    )
    if hot_keys.isEmpty():
        return rows.join(lookup_df, key)
    hot_keys = materialize(
        hot_keys.select(
            key, least("_uses", lit(_SALTS_PER_TASK * num_partitions)).alias("_salts")
        ),
        "heavy",
    )
    salted = rows.join(hot_keys, key).select(
        *rows.columns, pmod(xxhash64(*rows.columns), "_salts").alias("_salt")
    )
    replicated = lookup_df.join(hot_keys, key).selectExpr(
        *lookup_df.columns, "explode(sequence(0L, _salts - 1)) AS _salt"
    )
    hot_joined = salted.repartition(num_partitions, key, "_salt").join(
        replicated.repartition(num_partitions, key, "_salt"), [key, "_salt"]
    )
    return (
        rows.join(hot_keys, key, "left_anti")
        .join(lookup_df, key)
        .unionByName(hot_joined.drop("_salt"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark pushes a filter below the projections it depends on by inlining their expressions, so a
    JSON document, for example, is parsed again for each reference. A generator is not pushed down.
    """
    return rows.withColumn(
        "_kept", expr(f"explode(if({condition}, array(true), NULL))")
    ).drop("_kept")


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def expand_copies(row_counts: DataFrame) -> DataFrame:
    """Invert ``count_copies``, adding a zero-based ``copy`` index to each row's duplicates.

    Rows with very high counts are expanded in slices, and all slices after the first are repartitioned.
    """
    num_partitions = row_counts.sparkSession.sparkContext.defaultParallelism
    extra_offsets = expr(
        f"explode(sequence({_COPIES_PER_SLICE}L, copies - 1, {_COPIES_PER_SLICE}L))"
    )
    extra_slices = row_counts.filter(col("copies") > _COPIES_PER_SLICE).withColumn(
        "start", extra_offsets
    )
    return (
        row_counts.withColumn("start", lit(0))
        .unionByName(extra_slices.repartition(num_partitions, "start"))
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(start, least(start + {_COPIES_PER_SLICE}, copies) - 1))"
            ),
        )
        .drop("start", "copies")
    )


def with_previous(
    events: DataFrame, key: str, timestamp_col: str, value_col: str
) -> DataFrame:
    """Add a ``previous`` column with the lag of ``value_col`` per key, null for a key's first event.

    Events must be unique by key and timestamp, with non-null values. To avoid sorting an entire key
    in one task, the window is partitioned by day, and only each day's first and last events are
    sorted across days.
    """
    daily_window = Window.partitionBy(
        key, floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY)
    ).orderBy(timestamp_col)
    lagged = events.select(
        "*",
        lag(value_col).over(daily_window).alias("previous"),
        lead(value_col).over(daily_window).isNull().alias("closes_day"),
    ).withColumn("opens_day", col("previous").isNull())
    first_per_day = (
        lagged.filter("opens_day OR closes_day")
        .withColumn(
            "previous",
            lag(value_col).over(Window.partitionBy(key).orderBy(timestamp_col)),
        )
        .filter("opens_day")
    )
    return (
        lagged.filter("NOT opens_day")
        .unionByName(first_per_day)
        .drop("opens_day", "closes_day")
    )


def _join_with_salt(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, is_hot: Column
) -> DataFrame:
    num_salts = when(is_hot, NUM_SALT_BUCKETS).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key_expr: Column) -> list:
    counts = (
        rows.sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key_expr.alias("value"))
        .count()
    )
    hot_keys = counts.filter(
        col("count") >= HOT_KEY_THRESHOLD * _SKEW_SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return [row["value"] for row in hot_keys.take(MAX_HOT_KEYS)]


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
