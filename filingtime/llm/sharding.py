"""Build shards of nearly equal byte size by range partitioning on sampled splitters.

Records are sorted by text hash, then id hash, which interleaves sources and keeps identical texts
adjacent. Splitters are quantiles of a sample drawn with probability proportional to record size.
The resulting ranges are then measured exactly, and oversized ones are resampled and split again, so
the sample affects the number of passes but not the balance guarantee. If duplicates of a single
record make a range oversized, their keys are salted with a sequence number and split as usual.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    lit,
    lpad,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from filingtime.llm.columns import text_or_empty, unique_column_name
from filingtime.sources import files
from filingtime.sources.scratch import Workspace, materialize
from filingtime.sources.tables import read_table, create_small_table, write_table

TOLERANCE = 0.002
RANGE_ROWS = 2_000_000

_MIN_SPLITS = 32
_RANGES_PER_TASK = 3
_MIN_RANGE_ROWS = 50
_SAMPLES_PER_PART = 4
_GROUP_DIGITS = 16
# A key is the text hash, id hash and optional salt in hex. A splitter may end in "~", which sorts after all hex digits.
_SPLITTER_TYPE = f"S{3 * _GROUP_DIGITS + 1}"


@dataclass(frozen=True)
class _Range:
    """Statistics for the records between two adjacent splitters."""

    number: int
    rows: int
    size: int
    least: str
    greatest: str


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = TOLERANCE,
    range_rows: int = RANGE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text``, plus 1), ``shard`` and ``slot`` (a contiguous index within the shard).

    Each shard boundary is within ``tolerance`` times the shard size, or half a record, of its ideal position.
    Identical texts are adjacent, and are only split up if they alone make a range oversized. A range has
    at most ``range_rows`` records, or fewer if tasks would otherwise be idle. A few keys per range are
    collected to the driver. The result does not depend on how ``docs`` is partitioned.

    Null text is treated as empty, a text larger than a shard leaves other shards empty, and empty input
    produces empty output. Rows with the same ``doc_id`` and text are adjacent in arbitrary order, and null
    ids compare equal. Other columns are preserved, but any named like the new columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    key = concat(
        *(
            _to_padded_hex(xxhash64(lit(seed), column))
            for column in (text_or_empty(), col("doc_id"))
        )
    )
    size = octet_length(text_or_empty()).cast("long") + 1
    key_col, range_col, first_slot_col = (
        unique_column_name(docs, name) for name in ("key", "number", "first_slot")
    )
    keyed_docs = docs.drop("shard", "slot").withColumns({key_col: key, "size": size})
    with Workspace(docs.sparkSession) as workspace:
        records, row_count = workspace.store_counted(
            keyed_docs.select(col(key_col).alias("key"), "size")
        )
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        range_rows = min(
            range_rows,
            row_count // (_RANGES_PER_TASK * num_partitions) + _MIN_RANGE_ROWS,
        )
        splitters: list[str] = []
        while True:
            records_with_range = records.withColumn(
                "number", _find_range_index(col("key"), splitters)
            )
            ranges = _collect_range_stats(records_with_range)
            if not (
                oversized := dict(
                    _find_oversized_ranges(ranges, num_shards, tolerance, range_rows)
                )
            ):
                break
            if splittable := {
                r: num_splits
                for r, num_splits in oversized.items()
                if r.least != r.greatest
            }:
                splitters = sorted(
                    {
                        *splitters,
                        *_sample_splitters(
                            records_with_range, splittable, draw=len(splitters)
                        ),
                    }
                )
            else:
                keyed_docs = _salt_duplicate_keys(
                    keyed_docs, key_col, [r.least for r in oversized]
                )
                workspace.free(records)
                records = workspace.store(
                    keyed_docs.select(col(key_col).alias("key"), "size")
                )

    layout = create_small_table(
        docs.sparkSession,
        _assign_ranges_to_shards(ranges, num_shards),
        f"{range_col} int, shard int, {first_slot_col} long",
    )
    return (
        keyed_docs.withColumn(range_col, _find_range_index(col(key_col), splitters))
        .join(layout, range_col, "left")
        .withColumn(
            "slot",
            col(first_slot_col)
            + row_number().over(Window.partitionBy(range_col).orderBy(key_col))
            - 1,
        )
        .drop(key_col, range_col, first_slot_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, **options) -> DataFrame:
    """Write the ``assign_shards`` output to a new path, partitioned by shard, with each file sorted by slot."""
    sharded_docs = assign_shards(docs, num_shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    with files.staged(docs.sparkSession, path) as staging_path:
        write_table(sharded_docs, staging_path, partition_by=["shard"])
    return read_table(docs.sparkSession, path, schema=sharded_docs.schema)


def _to_padded_hex(value: Column) -> Column:
    return lpad(F.hex(value), _GROUP_DIGITS, "0")


def _salt_duplicate_keys(
    keyed_docs: DataFrame, key_col: str, hot_keys: list[str]
) -> DataFrame:
    """Salt ``hot_keys`` with a sequence number. Each partition's rows are numbered separately, then offset."""
    is_hot_key = col(key_col).isin(hot_keys)
    group_cols = ["key", "task"]
    hot_rows = (
        keyed_docs.filter(is_hot_key)
        .select(struct("*"), key_col, spark_partition_id())
        .toDF("row", *group_cols)
    )
    hot_rows = materialize(hot_rows, "repeated-rows")
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("task")) - col(
        "count"
    )
    offsets = (
        hot_rows.groupBy(group_cols)
        .count()
        .select(*group_cols, offset.alias("earlier"))
    )
    salt = col("earlier") + row_number().over(
        Window.partitionBy(group_cols).orderBy("task")
    )
    salted = hot_rows.join(offsets, group_cols).select(
        col("row").withField(key_col, concat("key", _to_padded_hex(salt))).alias("row")
    )
    return keyed_docs.filter(~is_hot_key).union(salted.select("row.*"))


def _find_range_index(key: Column, splitters: list[str]) -> Column:
    bounds = np.array(splitters, _SPLITTER_TYPE)

    @arrow_udf("int")
    def search(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False).astype(bounds.dtype)
        return pa.array(bounds.searchsorted(keys, "right"), pa.int32())

    return search(key)


def _collect_range_stats(records: DataFrame) -> list[_Range]:
    stats = records.groupBy("number").agg(
        count("*"), F.sum("size"), F.min("key"), F.max("key")
    )
    return [_Range(*row) for row in sorted(stats.collect())]


def _find_oversized_ranges(
    ranges: list[_Range], num_shards: int, tolerance: float, range_rows: int
) -> Iterator[tuple[_Range, int]]:
    """Yield each range that exceeds the row limit or crosses a shard boundary beyond tolerance, with its split count."""
    shard_size = sum(r.size for r in ranges) / num_shards
    for key_range, end in zip(ranges, accumulate(r.size for r in ranges)):
        num_boundaries = max(
            0,
            int(end / shard_size - tolerance)
            - int((end - key_range.size) / shard_size + tolerance),
        )
        if key_range.rows > 1 and (num_boundaries or key_range.rows > range_rows):
            yield key_range, _MIN_SPLITS * num_boundaries + 2 * (
                key_range.rows // range_rows + 1
            )


def _sample_splitters(
    records: DataFrame, oversized: dict[_Range, int], draw: int
) -> Iterator[str]:
    rates = [
        (key_range.number, num_splits * _SAMPLES_PER_PART / key_range.size)
        for key_range, num_splits in oversized.items()
    ]
    uniform_hash = xxhash64("key", lit(draw)) / 2.0**64 + 0.5
    sampled = records.join(
        create_small_table(records.sparkSession, rates, "number int, rate double"),
        "number",
    )
    sampled = sampled.filter(uniform_hash < col("size") * col("rate")).groupBy(
        "number", "key"
    )
    samples_by_range = defaultdict(list)
    for range_index, key, weight in sorted(
        sampled.agg(F.sum(F.greatest("size", ceil(1 / col("rate"))))).collect()
    ):
        samples_by_range[range_index].append((key, weight))

    for key_range, num_splits in oversized.items():
        # Always use the maximum key as a splitter, so the range is split even if the sample is empty.
        keys, weights = zip(
            *samples_by_range[key_range.number], (key_range.greatest, 1)
        )
        cum_weights = np.cumsum(weights)
        for index in np.unique(
            cum_weights.searchsorted(
                np.linspace(0, cum_weights[-1], num_splits + 1)[1:]
            )
        ):
            text_hash = keys[index][:_GROUP_DIGITS]
            start = (
                keys[index]
                if key_range.least.startswith(text_hash)
                and key_range.greatest.startswith(text_hash)
                else text_hash
            )
            yield from (start, f"{start}~")


def _assign_ranges_to_shards(
    ranges: list[_Range], num_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each range's index, the shard containing its byte midpoint, and its first slot in that shard."""
    total_size = sum(r.size for r in ranges)
    rows_per_shard = defaultdict(int)
    for key_range, end in zip(ranges, accumulate(r.size for r in ranges)):
        shard = (2 * end - key_range.size) * num_shards // (2 * total_size)
        yield key_range.number, shard, rows_per_shard[shard]
        rows_per_shard[shard] += key_range.rows
