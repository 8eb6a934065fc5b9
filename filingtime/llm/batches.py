"""Utilities for splitting and regrouping Arrow batches to bound per-task memory usage."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 17
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of ``size`` bytes of a binary ``column``, exceeding the limit by at most one value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        starts = run_starts((np.cumsum(lengths) - lengths) // size).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int, weight: str | None = None
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables, keeping rows with the same key together.

    ``size`` limits each table's row count, or its total ``weight`` if given, and is exceeded by at most one group.
    """
    buffer = None
    for batch in filter(len, batches):
        buffer = pa.Table.from_batches(
            [batch] if buffer is None else [*buffer.to_batches(), batch]
        )
        group_starts = run_starts(buffer[key].to_numpy())
        size_offsets = (
            group_starts
            if weight is None
            else lengths_to_offsets(buffer[weight].to_numpy())[group_starts]
        )
        starts = group_starts[run_starts(size_offsets // size)].tolist()
        for start, end in zip(starts, starts[1:]):
            yield buffer.slice(start, end - start)
        buffer = buffer.slice(starts[-1])
    if buffer is not None:
        yield buffer


def decode_utf8(column: pa.Array) -> list[str]:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return [value.decode(errors="replace") for value in column.to_pylist()]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(length)`` for each of ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
