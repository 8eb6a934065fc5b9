"""Split text into segments by minimizer, so that identical windows in any two texts share an anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts et al.,
"Reducing Storage Requirements for Biological Sequence Comparison", 2004). A segment is a run of
consecutive windows with the same anchor, so every window belongs to exactly one segment.
"""

import numpy as np

from filingtime.llm.batches import concat_ranges, run_starts

_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 1 << 16


def split_segments(data: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return one ``(start, length, anchor, occurrences)`` row per segment of a text of at least ``window`` bytes.

    The occurrence count is 2 if the segment itself may contain duplicate windows, otherwise 1. A
    segment contains at most ``window`` windows.
    """
    batches = []
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = _substring_hashes(
            data[offset : offset + _WINDOWS_PER_STEP + window - 1], anchor_bytes
        )
        anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
        starts = run_starts(anchors)
        counts = _lengths_from_starts(starts, len(anchors))
        if counts.max() > window:
            segments_per_run = -(-counts // window)
            starts = np.repeat(starts, segments_per_run) + window * concat_ranges(
                segments_per_run
            )
            counts = _lengths_from_starts(starts, len(anchors))
        rows = np.ones((len(starts), 4), np.int64)
        rows[:, 0], rows[:, 1], rows[:, 2] = (
            offset + starts,
            counts + (window - 1),
            anchors[starts].view(np.int64),
        )
        # A segment can only have duplicate windows if the anchor slides out and its hash is still the minimum.
        repeated_anchor_positions = (
            hashes[: len(anchors) - 1] == anchors[1:]
        ).nonzero()[0]
        rows[starts.searchsorted(repeated_anchor_positions, "right") - 1, 3] = 2
        batches.append(rows)
    return np.concatenate(batches)


def _lengths_from_starts(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([starts[1:], [end]]) - starts


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    span = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1).astype(
        np.uint64
    )
    hashes *= _MULTIPLIER
    while span < length:
        step = min(span, length - span)
        left = hashes[:-step]
        hashes = (left ^ left >> 29) + hashes[step:]
        hashes *= _MULTIPLIER
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
