"""Corpus-wide exact substring deduplication using sharded suffix arrays.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), but without a
global suffix array. Texts are split into segments whose anchors route identical windows to the same
shard (``segments.py``), and each shard builds its own suffix array (``suffix_array.py``).

Four optimizations keep shards small without missing a match:

1. Segments whose anchor occurs only once are filtered out.
2. Identical segments are deduplicated by a 128-bit hash and carry a copy count.
3. Anchors that are adjacent in a text share a shard, where their segments are merged again.
4. Segments of an anchor that exceeds the shard size are split again with longer anchors, up to the
   window length, at which point each anchor corresponds to a single byte string.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    struct,
    substring,
    transform,
    xxhash64,
)
from xxhash import xxh3_128_digest

from filingtime.llm.batches import lengths_to_offsets, split_batches, rebatch_by_key
from filingtime.llm.columns import (
    document_key,
    let,
    merge_spans,
    replace_spans,
    text_bytes,
)
from filingtime.llm.segments import split_segments
from filingtime.llm.suffix_array import permuted_lcp_array, suffix_array
from filingtime.relational import lookup_join
from filingtime.sources.scratch import Workspace, materialize

WINDOW_BYTES = 200
SHARD_BYTES = 1 << 20

# Anchors that first occur in the same range of _STRETCH_WINDOWS window lengths (about 50 anchors)
# share a shard, unless an anchor's segments exceed _SHARING_LIMIT as a fraction of the shard size.
_STRETCH_WINDOWS = 20
_SHARING_LIMIT = 1 / 64


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``window`` bytes that occurs more than once, within or across documents.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    ``(start, end)`` UTF-8 byte offsets, and the ``kept`` bytes. A span may split a multibyte character.
    All occurrences are removed, including the first, and matches never cross document boundaries.

    Null text is treated as empty, and texts shorter than a window are unchanged. Duplicate rows count
    as repeated text, null ids are preserved, other columns are ignored, and empty input gives empty
    output. Long texts span multiple shards. ``shard_bytes`` limits task memory without affecting the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(
        "doc_id", document_key().cast("binary").alias("key"), text_bytes().alias("data")
    )
    anchor_lengths = sorted({max(1, window * eighths // 8) for eighths in (2, 5, 8)})
    with Workspace(docs.sparkSession) as workspace:
        eligible_texts = texts.filter(F.length("data") >= window).selectExpr(
            "key", "data", "1L AS copies"
        )
        spans = _find_duplicate_spans(
            workspace, eligible_texts, window, anchor_lengths, shard_bytes
        )
        spans_by_doc = spans.groupBy("key").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        spans_by_doc = materialize(
            spans_by_doc.withColumn("spans", merge_spans(col("spans"))), "repeats"
        )
    return (
        lookup_join(texts, spans_by_doc, "key")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            "spans",
            replace_spans(col("data"), col("spans")).alias("kept"),
        )
    )


def _find_duplicate_spans(
    workspace: Workspace,
    texts: DataFrame,
    window: int,
    anchor_lengths: list[int],
    shard_bytes: int,
) -> DataFrame:
    """Return ``(key, start, end)`` spans of duplicate windows in texts with columns ``(key, data, copies)``."""
    anchor_bytes, *remaining_lengths = anchor_lengths
    locations = _find_shared_segments(workspace, texts, window, anchor_bytes)
    shard_assignments = _assign_segment_shards(
        workspace, locations, window, shard_bytes
    )
    is_oversized = f"anchor_size > {shard_bytes}" if remaining_lengths else "false"
    segments, oversized_count = workspace.store_counted(
        _attach_segment_data(shard_assignments, texts), where=is_oversized
    )
    spans = (
        segments.filter(f"NOT {is_oversized}")
        .select("shard", "origin", "at", "length", "digest", "copies", "data")
        .repartition("shard")
        .sortWithinPartitions("shard", "origin", "at")
        .mapInArrow(
            partial(_search_shards, window=window, size=shard_bytes),
            "digest binary, start int, end int",
        )
    )
    if oversized_count:
        oversized_segments = workspace.store(
            segments.filter(is_oversized).selectExpr("digest AS key", "data", "copies")
        )
        spans = spans.union(
            _find_duplicate_spans(
                workspace, oversized_segments, window, remaining_lengths, shard_bytes
            )
        )
    return lookup_join(locations, spans, "digest", "inner").selectExpr(
        "key", "at + start AS start", "at + end AS end"
    )


def _find_shared_segments(
    workspace: Workspace, texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the location, without the bytes, of each segment whose anchor occurs more than once."""
    schema = "key binary, at int, length int, anchor long, digest binary, copies long, sightings long"
    locations = workspace.store(
        texts.mapInArrow(
            partial(_segment_texts, window=window, anchor_bytes=anchor_bytes), schema
        )
    )
    shared_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"))
        .filter("sightings > 1")
    )
    shared_segments = lookup_join(
        locations, shared_anchors, "anchor", "left_semi"
    ).groupBy("key", "at", "length", "anchor", "digest")
    shared_segments = workspace.store(
        shared_segments.agg(F.sum("copies").alias("copies"))
    )
    workspace.free(locations)
    return shared_segments


def _assign_segment_shards(
    workspace: Workspace, locations: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each distinct segment with its ``copies``, first location (``place``), ``shard`` and ``anchor_size``."""
    distinct_segments = workspace.store(
        locations.groupBy("digest", "anchor", "length").agg(
            F.sum("copies").alias("copies"), F.min(struct("key", "at")).alias("place")
        )
    )
    range_hash = (
        f"xxhash64(min(place).key, min(place).at div {_STRETCH_WINDOWS * window})"
    )
    anchor_shards = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("anchor_size"),
        expr(
            f"if(sum(length) > {_SHARING_LIMIT * shard_bytes}, anchor, {range_hash})"
        ).alias("shard"),
    )
    return lookup_join(distinct_segments, anchor_shards, "anchor", "inner").drop(
        "anchor"
    )


def _attach_segment_data(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``, joining each text once regardless of its segment count."""

    def slice_segments(text: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "data", substring(text, segment.at + 1, segment.length)
            ),
        )

    segment_struct = struct(*segments.drop("place").columns, "place.at")
    segments_by_text = segments.groupBy("place.key").agg(
        collect_list(segment_struct).alias("wanted")
    )
    source_texts = (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(segments_by_text, "key")
    )
    # Bind the text once, because Spark copies a binary value every time it is read from a row.
    return source_texts.select(
        xxhash64("key").alias("origin"), inline(let(col("data"), slice_segments))
    )


def _segment_texts(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data", 1 << 21):
        texts = batch["data"].to_pylist()
        segments_by_text = [
            split_segments(text, window, anchor_bytes) for text in texts
        ]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(segments) for segments in segments_by_text]
        )
        starts, lengths, anchors, occurrences = np.concatenate(segments_by_text).T
        ranges = zip(
            text_indices.tolist(), starts.tolist(), (starts + lengths).tolist()
        )
        copies = batch["copies"].to_numpy()[text_indices]
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "at": starts.astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors,
                "digest": pa.array(
                    [xxh3_128_digest(texts[i][start:end]) for i, start, end in ranges],
                    pa.binary(),
                ),
                "copies": copies,
                "sightings": copies * occurrences,
            }
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int, size: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(batches, "shard", size, weight="length"):
        origins, starts, copies = (
            shard[name].to_numpy() for name in ("origin", "at", "copies")
        )
        window_counts = shard["length"].to_numpy() - (window - 1)
        # Drop the bytes after a segment's last window start if the next segment begins there and repeats them.
        overlaps_next = np.append(
            (origins[1:] == origins[:-1])
            & (starts[1:] == (starts + window_counts)[:-1]),
            False,
        )
        tail_lengths = np.where(overlaps_next, 0, window - 1)
        offsets = lengths_to_offsets(window_counts + tail_lengths)
        data = b"".join(
            text[:length]
            for text, length in zip(
                shard["data"].to_pylist(), np.diff(offsets).tolist()
            )
        )
        # Weight window starts by their segment's copy count (capped at 2) and all other suffixes by 0.
        weights = np.column_stack(
            [np.minimum(copies, 2), np.zeros_like(copies)]
        ).astype(np.int8)
        is_duplicate = _mark_duplicate_windows(
            data,
            np.repeat(weights, np.column_stack([window_counts, tail_lengths]).ravel()),
            window,
        )

        continues_run = np.zeros(len(is_duplicate) + 1, bool)
        continues_run[1:-1] = is_duplicate[1:] & is_duplicate[:-1]
        continues_run[offsets] = False
        run_starts = np.flatnonzero(is_duplicate & ~continues_run[:-1])
        run_ends = np.flatnonzero(is_duplicate & ~continues_run[1:])
        segment_indices = offsets.searchsorted(run_starts, "right") - 1
        yield pa.record_batch(
            {
                "digest": shard["digest"].combine_chunks().take(segment_indices),
                "start": (run_starts - offsets[segment_indices]).astype(np.int32),
                "end": (run_ends + window - offsets[segment_indices]).astype(np.int32),
            }
        )


def _mark_duplicate_windows(
    data: bytes, weights: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of window starts whose group of identical windows has a total weight above 1."""
    suffixes = suffix_array(data)
    group_ids = np.cumsum((permuted_lcp_array(data, suffixes) < window).take(suffixes))
    weights = weights.take(suffixes)
    window_ranks = np.flatnonzero(weights)
    group_ids = group_ids[window_ranks]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[window_ranks]] = (
        np.bincount(group_ids, weights[window_ranks])[group_ids] > 1
    )
    return is_duplicate
