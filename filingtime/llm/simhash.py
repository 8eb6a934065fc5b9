"""Near-duplicate document detection using SimHash (Charikar, 2002) and a self-join of binary tries.

Only distinct fingerprints are compared. Two fingerprints within Hamming distance d must match on at
least one of d + 1 disjoint bit blocks, so Spark buckets them by block and repeatedly splits oversized
buckets on the bits that still vary. Tasks self-join each bucket's trie and emit at most one edge per
fingerprint. This preserves connectivity while bounding the number of fingerprints a task holds.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct
from xxhash import xxh64_intdigest

from filingtime.llm.batches import split_batches, rebatch_by_key
from filingtime.llm.columns import document_key, text_bytes, unique_column_name
from filingtime.llm.hamming_trie import HammingTries
from filingtime.operators.components import connected_components
from filingtime.relational import lookup_join, union_by_name
from filingtime.sources.scratch import Workspace, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 20_000

_SEED = 42
_SHINGLES_PER_STEP = 60_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a 64-bit SimHash by strict bitwise majority over the XXH64 hashes of all shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each
    time. A text shorter than ``shingle_words`` is a single shingle; one with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    shingle_count = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, shingle_count, _SHINGLES_PER_STEP):
        chunk = np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum
    ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and are linked as
    usual. Long texts are not truncated. Rows with null ids are also linked, but ``component_id`` is null
    only if every id in the component is null. Duplicate rows are preserved, other columns are ignored,
    and empty input gives empty output. ``bucket_rows`` limits trie size without affecting the result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _select_representatives(fingerprints, max_distance, bucket_rows)
    return lookup_join(fingerprints, representatives, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, with nulls ordered last. Ties between rows with the same
    id and text are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "key")
    representatives = _select_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance, bucket_rows
    )
    retained_keys = representatives.filter("leads").select(col("key").alias(key_col))
    return (
        lookup_join(
            docs.withColumn(key_col, document_key()),
            retained_keys,
            key_col,
            "left_semi",
        )
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Map each ``fingerprint`` to the minimum in its connected component (``least``), where the two differ.

    Expects a materialized table of distinct fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    # A bucket above this size has at least one varying bit per block, so splitting always shrinks it.
    bucket_rows = max(bucket_rows, 2**max_distance)
    with Workspace(fingerprints.sparkSession) as workspace:
        members = _split_buckets(
            fingerprints.selectExpr(
                "fingerprint", "0L AS bucket", _uniform_block_masks(max_distance + 1)
            )
        )
        finalized = []
        while True:
            bucket_stats = members.groupBy("bucket").agg(
                count("*").alias("size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
            )
            oversized = bucket_stats.filter(col("size") > bucket_rows).selectExpr(
                "bucket", _varying_bit_block_masks(max_distance + 1)
            )
            oversized, oversized_count = workspace.store_counted(oversized)
            if not oversized_count:
                break
            finalized.append(lookup_join(members, oversized, "bucket", "left_anti"))
            members = workspace.store(
                _split_buckets(lookup_join(members, oversized, "bucket", "inner"))
            )
        edges = (
            union_by_name([*finalized, members])
            .repartition("bucket")
            .sortWithinPartitions("bucket", "fingerprint")
            .mapInArrow(
                partial(_link_within_buckets, max_distance=max_distance),
                "node long, lower long",
            )
        )
        return connected_components(workspace.store(edges.distinct())).toDF(
            "fingerprint", "least"
        )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 1 << 22):
            fingerprints = np.array(
                [simhash(text, shingle_words) for text in batch["text"].to_pylist()],
                np.uint64,
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        text_bytes().alias("text"),
    )
    return materialize(
        texts.mapInArrow(hash_batches, "doc_id long, key string, fingerprint long"),
        "fingerprints",
    )


def _select_representatives(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each fingerprint's ``component_id`` and the ``key`` of its lowest-id row.

    ``leads`` is true if that row is also the representative of its component.
    """
    with Workspace(fingerprints.sparkSession) as workspace:
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
        deduplicated = workspace.store(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
        )
        links = link_fingerprints(deduplicated, max_distance, bucket_rows)
        linked = deduplicated.join(links, "fingerprint", "left").withColumn(
            "least", coalesce("least", "fingerprint")
        )
        component_minimums = linked.groupBy("least").agg(F.min("own").alias("leader"))
        representatives = lookup_join(linked, component_minimums, "least").selectExpr(
            "fingerprint",
            "leader.doc_id AS component_id",
            "own.key",
            "own.key = leader.key AS leads",
        )
        return materialize(representatives, "leaders")


def _uniform_block_masks(block_count: int) -> str:
    masks = (
        " | ".join(f"shiftleft(1L, {bit})" for bit in range(first_bit, 64, block_count))
        for first_bit in range(block_count)
    )
    return f"array({', '.join(masks)}) AS blocks"


def _varying_bit_block_masks(block_count: int) -> str:
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    return f"""transform(sequence(0, {block_count - 1}), block -> aggregate(
        filter({varying_bits}, (bit, i) -> i % {block_count} = block), 0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS blocks"""


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per bit mask in ``blocks``."""
    exploded = members.selectExpr("fingerprint", "bucket", "explode(blocks) AS block")
    return exploded.selectExpr(
        "xxhash64(bucket, block, fingerprint & block) AS bucket", "fingerprint"
    )


def _link_within_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "bucket", BUCKET_ROWS):
        buckets = table["bucket"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        # Deduplicate, since a bucket hash collision can put the same fingerprint in a bucket twice.
        is_first = np.append(
            True,
            (buckets[1:] != buckets[:-1]) | (fingerprints[1:] != fingerprints[:-1]),
        )
        buckets = buckets[is_first]
        fingerprints = fingerprints[is_first]
        targets = fingerprints[
            HammingTries(buckets, fingerprints.view(np.uint64)).link(max_distance)
        ]
        yield pa.record_batch(
            {
                "node": fingerprints[targets != fingerprints],
                "lower": targets[targets != fingerprints],
            }
        )
