"""Detect benchmark contamination with greedy string tiling, even when parts of an item are reordered.

A seed is an n-gram of ``min_match`` words, ignoring case and punctuation. Documents and benchmark items
are joined on their seeds, and candidate pairs whose shared seeds could meet the coverage threshold are
tiled (``tiling.py``). Only a bounded-size Bloom filter is broadcast, to prune unmatched seeds before the
shuffle, so the benchmark can be arbitrarily large. Candidate generation has no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filingtime.llm.batches import decode_utf8, lengths_to_offsets, split_batches
from filingtime.llm.columns import document_key, text_bytes, unique_column_name
from filingtime.llm.tiling import IndexedText
from filingtime.llm.words import KarpRabin, WordSplitter, hash_ngrams
from filingtime.relational import lookup_join
from filingtime.sources.scratch import Workspace, materialize

MIN_MATCH = 4
THRESHOLD = 0.5

_BLOOM_BYTES_PER_SEED = 256
_MAX_BLOOM_BYTES = 32 << 20
_COMMON_SEED_ITEMS = 16
_ITEM_BYTES_PER_ROW = 1 << 20
_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
_TILED_PAIRS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "key": pa.string(),
        "item": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Find (document, benchmark item) pairs whose tiles cover at least ``threshold`` of the item's words.

    Returns ``doc_id``, its ``document_key``, ``item_id``, ``coverage`` and ``tiles`` (measured in words).
    On either side, texts that are null, empty or shorter than ``min_match`` words never match. Texts
    are not truncated, duplicate rows produce a single pair, and other columns are ignored.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be at least 1, and threshold above 0 and at most 1"
        )
    texts_df = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        text_bytes().alias("text"),
    )
    hashed_items_df = benchmark.select(
        "item_id", xxhash64(text_bytes()).alias("item"), text_bytes().alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        items_df = workspace.store(hashed_items_df.select("item", "text").distinct())
        pairs_df = lookup_join(
            _find_candidate_pairs(workspace, texts_df, items_df, min_match, threshold),
            items_df,
            "item",
            "inner",
        )
        cumulative_bytes = F.sum(F.length("text")).over(
            Window.partitionBy("key").orderBy("item")
        )
        item_batches = pairs_df.withColumn(
            "portion", floor(cumulative_bytes / _ITEM_BYTES_PER_ROW)
        ).groupBy("key", "portion")
        item_batches = workspace.store(
            item_batches.agg(collect_list(struct("item", "text")).alias("items"))
        )
        candidates_df = texts_df.join(
            workspace.store(item_batches.select("key")), "key", "left_semi"
        ).dropDuplicates(["key"])
        tiled_df = lookup_join(item_batches, candidates_df, "key", "inner").mapInArrow(
            partial(_tile_pairs, min_match=min_match),
            from_arrow_schema(_TILED_PAIRS_SCHEMA),
        )
        leaks_df = lookup_join(
            tiled_df.where(col("coverage") >= threshold),
            hashed_items_df.select("item", "item_id").distinct(),
            "item",
        )
        return materialize(
            leaks_df.select("doc_id", "key", "item_id", "coverage", "tiles"), "leaks"
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (the ``find_leaks`` match count) for each row of ``docs``.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties broken
    by lowest id; they are null, 0 and 0 for clean documents. Null and duplicate ids are preserved. Empty
    input produces no rows, and an empty benchmark flags nothing.
    """
    sort_key = struct(
        (-col("coverage")).alias("lack"), "item_id", size("tiles").alias("n_tiles")
    )
    leaks_df = find_leaks(docs, benchmark, min_match, threshold)
    best_matches_df = leaks_df.groupBy("key").agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    return lookup_join(
        docs.select("doc_id", document_key().alias("key")), best_matches_df, "key"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(-best.lack, 0) AS coverage",
        "coalesce(best.n_tiles, 0) AS n_tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_leaks``, preserving all columns."""
    join_key = unique_column_name(docs, "key")
    contaminated_keys_df = find_leaks(docs, benchmark, min_match, threshold).select(
        col("key").alias(join_key)
    )
    return lookup_join(
        docs.withColumn(join_key, document_key()),
        contaminated_keys_df,
        join_key,
        "left_anti",
    ).drop(join_key)


def _find_candidate_pairs(
    workspace: Workspace,
    texts_df: DataFrame,
    items_df: DataFrame,
    min_match: int,
    threshold: float,
) -> DataFrame:
    """Return the ``(key, item)`` pairs whose shared seeds, at ``min_match`` words each, could meet the threshold."""
    seeds_df = items_df.mapInArrow(
        partial(_extract_item_seeds, min_match=min_match),
        "item long, words long, seed long",
    )
    seeds_df, num_seeds = workspace.store_counted(
        seeds_df.groupBy(
            "item", floor(col("words") * threshold).alias("needed"), "seed"
        ).agg((count("*") * min_match).alias("reach"))
    )
    # A seed shared by many items would pair them all with every document containing it. To limit join fan-out,
    # assume each item's most frequent seeds match, up to half its required coverage, and join only on the rest.
    frequency_window = Window.partitionBy("item").orderBy(desc("count"), "seed")
    within_budget = 2 * F.sum("reach").over(frequency_window) <= col("needed")
    seeds_df = workspace.store(
        lookup_join(seeds_df, seeds_df.groupBy("seed").count(), "seed")
        .withColumn("granted", (col("count") > _COMMON_SEED_ITEMS) & within_budget)
        .withColumn(
            "needed",
            expr("needed - sum(if(granted, reach, 0)) OVER (PARTITION BY item)"),
        )
        .where("NOT granted")
        .select("seed", "item", "needed", "reach")
    )
    bloom_filter = texts_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds_df, num_seeds)
    )
    return (
        texts_df.mapInArrow(
            partial(_extract_document_seeds, min_match=min_match, sieve=bloom_filter),
            "key string, seed long",
        )
        .join(seeds_df, "seed")
        .groupBy("key", "item", "needed")
        .agg(F.sum("reach").alias("reach"))
        .where("reach >= needed")
        .select("key", "item")
    )


def _build_bloom_filter(seeds_df: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a Bloom filter as an array of 64-bit words, setting one bit per seed."""
    num_words = (
        min(_BLOOM_BYTES_PER_SEED << num_seeds.bit_length(), _MAX_BLOOM_BYTES) // 8
    )
    seeds_by_word = seeds_df.groupBy(expr(f"shiftright(seed, 32) & {num_words - 1}"))
    word_masks = seeds_by_word.agg(
        expr("bit_or(shiftleft(1L, int(seed & 63)))")
    ).toArrow()
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom_filter


def _extract_item_seeds(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    splitter = WordSplitter()
    for batch in split_batches(batches, "text"):
        words = splitter.split(decode_utf8(batch["text"]))
        seeds, row_indices = hash_ngrams(words.hashes, words.owners, min_match)
        word_counts = np.bincount(words.owners)[row_indices]
        yield pa.record_batch(
            {
                "item": batch["item"].take(row_indices),
                "words": word_counts,
                "seed": seeds.view(np.int64),
            }
        )


def _extract_document_seeds(
    batches: Iterable[pa.RecordBatch], min_match: int, sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    splitter = WordSplitter()
    bloom_filter = sieve.value
    for batch in split_batches(batches, "text"):
        words = splitter.split(decode_utf8(batch["text"]))
        seeds, row_indices = hash_ngrams(words.hashes, words.owners, min_match)
        seeds = seeds.view(np.int64)
        hit_indices = np.flatnonzero(
            bloom_filter.take(seeds >> 32 & len(bloom_filter) - 1) >> (seeds & 63) & 1
        )
        row_indices, seeds = np.unique(
            np.stack([row_indices[hit_indices], seeds[hit_indices]]), axis=1
        )
        yield pa.record_batch({"key": batch["key"].take(row_indices), "seed": seeds})


def _tile_pairs(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    splitter, hasher = WordSplitter(), KarpRabin()
    for batch in split_batches(batches, "text"):
        rows = []
        doc_keys = batch.select(["doc_id", "key"]).to_pylist()
        for doc_key, text, items in zip(
            doc_keys, decode_utf8(batch["text"]), batch["items"]
        ):
            words = splitter.split([text, *decode_utf8(items.values.field("text"))])
            doc_hashes, *hashes_per_item = np.split(
                words.hashes, lengths_to_offsets(np.bincount(words.owners))[1:-1]
            )
            indexed_doc = IndexedText(doc_hashes, min_match, hasher)
            for item, item_hashes in zip(
                items.values.field("item").to_pylist(), hashes_per_item, strict=True
            ):
                tiles = indexed_doc.tiles(item_hashes)
                coverage = sum(length for _, _, length in tiles) / len(item_hashes)
                rows.append(
                    doc_key | {"item": item, "coverage": coverage, "tiles": tiles}
                )
        yield pa.RecordBatch.from_pylist(rows, _TILED_PAIRS_SCHEMA)
