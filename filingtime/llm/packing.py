"""Pack tokenised documents into training sequences with little padding.

Documents are split only when they exceed the sequence length. Spark builds a histogram of chunk lengths,
``pack_plan.py`` turns it into a plan, and the n-th chunk of each length is assigned to the plan's n-th slot
for that length. Lengths are rounded up into at most ``max_bins`` bins, which bounds the plan size for any window.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from filingtime.llm.batches import (
    concat_ranges,
    decode_utf8,
    lengths_to_offsets,
    split_batches,
)
from filingtime.llm.columns import text_bytes
from filingtime.llm.pack_plan import Combination, plan_packs
from filingtime.llm.token_ids import broadcast_encoder, default_tokenizer_path
from filingtime.sources.scratch import materialize, materialize_counted
from filingtime.sources.tables import create_small_table

WINDOW = 2048
END_ID = 1
DEPTH = 3
LENGTH_CLASSES = 256

_ROWS_PER_STRIPE = 500_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenise and chunk documents, then assign the chunks to sequences. Token ids are shuffled only once."""
    chunks = tokenize_and_chunk(docs, tokenizer_path, window, eos_id).withColumn(
        "piece", monotonically_increasing_id()
    )
    chunks = materialize(chunks, "token-ids")
    return (
        assign_chunks_to_sequences(chunks.drop("ids"), window)
        .join(chunks.select("piece", "ids"), "piece")
        .drop("piece")
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split the ids into chunks of at most ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32 bytes).
    Null or empty text yields one chunk containing only ``eos_id``. Duplicate rows and null document
    ids are processed normally, other columns are ignored, and empty input gives empty output.
    """
    encode = broadcast_encoder(
        docs.sparkSession, tokenizer_path or default_tokenizer_path()
    )

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 1 << 21):
            encoded = [encode(text) for text in decode_utf8(batch["text"])]
            token_counts = np.array([len(ids) + 1 for ids in encoded])
            ids = np.insert(
                np.concatenate(encoded), np.cumsum(token_counts - 1), eos_id
            ).astype("<u4", copy=False)
            chunk_counts = -(-token_counts // window)
            row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = window * concat_ranges(chunk_counts)
            lengths = np.minimum(token_counts[row_indices] - starts, window)
            buffers = [
                None,
                pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[row_indices],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(row_indices), buffers
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    window: int = WINDOW,
    max_depth: int = DEPTH,
    max_bins: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length`` columns.

    Both are zero-based and contiguous, and no sequence exceeds ``window``. Every row is assigned, including
    duplicates. Other columns are preserved, and empty input gives empty output. Chunks of the same length
    are ranked in hash buckets (stripes) to avoid skew, so no task sorts every chunk of a common length.
    """
    spark = chunks.sparkSession
    bin_width = -(-window // max_bins)
    capacity = window // bin_width
    materialized, num_chunks = materialize_counted(
        chunks.drop("sequence_id", "offset"), "pieces"
    )
    num_stripes = max(
        num_chunks // _ROWS_PER_STRIPE,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    binned = materialized.select(
        struct("*").alias("piece"),
        least(ceil(col("length") / bin_width), lit(capacity)).alias("steps"),
        pmod(xxhash64("doc_id", "start"), lit(1 << 32)).alias("ticket"),
    ).withColumn("stripe", shiftright(col("ticket") * num_stripes, 32))

    histogram = np.zeros(capacity + 1, np.int64)
    valid_count_expr = count_if(col("piece.length").between(1, window))
    for length_bin, num_rows, num_valid in (
        binned.groupBy("steps").agg(count("*"), valid_count_expr).collect()
    ):
        if num_valid < num_rows:
            raise ValueError(f"Every piece must have a length between 1 and {window}")
        histogram[length_bin] = num_rows
    schema = (
        "steps long, first_rank long, end_rank long, first_sequence long, each long"
    )
    placements = create_small_table(
        spark, _iter_placements(plan_packs(histogram, max_depth)), schema
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("steps").orderBy("stripe")
    ) - col("count")
    stripe_offsets = (
        binned.groupBy("steps", "stripe")
        .count()
        .select("steps", "stripe", rank_offset.alias("earlier"))
    )
    stripe_window = Window.partitionBy("steps", "stripe").orderBy(
        "ticket", "piece.doc_id", "piece.start", "piece.length"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("steps"), "rank")
    return (
        binned.join(stripe_offsets, ["steps", "stripe"])
        .withColumn("rank", col("earlier") + row_number().over(stripe_window) - 1)
        .join(broadcast(placements), "steps")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div each")
        )
        .withColumn(
            "offset", F.sum("piece.length").over(sequence_window) - col("piece.length")
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    assigned_chunks: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pack_documents`` chunks in order into one row per sequence, padding ``ids`` to ``window``.

    ``doc_ids`` and ``lengths`` give the document boundaries for attention masking.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = array_join(col("pieces.ids").cast("array<string>"), "").cast(
        "binary"
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _iter_placements(
    plan: Counter[Combination],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (length bin, first rank, end rank, first sequence, chunks per sequence) for each bin of each combination."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for combination, repeats in sorted(plan.items()):
        for length_bin, per_sequence in Counter(combination).items():
            yield length_bin, next_rank[length_bin], next_rank[
                length_bin
            ] + per_sequence * repeats, first_sequence, per_sequence
            next_rank[length_bin] += per_sequence * repeats
        first_sequence += repeats
