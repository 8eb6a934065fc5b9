"""Test that sequence packing round-trips token IDs exactly and that its plan meets the optimality conditions."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filingtime.llm import pack_plan, packing
from filingtime.llm.token_ids import broadcast_encoder, default_tokenizer_path
from filingtime.sources.tables import create_small_table
from tests.building import collect_sorted_rows
from tests.llm.building import EDGE_CASE_ROWS, corpus, sort_rows, generate_text


def test_enumerates_exact_packs():
    assert sorted(pack_plan.enumerate_exact_packs(5, 3, 5)) == [
        (2, 2, 1),
        (3, 1, 1),
        (3, 2),
        (4, 1),
        (5,),
    ]


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_are_the_least_squares_optimum(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 1000, 40))
    packs = np.array(
        [
            pack + (0,) * (3 - len(pack))
            for pack in pack_plan.enumerate_exact_packs(40, 3, 40)
        ]
    )
    packing_matrix = np.array([np.bincount(pack, minlength=41)[1:] for pack in packs])
    repeat_counts = pack_plan.solve_repeat_counts(packs, histogram)
    neg_gradient = packing_matrix @ (histogram[1:] - repeat_counts @ packing_matrix)
    assert (
        repeat_counts.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[repeat_counts > 0]).max() < 1e-4
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 100, 10**12]), min_size=1, max_size=24),
    st.integers(1, 4),
)
def test_plan_matches_length_histogram(counts, depth):
    planned_counts = Counter()
    for pack, repeat_count in pack_plan.plan_packs(
        np.array([0, *counts]), depth
    ).items():
        assert sum(pack) <= len(counts)
        for length in pack:
            planned_counts[length] += repeat_count
    assert [planned_counts[length + 1] for length in range(len(counts))] == counts


def test_least_squares_uses_fewer_packs_than_best_fit():
    length_counts = Counter({4: 300, 3: 600})
    assert pack_plan.pack_best_fit(length_counts, 10).total() == 350
    assert pack_plan.plan_packs(
        np.array([length_counts[length] for length in range(11)]), 3
    ) == {(4, 3, 3): 300}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_broadcast_encoder_matches_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encode = broadcast_encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(1)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　'.!0é漢🙂İ²́",
        "  ",
        "'s",
        "'LL",
        " the",
        "ing",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)] + [
        " " * 5000 + "a",
        "a <|idle|> é",
    ]
    long_texts = [
        "".join(rng.choices(fragments, k=200_000)),
        "漢字。\r\n" * 30_000,
        f"{generate_text(20_000, 1)} {'x' * 3000} a",
    ]
    for text in texts + long_texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *((i, generate_text(i % 37, i)) for i in range(300)),
        (300, " a" * 127),
        *EDGE_CASE_ROWS,
    ]
    packed_df = packing.pack_documents(corpus(spark, rows), window=128)
    sequence_rows = collect_sorted_rows(
        packing.assemble_sequences(packed_df, 128, pad_id=70_000),
        "sequence_id",
        "ids",
        "lengths",
    )
    sequences = [
        np.frombuffer(token_ids, "<u4").tolist() for _, token_ids, _ in sequence_rows
    ]
    assert [seq_id for seq_id, _, _ in sequence_rows] == list(range(len(sequence_rows)))
    for token_ids, (_, _, lengths) in zip(sequences, sequence_rows):
        assert len(token_ids) == 128 and token_ids.count(70_000) == 128 - sum(lengths)

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, len(token_ids), token_ids[start : start + 128])
            for start in range(0, len(token_ids), 128)
        ]
    chunks = collect_sorted_rows(
        packed_df, "doc_id", "start", "doc_tokens", "sequence_id", "offset", "length"
    )
    actual = [
        (*chunk, sequences[seq_id][offset : offset + length])
        for *chunk, seq_id, offset, length in chunks
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_padding_stays_low_with_skewed_chunk_lengths(spark):
    lengths = [
        *np.clip(np.random.default_rng(1).lognormal(6.2, 0.8, 20_000), 1, 2048).astype(
            int
        ),
        *[700] * 10_000,
    ]
    rows = [(doc_id, 0, int(length)) for doc_id, length in enumerate(lengths)]
    chunks_df = create_small_table(spark, rows, "doc_id long, start long, length long")
    token_counts = Counter()
    for seq_id, offset, length in collect_sorted_rows(
        packing.assign_chunks_to_sequences(chunks_df), "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[seq_id]
        token_counts[seq_id] += length
    assert max(token_counts.values()) <= 2048 and token_counts.total() == sum(
        lengths
    ) > 0.99 * 2048 * len(token_counts)


def test_empty_corpus(spark):
    assert packing.pack_documents(corpus(spark, [])).count() == 0
