"""Test greedy string tiling against the cubic-time textbook algorithm. The benchmark items are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingtime.llm import decontamination
from filingtime.llm.tiling import IndexedText, greedy_tiles
from filingtime.llm.words import KarpRabin, WordSplitter
from filingtime.sources.tables import create_small_table
from tests.building import collect_sorted_rows
from tests.llm.building import EDGE_CASE_ROWS, corpus, generate_text

WORD_LISTS = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item = [*item, "end of item"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for item_pos, text_pos in product(range(len(item)), range(len(text))):
            length = 0
            while item[item_pos + length] == text[text_pos + length]:
                length += 1
            longest_match = (
                (item_pos, text_pos, length)
                if length > longest_match[2]
                else longest_match
            )
        item_pos, text_pos, length = longest_match
        if length < min_match:
            return tiles
        item[item_pos : item_pos + length], text[text_pos : text_pos + length] = [
            "item tile"
        ] * length, ["text tile"] * length
        tiles.append(longest_match)


def benchmark(spark, items):
    return create_small_table(spark, items, "item_id long, text string")


@settings(deadline=None, database=None, max_examples=300)
@given(WORD_LISTS, WORD_LISTS, st.integers(1, 4))
def test_greedy_tiles_match_reference(item, text, min_match):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match, KarpRabin()
    )
    assert tiles == reference_tiles(item, text, min_match)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=15),
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(1, 4),
)
def test_pruning_unshared_words_preserves_tiles(item, text, min_match):
    indexed_text = IndexedText(np.array(text, np.uint64), min_match, KarpRabin())
    assert indexed_text.tiles(np.array(item, np.uint64)) == reference_tiles(
        item, text, min_match
    )


def test_word_splitter_ignores_case_and_punctuation_and_respects_document_boundaries():
    words = WordSplitter().split(["“Été”—ПРИВЕТ, 漢字 x1", "", "été привет 漢 字 X1"])
    assert words.owners.tolist() == [0] * 5 + [2] * 5
    assert (
        words.hashes[:5].tolist() == words.hashes[5:].tolist()
        and len(set(words.hashes)) == 5
    )


def test_detects_full_reordered_and_partial_matches(spark):
    words = generate_text(40, 1).split()
    item = " ".join(words)
    texts = [
        f"{generate_text(50, 2)} {item.upper().replace(' ', ', ')}. {generate_text(50, 3)}",
        " and ".join(" ".join(words[start : start + 5]) for start in range(35, -1, -5)),
        " ".join(words[:20]),
        " ".join(words[:19] * 3),
        " and ".join(" ".join(words[start : start + 3]) for start in range(0, 40, 3)),
        f"{EDGE_CASE_ROWS[-1][1]} {item}",
    ]
    docs_df = corpus(spark, [*enumerate(texts), (None, item), *EDGE_CASE_ROWS])
    items_df = benchmark(
        spark,
        [
            (7, item),
            (7, item),
            (8, item),
            (9, None),
            (10, ""),
            (11, "One"),
            (None, generate_text(9, 4)),
        ],
    )
    flagged_df = decontamination.flag_contaminated(docs_df, items_df)
    assert collect_sorted_rows(
        flagged_df.filter("contaminated"),
        "doc_id",
        "n_items",
        "item_id",
        "coverage",
        "n_tiles",
    ) == [
        (None, 2, 7, 1.0, 1),
        (0, 2, 7, 1.0, 1),
        (1, 2, 7, 1.0, 8),
        (2, 2, 7, 0.5, 1),
        (5, 2, 7, 1.0, 1),
    ]
    clean_df = decontamination.drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == collect_sorted_rows(
        flagged_df.filter("NOT contaminated"), "doc_id"
    )


def test_finds_all_leaks_when_every_item_shares_a_phrase(spark):
    prefix = "which one of the following is"
    items = [f"{prefix} {generate_text(18, i)}" for i in range(25)]
    texts = [
        f"{prefix} it {' '.join(generate_text(18, i).split()[: 3 + i % 6])}"
        for i in range(25)
    ]
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        covered_words = sum(
            tile[2] for tile in reference_tiles(item.split(), text.split(), 4)
        )
        expected += [(doc_id, item_id, covered_words / 24)] * (covered_words >= 12)
    leaks_df = decontamination.find_leaks(
        corpus(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage") == expected
        and len(expected) == 12
    )


def test_finds_all_items_when_one_document_contains_entire_benchmark(spark):
    items = [generate_text(40, i) for i in range(4000)]
    leaks_df = decontamination.find_leaks(
        corpus(spark, [(1, " ".join(items))]), benchmark(spark, enumerate(items))
    )
    tiles = collect_sorted_rows(leaks_df.selectExpr("item_id", "inline(tiles)"))
    assert tiles == [(item_id, 0, 40 * item_id, 40) for item_id in range(len(items))]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, generate_text(9, 1))]), ([(1, generate_text(9, 1))], [])]
)
def test_empty_corpus_or_benchmark(spark, docs, items):
    flagged_df = decontamination.flag_contaminated(
        corpus(spark, docs), benchmark(spark, items)
    )
    assert collect_sorted_rows(flagged_df) == [(1, False, 0, None, 0.0, 0)] * len(docs)
