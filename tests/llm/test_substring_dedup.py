"""Tests comparing suffix arrays with naive sorting, and substring deduplication with brute-force window counts."""

import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingtime.llm.segments import split_segments
from filingtime.llm.substring_dedup import remove_duplicate_substrings
from filingtime.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.building import collect_sorted_rows
from tests.llm.building import EDGE_CASE_ROWS, corpus, sort_rows, generate_text

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=150).map(
    bytes
)


def reference_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        starts, ends = [], []
        for offset in range(len(text) - window + 1):
            if window_counts[text[offset : offset + window]] > 1:
                if ends and offset <= ends[-1]:
                    ends.pop()
                else:
                    starts.append(offset)
                ends.append(offset + window)
        deduplicated = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        results.append((doc_id, len(text), starts, ends, deduplicated))
    return sort_rows(results)


def run_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    result_df = remove_duplicate_substrings(corpus(spark, rows), **options)
    return collect_sorted_rows(
        result_df, "doc_id", "n_bytes", "spans.start", "spans.end", "kept"
    )


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_reference(chunk, repeats):
    data = chunk * repeats
    suffix_offsets = suffix_array(data)
    suffixes = [data[start:] for start in suffix_offsets]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        permuted_lcp_array(data, suffix_offsets)[suffix_offsets].tolist()
        == expected_lcp
    )


def test_suffix_array_with_blockwise_induced_sorting():
    data = (generate_text(3000, 1) + "a" * 500 + generate_text(300, 1)).encode()
    assert suffix_array(data).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 12))
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    chunk, anchor_bytes
):
    data = chunk * 2 + b"a" * 40
    anchor_by_window = {}
    covered_offsets = []
    for start, length, anchor, occurrences in split_segments(
        data, 12, anchor_bytes
    ).tolist():
        windows = [
            data[offset : offset + 12] for offset in range(start, start + length - 11)
        ]
        covered_offsets += range(start, start + len(windows))
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert occurrences == 2 or len(set(windows)) == len(windows)
    assert covered_offsets == list(range(len(data) - 11))


def test_duplicates_at_window_length_boundary(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=1000))
    texts = [
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[200:399]}{delimiter}" for delimiter in "34"),
        f"é{passage[400:700]}ä and ©{passage[400:700]}ö",
        passage[700:850],
        passage[850:],
        passage[700:],
        passage[:200] + passage[400:600],
        "z" * 200,
        "y" * 201,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (20, EDGE_CASE_ROWS[-1][1][55_000:60_000]),
    ]
    assert run_dedup(spark, rows) == reference_dedup(rows, 200)


def test_removes_fully_duplicated_long_text(spark):
    long_text = generate_text(300_000, 1)
    result_df = remove_duplicate_substrings(
        corpus(spark, [(1, long_text), (2, f"<{long_text}>")])
    )
    n_bytes = len(long_text.encode())
    actual = collect_sorted_rows(
        result_df.selectExpr("doc_id", "inline(spans)", "kept")
    )
    assert actual == [(1, 0, n_bytes, b""), (2, 1, n_bytes + 1, b"<>")]


def test_resplits_skewed_anchors_exceeding_shard_size(spark):
    shared_text = generate_text(5, 0)
    rows = [
        (
            doc_id,
            f"{generate_text(4, doc_id)} {shared_text[: 12 + doc_id % 25]} {generate_text(4, -doc_id)}",
        )
        for doc_id in range(300)
    ]
    assert run_dedup(spark, rows, window=24, shard_bytes=400) == reference_dedup(
        rows, 24
    )


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, None)]])
def test_handles_empty_short_and_null_input(spark, rows):
    assert run_dedup(spark, rows) == reference_dedup(rows, 200)
