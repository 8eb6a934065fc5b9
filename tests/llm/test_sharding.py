"""Test that shards are balanced, complete and deterministic regardless of which rows are sampled."""

import random
from collections import Counter, defaultdict

from filingtime.llm.sharding import assign_shards, write_shards
from tests.building import collect_sorted_rows
from tests.llm.building import EDGE_CASE_ROWS, corpus, sort_rows


def get_shard_sizes(assignments: list[tuple]) -> Counter:
    """Sum the bytes per shard from ``(shard, slot, size, ...)`` rows, asserting that slots are contiguous."""
    sizes, next_slot = Counter(), Counter()
    for shard, slot, size, *_ in assignments:
        assert slot == next_slot[shard]
        sizes[shard] += size
        next_slot[shard] += 1
    return sizes


def test_shards_are_balanced_with_heavily_duplicated_text(spark):
    rng = random.Random(1)
    texts = [f"{i} {'x' * int(rng.expovariate(0.01))}" for i in range(4000)] * 2 + [
        "hot " * 30
    ] * 4000
    assignments = collect_sorted_rows(
        assign_shards(corpus(spark, enumerate(texts)), 8, range_rows=150),
        "shard",
        "slot",
        "size",
        "text",
    )
    sizes = get_shard_sizes(assignments)
    assert len(assignments) == len(texts) and sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sizes.total() / 8

    shards_by_text = defaultdict(set)
    for shard, _, _, text in assignments:
        shards_by_text[text].add(shard)
    assert 1 <= sum(len(shards) - 1 for shards in shards_by_text.values()) <= 7


def test_shards_are_balanced_with_heavily_duplicated_row(spark):
    rows = [(doc_id, f"text {doc_id % 1500:04}") for doc_id in range(4000)] + [
        (None, "text 0000")
    ] * 2000
    docs_df = corpus(spark, rows)
    columns = ("shard", "slot", "size", "doc_id", "text", "row")
    assignments = collect_sorted_rows(assign_shards(docs_df, 8), *columns)
    sizes = get_shard_sizes(assignments)
    assert sort_rows(row[3:] for row in assignments) == sort_rows(
        (*row, "row") for row in rows
    )
    assert (
        len(sizes) == 8
        and max(sizes.values()) - min(sizes.values()) < 0.01 * sizes.total() / 8
    )
    assert (
        collect_sorted_rows(assign_shards(docs_df.coalesce(1), 8), *columns)
        == assignments
    )


def test_edge_case_rows_are_written_exactly_once_regardless_of_partitioning(
    spark, tmp_path
):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 3)
    expected = sort_rows(
        (doc_id, text, len((text or "").encode()) + 1, "key")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(written_df, "doc_id", "text", "size", "key") == expected
    columns = ("shard", "slot", "size", "doc_id")
    assert set(get_shard_sizes(collect_sorted_rows(written_df, *columns))) <= {0, 1, 2}
    assert collect_sorted_rows(
        assign_shards(docs_df.coalesce(1), 3), *columns
    ) == collect_sorted_rows(written_df, *columns)


def test_empty_corpus(spark):
    assert assign_shards(corpus(spark, []), 8).count() == 0
