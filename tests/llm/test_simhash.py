"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from filingtime.llm import simhash
from filingtime.llm.hamming_trie import HammingTries
from filingtime.sources.tables import create_small_table
from tests.building import collect_sorted_rows
from tests.llm.building import EDGE_CASE_ROWS, corpus, sort_rows, generate_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_distance: int) -> dict[int, set[int]]:
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def generate_clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate unsigned fingerprints, most within Hamming distance six of a previously generated one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.02
            else rng.choice(fingerprints) ^ flip_mask
        )
    return sorted(set(fingerprints))


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_trie_join_matches_reference_groups_per_bucket(budget):
    buckets = [
        generate_clustered_fingerprints(500, 1),
        [5],
        generate_clustered_fingerprints(300, 2),
    ]
    fingerprints = np.array(
        [value for bucket in buckets for value in bucket], np.uint64
    )
    roots = HammingTries(
        np.repeat(range(3), list(map(len, buckets))), fingerprints
    ).link(budget)
    assert fingerprints[roots].tolist() == [
        min(group)
        for bucket in buckets
        for group in reference_groups(bucket, budget).values()
    ]


def test_splitting_oversized_buckets_preserves_links(spark):
    fingerprints = list(map(signed, generate_clustered_fingerprints(900, 3)))
    fingerprints_df = create_small_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = sorted(
        (value, min(group))
        for value, group in reference_groups(fingerprints, 4).items()
        if value > min(group)
    )
    assert (
        collect_sorted_rows(
            simhash.link_fingerprints(fingerprints_df, 4, bucket_rows=60)
        )
        == expected
    )


def test_groups_match_reference_for_duplicates_edits_and_edge_cases(spark):
    source = generate_text(900, 1)
    edited_texts = [
        source.replace(word, "other", 1) for word in source.split()[:200:10]
    ]
    rows = [
        *enumerate(
            [
                generate_text(900, 2),
                *edited_texts,
                source,
                source.title(),
                "a b c",
                "A  b\nC",
                "a b c d e",
            ],
            1,
        ),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints, 4)

    def get_min_doc_id(value: int) -> int | None:
        doc_ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[value] and doc_id is not None
        ]
        return min(doc_ids, default=None)

    expected = sort_rows(
        (doc_id, signed(value), get_min_doc_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    )
    assert (
        collect_sorted_rows(simhash.near_duplicate_groups(corpus(spark, rows)))
        == expected
    )
    assert len(groups[reference_fingerprint(source)]) > 3


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = (None, -7, 9001, 9004, 9005, 9006, 9006, 9007, 9008, 2**62)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "key") for doc_id in expected_ids
    ]


def test_empty_corpus(spark):
    assert simhash.near_duplicate_groups(corpus(spark, [])).count() == 0
