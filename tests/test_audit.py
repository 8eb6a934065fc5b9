"""Tests for sampling, the error bound and the audit job."""

import csv
import math
from collections import Counter

import pytest
from filingtime.functions.attempts import MISSING_TAG
from filingtime.queries import audit, collection, collection_sql
from filingtime.queries.dataset import Dataset
from tests.building import (
    header_response,
    header_row,
    released_row,
    collect_sorted_rows,
    utc,
    write,
)
from tests.comparing import get_dataset_dir, to_multiset, run_sql


def test_audit_sample_is_representative_of_release(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    columns = [
        "cik",
        "accession_number",
        "source_file",
        "form",
        "predicted",
        "timestamp_provenance",
    ]
    sample_df = audit.draw_audit_sample(spark, dataset_dir)
    sample_rows = to_multiset(sample_df.select(columns))
    predictions_df = Dataset(spark, dataset_dir).prior.withColumnRenamed(
        "acceptance_datetime", "predicted"
    )
    release_rows = to_multiset(predictions_df.select(columns))
    sample_size = math.ceil(release_rows.total() / 10)
    assert sample_rows <= release_rows
    assert collect_sorted_rows(sample_df, "sample_row") == [
        (row_number,) for row_number in range(1, sample_size + 1)
    ]
    for get_feature in (
        lambda row: row[0],
        lambda row: row[-1],
        lambda row: (row[4] or "")[:4],
    ):
        sample_counts, release_counts = (
            Counter(map(get_feature, rows.elements()))
            for rows in (sample_rows, release_rows)
        )
        deviations = [
            abs(sample_counts[value] / sample_size - count / release_rows.total())
            for value, count in release_counts.items()
        ]
        assert max(deviations) < 2.5 / math.sqrt(sample_size)


def test_block_sample_is_deterministic_and_unbiased_by_block_size(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    blocks = to_multiset(run_sql(dataset_dir, collection_sql.UNRESOLVED_BLOCKS))
    sampled_blocks = to_multiset(collection.sample_blocks(spark, dataset_dir))
    assert sampled_blocks.total() == 200 and sampled_blocks <= blocks
    assert sampled_blocks == to_multiset(collection.sample_blocks(spark, dataset_dir))
    for column_index in (0, 2):
        median = sorted(block[column_index] for block in blocks)[len(blocks) // 2]
        fractions = [
            sum(block[column_index] < median for block in group) / len(group)
            for group in (sampled_blocks, blocks)
        ]
        assert fractions[0] == pytest.approx(fractions[1], abs=0.15)


@pytest.fixture
def inputs(tmp_path) -> dict:
    accessions = [
        "right",
        "wrong",
        "no tag",
        "fetched",
        "fetched",
        "retried",
        "silent",
        None,
    ]
    release_rows = [
        released_row(
            accession, utc("2025-07-01T12:00"), "live_pair", form=' "odd", form'
        )
        for accession in accessions
    ]
    cache_rows = [
        header_row("right", "2025-07-01T08:00"),
        header_row("wrong", "2025-07-01T09:00"),
        header_row("no tag", None, error=MISSING_TAG),
        header_row("fetched", None, error="TimeoutError"),
    ]
    responses = [
        header_response(0, "retried", error="TimeoutError"),
        header_response(1, "wrong", "20250701080000"),
        header_response(2, "fetched", "20250701080000"),
        header_response(3, "retried", "20250701080000"),
    ]
    return {
        "responses": write(
            tmp_path / "responses.parquet", "header_responses", responses
        ),
        "output": str(tmp_path / "audit"),
        "release": write(tmp_path / "release.parquet", "prior_release", release_rows),
        "cache": [write(tmp_path / "cache.parquet", "header_observations", cache_rows)],
        "size": len(accessions),
    }
