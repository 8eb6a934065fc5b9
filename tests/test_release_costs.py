"""Performance regression tests for the correction job, where any overhead applies to every filing in every release."""

import pyarrow.parquet as pq
import pytest

from filingtime.operators import evidence
from filingtime.plans.correct import process_release
from filingtime.queries.dataset import Dataset
from filingtime.session import hash_joins
from filingtime.sources.scratch import materialize
from filingtime.sources.tables import write_table
from tests.building import raw_row, write_dataset

HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@pytest.fixture
def untuned(spark):
    """Yield the session with the hash join threshold unset, simulating an externally created session."""
    original_threshold = spark.conf.get(HASH_JOIN_LIMIT)
    spark.conf.unset(HASH_JOIN_LIMIT)
    yield spark
    spark.conf.set(HASH_JOIN_LIMIT, original_threshold)


def test_correction_uses_hash_joins_and_hash_aggregates_in_untuned_session(
    untuned, tmp_path, monkeypatch, capsys
):
    observed_thresholds = set()

    def spy_materialize(df, purpose):
        observed_thresholds.add(untuned.conf.get(HASH_JOIN_LIMIT, None))
        df.explain()
        return materialize(df, purpose)

    monkeypatch.setattr(evidence, "materialize", spy_materialize)
    dataset = Dataset(
        untuned,
        write_dataset(tmp_path, raw_filings=[raw_row("a", "2025-07-01T12:00:00")]),
    )
    process_release(
        untuned,
        dataset.path("raw_filings"),
        dataset.path("prior_release"),
        str(tmp_path / "candidate"),
    )
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "SortAggregate" not in plans
    assert (
        observed_thresholds == {"64m"}
        and untuned.conf.get(HASH_JOIN_LIMIT, None) is None
    )


def test_hash_joins_preserves_existing_session_threshold(untuned):
    untuned.conf.set(HASH_JOIN_LIMIT, "0")
    with hash_joins(untuned):
        assert untuned.conf.get(HASH_JOIN_LIMIT) == "0"
    assert untuned.conf.get(HASH_JOIN_LIMIT) == "0"


def test_dictionary_encoding_is_disabled_for_accession_and_instant_columns(
    spark, tmp_path
):
    df = spark.range(0, 100, numPartitions=1).selectExpr(
        "'a' AS accession_number", "timestamp_seconds(0) AS instant", "'10-K' AS form"
    )
    write_table(df, str(tmp_path / "table"))
    row_group = pq.read_metadata(next(tmp_path.glob("table/*.parquet"))).row_group(0)
    assert [row_group.column(index).has_dictionary_page for index in range(3)] == [
        False,
        False,
        True,
    ]
