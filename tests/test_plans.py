"""Tests for physical plan properties that results on small datasets would not reveal."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from filingtime.operators import documents, enrichment, extraction, headers, live_search
from filingtime.operators.bootstrap import with_bootstrap
from filingtime.operators.facts import build_filing_facts
from filingtime.queries import collection
from filingtime.queries.dataset import Dataset
from filingtime.relational import (
    count_copies,
    salted_join_with_counts,
    expand_copies,
    lookup_join,
    salted_join,
    with_previous,
)
from filingtime.sources import schemas
from filingtime.sources.scratch import materialize
from filingtime.sources.tables import Fingerprint, create_small_table
from tests.building import FETCHED_AT, collect_sorted_rows
from tests.comparing import get_dataset_dir


@pytest.fixture
def data(spark) -> Dataset:
    return Dataset(spark, get_dataset_dir("sf0.001"))


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


# Spark size thresholds, scaled down to match the test data.
LOW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
}


def make_skewed_dataframe(spark, hot_key: str, load: str) -> DataFrame:
    """Return 300,000 rows, a third of which share one hot key."""
    keys_df = spark.range(0, 300_000, numPartitions=32).selectExpr(
        "id", f"int(if(id % 3 = 0, {hot_key}, id)) AS key"
    )
    return keys_df.selectExpr("key", f"{load} AS load")


def get_max_partition_rows(df: DataFrame) -> int:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_reduces_skew_compared_to_plain_join(spark, hot_key):
    skewed_df = make_skewed_dataframe(spark, hot_key, load="hash(id)")
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, LOW_THRESHOLD_CONF):
        assert (
            get_max_partition_rows(skewed_df.join(counts_df, "key", "left")) > 100_000
        )
        assert get_max_partition_rows(lookup_join(skewed_df, counts_df, "key")) < 15_000


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_distributes_duplicates_below_aqe_skew_threshold(spark, hot_key):
    skewed_df = make_skewed_dataframe(spark, hot_key, load="hash(key)")
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, LOW_THRESHOLD_CONF):
        assert (
            get_max_partition_rows(lookup_join(skewed_df, counts_df, "key")) > 100_000
        )
        assert get_max_partition_rows(salted_join(skewed_df, counts_df, "key")) < 20_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_when_key_types_differ(spark, how):
    skewed_df = make_skewed_dataframe(spark, "0", load="1")
    lookup_df = spark.range(0, 300_000, 2).selectExpr("id AS key", "-id AS value")
    assert Fingerprint.of(
        salted_join(skewed_df, lookup_df, "key", how)
    ) == Fingerprint.of(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_with_counts_reduces_skew_and_matches_plain_join(spark, hot_key):
    skewed_df = make_skewed_dataframe(spark, hot_key, load="hash(key)")
    counts_df = materialize(skewed_df.dropna().groupBy("key").count(), "counts")
    with settings(spark, LOW_THRESHOLD_CONF):
        joined_df = salted_join_with_counts(skewed_df, counts_df, "key", counts_df)
        assert get_max_partition_rows(joined_df) < 20_000
    assert Fingerprint.of(joined_df) == Fingerprint.of(
        skewed_df.join(counts_df, "key", "left")
    )


def test_expand_copies_restores_duplicates_in_chunks(spark):
    df = spark.range(1_000_003).selectExpr("if(id < 3, id, NULL) AS value")
    expanded_df = expand_copies(count_copies(df))
    assert Fingerprint.of(expanded_df.drop("copy")) == Fingerprint.of(df)
    assert expanded_df.distinct().count() == 1_000_003


def test_filing_facts_use_single_shuffle_after_partial_aggregation(data, explain):
    plan = explain(
        with_bootstrap(
            build_filing_facts(data.raw, data.prior, data.live, data.headers)
        )
    )
    assert plan.count("Exchange") == 1
    assert re.findall(r"\w*Aggregate|\w*Join|Window", plan) == [
        "HashAggregate",
        "HashAggregate",
    ]
    assert "primary_doc_description" not in plan


def test_filing_facts_codegen_stays_below_jit_method_size_limit(spark, data, explain):
    """The JVM does not JIT-compile methods larger than 8000 bytes."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = explain(
            with_bootstrap(
                build_filing_facts(data.raw, data.prior, data.live, data.headers)
            ),
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize("table", ["tickers", "addresses", "former_names", "companies"])
def test_filing_arrays_are_parsed_once_and_never_in_a_filter(data, explain, table):
    plan = explain(getattr(extraction, table)(data.documents))
    assert plan.count("StructField(tickers") == 1
    assert not re.search(r"Filter.*from_json|Exchange|Python|Arrow", plan)


def test_cutoff_and_provenance_filters_are_pushed_down(spark, data, explain):
    plan = explain(collection.unresolved_blocks(spark, data.folder), "formatted")
    pushed_filters = " ".join(re.findall(r"PushedFilters.*", plan))
    assert (
        "GreaterThanOrEqual(acceptance_datetime" in pushed_filters
        and "In(timestamp_provenance" in pushed_filters
    )


def test_attempt_limit_applies_before_shuffle_and_prunes_body_column(data, explain):
    plan = explain(
        headers.get_earliest_responses(
            headers.targets(data.header_queue), data.header_responses, 2
        )
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan) and "body" not in plan


def test_non_target_responses_are_filtered_before_ranking(spark, data, explain):
    targets_df = headers.targets(data.header_queue)
    empty_log_df = create_small_table(
        spark, [], schemas.to_ddl(headers.ATTEMPT_LOG_SCHEMA)
    )
    unlogged_df = headers.find_unlogged_responses(
        targets_df, data.header_responses, empty_log_df
    )
    after_join, before_join = explain(
        headers.get_earliest_responses(targets_df, unlogged_df, 2)
    ).split("LeftSemi, BuildRight")
    assert "WindowGroupLimit" in after_join and "Window" not in before_join


def test_only_selected_responses_are_ranked_and_parsed(spark, data, explain):
    """Plans print in reverse execution order, so operators listed above the join run after it."""
    empty_log_df = create_small_table(
        spark, [], schemas.to_ddl(headers.ATTEMPT_LOG_SCHEMA)
    )
    attempts_df = headers.build_next_attempts(
        headers.targets(data.header_queue),
        data.header_responses,
        empty_log_df,
        lit("x"),
    )
    selected_ids_df = materialize(
        live_search.select_response_per_url(data.live_responses).select("response_id"),
        "ids",
    )
    for parsed_df in (
        attempts_df,
        live_search.parse_selected_responses(data.live_responses, selected_ids_df),
    ):
        after_join, before_join = explain(parsed_df).split("BroadcastHashJoin")
        assert re.search("sha2|from_json", after_join) and not re.search(
            "sha2|from_json|Window|hashpartitioning", before_join
        )


def test_explode_of_widely_referenced_member_is_balanced_across_partitions(spark):
    history_id_sql = "if(id % 3 = 0, 0, id)"
    primary_df = spark.range(3000).selectExpr(
        "concat('CIK', id, '.json') AS member_name",
        f"""to_json(named_struct('cik', id, 'filings', named_struct('recent', map('form', array('4')),
            'files', array(map('name', concat('CIK', {history_id_sql}, '-submissions-1.json')))))) AS body""",
    )
    history_df = spark.range(3000).selectExpr(
        "concat('CIK', id, '-submissions-1.json') AS member_name",
        "to_json(map('size', sequence(1, 100))) AS body",
    )
    documents_df = materialize(
        documents.parse_members(primary_df.union(history_df)), "documents"
    )
    with settings(spark, LOW_THRESHOLD_CONF):
        linked_df = documents.get_linked_filing_sources(
            documents.extract_history_links(documents_df),
            documents_df,
            "filing_arrays",
            "filing_rows",
        )
        partition_sizes = Counter(
            extraction.filings(linked_df)
            .select(spark_partition_id())
            .toArrow()[0]
            .to_pylist()
        )
    assert partition_sizes.total() == 300_000 and max(
        partition_sizes.values()
    ) < 3 * median(partition_sizes.values())


def test_open_ended_name_range_is_indexed_only_for_years_with_filings(spark):
    schema = "cik long, former_name string, valid_from date, valid_to date"
    names_df = create_small_table(
        spark, [(1, "Old", date(2000, 1, 1), date(9999, 12, 31))], schema
    )
    years_df = create_small_table(
        spark, [(1, 1999), (1, 2005), (2, 2006)], "cik long, year int"
    )
    assert collect_sorted_rows(
        enrichment.build_name_ranges_by_year(names_df, years_df), "cik", "year"
    ) == [(1, 2005)]


def test_previous_value_is_found_within_and_across_days(spark):
    hours = [-50, 0, 1, 2, 23, 24, 100, 200, 201]
    events = [
        (key, FETCHED_AT + timedelta(hours=hour), hour)
        for key in "ab"
        for hour in hours
    ]
    result_df = with_previous(
        create_small_table(spark, events, "key string, at timestamp, value int"),
        "key",
        "at",
        "value",
    )
    expected = [(key, *pair) for key in "ab" for pair in zip(hours, [None, *hours])]
    assert collect_sorted_rows(result_df, "key", "value", "previous") == expected
