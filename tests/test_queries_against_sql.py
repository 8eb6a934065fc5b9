"""Check that every deterministic query exactly matches its reference SQL."""

import importlib
import importlib.util

import pytest

from filingtime.queries.catalog import get_all_queries
from tests.building import write_dataset
from tests.comparing import assert_same_table, get_dataset_dir, run_sql


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return getattr(
        importlib.util.find_spec(module_name) and importlib.import_module(module_name),
        query.__name__.upper(),
        None,
    )


QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in get_all_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_shared_tables(spark, query):
    dataset_dir = get_dataset_dir("sf0.01")
    expected = run_sql(dataset_dir, get_reference_sql(query))
    assert expected.num_rows > 0
    assert_same_table(query(spark, dataset_dir), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_folder, query):
    expected = run_sql(awkward_folder, get_reference_sql(query))
    assert expected.num_rows > 0
    assert_same_table(query(spark, awkward_folder), expected)


@pytest.mark.parametrize(
    "name", ["update_release_cycle", "coverage_summary", "audit_release"]
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    query = get_all_queries()[name]
    dataset_dir = write_dataset(tmp_path)
    assert_same_table(
        query(spark, dataset_dir), run_sql(dataset_dir, get_reference_sql(query))
    )
