import pytest
from pyspark.sql import SparkSession

from filingtime.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import write_dataset


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session whose time zone is neither UTC nor New York and has different DST transition dates."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    """Write a dataset in which nearly every row is an edge case and return its directory."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
