"""Tests for the command-line interface."""

import pytest

from filingtime import cli
from filingtime.queries.dataset import Dataset
from filingtime.sources.runs import Run
from tests.comparing import get_dataset_dir


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"usage: filingtime {job}" in capsys.readouterr().out


def test_passes_typed_options_to_job(spark, tmp_path):
    dataset = Dataset(spark, get_dataset_dir("sf0.001"))
    paths = [
        dataset.path("prior_release"),
        dataset.path("raw_filings"),
        f"{tmp_path}/trial",
    ]
    cli.main(["sample-blocks", *paths, "--size", "3", "--since", "2000-01-01"])
    settings = Run(spark, paths[-1]).settings()
    assert (settings["sample_size"], settings["since"]) == (3, "2000-01-01")


def test_query_writes_output_and_fails_if_it_already_exists(spark, tmp_path, capsys):
    command = [
        "query",
        "header_requests",
        get_dataset_dir("sf0.001"),
        "--output",
        f"{tmp_path}/requests",
    ]
    cli.main(command)
    assert spark.read.parquet(f"{tmp_path}/requests").columns == [
        "accession_number",
        "cik",
        "source_url",
    ]
    with pytest.raises(SystemExit, match="1"):
        cli.main(command)
    assert "exists already" in capsys.readouterr().err
