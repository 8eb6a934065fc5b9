"""Jobs that record a run's input manifest and detect later changes to those inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filingtime.session import run_concurrently
from filingtime.sources import files, lineage
from filingtime.sources.runs import RUN_RECORD, utc_now
from filingtime.sources.tables import (
    read_table,
    create_small_table,
    write_complete,
    write_table,
)


def record_inputs(spark: SparkSession, inputs: lineage.Inputs, output: str) -> None:
    """Write each input file's role, path, size and modification time, and the row count per role."""
    inputs = {
        role: [files.qualify_path(spark, path) for path in paths]
        for role, paths in inputs.items()
    }
    with files.staged(spark, output) as staging_dir:
        _, row_counts = run_concurrently(
            spark,
            partial(
                write_table,
                lineage.list_files(spark, inputs),
                f"{staging_dir}/inputs.parquet",
            ),
            partial(_count_input_rows, spark, inputs),
        )
        files.write_json(
            spark,
            f"{staging_dir}/{RUN_RECORD}",
            {"recorded_at": utc_now(), "inputs": inputs, "rows": row_counts},
        )


def compare_inputs(spark: SparkSession, record: str, output: str) -> DataFrame:
    """Compare each role's current inputs with the ``record`` directory written by ``record_inputs``.

    The list of changed files is written to ``output``.
    """
    run_record = files.read_json(spark, f"{record}/{RUN_RECORD}")
    manifest = read_table(
        spark, f"{record}/inputs.parquet", schema=lineage.RECORD_SCHEMA
    )
    changed_files, current_counts = run_concurrently(
        spark,
        partial(
            write_complete,
            lineage.find_changed_files(manifest, run_record["inputs"]),
            output,
        ),
        partial(_count_input_rows, spark, run_record["inputs"]),
    )
    changed_roles = {
        row["role"] for row in changed_files.select("role").distinct().collect()
    }
    rows = [
        (role, role in changed_roles, prior_count, current_counts[role])
        for role, prior_count in run_record["rows"].items()
    ]
    return create_small_table(
        spark,
        rows,
        "input_role string, changed boolean, recorded_rows bigint, current_rows bigint",
    )


def changed_input_files(spark: SparkSession, inputs: str) -> DataFrame:
    """List the files that have changed since a job wrote the ``inputs`` manifest, such as a candidate release's."""
    manifest = read_table(spark, inputs, schema=lineage.RECORD_SCHEMA)
    return lineage.find_changed_files(manifest, lineage.get_recorded_inputs(manifest))


def _count_input_rows(spark: SparkSession, inputs: lineage.Inputs) -> dict[str, int]:
    """Count rows per role from Parquet footers, so any read schema works. Missing inputs count as zero."""

    def count_rows(role: str) -> int:
        existing_paths = [
            path for path in inputs[role] if files.glob_exists(spark, path)
        ]
        return (
            spark.read.schema("any_column int")
            .parquet(*existing_paths, recursiveFileLookup=True)
            .count()
        )

    return dict(
        zip(
            inputs,
            run_concurrently(spark, *(partial(count_rows, role) for role in inputs)),
        )
    )
