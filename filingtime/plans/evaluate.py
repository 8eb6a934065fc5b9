"""Evaluate the clock-pair baseline against a corrected release."""

from pyspark.sql import DataFrame, SparkSession

from filingtime.errors import InputError
from filingtime.operators import baseline
from filingtime.sources import files, lineage
from filingtime.sources.inputs import read_release, read_snapshot
from filingtime.sources.runs import RUN_RECORD, utc_now
from filingtime.sources.tables import read_table, write_table


def evaluate_pair_baseline(
    spark: SparkSession,
    old_raw: str,
    raw: str,
    release: str,
    output: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Resolve a snapshot using only clock pairs, and summarize their agreement with a release.

    Writes the row-level ``comparison.parquet`` and ``inputs.parquet``. Rows that match zero or multiple
    release rows are excluded and counted in the run record; with ``strict`` they fail the job.
    """
    df = baseline.compare_with_release(
        read_snapshot(spark, old_raw),
        read_snapshot(spark, raw),
        read_release(spark, release),
    )
    with files.staged(spark, output) as staging_dir:
        input_files = lineage.list_files(
            spark, {"previous": [old_raw], "current": [raw], "release": [release]}
        )
        write_table(input_files, f"{staging_dir}/inputs.parquet")
        counts = (
            baseline.count_exclusions(
                write_table(df, f"{staging_dir}/comparison.parquet")
            )
            .first()
            .asDict()
        )
        if strict and counts["unmatched_rows"] + counts["ambiguous_rows"]:
            raise InputError(
                f"Not every row of {raw} has exactly one row in {release}: {counts}"
            )
        files.write_json(
            spark, f"{staging_dir}/{RUN_RECORD}", {"finished_at": utc_now(), **counts}
        )
    return baseline.summarize_agreement(
        read_table(spark, f"{output}/comparison.parquet", schema=df.schema)
    )
