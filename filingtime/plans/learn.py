"""Jobs that fit the two estimators and write their scores and held-out evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filingtime.models import clock_zone, header_availability
from filingtime.sources import files, inputs
from filingtime.sources.tables import read_table, write_table

SCORES, REPORT = "scores.parquet", "held_out.json"

log = logging.getLogger(__name__)


def learn_clock_zone(spark: SparkSession, release: str, output: str) -> DataFrame:
    """Estimate the probability that each unresolved timestamp in a release is UTC.

    Writes and returns ``scores.parquet``, and writes the held-out accuracy to ``held_out.json``.
    """
    return _write_scores(
        output,
        clock_zone.score_clock_zones(inputs.read_prior(spark, release)),
        clock_zone.held_out_accuracy,
    )


def learn_header_availability(
    spark: SparkSession, raw: str, headers: str, output: str
) -> DataFrame:
    """Estimate the probability that each filing's header lacks the acceptance tag.

    Writes and returns ``scores.parquet``, and writes the held-out error to ``held_out.json``.
    """
    snapshot = inputs.read_snapshot(spark, raw)
    attempts = inputs.read_header_log(spark, [headers])
    scores = header_availability.score_missing_tags(snapshot, attempts)
    return _write_scores(output, scores, header_availability.held_out_error)


def _write_scores(
    output: str, scores: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    spark = scores.sparkSession
    with files.staged(spark, output) as staging_dir:
        metrics = (
            evaluate(write_table(scores, f"{staging_dir}/{SCORES}")).first().asDict()
        )
        files.write_json(spark, f"{staging_dir}/{REPORT}", metrics)
    log.info("Held out: %s (%s/%s)", metrics, output, REPORT)
    return read_table(spark, f"{output}/{SCORES}", schema=scores.schema)
