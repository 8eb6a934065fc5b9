"""Model predictions used to prioritize evidence collection."""

from pyspark.sql import DataFrame, SparkSession

from filingtime.models import convention_shifts
from filingtime.plans import learn
from filingtime.queries.dataset import Dataset


def learn_clock_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each unresolved or holdout timestamp is UTC, and write the holdout accuracy."""
    data = Dataset(spark, folder)
    return learn.learn_clock_zone(
        spark, data.path("prior_release"), data.output("zone-model")
    )


def learn_header_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each filing's header lacks the acceptance tag, and write the holdout error."""
    data = Dataset(spark, folder)
    raw_path = data.path("raw_filings")
    headers_path = data.path("header_observations")
    return learn.learn_header_availability(
        spark, raw_path, headers_path, data.output("tag-model")
    )


def detect_convention_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the dates on which a company's timestamps appear to change time zone."""
    return convention_shifts.convention_shifts(Dataset(spark, folder).raw)
