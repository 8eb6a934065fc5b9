"""Classify source clocks as UTC or New York time, using resolved filings as training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, hour, lit, when

from filingtime.functions import labels
from filingtime.functions.clocks import is_daylight_time, utc_clock
from filingtime.models.rates import Level, NestedRates, is_held_out, smoothed_rate
from filingtime.operators.profiles import AFTER_HOURS_FORM
from filingtime.relational import salted_join
from filingtime.sources.schemas import ROW_KEY_COLUMNS
from filingtime.sources.scratch import materialize

_LEVELS = (
    Level(("hour",), inertia=1),
    Level(
        ("daylight", "on_the_hour", "after_hours_form", "days_after_filing"), inertia=5
    ),
)

# Bounds correlations and probabilities away from 0 and 1 to avoid division by zero.
_EPSILON = 1e-6


def score_clock_zones(release: DataFrame) -> DataFrame:
    """Estimate ``p_utc``, the probability that the source clock is UTC, for unresolved and held-out rows.

    Two signals are combined as independent evidence: the clock's features, and the time zone
    distribution of the training rows in the same block.
    """
    features = _build_features(release)
    training = features.filter("split = 'train'").withColumn(
        "is_utc", expr("actual = 'utc'")
    )
    clock_model = NestedRates.fit(training, "is_utc", _LEVELS)
    block_counts = training.groupBy("source_file").agg(
        count("*").alias("examples"), count_if("is_utc").alias("hits")
    )
    block_counts = materialize(block_counts, "block-zones")

    prior_rate = lit(clock_model.overall)
    block_rate = smoothed_rate(
        prior_rate, _estimate_block_prior_weight(block_counts, clock_model.overall)
    )
    odds = _odds(col("by_clock")) * _odds(block_rate) / _odds(prior_rate)
    scored = clock_model.predict(features.filter("split <> 'train'"), "by_clock")
    return (
        salted_join(scored, block_counts, "source_file", probe=release)
        .select(
            *ROW_KEY_COLUMNS,
            "source_clock",
            "split",
            "actual",
            (odds / (1 + odds)).alias("p_utc"),
        )
        .withColumn("predicted", expr("if(p_utc >= 0.5, 'utc', 'eastern')"))
    )


def held_out_accuracy(scores: DataFrame) -> DataFrame:
    """Return a single row with the test set's size and prediction accuracy."""
    held_out = scores.filter("split = 'test'")
    return held_out.selectExpr(
        "count(*) AS test_rows", "avg(int(predicted = actual)) AS accuracy"
    )


def _build_features(release: DataFrame) -> DataFrame:
    valid_rows = release.filter(labels.has_source_clock()).dropna(
        subset=["accession_number", "acceptance_datetime"]
    )
    split = (
        when(labels.is_fallback(), "unresolved")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    return (
        valid_rows.withColumn("reading", labels.source_reading())
        .withColumn("source_clock", utc_clock("reading"))
        .select(
            *ROW_KEY_COLUMNS,
            "source_clock",
            split.alias("split"),
            when(labels.is_supported(), col("timestamp_interpretation")).alias(
                "actual"
            ),
            hour("source_clock").alias("hour"),
            is_daylight_time("reading").alias("daylight"),
            expr(
                "minute(source_clock) = 0 AND second(source_clock) = 0 AS on_the_hour"
            ),
            col("form").eqNullSafe(AFTER_HOURS_FORM).alias("after_hours_form"),
            expr(
                "int(sign(datediff(date(source_clock), filing_date))) AS days_after_filing"
            ),
        )
    )


def _estimate_block_prior_weight(block_counts: DataFrame, prior_rate: float) -> float:
    """Estimate the beta-binomial prior weight for smoothing block rates, using the method of moments.

    Compares how often two rows in the same block differ in time zone with how often any two rows do.
    If blocks are uninformative, the weight becomes large enough that they no longer affect the score.
    """
    disagreement_rate = block_counts.selectExpr(
        "try_divide(sum(2D * hits * (examples - hits)), sum(double(examples) * (examples - 1)))"
    ).first()[0]
    correlation = (
        0.0
        if disagreement_rate is None
        else 1 - disagreement_rate / (2 * prior_rate * (1 - prior_rate))
    )
    return 1 / min(max(correlation, _EPSILON), 1 - _EPSILON) - 1


def _odds(probability: Column) -> Column:
    return (probability + _EPSILON) / (1 - probability + _EPSILON)
