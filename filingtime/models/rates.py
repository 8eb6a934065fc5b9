"""A count-based classifier that estimates outcome rates over a hierarchy of increasingly fine groups.

Fitting takes a single pass and is deterministic regardless of partitioning. The fitted model can be
inspected as a table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from filingtime.relational import lookup_join
from filingtime.sources.scratch import materialize


@dataclass(frozen=True)
class Level:
    """Features that subdivide the parent level's groups. ``inertia`` is the pseudocount given to the parent rate."""

    features: tuple[str, ...]
    inertia: float


@dataclass(frozen=True)
class NestedRates:
    """Shrinks each group's rate towards its parent's, so sparse and unseen groups get stable estimates."""

    levels: Sequence[Level]
    counts: DataFrame
    overall: float

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, levels: Sequence[Level]
    ) -> "NestedRates":
        """Fit by counting total and positive examples (boolean ``label_col``) at the finest grain."""
        features = [feature for level in levels for feature in level.features]
        counts = df.groupBy(*features).agg(
            count("*").alias("examples"), count_if(label_col).alias("hits")
        )
        counts = materialize(counts, "rates")
        overall = counts.selectExpr(
            "(coalesce(sum(hits), 0) + 0.5D) / (coalesce(sum(examples), 0) + 1)"
        ).first()[0]
        return cls(levels, counts, overall)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability, strictly between 0 and 1, as ``output_col``."""
        df = df.withColumn(output_col, lit(self.overall))
        group_cols = []
        for level in self.levels:
            group_cols += level.features
            counts = self.counts.groupBy(*group_cols).agg(
                F.sum("examples").alias("examples"), F.sum("hits").alias("hits")
            )
            df = lookup_join(df, counts, group_cols, null_safe=True)
            df = df.withColumn(
                output_col, smoothed_rate(col(output_col), level.inertia)
            ).drop("examples", "hits")
        return df


def smoothed_rate(prior_rate: Column, prior_weight: float) -> Column:
    """Return ``hits / examples``, smoothed with ``prior_weight`` pseudo-observations at ``prior_rate``."""
    return (zeroifnull("hits") + prior_rate * prior_weight) / (
        zeroifnull("examples") + prior_weight
    )


def is_held_out() -> Column:
    """Return whether a filing belongs to the test set. All rows of a filing fall in the same split."""
    return expr("right(accession_number, 1) IN ('0', '1')")
