"""Predict which headers lack the acceptance tag, to prioritize requests likely to yield evidence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, isnull, when

from filingtime.functions.attempts import is_conclusive, is_valid_header
from filingtime.functions.clocks import is_midnight, parse_clock
from filingtime.models.rates import Level, NestedRates, is_held_out
from filingtime.relational import union_by_name
from filingtime.sources.scratch import materialize

# The tag was phased in over several years. Filings without it often have a placeholder time as well.
_LEVELS = (
    Level(("era",), inertia=1),
    Level(("year",), inertia=1),
    Level(("quarter", "at_midnight"), inertia=20),
)


def score_missing_tags(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each snapshot filing's missing-tag probability ``p_missing``, with the true label where known."""
    snapshot_rows = raw.select(
        "accession_number",
        "filing_date",
        is_midnight(parse_clock("acceptance_datetime"))
        .eqNullSafe(True)
        .alias("at_midnight"),
    )
    labels = headers.filter(is_conclusive()).select(
        "accession_number", (~is_valid_header()).alias("missing")
    )
    split = (
        when(isnull("actual_missing"), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    filings = (
        union_by_name([snapshot_rows, labels])
        .filter("accession_number IS NOT NULL")
        .groupBy("accession_number")
        .agg(
            F.min("filing_date").alias("filed"),
            bool_or("at_midnight").alias("at_midnight"),
            bool_and("missing").alias("actual_missing"),
        )
        .filter("at_midnight IS NOT NULL")
        .withColumn("split", split)
        .selectExpr(
            "* EXCEPT (filed)",
            "year(filed) div 4 AS era",
            "year(filed) AS year",
            "quarter(filed) AS quarter",
        )
    )
    filings = materialize(filings, "filings")
    model = NestedRates.fit(
        filings.filter("split = 'train'"), "actual_missing", _LEVELS
    )
    return model.predict(filings, "p_missing").select(
        "accession_number", "split", "actual_missing", "p_missing"
    )


def held_out_error(scores: DataFrame) -> DataFrame:
    """Return a single row with the test set's filing count and mean squared error (Brier score)."""
    return scores.filter("split = 'test'").selectExpr(
        "count(*) AS test_accessions",
        "avg(pow(p_missing - int(actual_missing), 2)) AS mean_squared_error",
    )
