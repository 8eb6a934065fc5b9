"""Data quality checks for archive content that extraction would miss or silently drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, map_filter, min_by, when

from filingtime.functions.lenient import try_cast_text
from filingtime.operators.documents import get_filing_sources, filter_valid_primaries
from filingtime.operators.extraction import explode_filing_values
from filingtime.relational import union_by_name
from filingtime.sources.schemas import FILING_FIELDS
from filingtime.sources.tables import create_small_table

TYPED_KEYS = {
    key: data_type
    for key, (_, data_type) in FILING_FIELDS.items()
    if data_type != "string"
}


def reconcile_history(documents: DataFrame) -> DataFrame:
    """Reconcile the history members listed by companies against those present in the archive."""
    listed = (
        filter_valid_primaries(documents)
        .selectExpr(
            "member_name AS primary_name", "posexplode(history_refs) AS (position, ref)"
        )
        .select(
            "primary_name",
            "position",
            col("ref")["name"].alias("history_name"),
            try_cast_text(col("ref")["filingCount"], "bigint").alias("listed_count"),
        )
        .filter("history_name IS NOT NULL")
        .groupBy("primary_name", "history_name")
        .agg(min_by("listed_count", "position").alias("listed_count"))
    )
    actual = documents.selectExpr(
        "member_name AS history_name", "kind", "filing_rows AS actual_count"
    )
    status = expr(
        """CASE WHEN primary_name IS NULL THEN 'unlisted' WHEN kind IS NULL THEN 'absent'
           WHEN actual_count IS NULL THEN 'faulty' WHEN listed_count = actual_count THEN 'ok'
           ELSE 'count_differs' END"""
    )
    # Use a left join plus an anti join, because Spark cannot split a skewed key in a full outer join.
    unlisted = actual.filter("kind = 'history'").join(
        listed.select("history_name").distinct(), "history_name", "anti"
    )
    return (
        listed.join(actual, "history_name", "left")
        .unionByName(unlisted, allowMissingColumns=True)
        .select(
            "primary_name",
            "history_name",
            "listed_count",
            "actual_count",
            status.alias("status"),
        )
    )


def typed_arrays() -> Column:
    """Filter a document's ``filing_arrays`` to the keys that ``count_cast_outcomes`` reads."""
    return map_filter("filing_arrays", lambda key, _: key.isin(*TYPED_KEYS)).alias(
        "filing_arrays"
    )


def count_cast_outcomes(documents: DataFrame) -> DataFrame:
    """Count blank values, successful casts and failed casts for each typed filing field.

    The cast outcome (``fate``) is an empty string on success, null for a blank, and otherwise the original text.
    Nearly all rows share a few outcome combinations, so they are aggregated before unpivoting.
    """
    outcomes = []
    for index, (key, data_type) in enumerate(TYPED_KEYS.items()):
        text = col(f"value_{index}")
        outcomes.append(
            when(try_cast_text(text, data_type).isNotNull(), "")
            .when(text != "", text)
            .alias(key)
        )
    outcome_counts = (
        explode_filing_values(
            get_filing_sources(documents, "filing_arrays", "filing_rows"),
            list(TYPED_KEYS),
        )
        .groupBy(*outcomes)
        .agg(count("*").alias("rows"))
    )
    # Add a zero-count row so that every field appears even for an empty archive.
    return (
        union_by_name(
            [
                outcome_counts,
                create_small_table(documents.sparkSession, [(0,)], "rows bigint"),
            ]
        )
        .unpivot("rows", list(TYPED_KEYS), "field", "fate")
        .groupBy("field")
        .agg(
            expr("sum(if(fate IS NULL, rows, 0)) AS blank_values"),
            expr("sum(if(fate = '', rows, 0)) AS typed_values"),
            expr("sum(if(fate <> '', rows, 0)) AS lost_values"),
            expr("min(nullif(fate, '')) AS least_lost"),
        )
    )
