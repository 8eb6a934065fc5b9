"""Resolve one instant per filing from claims ranked by source priority.

Headers take precedence over clock pairs and carried-over instants, followed by new inference. Only
the highest-priority claims are used, and if they conflict the filing stays unresolved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, explode, expr, lit, when

from filingtime.operators.facts import consensus_instant, get_header_instants
from filingtime.relational import keep, union_by_name

# Claim priority by source; higher values take precedence.
HEADER_PRIORITY = 40
PAIR_PRIORITY = 30
INFERENCE_PRIORITY = 10

_CLAIM_COLUMNS = ("accession_number", "corrected_instant")
_ROW_COUNT_COLUMNS = ("raw_rows", "timed_rows")


def ledger(facts: DataFrame, inferences: DataFrame, headers: DataFrame) -> DataFrame:
    """Return all claims for each filing's instant, with their provenance and priority."""
    carried_or_paired = facts.selectExpr(
        "accession_number",
        f"""stack(2,
            bootstrap_instant, bootstrap_label, if(bootstrap_label = 'sgml', {HEADER_PRIORITY}, {PAIR_PRIORITY}),
            live_pair, 'live_pair', {PAIR_PRIORITY}
        ) AS (corrected_instant, provenance, priority)""",
    )
    inferred_claims = inferences.filter("NOT vetoed").selectExpr(
        *_CLAIM_COLUMNS,
        "'live_file_inferred' AS provenance",
        f"{INFERENCE_PRIORITY} AS priority",
    )
    header_claims = get_header_instants(headers).selectExpr(
        "accession_number",
        "header_instant AS corrected_instant",
        "'sgml' AS provenance",
        f"{HEADER_PRIORITY} AS priority",
    )
    return union_by_name(
        [
            carried_or_paired.filter("corrected_instant IS NOT NULL"),
            inferred_claims,
            header_claims,
        ]
    )


def resolve_filings(facts: DataFrame, inferences: DataFrame) -> DataFrame:
    """Return the instant, provenance and snapshot row counts of each resolved filing.

    Equivalent to ranking the ``ledger``, but avoids a shuffle: all claims except inference are already
    in one row of ``facts``, and inference applies only to filings with no other claim. Priority ties
    use the provenance label that sorts first alphabetically.
    """
    inherited_header = expr("if(bootstrap_label = 'sgml', bootstrap_instant, NULL)")
    has_header = coalesce(inherited_header, "header_first").isNotNull()
    direct_claims = facts.select(
        "accession_number",
        when(
            has_header,
            consensus_instant(inherited_header, "header_first", "header_last"),
        )
        .otherwise(consensus_instant("bootstrap_instant", "live_pair"))
        .alias("corrected_instant"),
        when(has_header, "sgml")
        .otherwise(
            expr("least(bootstrap_label, if(live_pair IS NULL, NULL, 'live_pair'))")
        )
        .alias("provenance"),
        *_ROW_COUNT_COLUMNS,
    )
    inferred_claims = inferences.filter("NOT vetoed AND NOT has_claim").selectExpr(
        *_CLAIM_COLUMNS, "'live_file_inferred' AS provenance", *_ROW_COUNT_COLUMNS
    )
    return direct_claims.filter("corrected_instant IS NOT NULL").unionByName(
        inferred_claims
    )


def disagreements(facts: DataFrame, headers: DataFrame) -> DataFrame:
    """Return filings with conflicting instants across claims of any priority.

    Inference is excluded, since it is vetoed wherever it would introduce a conflicting instant.
    """
    claim_columns_sql = "bootstrap_instant, live_pair, header_first, header_last"
    conflicts = keep(
        facts, f"least({claim_columns_sql}) < greatest({claim_columns_sql})"
    ).selectExpr(
        "accession_number", "explode(array(bootstrap_instant, live_pair)) AS instant"
    )
    return (
        conflicts.unionByName(
            get_header_instants(headers).withColumnRenamed("header_instant", "instant")
        )
        .groupBy("accession_number")
        .agg(
            count_distinct("instant").alias("instant_count"),
            F.min("instant").alias("least_instant"),
            F.max("instant").alias("greatest_instant"),
        )
        .filter("instant_count > 1")
    )


def coverage(raw: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Count the snapshot rows that have a resolved instant after each stage.

    ``stages`` maps each stage to the filings it resolves, with their ``raw_rows`` and ``timed_rows``, so the
    snapshot is only counted, not joined. ``blocking_rows`` have timestamp text but no resolved instant.
    """
    totals = raw.selectExpr(
        "count(*) AS all_rows", "count_if(acceptance_datetime <> '') AS all_timed"
    )
    stage_counts = [totals.withColumn("stage", explode(lit(list(stages))))]
    stage_counts += [
        resolved.select(lit(stage).alias("stage"), *_ROW_COUNT_COLUMNS)
        for stage, resolved in stages.items()
    ]
    return (
        union_by_name(stage_counts)
        .fillna(0)
        .groupBy("stage")
        .agg(
            expr("sum(all_rows) AS row_count"),
            expr("sum(raw_rows) AS supported_rows"),
            expr("sum(all_rows - raw_rows) AS unresolved_rows"),
            expr("sum(all_timed - timed_rows) AS blocking_rows"),
        )
        .withColumn("strict_passes", expr("blocking_rows = 0"))
    )
