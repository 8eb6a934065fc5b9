"""Build the follow-up queue of filings that can only be resolved by fetching their headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from filingtime.operators import resolution
from filingtime.operators.evidence import Evidence
from filingtime.operators.inference import VERSION_COLUMNS
from filingtime.relational import lookup_join, union_by_name

FOLLOWUP_REASONS = (
    "missing_live_match",
    "conflicting_evidence",
    "contradicted_version",
)


def build_followup_queue(evidence: Evidence, block_attempts: DataFrame) -> DataFrame:
    """Return unresolved snapshot filings matching any of ``FOLLOWUP_REASONS``, with minimum CIK and row count.

    ``missing_live_match``
        One of the filing's blocks was requested, but the live service never returned the filing.
    ``conflicting_evidence``
        The filing was rejected, vetoed or assigned multiple instants.
    ``contradicted_version``
        A version containing the filing has anchors or headers, but no time zone fits all of them.
    """
    requested = union_by_name(
        [
            block_attempts.selectExpr("block_name AS source_file"),
            evidence.live.select("source_file"),
        ]
    )
    block_filings = (
        evidence.raw.filter("accession_number IS NOT NULL")
        .groupBy("accession_number", "source_file")
        .agg(F.min("cik").cast("bigint").alias("cik"), count("*").alias("row_count"))
    )
    evaluated = evidence.sightings.filter(
        "anchor_instant IS NOT NULL OR header_first IS NOT NULL"
    ).select(*VERSION_COLUMNS)
    contradicted = lookup_join(
        evaluated.distinct(),
        evidence.rules,
        VERSION_COLUMNS,
        "left_anti",
        null_safe=True,
    )
    flag_sources = [
        ("resolved", evidence.resolved),
        ("seen", evidence.facts.filter("seen_live")),
        ("conflicting", evidence.facts.filter("rejected")),
        ("conflicting", evidence.weighed.filter("vetoed")),
        ("conflicting", resolution.disagreements(evidence.facts, evidence.headers)),
        (
            "contradicted",
            lookup_join(
                evidence.sightings,
                contradicted,
                VERSION_COLUMNS,
                "left_semi",
                null_safe=True,
            ),
        ),
    ]
    flagged_dfs = [
        lookup_join(
            block_filings,
            requested.distinct().withColumn("asked", lit(True)),
            "source_file",
        ),
        *(
            filings.select("accession_number", lit(True).alias(flag))
            for flag, filings in flag_sources
        ),
    ]
    return (
        union_by_name(flagged_dfs)
        .groupBy("accession_number")
        .agg(
            F.min("cik").alias("cik"),
            F.sum("row_count").alias("row_count"),
            expr("count(asked) > 0 AND count(seen) = 0 AS missing_live_match"),
            expr("count(conflicting) > 0 AS conflicting_evidence"),
            expr("count(contradicted) > 0 AS contradicted_version"),
            expr("count(resolved) > 0 AS resolved"),
        )
        .filter(f"row_count > 0 AND NOT resolved AND ({' OR '.join(FOLLOWUP_REASONS)})")
        .drop("resolved")
    )
