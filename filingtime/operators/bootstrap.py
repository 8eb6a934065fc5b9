"""Bootstrap timestamps from the previous release to avoid collecting their evidence again.

A prior timestamp is reused if all supported rows in the release agree on it, every new clock value
matches it in UTC or Eastern time, and no clock pair conflicts with it. Filings without a prior
timestamp may still be resolved from a clock pair.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    split,
    when,
)

from filingtime.functions import clock_summary, labels
from filingtime.functions.clocks import utc_clock
from filingtime.operators.facts import with_clock_readings
from filingtime.relational import keep, salted_join, union_by_name
from filingtime.sources.schemas import ROW_KEY_COLUMNS

# Maps each reason for rejecting a prior timestamp to its SQL predicate.
_REJECTION_RULES = {
    "conflicting_prior_instants": "has_prior AND prior_instant IS NULL",
    "current_clock_matches_neither_timezone": "prior_instant IS NOT NULL AND NOT clocks_show_prior",
    "prior_conflicts_with_duplicate_pair": "prior_instant <> cross_pair",
    "prior_conflicts_with_snapshot_pair": "prior_instant <> snapshot_pair",
}

_EVIDENCE_TYPE_SQL = """CASE
    WHEN bootstrap_instant IS NULL THEN NULL
    WHEN has_prior THEN if(coalesce(snapshot_pair, cross_pair) IS NULL, 'prior_only', 'prior_and_pair')
    WHEN snapshot_pair IS NOT NULL THEN if(cross_pair IS NULL, 'snapshot_pair', 'snapshot_and_cross_cik_pair')
    ELSE 'cross_cik_pair' END"""


def with_bootstrap(facts: DataFrame) -> DataFrame:
    """Add timestamps from the previous release and clock pairs to the output of ``build_filing_facts``.

    ``has_prior`` flags snapshot filings with supported prior rows. ``rejected`` flags those whose
    prior timestamp is not reused, with one boolean column per reason. Non-rejected filings with a
    prior timestamp or a clock pair get ``bootstrap_instant`` and ``bootstrap_label``.
    """
    has_prior = "raw_rows > 0 AND prior_rank IS NOT NULL"
    prior_instant_sql = f"if({has_prior} AND NOT prior_has_null AND prior_first = prior_last, prior_first, NULL)"
    label = (
        when(col("has_prior"), labels.label_from_rank(col("prior_rank")))
        .when(isnotnull("snapshot_pair"), "snapshot_pair")
        .when(isnotnull("cross_pair"), "cross_cik_pair")
    )
    instant = coalesce("prior_instant", "snapshot_pair", "cross_pair")
    is_accepted = ~col("rejected")
    return (
        facts.selectExpr(
            "*", f"{has_prior} AS has_prior", f"{prior_instant_sql} AS prior_instant"
        )
        .withColumn("clocks_show_prior", _clocks_match_prior())
        .selectExpr(
            "*",
            *(
                f"({predicate}) IS TRUE AS {reason}"
                for reason, predicate in _REJECTION_RULES.items()
            ),
        )
        .withColumn("rejected", expr(" OR ".join(_REJECTION_RULES)))
        .withColumns(
            {
                "bootstrap_instant": when(is_accepted, instant),
                "bootstrap_label": when(is_accepted, label),
            }
        )
        .drop("prior_instant", "clocks_show_prior", "raw_clocks", "earlier_clocks")
    )


def overrides(facts: DataFrame) -> DataFrame:
    """Return the timestamp, evidence type and provenance of each filing resolved by ``with_bootstrap``."""
    return keep(facts, "bootstrap_instant IS NOT NULL").selectExpr(
        "accession_number",
        "bootstrap_instant AS corrected_instant",
        f"{_EVIDENCE_TYPE_SQL} AS evidence",
        "bootstrap_label AS provenance",
    )


def rejections(facts: DataFrame) -> DataFrame:
    """Return one row per filing and reason for rejecting its prior timestamp."""
    return keep(facts, "rejected").select(
        "accession_number", explode(split(_rejection_reasons(), ",")).alias("reason")
    )


def get_prior_evidence(prior: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the previous release's rows for filings still in the snapshot, with a ``supported`` flag."""
    return salted_join(
        prior, _distinct_accessions(raw), "accession_number", "left_semi"
    ).select(
        "accession_number",
        col("acceptance_datetime").alias("corrected_instant"),
        col("timestamp_provenance").alias("provenance"),
        col("timestamp_reference_id").alias("reference_id"),
        labels.is_supported().alias("supported"),
    )


def get_prior_clock_sets(prior: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconstruct the previous snapshot's clock values from its release and summarize them per filing."""
    prior_clocks = (
        prior.filter(labels.has_source_clock())
        .select("accession_number", utc_clock(labels.source_reading()).alias("clock"))
        .groupBy("accession_number")
        .agg(
            count_distinct("clock").alias("clock_count"),
            F.min("clock").alias("first_clock"),
            F.max("clock").alias("last_clock"),
            count_if(isnull("clock")).alias("invalid_rows"),
        )
    )
    return prior_clocks.join(_distinct_accessions(raw), "accession_number", "left_semi")


def prior_consensus(prior: DataFrame, raw: DataFrame) -> DataFrame:
    """Aggregate the previous release's supported rows for each filing still in the snapshot."""
    consensus = _aggregate_consensus(prior).join(
        _distinct_accessions(raw), "accession_number", "left_semi"
    )
    return consensus.withColumn(
        "unanimous", expr("instant_count = 1 AND invalid_rows = 0")
    )


def rejected_priors(facts: DataFrame, prior: DataFrame) -> DataFrame:
    """Aggregate the previous release's supported rows for each rejected filing, with the rejection reasons."""
    rejected = keep(facts, "rejected").select(
        "accession_number", _rejection_reasons().alias("reasons")
    )
    rejected_rows = salted_join(prior, rejected, "accession_number", "inner")
    return _aggregate_consensus(rejected_rows, "reasons")


def prior_clock_checks(raw: DataFrame, prior: DataFrame) -> DataFrame:
    """Compare each snapshot row's clock, read as UTC and as Eastern, with its prior timestamp.

    Rows without a unanimous prior timestamp are excluded.
    """
    prior_instants = (
        prior.filter(labels.is_supported() & isnotnull("accession_number"))
        .groupBy("accession_number")
        .agg(_unanimous_instant().alias("prior_instant"))
        .filter("prior_instant IS NOT NULL")
    )
    return with_clock_readings(
        salted_join(raw, prior_instants, "accession_number", "inner"),
        "acceptance_datetime",
    ).select(
        *ROW_KEY_COLUMNS,
        utc_clock("utc_reading").alias("raw_clock"),
        "prior_instant",
        expr("utc_reading <=> prior_instant AS utc_matches"),
        expr("eastern_reading <=> prior_instant AS eastern_matches"),
    )


def prior_comparison(raw: DataFrame, prior: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each snapshot row with its prospective timestamp and the previous release's timestamp."""
    reference = (
        prior.filter("accession_number IS NOT NULL")
        .groupBy("accession_number")
        .agg(
            _unanimous_instant().alias("reference_instant"),
            array_join(sort_array(collect_set("timestamp_provenance")), ", ").alias(
                "reference_provenance"
            ),
            lit(True).alias("reference_found"),
        )
    )
    per_filing = overrides(facts).join(reference, "accession_number", "full")
    return with_clock_readings(
        salted_join(raw, per_filing, "accession_number"), "acceptance_datetime"
    ).select(
        *ROW_KEY_COLUMNS,
        utc_clock("utc_reading").alias("raw_clock"),
        "evidence",
        "corrected_instant",
        "provenance",
        coalesce("corrected_instant", "eastern_reading").alias("prospective_instant"),
        isnotnull("reference_found").alias("reference_found"),
        "reference_instant",
        "reference_provenance",
    )


def count_evidence(facts: DataFrame, prior: DataFrame, raw: DataFrame) -> DataFrame:
    """Count overrides by evidence type, rejections by reason, and prior rows by provenance."""
    outcomes = facts.select(
        expr("if(rejected, 'rejections', 'overrides') AS report"),
        explode(
            split(
                when(col("rejected"), _rejection_reasons()).otherwise(
                    expr(_EVIDENCE_TYPE_SQL)
                ),
                ",",
            )
        ).alias("label"),
    )
    prior_rows = get_prior_evidence(prior, raw).selectExpr(
        "'prior_rows' AS report", "provenance AS label", "supported"
    )
    return (
        union_by_name([outcomes, prior_rows])
        .groupBy("report", "label", "supported")
        .agg(count("*").alias("tally"))
    )


@cache
def _clocks_match_prior() -> Column:
    return clock_summary.all_match_instant(col("raw_clocks"), col("prior_instant"))


@cache
def _rejection_reasons() -> Column:
    """Return a facts row's rejection reasons as a sorted, comma-separated string."""
    return concat_ws(
        ",", *(when(col(reason), reason) for reason in sorted(_REJECTION_RULES))
    )


def _aggregate_consensus(
    release_rows: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Aggregate the supported rows in ``release_rows`` by filing.

    Labels are combined in a bitmask, and the reference ID is almost always the accession number, so
    most rows avoid ``collect_set``. Only IDs that differ from the accession number are collected.
    """
    accession = col("accession_number")
    reference_id = col("timestamp_reference_id")
    aggregated = (
        release_rows.filter(labels.is_supported())
        .groupBy(accession, *extra_group_columns)
        .agg(
            F.min("acceptance_datetime").alias("corrected_instant"),
            count_distinct("acceptance_datetime").alias("instant_count"),
            count_if(isnull("acceptance_datetime")).alias("invalid_rows"),
            F.min(labels.label_rank()).alias("rank"),
            bit_or(labels.label_bit()).alias("label_bits"),
            bool_or(reference_id == accession).alias("has_own_id"),
        )
    )
    other_ids = (
        release_rows.filter(labels.is_supported() & (reference_id != accession))
        .groupBy(accession)
        .agg(collect_set(reference_id).alias("other_ids"))
    )
    reference_ids_sql = "if(has_own_id, array_append(coalesce(other_ids, array()), accession_number), other_ids)"
    return aggregated.join(other_ids, "accession_number", "left").select(
        "accession_number",
        "corrected_instant",
        "instant_count",
        "invalid_rows",
        labels.label_from_rank(col("rank")).alias("provenance"),
        labels.labels_from_bitmask(col("label_bits")).alias("inherited_provenances"),
        array_join(sort_array(expr(reference_ids_sql)), ",").alias(
            "inherited_reference_ids"
        ),
        *extra_group_columns,
    )


def _unanimous_instant() -> Column:
    return expr(
        """CASE WHEN count(acceptance_datetime) = count(*) AND min(acceptance_datetime) = max(acceptance_datetime)
           THEN min(acceptance_datetime) END"""
    )


def _distinct_accessions(raw: DataFrame) -> DataFrame:
    return raw.select("accession_number").distinct()
