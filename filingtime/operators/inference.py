"""Infer the time zone of each live response and use it to derive the instants of its filings.

A *version* is one live service response, identified by URL and retrieval time. It usually uses a
single time zone, which can be inferred from filings with a known instant (*anchors*). Headers are
used as a fallback for versions without anchors. An inferred instant is dropped (*vetoed*) if it
conflicts with any other evidence for the filing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from filingtime.functions import labels
from filingtime.functions.clocks import parse_utc_reading, reread_as_eastern
from filingtime.operators.bootstrap import get_prior_evidence
from filingtime.operators.facts import consensus_instant, get_header_instants
from filingtime.relational import keep, lookup_join, union_by_name

VERSION_COLUMNS = ("source_url", "retrieved_at")

# Results of comparing a wall-clock time to a known instant. Bit flags, so bit_or can aggregate them per version.
_UTC, _EASTERN, _CONTRADICTION = 1, 2, 4


def version_key() -> Column:
    """Build a non-null string key, ``version``, from the retrieval time and URL."""
    return expr(
        "concat_ws(' ', coalesce(string(unix_micros(retrieved_at)), ''), source_url) AS version"
    )


def anchor_instant() -> Column:
    """Return the consensus of a facts row's ``bootstrap_instant`` and ``live_pair``."""
    return consensus_instant("bootstrap_instant", "live_pair")


def select_anchors(facts: DataFrame) -> DataFrame:
    """Select filings whose instant is reliable enough to infer a version's time zone."""
    return keep(
        facts.select("accession_number", anchor_instant().alias("instant")),
        "instant IS NOT NULL",
    )


def get_known_instants(
    facts: DataFrame, prior: DataFrame, raw: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the distinct instants that an inference must not contradict, including rejected prior ones."""
    source_dfs = [
        facts.selectExpr(
            "accession_number",
            "explode(array(bootstrap_instant, live_pair)) AS instant",
        ),
        get_header_instants(headers).withColumnRenamed("header_instant", "instant"),
        get_prior_evidence(prior.filter(labels.is_supported()), raw).selectExpr(
            "accession_number", "corrected_instant AS instant"
        ),
    ]
    return keep(union_by_name(source_dfs), "instant IS NOT NULL").distinct()


def live_clocks(live: DataFrame) -> DataFrame:
    """Return the distinct wall-clock times per version and filing, interpreted as both UTC and Eastern."""
    return (
        live.filter("accession_number IS NOT NULL")
        .select(
            *VERSION_COLUMNS,
            "accession_number",
            parse_utc_reading("acceptance_datetime_text").alias("utc_reading"),
        )
        .distinct()
        .withColumn("eastern_reading", reread_as_eastern("utc_reading"))
    )


def sightings(live: DataFrame, facts: DataFrame) -> DataFrame:
    """Enrich each row of ``live_clocks`` with the facts for its filing.

    Known instants are reduced to their min and max, since a value equal to both equals them all.
    This avoids a downstream many-to-many join between a filing's wall-clock times and known instants.
    """
    evidence_columns = ["bootstrap_instant", "live_pair", "header_first", "header_last"]
    known_instants = [
        *evidence_columns,
        expr("if(has_prior, prior_first, NULL)"),
        expr("if(has_prior, prior_last, NULL)"),
    ]
    per_filing = facts.filter("seen_live").select(
        "accession_number",
        anchor_instant().alias("anchor_instant"),
        "header_first",
        "header_last",
        least(*known_instants).alias("known_first"),
        greatest(*known_instants).alias("known_last"),
        coalesce(*evidence_columns).isNotNull().alias("has_claim"),
        "raw_rows",
        "timed_rows",
    )
    return lookup_join(live_clocks(live), per_filing, "accession_number", "inner")


def verdict(instant_col: str) -> Column:
    """Return a bit flag for the reading that matches ``instant_col``: UTC, Eastern or neither; null for null input."""
    return expr(
        f"""CASE WHEN {instant_col} = utc_reading THEN {_UTC} WHEN {instant_col} = eastern_reading THEN {_EASTERN}
                 WHEN {instant_col} IS NOT NULL THEN {_CONTRADICTION} END"""
    )


def zone_name(zone_flags: Column) -> Column:
    """Map a bitmask to ``utc`` or ``eastern`` if only that flag is set, else ``contradiction``; null for null input."""
    return (
        when(zone_flags == _UTC, "utc")
        .when(zone_flags == _EASTERN, "eastern")
        .when(zone_flags.isNotNull(), "contradiction")
    )


def reading_in_zone() -> Column:
    """Select the UTC or Eastern reading according to the row's ``interpretation``."""
    return expr(
        "CASE interpretation WHEN 'utc' THEN utc_reading WHEN 'eastern' THEN eastern_reading END"
    )


def version_rules(observations: DataFrame) -> DataFrame:
    """Infer the time zone of each version with consistent evidence, given the output of ``sightings``.

    ``evidence_count`` is the number of supporting filings, and ``anchored`` indicates whether they
    are anchors rather than headers. Conflicting headers set different flags and so produce no rule.
    """
    per_filing = (
        observations.filter("anchor_instant IS NOT NULL OR header_first IS NOT NULL")
        .groupBy(*VERSION_COLUMNS, "accession_number")
        .agg(
            bit_or(verdict("anchor_instant")).alias("by_anchor"),
            bit_or(verdict("header_first").bitwiseOR(verdict("header_last"))).alias(
                "by_header"
            ),
        )
    )
    return (
        per_filing.groupBy(*VERSION_COLUMNS)
        .agg(
            zone_name(expr("coalesce(bit_or(by_anchor), bit_or(by_header))")).alias(
                "interpretation"
            ),
            expr(
                "coalesce(nullif(count(by_anchor), 0), count(by_header)) AS evidence_count"
            ),
            expr("count(by_anchor) > 0 AS anchored"),
        )
        .filter("interpretation <> 'contradiction'")
    )


def select_header_anchors(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Select the ``sightings`` rows with a valid header in versions that have no anchor-based rule."""
    anchored = rules.filter("anchored").select(*VERSION_COLUMNS)
    return lookup_join(
        observations.filter("header_first IS NOT NULL"),
        anchored,
        VERSION_COLUMNS,
        "left_anti",
        null_safe=True,
    )


def version_evidence(
    observations: DataFrame, rules: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the distinct time zones implied per version and filing: by anchors in pass 1, by headers in pass 2.

    Each wall-clock time is compared directly with the min and max header instants. Any instant
    between them is a third distinct value, so at least one must be a contradiction. Matches are
    found with a semi join on the value, which avoids fanning out a filing's rows by its headers.
    """
    key_columns = [*VERSION_COLUMNS, "accession_number"]
    anchor_evidence = observations.filter("anchor_instant IS NOT NULL").select(
        *key_columns,
        lit(1).alias("pass_number"),
        verdict("anchor_instant").alias("verdict"),
    )

    header_anchors = select_header_anchors(observations, rules).withColumn(
        "pass_number", lit(2)
    )
    min_max_evidence = header_anchors.select(
        *key_columns,
        "pass_number",
        explode(array(verdict("header_first"), verdict("header_last"))).alias(
            "verdict"
        ),
    )
    header_instants = get_header_instants(headers).distinct()
    with_intermediate = (
        header_instants.groupBy("accession_number")
        .count()
        .filter("count > 2")
        .select("accession_number")
    )
    candidates = header_anchors.filter("header_first < header_last").selectExpr(
        *key_columns,
        "pass_number",
        f"""stack(3, {_UTC}, utc_reading, {_EASTERN}, eastern_reading, {_CONTRADICTION}, NULL)
            AS (verdict, header_instant)""",
    )
    intermediate_evidence = lookup_join(
        candidates.filter(f"header_instant IS NOT NULL OR verdict = {_CONTRADICTION}"),
        union_by_name([header_instants, with_intermediate]),
        ("accession_number", "header_instant"),
        "left_semi",
        null_safe=True,
    )
    return (
        union_by_name([anchor_evidence, min_max_evidence, intermediate_evidence])
        .select(
            *key_columns,
            "pass_number",
            zone_name(col("verdict")).alias("interpretation"),
        )
        .distinct()
    )


def proposals(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``sightings`` rows whose version has a time zone rule, with the resulting ``instant``."""
    matched = lookup_join(
        observations,
        rules.select(*VERSION_COLUMNS, "interpretation"),
        VERSION_COLUMNS,
        "inner",
        null_safe=True,
    )
    return matched.withColumn("instant", reading_in_zone())


def evaluate_proposals(proposals_df: DataFrame) -> DataFrame:
    """Aggregate ``proposals`` to one row per filing, with its proposed instant and three veto flags."""
    return (
        proposals_df.groupBy("accession_number", "has_claim", "raw_rows", "timed_rows")
        .agg(
            F.min("instant").alias("corrected_instant"),
            F.min("source_url").alias("source_url"),
            expr("bool_or(instant IS NULL) AS has_invalid_clock"),
            expr("NOT min(instant) <=> max(instant) AS proposals_differ"),
            expr(
                "count_if(instant <> known_first OR instant <> known_last) > 0 AS contradicts_known"
            ),
        )
        .withColumn(
            "vetoed", expr("has_invalid_clock OR proposals_differ OR contradicts_known")
        )
    )


def vetoes(evaluated_proposals: DataFrame) -> DataFrame:
    """Return the filings whose proposed instant was vetoed, with the reason flags."""
    return evaluated_proposals.filter("vetoed").select(
        "accession_number", "has_invalid_clock", "proposals_differ", "contradicts_known"
    )


def inferred(evaluated_proposals: DataFrame) -> DataFrame:
    """Return the inferred instants that were not vetoed, each with its minimum source URL."""
    return evaluated_proposals.filter("NOT vetoed").select(
        "accession_number", "corrected_instant", "source_url"
    )
