"""Select filing headers to fetch so that unanchored live versions get an anchor."""

import heapq
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, expr, inline, lit, struct

from filingtime.operators import components
from filingtime.operators.inference import VERSION_COLUMNS, anchor_instant, version_key
from filingtime.relational import lookup_join
from filingtime.session import register_pickle_by_value
from filingtime.sources.scratch import GrowingTable, Workspace, materialize

# Correspondence forms, whose headers are not used as anchors.
INELIGIBLE_FORMS = ("CORRESP", "UPLOAD", "DRSLTR")

register_pickle_by_value(__name__)


def anchor_candidates(live: DataFrame, facts: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row per unanchored version and eligible filing in it, with the filing's CIK.

    A filing is eligible if it appears in the snapshot and none of its rows has a form in ``INELIGIBLE_FORMS``.
    """
    ineligible = raw.filter(col("form").isin(*INELIGIBLE_FORMS)).selectExpr(
        "accession_number", "true AS barred"
    )
    filing_flags = (
        facts.filter("seen_live")
        .join(ineligible.distinct(), "accession_number", "left")
        .select(
            "accession_number",
            "cik",
            anchor_instant().isNotNull().alias("is_anchor"),
            expr("raw_rows > 0 AND barred IS NULL AS eligible"),
        )
    )
    observations = lookup_join(
        live.select(*VERSION_COLUMNS, "accession_number").distinct(),
        filing_flags,
        "accession_number",
        "inner",
    )
    observations = materialize(observations, "sightings")
    anchored = observations.filter("is_anchor").select(*VERSION_COLUMNS).distinct()
    unanchored = lookup_join(
        observations.filter("eligible AND NOT is_anchor"),
        anchored,
        VERSION_COLUMNS,
        "left_anti",
        null_safe=True,
    )
    return unanchored.select(version_key(), "accession_number", "cik")


def select_first_and_last(candidates: DataFrame) -> DataFrame:
    """Select the min and max accession number per version; two anchors also test the version's uniformity."""
    filing = struct("accession_number", "cik")
    return (
        candidates.groupBy("version")
        .agg(array_distinct(array(F.min(filing), F.max(filing))).alias("picks"))
        .select(inline("picks"))
        .transform(_version_counts)
    )


def minimal_cover(candidates: DataFrame) -> DataFrame:
    """Compute a minimal set cover: filings that anchor every version, none of them redundant."""
    with Workspace(candidates.sparkSession) as workspace:
        candidates = workspace.store(candidates)
        selected_filings = _greedy_cover(
            workspace, candidates.select("version", "accession_number")
        )
        cover = _drop_redundant_filings(
            workspace,
            workspace.store(
                lookup_join(
                    candidates, selected_filings, "accession_number", "left_semi"
                )
            ),
        )
        return materialize(_version_counts(cover), "cover")


def _greedy_cover(workspace: Workspace, memberships: DataFrame) -> DataFrame:
    """Return the filings selected by greedy set cover, breaking ties by lowest accession number.

    Filings are ranked by gain, the number of uncovered versions they appear in. A filing that ranks
    first in all its versions is guaranteed to be selected, since competing gains can only decrease.
    All such filings are selected at once, so a few iterations give exactly the result of the
    sequential algorithm. Only chains of tied filings need more iterations, and small connected
    components of those are solved sequentially, each in its own task.

    Each iteration writes only the newly covered versions. The memberships are rewritten once half
    their versions are covered, which at most doubles their cost.
    """
    covered = GrowingTable(workspace, memberships.limit(0).withColumn("passes", lit(0)))
    checkpoint, checkpoint_iteration = memberships, 0
    uncovered_count = checkpoint_version_count = (
        memberships.select("version").distinct().count()
    )

    def get_uncovered_memberships() -> DataFrame:
        return lookup_join(
            memberships,
            covered.read().filter(col("passes") > checkpoint_iteration),
            "version",
            "left_anti",
        )

    for iteration in count(1):
        uncovered_count -= covered.append(
            _select_dominant_filings(get_uncovered_memberships()).withColumn(
                "passes", lit(iteration)
            )
        )[1]
        if not uncovered_count:
            return covered.read().select("accession_number").distinct()
        if components.is_split_due(iteration):
            new_checkpoint = components.split_small_components(
                workspace, get_uncovered_memberships()
            )
            small_components = new_checkpoint.filter("is_small").groupBy("component")
            picks = small_components.applyInArrow(
                _cover_component, "accession_number string"
            )
            covered.append(
                covered.read().limit(0).unionByName(picks, allowMissingColumns=True)
            )
            memberships = new_checkpoint.filter("NOT is_small").select(
                memberships.columns
            )
            uncovered_count = memberships.select("version").distinct().count()
        elif 2 * uncovered_count <= checkpoint_version_count:
            new_checkpoint = memberships = workspace.store(get_uncovered_memberships())
        else:
            continue
        workspace.free(checkpoint)
        checkpoint, checkpoint_iteration, checkpoint_version_count = (
            new_checkpoint,
            iteration,
            uncovered_count,
        )


def _select_dominant_filings(uncovered: DataFrame) -> DataFrame:
    """Return each version with its top-ranked filing, if that filing ranks first in all its versions."""
    gains = uncovered.groupBy("accession_number").agg(F.count("*").alias("gain"))
    best_per_version = (
        lookup_join(uncovered, gains, "accession_number", "inner")
        .groupBy("version")
        .agg(expr("min(struct(-gain AS rank, accession_number, gain)) AS best"))
        .select("version", "best.accession_number", "best.gain")
    )
    dominant_filings = (
        best_per_version.groupBy("accession_number", "gain")
        .count()
        .filter("count = gain")
    )
    return lookup_join(
        best_per_version.drop("gain"), dominant_filings, "accession_number", "left_semi"
    )


def _cover_component(memberships: pa.Table) -> pa.Table:
    """Compute the greedy set cover of one component, lazily updating each filing's gain on heap pop."""
    versions_by_accession = defaultdict(set)
    for row in memberships.to_pylist():
        versions_by_accession[row["accession_number"]].add(row["version"])
    heap = sorted(
        (-len(versions), accession)
        for accession, versions in versions_by_accession.items()
    )
    covered, picks = set(), []
    while heap:
        priority, accession = heapq.heappop(heap)
        gain = len(versions_by_accession[accession] - covered)
        if gain == -priority:
            covered |= versions_by_accession[accession]
            picks.append(accession)
        elif gain:
            heapq.heappush(heap, (-gain, accession))
    return pa.table({"accession_number": picks})


def _drop_redundant_filings(workspace: Workspace, cover: DataFrame) -> DataFrame:
    """Iteratively drop filings whose versions are all covered by other filings.

    Redundant filings cannot all be dropped at once, as a version may be covered only by redundant
    filings. Each version retains one filing, preferring an essential one, and redundant filings that
    no version retains are dropped. The redundant filing with the highest accession number is never
    retained, so every iteration drops at least one.
    """
    checkpoint = cover
    while True:
        essential = (
            cover.groupBy("version")
            .agg(
                F.min("accession_number").alias("accession_number"),
                F.count("*").alias("holders"),
            )
            .filter("holders = 1")
            .selectExpr("accession_number", "false AS spare")
            .distinct()
        )
        flagged_cover = lookup_join(
            cover.drop("spare"), essential, "accession_number"
        ).fillna(True, "spare")
        flagged_cover, redundant_count = workspace.store_counted(
            flagged_cover, where="spare"
        )
        workspace.free(checkpoint)
        checkpoint = flagged_cover
        if not redundant_count:
            return flagged_cover
        retained_filings = flagged_cover.groupBy("version").agg(
            F.min(struct("spare", "accession_number")).alias("keeper")
        )
        cover = lookup_join(
            flagged_cover,
            retained_filings.select("keeper.accession_number").distinct(),
            "accession_number",
            "left_semi",
        )


def _version_counts(picks: DataFrame) -> DataFrame:
    return picks.groupBy("accession_number", "cik").agg(F.count("*").alias("versions"))
