"""Connected components, used to propagate results transitively through shared filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from filingtime.relational import lookup_join
from filingtime.sources.scratch import Workspace, materialize

# Algorithms that need one distributed pass per graph hop split off their small components after
# PASSES_PER_SPLIT passes, and again each time the pass count doubles. A component is small if it
# has at most SMALL_COMPONENT_ROWS rows.
PASSES_PER_SPLIT = 10
SMALL_COMPONENT_ROWS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``node`` -> ``lower`` edges to one edge from each node to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths halve on each pass and the edge count never grows.
    Neighbours are only aggregated to their minimum, so a high-degree node's cost is linear in its edges.
    """
    with Workspace(edges.sparkSession) as workspace:
        return materialize(
            _contract_to_stars(workspace, edges).drop("moved"), "components"
        )


def is_split_due(pass_count: int) -> bool:
    """Return whether ``split_small_components`` should run after ``pass_count`` passes."""
    return (
        pass_count % PASSES_PER_SPLIT == 0
        and (pass_count // PASSES_PER_SPLIT).bit_count() == 1
    )


def split_small_components(workspace: Workspace, rows: DataFrame) -> DataFrame:
    """Add a ``component`` ID to rows linking a ``version`` to an ``accession_number``, and store them.

    ``is_small`` flags components small enough to process in a single task.
    """
    rows = workspace.store(rows)
    min_accessions = rows.groupBy("version").agg(
        F.min("accession_number").alias("lower")
    )
    edges = lookup_join(rows, min_accessions, "version", "inner").selectExpr(
        "accession_number AS node", "lower"
    )
    roots = _contract_to_stars(
        workspace, workspace.store(edges.filter("node > lower").distinct())
    )
    component_rows = lookup_join(
        rows, roots.selectExpr("node AS accession_number", "lower"), "accession_number"
    )
    component_rows = component_rows.selectExpr(
        *rows.columns, "coalesce(lower, accession_number) AS component"
    )
    size_flags = component_rows.groupBy("component").agg(
        (count("*") <= SMALL_COMPONENT_ROWS).alias("is_small")
    )
    flagged_rows = workspace.store(lookup_join(component_rows, size_flags, "component"))
    workspace.free(rows, roots)
    return flagged_rows


def _contract_to_stars(workspace: Workspace, edges: DataFrame) -> DataFrame:
    while True:
        updated_edges, changed_count = workspace.store_counted(
            _small_star(_large_star(edges)), where="moved"
        )
        workspace.free(edges)
        if not changed_count:
            return updated_edges
        edges = updated_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its lower endpoint to that endpoint's minimum lower neighbour, if any."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("lower").alias("least"))
        .withColumnRenamed("node", "lower")
    )
    return lookup_join(edges, min_neighbours, "lower").selectExpr(
        "node", "coalesce(least, lower) AS lower", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and connect its other lower neighbours to that minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))
    return (
        lookup_join(edges, min_neighbours, "node", "inner")
        .selectExpr(
            "if(lower = least, node, lower) AS node",
            "least AS lower",
            "moved OR lower <> least AS moved",
        )
        .groupBy("node", "lower")
        .agg(bool_or("moved").alias("moved"))
    )
