"""Measure how far time zone inference would propagate if inferred instants anchored further versions.

Releases stop after one iteration, because errors would propagate transitively. This module measures
the coverage lost to that limit.
"""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, unix_micros

from filingtime.functions.labels import is_supported
from filingtime.operators import components
from filingtime.operators.facts import get_header_instants
from filingtime.operators.inference import (
    VERSION_COLUMNS,
    live_clocks,
    reading_in_zone,
    verdict,
    version_key,
    zone_name,
)
from filingtime.relational import lookup_join, union_by_name
from filingtime.session import register_pickle_by_value
from filingtime.sources.scratch import GrowingTable, Workspace, materialize
from filingtime.sources.tables import create_small_table

_DECISIONS_SCHEMA = "version string, interpretation string, step bigint"
_UNIQUE_INSTANT_SQL = "if(min(instant) = max(instant) AND count(instant) = count(*), min(instant), NULL) AS anchor"

register_pickle_by_value(__name__)


def propagate_zones(live: DataFrame, prior: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each version's ``interpretation`` (or ``undecided``) and the iteration that resolved it.

    Each iteration resolves the versions containing an anchor, and their other filings become the next
    anchors. The timestamps are materialized once; an iteration joins only the latest anchors and
    decisions to them, and writes only its new results. When long chains delay convergence, small
    connected components are each resolved within a single task.
    """
    known_instants = union_by_name(
        [
            prior.filter(is_supported()).selectExpr(
                "accession_number", "acceptance_datetime AS instant"
            ),
            get_header_instants(headers).withColumnRenamed("header_instant", "instant"),
        ]
    )
    anchors = (
        known_instants.dropna()
        .groupBy("accession_number")
        .agg(expr(_UNIQUE_INSTANT_SQL))
    )
    readings = live_clocks(live).select(
        version_key(), "accession_number", "utc_reading", "eastern_reading"
    )
    with Workspace(live.sparkSession) as ws:
        decisions = materialize(
            _propagate_from_frontier(
                ws, ws.store(readings), ws.store(anchors.dropna())
            ),
            "decisions",
        )
    return (
        live.select(*VERSION_COLUMNS, version_key())
        .distinct()
        .join(decisions, "version", "left")
        .selectExpr(
            *VERSION_COLUMNS,
            "coalesce(interpretation, 'undecided') AS interpretation",
            "int(step) AS decided_round",
        )
    )


def _propagate_from_frontier(
    ws: Workspace, readings: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Propagate breadth-first from the anchors in ``frontier`` and return the decisions of all iterations.

    A resolved version propagates to all its filings at once, and an anchor to all its versions, so
    only the next iteration can revisit either. Contradictory versions and filings with conflicting
    readings do not propagate, and are the only ones that must be excluded from all later iterations.
    """
    new_decisions = create_small_table(readings.sparkSession, [], _DECISIONS_SCHEMA)
    decisions = GrowingTable(ws, new_decisions)
    visited = GrowingTable(ws, frontier.limit(0))
    checkpoint = readings
    for step in count(1):
        excluded_versions = decisions.read().filter(
            f"step = {step - 1} OR interpretation = 'contradiction'"
        )
        new_decisions, _ = decisions.append(
            lookup_join(readings, frontier.dropna(), "accession_number", "inner")
            .groupBy("version")
            .agg(
                zone_name(bit_or(verdict("anchor"))).alias("interpretation"),
                expr(f"{step}L AS step"),
            )
            .join(excluded_versions, "version", "left_anti")
        )
        frontier, anchor_count = visited.append(
            lookup_join(
                readings,
                new_decisions.filter("interpretation <> 'contradiction'"),
                "version",
                "inner",
            )
            .withColumn("instant", reading_in_zone())
            .groupBy("accession_number")
            .agg(expr(_UNIQUE_INSTANT_SQL))
            .join(
                union_by_name([frontier, visited.read().filter("anchor IS NULL")]),
                "accession_number",
                "left_anti",
            ),
            where="anchor IS NOT NULL",
        )
        if not anchor_count:
            return decisions.read()
        if components.is_split_due(step):
            pending = lookup_join(readings, decisions.read(), "version", "left_anti")
            pending = lookup_join(
                pending,
                visited.read().filter("anchor IS NULL"),
                "accession_number",
                "left_anti",
            )
            split = components.split_small_components(
                ws, lookup_join(pending, frontier, "accession_number")
            )
            decisions.append(
                _resolve_small_components(split.filter("is_small")).withColumn(
                    "step", col("step") + step
                )
            )
            ws.free(checkpoint)
            checkpoint = split
            readings = split.filter("NOT is_small").select(readings.columns)


def _resolve_small_components(small_components: DataFrame) -> DataFrame:
    """Return all remaining decisions for small connected components, numbering iterations from 1."""
    instant_columns = {
        "utc": "utc_reading",
        "eastern": "eastern_reading",
        "anchor": "anchor",
    }
    micros_columns = [
        unix_micros(source_col).alias(name)
        for name, source_col in instant_columns.items()
    ]
    return (
        small_components.select(
            "component", "version", "accession_number", *micros_columns
        )
        .groupBy("component")
        .applyInArrow(_resolve_component, _DECISIONS_SCHEMA)
    )


def _resolve_component(table: pa.Table) -> pa.Table:
    pending_versions, versions_by_filing, anchors = (
        defaultdict(list),
        defaultdict(set),
        {},
    )
    for row in table.to_pylist():
        filing = row["accession_number"]
        pending_versions[row["version"]].append((filing, row))
        versions_by_filing[filing].add(row["version"])
        if row["anchor"] is not None:
            anchors[filing] = row["anchor"]

    decisions, visited, step = [], set(anchors), 0
    while frontier := {
        version
        for filing in anchors
        for version in versions_by_filing[filing]
        if version in pending_versions
    }:
        step += 1
        candidates = defaultdict(set)
        for version in frontier:
            rows = pending_versions.pop(version)
            anchored_rows = [
                (row, anchors[filing]) for filing, row in rows if filing in anchors
            ]
            matching_zones = (
                zone
                for zone in ("utc", "eastern")
                if all(row[zone] == anchor for row, anchor in anchored_rows)
            )
            zone = next(matching_zones, "contradiction")
            decisions.append({"version": version, "interpretation": zone, "step": step})
            for filing, row in rows:
                if zone != "contradiction" and filing not in visited:
                    candidates[filing].add(row[zone])
        visited.update(candidates)
        anchors = {
            filing: min(values)
            for filing, values in candidates.items()
            if len(values) == 1 and None not in values
        }
    schema = pa.schema(
        {"version": pa.string(), "interpretation": pa.string(), "step": pa.int64()}
    )
    return pa.Table.from_pylist(decisions, schema)
