"""Compare the iterative operators with sequential reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import UTC, timedelta

import pytest

from filingtime.operators import anchoring, components
from filingtime.operators.propagation import propagate_zones
from filingtime.queries import collection, collection_sql, resolution, terms_sql
from filingtime.sources.scratch import GrowingTable
from filingtime.sources.tables import create_small_table
from tests.building import (
    FETCHED_AT,
    eastern_reading,
    make_dataframe,
    header_row,
    live_row,
    collect_sorted_rows,
    list_scratch_tables,
)
from tests.comparing import get_dataset_dir, run_sql


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_folder) -> str:
    return awkward_folder if request.param == "awkward" else get_dataset_dir("sf0.1")


@pytest.fixture(params=["by passes", "split early"])
def method(request, monkeypatch) -> None:
    """Optionally split after every pass, so small components are solved within a task while the rest keep iterating."""
    if request.param == "split early":
        monkeypatch.setattr(components, "PASSES_PER_SPLIT", 1)
        monkeypatch.setattr(components, "SMALL_COMPONENT_ROWS", 40)


@pytest.fixture(params=["finished in a task", "by passes alone"])
def chain_scale(request, spark, monkeypatch):
    """Yield the chain scale (smaller with distributed passes only) and check that scratch tables do not accumulate."""
    initial_tables = list_scratch_tables(spark)
    table_counts = []
    original_append = GrowingTable.append

    def spy_append(*args, **kwargs):
        table_counts.append(len(list_scratch_tables(spark) - initial_tables))
        return original_append(*args, **kwargs)

    monkeypatch.setattr(GrowingTable, "append", spy_append)
    if request.param == "by passes alone":
        monkeypatch.setattr(components, "SMALL_COMPONENT_ROWS", 0)
    yield 300 if request.param == "finished in a task" else 14
    assert (
        max(table_counts) <= 16
        and len(list_scratch_tables(spark) - initial_tables) == 1
    )


def records(dataset_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(dataset_dir, sql).to_pylist()]


def greedy_cover(memberships: set[tuple]) -> set[str]:
    selected = set()
    while memberships:
        gains = Counter(accession for _, accession in memberships)
        selected.add(
            best := min(gains, key=lambda accession: (-gains[accession], accession))
        )
        covered = {version for version, accession in memberships if accession == best}
        memberships = {pair for pair in memberships if pair[0] not in covered}
    return selected


def assert_minimal_subset_of_greedy_cover(
    cover: list[tuple], memberships: set[tuple]
) -> None:
    selected = {accession for accession, _, _ in cover}
    selected_pairs = [pair for pair in memberships if pair[1] in selected]
    anchor_counts = Counter(version for version, _ in selected_pairs)
    assert selected <= greedy_cover(memberships)
    assert set(anchor_counts) == {version for version, _ in memberships}
    assert selected == {
        accession
        for version, accession in selected_pairs
        if anchor_counts[version] == 1
    }
    assert [(accession, count) for accession, _, count in cover] == sorted(
        Counter(pair[1] for pair in selected_pairs).items()
    )


def test_anchor_cover_is_minimal_subset_of_greedy_cover(spark, folder, method):
    candidates = records(folder, collection_sql.ANCHOR_CANDIDATES)
    cover = collect_sorted_rows(collection.plan_anchor_cover(spark, folder))
    assert_minimal_subset_of_greedy_cover(
        cover,
        {
            ((url, retrieved_at), accession)
            for url, retrieved_at, accession, _ in candidates
        },
    )
    assert {row[:2] for row in cover} <= {row[2:] for row in candidates}


def test_anchor_cover_prunes_redundant_anchors(spark):
    rng = random.Random(3)
    memberships = {
        (version, f"f{rng.randrange(40)}") for version in range(90) for _ in range(3)
    }
    # Two hubs are selected first and share a version. Later selections also cover all their other versions.
    for hub, spokes in (("hub 1", range(100, 104)), ("hub 2", range(104, 108))):
        memberships |= {(99, hub), *((spoke, hub) for spoke in spokes)}
        memberships |= {
            (version, f"rim {spoke}")
            for spoke in spokes
            for version in (spoke, spoke + 100)
        }
    rows = [(*pair, None) for pair in memberships]
    candidates_df = create_small_table(
        spark, rows, "version int, accession_number string, cik int"
    )
    cover = collect_sorted_rows(anchoring.minimal_cover(candidates_df))
    assert_minimal_subset_of_greedy_cover(cover, memberships)
    assert sum(accession.startswith("hub") for accession, _, _ in cover) == 1


def test_anchor_cover_handles_sliding_window_of_filings(spark, chain_scale):
    """Each version contains three consecutive filings, so each pass can select only one anchor."""
    memberships = {
        (version, f"f{version + offset:04d}")
        for version in range(3 * chain_scale)
        for offset in range(3)
    }
    rows = [(*pair, 1) for pair in memberships]
    cover = collect_sorted_rows(
        anchoring.minimal_cover(
            create_small_table(
                spark, rows, "version int, accession_number string, cik int"
            )
        )
    )
    assert_minimal_subset_of_greedy_cover(cover, memberships)
    assert len(cover) == chain_scale


def test_connected_components_handles_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(5).sample(range(1000, 1400), 400)
    edges = [(node, node + 1) for node in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(spoke, 2500) for spoke in range(2000, 3000) if spoke != 2500]
    edges_df = create_small_table(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, lower bigint"
    )
    nodes = sorted({node for edge in edges for node in edge})
    expected = [(node, node // 1000 * 1000) for node in nodes if node % 1000]
    assert collect_sorted_rows(components.connected_components(edges_df)) == expected


def reference_propagation(dataset_dir: str) -> dict[tuple, tuple]:
    seed_anchors = records(
        dataset_dir,
        f"""SELECT accession_number, min(instant) FROM (
            SELECT accession_number, acceptance_datetime AS instant FROM prior_release WHERE {terms_sql.IS_SUPPORTED}
            UNION SELECT accession_number, {terms_sql.at_new_york_zone("acceptance_datetime")} FROM header_observations
            WHERE {terms_sql.IS_GOOD_HEADER})
        WHERE accession_number IS NOT NULL GROUP BY ALL HAVING count(instant) = 1""",
    )
    source_time_sql = terms_sql.clock("acceptance_datetime_text")
    live_rows = records(
        dataset_dir,
        f"SELECT source_url, retrieved_at, accession_number, {source_time_sql} FROM live_observations",
    )
    rows = [
        (
            (url, retrieved_at),
            accession,
            (
                {
                    "utc": source_time.replace(tzinfo=UTC),
                    "eastern": eastern_reading(source_time),
                }
                if source_time
                else {}
            ),
        )
        for url, retrieved_at, accession, source_time in live_rows
    ]
    anchors = dict(seed_anchors)
    decisions = {}
    iteration = 0
    while True:
        iteration += 1
        candidate_zones = defaultdict(set)
        candidate_timestamps = defaultdict(set)
        for version, accession, timestamp_by_zone in rows:
            if version not in decisions and accession in anchors:
                matching_zones = [
                    zone
                    for zone, timestamp in timestamp_by_zone.items()
                    if timestamp == anchors[accession]
                ]
                candidate_zones[version].update(matching_zones or ["contradiction"])
        if not candidate_zones:
            return {
                version: decisions.get(version, ("undecided", None))
                for version, _, _ in rows
            }
        for version, zones in candidate_zones.items():
            decisions[version] = (
                min(zones) if len(zones) == 1 else "contradiction",
                iteration,
            )
        for version, accession, timestamp_by_zone in rows:
            zone = decisions.get(version, [None])[0]
            if (
                accession is not None
                and accession not in anchors
                and zone in ("utc", "eastern")
            ):
                candidate_timestamps[accession].add(timestamp_by_zone.get(zone))
        for accession, timestamps in candidate_timestamps.items():
            if len(timestamps) == 1 and None not in timestamps:
                anchors[accession] = min(timestamps)


def test_timezone_propagation_matches_reference(spark, folder, method):
    expected = Counter(
        (*version, *outcome)
        for version, outcome in reference_propagation(folder).items()
    )
    assert (
        Counter(collect_sorted_rows(resolution.propagate_version_rules(spark, folder)))
        == expected
    )
    assert max(row[-1] or 0 for row in expected) > 1


def test_timezone_propagation_fully_resolves_long_chain(spark, chain_scale):
    timestamp_by_zone = {
        "eastern": "2025-07-01T12:00:00Z",
        "utc": "2025-07-01T16:00:00Z",
    }
    chain = list(timestamp_by_zone) * chain_scale
    live_rows = [
        live_row(
            f"f{i + offset}",
            timestamp_by_zone[zone],
            retrieved_at=FETCHED_AT + timedelta(i),
        )
        for i, zone in enumerate(chain)
        for offset in (0, 1)
    ]
    decisions_df = propagate_zones(
        make_dataframe(spark, "live_observations", live_rows),
        make_dataframe(spark, "prior_release", []),
        make_dataframe(
            spark, "header_observations", [header_row("f0", "2025-07-01T12:00")]
        ),
    )
    assert collect_sorted_rows(decisions_df, "decided_round", "interpretation") == list(
        enumerate(chain, 1)
    )
