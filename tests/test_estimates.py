"""Compare approximate aggregates with exact values, and models with simple baselines on held-out rows."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean

import pytest

from filingtime.models import clock_zone, header_availability
from filingtime.models.convention_shifts import convention_shifts
from filingtime.plans import learn
from filingtime.queries import predictions, reports, reports_sql
from filingtime.queries.resolution_sql import PROCESS_RELEASE
from filingtime.queries.terms_sql import (
    IS_FALLBACK,
    IS_GOOD_HEADER,
    IS_MISSING_TAG,
    SOURCE_CLOCK,
)
from tests.building import (
    eastern_reading,
    make_dataframe,
    raw_row,
    released_row,
    collect_sorted_rows,
)
from tests.comparing import assert_same_table, get_dataset_dir, run_sql


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_folder) -> str:
    return awkward_folder if request.param == "awkward" else get_dataset_dir("sf0.1")


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = [
        tuple(row.values())
        for row in run_sql(folder, reports_sql.EXACT_RELEASE_COUNTS).to_pylist()
    ]
    estimates = {
        row[:4]: row[4:]
        for row in collect_sorted_rows(reports.approx_release_counts(spark, folder))
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=3) for row in exact_counts
    }


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, folder):
    groups = run_sql(
        folder,
        """SELECT origin, http_status, list(elapsed_ms ORDER BY elapsed_ms) AS values FROM header_observations
        WHERE NOT isnan(elapsed_ms) GROUP BY ALL""",
    )
    latencies = {
        (group["origin"], group["http_status"]): group["values"]
        for group in groups.to_pylist()
    }
    estimates = collect_sorted_rows(reports.approx_fetch_latency(spark, folder))
    assert len(estimates) == len(latencies)
    for origin, status, attempts, *quantiles, max_latency in estimates:
        values = latencies[origin, status]
        assert (attempts, max_latency) == (len(values), values[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * attempts), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((probability + 0.005) * attempts)]
            )


ZONE_EXAMPLES_SQL = f"""
SELECT cik, accession_number, source_file, form, {SOURCE_CLOCK} AS source_clock,
    CASE WHEN {IS_FALLBACK} THEN 'unresolved'
         WHEN accession_number[-1] IN ('0', '1') THEN 'test' ELSE 'train' END AS split,
    if({IS_FALLBACK}, NULL, timestamp_interpretation) AS actual
FROM prior_release WHERE accession_number IS NOT NULL AND source_clock IS NOT NULL"""


def test_timezone_scores_cover_held_out_and_unresolved_rows(spark, awkward_folder):
    scores_df = predictions.learn_clock_zone(spark, awkward_folder)
    expected = run_sql(
        awkward_folder, f"FROM ({ZONE_EXAMPLES_SQL}) WHERE split <> 'train'"
    )
    assert_same_table(scores_df.drop("p_utc", "predicted"), expected)
    for p_utc, zone in collect_sorted_rows(scores_df, "p_utc", "predicted"):
        assert 0 < p_utc < 1 and zone == ("utc" if p_utc >= 0.5 else "eastern")


def test_timezone_model_outperforms_hourly_majority_baseline(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    examples = run_sql(dataset_dir, ZONE_EXAMPLES_SQL).to_pylist()
    counts = Counter(
        (row["source_clock"].hour, row["actual"])
        for row in examples
        if row["split"] == "train"
    )
    zone_by_hour = {
        hour: "utc" if counts[hour, "utc"] > counts[hour, "eastern"] else "eastern"
        for hour in range(24)
    }
    baseline_accuracy = mean(
        zone_by_hour[row["source_clock"].hour] == row["actual"]
        for row in examples
        if row["split"] == "test"
    )
    metrics = clock_zone.held_out_accuracy(
        predictions.learn_clock_zone(spark, dataset_dir)
    ).first()
    assert metrics["test_rows"] > 500 and metrics["accuracy"] > baseline_accuracy + 0.1


def test_timezone_model_ignores_uninformative_blocks_and_has_no_label_leakage(spark):
    rng, rows = random.Random(1), []
    for i in range(8000):
        source_time = datetime(2025, 7, 1, rng.choice((9, 20)), 30)
        is_utc = rng.random() < (0.65 if source_time.hour == 20 else 0.35)
        rows.append((f"f{i}", source_time, is_utc, f"block {rng.randrange(2000)}"))

    def train_and_score(flip_held_out: bool):
        release_rows = []
        for accession, source_time, is_utc, block in rows:
            zone = (
                "utc"
                if is_utc != (flip_held_out and accession[-1] in "01")
                else "eastern"
            )
            timestamp = eastern_reading(source_time) - timedelta(
                hours=4 if zone == "utc" else 0
            )
            release_rows.append(
                released_row(accession, timestamp, "sgml", zone, source_file=block)
            )
        return clock_zone.score_clock_zones(
            make_dataframe(spark, "prior_release", release_rows)
        )

    original_df = train_and_score(flip_held_out=False)
    flipped_df = train_and_score(flip_held_out=True)
    assert collect_sorted_rows(
        original_df.selectExpr("hour(source_clock)", "predicted").distinct()
    ) == [(9, "eastern"), (20, "utc")]
    assert collect_sorted_rows(
        original_df, "accession_number", "p_utc"
    ) == collect_sorted_rows(flipped_df, "accession_number", "p_utc")


TAG_EXAMPLES_SQL = f"""
WITH labelled AS (
    SELECT accession_number, NOT bool_or({IS_GOOD_HEADER}) AS actual_missing FROM header_observations
    WHERE {IS_GOOD_HEADER} OR {IS_MISSING_TAG} GROUP BY ALL)
SELECT accession_number,
    CASE WHEN actual_missing IS NULL THEN 'unlabelled'
         WHEN accession_number[-1] IN ('0', '1') THEN 'test' ELSE 'train' END AS split,
    actual_missing, year(min(filing_date)) AS year
FROM raw_filings LEFT JOIN labelled USING (accession_number) WHERE accession_number IS NOT NULL GROUP BY ALL"""


def test_missing_tag_scores_cover_every_filing(spark, awkward_folder):
    scores_df = predictions.learn_header_availability(spark, awkward_folder)
    assert_same_table(
        scores_df.drop("p_missing"),
        run_sql(awkward_folder, TAG_EXAMPLES_SQL).drop_columns("year"),
    )
    assert all(
        0 < p_missing < 1
        for (p_missing,) in collect_sorted_rows(scores_df, "p_missing")
    )


def test_missing_tag_model_is_no_worse_than_yearly_rate_baseline(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    examples = run_sql(dataset_dir, TAG_EXAMPLES_SQL).to_pylist()
    labels_by_year = defaultdict(list)
    for row in examples:
        if row["split"] == "train":
            labels_by_year[row["year"]].append(row["actual_missing"])
    train_labels = [label for labels in labels_by_year.values() for label in labels]
    missing_rates = {
        year: mean(labels)
        for year, labels in labels_by_year.items()
        if year is not None
    }
    test_rows = [row for row in examples if row["split"] == "test"]
    baseline_mse = mean(
        (missing_rates.get(row["year"], mean(train_labels)) - row["actual_missing"])
        ** 2
        for row in test_rows
    )
    metrics = header_availability.held_out_error(
        predictions.learn_header_availability(spark, dataset_dir)
    ).first()
    assert metrics["test_accessions"] == len(test_rows) > 300
    assert metrics["mean_squared_error"] < baseline_mse + 0.002


def test_training_jobs_write_held_out_metrics_with_scores(spark, tmp_path):
    prior_path, raw_path, headers_path = (
        f"{get_dataset_dir('sf0.01')}/{name}.parquet"
        for name in ("prior_release", "raw_filings", "header_observations")
    )
    zone_scores_df = learn.learn_clock_zone(spark, prior_path, f"{tmp_path}/zones")
    tag_scores_df = learn.learn_header_availability(
        spark, raw_path, headers_path, f"{tmp_path}/tags"
    )
    metrics_by_model = {
        "zones": clock_zone.held_out_accuracy(zone_scores_df),
        "tags": header_availability.held_out_error(tag_scores_df),
    }
    for name, metrics_df in metrics_by_model.items():
        assert json.loads(
            (tmp_path / name / learn.REPORT).read_text()
        ) == pytest.approx(metrics_df.first().asDict())


def test_detects_injected_shifts_without_false_positives(spark):
    """CIKs 1-10 switch to UTC, 11-20 switch to UTC and back, and the rest keep one timezone apart from noise."""
    rng = random.Random(2)
    start_date = date(2020, 1, 1)
    rows = []
    for cik in range(1, 101):
        usual_hour = rng.choice((8, 16, 17))
        for week in range(150):
            local_time = datetime(
                2020,
                1,
                1,
                usual_hour if rng.random() < 0.7 else rng.randrange(6, 22),
                15,
            )
            local_time += timedelta(weeks=week)
            is_utc = (
                week >= 50
                if cik <= 10
                else 50 <= week < 100 if cik <= 20 else cik % 2 == 0
            )
            source_time = (
                eastern_reading(local_time).replace(tzinfo=None)
                if is_utc != (rng.random() < 0.03)
                else local_time
            )
            rows.append(raw_row(None, f"{source_time.isoformat()}Z", cik=cik))
    rows += [
        raw_row(None, "n/a", cik=1),
        raw_row(None, None, cik=999),
        raw_row(None, "2020-01-01T12:00:00Z", cik=None),
    ]

    shifts_by_cik = defaultdict(list)
    shifts_df = convention_shifts(make_dataframe(spark, "raw_filings", rows))
    for cik, shift_date, zone in collect_sorted_rows(
        shifts_df, "cik", "shift_date", "zone_after"
    ):
        shifts_by_cik[cik].append(((shift_date - start_date).days // 7, zone))
    shift_to_utc = (pytest.approx(50, abs=8), "utc")
    shift_to_eastern = (pytest.approx(100, abs=8), "eastern")
    assert shifts_by_cik == {
        cik: [shift_to_utc] if cik <= 10 else [shift_to_utc, shift_to_eastern]
        for cik in range(1, 21)
    }


def test_most_shifts_are_confirmed_by_independent_evidence(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    resolved_by_cik = defaultdict(list)
    sql = f"""SELECT cik, acceptance_datetime::DATE AS day, timestamp_interpretation AS zone
        FROM ({PROCESS_RELEASE}) WHERE zone IN ('utc', 'eastern') ORDER BY ALL"""
    for row in run_sql(dataset_dir, sql).to_pylist():
        resolved_by_cik[row["cik"]].append(row)

    def is_confirmed(shift) -> bool:
        before = [
            row["zone"]
            for row in resolved_by_cik[shift.cik]
            if row["day"] < shift.shift_date
        ][-20:]
        after = [
            row["zone"]
            for row in resolved_by_cik[shift.cik]
            if row["day"] >= shift.shift_date
        ][:20]
        return 2 * before.count(shift.zone_before) > len(before) and 2 * after.count(
            shift.zone_after
        ) > len(after)

    shifts = predictions.detect_convention_shifts(spark, dataset_dir).collect()
    assert len(shifts) > 20 and mean(map(is_confirmed, shifts)) > 0.8
