"""Detect change points in each company's time zone convention, using only raw clocks.

Companies tend to file at consistent New York hours, so a time zone change appears as a persistent
shift of four or five hours. Each company's history is decoded as a two-state (eastern, utc) hidden
Markov model: first with the global filing-hour distribution, then with the company-specific
distribution estimated from that first pass.

A *slot* is a New York hour bucket. Exactly midnight is a placeholder for an unknown time and gets its
own slot, as does a real time that happens to read as midnight in the other time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_position,
    col,
    expr,
    hour,
    lag,
    lit,
    log,
    struct,
    when,
    zip_with,
)

from filingtime.functions.clocks import (
    eastern_clock,
    is_midnight,
    parse_utc_reading,
    utc_clock,
)
from filingtime.operators.profiles import CLOSES, OPENS
from filingtime.relational import keep, lookup_join
from filingtime.sources.scratch import materialize

_MIDNIGHT_SLOT, _COINCIDENCE_SLOT = 24, 25
_SLOTS = range(26)

# Minimum log-likelihood gain (natural log) required to report a shift.
SHIFT_PENALTY = 7.0
# Weight of the global hour distribution, as a pseudocount of filings added to each company.
_GLOBAL_PRIOR_WEIGHT = 100.0
# Odds of an isolated clock being in the other time zone. Prevents an outlier from decoding as two shifts.
_OUTLIER_ODDS = 0.1


def convention_shifts(raw: DataFrame, penalty: float = SHIFT_PENALTY) -> DataFrame:
    """Return one row per company and detected time zone change.

    The change falls after ``previous_date`` and on or before ``shift_date``, so headers near these
    dates are best for verifying it. ``hours_before`` and ``hours_after`` count the company's distinct
    filing hours on either side, and ``usual_hour`` is its most frequent New York filing hour.
    """
    hours = materialize(_filing_hours(raw), "filing-hours")
    prior = lit(
        _estimate_global_hour_distribution(
            hours.groupBy("if_eastern", "if_utc").count().collect()
        )
    )
    first_pass = hours.join(_decode_days(hours, prior, penalty), ["cik", "day"])
    slot_counts = ", ".join(
        f"count_if(if(is_utc, if_utc, if_eastern) = {slot})" for slot in _SLOTS
    )
    companies = materialize(
        first_pass.groupBy("cik").agg(expr(f"array({slot_counts}) AS slot_counts")),
        "habits",
    )
    weights = zip_with(
        "slot_counts",
        prior,
        lambda count, prior_prob: count + prior_prob * _GLOBAL_PRIOR_WEIGHT,
    )
    days = _decode_days(
        lookup_join(hours, companies.select("cik", weights.alias("habits")), "cik"),
        col("habits"),
        penalty,
    )

    periods = days.groupBy("cik", "period", "is_utc").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("hours").alias("hours"),
    )
    company_window = Window.partitionBy("cik")
    hours_before = F.sum("hours").over(company_window.orderBy("period")) - col("hours")
    hourly_counts = F.slice("slot_counts", 1, _MIDNIGHT_SLOT)
    return (
        periods.join(companies, "cik")
        .select(
            "cik",
            col("first_day").alias("shift_date"),
            lag("last_day")
            .over(company_window.orderBy("period"))
            .alias("previous_date"),
            expr("if(is_utc, 'eastern', 'utc') AS zone_before"),
            expr("if(is_utc, 'utc', 'eastern') AS zone_after"),
            hours_before.cast("int").alias("hours_before"),
            (F.sum("hours").over(company_window) - hours_before)
            .cast("int")
            .alias("hours_after"),
            (array_position(hourly_counts, array_max(hourly_counts)) - 1)
            .cast("int")
            .alias("usual_hour"),
        )
        .filter("previous_date IS NOT NULL")
    )


def _filing_hours(raw: DataFrame) -> DataFrame:
    """Return each company's distinct filing hours per day, with the slot under each time zone.

    Filings submitted in a burst are not independent observations, so they are deduplicated by hour.
    """

    def to_slot(clock: Column, other_clock: Column) -> Column:
        special_slot = when(is_midnight(clock), _MIDNIGHT_SLOT).when(
            is_midnight(other_clock), _COINCIDENCE_SLOT
        )
        return special_slot.otherwise(hour(clock))

    original = col("shown")
    converted = col("converted")
    slots = (
        to_slot(original, converted).alias("if_eastern"),
        to_slot(converted, original).alias("if_utc"),
    )
    return (
        raw.filter("cik IS NOT NULL")
        .select("cik", parse_utc_reading("acceptance_datetime").alias("reading"))
        .transform(keep, "reading IS NOT NULL")
        .select(
            "cik",
            utc_clock("reading").alias("shown"),
            eastern_clock("reading").alias("converted"),
        )
        .select("cik", original.cast("date").alias("day"), *slots)
        .distinct()
    )


def _estimate_global_hour_distribution(
    slot_pair_counts: Sequence[Row], iterations: int = 30
) -> list[float]:
    """Estimate the global slot distribution by expectation maximization, with time zone as the latent variable.

    ``slot_pair_counts`` has one row per pair of slots, so at most 625 rows. Initializing from the
    official filing hours breaks the symmetry between the two time zones.
    """
    official_hours = range(OPENS.seconds // 3600, CLOSES.seconds // 3600)
    weights = [
        1.0 if slot in official_hours or slot == _MIDNIGHT_SLOT else 0.01
        for slot in _SLOTS
    ]
    utc_prior = 0.5
    for _ in range(iterations):
        expected_counts = [1.0 for _ in _SLOTS]
        utc_total = 1.0
        total = 2.0
        for eastern_slot, utc_slot, hours in sorted(slot_pair_counts):
            utc_weight = utc_prior * weights[utc_slot]
            eastern_weight = (1 - utc_prior) * weights[eastern_slot]
            utc_hours = hours * utc_weight / (utc_weight + eastern_weight)
            expected_counts[utc_slot] += utc_hours
            expected_counts[eastern_slot] += hours - utc_hours
            utc_total = utc_total + utc_hours
            total = total + hours
        weights, utc_prior = expected_counts, utc_total / total
    return [weight / sum(weights) for weight in weights]


def _decode_days(
    filing_hours: DataFrame, slot_weights: Column, penalty: float
) -> DataFrame:
    """Return each company's filing days with their ``hours``, most likely time zone, and ``period`` between shifts.

    ``slot_weights`` need not be normalized. Hours are pre-aggregated to one score per day, so a
    company's timeline has at most one entry per calendar day regardless of its filing volume.
    """
    utc_weight = slot_weights[col("if_utc")]
    eastern_weight = slot_weights[col("if_eastern")]
    utc_log_odds = log(
        (utc_weight + eastern_weight * _OUTLIER_ODDS)
        / (eastern_weight + utc_weight * _OUTLIER_ODDS)
    )
    lengths = "zip_with(array_append(path.shifts, size(timeline)), array_prepend(path.shifts, 0), (a, b) -> a - b)"
    return (
        filing_hours.groupBy("cik", "day")
        .agg(F.sum(utc_log_odds).alias("for_utc"), F.count("*").alias("hours"))
        .groupBy("cik")
        .agg(expr("sort_array(collect_list(struct(day, for_utc, hours))) AS timeline"))
        .withColumn("path", _viterbi_path(penalty))
        .withColumn(
            "period",
            expr(
                f"flatten(transform({lengths}, (days, number) -> array_repeat(number, days)))"
            ),
        )
        .selectExpr(
            "cik",
            "size(path.shifts) + int(path.ends_utc) AS parity",
            "inline(arrays_zip(timeline, period))",
        )
        .selectExpr(
            "cik",
            "timeline.day",
            "timeline.hours",
            "period",
            "(parity + period) % 2 = 1 AS is_utc",
        )
    )


def _viterbi_path(penalty: float) -> Column:
    """Run Viterbi decoding over ``timeline`` and return the shift positions and the final time zone.

    The accumulator holds the shifts of the best path ending in each time zone, and the log-likelihood
    margin of the UTC path over the eastern one.
    """

    def step(state: Column, day: Column) -> Column:
        position, margin, eastern, utc = (
            state[name] for name in ("position", "lead", "eastern", "utc")
        )

        def next_state(
            base_margin: Column, eastern_shifts: Column, utc_shifts: Column
        ) -> Column:
            paths = (eastern_shifts.alias("eastern"), utc_shifts.alias("utc"))
            return struct(
                (position + 1).alias("position"),
                (base_margin + day["for_utc"]).alias("lead"),
                *paths,
            )

        return (
            when(F.abs(margin) <= penalty, next_state(margin, eastern, utc))
            .when(
                margin > 0, next_state(lit(penalty), array_append(utc, position), utc)
            )
            .otherwise(
                next_state(lit(-penalty), eastern, array_append(eastern, position))
            )
        )

    def finish(state: Column) -> Column:
        ends_utc = state["lead"] > 0
        shifts = when(ends_utc, state["utc"]).otherwise(state["eastern"])
        return struct(ends_utc.alias("ends_utc"), shifts.alias("shifts"))

    no_shifts = "cast(array() AS array<int>)"
    initial_state = expr(
        f"struct(0 AS position, 0D AS lead, {no_shifts} AS eastern, {no_shifts} AS utc)"
    )
    return aggregate("timeline", initial_state, step, finish)
