"""Detect changes between two snapshots, two releases, or two retrievals of a live document.

Sets are compared without collecting them: rows are grouped by value with a bitmask of the sides
(old, new) that contain it. Two sets are equal if no value appears on only one side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from filingtime.functions.clocks import parse_utc_reading, reread_as_eastern
from filingtime.operators.inference import VERSION_COLUMNS
from filingtime.relational import (
    keep,
    lookup_join,
    salted_join,
    union_by_name,
    with_previous,
)
from filingtime.sources.scratch import materialize

_OLD, _NEW, _BOTH = 1, 2, 3
_LISTING_KEY = ("cik", "accession_number")
_COMPARED_FIELDS = ("clock", "block", "form", "size")


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed listings (CIK and accession), with a change flag per field.

    Almost every listing has one distinct row per side, which comparing its min and max rows detects in
    a single shuffle. Only the few with multiple distinct rows are then compared value by value.
    """
    clock = unix_micros(parse_utc_reading("acceptance_datetime")).alias("clock")
    values = struct(
        clock,
        col("source_file").alias("block"),
        "form",
        col("size_bytes").alias("size"),
    )
    rows = _union_with_side(old, new, *_LISTING_KEY, values.alias("row")).dropna(
        subset=_LISTING_KEY
    )

    old_row, new_row = (when(col("side") == side, col("row")) for side in (_OLD, _NEW))
    is_multi_valued = (F.min(old_row) != F.max(old_row)) | (
        F.min(new_row) != F.max(new_row)
    )
    is_changed = f"sides <> {_BOTH} OR {' OR '.join(_COMPARED_FIELDS)}"
    compared = rows.groupBy(*_LISTING_KEY).agg(
        bit_or("side").alias("sides"),
        *(
            (~F.min(old_row)[field].eqNullSafe(F.min(new_row)[field])).alias(field)
            for field in _COMPARED_FIELDS
        ),
        is_multi_valued.eqNullSafe(True).alias("varied"),
    )
    compared = materialize(compared.filter(f"varied OR {is_changed}"), "listings")
    multi_valued_keys = materialize(
        compared.filter("varied").select(*_LISTING_KEY), "varied-listings"
    )
    rechecked = _compare_values(
        salted_join(rows, multi_valued_keys, _LISTING_KEY, "left_semi")
    )
    flags = (
        f"if(sides = {_BOTH}, {field}, NULL) AS {field}_changed"
        for field in _COMPARED_FIELDS
    )
    return (
        union_by_name([compared.filter("NOT varied"), rechecked.filter(is_changed)])
        .withColumn("change_kind", _change_kind(lit("changed")))
        .selectExpr(*_LISTING_KEY, "change_kind", *flags)
    )


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count filings by old and new provenance and by change type (added, removed, changed or same time)."""
    columns = ("accession_number", "acceptance_datetime", "timestamp_provenance")
    return (
        _union_with_side(old, new, *columns)
        .filter("accession_number IS NOT NULL")
        .groupBy("accession_number", "acceptance_datetime")
        .agg(
            bit_or("side").alias("sides"),
            expr(
                f"min(if(side = {_OLD}, timestamp_provenance, NULL)) AS old_provenance"
            ),
            expr(
                f"min(if(side = {_NEW}, timestamp_provenance, NULL)) AS new_provenance"
            ),
        )
        .groupBy("accession_number")
        .agg(
            bit_or("sides").alias("sides"),
            expr(
                f"bool_or(acceptance_datetime IS NOT NULL AND sides <> {_BOTH}) AS moved"
            ),
            F.min("old_provenance").alias("old_provenance"),
            F.min("new_provenance").alias("new_provenance"),
        )
        .groupBy(
            "old_provenance",
            "new_provenance",
            _change_kind(expr("if(moved, 'moved', 'same_time')")),
        )
        .agg(count("*").alias("accessions"))
    )


def compare_candidates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two candidate releases of the same snapshot, counting rows by their provenance in each.

    Rows have no unique join key. However, a candidate assigns the same timestamp and provenance to all
    rows of a resolved filing, and unresolved rows depend only on their own clock value. Rows whose
    outcome appears in both candidates are therefore unchanged, and every other filing has a single
    outcome in at least one candidate.
    """
    outcome_columns = (
        "accession_number",
        "acceptance_datetime",
        "timestamp_provenance",
    )
    is_changed = expr("rows_before <> rows_after")
    outcome_counts = (
        _union_with_side(before, after, *outcome_columns)
        .groupBy(*outcome_columns)
        .agg(
            expr(f"count_if(side = {_OLD}) AS rows_before"),
            expr(f"count_if(side = {_NEW}) AS rows_after"),
        )
        .groupBy(
            when(is_changed, col("accession_number")).alias("accession_number"),
            when(is_changed, col("acceptance_datetime")).alias("instant"),
            col("timestamp_provenance").alias("provenance"),
        )
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
    )
    outcome_counts = materialize(outcome_counts, "outcomes")
    unchanged = outcome_counts.filter(~is_changed).selectExpr(
        "provenance AS provenance_before",
        "provenance AS provenance_after",
        "rows_before",
        "rows_after",
    )
    old_outcomes, new_outcomes = (
        outcome_counts.filter(is_changed & (col(f"rows_{suffix}") > 0)).selectExpr(
            "accession_number",
            f"instant AS instant_{suffix}",
            f"provenance AS provenance_{suffix}",
            f"rows_{suffix}",
        )
        for suffix in ("before", "after")
    )
    return (
        union_by_name([unchanged, old_outcomes.join(new_outcomes, "accession_number")])
        .withColumn("shared", least("rows_before", "rows_after"))
        .groupBy("provenance_before", "provenance_after")
        .agg(
            F.sum("shared").alias("row_count"),
            expr("sum(if(instant_before <=> instant_after, 0, shared)) AS moved_rows"),
        )
    )


def live_clock_drift(live: DataFrame) -> DataFrame:
    """Count clock changes by type for filings present in consecutive versions of each URL."""
    key = [*VERSION_COLUMNS, "accession_number"]
    clocks = (
        live.dropna(subset=key)
        .groupBy(*key)
        .agg(F.min(parse_utc_reading("acceptance_datetime_text")).alias("new"))
        .transform(keep, "new IS NOT NULL")
    )
    clocks = materialize(clocks, "clocks")
    version_pairs = (
        with_previous(
            clocks.select(*VERSION_COLUMNS).distinct(),
            "source_url",
            "retrieved_at",
            "retrieved_at",
        )
        .filter("previous IS NOT NULL")
        .withColumnRenamed("previous", "previous_at")
    )
    previous_clocks = clocks.selectExpr(
        "source_url", "retrieved_at AS previous_at", "accession_number", "new AS old"
    )
    old, new = col("old"), col("new")
    return (
        lookup_join(clocks, version_pairs, VERSION_COLUMNS, "inner")
        .join(
            previous_clocks, ["source_url", "previous_at", "accession_number"], "left"
        )
        .groupBy(*VERSION_COLUMNS, "previous_at")
        .agg(
            count_if(old == new).alias("unchanged"),
            count_if(reread_as_eastern(old) == new).alias("to_utc"),
            count_if(old == reread_as_eastern(new)).alias("to_eastern"),
            count(old).alias("shared"),
        )
        .withColumn("other_changes", expr("shared - unchanged - to_utc - to_eastern"))
        .drop("shared")
    )


def _compare_values(rows: DataFrame) -> DataFrame:
    """Return each listing's side bitmask and, per field, whether any value appears on only one side."""
    stack_args = ", ".join(
        f"'{field}', string(row.{field})" for field in _COMPARED_FIELDS
    )
    is_unmatched = f"value IS NOT NULL AND sides <> {_BOTH}"
    return (
        rows.selectExpr(
            *_LISTING_KEY,
            "side",
            f"stack({len(_COMPARED_FIELDS)}, {stack_args}) AS (aspect, value)",
        )
        .groupBy(*_LISTING_KEY, "aspect", "value")
        .agg(bit_or("side").alias("sides"))
        .groupBy(*_LISTING_KEY)
        .agg(
            bit_or("sides").alias("sides"),
            *(
                expr(f"bool_or(aspect = '{field}' AND {is_unmatched}) AS {field}")
                for field in _COMPARED_FIELDS
            ),
        )
    )


def _union_with_side(
    old: DataFrame, new: DataFrame, *columns: Column | str
) -> DataFrame:
    return union_by_name(
        df.select(*columns, lit(side).alias("side"))
        for df, side in ((old, _OLD), (new, _NEW))
    )


def _change_kind(matched_kind: Column) -> Column:
    sides = col("sides")
    return (
        when(sides == _NEW, "added")
        .when(sides == _OLD, "removed")
        .otherwise(matched_kind)
        .alias("change_kind")
    )
