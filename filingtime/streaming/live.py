"""Streaming jobs that deduplicate live observations and track the resulting timestamp pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from filingtime.functions import clock_summary
from filingtime.functions.clocks import parse_utc_reading
from filingtime.sources import schemas
from filingtime.sources.inputs import read_snapshot
from filingtime.sources.lineage import inputs_identity
from filingtime.sources.runs import BatchLog, Run
from filingtime.sources.scratch import Workspace
from filingtime.streaming.base import (
    FILES_PER_BATCH,
    UpsertTable,
    add_stateful_batch,
    drain,
    read_landing_stream,
)

_PAIR_STATE = {
    "accession_number": "string",
    "status": "string",
    "corrected_instant": "timestamp",
    "observations": "bigint",
}
# The snapshot summary is stored sorted by shard, so a batch only reads the shards containing its filings.
_SHARDS = 4_096


def consolidate_live(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate live observations, append the new ones to a stored table, and return that table.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    new_rows_df = (
        read_landing_stream(spark, landing, schemas.LIVE_EVIDENCE, files_per_batch)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*schemas.LIVE_EVIDENCE)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    table = BatchLog(
        spark, f"{output}/observations", schemas.to_ddl(schemas.LIVE_EVIDENCE)
    )
    drain(
        new_rows_df,
        lambda rows, batch_id: add_stateful_batch(table, batch_id, rows),
        output,
        "update",
    )
    return table.read()


def track_live_pairs(
    spark: SparkSession,
    landing: str,
    raw: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each snapshot filing's timestamp pair status: ``waiting``, ``paired`` or ``spoiled``.

    A pair is retracted if a later observation invalidates it. The state per filing is a fixed-size
    timestamp summary. Each output is tied to one snapshot; resuming with a different snapshot fails.
    """
    run = Run.open(
        spark, output, {"raw": inputs_identity(spark, {"raw": [raw]})}, resume=True
    )

    def summarize_snapshot() -> DataFrame:
        summary_df = _summarize_timestamps(
            read_snapshot(spark, raw), "acceptance_datetime", "raw_clocks"
        ).drop("observations")
        return (
            summary_df.withColumn("shard", _shard_id())
            .repartition("shard")
            .sortWithinPartitions("shard")
        )

    snapshot_df = run.table("sharded_clocks.parquet", summarize_snapshot)
    merged_summary = col("pooled")
    status = when(isnotnull("corrected_instant"), "paired").when(
        clock_summary.has_single_clock(merged_summary), "waiting"
    )
    table = UpsertTable(spark, output, _PAIR_STATE, ["accession_number"])

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        with Workspace(spark) as workspace:
            # Materialize so Spark knows the batch size and can join a small batch without shuffling the snapshot.
            updates_df = workspace.store(updates_df)
            shard_ids = updates_df.agg(
                concat_ws(",", collect_set(_shard_id().cast("string")))
            ).first()[0]
            statuses_df = (
                snapshot_df.filter(f"shard IN ({shard_ids or 'NULL'})")
                .join(updates_df, "accession_number")
                .withColumn(
                    "pooled",
                    clock_summary.merge_summaries(
                        col("raw_clocks"), col("live_clocks")
                    ),
                )
                .withColumn(
                    "corrected_instant", clock_summary.pair_instant(merged_summary)
                )
                .withColumn("status", status.otherwise("spoiled"))
            )
            table.upsert(statuses_df, batch_id)

    live_df = read_landing_stream(
        spark, landing, schemas.LIVE_EVIDENCE, files_per_batch
    )
    drain(
        _summarize_timestamps(live_df, "acceptance_datetime_text", "live_clocks"),
        write_batch,
        output,
        "update",
    )
    return table.read()


def _shard_id() -> Column:
    return pmod(xxhash64("accession_number"), lit(_SHARDS)).cast("int")


def _summarize_timestamps(rows: DataFrame, text: str, name: str) -> DataFrame:
    return (
        rows.filter("accession_number IS NOT NULL")
        .select("accession_number", parse_utc_reading(text).alias("reading"))
        .groupBy("accession_number")
        .agg(
            clock_summary.summarize_clocks(col("reading")).alias(name),
            count("*").alias("observations"),
        )
    )
