"""Shared streaming utilities: a file source, an ``availableNow`` query runner, and an upsert sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from filingtime.relational import union_by_name
from filingtime.session import configure_session
from filingtime.sources import schemas
from filingtime.sources.runs import BatchLog

FILES_PER_BATCH = 10_000

# By default Spark silently skips files over a week older than the newest, which can affect moved or restored files.
_MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession, folder: str, columns: schemas.ColumnTypes, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using an explicit schema."""
    reader = configure_session(spark).readStream.schema(schemas.to_ddl(columns))
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )
    return reader.parquet(folder)


def drain(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    mode: str = "append",
) -> None:
    """Pass all available data to ``write_batch`` in micro-batches. A batch may be replayed after a crash."""
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{output}/checkpoint").awaitTermination()


def add_stateful_batch(log: BatchLog, batch_id: int, batch_df: DataFrame) -> None:
    """Add a stateful query's batch to ``log``. Replays use a no-op write, as state is saved only on evaluation."""
    if log.has(batch_id):
        batch_df.write.save(format="noop", mode="append")
    else:
        log.add(batch_id, batch_df)


class UpsertTable:
    """Merge-on-read table with one row per key, where each batch writes only its changed rows.

    Each batch appends its changes under ``changes/``, and readers select the latest row per key.
    Every ``compact_every`` batches the full table is written under ``snapshots/``, so a read needs
    at most one snapshot plus subsequent changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: schemas.ColumnTypes,
        keys: Sequence[str],
        compact_every: int = 50,
    ):
        schema = schemas.to_ddl(columns | {"revision": "bigint"})
        self._changes = BatchLog(spark, f"{folder}/changes", schema)
        self._snapshots = BatchLog(spark, f"{folder}/snapshots", schema)
        self._columns = list(columns)
        self._keys = keys
        self._compact_every = compact_every

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key. Replaying a batch is idempotent."""
        add_stateful_batch(self._changes, batch_id, self._stamped(updates_df, batch_id))
        if (batch_id + 1) % self._compact_every == 0:
            self._snapshots.add(batch_id, self._stamped(self.read(), batch_id))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_ids = self._snapshots.batches()[-1:]
        change_ids = [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > max(snapshot_ids, default=-1)
        ]
        latest_values = max_by(
            struct(*(name for name in self._columns if name not in self._keys)),
            "revision",
        )
        return (
            union_by_name(
                [self._snapshots.read(snapshot_ids), self._changes.read(change_ids)]
            )
            .groupBy(*self._keys)
            .agg(latest_values.alias("newest"))
            .select(*self._keys, "newest.*")
            .select(*self._columns)
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(*self._columns, lit(batch_id).cast("bigint").alias("revision"))
