"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cache, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from filingtime.errors import InputError
from filingtime.sources import files
from filingtime.sources.tables import write_and_count, write_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTS_PER_MERGE = 4


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path on shared storage. Data written there is retained until the application ends."""
    return f"{_get_scratch_dir(spark, get_checkpoint_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage so that later steps can reuse it without recomputation.

    Unlike caching, this survives executor loss and truncates the query plan. Readers also benefit
    from column pruning, and Spark knows the actual size when it selects a join strategy.
    """
    return write_table(df, scratch_path(df.sparkSession, prefix), compression="snappy")


def materialize_counted(
    df: DataFrame, prefix: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also count rows matching ``where``, so a loop condition needs no extra scan."""
    return write_and_count(df, scratch_path(df.sparkSession, prefix), "snappy", where)


class Workspace:
    """Context manager for temporary tables, which are deleted on exit or earlier by ``free``.

    Shuffle files are cleaned up after each action in the block, so a long job only needs enough disk
    for its largest step. Results needed after the block must be saved with ``materialize`` inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._block = ExitStack()
        self._folders: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> Self:
        self._block.enter_context(_override_conf(self._spark, _SHUFFLE_CLEANUP, "true"))
        return self

    def __exit__(self, *error) -> None:
        with self._block:
            self.free(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but scoped to this workspace."""
        with ExitStack() as cleanup_stack:
            stored_df = write_table(df, self._new_path(cleanup_stack), "snappy")
            self._folders[stored_df] = cleanup_stack.pop_all()
        return stored_df

    def store_counted(
        self, df: DataFrame, where: str = "true"
    ) -> tuple[DataFrame, int]:
        """Like ``materialize_counted``, but scoped to this workspace."""
        with ExitStack() as cleanup_stack:
            stored_df, row_count = write_and_count(
                df, self._new_path(cleanup_stack), "snappy", where
            )
            self._folders[stored_df] = cleanup_stack.pop_all()
        return stored_df, row_count

    def free(self, *dfs: DataFrame) -> None:
        """Delete any of ``dfs`` that this workspace stored. They must not be read afterwards."""
        for df in dfs:
            if df in self._folders:
                self._folders.pop(df).close()

    def _new_path(self, cleanup_stack: ExitStack) -> str:
        parent = _get_scratch_dir(self._spark, get_checkpoint_folder(self._spark))
        return f"{cleanup_stack.enter_context(files.private_folder(self._spark, parent))}/table"


class GrowingTable:
    """Append-only temporary table for loops. Older parts are compacted, so n appends leave O(log n) parts."""

    def __init__(self, workspace: Workspace, initial_df: DataFrame):
        self._work = workspace
        self._parts, self._generations = [initial_df], [0]

    def read(self) -> DataFrame:
        """Return all current rows. The result is only valid until the next ``append``."""
        return reduce(DataFrame.unionByName, self._parts)

    def append(self, rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
        """Append rows, which may derive from this table, and return the ``Workspace.store_counted`` result."""
        stored_df, row_count = self._work.store_counted(rows, where)
        while (
            self._generations.count(generation := self._generations[-1])
            == _PARTS_PER_MERGE
        ):
            parts_to_merge = self._parts[-_PARTS_PER_MERGE:]
            merged_df = reduce(DataFrame.unionByName, parts_to_merge).hint("rebalance")
            self._parts[-_PARTS_PER_MERGE:] = [self._work.store(merged_df)]
            self._generations[-_PARTS_PER_MERGE:] = [generation + 1]
            self._work.free(*parts_to_merge)
        self._parts.append(stored_df)
        self._generations.append(0)
        return stored_df, row_count


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_scratch_dir(spark: SparkSession, parent: str) -> str:
    return files.make_temp_folder(spark, parent, "filingtime")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
