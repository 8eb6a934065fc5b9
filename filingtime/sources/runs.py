"""Output folders and batch logs for resumable jobs."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingtime.errors import ResumeError
from filingtime.sources import files
from filingtime.sources.tables import read_table, write_complete, write_table

RUN_RECORD = "run.json"


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string."""
    return datetime.now(UTC).isoformat()


@dataclass(frozen=True)
class Run:
    """A job's output folder. Settings are written first, then results, each atomically.

    Any result that exists is therefore complete, and a resumed job only computes the missing ones.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, settings: dict, resume: bool = False
    ) -> Self:
        """Start a run or, with ``resume``, continue the one in ``folder`` if its settings match."""
        settings = json.loads(json.dumps(settings, default=str))
        run = cls(spark, folder)
        if resume and files.exists(spark, folder):
            saved_settings = run.settings()
            if changed_keys := sorted(
                key
                for key in saved_settings | settings
                if saved_settings.get(key) != settings.get(key)
            ):
                raise ResumeError(
                    f"{folder} was started with another value of: {', '.join(changed_keys)}"
                )
        else:
            with files.staged(spark, folder) as staging_path:
                files.write_json(
                    spark,
                    f"{staging_path}/{RUN_RECORD}",
                    {"started_at": utc_now(), "settings": settings},
                )
        return run

    def settings(self) -> dict:
        """Read the settings that the run was started with."""
        return files.read_json(self.spark, self.path(RUN_RECORD))["settings"]

    def path(self, name: str) -> str:
        """Return the path of a result."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a result has been committed."""
        return files.exists(self.spark, self.path(name))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table ``name``, building and writing it first if it does not exist."""
        if self.has(name):
            return read_table(self.spark, self.path(name))
        return write_complete(build(), self.path(name))


@dataclass(frozen=True)
class BatchLog:
    """An append-only table of numbered batches. Batch writes are atomic and idempotent.

    Batches are partition folders named ``batch=<number>``, so any Parquet reader can read the table.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return sorted(
            int(name.removeprefix("batch="))
            for name in files.list_folder(self.spark, self.folder)
        )

    def path(self, batch_id: int) -> str:
        """Return the partition folder of a batch."""
        return f"{self.folder}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return files.exists(self.spark, self.path(batch_id))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        return read_table(self.spark, *map(self.path, selected_ids), schema=self.schema)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read one or more batches, including the ``batch`` partition column."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*map(self.path, batch_ids))

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not self.has(batch_id):
            with files.staged(self.spark, self.path(batch_id)) as staging_path:
                write_table(rows, staging_path)
        return self.read([batch_id])

    def append(self, rows: DataFrame) -> None:
        """Write rows as the next batch."""
        self.add(max(self.batches(), default=-1) + 1, rows)
