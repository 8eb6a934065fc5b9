"""Versioned storage for published releases: current, previous and archived.

Each release has an immutable, timestamped folder under ``releases/``. The highest-numbered state
file under ``states/`` records which releases are current, previous and archived. An install writes
and verifies a new folder, then commits a new state file. The backup is therefore complete before
anything is replaced, old releases are never copied, and a failed or interrupted install leaves
the published state unchanged.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from filingtime.session import run_concurrently
from filingtime.sources import files
from filingtime.sources.tables import Fingerprint, read_table, write_fingerprinted


@dataclass(frozen=True)
class StoredRelease:
    """A release installed in the store."""

    spark: SparkSession
    folder: str
    identity: Fingerprint

    def read(self, table_name: str = "filings") -> DataFrame:
        """Read the release's filings, or another table installed with them."""
        return read_table(self.spark, f"{self.folder}/{table_name}.parquet")


class StoreRowCounts(NamedTuple):
    """Row counts for a store's releases. The current and previous counts are ``None`` if there is no such release."""

    current_rows: int | None
    previous_rows: int | None
    archived_releases: int
    archived_rows: int


class ReleaseStore:
    """A snapshot of the store at ``root`` when opened, updated only by installs through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        state_files = files.list_folder(spark, f"{root}/states")
        empty_state = {"number": 0, "current": None, "previous": None, "archived": []}
        self._state = (
            files.read_json(spark, f"{root}/states/{state_files[-1]}")
            if state_files
            else empty_state
        )

    @property
    def current(self) -> StoredRelease | None:
        """The release that readers should use."""
        return self._release(self._state["current"])

    @property
    def previous(self) -> StoredRelease | None:
        """The release that preceded the current one."""
        return self._release(self._state["previous"])

    @property
    def archived(self) -> list[StoredRelease]:
        """All releases older than the previous one, oldest first."""
        return [self._release(entry) for entry in self._state["archived"]]

    def sizes(self) -> StoreRowCounts:
        """Return the store's row counts, as verified at install time."""
        recent_counts = [
            None if release is None else release.identity.row_count
            for release in (self.current, self.previous)
        ]
        archived_counts = [release.identity.row_count for release in self.archived]
        return StoreRowCounts(
            *recent_counts, len(archived_counts), sum(archived_counts)
        )

    def install(
        self,
        filings: DataFrame,
        extra_tables: Mapping[str, DataFrame] | None = None,
        unless_same: bool = False,
    ) -> StoredRelease:
        """Publish ``filings`` as the current release. With ``unless_same``, identical content is a no-op.

        Uses optimistic concurrency control: if another writer has installed since this store was opened,
        the next state file already exists and the install fails rather than replacing a release that
        it was not validated against.
        """
        spark, state = self._spark, self._state
        name = datetime.now(UTC).strftime("%Y-%m-%dT%H%M%S.%fZ")
        tables = {"filings": filings, **(extra_tables or {})}
        with files.private_folder(spark, f"{self._root}/releases") as staging_path:
            writes = [
                partial(
                    write_fingerprinted,
                    tables[key],
                    f"{staging_path}/{name}/{key}.parquet",
                )
                for key in tables
            ]
            fingerprints = {
                key: asdict(fingerprint)
                for key, fingerprint in zip(tables, run_concurrently(spark, *writes))
            }
            if (
                unless_same
                and state["current"]
                and state["current"]["tables"] == fingerprints
            ):
                return self.current
            files.move(spark, f"{staging_path}/{name}", f"{self._root}/releases/{name}")

        next_state = {
            "number": state["number"] + 1,
            "current": {"name": name, "tables": fingerprints},
            "previous": state["current"],
            "archived": state["archived"]
            + ([state["previous"]] if state["previous"] else []),
        }
        with files.staged(
            spark, f"{self._root}/states/{next_state['number']:08d}.json"
        ) as state_path:
            files.write_json(spark, state_path, next_state)
        self._state = next_state
        return self.current

    def _release(self, entry: dict | None) -> StoredRelease | None:
        if entry is None:
            return None
        folder = f"{self._root}/releases/{entry['name']}"
        return StoredRelease(
            self._spark, folder, Fingerprint(**entry["tables"]["filings"])
        )
