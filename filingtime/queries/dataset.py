"""Access to a folder of standard tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from filingtime.operators.documents import parse_members
from filingtime.operators.evidence import Evidence
from filingtime.sources import inputs, schemas
from filingtime.sources.scratch import materialize, scratch_path
from filingtime.sources.tables import read_table


@dataclass(frozen=True)
class Dataset:
    """The standard tables, each loaded and validated on first access."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def output(self, job_name: str) -> str:
        """Return a new scratch path for a job's output, valid until the application ends."""
        return scratch_path(self.spark, job_name)

    @cached_property
    def raw(self) -> DataFrame:
        """The current snapshot."""
        return inputs.read_snapshot(self.spark, self.path("raw_filings"))

    @cached_property
    def trusted(self) -> DataFrame:
        """A historical snapshot whose timestamps are in New York local time."""
        return inputs.read_snapshot(self.spark, self.path("trusted_snapshot"))

    @cached_property
    def prior(self) -> DataFrame:
        """The previous release."""
        return inputs.read_prior(self.spark, self.path("prior_release"))

    @cached_property
    def live(self) -> DataFrame:
        """The log of timestamps observed in the live service."""
        return inputs.read_live_log(self.spark, self.evidence_paths["live"])

    @cached_property
    def headers(self) -> DataFrame:
        """The log of header fetch attempts."""
        return inputs.read_header_log(self.spark, self.evidence_paths["headers"])

    @cached_property
    def live_responses(self) -> DataFrame:
        """Stored live responses that have not yet been searched for filings."""
        return inputs.read_live_responses(self.spark, self.path("live_responses"))

    @cached_property
    def header_responses(self) -> DataFrame:
        """Stored header responses that have not yet been parsed."""
        return inputs.read_header_responses(self.spark, self.path("header_responses"))

    @cached_property
    def header_queue(self) -> DataFrame:
        """The queue of headers to fetch."""
        return inputs.read_header_queue(self.spark, self.path("header_queue"))

    @cached_property
    def block_attempts(self) -> DataFrame:
        """The log of the live collector's attempts for each block."""
        return read_table(
            self.spark,
            self.path("block_attempts"),
            schema=schemas.to_ddl(schemas.BLOCK_ATTEMPTS),
        )

    @cached_property
    def sample(self) -> DataFrame:
        """The audit sample drawn from the previous release."""
        return inputs.read_audit_sample(self.spark, self.path("frozen_sample"))

    @cached_property
    def documents(self) -> DataFrame:
        """The latest archive's parsed documents. Not materialized, so each action parses them again."""
        schema = schemas.to_ddl(schemas.ARCHIVE_MEMBERS)
        return parse_members(
            read_table(self.spark, self.path("archive_members"), schema=schema)
        )

    def stored_documents(self, *columns: Column | str) -> DataFrame:
        """Materialize the metadata columns and ``columns`` of ``documents`` to avoid repeated parsing."""
        return materialize(
            self.documents.select("member_name", "kind", "status", "cik", *columns),
            "documents",
        )

    @cached_property
    def evidence(self) -> Evidence:
        """The combined timestamp evidence for the current snapshot."""
        return Evidence(self.raw, self.prior, self.live, self.headers)

    @property
    def evidence_paths(self) -> dict[str, list[str]]:
        """The live and header log paths, as keyword arguments for jobs."""
        return {
            "live": [self.path("live_observations")],
            "headers": [self.path("header_observations")],
        }
