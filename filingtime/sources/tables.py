"""Parquet table I/O, write verification, and fingerprints independent of row order and file layout."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from filingtime.errors import VerificationError
from filingtime.functions.hashing import row_hash
from filingtime.session import configure_session
from filingtime.sources import files

# Keeps each file small enough for one task to checksum, regardless of partition size.
_ROWS_PER_FILE = 5_000_000

# Like timestamps, these columns are nearly unique per filing. Dictionary encoding is disabled for them
# because Parquet would build a dictionary, discard it, and re-encode the values.
_HIGH_CARDINALITY_COLUMNS = frozenset(
    {
        "accession_number",
        "timestamp_reference_id",
        "acceptance_datetime",
        "acceptance_datetime_text",
        "zip_text",
        "film_number",
        "size_bytes",
    }
)

# Write timestamps in UTC at full precision and preserve strings exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Fingerprint:
    """A table's schema, row count and content hash, independent of row order and file layout."""

    column_names: list[str]
    column_types: list[str]
    row_count: int
    row_hash: int

    @property
    def columns(self) -> dict[str, str]:
        """The table's column types by name."""
        return dict(zip(self.column_names, self.column_types))

    @staticmethod
    def measures(schema: StructType) -> list[Column]:
        """Return the fingerprint's aggregate expressions. Hashes are summed so duplicate rows do not cancel out."""
        hash_sum = coalesce(F.sum(row_hash(schema).cast("decimal(28,0)")), lit(0))
        return [
            count("*").alias("row_count"),
            pmod(hash_sum, lit(2**63 - 1)).cast("bigint").alias("row_hash"),
        ]

    @classmethod
    def from_measures(cls, schema: StructType, metrics) -> "Fingerprint":
        """Build a fingerprint from a row or mapping that holds the values of ``measures``."""
        types = [field.dataType.simpleString() for field in schema]
        return cls(
            schema.fieldNames(), types, metrics["row_count"], metrics["row_hash"]
        )

    @classmethod
    def of(cls, df: DataFrame) -> "Fingerprint":
        """Compute a table's fingerprint in a single scan."""
        return cls.from_measures(df.schema, df.agg(*cls.measures(df.schema)).first())


def read_table(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet. If a schema is given, columns are matched by name, missing columns are null, and
    passing no paths returns an empty DataFrame."""
    reader = configure_session(spark).read
    if schema is None:
        return reader.parquet(*paths)
    return (
        reader.schema(schema).parquet(*paths)
        if paths
        else create_small_table(spark, [], schema)
    )


def write_table(
    frame: DataFrame,
    path: str,
    compression: str = "zstd",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write Parquet to ``path``, which must not exist, and return the stored table."""
    spark = configure_session(frame.sparkSession)
    writer = frame.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    for field in frame.schema:
        if field.name in _HIGH_CARDINALITY_COLUMNS or isinstance(
            field.dataType, TimestampType
        ):
            writer = writer.option(f"parquet.enable.dictionary#{field.name}", False)
    writer.parquet(
        path,
        mode="errorifexists",
        partitionBy=partition_by or None,
        compression=compression,
    )
    return read_table(spark, path, schema=frame.schema)


def write_and_count(
    frame: DataFrame, path: str, compression: str = "zstd", where: str = "true"
) -> tuple[DataFrame, int]:
    """Like ``write_table``, but also count the rows matching ``where`` during the write."""
    observation = Observation()
    stored_df = write_table(
        frame.observe(observation, count_if(expr(where)).alias("rows")),
        path,
        compression,
    )
    return stored_df, observation.get["rows"]


def write_and_verify(
    frame: DataFrame, path: str, expected_rows: int | None = None
) -> DataFrame:
    """Write a table and verify its row count against ``expected_rows`` (default: the input row count)."""
    stored_df, input_count = write_and_count(frame, path)
    expected_rows = input_count if expected_rows is None else expected_rows
    if (stored_count := stored_df.count()) != expected_rows:
        raise VerificationError(
            f"{path} holds {stored_count} rows instead of {expected_rows}"
        )
    return stored_df


def write_partitioned(frame: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Write a table whose partitions can be read separately. It is published to ``path`` only once complete."""
    with files.staged(frame.sparkSession, path) as staging_path:
        write_table(frame, staging_path, partition_by=[partition_column])
    return read_table(frame.sparkSession, path, schema=frame.schema).to(
        frame.schema.toNullable()
    )


def write_complete(
    frame: DataFrame, path: str, expected_rows: int | None = None
) -> DataFrame:
    """Like ``write_and_verify``, but stage the table and publish it to ``path`` only after verification."""
    with files.staged(frame.sparkSession, path) as staging_path:
        write_and_verify(frame, staging_path, expected_rows)
    return read_table(frame.sparkSession, path, schema=frame.schema)


def write_fingerprinted(frame: DataFrame, path: str) -> Fingerprint:
    """Write a table, verify that its fingerprint matches the input's, and return the fingerprint."""
    observation = Observation()
    write_table(frame.observe(observation, *Fingerprint.measures(frame.schema)), path)
    stored_fingerprint = Fingerprint.of(read_table(frame.sparkSession, path))
    if stored_fingerprint != Fingerprint.from_measures(frame.schema, observation.get):
        raise VerificationError(f"{path} differs from the table that was written to it")
    return stored_fingerprint


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write CSV files with a header to ``path``, which must not exist, and return the stored table."""
    frame.write.options(**_CSV_OPTIONS).csv(path, mode="errorifexists")
    return read_csv(frame.sparkSession, path, frame.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files written by ``write_csv``. Without a schema, all columns are strings."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, schema, multiLine=True)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a manifest. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
