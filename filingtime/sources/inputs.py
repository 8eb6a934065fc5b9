"""Readers that validate each input against its expected schema before processing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, when
from pyspark.sql.types import StructType

from filingtime.errors import InputError
from filingtime.sources import files, schemas
from filingtime.sources.tables import read_table

# For each type, a sentinel that never occurs in a log and sorts after all real values.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff'",
    "timestamp": "TIMESTAMP_LTZ '9999-12-31 23:59:59.999998Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999998'",
}


def read_filings(spark: SparkSession, path: str) -> DataFrame:
    """Read a filings table, renaming source JSON field names to the standard column names."""
    filings = read_table(spark, path)
    if "accession_number" in filings.columns:
        return filings
    return filings.withColumnsRenamed(
        {key: name for key, (name, _) in schemas.FILING_FIELDS.items()}
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read raw filings, whose timestamps must still be unparsed strings."""
    return schemas.require_columns(
        read_filings(spark, path), schemas.RAW_SNAPSHOT, f"a raw snapshot ({path})"
    )


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Read corrected filings, which must have timezone-aware timestamps and provenance labels."""
    return schemas.require_columns(
        read_filings(spark, path), schemas.RELEASE, f"a release ({path})"
    )


def read_prior(spark: SparkSession, path: str) -> DataFrame:
    """Read a prior release to use as evidence for the next one."""
    return with_status_columns(read_release(spark, path))


def with_status_columns(release: DataFrame) -> DataFrame:
    """Add the two status columns as nulls if missing, as they may be in an initial release."""
    missing_columns = [
        name
        for name in ("timestamp_reference_id", "timestamp_interpretation")
        if name not in release.columns
    ]
    return (
        release.withColumns(
            {name: lit(None).cast("string") for name in missing_columns}
        )
        if missing_columns
        else release
    )


def read_live_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read stored responses from the live service."""
    return schemas.require_columns(
        read_table(spark, path), schemas.LIVE_RESPONSES, f"live responses ({path})"
    )


def read_header_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read stored responses to header requests."""
    return schemas.require_columns(
        read_table(spark, path), schemas.HEADER_RESPONSES, f"header responses ({path})"
    )


def read_audit_sample(spark: SparkSession, path: str) -> DataFrame:
    """Read a previously saved audit sample."""
    sample = schemas.require_columns(
        read_filings(spark, path), schemas.AUDIT_SAMPLE, f"an audit sample ({path})"
    )
    return sample.select(
        *(col(name).cast(data_type) for name, data_type in schemas.AUDIT_SAMPLE.items())
    )


def read_header_queue(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually created list of headers to fetch. Non-numeric CIKs become null."""
    queue = read_filings(spark, path)
    if not {"cik", "accession_number"} <= set(queue.columns):
        raise InputError(
            f"A header queue needs cik and accession_number or accessionNumber ({path})"
        )
    return queue.select(
        col("cik").try_cast("bigint"), col("accession_number").cast("string")
    )


def read_block_attempts(spark: SparkSession, path: str) -> DataFrame:
    """Read the attempt log of a live collection run."""
    attempts = schemas.require_columns(
        read_table(spark, path), schemas.BLOCK_ATTEMPTS, f"block attempts ({path})"
    )
    return attempts.select(
        *(
            col(name).cast(data_type)
            for name, data_type in schemas.BLOCK_ATTEMPTS.items()
        )
    )


def read_live_log(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read any number of files or folders of live observations as one log."""
    return _read_log(
        spark,
        patterns,
        schemas.LIVE_OBSERVATIONS,
        schemas.LIVE_EVIDENCE,
        "live observations",
    )


def read_header_log(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read any number of files or folders of header attempts as one log."""
    required_names = ("accession_number", "acceptance_datetime", "error")
    return _read_log(
        spark,
        patterns,
        schemas.HEADER_OBSERVATIONS,
        required_names,
        "header observations",
    )


def _read_log(
    spark: SparkSession,
    patterns: Sequence[str],
    columns: schemas.ColumnTypes,
    required_names: Iterable[str],
    role: str,
) -> DataFrame:
    """Read log files, matching columns by name across schema versions and preserving duplicates.

    Returns an empty log if ``patterns`` is empty. A pattern that matches nothing is an error, since
    a typo would otherwise silently drop evidence.
    """
    if not patterns:
        return read_table(spark, schema=schemas.to_ddl(columns))
    for pattern in patterns:
        if not files.glob_exists(spark, pattern):
            raise FileNotFoundError(f"No {role} match {pattern}")
        log_df = spark.read.parquet(pattern, recursiveFileLookup=True)
        required_types = {name: columns[name] for name in required_names}
        schemas.require_columns(log_df, required_types, f"{role} ({pattern})")
        if len(log_df.inputFiles()) > 1 and (
            invalid_file := _find_files_missing_columns(
                spark, pattern, required_types
            ).first()
        ):
            raise InputError(
                f"Not usable as {role}: {invalid_file.path} lacks {invalid_file.lacking}"
            )
    return spark.read.schema(schemas.to_ddl(columns)).parquet(
        *dict.fromkeys(patterns), recursiveFileLookup=True
    )


def _find_files_missing_columns(
    spark: SparkSession, pattern: str, required_types: schemas.ColumnTypes
) -> DataFrame:
    """Find non-empty files missing required columns, returning their ``path`` and the names in ``lacking``.

    Spark fills a missing column with its default value, set here to a sentinel. Filtering on it reads
    little more than the Parquet footers, whose statistics let Spark skip every complete file.
    """
    schema = StructType.fromDDL(schemas.to_ddl(required_types))
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[required_types[field.name]]
        }
    missing_predicates = {
        name: f"{name} = {_MISSING_COLUMN_SENTINELS[data_type]}"
        for name, data_type in required_types.items()
    }
    missing_columns = concat_ws(
        ", ",
        *(
            when(expr(predicate), name)
            for name, predicate in missing_predicates.items()
        ),
    )
    rows = (
        spark.read.schema(schema)
        .parquet(pattern, recursiveFileLookup=True)
        .filter(" OR ".join(missing_predicates.values()))
    )
    return rows.select(
        col("_metadata.file_path").alias("path"), missing_columns.alias("lacking")
    )
