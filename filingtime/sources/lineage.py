"""Input file lineage, change detection and output checksums for a run."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, sha2, struct

from filingtime.errors import VerificationError
from filingtime.relational import union_by_name
from filingtime.sources import files
from filingtime.sources.tables import Fingerprint, create_small_table
from filingtime.sources.task_files import hash_files

# Maps each of a job's input roles to the files, folders or glob patterns supplied for it.
Inputs = Mapping[str, Sequence[str]]

RECORD_SCHEMA = "role string, given_as string, path string, size_bytes bigint, modified_at timestamp"

# Spark must load a whole file into memory to hash it. Larger files are streamed, producing the same digest.
WHOLE_FILE_BYTES = 256 * 2**20


class Checksum(NamedTuple):
    """The size and SHA-256 checksum of a table's files."""

    size_bytes: int
    sha256: str


def list_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each input's current data files and their metadata, without reading their content."""
    listings = [
        _read_data_files(spark, input_path).select(
            lit(role).alias("role"),
            lit(files.qualify_path(spark, input_path)).alias("given_as"),
            "path",
            col("_metadata.file_size").alias("size_bytes"),
            col("_metadata.file_modification_time").alias("modified_at"),
        )
        for role, paths in inputs.items()
        for input_path in dict.fromkeys(paths)
        if files.glob_exists(spark, input_path)
    ]
    return (
        union_by_name(listings)
        if listings
        else create_small_table(spark, [], RECORD_SCHEMA)
    )


def inputs_identity(spark: SparkSession, inputs: Inputs) -> dict:
    """Fingerprint the input file listing so that a resumed run can detect changed inputs."""
    fingerprint = Fingerprint.of(list_files(spark, inputs).drop("given_as"))
    return {"files": fingerprint.row_count, "listing_hash": fingerprint.row_hash}


def get_recorded_inputs(recorded_files: DataFrame) -> dict[str, list[str]]:
    """Reconstruct the input paths by role from a stored ``list_files`` table."""
    inputs: dict[str, list[str]] = {}
    for role, input_path in sorted(
        recorded_files.select("role", "given_as").distinct().collect()
    ):
        inputs.setdefault(role, []).append(input_path)
    return inputs


def find_changed_files(recorded_files: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the input files that were ``added``, ``removed`` or ``modified`` relative to ``recorded_files``."""

    def select_file_metadata(listing: DataFrame, alias: str) -> DataFrame:
        return listing.select(
            "role", "given_as", "path", struct("size_bytes", "modified_at").alias(alias)
        )

    before = select_file_metadata(
        recorded_files.filter(col("role").isin(*inputs)), "before"
    )
    after = select_file_metadata(
        list_files(recorded_files.sparkSession, inputs), "after"
    )
    return (
        before.join(after, ["role", "given_as", "path"], "full")
        .filter("NOT before <=> after")
        .selectExpr(
            "role",
            "path",
            "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'modified' END AS change",
        )
    )


def require_unchanged(recorded_files: DataFrame, inputs: Inputs) -> None:
    """Raise ``VerificationError`` with example paths if any input differs from ``recorded_files``."""
    if examples := find_changed_files(recorded_files, inputs).orderBy("path").take(5):
        details = ", ".join(f"{row.path} ({row.change})" for row in examples)
        raise VerificationError(
            f"Inputs have changed since they were recorded: {details}"
        )


def compute_checksums(
    spark: SparkSession, tables: Mapping[str, str], skip_unreadable: bool = False
) -> dict[str, Checksum]:
    """Compute the checksum of each table folder that has data files, hashing files in parallel.

    A table's checksum matches ``sha256sum * | LC_ALL=C sort | sha256sum`` run in its folder. With
    ``skip_unreadable``, files that the file system reports as corrupt count toward the size only.
    """
    listings = [
        _read_data_files(spark, path, ignoreCorruptFiles=skip_unreadable).select(
            lit(name).alias("name"), "path", "_metadata.file_name", "length", "content"
        )
        for name, path in tables.items()
        if files.exists(spark, path)
    ]
    if not listings:
        return {}
    data_files = union_by_name(listings)
    is_small = col("length") <= WHOLE_FILE_BYTES
    sizes = (
        data_files.groupBy("name").agg(F.sum("length"), count_if(~is_small)).collect()
    )
    file_digests = data_files.filter(is_small).select(
        "name", "file_name", sha2("content", 256).alias("digest")
    )
    if any(large_file_count for _, _, large_file_count in sizes):
        large_files = data_files.filter(~is_small).select("name", "file_name", "path")
        large_digests = large_files.mapInArrow(
            hash_files, "name string, file_name string, path string, digest string"
        )
        file_digests = file_digests.unionByName(large_digests.drop("path"))
    digest_lines = "array_join(sort_array(collect_list(concat(digest, '  ', file_name, '\\n'))), '')"
    table_digests = dict(
        file_digests.groupBy("name").agg(expr(f"sha2({digest_lines}, 256)")).collect()
    )
    return {
        name: Checksum(size, table_digests.get(name, "")) for name, size, _ in sizes
    }


def _read_data_files(spark: SparkSession, path: str, **options) -> DataFrame:
    return spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True, **options
    )
