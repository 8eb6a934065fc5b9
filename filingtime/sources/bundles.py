"""Export and restore bundles: portable sets of tables that are verified against a manifest on restore."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from filingtime.errors import BundleVerificationError, InputError
from filingtime.session import run_concurrently
from filingtime.sources import files
from filingtime.sources.lineage import compute_checksums
from filingtime.sources.runs import utc_now
from filingtime.sources.tables import (
    Fingerprint,
    read_table,
    create_small_table,
    write_fingerprinted,
    write_table,
)

FORMAT_VERSION = 1
MANIFEST = "manifest.parquet"
METADATA = "metadata.json"

_RESERVED_NAMES = ("manifest", "metadata")
_SAFE_NAME_PATTERN = r"[A-Za-z][A-Za-z0-9_]*"
_MANIFEST_SCHEMA = """table_name string, filename string, column_names array<string>, column_types array<string>,
    row_count bigint, row_hash bigint, size_bytes bigint, sha256 string"""


def export_bundle(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Write all ``tables``, or those in ``names``, as a bundle of ZSTD Parquet, and return its manifest.

    Each table is read back and verified after writing. The bundle is published atomically.
    """
    names = list(dict.fromkeys(tables if names is None else names))
    if invalid_names := [
        name
        for name in names
        if name not in tables or not re.fullmatch(_SAFE_NAME_PATTERN, name)
    ]:
        raise InputError(f"Unknown or unsafe table names: {invalid_names}")
    filenames = {
        name: f"{'table_' if name.lower() in _RESERVED_NAMES else ''}{name}.parquet"
        for name in names
    }
    if len({filename.lower() for filename in filenames.values()}) < len(names):
        raise InputError(
            f"These tables cannot all have a file name of their own: {names}"
        )

    with files.staged(spark, output) as bundle:
        paths = {name: f"{bundle}/{filename}" for name, filename in filenames.items()}
        fingerprints = run_concurrently(
            spark,
            *(
                partial(write_fingerprinted, tables[name], paths[name])
                for name in names
            ),
        )
        checksums = compute_checksums(spark, paths)
        rows = [
            (name, filenames[name], *astuple(fingerprint), *checksums[name])
            for name, fingerprint in zip(names, fingerprints)
        ]
        write_table(
            create_small_table(spark, rows, _MANIFEST_SCHEMA).coalesce(1),
            f"{bundle}/{MANIFEST}",
        )
        files.write_json(
            spark,
            f"{bundle}/{METADATA}",
            {"format_version": FORMAT_VERSION, "created_at": utc_now()},
        )
    return read_manifest(spark, output)


def export_folder(
    spark: SparkSession, folder: str, output: str, *, names: Sequence[str] = ()
) -> DataFrame:
    """Export the ``<name>.parquet`` tables in a folder, such as a release candidate, as a bundle."""
    table_names = [
        name.removesuffix(".parquet")
        for name in files.list_folder(spark, folder)
        if name.endswith(".parquet")
    ]
    tables = {
        name: read_table(spark, f"{folder}/{name}.parquet")
        for name in table_names
        if not names or name in names
    }
    return export_bundle(spark, tables, output, names or None)


def read_manifest(spark: SparkSession, bundle: str) -> DataFrame:
    """Read a bundle's manifest: one row per table with its file name, columns, fingerprint and checksum."""
    return read_table(spark, f"{bundle}/{MANIFEST}", schema=_MANIFEST_SCHEMA)


def restore_bundle(
    spark: SparkSession, bundle: str, destination: str
) -> dict[str, DataFrame]:
    """Atomically copy a bundle's tables to ``<destination>/tables`` and return them.

    ``BundleVerificationError`` reports each table as ``ok``, ``unsupported_version``, ``checksum_mismatch``,
    ``schema_mismatch`` or ``content_mismatch``. Checksums are verified before any table is parsed as Parquet.
    """
    if files.list_folder(spark, destination):
        raise FileExistsError(f"{destination} is not empty")
    entries = {row["table_name"]: row for row in read_manifest(spark, bundle).collect()}
    if (
        files.read_json(spark, f"{bundle}/{METADATA}").get("format_version")
        != FORMAT_VERSION
    ):
        raise BundleVerificationError(
            bundle, dict.fromkeys(entries, "unsupported_version")
        )
    for name, entry in entries.items():
        if not (
            re.fullmatch(_SAFE_NAME_PATTERN, name)
            and re.fullmatch(_SAFE_NAME_PATTERN + r"\.parquet", entry["filename"])
        ):
            raise InputError(
                f"The manifest of {bundle} points outside it: {name}, {entry['filename']}"
            )

    paths = {name: f"{bundle}/{entry['filename']}" for name, entry in entries.items()}
    verified_names = {
        name
        for name, checksum in compute_checksums(spark, paths).items()
        if checksum.sha256 == entries[name]["sha256"]
    }
    _require_ok(
        bundle,
        {
            name: "ok" if name in verified_names else "checksum_mismatch"
            for name in entries
        },
    )

    with files.staged(spark, f"{destination}/tables") as staging_path:

        def restore_table(name: str) -> str:
            fingerprint = write_fingerprinted(
                read_table(spark, paths[name]), f"{staging_path}/{name}.parquet"
            )
            return _compare_fingerprint(fingerprint, entries[name])

        statuses = run_concurrently(
            spark, *(partial(restore_table, name) for name in entries)
        )
        _require_ok(bundle, dict(zip(entries, statuses)))
    return {
        name: read_table(spark, f"{destination}/tables/{name}.parquet")
        for name in entries
    }


def _compare_fingerprint(actual: Fingerprint, entry: Row) -> str:
    if (actual.column_names, actual.column_types) != (
        entry["column_names"],
        entry["column_types"],
    ):
        return "schema_mismatch"
    return (
        "ok"
        if (actual.row_count, actual.row_hash)
        == (entry["row_count"], entry["row_hash"])
        else "content_mismatch"
    )


def _require_ok(bundle: str, statuses: dict[str, str]) -> None:
    if any(status != "ok" for status in statuses.values()):
        raise BundleVerificationError(bundle, statuses)
