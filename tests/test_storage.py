"""Tests for table fingerprints, bundles, input tracking and checkpoint directories."""

import hashlib
import json
import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filingtime.errors import BundleVerificationError, InputError, VerificationError
from filingtime.plans import track
from filingtime.queries import releases
from filingtime.queries.dataset import Dataset
from filingtime.sources import bundles, files, scratch
from filingtime.sources.tables import Fingerprint, create_small_table, write_complete
from tests.building import (
    make_dataframe,
    header_row,
    live_row,
    collect_sorted_rows,
    write,
)
from tests.comparing import assert_same_table


def test_fingerprint_detects_changes_but_ignores_row_order_and_partitioning(spark):
    def compute_fingerprint(*rows, num_partitions=1):
        return Fingerprint.of(
            create_small_table(spark, rows, "a string, b string").repartition(
                num_partitions
            )
        )

    original = compute_fingerprint(("x", None), ("y", "z"), ("y", "z"))
    assert (
        compute_fingerprint(("y", "z"), ("x", None), ("y", "z"), num_partitions=3)
        == original
    )
    altered = [
        compute_fingerprint((None, "x"), ("y", "z"), ("y", "z")),
        compute_fingerprint(("x", ""), ("y", "z"), ("y", "z")),
        compute_fingerprint(("x", None), ("yz", ""), ("yz", "")),
        compute_fingerprint(("x", None), ("x", None), ("y", "z")),
        compute_fingerprint(("x", None)),
        compute_fingerprint(),
    ]
    assert len(
        {fingerprint.row_hash for fingerprint in [original, *altered]}
    ) == 1 + len(altered)


def test_exported_release_fingerprint_matches_source(spark, awkward_folder):
    columns = ("table_name", "row_count", "row_hash")
    source_fingerprint = Fingerprint.of(Dataset(spark, awkward_folder).prior)
    expected = (
        "prior_release",
        source_fingerprint.row_count,
        source_fingerprint.row_hash,
    )
    assert expected in collect_sorted_rows(
        releases.table_fingerprints(spark, awkward_folder), *columns
    )
    manifest_df = releases.export_evidence_bundle(spark, awkward_folder)
    expected_entry = (
        *expected,
        "prior_release.parquet",
        ",".join(source_fingerprint.column_names),
    )
    assert (
        expected_entry
        in collect_sorted_rows(manifest_df, *columns, "filename", "column_names")
        and manifest_df.count() == 4
    )


def test_row_count_mismatch_leaves_no_output(spark, tmp_path):
    with pytest.raises(VerificationError):
        write_complete(spark.range(3), f"{tmp_path}/table", expected_rows=4)
    assert os.listdir(tmp_path) == []


@pytest.fixture(scope="module")
def tables(spark) -> dict:
    return {
        "headers": make_dataframe(
            spark, "header_observations", [header_row("a", "2025-03-30T02:30")] * 2
        ),
        "manifest": spark.range(2).selectExpr(
            "map('k', array(id)) AS nested", "X'00FF' AS `odd.name`"
        ),
        "empty": make_dataframe(spark, "live_observations", []),
    }


@pytest.fixture(scope="module")
def bundle(spark, tables, tmp_path_factory) -> Path:
    bundle_dir = tmp_path_factory.mktemp("export") / "bundle"
    bundles.export_bundle(spark, tables, str(bundle_dir))
    return bundle_dir


def test_bundle_round_trip_preserves_tables(spark, tables, bundle, tmp_path):
    restored = bundles.restore_bundle(spark, str(bundle), str(tmp_path))
    assert restored.keys() == tables.keys()
    assert all(
        Fingerprint.of(restored[name]) == Fingerprint.of(df)
        for name, df in tables.items()
    )
    assert_same_table(restored["headers"], tables["headers"])
    with pytest.raises(FileExistsError):
        bundles.restore_bundle(spark, str(bundle), str(tmp_path))


def test_manifest_matches_written_files(spark, bundle):
    entries = {
        row.table_name: row
        for row in bundles.read_manifest(spark, str(bundle)).collect()
    }
    assert entries["manifest"].filename == "table_manifest.parquet"
    part_files = list((bundle / entries["headers"].filename).glob("part-*"))
    listing = "".join(
        sorted(
            f"{hashlib.sha256(part.read_bytes()).hexdigest()}  {part.name}\n"
            for part in part_files
        )
    )
    assert entries["headers"].sha256 == hashlib.sha256(listing.encode()).hexdigest()
    nonempty_part_metadata = next(
        metadata for metadata in map(pq.read_metadata, part_files) if metadata.num_rows
    )
    assert nonempty_part_metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    "names", [["absent"], ["../up"], ["manifest", "table_manifest"]]
)
def test_export_rejects_unknown_unsafe_and_colliding_table_names(
    spark, tmp_path, names
):
    available_tables = dict.fromkeys(
        ("../up", "manifest", "table_manifest"), spark.range(1)
    )
    with pytest.raises(InputError):
        bundles.export_bundle(spark, available_tables, f"{tmp_path}/bundle", names)
    assert os.listdir(tmp_path) == []


def copy_tampered_bundle(
    bundle: Path, copy: Path, format_version: int = 1, **overrides
) -> str:
    """Copy a bundle, overriding its format version or the manifest values for the ``headers`` table."""
    shutil.copytree(
        bundle, copy, ignore=shutil.ignore_patterns(bundles.MANIFEST, "*metadata.json*")
    )
    manifest = pq.read_table(bundle / bundles.MANIFEST)
    entries = [
        entry | (overrides if entry["table_name"] == "headers" else {})
        for entry in manifest.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(entries, manifest.schema), copy / bundles.MANIFEST
    )
    (copy / bundles.METADATA).write_text(json.dumps({"format_version": format_version}))
    return str(copy)


@pytest.mark.parametrize(
    ("change", "status"),
    [
        ({"format_version": 2}, "unsupported_version"),
        ({"sha256": "0" * 64}, "checksum_mismatch"),
        ({"filename": "lost.parquet"}, "checksum_mismatch"),
        ({"column_types": ["string"]}, "schema_mismatch"),
        ({"row_count": 1}, "content_mismatch"),
        ({"row_hash": 1}, "content_mismatch"),
    ],
)
def test_any_verification_failure_aborts_entire_restore(
    spark, bundle, tmp_path, change, status
):
    with pytest.raises(BundleVerificationError) as exc_info:
        bundles.restore_bundle(
            spark,
            copy_tampered_bundle(bundle, tmp_path / "forged", **change),
            f"{tmp_path}/restored",
        )
    assert exc_info.value.statuses["headers"] == status
    assert files.list_folder(spark, f"{tmp_path}/restored") == []


@pytest.mark.parametrize(
    "filename", ["../log.parquet", "/data/log.parquet", "*.parquet", "file:log.parquet"]
)
def test_restore_rejects_manifest_paths_outside_bundle(
    spark, bundle, tmp_path, filename
):
    with pytest.raises(InputError, match="outside"):
        bundles.restore_bundle(
            spark,
            copy_tampered_bundle(bundle, tmp_path / "forged", filename=filename),
            f"{tmp_path}/restored",
        )


def test_input_tracking_reports_added_removed_and_modified_files(spark, tmp_path):
    for name in ("log/kept", "log/touched", "log/removed", "steady/file", "gone/file"):
        write(tmp_path / name, "live_observations", [live_row(name, "")])
    inputs = {role: [f"{tmp_path}/{role}"] for role in ("log", "steady", "gone", "new")}
    track.record_inputs(spark, inputs, f"{tmp_path}/record")
    (tmp_path / "steady" / "_SUCCESS").write_text("not data")
    assert track.changed_input_files(
        spark, f"{tmp_path}/record/inputs.parquet"
    ).isEmpty()

    os.utime(tmp_path / "log" / "touched", (0, 0))
    (tmp_path / "log" / "removed").rename(tmp_path / "log" / "added")
    (tmp_path / "gone").rename(tmp_path / "new")
    assert collect_sorted_rows(
        track.compare_inputs(spark, f"{tmp_path}/record", f"{tmp_path}/differing")
    ) == [
        ("gone", True, 1, 0),
        ("log", True, 3, 3),
        ("new", True, 0, 1),
        ("steady", False, 1, 1),
    ]
    diff_df = spark.read.parquet(f"{tmp_path}/differing").filter("role = 'log'")
    changes = [
        (Path(path).name, change) for _, path, change in collect_sorted_rows(diff_df)
    ]
    assert changes == [
        ("added", "added"),
        ("removed", "removed"),
        ("touched", "modified"),
    ]


def test_checkpoint_dir_is_read_from_config_and_required_on_clusters():
    def make_stub_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert (
        scratch.get_checkpoint_folder(make_stub_session("yarn", "hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    assert scratch.get_checkpoint_folder(make_stub_session("local[8]", None))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(InputError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_folder(make_stub_session(master, None))
