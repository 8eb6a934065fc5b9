"""Test the pipeline end to end on synthetic documents, with one case per stage, and check the query output columns."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from filingtime.llm import queries
from filingtime.llm.token_ids import default_tokenizer_path
from tests.building import collect_sorted_rows
from tests.llm.building import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text

BENCHMARK_ITEM = generate_text(30, 100)


def write_corpus(dataset_dir, rows: list[tuple]) -> str:
    doc_ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_columns = dict.fromkeys((*CONFLICTING_COLUMN_NAMES, "n_chars"), doc_ids)
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts} | extra_columns),
        dataset_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        dataset_dir / "benchmark.parquet",
    )
    return str(dataset_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [
        generate_text(400, 1),
        generate_text(400, 1).replace(" b", "  B"),
        generate_text(80, 2).upper(),
        f"{generate_text(80, 3)} {BENCHMARK_ITEM}",
    ]
    rows = [
        *enumerate([*texts, f"{generate_text(80, 4)} password: made-up-1"]),
        *EDGE_CASE_ROWS,
    ]
    chunks = collect_sorted_rows(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows)),
        "doc_id",
        "doc_tokens",
        "start",
        "ids",
    )
    token_ids_by_doc: dict[tuple, list[int]] = {}
    for doc_id, token_count, _, token_bytes in chunks:
        token_ids_by_doc.setdefault((doc_id, token_count), []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    actual = [
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for (doc_id, _), token_ids in token_ids_by_doc.items()
    ]
    clean_rows = [
        (None, generate_text(70, 901)),
        (-7, generate_text(80, 902)),
        (0, texts[0]),
        (4, f"{generate_text(80, 4)} password: [SECRET]"),
    ]
    assert actual == [
        *clean_rows,
        (9006, generate_text(60, 904)),
        (9006, generate_text(90, 903)),
        EDGE_CASE_ROWS[-1],
    ]


def test_redaction_recomputes_character_count(spark, tmp_path):
    dataset_dir = write_corpus(tmp_path, [(1, "token=made-up-value"), (2, None)])
    docs_df = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, dataset_dir)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == [
        (1, "token=[SECRET]", 14),
        (2, None, None),
    ]


def test_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_corpus(tmp_path, []), f"{tmp_path}/sequences"])
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert (sequences_df.columns, sequences_df.count()) == (
        ["sequence_id", "ids", "doc_ids", "lengths"],
        0,
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, text, expected",
    [
        (queries.simhash_groups, None, ("0" * 16, 1)),
        (
            queries.balanced_shards,
            "é",
            (3, zlib.crc32("é".encode()), "bytes", 4, 0, None),
        ),
        (queries.packed_pieces, None, (0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0, 0)),
        (queries.repeated_passages, f"é{'a' * 201}!", (204, 201, 1, digest("é!"))),
        (
            queries.secret_findings,
            "é token=made-up",
            (1, 0, 0, digest("assign:2:15"), "assign:2:15"),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_digests_for_single_document(spark, tmp_path, query, text, expected):
    assert collect_sorted_rows(query(spark, write_corpus(tmp_path, [(1, text)]))) == [
        (1, *expected)
    ]
