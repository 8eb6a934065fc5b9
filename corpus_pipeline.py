"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

Each stage takes the previous stage's output and the directory containing the other tables. Results are
checkpointed to Parquet, so losing an executor recomputes at most part of one stage.

Null and empty texts, null ids, duplicate rows and empty tables are handled as documented by each
stage's operator. Every stage except the last preserves all input columns, regardless of their names.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from filingtime.llm import decontamination, packing, quality_rules, secret_scan, simhash
from filingtime.session import build_session
from filingtime.sources import files
from filingtime.sources.scratch import Workspace, materialize
from filingtime.sources.tables import read_table, write_complete


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including all null and empty ones."""
    return quality_rules.drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, f"{sf_dir}/benchmark.parquet")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = secret_scan.redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    return (
        packing.pack_documents(docs)
        .withColumn("ids_crc32", crc32("ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, deleting each intermediate table once the next is written."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, f"{sf_dir}/documents.parquet")
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.free(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per padded training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a free path")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    files.require_absent(spark, args.output)
    write_complete(packing.assemble_sequences(run(spark, args.folder)), args.output)


if __name__ == "__main__":
    main()
