"""Run each corpus operator with its production settings on a folder of ``<name>.parquet`` tables.

Large outputs, such as retained bytes and token ids, are reported as digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from filingtime.llm import (
    decontamination,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    site_templates,
    substring_dedup,
    surrogates,
)
from filingtime.llm.columns import text_bytes
from filingtime.sources.tables import read_table

SHARDS = 8
QUALITY_THRESHOLD = 0.3

SURROGATE_KEY_SETTING = "spark.filingtime.surrogates.secret"
# Not secure: anyone can reproduce this key's surrogates. Only a fallback for trial runs with no key configured.
_DEMO_KEY = "trial key"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a 20% ``held_out`` split excluded from training."""
    docs = _load_table(spark, folder, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = quality_classifier.fit_quality_model(
        docs, _load_table(spark, folder, "labels").filter(~held_out)
    )
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key configured in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY).encode()
    return surrogates.replace_personal_data(
        _load_table(spark, folder, "documents").select("doc_id", "text"), key
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the item with the highest coverage."""
    return decontamination.flag_contaminated(
        _load_table(spark, folder, "documents"), _load_table(spark, folder, "benchmark")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(_load_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal byte size.

    ``law`` names the quantity being balanced. Range boundaries are not stable when the shard count
    changes, so ``grown_shard`` is always null.
    """
    docs = _load_table(spark, folder, "documents").select(
        "doc_id", "text", crc32(text_bytes()).alias("text_crc32")
    )
    return sharding.assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk with a checksum of its token ids and its position in a 2,048-token sequence."""
    chunks = packing.tokenize_and_chunk(_load_table(spark, folder, "documents"))
    return packing.assign_chunks_to_sequences(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in duplicate substrings of at least 200 bytes, and a digest of the rest."""
    return substring_dedup.remove_duplicate_substrings(
        _load_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based findings."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(_load_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, its length, and the number of site template subtrees removed."""
    texts = site_templates.extract_main_text(_load_table(spark, folder, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, whether it fails the base rules, and whether it passes the standard policy."""
    results = quality_rules.apply_policy(
        quality_rules.build_ledger(_load_table(spark, folder, "documents"))
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE.keeps(col("failures"))).alias("base_failed"),
        *("kept", "failures", "reasons", "policy"),
    )


def _load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, f"{folder}/{name}.parquet")
