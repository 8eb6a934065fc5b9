"""Helpers that build small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from filingtime.sources.tables import create_small_table

_SYLLABLES = "ba ke di lo mu né ra si to vü ga pe ño zi".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "key_",
    "kept",
    "size",
    "shard",
    "spans",
    "row",
    "number",
    "fingerprint",
    "value",
    "doc",
    "a.b",
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate lowercase text with twenty words per line and almost no repeated phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, num_words, 20)
    )


# (doc_id, text) rows that every operator must handle.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "Ünï códe 🙂 İ 漢字 \x00 ǅ   \x1c end"),
    (None, generate_text(70, 901)),
    (None, None),
    (-7, generate_text(80, 902)),
    (9006, generate_text(90, 903)),
    (9006, generate_text(90, 903)),
    (9006, generate_text(60, 904)),
    (9007, "again " * 3000),
    (9008, "x" * 20_000),
    (2**62, generate_text(65_000, 905)),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns with conflicting names, each set to its own name."""
    docs_df = create_small_table(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``tests.building.collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
