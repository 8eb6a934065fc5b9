"""Heuristic text quality rules, with results stored in a ledger of failure bitmasks.

Each text is read once to compute its metrics and set one bit per failed rule. A policy defines which
failures reject a document, so any past or future policy can be applied as a mask over the stored ledger.
Uses only built-in Spark functions and never shuffles the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    inline,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from filingtime.llm.columns import let, once, text_or_empty, unique_column_name
from filingtime.sources.tables import write_complete

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A quality check on text metrics. Its bit is persisted in ledgers and must never be reused."""

    bit: int
    name: str
    fails: Callable[[Column], Column]

    @property
    def mask(self) -> int:
        """Bitmask with only this rule's bit set."""
        return 1 << self.bit


RULES = (
    Rule(0, "too_short", lambda m: m.n_words < 50),
    Rule(1, "repetitive", lambda m: 2 * m.n_repeat_words > m.n_words),
    Rule(
        2,
        "odd_word_length",
        lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    ),
    Rule(3, "many_symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule(
        4,
        "repeated_lines",
        lambda m: (m.n_dup_lines >= 3) & (10 * m.n_dup_lines > 3 * m.n_lines),
    ),
    Rule(5, "shouting", lambda m: 2 * m.n_capital_runs > m.n_words),
    Rule(6, "few_letters", lambda m: 10 * m.n_letterless_words > 4 * m.n_words),
    Rule(7, "mostly_bullets", lambda m: 10 * m.n_bullet_lines > 9 * m.n_lines),
    Rule(8, "trailing_ellipses", lambda m: 10 * m.n_ellipsis_lines > 3 * m.n_lines),
    Rule(9, "somewhat_repetitive", lambda m: 5 * m.n_repeat_words > m.n_words),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Combined bitmask of the policy's rules. Raises ``KeyError`` for an unknown rule."""
        masks = {rule.name: rule.mask for rule in RULES}
        return sum(masks[name] for name in set(self.rules))

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        return failures.bitwiseAND(self.mask) == 0


BASE = Policy("1-base", ("too_short", "repetitive"))
STANDARD = Policy(
    "2-standard",
    (
        *BASE.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "shouting",
        "few_letters",
    ),
)
STRICT = Policy(
    "3-strict",
    (*STANDARD.rules, "mostly_bullets", "trailing_ellipses", "somewhat_repetitive"),
)
POLICIES = (BASE, STANDARD, STRICT)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``text`` metrics and the ``failures`` bitmask for each row of ``docs``.

    Null text is treated as empty: all counts are 0 and only ``too_short`` fails. Metrics cover the
    full text and take O(n log n) time. Null and duplicate ids pass through, other columns are
    ignored, and empty input produces empty output.
    """
    metrics_df = docs.select(
        "doc_id", once(_compute_text_metrics(text_or_empty())).alias("measured")
    )
    return metrics_df.select(
        "doc_id", "measured.*", _failure_bitmask(col("measured")).alias("failures")
    )


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write the ``build_ledger`` output to a new path, so policies can change without rescanning the text."""
    return write_complete(build_ledger(docs), path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add ``kept``, ``policy`` and ``reasons`` (comma-separated names of the policy's rules that failed)."""
    failures = col("failures")
    reasons = (
        when(failures.bitwiseAND(rule.mask & policy.mask) != 0, rule.name)
        for rule in RULES
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy": lit(policy.version),
            "reasons": concat_ws(",", *reasons),
        }
    )


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Filter ``docs`` to rows that pass ``policy``, preserving all columns. Rows are evaluated independently."""
    kept_col = unique_column_name(docs, "kept")
    passes_policy = policy.keeps(
        let(_compute_text_metrics(text_or_empty()), _failure_bitmask)
    )
    return (
        docs.withColumn(kept_col, once(passes_policy)).filter(kept_col).drop(kept_col)
    )


def ablate_rules(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Report each rule's impact on a corpus under ``policy``. An empty ledger produces no rows.

    ``failing_docs`` counts documents that fail the rule. ``decided_docs`` and ``decided_words`` cover those
    that fail no other enforced rule: they would be recovered by disabling the rule, or dropped by enabling it.
    ``always_fails`` is the bitwise AND of the failing documents' bitmasks, so any other bit set there
    identifies a rule that makes this one redundant.
    """
    rules = array(
        *(
            struct(lit(rule.name).alias("rule"), lit(rule.mask).alias("mask"))
            for rule in RULES
        )
    )
    fails_rule = "(failures & mask) != 0"
    is_sole_failure = f"{fails_rule} AND (failures & {policy.mask} & ~mask) = 0"
    return (
        _aggregate_by_failures(ledger)
        .select("*", inline(rules))
        .groupBy("rule", expr(f"(mask & {policy.mask}) != 0").alias("enforced"))
        .agg(
            expr(f"sum(if({fails_rule}, docs, 0))").alias("failing_docs"),
            expr(f"sum(if({is_sole_failure}, docs, 0))").alias("decided_docs"),
            expr(f"sum(if({is_sole_failure}, words, 0))").alias("decided_words"),
            expr(f"bit_and(if({fails_rule}, failures, NULL))").alias("always_fails"),
        )
    )


def compare_policies(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count the documents and words retained by each policy. An empty ledger produces no rows."""
    policy_results = (
        struct(
            lit(policy.version).alias("policy"),
            policy.keeps(col("failures")).alias("kept"),
        )
        for policy in policies
    )
    return (
        _aggregate_by_failures(ledger)
        .select("*", inline(array(*policy_results)))
        .groupBy("policy")
        .agg(
            expr("sum(if(kept, docs, 0))").alias("kept_docs"),
            expr("sum(if(kept, words, 0))").alias("kept_words"),
        )
    )


def _aggregate_by_failures(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _failure_bitmask(measured: Column) -> Column:
    return sum(rule.fails(measured).cast("long") * rule.mask for rule in RULES)


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capital_runs": regexp_count(text, lit(r"\p{Lu}\p{Lu}+")),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(r"\s[^\p{L}\s]++(?!\S)")
            ),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
                )
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    words = regexp_extract_all(text, lit(_WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        words, lambda words: let(lines, lambda lines: build_metrics(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, which are detected by sorting their 64-bit hashes."""
    trigrams = transform(
        sequence(lit(0), size(words) - 3),
        lambda pos: struct(
            xxhash64(words[pos], words[pos + 1], words[pos + 2]).alias("hash"),
            pos.alias("at"),
        ),
    )

    def count_covered_words(ordered: Column) -> Column:
        dup_indices = F.filter(
            sequence(lit(1), size(ordered) - 1),
            lambda i: ordered[i].hash == ordered[i - 1].hash,
        )
        starts = array_distinct(
            flatten(
                transform(
                    dup_indices, lambda i: array(ordered[i - 1].at, ordered[i].at)
                )
            )
        )
        return size(
            array_distinct(
                flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
            )
        )

    return let(sort_array(trigrams), count_covered_words)
