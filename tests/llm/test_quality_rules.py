"""Test the quality rule ledger against Python and SQL reference implementations. The low-quality texts are synthetic."""

import re
from collections import Counter

import pytest

from filingtime.llm import quality_rules, queries, queries_sql
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_table, get_dataset_dir, run_sql
from tests.llm.building import EDGE_CASE_ROWS, corpus, sort_rows, generate_text

TEXT_BY_FAILED_RULES = {
    "": generate_text(50, 1),
    "too_short": generate_text(49, 2),
    "repetitive,somewhat_repetitive": " ".join([generate_text(18, 3)] * 4),
    "odd_word_length": " ".join(word * 5 for word in generate_text(60, 4).split()),
    "many_symbols": generate_text(60, 5).replace(" ", "# "),
    "repeated_lines": generate_text(100, 6).replace("\n", "\nmore\n"),
    "shouting": generate_text(60, 7).upper(),
    "few_letters": generate_text(30, 8) + " " + " ".join(map(str, range(100, 130))),
    "mostly_bullets": "- " + generate_text(100, 9).replace("\n", "\n- "),
    "trailing_ellipses": generate_text(100, 10).replace("\n", "...\n"),
    "too_short,shouting": generate_text(20, 11).upper(),
}


def reference_metrics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rules") / "ledger")
    return quality_rules.write_ledger(
        corpus(spark, enumerate(TEXT_BY_FAILED_RULES.values())), path
    )


def test_metrics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\nx\r\nx\n \n \n\nx",
        "<a|b> $5 & 7%",
        "a b\nc a\tb c",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_sorted_rows(
        quality_rules.build_ledger(corpus(spark, rows)), *columns
    )
    assert actual == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(ledger):
    result_df = quality_rules.apply_policy(ledger, quality_rules.STRICT)
    assert collect_sorted_rows(result_df, "doc_id", "reasons") == list(
        enumerate(TEXT_BY_FAILED_RULES)
    )


def test_compares_policies_using_stored_bitmasks(ledger):
    retained_counts = collect_sorted_rows(
        quality_rules.compare_policies(ledger), "policy", "kept_docs"
    )
    assert retained_counts == [("1-base", 8), ("2-standard", 3), ("3-strict", 1)]


def test_ablation_reports_marginal_effect_of_each_rule(ledger):
    stats_by_rule = {
        rule: stats
        for rule, *stats in collect_sorted_rows(quality_rules.ablate_rules(ledger))
    }
    assert stats_by_rule["shouting"] == [True, 2, 1, 60, 0b100000]
    assert stats_by_rule["trailing_ellipses"] == [False, 1, 1, 100, 1 << 8]
    assert stats_by_rule["somewhat_repetitive"] == [False, 1, 0, 0, 1 << 9 | 0b10]


def test_filter_preserves_columns_and_computes_metrics_once_in_jvm(spark, capsys):
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    filtered_df = quality_rules.drop_rejected(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, -7, 9006, 9006, 9006, 2**62)
    ]
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1 and not re.search("Python|InArrow", plan)


def test_empty_corpus(spark):
    assert (
        quality_rules.ablate_rules(
            quality_rules.build_ledger(corpus(spark, []))
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark):
    dataset_dir = get_dataset_dir("sf0.01")
    assert_same_table(
        queries.rule_verdicts(spark, dataset_dir),
        run_sql(dataset_dir, queries_sql.RULE_VERDICTS),
    )
