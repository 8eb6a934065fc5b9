"""Test the secret scan against reference regular expressions and check its error rates. All credentials are fake."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, transform

from filingtime.llm import randomness, secret_scan
from tests.building import collect_sorted_rows
from tests.llm.building import EDGE_CASE_ROWS, corpus, sort_rows, generate_text

HEX = "9f86d081884c7d659a2feaa0c55ad015"
ACCESS = "AKIA" + "MADEUP" * 3
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def reference_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_pattern_spans_use_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "🙂",
        "é",
        "abc",
        HEX[:12],
        HEX,
    ]
    fragments += [ACCESS, ACCESS[:10]]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token: token: abcdefg",
        f"secret={HEX}",
        ACCESS[:19],
        HEX[:23],
        f"é token={HEX} " * 3000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    spans_expr = "transform(filter(spans, s -> s.kind != 'random'), s -> concat_ws(':', s.kind, s.start, s.end))"
    actual = collect_sorted_rows(
        secret_scan.find_secrets(corpus(spark, rows)).selectExpr("doc_id", spans_expr)
    )
    assert actual == sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)


def test_assignment_span_includes_key_but_only_value_is_redacted(spark):
    docs_df = corpus(spark, [(1, 'é "Password" : "made-up", secret=short')])
    spans_df = secret_scan.find_secrets(docs_df).selectExpr("inline(spans)")
    assert collect_sorted_rows(spans_df, "kind", "start", "end") == [("assign", 3, 23)]
    assert collect_sorted_rows(secret_scan.redact_secrets(docs_df), "text") == [
        ('é "Password" : "[SECRET]", secret=short',)
    ]


def test_detects_random_tokens_and_ignores_non_random_tokens(spark):
    rng = random.Random(2)
    alphabets = list(randomness.ENCODINGS.values())
    random_tokens = [
        (i, "".join(rng.choices(alphabet, k=40)))
        for i, alphabet in enumerate(alphabets * 100)
    ]
    non_random_tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameAndClass",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
        "org/articles/2020/05/how-to-bake-bread",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "a1b2" * 10,
        "0" * 23,
        *("".join(generate_text(5, seed).split()) for seed in range(300)),
    ]
    rows = [(i % len(alphabets), f"use {token} here") for i, token in random_tokens] + [
        (-1, token) for token in non_random_tokens
    ]
    spans_df = secret_scan.find_secrets(corpus(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    detection_counts = Counter(
        collect_sorted_rows(
            spans_df.filter("kind = 'random'"), "doc_id", "start", "end"
        )
    )
    assert set(detection_counts) == {(i, 4, 44) for i in range(len(alphabets))}
    assert min(detection_counts.values()) >= 90


def test_each_randomness_test_detects_its_target_bias(spark):
    rng = random.Random(3)
    letters = rng.choices("abcdef", k=100)
    digits = rng.choices("0123456789", k=100)
    ascending_runs = [
        "".join(sorted(rng.choices("0123456789abcdef", k=12))) for _ in range(30)
    ]
    non_uniform = "".join(rng.choices("01234abc", k=200))
    alternating = "".join(map(str.__add__, letters, digits))
    tokens_df = corpus(
        spark, enumerate([non_uniform, alternating, "".join(ascending_runs), HEX])
    )
    results_df = tokens_df.select(
        "doc_id", randomness.run_randomness_tests(col("text")).alias("result")
    )
    *biased_results, control = (result for _, result in collect_sorted_rows(results_df))
    for result, p_value_field in zip(
        biased_results, ("p_uniform", "p_runs", "p_serial")
    ):
        assert result[p_value_field] < 1e-6 and result["p_random"] < 1e-5
    assert (control["encoding"], control["bits"]) == ("hex", 128) and control[
        "p_random"
    ] > 0.05 > control["p_text"]


def test_randomness_tests_do_not_truncate_long_tokens(spark):
    rng = random.Random(4)
    tokens = [
        rng.randbytes(length).hex()[:length]
        for length in (1024, 1025, 1026, 2049, 200_000)
    ]
    docs_df = corpus(spark, enumerate([*tokens, *(token[::-1] for token in tokens)]))
    results = [
        result
        for _, result in collect_sorted_rows(
            docs_df.select("doc_id", randomness.run_randomness_tests(col("text")))
        )
    ]
    for token, forward_result, reversed_result in zip(
        tokens, results, results[len(tokens) :]
    ):
        lag_product_sum = sum(
            (int(a, 16) - 7.5) * (int(b, 16) - 7.5) for a, b in pairwise(token)
        )
        z_score = lag_product_sum / (255 / 12) / math.sqrt(len(token) - 1)
        assert forward_result["p_serial"] == pytest.approx(
            math.erfc(abs(z_score) / math.sqrt(2)), abs=1e-6
        )
        assert forward_result == reversed_result and forward_result["bits"] == 4 * len(
            token
        )


def test_normal_tail_and_benjamini_hochberg_threshold(spark):
    z_scores = [-3.0, -0.5, 0.0, 1.0, 4.0]
    result_df = spark.range(1).select(
        transform(lit(z_scores), randomness.normal_tail),
        randomness.benjamini_hochberg_threshold(lit([0.5, 0.03, 0.001, 0.035]), 0.05),
        randomness.benjamini_hochberg_threshold(lit([0.5, 0.03]), 0.05),
    )
    expected_tails = pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores], abs=1e-7
    )
    assert tuple(result_df.first()) == (expected_tails, 0.035, None)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, capsys):
    docs_df = corpus(
        spark, [(1, f'🙂 token = "x-{HEX}-y", é {ACCESS}'), *EDGE_CASE_ROWS]
    )
    redacted_df = secret_scan.redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(
        [(1, '🙂 token = "[SECRET]", é [SECRET]'), *EDGE_CASE_ROWS]
    )
    redacted_df.explain()
    assert not re.search("Python|InArrow", capsys.readouterr().out)


def test_empty_corpus(spark):
    assert secret_scan.find_secrets(corpus(spark, [])).count() == 0
