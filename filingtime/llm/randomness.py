"""Column expressions that test whether a token was drawn at random from its encoding's alphabet.

Two null hypotheses are tested separately. The first, that the token is random, is checked with a
chi-squared test on character frequencies, a runs test on character classes and a serial correlation
test. The second is that the token is ordinary text. Short words pass every randomness test because
the sample is too small, so detections must be based on the second p-value.
"""

import math
import re
from collections import Counter
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    cbrt,
    coalesce,
    exp,
    least,
    lit,
    log2,
    octet_length,
    position,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from filingtime.llm.columns import let

_ALPHANUMERIC = ascii_uppercase + ascii_lowercase + digits

# Order matters: a token gets the first encoding whose alphabet contains all of its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
    "mixed": _ALPHANUMERIC + "+/-_",
}

# Null model for ordinary words and identifiers: the index of coincidence, the three-character coincidence
# rate relative to its square, and the character class transition rates for single-case and mixed-case text.
_TEXT_COINCIDENCE = 0.055
_TEXT_TRIPLE_FACTOR = 1.3
_TEXT_CHANGES_ONE_CASE = 0.1
_TEXT_CHANGES_BOTH_CASES = 0.4

_CLASS_RUN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"
# A token can be an entire embedded file, so it is split into chunks that overlap by one character.
_CHUNK_PATTERN = "(?=(.{2,1025})).{1,1024}"


def run_randomness_tests(token: Column) -> Column:
    """Run the tests on a token of at least three characters, all from the last alphabet in ``ENCODINGS``.

    ``encoding`` is the inferred encoding and ``bits`` is the entropy of a random token of that encoding
    and length. ``p_uniform``, ``p_runs`` and ``p_serial`` are two-sided p-values under the randomness
    hypothesis, and ``p_random`` combines them with a Bonferroni correction. ``p_text`` is the probability
    that ordinary text of this length has as few repeated characters and as many character class
    transitions. All p-values use normal approximations.
    """

    def compute_chunk_stats(kind: Column, chunk: Column, characters: Column) -> Column:
        centred = transform(
            characters, lambda c: position(c, kind.alphabet) - (kind.size + 1) / 2
        )
        lag_products = let(
            centred,
            lambda x: transform(
                F.slice(x, 2, size(x)), lambda x_next, i: x_next * x[i]
            ),
        )
        return struct(
            array_join(array_distinct(characters), "").alias("symbols"),
            (regexp_count(chunk, lit(_CLASS_RUN)) - 1).alias("changes"),
            _array_sum(lag_products).alias("products"),
        )

    def merge_chunk_stats(chunk_stats: Column) -> Column:
        length = octet_length(token).cast("double")
        symbols = array_distinct(split(array_join(chunk_stats["symbols"], ""), ""))
        counts = transform(
            symbols, lambda symbol: length - octet_length(replace(token, symbol))
        )
        return struct(
            length.alias("n"),
            _array_sum(transform(counts, lambda count: count * (count - 1) / 2)).alias(
                "coincidences"
            ),
            _array_sum(chunk_stats["changes"]).alias("changes"),
            _array_sum(chunk_stats["products"]).alias("products"),
        )

    def compute_token_stats(kind: Column) -> Column:
        chunks = regexp_extract_all(token, lit(_CHUNK_PATTERN), 1)
        return let(
            transform(
                chunks,
                lambda chunk: let(
                    split(chunk, ""), partial(compute_chunk_stats, kind, chunk)
                ),
            ),
            merge_chunk_stats,
        )

    return let(
        _infer_encoding(token),
        lambda kind: let(compute_token_stats(kind), partial(_compute_p_values, kind)),
    )


def benjamini_hochberg_threshold(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value that is significant under Benjamini-Hochberg at level ``fdr``, or null if none is."""
    return let(
        sort_array(p_values),
        lambda p: array_max(F.filter(p, lambda x, i: x * size(p) <= fdr * (i + 1))),
    )


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function at ``z`` to within 1e-7 (Abramowitz and Stegun, 26.2.17)."""

    def approximate_tail(z: Column) -> Column:
        series = lit(0.0)
        for coefficient in reversed(
            (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
        ):
            series = (series + coefficient) / (1 + 0.2316419 * F.abs(z))
        upper_tail = series * exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return F.abs((z < 0).cast("double") - upper_tail)

    return let(z, approximate_tail)


def _infer_encoding(token: Column) -> Column:
    candidates = []
    for name, alphabet in ENCODINGS.items():
        class_counts = Counter(
            (c.isdigit(), c.isupper(), c.islower()) for c in alphabet
        )
        class_probs = [count / len(alphabet) for count in class_counts.values()]
        is_mixed_case = "a" in alphabet and "A" in alphabet
        params = {
            "encoding": name,
            "alphabet": alphabet,
            "size": float(len(alphabet)),
            "same_two": sum(prob**2 for prob in class_probs),
            "same_three": sum(prob**3 for prob in class_probs),
            "text_coincidence": max(_TEXT_COINCIDENCE, 2 / len(alphabet)),
            "text_changes": (
                _TEXT_CHANGES_BOTH_CASES if is_mixed_case else _TEXT_CHANGES_ONE_CASE
            ),
        }
        params_struct = struct(
            *(lit(value).alias(field) for field, value in params.items())
        )
        candidates.append(
            when(token.rlike(f"^[{re.escape(alphabet)}]*+$"), params_struct)
        )
    return coalesce(*candidates)


def _compute_p_values(kind: Column, seen: Column) -> Column:
    n, dof = seen.n, kind.size - 1
    chi_squared = kind.size * (2 * seen.coincidences + n) / n - n
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    z_uniform = (cbrt(chi_squared / dof) - 1 + 2 / (9 * dof)) / sqrt(2 / (9 * dof))
    p_same_class = kind.same_two
    z_runs = (seen.changes - (n - 1) * (1 - p_same_class)) / sqrt(
        (n - 1) * p_same_class * (1 - p_same_class)
        + 2 * (n - 2) * (kind.same_three - p_same_class * p_same_class)
    )
    z_serial = 12 * seen.products / (kind.size * kind.size - 1) / sqrt(n - 1)

    p_coincidence = kind.text_coincidence
    p_transition = kind.text_changes
    expected_coincidences = n * (n - 1) / 2 * p_coincidence
    z_coincidence = (expected_coincidences - seen.coincidences) / sqrt(
        expected_coincidences
        * (1 - p_coincidence + 2 * (n - 2) * p_coincidence * (_TEXT_TRIPLE_FACTOR - 1))
    )
    z_transition = (seen.changes - (n - 1) * p_transition) / sqrt(
        (n - 1) * p_transition * (1 - p_transition)
    )

    z_scores = array(
        F.abs(z_uniform),
        F.abs(z_runs),
        F.abs(z_serial),
        (z_coincidence + z_transition) / math.sqrt(2),
    )
    return let(
        transform(z_scores, normal_tail),
        lambda tails: struct(
            kind.encoding.alias("encoding"),
            (n * log2(kind.size)).alias("bits"),
            *(
                (2 * tails[i]).alias(name)
                for i, name in enumerate(("p_uniform", "p_runs", "p_serial"))
            ),
            least(6 * least(tails[0], tails[1], tails[2]), lit(1.0)).alias("p_random"),
            tails[3].alias("p_text"),
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
