"""Detect and redact credentials using built-in Spark functions, without a shuffle.

Three regex patterns match the common formats. All other long tokens go through the randomness tests
in ``randomness.py``, which catch keys that no pattern covers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from filingtime.llm.columns import (
    let,
    merge_spans,
    once,
    replace_spans,
    scan,
    text_bytes,
    text_or_empty,
)
from filingtime.llm.randomness import benjamini_hochberg_threshold, run_randomness_tests

# Span kinds, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

FALSE_DISCOVERY_RATE = 0.01
MISS_RATE = 0.001
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_RUN = "[0-9a-f]{24,}"
_TOKEN = "[A-Za-z0-9+/_-]{20,}"
# Longer tokens are more likely to be keys, so their weight grows with entropy up to this cap.
_MAX_KEY_BITS = 256.0


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Run ``secret_spans`` on the full ``text`` and return ``doc_id`` and ``spans`` for each row of ``docs``.

    Null and empty texts have no spans. Null and duplicate ids pass through, other columns are
    ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id",
        once(secret_spans(text_or_empty(), false_discovery_rate)).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each merged span of secrets in ``text`` with ``placeholder``. Nulls and all other data are unchanged."""
    spans = transform(
        secret_spans(text_or_empty(), false_discovery_rate),
        lambda span: struct(span.byte_start.alias("start"), span.byte_end.alias("end")),
    )
    redacted = replace_spans(text_bytes(), merge_spans(spans), placeholder).cast(
        "string"
    )
    return docs.withColumn("text", once(when(col("text").isNotNull(), redacted)))


def secret_spans(
    text: Column, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return the secrets in ``text`` as a sorted array of ``(start, rank, kind, end, byte_start, byte_end)``.

    ``start`` and ``end`` are the code point offsets of the full match. ``byte_start`` and ``byte_end`` are
    the byte offsets to redact, which for an assignment cover only the value.

    ``assign`` is a name like ``password`` followed by a value of at least six characters. ``access``
    is a cloud access key and ``hex`` is a run of at least 24 hex digits. ``random`` is a token that
    passes the randomness tests and is too uniform to be ordinary text. Spans of the same kind never
    overlap; spans of different kinds may.
    """

    def extract_assigned_value(match: Column) -> Column:
        return match.withField("secret", regexp_extract(match.text, _ASSIGNMENT, 1))

    assignments = transform(_find_matches(text, _ASSIGNMENT), extract_assigned_value)
    matches_by_kind = (
        F.filter(
            assignments, lambda match: length(match.secret) >= _MIN_ASSIGNED_LENGTH
        ),
        _find_matches(text, _ACCESS_KEY),
        _find_matches(text, _HEX_RUN),
        _select_random_tokens(_find_matches(text, _TOKEN), false_discovery_rate),
    )
    return sort_array(
        concat(
            *(
                _matches_to_spans(matches, kind)
                for matches, kind in zip(matches_by_kind, KINDS, strict=True)
            )
        )
    )


def _select_random_tokens(tokens: Column, fdr: float) -> Column:
    """Select the likely secrets among one text's tokens, controlling the false discovery rate at ``fdr``.

    Uses the weighted Benjamini-Hochberg procedure of Genovese, Roeder and Wasserman (2006), weighting
    each token by its entropy in bits. Tokens that fail a randomness test are never selected, but still
    count towards the number of hypotheses.
    """

    def score_token(result: Column) -> Column:
        p_value = when(result.p_random >= MISS_RATE, result.p_text).otherwise(
            float("inf")
        )
        return struct(
            p_value.alias("chance"),
            least(result.bits, lit(_MAX_KEY_BITS)).alias("weight"),
        )

    def weight_p_values(scores: Column) -> Column:
        total_weight = aggregate(
            scores, lit(0.0), lambda acc, score: acc + score.weight
        )
        return let(
            total_weight,
            lambda total: transform(
                scores, lambda s: s.chance * total / size(scores) / s.weight
            ),
        )

    def filter_significant(tokens: Column, p_values: Column) -> Column:
        return let(
            benjamini_hochberg_threshold(p_values, fdr),
            lambda threshold: F.filter(tokens, lambda _, i: p_values[i] <= threshold),
        )

    def select_secrets(tokens: Column) -> Column:
        scores = transform(
            transform(tokens, lambda token: run_randomness_tests(token.text)),
            score_token,
        )
        return let(
            let(scores, weight_p_values),
            lambda p_values: filter_significant(tokens, p_values),
        )

    return let(tokens, select_secrets)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``text`` and end offset (in code points and bytes) of each leftmost non-overlapping match.

    ``secret`` is the suffix of the match to redact, initially the full match.
    """

    def build_match(match: Column, offsets: Column) -> Column:
        return struct(
            match.alias("text"),
            match.alias("secret"),
            offsets[0].alias("end"),
            offsets[1].alias("byte_end"),
        )

    def advance_offsets(offsets: Column, chunk: Column) -> Column:
        return array(offsets[0] + length(chunk), offsets[1] + octet_length(chunk))

    def add_offsets(matches: Column) -> Column:
        chunks = zip_with(
            F.slice(split(text, pattern), 1, size(matches)),
            matches,
            lambda a, b: concat(a, b),
        )
        end_offsets = F.slice(
            scan(chunks, array(lit(0), lit(0)), advance_offsets), 2, size(matches)
        )
        return zip_with(matches, end_offsets, build_match)

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda matches: when(size(matches) > 0, add_offsets(matches)).otherwise(
            array()
        ),
    )


def _matches_to_spans(matches: Column, kind: str) -> Column:
    """Convert matches to spans. Secrets are ASCII, so their code point and byte lengths are equal."""
    return transform(
        matches,
        lambda match: struct(
            (match.end - length(match.text)).alias("start"),
            lit(KINDS.index(kind)).alias("rank"),
            lit(kind).alias("kind"),
            match.end.alias("end"),
            (match.byte_end - length(match.secret)).alias("byte_start"),
            match.byte_end.alias("byte_end"),
        ),
    )
