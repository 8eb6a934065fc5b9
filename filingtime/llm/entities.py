"""Regex patterns for detecting PII, and normalisation of entity mentions to a canonical value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    concat,
    flatten,
    initcap,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
)

from filingtime.llm.columns import replace_matches, binary_search
from filingtime.llm.person_names import GIVEN_NAMES, TITLES

# IBAN length by European country code.
_IBAN_LENGTHS = {
    "NO": 15,
    "BE": 16,
    "DK|FI|NL": 18,
    "SI": 19,
    "AT|EE|LT|LU": 20,
    "CH|HR|LI|LV": 21,
    "BG|DE|GB|IE": 22,
    "CZ|ES|RO|SE|SK": 24,
    "PT": 25,
    "IS|TR": 26,
    "FR|GR|IT|MC": 27,
    "CY|HU|PL": 28,
}
_STREET_TYPES = "Avenue|Boulevard|Drive|Lane|Road|Street|Terrace|Ave|Blvd|Rd"

_NAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}\p{L}*+(?:-\p{Lu}\p{Ll}++)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_BYTE = r"\p{XDigit}{2}"
_GROUP = r"(?::\p{XDigit}{1,4})"
# Require a global, private or link-local prefix to avoid matching code identifiers like "feed::add".
_IPV6_START = r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"

_EMAIL = r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,126}"
_CODE_PATTERNS = {
    "iban": "|".join(
        rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for codes, length in _IBAN_LENGTHS.items()
    ),
    "ipv6_address": rf"{_IPV6_START}(?:{_GROUP}{{7}}|{_GROUP}{{0,5}}:{_GROUP}{{1,6}})",
    "mac_address": rf"(?<!\b{_BYTE}[:-]){_BYTE}(?:(?::{_BYTE}){{5}}|(?:-{_BYTE}){{5}})(?![:-]{_BYTE}\b)",
}
_NUMBER_PATTERNS = {
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "social_security": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){8,14}",
    "street_address": rf"\d{{1,5}} (?:{_NAME} ){{1,3}}(?:{_STREET_TYPES})",
}
_ENTITY_PATTERNS = {"email": _EMAIL} | _CODE_PATTERNS | _NUMBER_PATTERNS

# Entity kinds identified by their digits or alphanumeric characters, regardless of punctuation.
_DIGIT_KINDS = ("card", "social_security", "phone")
_ALPHANUMERIC_KINDS = ("iban", "mac_address")
# Matches an IPv6 group without its optional leading zeros.
SIGNIFICANT_HEX = r"[1-9A-Fa-f]\p{XDigit}*"

_OPENS = r"(?<![\p{L}\p{N}])"
_CLOSES = r"(?![\p{L}\p{N}])"
# The lookaheads reject ordinary words early, without trying every alternative.
_STRUCTURED_ENTITY = rf"{_EMAIL}|(?=..[\d:-]|....:)(?:{'|'.join(_CODE_PATTERNS.values())})|(?=[\d(+])(?:{'|'.join(_NUMBER_PATTERNS.values())})"
_TITLED_NAME = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}{_NAME}(?: {_NAME})?"
_PERSON = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})(?:{_TITLED_NAME}|(?:(?:{'|'.join(GIVEN_NAMES)}) ){{1,3}}{_NAME})"
_CAPITALISED = r"\p{Lu}\p{L}++"
_COUNTRY_CODE = r"^\+(?:[17]|\d{2,3}(?=\D)|\d\d)"


def has_entities(text: Column) -> Column:
    """Return whether the text may contain an entity mention, or false if it is null."""
    return coalesce(
        text.rlike(f"{_OPENS}(?:{_STRUCTURED_ENTITY}|{_PERSON}){_CLOSES}"), lit(False)
    )


def extract_name_words(text: Column) -> Column:
    """Return a sorted array of the words in the text's person names, in original and upper case.

    Names are detected by a title or a known given name. Each word of a name then counts as a
    mention anywhere in the text, so "Anna Berg" also matches a later "Berg" or "BERG".
    """
    person_names = array_join(
        regexp_extract_all(text, lit(f"{_OPENS}{_PERSON}{_CLOSES}"), 0), " "
    )
    words = array_except(split(person_names, "[ .'-]+"), lit(["", *TITLES]))
    return sort_array(flatten(transform(words, lambda word: array(word, upper(word)))))


def candidate_pattern(name_words: Column) -> Column:
    """Return the regex for candidate mentions, including all capitalised words if ``name_words`` is non-empty."""
    with_names, without_names = (
        f"{_OPENS}(?:{_STRUCTURED_ENTITY}{suffix}){_CLOSES}"
        for suffix in (f"|{_CAPITALISED}", "")
    )
    return when(size(name_words) > 0, with_names).otherwise(without_names)


def is_mention(candidate: Column, name_words: Column) -> Column:
    """Return whether a ``candidate_pattern`` match is a structured entity or one of ``name_words``."""
    return (
        ~candidate.rlike(f"^{_CAPITALISED}$")
        | binary_search(name_words, candidate).isNotNull()
    )


def classify_mention(mention: Column) -> Column:
    """Return the entity kind: a key of ``_ENTITY_PATTERNS``, ``given_name`` or ``surname``."""
    kind_matches = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _ENTITY_PATTERNS.items()
    )
    is_given_name = lower(mention).isin([name.lower() for name in GIVEN_NAMES])
    return coalesce(*kind_matches, when(is_given_name, "given_name"), lit("surname"))


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical value: lower case, without optional punctuation or phone country code."""
    text = lower(mention)
    return (
        when(kind.isin(*_DIGIT_KINDS), regexp_replace(text, rf"{_COUNTRY_CODE}|\D", ""))
        .when(kind.isin(*_ALPHANUMERIC_KINDS), regexp_replace(text, r"\W", ""))
        .when(kind == "ipv6_address", _expand_ipv6(text))
        .otherwise(text)
    )


def format_like_mention(mention: Column, kind: Column, replacement: Column) -> Column:
    """Format a ``replacement`` of the same kind with the punctuation, case and country code of ``mention``."""

    def apply_punctuation(value: Column, pattern: str) -> Column:
        return replace_matches(
            mention, pattern, regexp_extract_all(value, lit(pattern), 0)
        )

    country_code = regexp_extract(mention, _COUNTRY_CODE, 0)
    formatted = (
        when(
            kind.isin(*_DIGIT_KINDS),
            apply_punctuation(concat(country_code, replacement), r"\d"),
        )
        .when(kind.isin(*_ALPHANUMERIC_KINDS), apply_punctuation(replacement, r"\w"))
        .when(kind == "ipv6_address", apply_punctuation(replacement, SIGNIFICANT_HEX))
        .when(
            kind.isin("given_name", "surname", "street_address"), initcap(replacement)
        )
        .otherwise(replacement)
    )
    return when(mention == upper(mention), upper(formatted)).otherwise(formatted)


def _expand_ipv6(address: Column) -> Column:
    """Expand ``::`` in an IPv6 address to zero groups and strip leading zeros from each group."""
    zero_groups = repeat(lit("0:"), 8 - regexp_count(address, lit(r"\w+")))
    return regexp_replace(
        replace(address, lit("::"), concat(lit(":"), zero_groups)), r"\b0+(?=\w)", ""
    )
