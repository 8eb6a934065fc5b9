"""Pseudonymization of personal data (PII) with surrogates of the same type, using built-in Spark functions.

Surrogates are derived from an HMAC of the entity, so they cannot be reversed or predicted without the
key. Spark exposes literals in query plans, so protect these jobs' event logs as carefully as the key.

Entities map one-to-one to surrogates across the corpus. Given names are permuted within the same
gender and script. All other surrogates are regenerated until they collide with neither another
surrogate nor a real entity in the corpus.
"""

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from filingtime.llm import entities
from filingtime.llm.columns import let, once, replace_matches, binary_search
from filingtime.llm.person_names import GIVEN_NAME_POOLS, SCRIPTS
from filingtime.relational import lookup_join, union_by_name
from filingtime.sources.scratch import Workspace, materialize

# Lengthen a surrogate by one character after this many collisions, so an exhausted value space cannot stall the job.
_DRAWS_PER_LETTER = 2
_DRAWS_PER_DIGIT = 32


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates and record the number of replacements in ``n_replaced``.

    Scans the full text for names; email, street, IPv4, IPv6 and MAC addresses; and card, bank account,
    social security and phone numbers. Texts without PII, including null and empty ones, are unchanged.
    All rows (including duplicates) and other columns are preserved, but an existing ``n_replaced`` is
    overwritten. Empty input gives empty output. Only texts containing PII are shuffled.
    """
    docs = docs.withColumn("n_replaced", lit(0).cast("long"))
    has_pii = entities.has_entities(col("text"))
    pii_docs = docs.filter(has_pii).select(
        struct("*").alias("doc"),
        entities.extract_name_words(col("text")).alias("names"),
        monotonically_increasing_id().alias("row"),
    )
    pii_docs = materialize(pii_docs, "personal-texts")
    mention = col("mention")
    kind = col("kind")
    names = col("names")
    pattern = entities.candidate_pattern(names)
    candidates = regexp_extract_all("doc.text", pattern, 0)
    with Workspace(docs.sparkSession) as workspace:
        validated = transform(
            candidates,
            lambda candidate: when(entities.is_mention(candidate, names), candidate),
        )
        mentions = pii_docs.select(
            "row", posexplode(validated).alias("position", "mention")
        ).filter(mention.isNotNull())
        mentions = mentions.withColumn("kind", entities.classify_mention(mention))
        mentions = workspace.store(
            mentions.withColumn("value", entities.normalize_mention(mention, kind))
        )
        surrogate_lookup = assign_surrogates(mentions, key)
        replacement = struct(
            "position",
            entities.format_like_mention(mention, kind, col("surrogate")).alias("text"),
        )
        mentions_by_row = lookup_join(
            mentions, surrogate_lookup, ["kind", "value"]
        ).groupBy("row")
        sorted_replacements = sort_array(collect_list(replacement))
        replacements = materialize(
            mentions_by_row.agg(
                sorted_replacements.position.alias("at"),
                sorted_replacements.text.alias("new"),
            ),
            "surrogates",
        )
    positions, surrogates = (coalesce(name, array()) for name in ("at", "new"))
    new_values = transform(
        candidates,
        lambda original, position: coalesce(
            get(surrogates, binary_search(positions, position)), original
        ),
    )
    text = replace_matches(col("doc.text"), pattern, new_values)
    updated_doc = (
        col("doc").withField("text", text).withField("n_replaced", size(surrogates))
    )
    pseudonymized_docs = (
        pii_docs.join(replacements, "row", "left")
        .select(updated_doc.alias("doc"))
        .select("doc.*")
    )
    return docs.filter(~has_pii).unionByName(pseudonymized_docs)


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, value)``.

    When candidates collide, the entity that sorts first keeps the surrogate and the others retry.
    """
    if not key:
        raise ValueError("The key must not be empty")
    with Workspace(mentions.sparkSession) as workspace:
        real_entities = workspace.store(mentions.select("kind", "value").distinct())
        assigned = [
            real_entities.filter("kind = 'given_name'").withColumn(
                "surrogate", _given_name_cycle(key)[col("value")]
            )
        ]
        pending = real_entities.filter("kind != 'given_name'")
        for attempt in count():
            candidates = workspace.store(
                pending.select(
                    "kind",
                    "value",
                    once(_propose_surrogate(key, attempt)).alias("surrogate"),
                )
            )
            all_values = union_by_name(
                [
                    real_entities.selectExpr("value AS surrogate"),
                    *(df.select("surrogate") for df in assigned),
                    candidates.selectExpr(
                        "surrogate", "struct(kind, value) AS claimant"
                    ),
                ]
            )
            availability = all_values.groupBy("surrogate").agg(
                bool_and(isnotnull("claimant")).alias("free"),
                F.min("claimant").alias("winner"),
            )
            checked_candidates, collision_count = workspace.store_counted(
                lookup_join(candidates, availability, "surrogate").selectExpr(
                    "kind",
                    "value",
                    "surrogate",
                    "free AND winner = struct(kind, value) AS won",
                ),
                where="NOT won",
            )
            workspace.free(candidates)
            assigned.append(checked_candidates.filter("won").drop("won"))
            pending = checked_candidates.filter("NOT won")
            if not collision_count:
                break
        return materialize(union_by_name(assigned), "vault")


def _given_name_cycle(key: bytes) -> Column:
    """Build a map from each given name to its cyclic successor in its pool, ordered by HMAC."""
    names, successors = [], []
    for pool in GIVEN_NAME_POOLS:
        permutation = sorted(
            (name.lower() for name in pool),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        names += permutation
        successors += [*permutation[1:], permutation[0]]
    return map_from_arrays(
        split(lit(" ".join(names)), " "), split(lit(" ".join(successors)), " ")
    )


def _propose_surrogate(key: bytes, attempt: int) -> Column:
    kind, value = col("kind"), col("value")
    extra_letters = attempt // _DRAWS_PER_LETTER
    extra_digits = attempt // _DRAWS_PER_DIGIT

    def generate_for_kind(seed: Column) -> Column:
        digits = _scramble(concat(value, lit("0" * extra_digits)), seed)
        return (
            when(kind == "email", _surrogate_email(value, seed, key, extra_letters))
            .when(kind == "surname", _surrogate_surname(value, seed, extra_letters))
            .when(
                kind == "street_address",
                _surrogate_street_address(value, seed, extra_letters),
            )
            .when(kind == "ip_address", _surrogate_ipv4_address(seed, extra_digits))
            .when(
                kind == "ipv6_address",
                _surrogate_ipv6_address(value, seed, extra_digits),
            )
            .when(kind == "mac_address", left(seed, length(value) + extra_digits))
            .when(
                kind == "iban",
                let(
                    substr(digits, lit(5)),
                    lambda account: _build_iban(value.substr(1, 2), account),
                ),
            )
            .when(
                kind == "card",
                let(
                    concat(left(value, lit(1)), substr(digits, lit(3))),
                    _add_check_digit,
                ),
            )
            .when(
                kind == "social_security",
                overlay(digits, _seeded_choice("12345", seed, -1), 1),
            )
            .otherwise(
                overlay(
                    overlay(digits, _seeded_choice("23456789", seed, -1), 1),
                    _seeded_choice("23456789", seed, -2),
                    4,
                )
            )
        )

    return let(
        _hmac(key, concat_ws(" ", kind, value, lit(str(attempt)))), generate_for_kind
    )


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104) as a hex string."""
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _seeded_int(upper_bound: int, seed: Column, position: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(position)), lit(upper_bound)).cast("int")


def _seeded_choice(characters: str, seed: Column, position: Column | int) -> Column:
    return substring(
        lit(characters), _seeded_int(len(characters), seed, position) + 1, 1
    )


def _seeded_letter(reference: Column, seed: Column, position: Column) -> Column:
    """Pick a letter in the script of ``reference`` (default Latin), alternating consonants and vowels by position."""
    letters = [
        when(
            position % 2 == 0, _seeded_choice(script.consonants, seed, position)
        ).otherwise(_seeded_choice(script.vowels, seed, position))
        for script in SCRIPTS
    ]
    script_matches = (
        when(reference.rlike(rf"^\p{{Is{script.name}}}"), letter)
        for script, letter in zip(SCRIPTS, letters)
    )
    return coalesce(*script_matches, letters[0])


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each digit and letter in ``text`` with a pseudorandom character of the same class."""

    def replace_character(character: Column, position: Column) -> Column:
        return (
            when(
                character.rlike(r"\p{N}"), _seeded_choice("0123456789", seed, position)
            )
            .when(character.rlike(r"\p{L}"), _seeded_letter(character, seed, position))
            .otherwise(character)
        )

    return array_join(transform(split(text, ""), replace_character), "")


def _surrogate_email(
    address: Column, seed: Column, key: bytes, extra_length: int
) -> Column:
    """Generate an email address, mapping each domain to a consistent surrogate with the same top-level domain."""
    local_part, domain, tld = (
        regexp_extract(address, r"^(.*)(@.*\.)(.*)$", group) for group in (1, 2, 3)
    )
    new_domain = let(
        _hmac(key, domain), lambda domain_seed: _scramble(domain, domain_seed)
    )
    return concat(
        _scramble(concat(local_part, lit("0" * extra_length)), seed), new_domain, tld
    )


def _surrogate_surname(name: Column, seed: Column, extra_length: int) -> Column:
    """Generate a stem of the same script and length (at least four letters), preserving any gendered ending."""
    endings = "|".join(
        ending for script in SCRIPTS for ending in script.endings.split()
    )
    ending = regexp_extract(name, f"(?:{endings})$", 0)
    positions = sequence(
        lit(0), greatest(length(name) - length(ending), lit(4)) + (extra_length - 1)
    )
    return concat(
        array_join(
            transform(positions, lambda position: _seeded_letter(name, seed, position)),
            "",
        ),
        ending,
    )


def _surrogate_street_address(
    address: Column, seed: Column, extra_length: int
) -> Column:
    """Generate a house number and street name, preserving the street type."""
    number_and_name, street_type = (
        regexp_extract(address, "^(.*)( .*)$", group) for group in (1, 2)
    )
    scrambled = _scramble(concat(number_and_name, lit("a" * extra_length)), seed)
    return concat(
        overlay(scrambled, _seeded_choice("123456789", seed, -1), 1), street_type
    )


def _surrogate_ipv4_address(seed: Column, extra_length: int) -> Column:
    octets = [
        _seeded_int(223, seed, 0) + 1,
        _seeded_int(256, seed, 1),
        _seeded_int(256, seed, 2),
    ]
    return concat_ws(
        ".",
        *(
            octet.cast("string")
            for octet in [*octets, _seeded_int(256 * 10**extra_length, seed, 3)]
        ),
    )


def _surrogate_ipv6_address(address: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IPv6 address with the same first digit, zero groups and group widths, so it fits any notation."""

    def randomize_group(group: Column, position: Column) -> Column:
        return lower(
            left(F.hex(0x1000 + _seeded_int(0xF000, seed, position)), length(group))
        )

    groups = transform(
        regexp_extract_all(address, lit(entities.SIGNIFICANT_HEX), 0), randomize_group
    )
    randomized = replace_matches(address, entities.SIGNIFICANT_HEX, groups)
    return concat(
        left(address, lit(1)), left(seed, lit(extra_length)), substr(randomized, lit(2))
    )


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid ISO 13616 check digits."""
    char_values = transform(
        split(concat(account, country, lit("00")), ""),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    remainder = aggregate(
        char_values,
        lit(0),
        lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _add_check_digit(digits: Column) -> Column:
    """Append the Luhn check digit to a card number."""
    terms = transform(
        split(reverse(digits), ""),
        lambda digit, position: digit.cast("int") * (2 - position % 2),
    )
    checksum = aggregate(
        terms, lit(0), lambda acc, term: acc + when(term > 9, term - 9).otherwise(term)
    )
    return concat(digits, pmod(-checksum, lit(10)).cast("string"))
