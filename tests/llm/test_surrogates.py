"""Tests that surrogates preserve entity type and format and map one-to-one. All PII and keys are synthetic."""

import re
from ipaddress import IPv6Address

from filingtime.llm.person_names import SCRIPTS
from filingtime.llm.surrogates import replace_personal_data
from tests.building import collect_sorted_rows
from tests.llm.building import EDGE_CASE_ROWS, corpus, sort_rows, generate_text

KEY = b"a key for tests"
LATIN, CYRILLIC, GREEK = SCRIPTS


def pseudonymize_texts(spark, texts: list[str], key: bytes = KEY) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            replace_personal_data(corpus(spark, enumerate(texts)), key),
            "doc_id",
            "text",
        )
    ]


def passes_luhn(number: str) -> bool:
    digits = re.findall(r"\d", number)[::-1]
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def test_surrogates_preserve_format_and_match_across_entity_variants(spark):
    expected_patterns = {
        "jo.12@mail3.example.com": r"[a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com",
        "JO.12@MAIL3.EXAMPLE.COM": r"[A-Z]{2}\.\d\d@[A-Z]{4}\d\.[A-Z]{7}\.COM",
        "+1 (202) 555-0143": r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}",
        "202.555.0143": r"\d{3}\.\d{3}\.\d{4}",
        "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
        "4111111111111111": r"4\d{15}",
        "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
        "192.0.2.17": r"\d{1,3}(\.\d{1,3}){3}",
        "078-05-1120": r"\d{3}-\d\d-\d{4}",
        "иван@example.org": r"[а-я]{4}@[a-z]{7}\.org",
    }
    texts = [f"é: {entity}." for entity in expected_patterns]
    surrogates = [
        text.removeprefix("é: ").removesuffix(".")
        for text in pseudonymize_texts(spark, texts)
    ]
    for (entity, pattern), surrogate in zip(expected_patterns.items(), surrogates):
        assert surrogate != entity and re.fullmatch(pattern, surrogate)
    digits = [re.sub(r"\D", "", surrogate) for surrogate in surrogates]
    assert (
        surrogates[0].upper() == surrogates[1]
        and digits[2] == f"1{digits[3]}"
        and digits[4] == digits[5]
    )
    assert passes_luhn(surrogates[4]) and max(map(int, surrogates[7].split("."))) < 256
    assert (
        pseudonymize_texts(spark, texts[:1])
        == [f"é: {surrogates[0]}."]
        != pseudonymize_texts(spark, texts[:1], b"another key")
    )


def test_account_and_address_surrogates_are_valid_in_every_format(spark):
    expected_patterns = {
        "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
        "GB82WEST12345698765432": r"GB\d\d[A-Z]{4}\d{14}",
        "2001:db8::a:1": r"2[0-9a-f]{3}:[0-9a-f]{3}::[0-9a-f]:[0-9a-f]",
        "2001:0DB8:0000:0:0:0:000A:0001": r"2[0-9A-F]{3}:0[0-9A-F]{3}:0000:0:0:0(:000[0-9A-F]){2}",
        "2001:db8:a::1": r"\w{4}:\w{3}:\w::\w",
        "ac:00:5e:00:53:af": r"[0-9a-f]{2}(:[0-9a-f]{2}){5}",
        "AC-00-5E-00-53-AF": r"[0-9A-F]{2}(-[0-9A-F]{2}){5}",
        "1204 Old Mill Road": r"[1-9]\d{3} [A-Z][a-z]{2} [A-Z][a-z]{3} Road",
    }
    non_pii_text = "feed::add at 12:30:45 on 24-01-15:10:20:30, DE12 IS TOO SHORT, key 01:02:03:04:05:06:07:08, the Road"
    *surrogates, non_pii_output = pseudonymize_texts(
        spark, [*(f"({entity})" for entity in expected_patterns), non_pii_text]
    )
    surrogates = [text.strip("()") for text in surrogates]
    for (entity, pattern), surrogate in zip(
        expected_patterns.items(), surrogates, strict=True
    ):
        assert surrogate != entity and re.fullmatch(pattern, surrogate)
    assert surrogates[0].replace(" ", "") == surrogates[1]
    assert (
        int(
            "".join(
                str(int(char, 36)) for char in surrogates[1][4:] + surrogates[1][:4]
            )
        )
        % 97
        == 1
    )
    assert (
        IPv6Address(surrogates[2])
        == IPv6Address(surrogates[3])
        != IPv6Address(surrogates[4])
    )
    assert (
        surrogates[5].upper().replace(":", "-") == surrogates[6]
        and non_pii_output == non_pii_text
    )


def test_names_match_case_insensitively_and_accented_suffixes_preserve_gender(spark):
    latin, greek = pseudonymize_texts(
        spark, ["Anna Berg / ANNA BERG", "Νίκος Παππάς / Ελένη Παππά"]
    )
    titlecase_name, uppercase_name = latin.split(" / ")
    assert uppercase_name == titlecase_name.upper() and not {"ANNA", "BERG"} & set(
        uppercase_name.split()
    )
    assert re.fullmatch(r"\w+ \w+άς / \w+ \w+ά", greek) and "Παππ" not in greek


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Berg met Dr. John Berg. Later Anna thanked Berg.",
        "Ольга Иванова",
        "Νίκος Παππάς",
        "Mr. Berg",
    ]
    english, russian, greek, surname_only = pseudonymize_texts(spark, texts)
    female_name, surname, male_name = re.fullmatch(
        r"(\w+) (\w+) met Dr\. (\w+) \2\. Later \1 thanked \2\.", english
    ).groups()
    assert female_name in set(LATIN.female.split()) - {"Anna"} and male_name in set(
        LATIN.male.split()
    ) - {"John"}
    assert (
        re.fullmatch("[A-Z][a-z]{3}", surname)
        and surname != "Berg"
        and surname_only == f"Mr. {surname}"
    )
    assert russian.split()[0] in CYRILLIC.female.split() and re.fullmatch(
        r"(?!Ольга)\w+ (?!Иван)[А-я]{4}ова", russian
    )
    assert greek.split()[0] in GREEK.male.split() and re.fullmatch(
        r"\w+ [Α-ω]{4,}(άς)?", greek
    )


def test_replaces_names_after_apostrophes(spark):
    (text,) = pseudonymize_texts(spark, ["D'Anna Berg à Mr. O'Brien. Merci, O'BRIEN!"])
    given_name, surname, other_surname, uppercase_surname = re.fullmatch(
        r"D'(\w+) (\w+) à Mr\. O'(\w+)\. Merci, O'(\w+)!", text
    ).groups()
    assert uppercase_surname == other_surname.upper() and {
        given_name,
        surname,
        other_surname,
    }.isdisjoint({"Anna", "Berg", "Brien"})


def test_replaces_thousands_of_names_without_collisions(spark):
    surnames = sorted(
        {
            word.capitalize()
            for word in generate_text(12_000, 1).split()
            if len(word) > 6
        }
    )
    (text,) = pseudonymize_texts(
        spark,
        [
            "".join(
                f"Dr. {surname} lives in Oslo. Ask {surname}.\n" for surname in surnames
            )
        ],
    )
    surrogates = [
        re.fullmatch(r"Dr\. (\w+) lives in Oslo\. Ask \1\.", line)[1]
        for line in text.splitlines()
    ]
    assert len(set(surrogates)) == len(surnames) > 3000 and set(surrogates).isdisjoint(
        surnames
    )


def test_small_value_space_maps_one_to_one_and_excludes_original_values(spark):
    originals = [f"{letter}@1.org" for letter in "abcdefghijklmnopqrstuvwxyz"] + [
        f"b@{digit}.org" for digit in "234567890"
    ]
    surrogates = pseudonymize_texts(spark, originals * 2)
    assert surrogates[: len(originals)] == surrogates[len(originals) :]
    assert len(set(surrogates)) == len(originals) and set(surrogates).isdisjoint(
        originals
    )


def test_preserves_non_pii_text_and_other_columns(spark, capsys):
    non_pii_rows = [
        (
            1,
            "Version 1.2.3.4.5 of 2024-01-15 cost 1,234.56 in New York, pages 998-1024; a@b; 300.1.2.3",
        )
    ]
    non_pii_rows.append((2, "Prof. Dr"))
    long_text = f"{EDGE_CASE_ROWS[-1][1]} " + "mail a@example.org " * 2000
    docs_df = corpus(
        spark, [*non_pii_rows, *EDGE_CASE_ROWS, (None, long_text), (None, long_text)]
    )
    result_df = replace_personal_data(docs_df, KEY)
    assert result_df.columns == [*docs_df.columns, "n_replaced"]
    assert collect_sorted_rows(
        result_df.filter("n_replaced = 0"), "doc_id", "text"
    ) == sort_rows([*non_pii_rows, *EDGE_CASE_ROWS])
    first, second = collect_sorted_rows(
        result_df.filter("n_replaced > 0"), "doc_id", "n_replaced", "row", "text"
    )
    assert first == second and first[:3] == (None, 2000, "row")
    assert len(first[3]) == len(long_text) and "example" not in first[3]
    result_df.explain()
    assert not re.search("Python|InArrow", capsys.readouterr().out)


def test_handles_empty_input(spark):
    assert pseudonymize_texts(spark, []) == []
