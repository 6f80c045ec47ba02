"""Tests for PII replacement. All names, addresses, numbers and secrets here are synthetic."""

import hmac
import re

import pytest
import regex
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.pii import assign_surrogates, replace_personal_data
from tillstream.llm.pii_entities import SCRIPTS
from tillstream.llm.pii_surrogates import hmac_sha256

KEY = b"made up for the tests"
FORMATTED_ENTITIES = {
    "Jo.Doe7@mail.example.com": "email",
    "иван.3@почта.example": "email",
    "+1 (017) 555-7713": "phone",
    "+49 30 5550 1234": "phone",
    "4111 1111 1111 1111": "card",
    "9807915762804490": "card",
    "078-05-1120": "ssn",
    "DE00 1234 5678 9012 3456 78": "iban",
    "168.122.221.182": "ipv4",
}
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Apache License, Version 2.0. See 3.14 or 2024-01-15 at 12:30:45, 1,000,000 in New York.",
    "Maria sang. " + "a" * 50_000 + " " + "1" * 50_000,
]
TEXTS = {
    "phones": "Call +1 (415) 555-0100 190.137.223.204 or 415-555-0100, not 415-555-0101.",
    "mails": "é🙂 ann@example.org!! ANN@EXAMPLE.ORG, bob@example.org",
    "elsewhere": f"{random_text(1, 20_000)} ann@example.org",
    "secrets": f'token = "{"0a1b" * 10}" and password: "Zx9_kkq-77Lm"',
    "people": "Maria Lopez met Mr. John Quill. Then Lopez left; QUILL and Maria stayed.",
    "scripts": "Ольга Петрова, Иван Петров, Ελένη Παππά",
}


def format_signature(text):
    for pattern, placeholder in (
        (r"\p{Lu}", "A"),
        (r"[a-z]", "a"),
        (r"\p{Cyrillic}", "я"),
        (r"\d", "9"),
    ):
        text = regex.sub(pattern, placeholder, text)
    return text


def matches_gender(name, known_names, suffixes):
    return name.lower() in known_names.split() or name.endswith(tuple(suffixes.split()))


@pytest.fixture(scope="module")
def replaced(spark):
    """Map each input text to its output row after PII replacement."""
    texts = [
        *PII_FREE_TEXTS,
        *TEXTS.values(),
        *(f"see {value}, now" for value in FORMATTED_ENTITIES),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "kinds", "kind"
    )
    result = collect_by_doc_id(replace_personal_data(docs, KEY))
    return {text: result[doc_id] for doc_id, text in enumerate(texts)}


def test_text_without_pii_is_unchanged(replaced):
    for text in PII_FREE_TEXTS:
        row = replaced[text]
        assert (row.text, row.kinds, row.kind) == (text, [], "mine")


@pytest.mark.parametrize("value", FORMATTED_ENTITIES)
def test_surrogate_preserves_format_and_script(replaced, value):
    row = replaced[f"see {value}, now"]
    surrogate = re.fullmatch("see (.*), now", row.text)[1]
    assert surrogate != value
    assert (format_signature(surrogate), row.kinds, row.n_replaced) == (
        format_signature(value),
        [FORMATTED_ENTITIES[value]],
        1,
    )


def test_card_surrogate_passes_luhn_check(replaced):
    digits = list(
        map(int, re.findall(r"\d", replaced["see 4111 1111 1111 1111, now"].text))
    )
    assert digits[0] == 4
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])
    ) % 10 == 0


def test_secrets_are_replaced_within_their_quotes(replaced):
    text = replaced[TEXTS["secrets"]].text
    assert re.fullmatch(
        r'token = "[0-9a-f]{40}" and password: "\w{3}_\w{3}-\w{4}"', text
    )
    assert "0a1b0a1b" not in text and "Zx9_kkq" not in text


def test_entity_variants_share_surrogate_within_and_across_documents(replaced):
    email, uppercase_email, other_email = re.findall(
        r"\w+@\w+\.\w+", replaced[TEXTS["mails"]].text
    )
    assert email.upper() == uppercase_email != other_email.upper()
    assert replaced[TEXTS["elsewhere"]].text == f"{random_text(1, 20_000)} {email}"
    phone_pattern = r"Call \+1 \((\d+)\) (\S+) ([\d.]+) or \1-\2, not (?!\1-\2)\S+"
    assert (
        re.fullmatch(phone_pattern, replaced[TEXTS["phones"]].text)[3]
        != "190.137.223.204"
    )


def test_name_surrogates_preserve_gender_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) (\w+)\. Then \2 left; (\w+) and \1 stayed\."
    female_name, female_surname, male_name, male_surname, uppercase_surname = (
        re.fullmatch(pattern, replaced[TEXTS["people"]].text).groups()
    )
    latin = SCRIPTS["Latin"]
    assert matches_gender(female_name, latin.female_names, latin.female_endings)
    assert matches_gender(male_name, latin.male_names, latin.male_endings)
    assert male_surname.upper() == uppercase_surname
    assert (
        len(
            {
                female_name,
                female_surname,
                male_name,
                male_surname,
                "Maria",
                "Lopez",
                "John",
                "Quill",
            }
        )
        == 8
    )


def test_name_surrogates_preserve_script(replaced):
    pattern = r"(\p{Cyrillic}+) \p{Cyrillic}+ова, \p{Cyrillic}+ \p{Cyrillic}+ов, [\p{Greek} ]+"
    text = replaced[TEXTS["scripts"]].text
    cyrillic = SCRIPTS["Cyrillic"]
    female_name = regex.fullmatch(pattern, text)[1]
    assert matches_gender(female_name, cyrillic.female_names, cyrillic.female_endings)
    assert not set(text.split()) & set(TEXTS["scripts"].split())


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    values = [f"{number:03}" for number in range(150)]
    entities = spark.createDataFrame(
        [("phone", value) for value in values * 2], ["kind", "value"]
    )
    surrogates = {
        row.value: row.surrogate for row in assign_surrogates(entities, KEY).collect()
    }
    assert sorted(surrogates) == values
    assert len(set(surrogates.values()) - set(values)) == len(values)


def test_replacement_is_deterministic_per_key_with_null_or_duplicate_ids(
    spark, replaced
):
    text = "see 078-05-1120, now"
    docs = make_documents(
        spark, [(None, text), (None, "clean"), (1, text), (1, text), (1, "clean")]
    )
    same_key_texts, other_key_texts = (
        sorted(row.text for row in replace_personal_data(docs, key).collect())
        for key in (KEY, b"another")
    )
    assert (
        same_key_texts == ["clean"] * 2 + [replaced[text].text] * 3 != other_key_texts
    )


def test_hmac_sha256_matches_standard_library(spark):
    keys = (KEY, KEY * 9)
    digests = (
        spark.range(1).select([hmac_sha256(key, lit("é")) for key in keys]).first()
    )
    assert list(digests) == [
        hmac.new(key, "é".encode(), "sha256").hexdigest() for key in keys
    ]
