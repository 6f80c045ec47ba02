"""Column expressions for generating PII surrogates and formatting them to match each mention."""

import hashlib
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillstream.llm.documents import evaluate_once
from tillstream.llm.pii_entities import (
    COUNTRY_PREFIX,
    GROUPED_KINDS,
    NAME_KINDS,
    SCRIPTS,
    Script,
)

# After this many collisions, a format is considered exhausted and surrogates grow by one unit.
ATTEMPTS_PER_LENGTH = 6
_LISTED_NAME_ATTEMPTS = 2
_HMAC_BLOCK_BYTES = 64
_IPV6_TEMPLATE = ":".join(["0000"] * 8)
_ALPHANUMERIC = r"[\p{L}\p{N}]"


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string column."""
    key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    padded_key = key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = sha2(concat(inner_key, message.cast("binary")), 256)
    return sha2(concat(outer_key, unhex(digest)), 256)


def generate_surrogate(kind: Column, value: Column, key: bytes, attempt: int) -> Column:
    """Generate a canonical value of the same kind, determined only by entity, key and attempt."""
    extra_length = attempt // ATTEMPTS_PER_LENGTH

    def generate_from_seed(seed: Column) -> Column:
        template = concat(repeat(left(value, lit(1)), extra_length), value)
        tld = regexp_extract(template, r"\.[^.]*$", 0)
        email_without_tld = left(template, length(template) - length(tld))
        ip_address = (
            _generate_ipv4(value, seed)
            if extra_length < 2
            else _scramble_hex(lit(_IPV6_TEMPLATE), seed)
        )
        return (
            when(kind.isin(*NAME_KINDS), _generate_name(kind, value, seed, attempt))
            .when(kind == "email", concat(_scramble(email_without_tld, seed), tld))
            .when(kind == "ipv4", ip_address)
            .when(kind.isin("ipv6", "hex_secret"), _scramble_hex(template, seed))
            .when(kind == "card", _generate_card_number(template, seed))
            .otherwise(_scramble(template, seed))
        )

    return evaluate_once(
        hmac_sha256(key, concat_ws("|", lit(attempt), kind, value)), generate_from_seed
    )


def match_mention_format(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Format a surrogate with the mention's country code, separators and case."""
    country_code = regexp_extract(mention, COUNTRY_PREFIX, 0)
    separators = split(regexp_replace(mention, COUNTRY_PREFIX, ""), _ALPHANUMERIC)
    with_separators = zip_with(
        separators, split(surrogate, ""), lambda sep, char: concat_ws("", sep, char)
    )
    case_matched = zip_with(
        split(mention, ""),
        split(surrogate, ""),
        lambda char, replacement: when(
            char.rlike(r"\p{Lu}"), upper(replacement)
        ).otherwise(replacement),
    )
    return (
        when(kind == "secret", surrogate)
        .when(
            kind.isin(*GROUPED_KINDS),
            concat(country_code, upper(array_join(with_separators, ""))),
        )
        .when(mention.rlike(r"\p{Lu}") & ~mention.rlike(r"\p{Ll}"), upper(surrogate))
        .otherwise(array_join(case_matched, ""))
    )


def _seeded_index(
    seed: Column, salt: Column | int, num_choices: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(salt)), lit(num_choices)).cast("int")


def _seeded_choice(choices: Sequence[str], seed: Column, salt: Column | int) -> Column:
    return split(lit(" ".join(choices)), " ")[_seeded_index(seed, salt, len(choices))]


def _dispatch_by_script(text: Column, build_expr: Callable[[Script], Column]) -> Column:
    """Apply `build_expr` to the script of the text's first character, defaulting to Latin."""
    non_latin_branches = [
        when(text.rlike(rf"^\p{{Is{name}}}"), build_expr(script))
        for name, script in SCRIPTS.items()
        if name != "Latin"
    ]
    return coalesce(*non_latin_branches, build_expr(SCRIPTS["Latin"]))


def _map_characters(
    text: Column, replace_char: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(split(text, ""), replace_char), "")


def _scramble(text: Column, seed: Column) -> Column:
    """Randomize digits and letters, preserving character class, script, case and separators."""

    def replace_char(char: Column, index: Column) -> Column:
        def match_case(replacement: Column) -> Column:
            return when(char.rlike(r"\p{Lu}"), upper(replacement)).otherwise(
                replacement
            )

        letter = _dispatch_by_script(
            char, lambda s: _seeded_choice(s.consonants + s.vowels, seed, index)
        )
        return (
            when(char.rlike(r"\p{N}"), _seeded_choice(string.digits, seed, index))
            .when(char.rlike(r"\p{L}"), evaluate_once(letter, match_case))
            .otherwise(char)
        )

    return _map_characters(text, replace_char)


def _scramble_hex(text: Column, seed: Column) -> Column:
    digits = string.hexdigits[:16]
    return _map_characters(
        text,
        lambda char, index: when(char == ":", char).otherwise(
            _seeded_choice(digits, seed, index)
        ),
    )


def _generate_ipv4(value: Column, seed: Column) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        has_three_digits = length(octet) == 3
        return when(has_three_digits, 100 + _seeded_index(seed, index, 155)).otherwise(
            1 + _seeded_index(seed, index, 99)
        )

    return concat_ws(
        ".", transform(split(value, r"\."), replace_octet).cast("array<string>")
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same network digit and length that passes the Luhn check."""
    middle_digits = _scramble(substring(number, 2, length(number) - 2), seed)

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), apply_luhn_weight)
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(digits, pmod(-total, lit(10)).cast("string"))

    return evaluate_once(
        concat(left(number, lit(1)), middle_digits), append_check_digit
    )


def _generate_name(kind: Column, value: Column, seed: Column, attempt: int) -> Column:
    """Generate a name, trying common given names first, then syllables with a gendered suffix."""

    def generate_for_script(script: Script) -> Column:
        syllables = [
            consonant + vowel
            for consonant in script.consonants
            for vowel in script.vowels
        ]
        stem = concat(
            *(
                _seeded_choice(syllables, seed, index)
                for index in range(2 + attempt // 3)
            )
        )

        def generate_given_name(names: str, suffixes: str) -> Column:
            if attempt < _LISTED_NAME_ATTEMPTS:
                return _seeded_choice(names.split(), seed, 0)
            return concat(stem, _seeded_choice(suffixes.split(), seed, -1))

        family_suffix = regexp_extract(
            value, f"(?:{'|'.join(script.family_endings.split())})$", 0
        )
        return (
            when(
                kind == "female_name",
                generate_given_name(script.female_names, script.female_endings),
            )
            .when(
                kind == "male_name",
                generate_given_name(script.male_names, script.male_endings),
            )
            .otherwise(
                concat(stem, _seeded_choice(script.consonants, seed, -1), family_suffix)
            )
        )

    return _dispatch_by_script(value, generate_for_script)
