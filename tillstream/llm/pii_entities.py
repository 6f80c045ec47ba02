"""Column expressions for detecting PII in text.

An entity is a kind and a canonical value, so different spellings resolve to the same entity. Person
names are detected by a title or common given name followed by a capitalized word. Each part of the
name is a separate entity and is then matched anywhere in the same text.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from tillstream.llm.documents import evaluate_once


class Script(NamedTuple):
    """Data for detecting and generating names in one Unicode script. Lists are space-separated."""

    consonants: str
    vowels: str
    female_names: str
    male_names: str
    female_endings: str
    male_endings: str
    # Family name suffixes that indicate gender.
    family_endings: str


# Common given names and name suffixes, by Unicode script.
SCRIPTS = {
    "Latin": Script(
        "bdfghklmnprstv",
        "aeiou",
        "alice amy angela barbara camille carmen claire claudia elizabeth emily emma fatima "
        "isabel jane jennifer jessica julia karen laura linda lucía margaret maria marie maría "
        "mary monika nathalie olivia patricia priya sabine sarah sofia sophie susan ursula",
        "ahmed andrew antonio carlos charles daniel david diego françois george hans jacques "
        "james javier john jose joseph josé juan jürgen klaus luis matthew michael miguel "
        "mohammed paul peter philippe pierre richard robert stefan thomas william wolfgang",
        "la lia na nette ra ssa",
        "bert don mond nard ric vin",
        "ski ska cki cka ová",
    ),
    "Cyrillic": Script(
        "бвгдзклмнпрст",
        "аеиоу",
        "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна",
        "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        "лина мила на слава",
        "дан мир слав тий",
        "ов ова ев ева ин ина ский ская",
    ),
    "Greek": Script(
        "βγδθκλμνπρτφ",
        "αειο",
        "αικατερίνη αναστασία βασιλική δήμητρα ελένη μαρία σοφία",
        "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης",
        "λία νίκη ρίνα",
        "κλής νδρος της",
        "ος ου ης η",
    ),
}
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|[Гг]оспожа|[Κκ]υρία"
MALE_TITLES = "Mr|Herr|Monsieur|Sr|Señor|[Гг]осподин|[Κκ]ύριος"
OTHER_TITLES = "Dr|Prof"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Patterns are tried in order. Numbers are matched by format only, so mistyped ones are masked too.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?=\d)(?:{_OCTET}\.){{3}}{_OCTET}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?: \(\d{1,4}\))?(?:[ .-]?\d){6,12}(?!\.\d))",
    "card": r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ipv6": r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}){7}",
    "hex_secret": r"(?=\p{XDigit}{32})(?=[a-fA-F]*+\d)(?=\d*+[a-fA-F])\p{XDigit}++",
    "secret": r"""(?<=["'])(?<=(?i:token|secret|password|key)["']? ?[=:] ?["'])[\w+/-]{8,}+""",
}
# Kinds whose spaces and hyphens are formatting rather than part of the value.
GROUPED_KINDS = ("ssn", "phone", "card", "iban")
NAME_KINDS = ("female_name", "male_name", "other_name")
# Country code of a phone or account number. It does not identify a person, so it is preserved.
COUNTRY_PREFIX = r"^(?:\+\d{1,3}(?=\D)|\+[17]|\+\d\d|[A-Z]{2})"

_NAME_PATTERN = r"\p{Lu}[\p{L}\p{M}]++"
_TITLE_PATTERN = rf"(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.?"
_FEMALE_NAMES = [
    name for script in SCRIPTS.values() for name in script.female_names.split()
]
_MALE_NAMES = [
    name for script in SCRIPTS.values() for name in script.male_names.split()
]
_GIVEN_NAME_PATTERN = "|".join(
    name.capitalize() for name in _FEMALE_NAMES + _MALE_NAMES
)
_PERSON_PATTERN = rf"(?=[\p{{Lu}}гκ])(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN})(?: \p{{Lu}}\.)? {_NAME_PATTERN}(?:[ -]{_NAME_PATTERN}){{0,2}}"


def _whole_word_pattern(*patterns: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(patterns)})(?![\p{{L}}\p{{N}}])"


# Matches if and only if the text contains an entity.
ANY_ENTITY_PATTERN = _whole_word_pattern(*ENTITY_PATTERNS.values(), _PERSON_PATTERN)
# Matches every entity mention, as well as any other capitalized word.
CANDIDATE_PATTERN = _whole_word_pattern(*ENTITY_PATTERNS.values(), _NAME_PATTERN)


def extract_mentions(text: Column) -> Column:
    """Return (mention, kind) per `CANDIDATE_PATTERN` match, in order; kind is null for non-PII."""

    def classify_mentions(name_parts: Column) -> Column:
        def classify_mention(mention: Column) -> Column:
            name_match = get(
                F.filter(name_parts, lambda name: name["part"] == lower(mention)), 0
            )
            pattern_kinds = [
                when(mention.rlike(f"^(?:{ENTITY_PATTERNS[kind]})$"), kind)
                for kind in ENTITY_PATTERNS
            ]
            # Quoted secrets are the only kind detected by preceding context rather than by format.
            non_name_kind = coalesce(*pattern_kinds, lit("secret"))
            kind = when(
                mention.rlike(f"^{_NAME_PATTERN}$"), name_match["kind"]
            ).otherwise(non_name_kind)
            return struct(mention.alias("mention"), kind.alias("kind"))

        return transform(
            regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), classify_mention
        )

    return evaluate_once(_extract_name_parts(text), classify_mentions)


def canonicalize_mention(mention: Column, kind: Column) -> Column:
    """Normalize a mention to the canonical value shared by all spellings of its entity."""
    stripped = regexp_replace(mention, rf"{COUNTRY_PREFIX}|\W", "")
    normalized = when(kind.isin(*GROUPED_KINDS), stripped).otherwise(mention)
    return when(kind == "secret", mention).otherwise(lower(normalized))


def _extract_name_parts(text: Column) -> Column:
    """Return (kind, part) for each lowercased name part, with gendered kinds sorted first."""

    def split_full_name(full_name: Column) -> Column:
        without_title = regexp_replace(full_name, rf"^{_TITLE_PATTERN} ", "")

        def classify_part(part: Column) -> Column:
            is_given_name = ~without_title.endswith(part)
            kind = (
                when(
                    is_given_name & full_name.rlike(rf"^(?:{FEMALE_TITLES})\.? "),
                    "female_name",
                )
                .when(
                    is_given_name & full_name.rlike(rf"^(?:{MALE_TITLES})\.? "),
                    "male_name",
                )
                .when(is_given_name & lower(part).isin(_FEMALE_NAMES), "female_name")
                .when(is_given_name & lower(part).isin(_MALE_NAMES), "male_name")
                .otherwise("other_name")
            )
            return struct(kind.alias("kind"), lower(part).alias("part"))

        return transform(
            regexp_extract_all(without_title, lit(_NAME_PATTERN), 0), classify_part
        )

    full_names = array_distinct(
        regexp_extract_all(text, lit(_whole_word_pattern(_PERSON_PATTERN)), 0)
    )
    return sort_array(array_distinct(flatten(transform(full_names, split_full_name))))
