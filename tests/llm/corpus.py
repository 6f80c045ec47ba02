"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"
# Covers null, empty and blank text, ASCII and Unicode whitespace, and multiple scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  Two\x0bwords \r\n",
    "no\u00a0break \u00a0 wide\u3000 \u2003 space\u0085 \x1c end\x0c",
    "Ünïcode ÀB привет 你好 🙂🙂 e\u0301 nul\x00 byte",
    "it's  we'll   I'M 12345 a1b2 <|endoftext|> ...!!\n\n\n  x \n y",
]


def random_text(seed, num_words, vocabulary=5000):
    """Generate deterministic text from a fixed vocabulary of random five-letter words."""
    rng = random.Random(seed)
    word_rngs = (random.Random(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        "".join(word_rng.choices("ghklmnoprstuvwyz", k=5)) for word_rng in word_rngs
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(docs, *extra_cols):
    """Add columns whose names collide with the operators' internal columns, plus `extra_cols`."""
    internal_cols = (
        "node",
        "root",
        "version",
        "line",
        "start",
        "end",
        "digest",
        "value",
        "part",
    )
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in (*internal_cols, *extra_cols))
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
