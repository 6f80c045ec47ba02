import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm import bpe
from tillstream.llm.documents import resolve_tokenizer_path

FRAGMENTS = ["an", "the", "ing", "  ", "'ll", *"as1 \n'é你🙂\u00a0"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.PrefixEncoder(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_reference_encoder(ranks)


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, expected):
    combined = [
        f"{left or ''}{right or ''}"
        for left in EDGE_CASE_TEXTS
        for right in EDGE_CASE_TEXTS
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *combined,
        random_text(1, 20_000),
        "ab" * 30_000,
        " " * 5000,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(make_documents(spark, rows), "token_ids")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)
    assert_rows_equal(
        decoded,
        [
            (doc_id, expected(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_random_token_sequences_match_tiktoken(ranks, encoder, expected):
    rng, tokens = random.Random(1), list(ranks)
    for _ in range(3000):
        text = b"".join(rng.choices(tokens, k=6)).decode(errors="ignore")
        assert encoder.encode(text) == expected(text)


@pytest.mark.parametrize("seed", range(20))
def test_handles_ties_unordered_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    encode = bpe.PrefixEncoder(ranks).encode
    reference_encode = make_reference_encoder(ranks)
    for length in range(60):
        text = "".join(rng.choices("ab", k=length))
        assert encode(text) == reference_encode(text)


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_rebuild(
    encoder, expected, prefix, old, new, suffix
):
    text, table = encoder.edit("", [], 0, 0, prefix + old + suffix)
    edited, table = encoder.edit(text, table, len(prefix), len(prefix + old), new)
    assert (edited, table) == encoder.edit("", [], 0, 0, prefix + new + suffix)
    assert encoder.read_text(edited, table) == expected(edited)


def test_edit_preserves_table_entries_for_unaffected_words(encoder):
    text, table = encoder.edit("", [], 0, 0, "first second third fourth")
    table[0] = table[-1] = -1
    _, table = encoder.edit(text, table, 14, 15, "XX")
    assert table[0] == table[-1] == -1


def test_stored_prefix_tables_support_appends_and_edits(spark, ranks, expected):
    indexed = bpe.index_prefixes(
        make_documents(spark, [(1, "un été"), (2, "a b c"), (3, None)]), ranks
    )
    edits = spark.createDataFrame(
        [(1, None, None, "s chauds"), (2, 1, 99, None), (3, -4, 2, "new")],
        "doc_id long, start int, end int, insert string",
    )
    result = collect_by_doc_id(bpe.apply_edits(indexed.join(edits, "doc_id"), ranks))
    for doc_id, text in {1: "un étés chauds", 2: "a", 3: "new"}.items():
        assert (result[doc_id].text, result[doc_id].token_ids) == (text, expected(text))


def test_decode_raises_on_unknown_token_id(spark):
    encoded = spark.createDataFrame([(1, [300])], "doc_id long, token_ids array<int>")
    with pytest.raises(PythonException, match="vocabulary"):
        bpe.decode_documents(encoded, BYTE_RANKS | {b"ab": 400}).collect()
