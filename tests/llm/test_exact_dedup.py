import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.exact_dedup import split_into_chunks, find_exact_duplicates

LONG_TEXT = random_text(1, 30_000)


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_groups_by_exact_text_despite_hash_collisions(spark, digest_bits):
    mid = len(LONG_TEXT) // 2
    variants = [
        LONG_TEXT + " ",
        LONG_TEXT[:mid] + "!" + LONG_TEXT[mid + 1 :],
        LONG_TEXT[mid:] + LONG_TEXT[:mid],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *variants,
        LONG_TEXT,
        "one",
        "One",
        "ab",
        "ba",
        "a" * 9000,
        "a" * 9001,
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matching_ids = [
            i for i, other in enumerate(texts) if (other or "") == (text or "")
        ]
        expected.append(
            (doc_id, max(matching_ids), len(matching_ids), doc_id == max(matching_ids))
        )
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "keep_id", "recipe"
    )
    assert_rows_equal(find_exact_duplicates(docs, digest_bits=digest_bits), expected)


def test_duplicate_rows_count_once_and_null_ids_are_not_grouped(spark):
    docs = make_documents(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "a")])
    assert_rows_equal(
        find_exact_duplicates(docs),
        [(1, 2, 2, False), (2, 2, 2, True), (None, None, 1, True)],
    )


def test_chunks_are_size_bounded_and_stable_after_insertion():
    chunks = split_into_chunks(LONG_TEXT.encode(), 1024)
    assert b"".join(chunks) == LONG_TEXT.encode()
    assert (
        len(
            set(chunks)
            - set(split_into_chunks(b"new start " + LONG_TEXT.encode(), 1024))
        )
        <= 2
    )
    assert max(map(len, split_into_chunks(b"a" * 100_000, 1024))) <= 8 * 1024
