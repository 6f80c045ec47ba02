import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tillstream.llm import substring_dedup
from tillstream.llm.substring_dedup import (
    WindowPartitioner,
    find_skewed_buckets,
    remove_repeated_substrings,
)
from tillstream.llm.words import Words

PASSAGE = random_text(0, 60)


def reference_retained_words(rows, window_size):
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen.update(windows)
    return retained_words


@pytest.mark.parametrize(
    ("window", "minimiser", "bucket_bytes"), [(13, 3, 4096), (4, 4, 1 << 20)]
)
def test_retained_words_match_reference(spark, window, minimiser, bucket_bytes):
    common_phrase = random_text(1, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 80, vocabulary=2) for seed in range(30)),
        *(
            f"{random_text(seed, 9)}\n{PASSAGE}  {random_text(-seed, 5)}"
            for seed in range(2, 20)
        ),
        *(
            f"{random_text(seed, 14)} {common_phrase} {random_text(seed + 1, 14)}"
            for seed in range(100, 900, 2)
        ),
        *("again " * count for count in (12, 13, 500)),
        random_text(7, 30_000),
        random_text(7, 20_000),
    ]
    rows = list(
        zip(random.Random(3).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    docs = with_conflicting_columns(make_documents(spark, rows), "n_words")
    result = collect_by_doc_id(
        remove_repeated_substrings(docs, window, minimiser, bucket_bytes)
    )
    expected = reference_retained_words(rows, window)
    for doc_id, text in rows:
        row = result[doc_id]
        assert split_words(row.text) == expected[doc_id]
        assert (row.n_words, row.start) == (len(split_words(text)), "mine")
        assert row.n_removed == row.n_words - len(expected[doc_id])
        assert row.n_removed or row.text == text


def test_preserves_whitespace_and_removes_only_cross_document_duplicates(spark):
    repeated_passage = f"{PASSAGE} {PASSAGE}"
    rows = [
        (1, repeated_passage),
        (1, repeated_passage),
        (2, f"Head\n\t{PASSAGE}\n\ntail "),
        (None, PASSAGE),
    ]
    result = (
        remove_repeated_substrings(make_documents(spark, rows)).sort("doc_id").collect()
    )
    assert [row.text for row in result] == [
        PASSAGE,
        repeated_passage,
        repeated_passage,
        "Head\n\ntail ",
    ]
    assert result[-1].removed == [(1, 61)]


def test_single_string_payloads_encode_arbitrary_ids_and_words(spark):
    # Cover IDs whose bytes include a tab or line feed, plus the int64 minimum and maximum.
    ids = [-(1 << 63), -1, 0, 9, 10, 0x0A09, (1 << 63) - 1]
    edge_case_text = " ".join(filter(None, EDGE_CASE_TEXTS))
    rows = [
        (doc_id, f"{random_text(n, 9)} {edge_case_text} {random_text(n + 50, 20)}")
        for n, doc_id in enumerate(ids)
    ]
    result = collect_by_doc_id(
        remove_repeated_substrings(make_documents(spark, rows), bucket_bytes=1)
    )
    assert {
        doc_id: split_words(row.text) for doc_id, row in result.items()
    } == reference_retained_words(rows, 13)
    assert [result[doc_id].n_removed for doc_id in ids] == [0] + [
        len(split_words(edge_case_text))
    ] * 6


def test_skew_handling_spreads_common_phrase_windows_across_buckets(spark):
    texts = [f"a{n} b{n} c{n} {random_text(1, 12)} x{n} y{n} z{n}" for n in range(2000)]
    words = Words.of(pa.array(texts))

    def compute_max_bucket_share(partitioner):
        buckets = partitioner.bucket(partitioner.keys(words, words.windows(13)[1]))
        return np.bincount(buckets).max() / len(buckets)

    base_partitioner = WindowPartitioner(13, 3, 64, np.empty(0))
    skewed_buckets = find_skewed_buckets(
        make_documents(spark, enumerate(texts)), base_partitioner
    )
    assert compute_max_bucket_share(base_partitioner) > 0.2
    assert (
        compute_max_bucket_share(base_partitioner._replace(crowded=skewed_buckets))
        < 4 / 64
    )


def test_each_pass_shuffles_about_a_third_of_packed_bytes(spark, monkeypatch):
    packed_bytes = spark.sparkContext.accumulator(0)
    cumulative_bytes = [0]
    original_pack = substring_dedup._pack
    original_stage = substring_dedup.stage

    def pack_spy(batches, **kwargs):
        for packed_batch in original_pack(batches, **kwargs):
            packed_bytes.add(packed_batch.nbytes)
            yield packed_batch

    def stage_spy(df):
        staged = original_stage(df)
        cumulative_bytes.append(packed_bytes.value)
        return staged

    monkeypatch.setattr(substring_dedup, "_pack", pack_spy)
    monkeypatch.setattr(substring_dedup, "stage", stage_spy)
    rows = [(seed, f"{random_text(seed, 300)} {PASSAGE}") for seed in range(1, 100)]
    result = collect_by_doc_id(remove_repeated_substrings(make_documents(spark, rows)))
    assert {
        doc_id: split_words(row.text) for doc_id, row in result.items()
    } == reference_retained_words(rows, 13)
    assert 0 < np.diff(cumulative_bytes).max() < 0.4 * packed_bytes.value


def test_partition_key_uses_all_word_bytes_and_ignores_adjacent_words():
    distinct_words = [
        f"{'a' * prefix_len}b{'a' * suffix_len}"
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    words = Words.of(
        pa.array([" ".join(distinct_words), " ".join(reversed(distinct_words))])
    )
    keys = (
        WindowPartitioner(1, 1, 64, np.empty(0))
        .keys(words, words.windows(1)[1])
        .tolist()
    )
    assert keys == keys[::-1]
    assert len(set(keys)) == len(distinct_words)
