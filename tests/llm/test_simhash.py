import random
from itertools import combinations

import pytest
import xxhash

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_components import reference_component_roots
from tillstream.llm.simhash import CountGrid, simhash_components


def plain_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


@pytest.mark.parametrize("tile_size", [2048, 3])
def test_components_match_all_pairs_comparison(spark, tile_size):
    texts = [*EDGE_CASE_TEXTS, "ONE", random_text(99, 20_000)]
    for seed in range(4):
        words = random_text(seed, 300).split()
        for step in range(40):
            words[7 * step] = f"edit{step}"
            texts.append(" ".join(words))
    random.Random(2).shuffle(texts)
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = reference_component_roots(fingerprints, edges)
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 3
        for node, root in roots.items()
    )

    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "fingerprint"
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), roots[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows_equal(simhash_components(docs, tile_size=tile_size), expected)


@pytest.mark.parametrize("parts", [1, 3, 7, 16])
def test_grid_covers_all_pairs_within_hamming_radius(spark, parts):
    rng = random.Random(parts)
    grid = CountGrid(parts, 3)
    pairs = []
    for fingerprint in (0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(500))):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        pairs.append(
            (to_signed_int64(fingerprint), to_signed_int64(fingerprint ^ flip_mask))
        )
    cell_offsets = spark.createDataFrame(pairs, "a long, b long").select(
        grid.cell("a") - grid.cell("b")
    )
    assert {abs(offset) for (offset,) in cell_offsets.collect()} <= set(grid.steps)


def test_grid_resolution_increases_with_corpus_size():
    span_counts = [
        len(CountGrid.fitting(10**exponent, 3, 512).spans) for exponent in (3, 6, 10)
    ]
    assert span_counts[0] == 1 < span_counts[1] < span_counts[2]


def test_duplicate_rows_share_component_and_null_id_has_no_component(spark):
    docs = make_documents(spark, [(2, ""), (2, ""), (1, None), (None, " ")])
    assert_rows_equal(
        simhash_components(docs), [(2, 0, 1), (2, 0, 1), (1, 0, 1), (None, 0, None)]
    )
