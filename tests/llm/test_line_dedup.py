import random
from itertools import combinations
from string import ascii_lowercase

from pyspark.sql.functions import collect_set
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_components import reference_component_roots
from tillstream.llm import line_dedup
from tillstream.llm.line_dedup import (
    LineSimilarity,
    find_duplicate_lines,
    remove_duplicate_lines,
)


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def seeded_hash(seed, *values):
    digest = xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    for value in values:
        digest = xxh64_intdigest((value % 2**64).to_bytes(8, "little"), digest)
    return (digest + 2**63) % 2**64 - 2**63


def reference_lsh_buckets(line):
    hashes = [
        xxh64_intdigest(shingle.encode("utf-32-be"), 42) for shingle in shingles(line)
    ]
    signature = [
        min(seeded_hash(seed, digest) for digest in hashes) for seed in range(32)
    ]
    return [seeded_hash(band, *signature[4 * band : 4 * band + 4]) for band in range(8)]


def test_dedup_matches_brute_force_comparison(spark):
    rng, lines = random.Random(1), [
        "tiny",
        "tiny",
        "tinx",
        "",
        "",
        " ",
        "🙂é" * 20,
        "é🙂" * 20,
    ]
    lines += [random_text(50, 5000), random_text(50, 5100)]
    for seed in range(6):
        words = random_text(seed, 30).split()
        for step in range(10):
            words[rng.randrange(30)] = f"edit{step}"
            lines.append(" ".join(words))
    rng.shuffle(lines)
    texts = [*EDGE_CASE_TEXTS, *("\n".join(lines[start::15]) for start in range(15))]
    shingle_sets = {
        (doc_id, line_number): shingles(line)
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
        if split_words(line)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    roots = reference_component_roots(shingle_sets, edges)
    assert any(
        jaccard(shingle_sets[node], shingle_sets[root]) < 0.8
        for node, root in roots.items()
    )

    rows = [*enumerate(texts), (10, texts[10]), (None, texts[10])]
    docs = with_conflicting_columns(make_documents(spark, rows), "removed", "content")
    similarity = LineSimilarity(bands=16, band_rows=2, block_lines=3)
    result = remove_duplicate_lines(docs, similarity).collect()
    assert len(result) == len(rows)
    for row in result:
        text = dict(rows)[row.doc_id]
        duplicates = {
            node[1]: root
            for node, root in roots.items()
            if node[0] == row.doc_id and node != root
        }
        assert row.removed == [
            (line_number, *root) for line_number, root in duplicates.items()
        ]
        retained_lines = [
            line
            for n, line in enumerate((text or "").split("\n"))
            if n not in duplicates
        ]
        assert row.text == (text and "\n".join(retained_lines))


def test_default_banding_has_high_recall_and_no_false_positives_near_threshold(spark):
    pairs = [
        (random_text(seed, 40), random_text(seed, 46 + seed % 8)) for seed in range(400)
    ]
    expected_ids = {
        n for n, pair in enumerate(pairs) if jaccard(*map(shingles, pair)) >= 0.8
    }
    duplicates = find_duplicate_lines(
        make_documents(spark, enumerate(map("\n".join, pairs)))
    )
    detected_ids = {row.doc_id for row in duplicates.collect()}
    assert 150 < len(expected_ids) < 300
    assert detected_ids <= expected_ids
    assert len(detected_ids) >= 0.97 * len(expected_ids)


def test_default_banding_has_high_recall_at_threshold_across_line_lengths(spark):
    rng = random.Random(2)
    lengths = (12, 17, 22, 27, 32, 40)
    pairs_per_length = 500
    # Pair each synthetic line of random letters with a copy truncated by a fifth of its shingles.
    lines = [
        "".join(rng.choices(ascii_lowercase, k=n))
        for n in lengths
        for _ in range(pairs_per_length)
    ]
    pairs = [(line, line[: -(len(shingles(line)) // 5)]) for line in lines]
    assert all(0.8 <= jaccard(*map(shingles, pair)) < 0.82 for pair in pairs)

    duplicates = find_duplicate_lines(
        make_documents(spark, enumerate(map("\n".join, pairs)))
    ).collect()
    assert all(
        (row.line, row.keep_doc_id, row.keep_line) == (1, row.doc_id, 0)
        for row in duplicates
    )
    detected_lengths = [len(lines[row.doc_id]) for row in duplicates]
    recall = {
        length: detected_lengths.count(length) / pairs_per_length for length in lengths
    }
    assert min(recall.values()) >= 0.97, recall


def test_detects_duplicate_pairs_that_do_not_match_most_frequent_line(spark):
    frequent_line = random_text(1, 60)
    near_duplicates = [
        f"{frequent_line} {random_text(seed, 20)}{end}"
        for seed in range(2, 42)
        for end in ".!"
    ]
    docs = make_documents(
        spark, enumerate([*near_duplicates, frequent_line, frequent_line])
    )
    duplicates = find_duplicate_lines(
        docs, LineSimilarity(bands=1, band_rows=1, block_lines=8)
    ).collect()
    expected = [(doc_id, doc_id - 1) for doc_id in range(1, 82, 2)]
    assert sorted((row.doc_id, row.keep_doc_id) for row in duplicates) == expected


def test_minhash_is_exact_and_only_repetitive_lines_use_slow_path(spark, monkeypatch):
    # Synthetic lines; the repetitive ones are long but have few distinct shingles.
    varied = [
        "tiny",
        "é🙂 is short",
        *(random_text(seed, 2 + 9 * seed) for seed in range(12)),
    ]
    repetitive = ["-" * 400, "é🙂" * 300, "buy it now " * 90]
    lines = varied + repetitive
    docs = make_documents(spark, [*enumerate(lines), *enumerate(lines)])
    captured_dfs = []
    original_with_buckets = line_dedup._with_buckets

    def spy_with_buckets(df, *args):
        captured_dfs.append(df)
        return original_with_buckets(df, *args)

    monkeypatch.setattr(line_dedup, "_with_buckets", spy_with_buckets)
    result = line_dedup._compute_minhash_buckets(
        line_dedup._explode_lines(docs), docs, LineSimilarity()
    ).collect()
    expected = [
        (doc_id, 2, reference_lsh_buckets(line)) for doc_id, line in enumerate(lines)
    ]
    assert sorted((row.doc_id, row.copies, row.buckets) for row in result) == expected
    assert len({row.node for row in result}) == len(lines)
    lines_per_pass = [
        set(df.agg(collect_set("content")).first()[0]) for df in captured_dfs
    ]
    assert lines_per_pass == [set(lines), set(repetitive)]
