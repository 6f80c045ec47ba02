import re
from collections import Counter

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tillstream.llm.quality import METRIC_COLUMNS, QualityRules, apply_quality_rules

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    metrics = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *metrics, failed


def test_base_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 70, vocabulary=seed) for seed in range(1, 12)),
        *(random_text(seed, seed) for seed in (49, 50, 40_000)),
        "a | b\n\n\na | b\n \n \na | b \n<c> & 100%\na | b",
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [rows[-1], (None, random_text(5, 60), "x"), (None, "short", "x")]
    docs = with_conflicting_columns(
        make_documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), "kept", "host"
    )
    result = apply_quality_rules(docs).select(
        "doc_id", "text", *METRIC_COLUMNS, "base_failed", "kept"
    )
    expected_metrics = [
        (doc_id, text, *reference_metrics(text)) for doc_id, text, _ in rows
    ]
    assert_rows_equal(result, [(*row, not row[-1]) for row in expected_metrics])


def test_removes_frequent_lines_per_host_counting_duplicate_documents_once(spark):
    boilerplate = random_text(1, 40)
    rows = [
        (n, f"{random_text(n + 10, 60)}\n\nPage  {n} of 9 {boilerplate}", None)
        for n in range(5)
    ]
    rows += [
        (5, f"{random_text(20, 20)}\n PAGE 77 OF 9 {boilerplate.upper()}", None),
        (6, f"{random_text(21, 20)}\nPage 1 of 9 {boilerplate}", "other"),
        *((n, random_text(22, 60), "other") for n in range(10, 30)),
    ]
    result = collect_by_doc_id(
        apply_quality_rules(make_documents(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    )
    assert [result[n].text for n in range(5)] == [
        f"{random_text(n + 10, 60)}\n" for n in range(5)
    ]
    assert result[5].n_removed_words == 44
    assert result[5].depleted and not result[5].base_failed
    assert [doc_id for doc_id, row in result.items() if not row.kept] == [5]
    assert all(result[doc_id].text == text for doc_id, text, _ in rows[6:])


def test_line_frequency_threshold_scales_with_host_size_up_to_cap(spark):
    rows = [
        (n, f"own{'x' * n}\n{'footer' if n < 8 else ''}", "host") for n in range(20)
    ]
    docs = make_documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    for max_threshold, expected_removals in ((100, 0), (7, 8)):
        rules = QualityRules(line_share=0.5, most_line_limit=max_threshold)
        result = apply_quality_rules(docs, rules=rules)
        assert result.filter("n_removed_lines > 0").count() == expected_removals
