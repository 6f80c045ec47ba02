"""Quality filtering: remove per-host boilerplate lines, then flag low-quality documents.

A single pass over the text produces one narrow row per document, with its base metrics and the hash
and word count of each line. All aggregates and quality flags are computed from those rows; the text
is joined back only if the caller reads the cleaned text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_set,
    count_distinct,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.documents import annotate, sanitize_text, remove_lines
from tillstream.llm.staging import stage
from tillstream.llm.words import (
    Words,
    factorize,
    hash_values,
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_batches,
    dense_ranks,
)
from tillstream.operators.joins import null_safe_join

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
_ROW_KEY_COLUMNS = ["doc_id", "version"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality and boilerplate detection.

    A line is boilerplate if it appears in more than `line_share` of its host's documents. That
    threshold is clamped between `least_line_limit` documents, below which repetition is weak
    evidence, and `most_line_limit`, above which a line is boilerplate regardless of host size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.01
    least_line_limit: int = 5
    most_line_limit: int = 10_000
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules | None = None
) -> DataFrame:
    """Remove each host's boilerplate lines from `text` and flag which documents to keep.

    Adds these columns alongside the cleaned text:

    - metrics on the original text: n_words, word_chars, n_symbols, n_dup_lines (non-blank lines
      that duplicate an earlier line) and n_repeat_words (words covered by a repeated trigram);
    - base_failed: the document has too few words, or too many repeated words;
    - n_removed_lines, n_removed_words, and depleted: too many of its words were boilerplate;
    - kept: the document is neither base_failed nor depleted.

    Line matching ignores case, spacing and numeric values, and blank lines are never removed. Exact
    duplicates count as one document, since removing them is left to deduplication. A null host is
    treated as its own group. Null text has zero words and stays null. Every row is evaluated,
    including duplicate rows and rows with a null id.
    """
    rules = rules or QualityRules()
    version = xxhash64(col(host).isNull(), host, "text")
    metrics_df = _compute_metrics(docs, host, version)
    annotations_df = null_safe_join(
        metrics_df.select(*_ROW_KEY_COLUMNS, *METRIC_COLUMNS).distinct(),
        _find_boilerplate_lines(metrics_df, rules),
        _ROW_KEY_COLUMNS,
        "left",
    )

    def build_quality_columns(annotation: Column) -> dict[str, Column]:
        n_words = annotation["n_words"]
        n_removed_words = zeroifnull(annotation["removed_words"])
        is_repetitive = (
            100 * annotation["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        exceeds_removal_limit = (
            100 * n_removed_words > rules.max_removed_percent * n_words
        )
        return {
            "text": remove_lines(annotation["removed_lines"]),
            **{name: annotation[name] for name in METRIC_COLUMNS},
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_removal_limit,
            "n_removed_lines": zeroifnull(array_size(annotation["removed_lines"])).cast(
                "long"
            ),
            "n_removed_words": n_removed_words,
            "depleted": exceeds_removal_limit,
        }

    return annotate(docs, annotations_df, build_quality_columns, version)


def _find_boilerplate_lines(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    lines_df = (
        metrics_df.select(
            *_ROW_KEY_COLUMNS,
            "host",
            "content",
            posexplode("lines").alias("number", "line"),
        )
        .select(*_ROW_KEY_COLUMNS, "host", "content", "number", "line.*")
        .filter("words > 0")
    )
    raw_limit = count_distinct("content") * rules.line_share
    limit = least(
        greatest(raw_limit, lit(rules.least_line_limit)), lit(rules.most_line_limit)
    )
    host_limits_df = metrics_df.groupBy("host").agg(limit.alias("limit"))
    frequent_lines_df = (
        lines_df.groupBy("host", "digest")
        .agg(count_distinct("content").alias("documents"))
        .filter(col("documents") > rules.least_line_limit)
    )
    boilerplate_df = stage(
        null_safe_join(frequent_lines_df, host_limits_df, ["host"], "inner").filter(
            col("documents") > col("limit")
        )
    )
    removed_lines = sort_array(collect_set(struct("number", "words")))
    n_removed_words = aggregate(
        removed_lines["words"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        null_safe_join(lines_df, boilerplate_df, ["host", "digest"], "left_semi")
        .groupBy(_ROW_KEY_COLUMNS)
        .agg(
            removed_lines["number"].alias("removed_lines"),
            n_removed_words.alias("removed_words"),
        )
    )


def _compute_metrics(docs: DataFrame, host: str, version: Column) -> DataFrame:
    input_df = docs.select(
        col("doc_id").cast("long"),
        version.alias("version"),
        col(host).cast("string").alias("host"),
        xxhash64(sanitize_text()).alias("content"),
        sanitize_text().alias("text"),
    )
    schema_fields = [
        "doc_id long, version long, host string, content long",
        *(f"{name} long" for name in METRIC_COLUMNS),
        "lines array<struct<digest long, words long>>",
    ]
    return stage(input_df.mapInArrow(_compute_batch_metrics, ", ".join(schema_fields)))


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = doc_lines.flatten()
        line_counts = pc.list_value_length(doc_lines).to_numpy()
        line_offsets = lengths_to_offsets(line_counts)
        line_words = Words.of(lines)
        words = Words(line_words.values, line_words.bounds[line_offsets])
        line_structs = pa.StructArray.from_arrays(
            [_line_digests(line_words), line_words.counts()], ["digest", "words"]
        )
        metrics = {
            "n_words": words.counts(),
            "word_chars": _segment_sums(
                pc.utf8_length(words.values).to_numpy(), words.bounds
            ),
            "n_symbols": pc.count_substring_regex(batch["text"], SYMBOL_PATTERN).cast(
                pa.int64()
            ),
            "n_dup_lines": _segment_sums(
                _duplicate_line_mask(lines, line_counts, line_words), line_offsets
            ),
            "n_repeat_words": _segment_sums(_repeated_ngram_mask(words), words.bounds),
            "lines": pa.ListArray.from_arrays(
                line_offsets.astype(np.int32), line_structs
            ),
        }
        keys = {name: batch[name] for name in batch.schema.names if name != "text"}
        yield pa.record_batch(keys | metrics)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _line_digests(line_words: Words) -> np.ndarray:
    single_spaced = line_words.phrases(line_words.bounds[:-1], line_words.counts())
    normalized = pc.replace_substring_regex(pc.utf8_lower(single_spaced), "[0-9]+", "0")
    return hash_values(normalized).view(np.int64)


def _duplicate_line_mask(
    lines: pa.Array, line_counts: np.ndarray, line_words: Words
) -> np.ndarray:
    ranks = dense_ranks([lengths_to_parent_indices(line_counts), factorize(lines)])
    is_duplicate = line_words.counts() > 0
    is_duplicate[np.unique(ranks, return_index=True)[1]] = False
    return is_duplicate


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    doc_indices, starts = words.windows(REPEAT_WINDOW)
    codes = factorize(words.values)
    ranks = dense_ranks(
        [doc_indices, *(codes[starts + offset] for offset in range(REPEAT_WINDOW))]
    )
    repeated_starts = starts[np.bincount(ranks)[ranks] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
