"""Exact substring deduplication: remove word sequences that occur in an earlier document.

A window's minimiser is the minimum hash of its word n-grams. Identical windows have the same
minimiser, so it serves as the bucketing key. Adjacent windows usually share a minimiser and are
shuffled as one string, a super-k-mer, at a quarter of the size of the individual windows. Each
bucket expands its super-k-mers into windows and sorts the duplicate candidates by their actual
words: hashes are used only for partitioning and pruning, never to establish equality.

Two techniques limit bucket size. Super-k-mers are deduplicated on both the map and reduce sides,
so a passage that occurs in a third of all documents is shuffled only once per batch. Window counts
per bucket are also computed up front, and windows in skewed buckets are partitioned by the hash of
the full window instead, which spreads the many contexts of a common phrase across buckets.

Super-k-mers overlap, so they total three times the input size, and they compress worse as the
bucket count grows. Buckets are therefore processed in several passes (waves). Each pass rescans the
text and shuffles only its own buckets, and its shuffle space is freed before the next pass needs it.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillstream.llm.documents import (
    annotate,
    sanitize_text,
    select_id_and_text,
    remove_ranges,
)
from tillstream.llm.segments import flatten_bytes
from tillstream.llm.staging import stage
from tillstream.llm.words import (
    Words,
    factorize,
    hash_values,
    expand_ranges,
    run_starts,
    split_batches,
    dense_ranks,
)
from tillstream.session import get_shuffle_partitions

# At most a third of the buckets can be skewed, so the list of skewed buckets stays below 23 MB.
MAX_BUCKETS = 1 << 24
SKEW_FACTOR = 3
# Chosen so that each pass shuffles about as much as joining the results back to the documents.
NUM_PASSES = 3
_MAX_WINDOWS_PER_STRING = 32
_DEDUP_THRESHOLD_BYTES = 16 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPAN_SCHEMA = "doc_id long, start int, end int"
# A super-k-mer and its location in a document, in words. Null text marks a known duplicate.
_STRING_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "text": pa.string(),
    }
)
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")])


def remove_repeated_substrings(
    docs: DataFrame, window: int = 13, minimiser: int = 3, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Sets text, n_words (before removal), n_removed, and removed: the (start, end) spans as word
    offsets. Each word is removed with its leading whitespace. Repeats within one document or across
    duplicate rows are kept. Null texts, texts shorter than a window and rows with a null id are
    returned unchanged.
    """
    spans = find_repeated_spans(docs, window, minimiser, bucket_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("words"),
    )

    def build_output_columns(matches: Column) -> dict[str, Column]:
        tokens = regexp_extract_all("text", lit(r"\s*+\S++|\s++"), 0)
        remaining = remove_ranges(
            tokens, matches["spans"]["start"], matches["spans"]["end"]
        )
        return {
            "text": when(matches.isNull(), col("text")).otherwise(
                array_join(remaining, "")
            ),
            "n_words": regexp_count(sanitize_text(), lit(r"\S+")).cast("long"),
            "n_removed": zeroifnull(matches["words"]),
            "removed": coalesce(matches["spans"], array()),
        }

    return annotate(docs, stage(spans_by_doc), build_output_columns)


def find_repeated_spans(
    docs: DataFrame, window: int = 13, minimiser: int = 3, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Return maximal word spans (doc_id, start, end) covered by windows from earlier documents.

    Uses one bucket per `bucket_bytes` of text. Sorting a bucket needs about 60 times that in memory.
    """
    if not 1 <= minimiser <= window:
        raise ValueError(
            "A minimiser has at least one word and at most those of a window."
        )
    corpus = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    total_bytes = corpus.select(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_tasks = num_partitions * NUM_PASSES
    num_buckets = min(
        num_tasks * math.ceil((total_bytes + 1) / bucket_bytes / num_tasks), MAX_BUCKETS
    )
    routing = WindowPartitioner(window, minimiser, num_buckets, np.empty(0, np.int32))
    routing = routing._replace(crowded=find_skewed_buckets(corpus, routing))

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(batches, window)

    def run_pass(wave: int) -> DataFrame:
        # Sort so that a retried task produces the same batches, and therefore the same payloads.
        payloads = corpus.sortWithinPartitions("doc_id").mapInArrow(
            partial(_pack, routing=routing, wave=wave), "bucket int, parcel binary"
        )
        by_bucket = payloads.repartitionById(num_partitions, "bucket").groupBy("bucket")
        return stage(by_bucket.applyInArrow(find_duplicates, _SPAN_SCHEMA))

    return _merge_spans(reduce(DataFrame.union, map(run_pass, range(NUM_PASSES))))


class WindowPartitioner(NamedTuple):
    """Assigns identical windows to the same bucket."""

    window: int
    minimiser: int
    buckets: int
    crowded: np.ndarray

    def keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Return each window's minimiser, or its full hash if the minimiser's bucket is skewed."""
        hashes = _word_hashes(words)
        ngram_hashes = _sliding_reduce(_mix_hashes, hashes, self.minimiser)
        keys = _sliding_reduce(
            np.minimum, ngram_hashes, self.window - self.minimiser + 1
        )[starts]
        is_skewed = np.isin(self.bucket(keys), self.crowded)
        skewed_starts = starts[is_skewed]
        keys[is_skewed] = reduce(
            _mix_hashes, (hashes[skewed_starts + i] for i in range(self.window))
        )
        return keys

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % self.buckets).astype(np.int32)


def find_skewed_buckets(corpus: DataFrame, routing: WindowPartitioner) -> np.ndarray:
    """Return the buckets whose window count would exceed `SKEW_FACTOR` times the mean."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            keys = routing.keys(words, words.windows(routing.window)[1])
            bucket_counts = np.unique(routing.bucket(keys), return_counts=True)
            yield pa.record_batch(list(bucket_counts), names=["bucket", "windows"])

    partial_counts = corpus.mapInArrow(count_windows, "bucket int, windows long")
    bucket_sizes = stage(
        partial_counts.groupBy("bucket").agg(F.sum("windows").alias("windows"))
    )
    mean_size = (
        bucket_sizes.select(zeroifnull(F.sum("windows"))).first()[0] / routing.buckets
    )
    skewed_buckets = bucket_sizes.filter(
        col("windows") > SKEW_FACTOR * mean_size
    ).select("bucket")
    return skewed_buckets.toArrow()["bucket"].to_numpy()


def _word_hashes(words: Words) -> np.ndarray:
    """Hash each word. Words of up to 16 bytes use a vectorized mix of the first and last eight."""
    data, offsets = flatten_bytes(words.values)
    lengths = np.diff(offsets).astype(np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = _mix_hashes(lengths, (uint64_view[offsets[:-1]] << excess_bits).byteswap())
    over_8_idx = np.flatnonzero(lengths > 8)
    hashes[over_8_idx] = _mix_hashes(
        hashes[over_8_idx], uint64_view[offsets[over_8_idx + 1] - 8]
    )
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    hashes[over_16_idx] = hash_values(words.values.take(over_16_idx))
    return hashes


def _mix_hashes(state: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    mixed = (state * _HASH_MULTIPLIER + hashes) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def _sliding_reduce(combine, values: np.ndarray, size: int) -> np.ndarray:
    num_windows = max(len(values) - size + 1, 0)
    return reduce(combine, (values[i : i + num_windows] for i in range(size)))


def _pack(
    batches: Iterator[pa.RecordBatch], routing: WindowPartitioner, wave: int
) -> Iterator[pa.RecordBatch]:
    """Yield one compressed super-k-mer payload per batch and bucket, with pass-local bucket ids."""
    compressor = zstandard.ZstdCompressor()
    for batch in split_batches(batches):
        strings, keys = _super_kmers(batch, routing, wave)
        if not len(strings):
            continue
        strings = _drop_duplicate_text(strings)
        # Known duplicates need no further comparison, so they can go to any bucket.
        doc_buckets = routing.bucket(strings["doc_id"].to_numpy())
        buckets = (
            np.where(strings["text"].is_valid(), routing.bucket(keys), doc_buckets)
            // NUM_PASSES
        )
        order = np.argsort(buckets, kind="stable")
        group_starts = run_starts(buckets[order])
        payloads = list(
            map(
                compressor.compress,
                _serialize_strings(strings.take(order), group_starts),
            )
        )
        yield pa.record_batch(
            {
                "bucket": buckets[order[group_starts]],
                "parcel": pa.array(payloads, pa.binary()),
            }
        )


def _serialize_strings(
    strings: pa.RecordBatch, group_starts: np.ndarray
) -> Iterator[bytes]:
    """Serialize each group as one line per string, followed by a tab and the packed locations.

    The format has no header because, at high bucket counts, most payloads hold a single string.
    """
    lines, offsets = flatten_bytes(
        pc.binary_join_element_wise(strings["text"].fill_null(""), "", "\n")
    )
    locations = np.empty(len(strings), _LOCATION_DTYPE)
    for name in _LOCATION_DTYPE.names:
        locations[name] = strings[name].to_numpy()
    for start, end in pairwise([*group_starts, len(strings)]):
        yield lines[offsets[start] : offsets[end]].tobytes() + b"\t" + locations[
            start:end
        ].tobytes()


def _deserialize_strings(payloads: list[bytes]) -> pa.RecordBatch:
    lines, locations = zip(
        *(payload.split(b"\t", 1) for payload in payloads), strict=True
    )
    text = pc.split_pattern(pa.array([b"".join(lines)], pa.string()), "\n").values[:-1]
    locations = np.frombuffer(b"".join(locations), _LOCATION_DTYPE)
    columns = [
        *(locations[name] for name in _LOCATION_DTYPE.names),
        pc.if_else(pc.equal(text, ""), None, text),
    ]
    return pa.record_batch(columns, schema=_STRING_SCHEMA)


def _super_kmers(
    batch: pa.RecordBatch, routing: WindowPartitioner, wave: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    words = Words.of(batch["text"])
    row_idx, starts = words.windows(routing.window)
    keys = routing.keys(words, starts)
    run_lengths = np.diff(run_starts(row_idx, keys), append=len(keys))
    # Cap the run length so that highly repetitive text splits into duplicates of a few strings.
    chunk_starts = np.flatnonzero(
        expand_ranges(np.zeros_like(run_lengths), run_lengths) % _MAX_WINDOWS_PER_STRING
        == 0
    )
    lengths = np.diff(chunk_starts, append=len(keys)) + routing.window - 1
    in_pass = routing.bucket(keys[chunk_starts]) % NUM_PASSES == wave
    chunk_starts = chunk_starts[in_pass]
    lengths = lengths[in_pass]
    row_idx = row_idx[chunk_starts]
    starts = starts[chunk_starts]
    columns = [
        batch["doc_id"].take(row_idx),
        starts - words.bounds[row_idx],
        lengths,
        words.phrases(starts, lengths),
    ]
    return (
        pa.record_batch(columns, names=_STRING_SCHEMA.names).cast(_STRING_SCHEMA),
        keys[chunk_starts],
    )


def _drop_duplicate_text(strings: pa.RecordBatch) -> pa.RecordBatch:
    """Set text to null for strings that also occur in an earlier document in the batch."""
    is_duplicate = _in_later_document(
        factorize(strings["text"]), strings["doc_id"].to_numpy()
    )
    return strings.set_column(
        3, "text", pc.if_else(is_duplicate, None, strings["text"])
    )


def _in_later_document(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    pending = pa.RecordBatch.from_pylist([], _STRING_SCHEMA)
    for batch in _deserialize_batches(batches):
        yield _spans_without_text(batch)
        strings = _drop_duplicate_text(pa.concat_batches([pending, batch.drop_null()]))
        yield _spans_without_text(strings)
        pending = strings.drop_null()
    yield _find_repeated_windows(_filter_duplicate_candidates(pending, window), window)


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    buffer, buffered_bytes = [], 0
    for payload in (payload for batch in batches for payload in batch["parcel"]):
        buffer.append(decompressor.decompress(payload.as_py()))
        buffered_bytes += len(buffer[-1])
        if buffered_bytes > _DEDUP_THRESHOLD_BYTES:
            yield _deserialize_strings(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _deserialize_strings(buffer)


def _filter_duplicate_candidates(
    strings: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Keep strings with a window whose word-hash sum is not unique, as is true of any duplicate."""
    words = Words.of(strings["text"])
    row_idx, starts = words.windows(window)
    prefix_sums = np.cumsum(np.insert(_word_hashes(words), 0, 0))
    sums = prefix_sums[starts + window] - prefix_sums[starts]
    sorted_sums = np.sort(sums)
    is_candidate = pc.is_in(
        sums, pa.array(sorted_sums[1:][sorted_sums[1:] == sorted_sums[:-1]])
    )
    return strings.take(pc.unique(pc.filter(row_idx, is_candidate)))


def _find_repeated_windows(strings: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(strings["text"])
    row_idx, starts = words.windows(window)
    codes = factorize(words.values)
    ranks = dense_ranks(codes[starts + i] for i in range(window))
    is_duplicate = _in_later_document(ranks, strings["doc_id"].to_numpy()[row_idx])
    row_idx, starts = row_idx[is_duplicate], starts[is_duplicate]
    group_starts = run_starts(row_idx, starts - np.arange(len(starts)))
    lengths = np.diff(group_starts, append=len(starts)) + window - 1
    row_idx, starts = row_idx[group_starts], starts[group_starts]
    doc_offsets = strings["start"].to_numpy()[row_idx] + starts - words.bounds[row_idx]
    return _build_span_batch(strings["doc_id"].take(row_idx), doc_offsets, lengths)


def _spans_without_text(strings: pa.RecordBatch) -> pa.RecordBatch:
    duplicates = strings.filter(strings["text"].is_null())
    return _build_span_batch(
        duplicates["doc_id"],
        duplicates["start"].to_numpy(),
        duplicates["length"].to_numpy(),
    )


def _build_span_batch(
    doc_ids: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    ends = starts + lengths
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )
