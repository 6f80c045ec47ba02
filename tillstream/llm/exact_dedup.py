"""Exact document deduplication using content-defined chunking.

Text is split wherever a rolling hash of the last 32 bytes falls below a threshold, so identical
spans produce identical chunks. Each distinct chunk is shuffled once per task and compared byte by
byte with other chunks that share its digest. A document is then represented by its recipe (its
ordered list of chunk IDs), which is about 1/50 of its size. Full texts are never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.staging import stage
from tillstream.llm.words import lengths_to_parent_indices, expand_ranges, split_batches
from tillstream.operators.joins import join_dimension, null_safe_join

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, digest_bits: int = 64
) -> DataFrame:
    """Group documents with identical text and mark the largest `doc_id` in each group as kept.

    Returns doc_id, keep_id, group_size and kept, with one row per document even if its input row is
    duplicated. Null and empty texts form one group. Each row with a null ID forms its own group.
    """
    recipes = build_chunk_recipes(docs, chunk_bytes, digest_bits)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped_docs = null_safe_join(
        recipes, groups.filter("group_size > 1"), ["recipe"], "left"
    )
    null_id_docs = docs.select("doc_id").filter("doc_id IS NULL")
    keep_id = coalesce("keep_id", "doc_id")
    return grouped_docs.unionByName(null_id_docs, allowMissingColumns=True).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def build_chunk_recipes(
    docs: DataFrame, chunk_bytes: int = 1024, digest_bits: int = 64
) -> DataFrame:
    """Build each document's `recipe`, the ordered list of its (digest, variant) chunk IDs.

    The variant resolves digest collisions, so two chunks share an ID only if their bytes are
    identical, regardless of `digest_bits`.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    chunks = (
        docs.select(col("doc_id").cast("long"), text_bytes.alias("text"))
        .filter("doc_id IS NOT NULL")
        .mapInArrow(
            partial(_chunk_batches, size=chunk_bytes),
            "doc_id long, place long, chunk binary",
        )
        .withColumn("digest", shiftrightunsigned(xxhash64("chunk"), 64 - digest_bits))
    )
    collision_variants = stage(
        chunks.groupBy("digest")
        .agg(sort_array(collect_set("chunk")).alias("variants"))
        .select(posexplode("variants").alias("variant", "chunk"))
        .filter("variant > 0")
    )
    chunk_id = struct("digest", zeroifnull("variant").alias("variant"))
    sorted_chunks = sort_array(
        collect_set(struct("place", chunk_id.alias("identifier")))
    )
    return stage(
        join_dimension(chunks, collision_variants, "chunk", "left")
        .groupBy("doc_id")
        .agg(sorted_chunks["identifier"].alias("recipe"))
    )


def split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split text into chunks of about `size` bytes, at most `8 * size`. Empty text is one chunk."""
    rolling_hashes = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    for shift in (1, 2, 4, 8, 16):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    boundaries = [0]
    for offset in np.flatnonzero(rolling_hashes < (1 << 32) // size).tolist():
        if offset - boundaries[-1] > size // 4:
            boundaries.append(offset)
    max_size = 8 * size
    return [
        text[offset : min(offset + max_size, end)]
        for start, end in pairwise([*boundaries, len(text)])
        for offset in range(start, max(end, 1), max_size)
    ]


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        chunks = pa.array(
            [split_into_chunks(text, size) for text in batch["text"].to_pylist()]
        )
        chunk_counts = np.diff(chunks.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(lengths_to_parent_indices(chunk_counts)),
                "place": expand_ranges(np.zeros_like(chunk_counts), chunk_counts),
                "chunk": chunks.flatten(),
            }
        )
