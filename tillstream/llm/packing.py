"""Sequence packing: concatenate all document tokens and split them into fixed-length sequences.

The first pass tokenizes each partition, assigns partition-local token offsets and materializes the
result. A prefix sum over the partition totals gives each partition its global offset, and the
second pass splits documents at multiples of the sequence length. Tokens are not shuffled until
sequences are assembled, and only the final sequence can need padding.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from tokenizers import Tokenizer

from tillstream.llm.documents import select_id_and_text
from tillstream.llm.segments import (
    binaries_from_offsets,
    encode_by_segment,
    flatten_bytes,
    segment_boundary_mask,
    strings_from_offsets,
)
from tillstream.llm.staging import stage
from tillstream.llm.words import lengths_to_offsets, split_batches
from tillstream.operators.joins import join_dimension

ID_TYPE = np.dtype("<u4")
_MAX_BATCH_BYTES = 12 << 20
_SEGMENTS_PER_CALL = 256


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per fragment.

    Returns doc_id, start (token offset within the document), length, doc_tokens, sequence_id,
    offset (within the sequence) and ids (little-endian unsigned 32-bit integers).

    All rows are packed in read order, including duplicates and rows with a null ID. Each document
    ends with `end_id`; a null or empty text yields only that token. Special token strings are
    treated as plain text. `tokenizer_path` is a byte-level BPE file in the `tokenizers` format.
    """
    tokenize = partial(
        _tokenize, definition=_read_tokenizer(tokenizer_path), end_id=end_id
    )
    # Materialize so that both passes see the same partitions even if a task is retried.
    tokenized = stage(
        select_id_and_text(docs)
        .mapInArrow(tokenize, "doc_id long, place long, doc_tokens long, ids binary")
        .withColumn("part", spark_partition_id())
    )
    # This unpartitioned window processes only one row per input partition.
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = stage(
        tokenized.groupBy("part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select(
            "part", zeroifnull(F.sum("tokens").over(preceding_partitions)).alias("base")
        )
    )
    docs_with_offsets = join_dimension(tokenized, partition_offsets, "part").withColumn(
        "first", expr("base + place")
    )
    return _split_at_sequence_boundaries(docs_with_offsets, sequence_length)


def assemble_sequences(
    fragments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with sequence_id, n_tokens, padded ids and document boundaries.

    A short sequence is padded to `sequence_length` unless its token count is a power of two.
    """
    record = struct("offset", "length", "doc_id", "start", "ids")
    sequences = fragments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(record)).alias("pieces"),
    )
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    padding = np.array(pad_id, ID_TYPE).tobytes()
    padded_ids = rpad(ids, sequence_length * ID_TYPE.itemsize, lit(padding))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        transform("pieces", lambda fragment: fragment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _split_at_sequence_boundaries(docs_with_offsets: DataFrame, size: int) -> DataFrame:
    bytes_per_id = ID_TYPE.itemsize
    # Using length(ids) here makes Spark read the IDs once per document instead of per fragment.
    sequence_ids_sql = f"sequence(first div {size}, (first + length(ids) div {bytes_per_id} - 1) div {size})"
    sequence_start_in_doc = col("sequence_id") * size - col("first")
    start = greatest(sequence_start_in_doc, lit(0))
    length = least(sequence_start_in_doc + size, col("doc_tokens")) - start
    ids = substring(
        "ids",
        (start * bytes_per_id + 1).cast("int"),
        (length * bytes_per_id).cast("int"),
    )
    return docs_with_offsets.withColumn(
        "sequence_id", explode(expr(sequence_ids_sql))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start_in_doc).alias("offset"),
        ids.alias("ids"),
    )


def _read_tokenizer(path: str) -> str:
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    adds_only_special_tokens = all(
        token["special"] for token in definition["added_tokens"]
    )
    if (
        not (uses_byte_level_regex and adds_only_special_tokens)
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return json.dumps(definition | {"truncation": None, "padding": None})


def _tokenize(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # In a byte-level vocabulary, each character represents one byte.
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_byte_lengths = np.fromiter(map(len, tokens), np.int32)

    def encode(segments: pa.Array) -> pa.LargeListArray:
        # Encode segments that meet at a valid boundary as one string, then split by byte offset.
        data, offsets = flatten_bytes(segments)
        is_run_boundary = ~segment_boundary_mask(data)[offsets] | (
            np.arange(len(offsets)) % _SEGMENTS_PER_CALL == 0
        )
        runs = strings_from_offsets(data, offsets[is_run_boundary]).to_pylist()
        encoded = (
            tokenizer.encode_batch_fast([run], add_special_tokens=False) for run in runs
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encoded), ID_TYPE
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(token_byte_lengths[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    batch_offset = 0
    for batch in split_batches(batches, size=_MAX_BATCH_BYTES):
        encoded = encode_by_segment(batch["text"], encode)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "place": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": binaries_from_offsets(ids, offsets * ID_TYPE.itemsize).cast(
                    pa.binary()
                ),
            }
        )
        batch_offset += len(ids)
