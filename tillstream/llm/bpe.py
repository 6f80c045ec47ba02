"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. So, of all tokens that are suffixes of a prefix, only one can follow the last
token of the bytes before it. The table of these last tokens is filled left to right without
backtracking, so an append processes only the new bytes, and an edit only the affected words.
"""

import base64
import math
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain, pairwise
from os.path import commonprefix
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, least, length, lit

from tillstream.llm.documents import sanitize_text, select_id_and_text
from tillstream.llm.segments import (
    binaries_from_offsets,
    encode_by_segment,
    flatten_bytes,
)
from tillstream.llm.words import lengths_to_offsets, split_batches

# Pre-tokenization regex that splits text into pieces for the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_BATCH_BYTES = 8 << 20
_PAIR_CACHE_SIZE = 1 << 18
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte.")
    return ranks


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokenize each row without special tokens, returning `doc_id` and `token_ids`.

    Null or empty text yields no tokens. Rows are encoded independently, including duplicates and
    rows with a null id.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(ranks)

        def encode_segments(segments: pa.Array) -> pa.LargeListArray:
            split_segments = map(encoder.split, segments.to_numpy(zero_copy_only=False))
            pieces = pa.array(split_segments, pa.large_list(pa.binary()))
            unique_pieces = pieces.values.unique().sort()
            encoded = encoder.encode_pieces(
                unique_pieces.to_numpy(zero_copy_only=False)
            )
            ids_by_piece = pa.array(encoded, pa.large_list(pa.int32()))
            ids = ids_by_piece.take(pc.index_in(pieces.values, unique_pieces))
            return pa.LargeListArray.from_arrays(
                ids.offsets.take(pieces.offsets), ids.values
            )

        for batch in split_batches(batches, size=_MAX_BATCH_BYTES):
            ids = encode_by_segment(batch["text"], encode_segments).cast(
                _TOKEN_IDS_TYPE
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id long, token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return `doc_id`, `token_ids` and the `decoded` bytes. Unknown token ids raise an error."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        vocab = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        for batch in split_batches(batches, "token_ids", 1 << 20):
            token_bytes = vocab.take(batch["token_ids"].flatten())
            if token_bytes.null_count:
                raise ValueError("A token id is null or not in the vocabulary.")
            data, byte_offsets = flatten_bytes(token_bytes)
            row_offsets = lengths_to_offsets(
                pc.list_value_length(batch["token_ids"]).to_numpy()
            )
            decoded = binaries_from_offsets(data, byte_offsets[row_offsets]).cast(
                pa.binary()
            )
            yield batch.append_column("decoded", decoded)

    ids = coalesce("token_ids", array()).cast("array<int>")
    input_df = encoded.select(col("doc_id").cast("long"), ids.alias("token_ids"))
    return input_df.mapInArrow(
        decode_batches, "doc_id long, token_ids array<int>, decoded binary"
    )


def index_prefixes(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return `doc_id`, `text`, `token_ids` and `last_tokens` (each byte prefix's last token)."""
    initial_state = {
        "text": lit(""),
        "last_tokens": array(),
        "start": lit(0),
        "end": lit(0),
    }
    return apply_edits(
        select_id_and_text(docs)
        .withColumnRenamed("text", "insert")
        .withColumns(initial_state),
        ranks,
    )


def apply_edits(edits: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply one edit to each row from `index_prefixes`, re-encoding only around the edit.

    The `insert` column replaces the characters in [`start`, `end`), clamped to the text bounds.
    A null `start` appends, a null `end` deletes nothing and a null `insert` adds nothing.
    """

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(ranks)
        for batch in split_batches(batches, size=1 << 18):
            changes = batch.drop_columns("doc_id").to_pylist()
            edited_texts, tables = zip(
                *(encoder.edit(**change) for change in changes), strict=True
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(edited_texts, pa.string()),
                    "token_ids": pa.array(
                        map(encoder.read_text, edited_texts, tables), _TOKEN_IDS_TYPE
                    ),
                    "last_tokens": pa.array(tables, _TOKEN_IDS_TYPE),
                }
            )

    text_length = length(sanitize_text())
    start = greatest(least("start", text_length), lit(0))
    input_df = edits.select(
        col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        coalesce("last_tokens", array()).cast("array<int>").alias("table"),
        start.alias("start"),
        least(greatest("end", start), text_length).alias("end"),
        sanitize_text("insert").alias("insert"),
    )
    output_schema = (
        "doc_id long, text string, token_ids array<int>, last_tokens array<int>"
    )
    return input_df.mapInArrow(edit_batches, output_schema)


class PrefixEncoder:
    """An incremental BPE encoder using last-token tables. Pieces are encoded independently."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._merges = cache(self._trace_merges)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)

    def encode(self, text: str) -> list[int]:
        return list(
            chain.from_iterable(self.encode_pieces(map(str.encode, self.split(text))))
        )

    def encode_pieces(self, pieces: Iterable[bytes]) -> Iterator[tuple[int, ...]]:
        """Encode each piece, reusing the table for its common prefix with the previous piece.

        Sort the input to maximize reuse.
        """
        table, previous = [], b""
        for piece in pieces:
            del table[len(commonprefix((previous, piece))) :]
            yield self._read_piece(piece, self.extend(table, piece))
            previous = piece

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend the table for any prefix of `piece` in place to cover the whole piece."""
        may_follow = self._may_follow
        prefix_length = len(table)
        candidates = self._endings.iter(
            piece.decode("latin-1"), max(prefix_length - self._longest, 0)
        )
        for end_index, (token_id, size) in candidates:
            if end_index == prefix_length and may_follow(
                table[-size] if size <= prefix_length else None, token_id
            ):
                table.append(token_id)
                prefix_length += 1
        return table

    def edit(
        self, text: str, table: list[int], start: int, end: int, insert: str
    ) -> tuple[str, list[int]]:
        """Return the edited text and table, recomputed between the nearest unaffected word ends."""
        left_boundary = regex.search(r"(?r)\S\s", text, endpos=start)
        right_boundary = regex.search(r"\S\s", text, pos=end)
        low = left_boundary.end() - 1 if left_boundary else 0
        high = right_boundary.end() - 1 if right_boundary else len(text)
        offset = len(text[:low].encode())
        edit_offset = len(text[:start].encode())
        new_table, prefix_tables = table[:offset], {}
        for piece in map(str.encode, self.split(text[low:high])):
            prefix_tables[offset] = table[
                offset : min(offset + len(piece), edit_offset)
            ]
            offset += len(piece)
        for piece in map(
            str.encode, self.split(text[low:start] + insert + text[end:high])
        ):
            new_table += self.extend(
                prefix_tables.get(len(new_table), [])[: len(piece)], piece
            )
        return text[:start] + insert + text[end:], new_table + table[offset:]

    def read_text(self, text: str, table: list[int]) -> list[int]:
        """Reconstruct the token ids of the full text from its last-token table."""
        ids, end = [], 0
        for piece in map(str.encode, self.split(text)):
            start, end = end, end + len(piece)
            ids += self._read_piece(piece, table[start:end])
        return ids

    def _read_piece(self, piece: bytes, table: list[int]) -> tuple[int, ...]:
        # A piece in the vocabulary is a single token, even if no merge sequence produces it.
        if piece in self._ranks:
            return (self._ranks[piece],)
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return tuple(ids[::-1])

    def _trace_merges(self, token_id: int) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) for each BPE step on a token's bytes."""
        parts = [bytes([byte]) for byte in self._tokens[token_id]]
        steps = []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            rank = min(ranks, default=math.inf)
            steps.append((rank, parts[0], parts[-1]))
            if rank == math.inf:
                return steps
            merge_index = ranks.index(rank)
            parts[merge_index : merge_index + 2] = [self._tokens[rank]]

    def _test_pair(self, left: int | None, right: int) -> bool:
        """Check that BPE merges produce `right` and never cross its boundary with `left`."""
        if self._merges(right)[-1][1] != self._tokens[right]:
            return False
        if left is None:
            return True
        left_steps = iter(self._merges(left))
        right_steps = iter(self._merges(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, tail = next(left_steps)
            else:
                right_rank, head, _ = next(right_steps)
