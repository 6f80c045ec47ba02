"""Array helpers for processing Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_BATCH_BYTES = 4 << 20


class Words(NamedTuple):
    """Tokenized texts in one flat array. Text i is `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space, tab, LF, VT, FF, CR), dropping empty tokens."""
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        values = token_lists.flatten()
        non_empty = pc.binary_length(values).to_numpy() > 0
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        return cls(values.filter(non_empty), lengths_to_offsets(non_empty)[offsets])

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and offset into `values` of each `size`-word window in a text."""
        counts = np.maximum(self.counts() - size + 1, 0)
        return lengths_to_parent_indices(counts), expand_ranges(
            self.bounds[:-1], counts
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        words = self.values.take(expand_ranges(starts, lengths))
        word_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words)
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `size` bytes or list items of `column`, plus at most one row."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(values).to_numpy())[:-1]
        for start, end in pairwise([*run_starts(offsets // size), len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row where any column changes value."""
    changed = np.arange(len(columns[0])) == 0
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values and return their integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy()


def hash_values(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value's bytes."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, raw, repeat(seed)), np.uint64, len(raw)
    )


def dense_ranks(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return each row's lexicographic dense rank over non-negative columns, without hashing.

    Each sort packs as many columns as will fit into one 63-bit key.
    """
    keys, key_range = np.int64(0), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range * radix >= 1 << 63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            key_range = len(unique_keys)
        keys = keys * radix + column
        key_range = key_range * radix
    return np.unique(keys, return_inverse=True)[1]
