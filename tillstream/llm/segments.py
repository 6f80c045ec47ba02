"""Segment text so a byte-level tokenizer encodes each distinct word only once per batch.

These tokenizers pre-tokenize with a regex whose matches never extend from a visible character into
whitespace. Text can therefore be split at those boundaries and each segment encoded independently
of its context, without changing the result.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def encode_by_segment(
    texts: pa.Array, encode: Callable[[pa.Array], pa.LargeListArray]
) -> pa.LargeListArray:
    """Return the token ids of each text, calling `encode` only on the distinct segments."""
    data, offsets = flatten_bytes(texts)
    boundaries = segment_boundary_mask(data)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    segments = pc.dictionary_encode(strings_from_offsets(data, boundaries))
    token_ids = encode(segments.dictionary).take(segments.indices)
    segment_offsets = np.searchsorted(boundaries, offsets)
    return pa.LargeListArray.from_arrays(
        token_ids.offsets.take(segment_offsets), token_ids.values
    )


def segment_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces and line feeds known to follow non-whitespace, over offsets 0 to len(data)."""
    candidates = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_bytes = data[candidates - 1]
    may_follow_space = (prev_bytes >= 0x80) & np.isin(
        data[candidates - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[candidates[(prev_bytes > ord(" ")) & ~may_follow_space]] = True
    return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and value offsets."""
    return binaries_from_offsets(data, offsets).view(pa.large_string())


def binaries_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
