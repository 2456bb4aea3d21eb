"""Varint (LEB128) encoding for lists of unsigned integers, used to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.kernels.arrays import lengths_to_offsets

# The smallest values that need 2 bytes, 3 bytes, and so on.
_BYTE_LENGTH_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Varint-encode each consecutive list as a byte string. The high bit marks continuation."""
    values = values.astype(np.uint64)
    offsets = lengths_to_offsets(
        1 + _BYTE_LENGTH_THRESHOLDS.searchsorted(values, "right")
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    list_offsets = offsets[lengths_to_offsets(lengths)].astype(np.int32)
    buffers = [None, pa.py_buffer(list_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into values and list lengths."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint64)
    n_bytes = np.diff(ends, prepend=-1)
    for offset in range(1, n_bytes.max(initial=0)):
        pending = np.flatnonzero(n_bytes > offset)
        values[pending] = values[pending] << 7 | data[ends[pending] - offset] & 127
    return values, np.diff(
        ends.searchsorted(lengths_to_offsets(pc.binary_length(packed).to_numpy()))
    )


def pack_ascending(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Delta-encode ascending lists, then varint-encode the deltas with `pack`."""
    deltas = np.diff(values, prepend=np.uint64(0))
    list_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    deltas[list_starts] = values[list_starts]
    return pack(deltas, lengths)


def unpack_ascending(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_ascending` into values and list lengths."""
    deltas, lengths = unpack(packed)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(deltas)])
    return (
        sums[1:] - np.repeat(sums[lengths_to_offsets(lengths)[:-1]], lengths),
        lengths,
    )
