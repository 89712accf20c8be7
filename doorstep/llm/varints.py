"""Variable-length integer (varint) encoding, which reduces shuffle size for small values.

Each byte stores seven bits, least significant group first. The high bit is the continuation bit.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.lists import RaggedArray

# The smallest values that require two bytes, three bytes and so on.
_BYTE_LENGTH_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def pack(numbers: RaggedArray) -> pa.BinaryArray:
    """Varint-encode each list of 64-bit integers as one binary value."""
    remaining = numbers.values.view(np.uint64)
    byte_lengths = np.searchsorted(_BYTE_LENGTH_THRESHOLDS, remaining, "right") + 1
    packed = RaggedArray.of_sizes(np.empty(byte_lengths.sum(), np.uint8), byte_lengths)
    positions = packed.offsets[:-1]
    while len(positions):
        packed.values[positions] = remaining.astype(np.uint8) | 128
        pending = np.flatnonzero(remaining > 127)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    packed.values[packed.offsets[1:] - 1] &= 127
    buffers = map(
        pa.py_buffer, (packed.offsets[numbers.offsets].astype(np.int32), packed.values)
    )
    return pa.Array.from_buffers(pa.binary(), len(numbers), [None, *buffers])


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a varint-encoded binary column into one flat integer array."""
    return _unpack_lists(column).values


def pack_deltas(numbers: RaggedArray) -> pa.BinaryArray:
    """Delta-encode each list before packing it, which is more compact for sorted lists."""
    deltas = np.diff(numbers.values, prepend=0)
    starts = numbers.offsets[:-1][numbers.sizes > 0]
    deltas[starts] = numbers.values[starts]
    return pack(RaggedArray(deltas, numbers.offsets))


def unpack_deltas(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Decode the output of ``pack_deltas`` back into the original lists."""
    deltas = _unpack_lists(column)
    prefix_sums = np.concatenate([[0], np.cumsum(deltas.values)])
    return RaggedArray(
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.offsets[:-1]], deltas.sizes),
        deltas.offsets,
    )


def _unpack_lists(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    data = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint8)
    end_positions = np.flatnonzero(data < 128)
    numbers = data[end_positions].astype(np.int64)
    byte_lengths = np.diff(end_positions, prepend=-1)
    pending = np.flatnonzero(byte_lengths > 1)
    for offset in range(1, byte_lengths.max(initial=0)):
        numbers[pending] = (
            numbers[pending] << 7 | data[end_positions[pending] - offset] & 127
        )
        pending = pending[byte_lengths[pending] > offset + 1]
    packed = RaggedArray.of_sizes(data, pc.binary_length(column).to_numpy())
    return RaggedArray(numbers, np.searchsorted(end_positions, packed.offsets))
