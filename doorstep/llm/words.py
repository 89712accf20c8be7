"""Vectorized tokenization of Arrow text batches into 64-bit word and n-gram hashes.

The hashes depend only on the text, so they are deterministic across tasks, retries and runs.
"""

from collections.abc import Container, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.lists import RaggedArray, concat_ranges

# Approximate amount of text processed at once, sized so intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# Byte-to-class tables for tokenization. A token is a run of one class, and class 0 is skipped.
_BYTES = [bytes([code]) for code in range(256)]
NON_WHITESPACE_CLASSES = bytes(not byte.isspace() for byte in _BYTES)
ALPHANUMERIC_CLASSES = bytes(byte.isalnum() or not byte.isascii() for byte in _BYTES)
WORD_PUNCT_CLASSES = bytes(
    map(sum, zip(NON_WHITESPACE_CLASSES, ALPHANUMERIC_CLASSES, strict=True))
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64).view(
    np.int64
)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``CHUNK_BYTES`` each. A text is never split, however long it is."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks based on the byte size of the ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def encode_utf8(texts: pa.Array, prefix: bytes = b"") -> RaggedArray:
    """Return the UTF-8 bytes of each text with ``prefix`` prepended. Nulls are treated as empty."""
    prefixed = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), prefix
    )
    sizes = pc.binary_length(prefixed).to_numpy()
    return RaggedArray.of_sizes(
        np.frombuffer(prefixed.buffers()[2], np.uint8, sizes.sum()), sizes
    )


def tokenize_and_hash(
    texts: pa.Array, class_table: bytes = NON_WHITESPACE_CLASSES
) -> RaggedArray:
    """Return the token hashes of each text, after lowercasing ASCII letters."""
    encoded = encode_utf8(texts, prefix=b" ")
    data = encoded.values.tobytes().lower() + b" " * 8
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    token_indexes = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[token_indexes]
    hashes = _hash_spans(data, starts, boundaries[token_indexes + 1] - starts)
    return RaggedArray(hashes, np.searchsorted(starts, encoded.offsets))


def ngrams(
    tokens: RaggedArray, length: int, skip_positions: Container[int] = ()
) -> RaggedArray:
    """Hash each n-gram of ``length`` tokens in order, ignoring the tokens at ``skip_positions``.

    A list with fewer than ``length`` tokens produces no n-grams.
    """
    count = max(len(tokens.values) - length + 1, 0)
    hashes = np.zeros(count, np.int64)
    for position in range(length):
        if position not in skip_positions:
            hashes *= _HASH_MULTIPLIER
            hashes += tokens.values[position : position + count]
    sizes = np.maximum(tokens.sizes - length + 1, 0)
    starts = tokens.offsets[:-1]
    return RaggedArray.of_sizes(
        mix64(hashes[concat_ranges(starts, starts + sizes)]), sizes
    )


def shingle_sets(texts: pa.Array, length: int) -> RaggedArray:
    """Return the sorted, distinct n-gram hashes of each text.

    A text with at least one token but fewer than ``length`` is padded to form a single n-gram.
    """
    tokens = tokenize_and_hash(texts)
    pad_sizes = np.where(tokens.sizes > 0, np.maximum(length - tokens.sizes, 0), 0)
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], pad_sizes), 0)
    shingles = ngrams(RaggedArray.of_sizes(padded, tokens.sizes + pad_sizes), length)
    for start, end in pairwise(shingles.offsets.tolist()):
        shingles.values[start:end].sort()
    is_first_occurrence = np.diff(shingles.values, prepend=0) != 0
    is_first_occurrence[shingles.offsets[:-1][shingles.sizes > 0]] = True
    return shingles.where(is_first_occurrence)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixer that distributes 64-bit integers evenly."""
    mixed = values.view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed.view(np.int64)


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte blocks. Most tokens fit in the first block."""
    blocks = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
    hashes = mix64(blocks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]) + sizes
    long_spans = np.flatnonzero(sizes > 8)
    num_blocks = (sizes[long_spans] + 7) // 8
    span_ids = np.repeat(long_spans, num_blocks - 1)
    offsets = 8 * concat_ranges(np.ones_like(num_blocks), num_blocks)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(tail_blocks ^ mix64(offsets)))
    return mix64(hashes)
