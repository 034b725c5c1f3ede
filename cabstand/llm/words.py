"""Vectorized word hashing for text batches within a task, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

TEXT_BATCH_ROWS = 1 << 10
_TEXT_BATCH_BYTES = 256 << 10

# Lookup tables marking the byte values that count as part of a word.
NON_WHITESPACE_BYTES = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC_BYTES = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes)])


def indices_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def iter_text_batches(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Split text columns into row batches to keep intermediate arrays small. An oversized row gets its own batch."""
    offsets = sizes_to_offsets(
        sum(pc.binary_length(column).to_numpy().astype(np.int64) for column in columns)
    )
    start = 0
    while start < len(columns[0]):
        byte_limit_end = (
            np.searchsorted(offsets, offsets[start] + _TEXT_BATCH_BYTES, side="right")
            - 1
        )
        end = min(max(byte_limit_end, start + 1), start + TEXT_BATCH_ROWS)
        yield tuple(column[start:end] for column in columns)
        start = end


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    _, offsets, data = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def word_hashes(
    texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the word count of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    # Terminate each text with a space, and pad the buffer so that eight-byte reads stay in bounds.
    data = np.insert(data, np.append(offsets[1:], [len(data)] * 8), ord(" "))
    boundaries = np.flatnonzero(np.diff(word_byte_mask.take(data), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    block_counts = (lengths + 7) >> 3
    block_offsets = indices_within_runs(block_counts) * 8
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        np.repeat(starts, block_counts) + block_offsets
    ]
    blocks <<= (
        8 * np.maximum(block_offsets + 8 - np.repeat(lengths, block_counts), 0)
    ).astype(np.uint64)
    sums = np.add.reduceat(
        mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(block_counts)[:-1],
    )
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return mix64(sums + lengths.astype(np.uint64)), word_counts


def window_hashes(hashed_words: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` words."""
    num_windows = max(len(hashed_words) - window_size + 1, 0)
    hashes = hashed_words[:num_windows]
    for offset in range(1, window_size):
        hashes = hashes * GOLDEN_GAMMA + hashed_words[offset : offset + num_windows]
    return hashes


def shingle_hashes(
    hashed_words: np.ndarray, word_counts: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``window_hashes`` that do not cross a text boundary, and the shingle count of each text."""
    shingle_counts = np.maximum(word_counts - shingle_size + 1, 0)
    starts = np.repeat(
        sizes_to_offsets(word_counts)[:-1], shingle_counts
    ) + indices_within_runs(shingle_counts)
    return window_hashes(hashed_words, shingle_size)[starts], shingle_counts


def to_list_array(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Group a flat array of hashes into an ``array<bigint>`` column with the given list sizes."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes).astype(np.int32), hashes.view(np.int64)
    )
