"""Per-task routines for substring deduplication: sampling the suffixes of a text and sorting a bucket.

A *window* is a substring of the minimum duplicate length. Each window selects an *anchor* among its first bytes based
only on content, so equal windows have their anchor at the same offset, and the suffixes at those anchors share a
prefix (the *lead*). Adjacent windows usually select the same anchor; together they form a *piece*.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from cabstand.llm.words import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    iter_text_batches,
    get_bytes_and_offsets,
    word_hashes,
)

WORD_BYTES = 8

_WINDOW_BATCH_SIZE = 1 << 20
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def hashed_words(texts: pa.Array) -> pa.Array:
    """Encode each text as its concatenated word hashes, using ``WORD_BYTES`` bytes per word."""
    encoded = []
    for (batch,) in iter_text_batches(texts):
        hashes, counts = word_hashes(batch)
        encoded += (
            text_hashes.tobytes()
            for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1])
        )
    return pa.array(encoded, pa.binary())


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically (Bentley and Sedgewick, 1997).

    Each iteration splits every unsorted partition three ways on one column. Only rows equal to the pivot advance to
    the next column.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(tokens))
    slots = np.arange(len(tokens))
    partition = depth = np.zeros(len(tokens), np.int64)
    while len(slots):
        starts = np.flatnonzero(np.diff(partition, prepend=-1))
        sizes = np.diff(starts, append=len(slots))
        keys = tokens[order[slots], depth]
        pivots = np.repeat(keys[starts + rng.integers(sizes)], sizes)
        subpartition = (
            np.repeat(3 * np.arange(len(starts)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        permutation = np.argsort(subpartition, kind="stable")
        order[slots] = order[slots[permutation]]
        partition = subpartition[permutation]
        depth = (depth + (keys == pivots))[permutation]
        is_unsorted = (np.bincount(partition)[partition] > 1) & (
            depth < tokens.shape[1]
        )
        slots = slots[is_unsorted]
        partition = partition[is_unsorted]
        depth = depth[is_unsorted]
    return order


def sort_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of the given substrings of ``data``."""
    width = (lengths.max() // 8 + 1) * 8
    rows = sliding_window_view(np.pad(data, (0, width + 8)), width + 8)[starts]
    rows *= np.arange(width + 8) < lengths[:, None]
    # Tokens are eight bytes. The last token stores the length, to distinguish zero bytes from padding.
    tokens = rows.view(">u8")
    tokens[:, -1] = lengths
    order = multikey_quicksort(tokens)
    rows = rows[order, :width]
    lengths = lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    return order, np.append(
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    )


@dataclass(frozen=True)
class ByteWindows:
    """Windows of ``length`` bytes. Their length, starts and anchors are multiples of ``stride``, a power of two."""

    length: int
    stride: int = 1

    @property
    def choices(self) -> int:
        """The number of candidate anchor offsets. More candidates give fewer pieces but shorter prefixes."""
        return max(min(self.length * 5 // 8, self.length - 7) // self.stride, 1)

    @property
    def lead(self) -> int:
        return self.length - (self.choices - 1) * self.stride

    def _pieces(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Return each piece's start, anchor and end. The anchor is the minimizer over eight-byte n-gram hashes."""
        stride = self.stride
        count = (len(data) - self.lead) // stride + 1
        ngrams = np.ndarray(
            count, "<u8", data + bytes(8), strides=(stride,)
        ) << np.uint64(8 * max(8 - self.lead, 0))
        minimizers = ngrams * GOLDEN_GAMMA & ~_POSITION_MASK | np.arange(
            count, dtype=np.uint64
        )
        covered = 1
        while step := min(covered, self.choices - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        boundaries = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        first_idx = np.append(0, boundaries)
        last_idx = np.append(boundaries, len(minimizers)) - 1
        starts = first_idx * stride
        anchors = (minimizers[first_idx] & _POSITION_MASK) * stride
        ends = last_idx * stride + self.length
        return zip(starts.tolist(), anchors.tolist(), ends.tolist())

    def outline(
        self, text: bytes
    ) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
        """Return a text's pieces as (prefix hash, start, anchor offset, size), and the ranges of its duplicate pieces.

        Only the first of identical pieces is listed; otherwise a text that repeats a single word would produce one
        piece per repetition.
        """
        pieces, repeats = [], []
        for base in range(0, len(text) - self.length + 1, _WINDOW_BATCH_SIZE):
            data = text[base : base + _WINDOW_BATCH_SIZE + self.length - self.stride]
            first_starts, duplicate_sizes = {}, {}
            for start, anchor, end in self._pieces(data):
                first_start = first_starts.setdefault(data[start:end], start)
                if first_start == start:
                    prefix_hash = (
                        xxhash.xxh3_64_intdigest(data[anchor : anchor + self.lead]) >> 1
                    )
                    pieces.append(
                        (prefix_hash, base + start, anchor - start, end - start)
                    )
                else:
                    duplicate_sizes[first_start] = duplicate_sizes[start] = end - start
            for start, size in sorted(duplicate_sizes.items()):
                extends_previous = repeats and base + start <= repeats[-1][1]
                repeats.append(
                    (
                        repeats.pop()[0] if extends_previous else base + start,
                        base + start + size,
                    )
                )
        return pieces, repeats

    def compare(self, pieces: pa.Table) -> pa.Table:
        """Find the repeated windows in one bucket of pieces.

        The input and result both have the columns ``text_id``, ``start``, ``end``, ``anchor`` (relative to the piece)
        and ``bytes``. Two windows with the same anchor offset are equal if they are in the same run of sorted suffixes
        and the same run of sorted, reversed bytes before the anchor.

        Result rows with null ``bytes`` are repeated ranges. The other rows hold unresolved windows, whose run touches
        a bucket boundary and may continue in the adjacent bucket. Each is emitted once, with its bytes reversed and
        its positions negated.
        """
        data, offsets = get_bytes_and_offsets(pieces["bytes"].combine_chunks())
        left_lengths = pieces["anchor"].to_numpy()
        anchors, right_lengths = (
            offsets[:-1] + left_lengths,
            np.diff(offsets) - left_lengths,
        )
        order, right_lcp = sort_strings(data, anchors, right_lengths)
        left_order, left_lcp = sort_strings(
            data[::-1], len(data) - anchors, left_lengths
        )
        left_ranks = np.argsort(left_order)[order]
        left_lengths, right_lengths, anchors = (
            left_lengths[order],
            right_lengths[order],
            anchors[order],
        )

        # Track each piece's minimum and maximum anchor offset, separately for repeated and unresolved windows.
        repeated, unresolved = (np.full((2, len(order)), -1) for _ in range(2))
        for offset in range(0, self.choices * self.stride, self.stride):
            run_ids = np.cumsum(right_lcp < self.length - offset)
            eligible = np.flatnonzero(
                (left_lengths >= offset) & (right_lengths >= self.length - offset)
            )
            window_keys = (
                run_ids[eligible] * (len(order) + 1)
                + np.cumsum(left_lcp < offset)[left_ranks[eligible]]
            )
            _, first_idx, inverse, counts = np.unique(
                window_keys, return_index=True, return_inverse=True, return_counts=True
            )
            distinct = eligible[first_idx]
            on_boundary = (run_ids[distinct] == run_ids[0]) | (
                run_ids[distinct] == run_ids[-1]
            )
            for (min_offsets, max_offsets), selected in (
                (repeated, eligible[counts[inverse] > 1]),
                (unresolved, distinct[on_boundary]),
            ):
                min_offsets[selected[max_offsets[selected] < 0]] = offset
                max_offsets[selected] = offset

        text_ids = pieces["text_id"].to_numpy()[order]
        anchor_positions = pieces["start"].to_numpy()[order] + left_lengths
        idx = np.flatnonzero(repeated[1] >= 0)
        before, after = repeated[1, idx], self.length - repeated[0, idx]
        ranges = [
            text_ids[idx],
            anchor_positions[idx] - before,
            anchor_positions[idx] + after,
            before,
            pa.nulls(len(idx)),
        ]

        idx = np.flatnonzero(unresolved[1] >= 0)
        before, after = unresolved[1, idx], self.length - unresolved[0, idx]
        reversed_bytes = [
            data[start:end][::-1].tobytes()
            for start, end in zip(anchors[idx] - before, anchors[idx] + after)
        ]
        reversed_pieces = [
            text_ids[idx],
            -anchor_positions[idx] - after,
            before - anchor_positions[idx],
            after - self.lead,
            reversed_bytes,
        ]
        schema = pa.schema(field.with_nullable(True) for field in pieces.schema)
        return pa.concat_tables(
            pa.table(columns, schema.names).cast(schema)
            for columns in (ranges, reversed_pieces)
        )
