"""Block-max WAND (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).

The threshold is fixed, so every entry scoring at or above it is returned. Queries are processed as a batch, which
vectorizes each step of the algorithm into a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cabstand.llm.words import sizes_to_offsets, indices_within_runs

BLOCK_POSTINGS = 64


class BlockMaxIndex(NamedTuple):
    """An inverted index over integer entry ids. Each posting is encoded as ``term_rank * n_entries + entry``."""

    n_entries: int
    terms: np.ndarray
    term_filter: np.ndarray
    term_ends: np.ndarray
    term_max: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    block_last: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ) -> BlockMaxIndex:
        """Build an index from non-empty parallel arrays of term hashes, entry ids and score contributions."""
        n_entries = int(entries.max()) + 1
        order = np.lexsort((entries, terms))
        terms, ranks, sizes = np.unique(
            terms[order], return_inverse=True, return_counts=True
        )
        postings, impacts, offsets = (
            ranks * n_entries + entries[order],
            impacts[order],
            sizes_to_offsets(sizes),
        )
        term_filter = np.zeros(32 << len(terms).bit_length(), bool)
        term_filter[terms & (len(term_filter) - 1)] = True

        block_starts = np.flatnonzero(indices_within_runs(sizes) % block_size == 0)
        block_ends = np.append(block_starts[1:], len(postings))
        # Extend each term's last block to the last entry so that its blocks cover every entry.
        is_last = block_ends == offsets[ranks[block_starts] + 1]
        block_last = np.where(
            is_last, (ranks[block_starts] + 1) * n_entries - 1, postings[block_ends - 1]
        )
        term_max, block_max = (
            np.maximum.reduceat(impacts, starts)
            for starts in (offsets[:-1], block_starts)
        )
        return cls(
            n_entries,
            terms,
            term_filter,
            offsets[1:],
            term_max,
            postings,
            impacts,
            block_last,
            block_max,
        )

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``terms`` that are in the index, and their ranks."""
        candidates = np.flatnonzero(
            self.term_filter[terms & (len(self.term_filter) - 1)]
        )
        ranks = np.minimum(
            np.searchsorted(self.terms, terms[candidates]), len(self.terms) - 1
        )
        is_indexed = self.terms[ranks] == terms[candidates]
        return candidates[is_indexed], ranks[is_indexed]

    def search(
        self, queries: np.ndarray, ranks: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each (query, entry, score) that meets the threshold. Query ``queries[i]`` has term ``ranks[i]``."""
        n_entries = self.n_entries
        query, rank = np.divmod(
            np.unique(queries * len(self.terms) + ranks), len(self.terms)
        )
        cursor = np.searchsorted(self.postings, rank * n_entries)
        while len(query):
            entry = self.postings[cursor] - rank * n_entries
            order = np.argsort(query * n_entries + entry, kind="stable")
            query = query[order]
            rank = rank[order]
            entry = entry[order]
            _, starts, query_idx = np.unique(
                query, return_index=True, return_inverse=True
            )

            # The pivot is the first entry at which the cumulative term upper bounds reach the threshold.
            bounds = sizes_to_offsets(self.term_max[rank])
            meets_threshold = bounds[1:] - bounds[starts][query_idx] >= threshold
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, entry, n_entries), starts
            )
            up_to_pivot = entry <= pivot[query_idx]
            pivot_key = rank * n_entries + np.minimum(pivot[query_idx], n_entries - 1)

            # Score the pivot only if the maxima of the blocks containing it also sum to at least the threshold.
            block = np.searchsorted(self.block_last, pivot_key)
            is_candidate = (
                np.add.reduceat(self.block_max[block] * up_to_pivot, starts)
                >= threshold
            )
            to_score = np.flatnonzero(up_to_pivot & is_candidate[query_idx])
            idx = np.minimum(
                np.searchsorted(self.postings, pivot_key[to_score]),
                len(self.postings) - 1,
            )
            scores = np.bincount(
                query_idx[to_score],
                self.impacts[idx] * (self.postings[idx] == pivot_key[to_score]),
                len(starts),
            )
            hits = np.flatnonzero(scores >= threshold)
            yield from zip(
                query[starts[hits]].tolist(),
                pivot[hits].tolist(),
                scores[hits].astype(int).tolist(),
            )

            # Otherwise skip ahead: no entry can qualify until one of those blocks ends or another term contributes.
            skip_to = np.where(
                up_to_pivot, self.block_last[block] - rank * n_entries + 1, entry
            )
            target = np.where(
                is_candidate | (pivot == n_entries),
                pivot + 1,
                np.minimum.reduceat(skip_to, starts),
            )
            cursor = np.searchsorted(
                self.postings, rank * n_entries + np.maximum(entry, target[query_idx])
            )
            is_active = cursor < self.term_ends[rank]
            query = query[is_active]
            rank = rank[is_active]
            cursor = cursor[is_active]
