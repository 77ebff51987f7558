"""Byte pair encoding (BPE) merges over contiguous rank arrays.

Each word is a row of tokens, with a parallel row holding the merge rank of each adjacent pair. Each
step finds the minimum rank, merges that pair and recomputes the two neighbouring ranks. Words with
the same token count share one matrix, so each step is vectorized across them.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from reachbook.llm.arrays import to_list_array, offsets_from, to_utf8_buffer

# Scanning is quadratic in a word's byte length. Longer words use a heap, with identical results.
SHORT_WORD_BYTES = 48
_NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """A vocabulary's BPE merge rules as (left id, right id, merged id), in priority order."""

    def __init__(self, byte_ids: Sequence[int], merges: Sequence[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._byte_ids = np.array(byte_ids, np.int32)
        self._pairs = pd.Index(_pair_keys(left, right))
        self._merged = merged

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        data, offsets = to_utf8_buffer(words)
        # A word never has more tokens than bytes, so its ids fit within its byte range.
        ids = np.full(len(data), -1, np.int32)
        counts = np.zeros(len(words), np.int64)
        for rows, tokens in self._merge(data, offsets):
            counts[rows] = tokens.shape[1]
            ids[offsets[rows, None] + np.arange(tokens.shape[1])] = tokens
        return to_list_array(ids[ids >= 0], offsets_from(counts))

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the number of tokens in each word."""
        counts = np.zeros(len(words), np.int64)
        for rows, tokens in self._merge(*to_utf8_buffer(words)):
            counts[rows] = tokens.shape[1]
        return counts

    def _merge(self, data: np.ndarray, offsets: np.ndarray):
        """Yield the indices of fully merged words, with a matrix of their token ids."""
        lengths = np.diff(offsets)
        yield from self._scan(data, offsets, lengths)
        if len(long_words := np.flatnonzero(lengths > SHORT_WORD_BYTES)):
            ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            for row in long_words:
                tokens = self._byte_ids[data[offsets[row] : offsets[row + 1]]].tolist()
                yield np.array([row]), np.array([self._merge_by_heap(tokens, ranks)])

    def _scan(self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray):
        # Each row ends in a -1 sentinel that never merges and neighbours the first and last tokens.
        max_width = min(lengths.max(initial=0), SHORT_WORD_BYTES)
        rows = np.empty(0, np.int64)
        tokens = np.empty((0, max_width + 1), np.int32)
        ranks = np.empty((0, max_width + 1), np.uint32)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_tokens = np.full((len(new_rows), width + 1), -1, np.int32)
            new_tokens[:, :width] = self._byte_ids[
                data[offsets[new_rows, None] + np.arange(width)]
            ]
            rows = np.concatenate([rows, new_rows])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._rank(new_tokens, np.roll(new_tokens, -1, axis=1))]
            )

            best_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), best_pos]
            can_merge = min_ranks != _NO_MERGE
            yield rows[~can_merge], tokens[~can_merge, :width]

            keep_mask = can_merge[:, None] & (
                np.arange(width + 1) != best_pos[:, None] + 1
            )
            tokens = tokens[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            rows = rows[can_merge]
            best_pos = best_pos[can_merge]
            merged = self._merged[min_ranks[can_merge]]
            row_idx = np.arange(len(rows))
            tokens[row_idx, best_pos] = merged
            ranks[row_idx, best_pos - 1] = self._rank(
                tokens[row_idx, best_pos - 1], merged
            )
            ranks[row_idx, best_pos] = self._rank(merged, tokens[row_idx, best_pos + 1])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks. A missing pair gives -1, which wraps to ``_NO_MERGE`` as uint32."""
        ranks = self._pairs.get_indexer(_pair_keys(left, right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_by_heap(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        tokens.append(-1)
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos[-1] = -1

        def rank_at(pos: int) -> int | None:
            return ranks.get((tokens[pos] << 32) + tokens[next_pos[pos]])

        heap = [
            (rank, i) for i in range(len(tokens)) if (rank := rank_at(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := rank_at(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token >= 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right
