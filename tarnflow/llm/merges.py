"""Apply byte-pair encoding (BPE) merges to batches of words.

Each short word is stored as a row of token boundaries and a contiguous row of merge ranks for
adjacent tokens. Each step finds the lowest rank, removes that boundary and recomputes the two
adjacent ranks. Words with the same token count share a matrix, so the step is vectorized.
"""

import heapq

import numpy as np
import pandas as pd

# Scanning is quadratic in word length, so longer words keep their merge ranks in a heap.
SHORT_WORD_THRESHOLD = 64


class MergeTable:
    """BPE merge rules, given as (left id, right id, merged id) rows ordered by rank."""

    def __init__(self, table: np.ndarray):
        left_ids, right_ids, self._merged = table.astype(np.int64).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._no_merge = len(table)
        self._rank_of: dict[int, int] = {}

    def apply(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge `token_ids` in place, within the words delimited by consecutive `offsets`.

        Returns:
            A boolean mask of the positions where a token starts after merging.
        """
        is_token_start = np.ones(len(token_ids), bool)
        starts, lengths = offsets[:-1], np.diff(offsets)
        self._merge_short(token_ids, is_token_start, starts, lengths)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_THRESHOLD):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            token_ids[span] = self._merge_long(token_ids[span].tolist())
            is_token_start[span] = token_ids[span] >= 0
        return is_token_start

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left_ids << 32 | right_ids).ravel()).astype(
            np.int32
        )
        return np.where(ranks < 0, self._no_merge, ranks).reshape(left_ids.shape)

    def _merge_short(
        self,
        token_ids: np.ndarray,
        is_token_start: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        max_width = int(lengths[lengths <= SHORT_WORD_THRESHOLD].max(initial=1))
        bounds = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_bounds = starts[lengths == width, None] + np.arange(
                width, dtype=np.int32
            )
            bounds = np.vstack([bounds, new_bounds])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks(
                        token_ids[new_bounds[:, :-1]], token_ids[new_bounds[:, 1:]]
                    ),
                ]
            )

            merge_pos = ranks.argmin(axis=1)
            active_rows = np.flatnonzero(
                ranks[np.arange(len(merge_pos)), merge_pos] < self._no_merge
            )
            merge_pos = merge_pos[active_rows]
            token_ids[bounds[active_rows, merge_pos]] = self._merged[
                ranks[active_rows, merge_pos]
            ]
            is_token_start[bounds[active_rows, merge_pos + 1]] = False

            keep_mask = np.zeros(bounds.shape, bool)
            keep_mask[active_rows] = True
            keep_mask[active_rows, merge_pos + 1] = False
            bounds = bounds[keep_mask].reshape(len(active_rows), width - 1)
            ranks = ranks[keep_mask[:, 1:]].reshape(len(active_rows), width - 2)
            for adjacent_pos in (merge_pos - 1, merge_pos):
                valid_rows = np.flatnonzero(
                    (adjacent_pos >= 0) & (adjacent_pos < width - 2)
                )
                left = adjacent_pos[valid_rows]
                pair = (
                    token_ids[bounds[valid_rows, left]],
                    token_ids[bounds[valid_rows, left + 1]],
                )
                ranks[valid_rows, left] = self._ranks(*pair)

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge one long word in O(n log n). Positions that no longer start a token become -1."""
        if not self._rank_of:
            self._rank_of = {
                pair: rank for rank, pair in enumerate(self._pairs.tolist())
            }
        token_ids = [*word, -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def get_rank(left: int) -> int | None:
            return (
                self._rank_of.get(token_ids[left] << 32 | token_ids[next_pos[left]])
                if left >= 0
                else None
            )

        heap = [
            (rank, left)
            for left in range(len(word))
            if (rank := get_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_pos[left]
            token_ids[left], token_ids[right] = int(self._merged[rank]), -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for neighbour in (prev_pos[left], left):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return token_ids[:-1]
