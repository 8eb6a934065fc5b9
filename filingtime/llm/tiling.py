"""Greedy string tiling of two word sequences with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque

import numpy as np

from filingtime.llm.batches import concat_ranges, lengths_to_offsets
from filingtime.llm.words import KarpRabin


def greedy_tiles(
    query: np.ndarray, text: np.ndarray, min_match: int, hasher: KarpRabin
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches of at least ``min_match`` words as ``(query start, text start, length)``.

    The longest match among unmarked words is marked first, with ties broken by earliest query position,
    then text position. Its length is found by binary search, so repetitive texts add no extra cost.
    """
    query_seq = _UnmarkedWords(query, hasher)
    text_seq = _UnmarkedWords(text, hasher)
    text_seq.marked |= ~np.isin(text, query)

    def has_no_match(length: int) -> bool:
        return set(query_seq.windows(length)[1]).isdisjoint(text_seq.windows(length)[1])

    tiles = []
    length = min(len(query), len(text)) + 1
    while (
        length := min_match
        - 1
        + bisect_left(range(min_match, length), True, key=has_no_match)
    ) >= min_match:
        positions_by_hash = defaultdict(deque)
        for pos, window_hash in zip(*text_seq.windows(length)):
            positions_by_hash[window_hash].append(pos)
        for start, window_hash in zip(*query_seq.windows(length)):
            while positions_by_hash[window_hash] and query_seq.is_free(start, length):
                pos = positions_by_hash[window_hash].popleft()
                if text_seq.is_free(pos, length) and np.array_equal(
                    query[start:][:length], text[pos:][:length]
                ):
                    query_seq.marked[start : start + length] = text_seq.marked[
                        pos : pos + length
                    ] = True
                    tiles.append((start, pos, length))
    return tiles


class IndexedText:
    """A text indexed by sorted seed (n-gram) hashes, so query cost scales with the overlap with the text."""

    def __init__(self, words: np.ndarray, min_match: int, hasher: KarpRabin):
        self._words = words
        self._min_match = min_match
        self._hasher = hasher
        seeds = self._seeds_of(words)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, query: np.ndarray) -> list[tuple[int, int, int]]:
        """Return ``greedy_tiles`` for a query. Tiles consist of shared seeds, so the rest of the text is skipped."""
        query_seeds = np.unique(self._seeds_of(query))
        lower_bounds = self._seeds.searchsorted(query_seeds)
        counts = self._seeds.searchsorted(query_seeds, "right") - lower_bounds
        starts = self._starts[np.repeat(lower_bounds, counts) + concat_ranges(counts)]
        positions = np.unique(np.add.outer(starts, np.arange(self._min_match)))
        # Replace each skipped span with a sentinel absent from the query, so no tile crosses a gap.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        sentinel = np.setdiff1d(np.arange(len(query) + 1, dtype=np.uint64), query)[0]
        excerpt, positions = np.insert(
            self._words[positions], gaps, sentinel
        ), np.insert(positions, gaps, -1)
        tiles = greedy_tiles(query, excerpt, self._min_match, self._hasher)
        return [(start, int(positions[pos]), length) for start, pos, length in tiles]

    def _seeds_of(self, words: np.ndarray) -> np.ndarray:
        starts = np.arange(len(words) - self._min_match + 1)
        return self._hasher.over(words)(starts, starts + self._min_match)


class _UnmarkedWords:
    """Tracks which words of a sequence are not yet covered by a tile."""

    def __init__(self, words: np.ndarray, hasher: KarpRabin):
        self.marked = np.zeros(len(words), bool)
        self._hash = hasher.over(words)

    def windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start positions and hashes of all unmarked windows of ``length`` words."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts.tolist(), self._hash(starts, starts + length).tolist()

    def is_free(self, start: int, length: int) -> bool:
        """Check if one of ``windows`` is still unmarked. Newer tiles have equal length, so the endpoints suffice."""
        return not (self.marked[start] or self.marked[start + length - 1])
