"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) array construction for one shard.

SA-IS follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009); PLCP follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from filingtime.llm.batches import concat_ranges, lengths_to_offsets, run_starts

_UNFILLED = -1
_BLOCK_BITS = 15
# Below this block size, a Python loop is faster than vectorized operations.
_SHORT_BLOCK = 96


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return _sort_suffixes(text, 257)[1:]


def permuted_lcp_array(data: bytes, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffixes``, in text order.

    An LCP value is reducible when the predecessor also advances by one matching byte, in which case it
    is the previous value minus one. Only irreducible positions are compared, eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    padded = data + bytes(8)
    symbols = np.frombuffer(padded, np.uint8)
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        symbols[:size][:-1] == symbols.take(predecessors[:-1])
    )

    words = np.ndarray(size + 1, "<u8", padded, strides=1)
    match_ends = np.zeros(size, np.int32)
    starts = positions = np.flatnonzero(~is_reducible)
    pred_positions = predecessors[starts].astype(np.int64)
    while len(starts):
        diff_bits = words[positions] ^ words[pred_positions]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        equal_bytes = np.minimum(
            equal_bytes, size - np.maximum(positions, pred_positions)
        )
        match_ends[starts] = positions + equal_bytes
        active = np.flatnonzero(equal_bytes == 8)
        starts = starts[active]
        positions = positions[active] + 8
        pred_positions = pred_positions[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    # A suffix is S-type if it sorts before the next one, otherwise L-type. The next differing symbol decides.
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(
        np.repeat((text[:-1] < text[1:])[run_ends], np.diff(run_ends, prepend=-1)), True
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    buckets = _Buckets(text, is_s_type, alphabet)
    suffixes = buckets.induce(lms_positions[np.argsort(text[lms_positions])])
    sorted_lms = suffixes.compress(is_lms.take(suffixes))
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if (distinct_count := int(ranks.max()) + 1) < len(lms_positions):
        sorted_lms = lms_positions.take(_sort_suffixes(ranks, distinct_count))
    return buckets.induce(sorted_lms)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS (leftmost S-type) substring, in text order."""
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices.take(sorted_lms)
    lengths = np.append(np.diff(lms_positions), 0).take(lms_indices)
    first_symbols = text.take(sorted_lms)
    candidates = np.flatnonzero(
        (lengths[1:] == lengths[:-1]) & (first_symbols[1:] == first_symbols[:-1])
    )
    pairs = np.repeat(candidates, lengths[candidates])
    offsets = concat_ranges(lengths[candidates]) + 1
    differs = np.ones(len(sorted_lms) - 1, bool)
    differs[candidates] = False
    differs[
        pairs[
            text.take(sorted_lms.take(pairs) + offsets)
            != text.take(sorted_lms[1:].take(pairs) + offsets)
        ]
    ] = True
    ranks = np.empty(len(sorted_lms), np.int32)
    ranks[lms_indices] = lengths_to_offsets(differs)
    return ranks


class _Buckets:
    """Suffix array buckets keyed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, alphabet: int):
        self.text = text
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * alphabet)
        self.bounds = lengths_to_offsets(sizes)[::2]
        self.smaller_slots = np.repeat(np.tile([False, True], alphabet), sizes)
        # For each suffix i, the bucket of suffix i - 1, or -1 if the other pass induces it.
        no_bucket = np.full(1, -1, text.dtype)
        self.larger_before = np.concatenate(
            [no_bucket, (text[:-1] + 1) * ~is_s_type[:-1] - 1]
        )
        self.smaller_before = np.concatenate(
            [no_bucket, (alphabet - text[:-1]) * is_s_type[:-1] - 1]
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the suffix order from the LMS suffixes: L-type left to right, then S-type right to left."""
        # Suffix 0 has no preceding suffix, so it serves as a placeholder in slots that a pass should skip.
        suffixes = np.where(self.smaller_slots, np.int32(0), np.int32(_UNFILLED))
        symbols = self.text.take(sorted_lms)
        offsets = self.bounds[1:] - np.cumsum(
            np.bincount(symbols, minlength=len(self.bounds) - 1)
        )
        suffixes[offsets.take(symbols) + np.arange(len(sorted_lms))] = sorted_lms
        _induce_sort(suffixes, self.bounds[:-1].copy(), self.larger_before)

        suffixes[1:][self.smaller_slots[1:]] = _UNFILLED
        reversed_suffixes = suffixes[::-1].copy()
        _induce_sort(
            reversed_suffixes, len(suffixes) - self.bounds[:0:-1], self.smaller_before
        )
        return reversed_suffixes[::-1].copy()


def _induce_sort(
    suffixes: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Run one in-place induction pass, inserting suffix i - 1 at its bucket head for each suffix i.

    Entries before the next unfilled slot are independent, so they are processed as one block.
    """
    suffixes_view = memoryview(suffixes)
    heads_view = memoryview(heads)
    prev_buckets_view = memoryview(prev_buckets)
    position, lookahead = 0, _SHORT_BLOCK
    while position < len(suffixes):
        block = suffixes[position : position + lookahead]
        if block[gap := block.argmin()] == _UNFILLED:
            block = block[:gap]
        lookahead = min(4 * len(block) + _SHORT_BLOCK, 1 << _BLOCK_BITS)
        if len(block) < _SHORT_BLOCK:
            for suffix in suffixes_view[position : position + _SHORT_BLOCK]:
                if (bucket := prev_buckets_view[suffix]) >= 0:
                    suffixes_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            position += _SHORT_BLOCK
            continue
        position += len(block)
        buckets = prev_buckets.take(block)
        source_indices = (buckets >= 0).nonzero()[0]
        if len(source_indices):
            sort_keys = (
                buckets.take(source_indices).astype(np.int64) << _BLOCK_BITS
                | source_indices
            )
            sort_keys.sort()
            buckets = sort_keys >> _BLOCK_BITS
            ranks = np.arange(len(sort_keys))
            bucket_starts = run_starts(buckets)
            heads[buckets.take(bucket_starts)] -= bucket_starts
            targets = heads.take(buckets) + ranks
            suffixes[targets] = block.take(sort_keys & (1 << _BLOCK_BITS) - 1) - 1
            heads[buckets.take(bucket_starts - 1)] = targets.take(bucket_starts - 1) + 1
