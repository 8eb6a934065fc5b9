"""Vectorized tokenization of text batches into 64-bit word hashes."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import regex

from filingtime.llm.batches import lengths_to_offsets

SPACE, MARK, IDEOGRAPH, LETTER, CAPITAL, DIGIT = range(6)

# Later patterns take precedence. Unmatched characters default to MARK (punctuation or symbol).
_CHAR_CLASS_PATTERNS = {
    SPACE: r"[\s\p{Cc}]+",
    LETTER: r"[\p{L}\p{M}]+",
    CAPITAL: r"\p{Lu}+",
    DIGIT: r"\p{N}+",
    IDEOGRAPH: r"[\p{Han}\p{Hiragana}\p{Katakana}]+",
}
# Unicode has no letters or digits at or above this code point.
_LAST_CODE_POINT = 0x34000
_BASE = 0x9E3779B97F4A7C15


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer (avalanche step) to unsigned 64-bit integers."""
    hashes = (hashes ^ hashes >> 32) * _BASE
    return hashes ^ hashes >> 29


class KarpRabin:
    """Polynomial rolling hash: after one pass over a sequence, any slice is hashed in constant time."""

    def __init__(self):
        self._powers = self._inverses = np.empty(0, np.uint64)

    def over(
        self, values: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that hashes slices of ``values`` given their start and end offsets."""
        if len(values) > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(values), base, np.uint64))
                for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return lambda starts, ends: (
            prefix_sums.take(ends) - prefix_sums.take(starts)
        ) * self._inverses.take(starts)


class Words(NamedTuple):
    """Per-word arrays: lowercase hash, source text index, and the classes of the first and last characters."""

    hashes: np.ndarray
    owners: np.ndarray
    first_kinds: np.ndarray
    last_kinds: np.ndarray


class WordSplitter:
    """Splits text into words: alphanumeric runs or single ideographs. Create one instance per task."""

    def __init__(self):
        self._lower = np.arange(_LAST_CODE_POINT + 1, dtype=np.uint64)
        characters = (
            self._lower.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        )
        self._kinds = np.full(len(characters), MARK, np.uint8)
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            for match in regex.finditer(pattern, characters):
                self._kinds[match.start() : match.end()] = char_class
        capitals = np.flatnonzero(self._kinds == CAPITAL)
        self._lower[capitals] = [
            ord(characters[code_point].lower()[0]) for code_point in capitals
        ]
        self._hasher = KarpRabin()

    def split(self, texts: list[str], marks: bool = False) -> Words:
        """Return the words of all texts in order. With ``marks``, each punctuation mark or symbol is also a word."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        char_classes = self._kinds.take(code_points, mode="clip")
        in_word = char_classes >= (MARK if marks else IDEOGRAPH)
        is_boundary = (char_classes[1:] < LETTER) | (char_classes[:-1] < LETTER)
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        words_per_text = np.diff(
            starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts]))
        )
        return Words(
            mix_hashes(
                self._hasher.over(self._lower.take(code_points, mode="clip"))(
                    starts, ends
                )
            ),
            np.repeat(np.arange(len(texts)), words_per_text),
            char_classes.take(starts),
            char_classes.take(ends - 1),
        )


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram of ``length`` words that lies within a single text."""
    count = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, length):
        ngram_hashes = ngram_hashes * _BASE + hashes[offset : offset + count]
    in_same_text = text_indices[:count] == text_indices[length - 1 :]
    return ngram_hashes[in_same_text], text_indices[:count][in_same_text]
