"""Vectorized word segmentation and hashing, ignoring case and punctuation."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stubline.llm.batches import to_code_points

_HASH_BASE = 0x9E3779B97F4A7C15
_UNICODE_PLANE_SIZE = 1 << 16

# Kana and Han are written without spaces, so each character is treated as a word, as is each emoji.
_CJK_RANGE = slice(0x3040, 0xA000)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, in reading order.

    Text ``t`` contains words ``bounds[t]:bounds[t + 1]``, and ``owners`` maps each word to its text
    index. ``starts`` and ``ends`` are code point offsets into the concatenated texts, where text
    ``t`` begins at ``origins[t]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    _sums: np.ndarray
    _unshift: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters.

        Prefix hashes are salted with the length, so they are independent of whole-word hashes.
        """
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        polynomial = (self._sums[ends] - self._sums[self.starts]) * self._unshift
        return mix64(polynomial + np.uint64((prefix_length or 0) << 32))

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and signed hash of each n-gram within a single text."""
        count = max(len(hashes) - n + 1, 0)
        ngram_hashes = np.zeros(count, np.uint64)
        for offset in range(n):
            ngram_hashes = (
                ngram_hashes * np.uint64(_HASH_BASE) + hashes[offset : offset + count]
            )
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[n - 1 :])
        return start_indices, ngram_hashes[start_indices].view(np.int64)


class WordScanner:
    """Segments text into runs of letters, marks and digits.

    The lookup tables are expensive to build, so reuse one instance per task.
    """

    def __init__(self):
        self._folded = np.array(
            [
                ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
                for char in map(chr, range(_UNICODE_PLANE_SIZE))
            ],
            np.uint32,
        )
        self._powers = self._inverses = np.empty(0, np.uint64)

    def _reserve(self, size: int) -> None:
        if size > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(size + size // 4, base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )

    def scan(self, texts: Sequence[str]) -> Words:
        """Segment ``texts`` into words."""
        code_points, text_offsets = to_code_points(texts)
        case_folded = np.where(
            code_points < _UNICODE_PLANE_SIZE,
            self._folded.take(code_points, mode="clip"),
            code_points,
        )
        is_word_char = case_folded != 0
        is_standalone = (code_points >= _UNICODE_PLANE_SIZE) | (
            (code_points >= _CJK_RANGE.start) & (code_points < _CJK_RANGE.stop)
        )
        is_joinable = is_word_char & ~is_standalone
        continues_word = np.concatenate(
            ([False], is_joinable[:-1] & is_joinable[1:], [False])
        )
        starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1

        self._reserve(len(code_points))
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(case_folded * self._powers[: len(code_points)], out=prefix_sums[1:])
        word_offsets = np.searchsorted(starts, text_offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        return Words(
            starts,
            ends,
            text_indices,
            word_offsets,
            text_offsets,
            prefix_sums,
            self._inverses[starts],
        )
