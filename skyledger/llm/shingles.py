"""Word shingling and prefix-filter signatures for Jaccard similarity joins."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from skyledger.llm.hashing import combine_hashes, hash_word_ngrams, hash_words

# The prefix length is the maximum number of signatures a similar set can lack, plus 25%, plus this constant.
# The slack allows high-frequency signatures, such as those from boilerplate, to be skipped.
_EXTRA_SIGNATURES = 8


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` between sets of ``words``-word shingles."""

    words: int
    threshold: Fraction

    @property
    def reach(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return float(1 - self.threshold)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes, after ASCII lowercasing and splitting on ASCII whitespace.

        A text with fewer words than the shingle size is treated as a single shingle.
        """
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            hash_word_ngrams(word_hashes, min(self.words, len(word_hashes)))
        )
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def linked(self, overlaps: np.ndarray, union_sizes: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the threshold, using exact integer arithmetic."""
        return (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def marks(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's prefix signatures. Any matching set has at least :meth:`shared_marks` of them in its prefix.

        A signature combines a shingle with its predecessor in hash order. The two come from unrelated positions in
        the text, so unrelated documents rarely share a signature, even in a large corpus with common phrases.
        """
        prefix = shingles[
            : self._lost_marks(len(shingles)) + self._spare_marks(len(shingles))
        ]
        return (
            combine_hashes(np.append(np.uint64(0), prefix)[:-1], prefix)
            if self._paired
            else prefix
        )

    def shared_marks(self, size: int) -> int:
        """Return the minimum number of signatures a set of this size shares with any matching set.

        Both sets use the same global signature order and each lacks only a few of the other's signatures, so their
        first shared signatures fall within both prefixes.
        """
        return min(
            self._spare_marks(math.ceil(self.threshold * size)),
            size - self._lost_marks(size),
        )

    @property
    def _paired(self) -> bool:
        """Whether signatures are shingle pairs. Lower thresholds preserve too few pairs and use single shingles."""
        return self.threshold > Fraction(2, 3)

    def _lost_marks(self, size: int) -> int:
        """Bound the signatures a matching set can lack: a missing shingle breaks two pairs, an extra one breaks one."""
        return math.floor((1 + self._paired) * (1 - self.threshold) * size)

    def _spare_marks(self, size: int) -> int:
        return _EXTRA_SIGNATURES + self._lost_marks(size) // 4
