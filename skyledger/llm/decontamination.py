"""Detect benchmark contamination in documents using approximate string matching.

Texts are compared as word sequences, ignoring case, punctuation and Unicode normalization form. If an item occurs
with at most k word insertions, deletions or substitutions, one of its k + 1 segments must match exactly. Tasks
look up exact segment matches, then verify the edit distance around each with Myers' bit-parallel algorithm (1999).

The search does not shuffle documents. Benchmark items are shipped to the executors in size-bounded blocks.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.hashing import combine_hashes, hash_word_ngrams, hash_words
from skyledger.llm.steps import stored
from skyledger.llm.texts import apply_text_udf, text_bytes
from skyledger.operators.joins import lookup

# Kana and Chinese characters are written without spaces, so each character is tokenized as a word.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")

# Longer segments are indexed by a prefix of this many words, which bounds the number of passes over a document.
_MAX_KEY_WORDS = 8


class Match(NamedTuple):
    """The best match of a benchmark item in a document. ``end_word`` is its exclusive end offset, in words."""

    item_id: object
    item_words: int
    distance: int
    end_word: int


def extract_normalized_words(text: str) -> list[str]:
    """Tokenize a text into NFKC-normalized, case-folded words."""
    return _WORD_PATTERN.findall(unicodedata.normalize("NFKC", text).casefold())


def find_best_match(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the first such span's end offset.

    Each column of the edit distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)

    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best


class NgramIndex:
    """An index of benchmark item segments, sorted by n-gram hash."""

    def __init__(self, items: Iterable[tuple[object, str]], error_rate: float):
        hashed = (
            (item_id, hash_words(extract_normalized_words(text)))
            for item_id, text in items
        )
        rate = Fraction(str(error_rate))
        self._items = [
            (item_id, words, math.floor(rate * len(words)))
            for item_id, words in hashed
            if len(words)
        ]

        keys, postings, self._key_lengths = [], [], set()
        for item_idx, (_, words, max_edits) in enumerate(self._items):
            bounds = [
                len(words) * segment_idx // (max_edits + 1)
                for segment_idx in range(max_edits + 2)
            ]
            for start, stop in zip(bounds, bounds[1:]):
                key_words = words[start:stop][:_MAX_KEY_WORDS]
                keys.append(hash_word_ngrams(key_words, len(key_words))[0])
                postings.append((item_idx, start))
                self._key_lengths.add(len(key_words))
        order = np.argsort(np.array(keys, np.uint64))
        self._keys = np.array(keys, np.uint64)[order]
        self._places = np.array(postings, np.int64).reshape(-1, 2)[order]

        # A bitmap indexed by the low hash bits filters out almost all n-grams before the binary search.
        self._low_bits = np.uint64(2 ** (len(keys).bit_length() + 6) - 1)
        self._occupied = np.zeros(int(self._low_bits) + 1, bool)
        self._occupied[self._keys & self._low_bits] = True

    def matches(self, text: str) -> list[Match]:
        """Return the best match for each item that occurs in ``text`` within its maximum edit distance."""
        words = hash_words(extract_normalized_words(text))
        starts_by_item: dict[int, set[int]] = defaultdict(set)
        for item_idx, start in self._hits(words):
            starts_by_item[item_idx].add(start)

        results = []
        for item_idx, item_starts in starts_by_item.items():
            item_id, pattern, max_edits = self._items[item_idx]
            candidates = []
            for span_start, span_stop in _merge_candidate_spans(
                sorted(item_starts), len(pattern), max_edits
            ):
                distance, end = find_best_match(
                    pattern.tolist(), words[span_start:span_stop].tolist()
                )
                candidates.append((distance, span_start + end))
            if min(candidates)[0] <= max_edits:
                results.append(Match(item_id, len(pattern), *min(candidates)))
        return results

    def _hits(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """For each exact segment match, yield the item index and the item's start offset assuming no edits."""
        hashes = words
        for length in range(1, max(self._key_lengths, default=0) + 1):
            if length > 1:
                hashes = combine_hashes(hashes[:-1], words[length - 1 :])
            if length not in self._key_lengths:
                continue
            candidates = np.flatnonzero(self._occupied[hashes & self._low_bits])
            starts, stops = (
                self._keys.searchsorted(hashes[candidates], side)
                for side in ("left", "right")
            )
            for hit in np.flatnonzero(starts < stops):
                for item_idx, offset in self._places[starts[hit] : stops[hit]].tolist():
                    yield item_idx, int(candidates[hit]) - offset


def _merge_candidate_spans(
    starts: list[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return the word spans that could contain a match, merging overlaps. ``starts`` must be sorted ascending."""
    spans: list[list[int]] = []
    for start in starts:
        if not spans or start - max_edits > spans[-1][1]:
            spans.append([max(0, start - max_edits), 0])
        spans[-1][1] = start + length + max_edits
    return spans


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add a ``matches`` array with ``item_id``, ``item_words``, ``distance`` and ``end_word`` for each matched item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An n-word item allows ``floor(error_rate * n)`` edits,
    so very short items must match exactly. Items and documents that are null or contain no words never match.
    Duplicate items count once, and a null ``item_id`` is reported as null.

    The benchmark is sized and hash-partitioned into blocks of about ``block_bytes``. A task holds one block in memory
    at a time. Each additional block costs another pass over the documents, and only its matches are materialized.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    items = (
        benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )

    def match_block(block: int) -> Column:
        return _match_items(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
            ),
            error_rate,
        )

    if n_blocks == 1:
        return docs.withColumn("matches", F.sort_array(match_block(0)))
    with_matches = _run_searches(docs, map(match_block, range(1, n_blocks)))
    return with_matches.withColumn(
        "matches", F.sort_array(F.concat("matches", match_block(0)))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a benchmark item, leaving all columns unchanged."""
    with_matches = find_contamination(
        docs.select("text", F.struct("*").alias("document")), benchmark, error_rate
    )
    return with_matches.filter(F.size("matches") == 0).select("document.*")


def _run_searches(docs: DataFrame, searches: Iterable[Column]) -> DataFrame:
    """Run the searches sequentially and join their combined ``matches`` back to ``docs`` on a digest of the text."""
    digest = F.sha2(text_bytes(), 256).alias("digest")
    hits = (
        docs.select(digest, search.alias("matches"))
        .filter("size(matches) > 0")
        .distinct()
        for search in searches
    )
    matches_by_digest = (
        reduce(DataFrame.union, (stored(df, "matches") for df in hits))
        .groupBy("digest")
        .agg(F.flatten(F.collect_list("matches")).alias("matches"))
    )
    joined = lookup(
        docs.select(digest, F.struct("*").alias("document")),
        matches_by_digest,
        ["digest"],
        "left",
    )
    return joined.select(
        F.inline(
            F.array(
                F.col("document").withField("matches", F.coalesce("matches", F.array()))
            )
        )
    )


def _match_items(items: DataFrame, error_rate: float) -> Column:
    index = NgramIndex(items.collect(), error_rate)
    match_schema = f"struct<item_id:{dict(items.dtypes)['item_id']},item_words:long,distance:long,end_word:long>"
    return apply_text_udf(
        lambda text: index.matches(text.decode(errors="replace")),
        f"array<{match_schema}>",
    )
