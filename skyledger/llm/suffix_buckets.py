"""Task-local routines for suffix-array deduplication: anchor (minimizer) selection and bucket refinement.

A *window* is the first ``length`` bytes of a suffix.
"""

from typing import NamedTuple

import numpy as np

from skyledger.llm.hashing import combine_hashes, hash_byte_ngrams, pack_leading_bytes

_POSITION_BITS = np.uint64(2**32 - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a text that share an anchor. ``places`` counts anchor occurrences per run."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the byte positions in concatenated texts where a full window fits within its own text."""
    return np.arange(offsets[-1]) + length <= np.repeat(offsets[1:], np.diff(offsets))


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, q: int
) -> AnchorRuns:
    """Group windows into runs by anchor: the hash of a window's minimizer q-gram under a pseudorandom ordering.

    Identical windows have the same anchor regardless of position, and adjacent windows usually share one. Each text
    must contain at least one window. With ``q == length``, every window is its own run.
    """
    qgram_hashes = hash_byte_ngrams(data, q)
    minimizers = combine_hashes(
        qgram_hashes, qgram_hashes
    ) & ~_POSITION_BITS | np.arange(len(qgram_hashes), dtype=np.uint64)
    covered, qgrams_per_window = 1, length - q + 1
    while covered < qgrams_per_window:
        step = min(covered, qgrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    is_boundary = np.ones(len(minimizers), bool)
    is_boundary[1:] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[:-1]] = True
    starts = np.flatnonzero(is_boundary)
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(is_boundary)), offsets[text_ids + 1] - length + 1
    )
    text_ids, starts, stops = (
        values[starts < stops] for values in (text_ids, starts, stops)
    )
    anchors = qgram_hashes[minimizers[starts] & _POSITION_BITS].view(np.int64)

    # In periodic text the anchor position shifts every few bytes while the q-gram stays the same, so merge those runs.
    continues_run = (
        (anchors[1:] == anchors[:-1]) & (text_ids[1:] == text_ids[:-1]) & (q < length)
    )
    run_indices = np.flatnonzero(np.append(True, ~continues_run))
    return AnchorRuns(
        text=text_ids[run_indices],
        start=starts[run_indices] - offsets[text_ids[run_indices]],
        n_windows=np.add.reduceat(stops - starts, run_indices),
        anchor=anchors[run_indices],
        places=np.diff(run_indices, append=len(starts)),
    )


def build_bucket_pointers(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket suffixes by their first ``length`` bytes and return each suffix's pointer to its bucket's first slot.

    Uses prefix doubling, starting from buckets on the first 8 bytes. Suffixes that share a prefix of ``depth`` bytes
    are sorted by the pointer of the suffix ``depth`` bytes later, so each pass reuses the previous pass's pointers
    and doubles the depth. Singleton buckets need no further refinement.
    """
    depth = min(8, length)
    keys = pack_leading_bytes(data, depth)
    suffixes = np.argsort(keys)
    keys, slots = keys[suffixes], np.arange(len(data))
    pointers = np.arange(len(data) + length)
    while len(suffixes):
        is_boundary = np.append(True, keys[1:] != keys[:-1])
        bucket_starts = np.maximum.accumulate(slots * is_boundary)
        pointers[suffixes] = bucket_starts
        if depth == length:
            break
        non_singletons = np.flatnonzero(
            ~(is_boundary & np.append(is_boundary[1:], True))
        )
        suffixes = suffixes[non_singletons]
        slots = slots[non_singletons]
        offset = min(depth, length - depth)
        keys = bucket_starts[non_singletons] << 32 | pointers[suffixes + offset]
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        depth = depth + offset
    return pointers[: len(data)]


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the byte positions that start a repeated window. ``counts`` is each text's multiplicity."""
    weights = np.repeat(counts, np.diff(offsets)) * window_start_mask(offsets, length)
    pointers = build_bucket_pointers(data, length)
    return (weights > 0) & (np.bincount(pointers, weights)[pointers] > 1)
