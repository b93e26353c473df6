"""Test substring deduplication against a brute-force Python reference that counts every window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.suffix_buckets import find_anchor_runs, build_bucket_pointers
from skyledger.llm.suffix_dedup import remove_repeated_strings
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)

TEXTS = st.text("ab\0", min_size=24, max_size=120).map(str.encode)


def brute_force_dedup(texts: list[bytes], length: int) -> list[tuple[tuple, bytes]]:
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        duplicate_mask, spans, start = bytearray(len(text)), [], 0
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"\1" * length
        for is_duplicate, run in groupby(duplicate_mask):
            end = start + len(list(run))
            spans = spans + [(start, end)] * is_duplicate
            start = end
        results.append(
            (
                tuple(spans),
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, length, **options):
    docs_df = documents(
        spark, rows, "id", "offset", "bytes", "kept", "removed_spans", "document"
    )
    actual = remove_repeated_strings(docs_df, length, **options).collect()
    expected = brute_force_dedup([(text or "").encode() for _, text in rows], length)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept) for row in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 24))
def test_suffixes_share_bucket_iff_prefixes_match(text, length):
    pointers = build_bucket_pointers(np.frombuffer(text, np.uint8), length)
    pairs = {
        (text[pos : pos + length], pointers[pos])
        for pos in range(len(text) - length + 1)
    }
    assert len(pairs) == len(dict(pairs)) == len({pointer for _, pointer in pairs})


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 12))
def test_each_window_has_one_content_defined_anchor(texts, q):
    runs = find_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8),
        np.cumsum([0, *map(len, texts)]),
        12,
        q,
    )
    windows = [
        (text_idx, start + step, anchor)
        for text_idx, start, n, anchor, _ in zip(*runs)
        for step in range(n)
    ]
    expected_windows = [
        (text_idx, pos)
        for text_idx, text in enumerate(texts)
        for pos in range(len(text) - 11)
    ]
    assert [window[:2] for window in windows] == expected_windows
    window_anchors = {
        (texts[text_idx][pos : pos + 12], anchor) for text_idx, pos, anchor in windows
    }
    assert len(window_anchors) == len(dict(window_anchors))


def test_removes_duplicates_shared_passages_and_periodic_text(spark):
    passage = generate_text(0, 80)
    long_text = generate_text(1, 9000)
    rows = [
        (i, f"{generate_text(i, 40)} {passage[: 190 + i]}|{generate_text(-i, 5)}")
        for i in range(2, 12)
    ]
    rows += [
        (20, long_text),
        (21, apply_random_edits(long_text, 150, 1)),
        (22, "ab" * 101),
        (23, "xy" * 100),
        (24, "z" * 40_000),
    ]
    rows += [(25, generate_text(25, 60))] * 2 + [
        (26, generate_text(26, 60)),
        (26, generate_text(27, 60)),
        (None, generate_text(28, 60) * 2),
    ]
    rows += [
        (30, generate_text(30, 60)[:150]),
        (31, generate_text(30, 60)[150:300]),
        (32, generate_text(30, 60)),
    ]
    assert_matches_brute_force(spark, [*rows, *EDGE_CASE_ROWS], 200)


@pytest.mark.parametrize("length", [5, 30])
def test_finds_all_duplicates_when_buckets_are_split(spark, length):
    rng = random.Random(length)

    def generate_noise() -> str:
        return "".join(rng.choices("abcdefgh", k=rng.randint(0, 12)))

    rows = [
        (i, f"{generate_noise()} a line that all texts have {generate_noise()}")
        for i in range(300)
    ]
    rows += [(i, generate_text(0, 20)) for i in range(300, 450)]
    assert_matches_brute_force(spark, rows, length, bucket_bytes=20 * length)


def test_handles_empty_table(spark):
    assert_matches_brute_force(spark, [], 200)
