"""Tests for exact deduplication against a pure-Python reference implementation."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm import exact_dedup
from skyledger.llm.exact_dedup import find_exact_duplicates, fold_case_and_spaces
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def reference_exact_dedup(rows, select_id) -> Counter:
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            for i, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_matches_reference_when_groups_span_range_boundaries(spark, keep, choose):
    long_text = generate_text(0, 100_000)
    rows = [
        (i, "the hot text" if i % 3 == 0 else f"the same long beginning {i % 400}")
        for i in range(1000, 3000)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text),
        (3, long_text + " "),
        (None, "the hot text"),
        (2997, "the hot text"),
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows, "content", "key", "range", "keep_id"), keep=keep
    )
    assert to_multiset(result_df) == reference_exact_dedup(rows, choose)


def test_skewed_group_is_split_across_ranges(spark):
    content = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.col("id").cast("string"))
        .cast("binary")
    )
    df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), content.alias("content")
    )
    df = df.withColumn("key", exact_dedup._sort_key())
    range_counts_df = (
        exact_dedup._assign_ranges(df, exact_dedup._sample_range_bounds(df))
        .groupBy("range")
        .count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] < 1500


def test_deduplicates_on_normalized_text(spark):
    docs_df = documents(
        spark, [(1, " Two  WORDS\n"), (2, "two words"), (3, "twowords")]
    )
    assert to_multiset(
        find_exact_duplicates(docs_df, fold_case_and_spaces), "doc_id", "keep_id"
    ) == Counter([(1, 1), (2, 1), (3, 3)])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
