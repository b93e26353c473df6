"""Tests for decontamination against a dynamic-programming edit distance. All benchmark items are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import decontamination
from skyledger.llm.decontamination import (
    NgramIndex,
    find_best_match,
    drop_contaminated,
    find_contamination,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_best_match(pattern, text) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_token != text_token),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("percent", [0, 5, 20, 45])
def test_ngram_index_finds_all_matches(percent):
    rng = random.Random(percent)
    items = [" ".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(25)]
    index = NgramIndex(enumerate(items), percent / 100)
    for seed in range(60):
        prefix, suffix = (
            " ".join(rng.choices("abc", k=rng.choice([0, 20]))) for _ in range(2)
        )
        item = rng.choice(items)
        text = f"{prefix} {apply_random_edits(item, min(seed % 5, len(item) // 4), seed)} {suffix}"
        best_matches = [
            (i, len(item.split()), *reference_best_match(item.split(), text.split()))
            for i, item in enumerate(items)
        ]
        assert sorted(index.matches(text)) == [
            match for match in best_matches if match[2] <= match[1] * percent // 100
        ]


@pytest.fixture(scope="module")
def planted(spark):
    item_1 = generate_text(1, 30)
    item_2 = generate_text(2, 20)
    items = [
        (1, item_1),
        (1, item_1),
        (2, item_2),
        (None, "今天的天气很好我们去公园"),
        (3, None),
        (4, " ?! "),
    ]
    rows = [
        (1, f"{generate_text(3, 100_000)} {item_1}"),
        (2, f"{item_2.upper().replace(' ', ', ')} {generate_text(4, 50)} {item_1}"),
        (
            3,
            " ".join(
                "changed" if i % 5 == 2 else word
                for i, word in enumerate(item_1.split())
            ),
        ),
        (
            4,
            " ".join(
                "changed" if i % 4 == 2 else word
                for i, word in enumerate(item_1.split())
            ),
        ),
        (5, "他说今天的天气真好我们去公园吧"),
    ]
    return [*rows, *EDGE_CASE_ROWS], spark.createDataFrame(items, ITEM_SCHEMA)


@pytest.mark.parametrize("block_bytes", [2**20, 150])
def test_finds_contamination_regardless_of_block_size(spark, planted, block_bytes):
    rows, benchmark_df = planted
    results = find_contamination(
        documents(spark, rows, "matches"), benchmark_df, block_bytes=block_bytes
    ).collect()
    assert len(results) == len(rows)
    assert {
        row.doc_id: [(match.item_id, match.distance) for match in row.matches]
        for row in results
        if row.matches
    } == {
        1: [(1, 0)],
        2: [(1, 0), (2, 0)],
        3: [(1, 6)],
        5: [(None, 1)],
    }


def test_additional_blocks_materialize_matches_without_documents(
    spark, planted, monkeypatch
):
    def materialize_spy(df, purpose, materialize=decontamination.stored):
        written_dfs.append(materialize(df, purpose))
        return written_dfs[-1]

    (rows, benchmark_df), written_dfs = planted, []
    monkeypatch.setattr(decontamination, "stored", materialize_spy)
    docs_df = documents(
        spark, [*rows[1:], rows[1], (None, rows[2][1])], "digest", "matches", "document"
    )
    multi_block_df, single_block_df = (
        find_contamination(docs_df, benchmark_df, block_bytes=size)
        for size in (100, 2**20)
    )
    assert multi_block_df.dtypes == single_block_df.dtypes
    assert Counter(map(repr, multi_block_df.collect())) == Counter(
        map(repr, single_block_df.collect())
    )
    assert {tuple(df.columns) for df in written_dfs} == {("digest", "matches")}
    assert 0 < sum(df.count() for df in written_dfs) <= 4


def test_preserves_uncontaminated_rows(spark, planted):
    rows, benchmark_df = planted
    docs_df = documents(spark, rows, "matches", "document")
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == Counter(
        (*row, "extra", "extra") for row in [rows[3], *EDGE_CASE_ROWS]
    )
    assert drop_contaminated(
        docs_df, spark.createDataFrame([], ITEM_SCHEMA)
    ).count() == len(rows)
    assert drop_contaminated(documents(spark, []), benchmark_df).collect() == []
