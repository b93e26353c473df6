"""Tests for the Jaccard similarity join against a pure-Python all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.jaccard_join import drop_near_duplicates, join_similar
from skyledger.llm.shingles import Similarity
from skyledger.llm.voronoi import split_oversized_regions, explode_regions, assign_cores
from skyledger.operators.joins import BROADCAST_BYTES
from skyledger.session import tuned
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
)


def find_connected_components(n_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def brute_force_jaccard_join(
    rows, shingle_size: int, threshold_percent: int
) -> Counter:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        (
            {
                tuple(w[i : i + shingle_size])
                for i in range(max(1, len(w) - shingle_size + 1))
            }
            if w
            else set()
        )
        for w in tokenized
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    member_ids = [
        [rows[node][0] for node in nodes if rows[node][0] is not None]
        for nodes in find_connected_components(len(rows), edges)
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), min(member_ids[i], default=None), degrees[i])
        for i, row in enumerate(rows)
    )


@pytest.fixture(scope="module")
def rows():
    """Build a corpus with tight, loose, chained and small clusters, boilerplate-heavy texts, and edge cases."""
    texts = [apply_random_edits(generate_text(0, 400), i % 3, i) for i in range(90)]
    texts += [apply_random_edits(generate_text(1, 120), i % 7, i) for i in range(90)]
    texts.append(generate_text(2, 150))
    for i in range(50):
        texts.append(apply_random_edits(texts[-1], 2, i))
    texts += [
        apply_random_edits(generate_text(10 + i // 3, 10 + i), i % 3, i).upper()
        for i in range(60)
    ]
    texts += [
        f"{generate_text(3, 60)} {apply_random_edits(generate_text(50 + i % 6, 8 * (i % 6) + 2), 1, i)}"
        for i in range(90)
    ]
    texts += [
        "one",
        "One",
        "one two",
        "a b c d e f g h i j k l",
        "a b c d e f g h i j k",
    ]
    return [
        *enumerate(texts, 1000),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        (1, generate_text(4, 30_000)),
        (2, generate_text(4, 29_000)),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 300), st.integers(1, 100), st.randoms(use_true_random=False))
def test_similar_sets_meet_min_signature_overlap_when_leading_shingles_differ(
    size, percent, rng
):
    similarity = Similarity(3, Fraction(percent, 100))
    union = np.sort(
        np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    )
    diff_indices = [*range(0, size, 2), *range(1, size, 2)][
        : size * (100 - percent) // 100
    ]
    split_index = rng.randint(0, len(diff_indices))
    left = np.delete(union, diff_indices[:split_index])
    right = np.delete(union, diff_indices[split_index:])
    overlap = set(similarity.marks(left)) & set(similarity.marks(right))
    assert len(overlap) >= max(
        similarity.shared_marks(len(left)), similarity.shared_marks(len(right))
    )
    assert similarity.shared_marks(len(left)) > 0


@pytest.mark.parametrize(
    ("words", "percent", "region_shingles"),
    [(3, 90, 2**18), (3, 90, 5000), (5, 80, 5000), (2, 50, 2**18)],
)
def test_degrees_and_components_match_brute_force(
    spark, rows, words, percent, region_shingles
):
    docs_df = documents(spark, rows, "id", "node", "digest", "n_links")
    assert to_multiset(
        join_similar(docs_df, words, percent / 100, region_shingles)
    ) == brute_force_jaccard_join(rows, words, percent)


def test_keeps_one_row_per_component_with_broadcast_disabled(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (8, generate_text(2, 200)),
        *EDGE_CASE_ROWS,
    ]
    with tuned(spark, {BROADCAST_BYTES: 0}):
        deduplicated = to_multiset(
            drop_near_duplicates(documents(spark, rows, "id", "document"))
        )
    assert deduplicated == Counter(
        {(*row, "extra", "extra") for row in [rows[1], rows[4], *EDGE_CASE_ROWS]}
    )


def test_pivot_partitioning_separates_unrelated_clusters_and_skips_single_core_regions(
    spark,
):
    def get_region_sizes(shingle_sets):
        rows = [(node, 1, [0], shingles) for node, shingles in enumerate(shingle_sets)]
        nodes_df = spark.createDataFrame(
            rows, "node long, weight long, regions array<long>, shingles array<long>"
        )
        members_df = explode_regions(
            assign_cores(nodes_df, 0.1, 40_000),
            F.col("regions"),
            F.array().cast("array<long>"),
        )
        return [
            row["count"]
            for row in split_oversized_regions(members_df, 0.1, 40_000)
            .groupBy("region")
            .count()
            .collect()
        ]

    assert get_region_sizes([[*range(100), 1000 + i] for i in range(400)]) == []
    assert (
        get_region_sizes(
            [[*range(i % 4 * 100, i % 4 * 100 + 100), 1000 + i] for i in range(400)]
        )
        == [100] * 4
    )


def test_near_duplicates_just_within_threshold_form_one_core(spark):
    # Each variant replaces ten shingles, giving a pairwise Jaccard distance of 0.095. The original is not included.
    shingle_sets = [
        [-i if i // 10 == variant else i for i in range(10, 410)]
        for variant in range(1, 41)
    ]
    rows = [
        (node, 1, [0], shingles)
        for node, shingles in enumerate([*shingle_sets, [*range(10, 380)]])
    ]
    nodes_df = spark.createDataFrame(
        rows, "node long, weight long, regions array<long>, shingles array<long>"
    )
    core_by_node = dict(
        assign_cores(nodes_df, 0.1, 5000).select("node", "core").collect()
    )
    assert core_by_node.pop(len(shingle_sets)) is None
    assert len(set(core_by_node.values())) == 1 and None not in core_by_node.values()


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, node) for node in range(100, 199)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    expected = Counter(
        (node, min(nodes))
        for node, nodes in enumerate(find_connected_components(200, edges))
        if min(nodes) < node
    )
    assert (
        to_multiset(
            connected_components(spark.createDataFrame(edges, "one long, other long"))
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert join_similar(documents(spark, [])).collect() == []
