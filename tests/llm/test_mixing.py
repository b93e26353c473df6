"""Tests for source mixing: targets against a pure-Python reference, and systematic sampling guarantees."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm.corpus import build_default_mix_config
from skyledger.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from tests.llm.samples import EDGE_CASE_ROWS, to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_mixing_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: float
) -> dict:
    targets, budget, uncapped_sources = {}, volume * sum(sizes.values()), set(sizes)
    while uncapped_sources:
        shares = {
            name: budget * weights[name] / sum(map(weights.get, uncapped_sources))
            for name in uncapped_sources
        }
        capped = {
            name: max_epochs * sizes[name]
            for name in uncapped_sources
            if shares[name] > max_epochs * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, budget, uncapped_sources = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped_sources - set(capped),
        )
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["B", "a", "é", "z", "", None]
    rows = [
        (i, "word\t" * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for i in range(1000, 4000)
    ]
    return [
        *rows,
        *((*row, "z") for row in EDGE_CASE_ROWS),
        (1, None, "silent"),
        (2, "w " * 20_000, "a"),
    ]


def test_sampled_source_sizes_are_within_tolerance_of_targets(spark, rows):
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    plan_rows = plan_mix(docs_df, build_default_mix_config(docs_df)).collect()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_mixing_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)}, 1.5, 2
    )
    for name, source_rows in rows_by_source.items():
        rate = targets[name] / sizes[name] if sizes[name] else 0
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(targets[name]))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=1
        )
        max_doc_size = max(row.size for row in source_rows)
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            targets[name], abs=max_doc_size
        )


def test_mix_matches_plan_after_repartition_and_preserves_columns(spark, rows):
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(("size", "copies", "document"), F.lit("x"))
    )
    expected = Counter()
    for row in plan_mix(docs_df, build_default_mix_config(docs_df)).collect():
        expected[row.doc_id, "x", "x", "x"] += row.copies
    mixed_df = mix_sources(docs_df.repartition(5), build_default_mix_config(docs_df))
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df, "doc_id", "size", "copies", "document") == expected


def test_excludes_unweighted_sources_and_respects_max_epochs(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b", "in"), (2, "c d e", "out"), (3, "f", "zero")], DOCUMENT_SCHEMA
    )
    weights_df = spark.createDataFrame(
        [("in", 1), ("in", 2), ("zero", 0), ("absent", 9)], "source string, weight int"
    )
    plan_df = plan_mix(docs_df, MixConfig(weights_df, volume=5, max_epochs=3))
    assert to_multiset(plan_df, "doc_id", "target", "copies") == Counter(
        [(1, 6.0, 3), (2, 0.0, 0), (3, 0.0, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert mix_sources(docs_df, MixConfig(cyclic_weights(docs_df, [1]))).collect() == []
