"""Exact Jaccard similarity self-join on the word shingles of documents, implemented as a metric-space join.

1. Documents with identical shingle sets are deduplicated into one *node*, weighted by its document count.
2. Unrelated texts are all equidistant, so random pivots cannot partition a whole corpus. The initial pivots come
   from shared content instead: each rare signature (``mark``, see ``shingles``) of a set maps to the first node that
   has it, and the set is assigned to that pivot's region. Similar sets always share at least one such region.
3. Regions are split into Voronoi cells with boundary windows, first across the cluster (``voronoi``) and then within
   tasks (``region_join``), which compare the remaining sets exactly.
4. Tasks return counts and spanning trees instead of pairs, and the trees are merged into connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skyledger.llm.components import connected_components
from skyledger.llm.region_join import join_region
from skyledger.llm.shingles import Similarity
from skyledger.llm.steps import stored
from skyledger.llm.texts import apply_text_udf
from skyledger.llm.voronoi import split_oversized_regions, explode_regions, assign_cores
from skyledger.operators.joins import lookup
from skyledger.sources.scratch import scratch_scope

# Sort and join key for rows. The hash distinguishes texts whose ids are duplicated or null.
_ROW_KEY = ["id", "text_hash"]


def join_similar(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    region_shingles: int = 2**18,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct n-grams of length ``words``; a shorter document forms a single shingle.
    Shingles are compared by 64-bit hash. Two documents are linked if their Jaccard index is at least ``threshold``.
    ``n_links`` counts a document's neighbors, including exact duplicates and repeated rows. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Texts that are null or contain
    no words have no links. Other columns are ignored.

    ``region_shingles`` limits how many shingles a task holds in memory at once and does not affect the result.
    """
    return _run_similarity_join(docs, words, threshold, region_shingles).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    region_shingles: int = 2**18,
) -> DataFrame:
    """Keep one row with the smallest id per :func:`join_similar` component, leaving all columns unchanged."""
    keep_keys = (
        _run_similarity_join(docs, words, threshold, region_shingles)
        .filter("leads")
        .select(*_ROW_KEY)
    )
    keyed_docs = _add_row_key(docs, F.struct("*").alias("document")).select(
        *_ROW_KEY, "document"
    )
    return (
        keyed_docs.join(keep_keys.hint("merge"), _ROW_KEY, "left_semi")
        .dropDuplicates(_ROW_KEY)
        .select("document.*")
    )


def _add_row_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    id_nulls_last = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return docs.select(
        id_nulls_last.alias("id"),
        F.xxhash64("text").alias("text_hash"),
        "doc_id",
        "text",
        *extra_cols,
    )


def _run_similarity_join(
    docs: DataFrame, words: int, threshold: float, region_shingles: int
) -> DataFrame:
    """Return the join result with each row's key and a ``leads`` flag marking its component's representative."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    similarity = Similarity(words, Fraction(threshold).limit_denominator(10**6))
    df = _add_row_key(docs)
    with scratch_scope() as in_outer_scope:
        digests, nodes, candidates = _assign_initial_regions(df, similarity)
        edges = stored(
            _find_edges(
                _with_shingles(candidates, df, similarity), similarity, region_shingles
            ),
            "links",
        )
        with_components = lookup(
            digests, _summarize_components(nodes, edges), ["digest"], "left"
        )
        canonical = F.coalesce("first", F.struct(*_ROW_KEY, "doc_id"))
        result = with_components.select(
            *_ROW_KEY,
            "doc_id",
            "n_shingles",
            canonical["doc_id"].alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (
                (canonical["id"] == F.col("id"))
                & (canonical["text_hash"] == F.col("text_hash"))
            ).alias("leads"),
        )
        return in_outer_scope(stored, result, "similar")


def _assign_initial_regions(
    df: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle set ``digest``, all nodes, and the candidate nodes with their ``regions``."""

    def compute_features(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        digest = xxh3_128_digest(shingles) if len(shingles) else None
        return (
            digest,
            len(shingles),
            similarity.shared_marks(len(shingles)),
            similarity.marks(shingles).view(np.int64),
        )

    features = apply_text_udf(
        compute_features,
        "struct<digest:binary,n_shingles:long,needed:int,marks:array<long>>",
    )
    with scratch_scope() as in_outer_scope:
        with scratch_scope() as in_nodes_scope:
            with_features = stored(
                df.withColumn("set", features).select(*_ROW_KEY, "doc_id", "set.*"),
                "marked",
            )
            digests = in_outer_scope(
                stored, with_features.drop("needed", "marks"), "described"
            )
            nodes = in_nodes_scope(
                stored, _deduplicate_sets(with_features), "marked-nodes"
            )
        candidates = in_outer_scope(stored, _apply_prefix_filter(nodes), "candidates")
        return (
            digests,
            in_outer_scope(stored, nodes.drop("needed", "marks"), "nodes"),
            candidates,
        )


def _deduplicate_sets(df: DataFrame) -> DataFrame:
    return (
        df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(*_ROW_KEY, "doc_id")).alias("first"),
            F.count("*").alias("weight"),
            F.first("needed").alias("needed"),
            F.first("marks").alias("marks"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _apply_prefix_filter(nodes: DataFrame) -> DataFrame:
    """Select candidate nodes and assign their regions by prefix filtering.

    Similar sets share ``needed`` signatures, so they still share one after each skips its ``needed - 1`` most frequent.
    """
    marks = nodes.select("node", F.explode("marks").alias("mark"))
    shared = (
        marks.groupBy("mark")
        .agg(F.count("*").alias("holders"), F.min("node").alias("pivot"))
        .filter("holders > 1")
    )
    pivots_by_node = (
        marks.join(stored(shared, "shared-marks").hint("merge"), "mark")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "pivot", "mark")))[
                "pivot"
            ].alias("pivots")
        )
    )
    prefix_length = F.size("pivots") - F.col("needed") + 1
    regions = F.sort_array(F.array_distinct(F.slice("pivots", 1, prefix_length)))
    candidates = pivots_by_node.join(nodes.drop("marks").hint("merge"), "node").filter(
        prefix_length > 0
    )
    return candidates.select(
        "node", "weight", "first.id", "first.text_hash", regions.alias("regions")
    )


def _with_shingles(
    candidates: DataFrame, keyed_docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add each candidate's shingle set. Texts are smaller to shuffle, so the sets are recomputed after the join."""
    texts = candidates.hint("merge").join(keyed_docs, _ROW_KEY).dropDuplicates(_ROW_KEY)
    shingles = apply_text_udf(
        lambda text: similarity.shingles(text).view(np.int64), "array<long>"
    )
    return stored(
        texts.select("node", "weight", "regions", shingles.alias("shingles")), "sets"
    )


def _find_edges(
    candidates: DataFrame, similarity: Similarity, max_load: int
) -> DataFrame:
    """Return edges from ``node`` to a connected ``root``, with partial ``links`` counts that sum to its total."""

    def join(members: pa.Table) -> pa.Table:
        return join_region(members, similarity)

    candidates = stored(assign_cores(candidates, similarity.reach, max_load), "cores")
    # Treat a core as a region that sorts before all others. Its negative id cannot collide with a node id.
    core_region = F.array_compact(F.array(-1 - F.col("core")))
    regions = split_oversized_regions(
        explode_regions(candidates, F.col("regions"), core_region),
        similarity.reach,
        max_load,
    )
    region_edges = (
        regions.drop("core")
        .groupBy("region")
        .applyInArrow(join, "node long, root long, links long")
    )

    core_nodes = candidates.filter(F.col("core").isNotNull()).select(
        "node", "weight", "core"
    )
    core_totals = core_nodes.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    with_totals = lookup(core_nodes, core_totals, ["core"], "inner")
    return region_edges.union(
        with_totals.select("node", "root", F.col("total") - F.col("weight"))
    )


def _summarize_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the per-document ``n_links`` and the component's ``first`` row for the ``digest`` of each linked set."""
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = lookup(nodes, link_counts, ["node"], "left").filter(
        "links IS NOT NULL OR weight > 1"
    )
    members = lookup(
        linked_nodes,
        connected_components(edges.select("node", "root")),
        ["node"],
        "left",
    )
    members = members.withColumn("root", F.coalesce("root", "node"))
    canonical = members.groupBy("root").agg(F.min("first").alias("first"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("weight") - 1
    return lookup(members.drop("first"), canonical, ["root"], "inner").select(
        "digest", "first", n_links.alias("n_links")
    )
