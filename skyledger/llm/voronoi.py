"""Recursive Voronoi partitioning of the Jaccard metric space that keeps every matching pair in a common region.

Pivots divide a region into Voronoi cells. A member is also replicated to every cell whose pivot is at most
``max_distance`` (the match threshold) farther away than its nearest pivot. By the triangle inequality, the excess
distances of two matching members sum to at most twice that threshold, so at least one is assigned to the other's cell.
Unrelated texts are roughly equidistant from all pivots; an outer cell, whose virtual pivot is at a constant distance
from every member, prevents them from being replicated to every cell.

Region rows have the columns ``region``, ``node``, ``weight``, ``shingles``, ``core`` and ``earlier`` (the preceding
regions that also contain the node). A pair is counted only in the first region that contains both nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.steps import stored, stored_and_measured
from skyledger.operators.joins import lookup

NUM_PIVOTS = 8
OUTER_DISTANCE = 0.5

# Split a region into cells only if at most this fraction of its pairwise comparisons remains.
MAX_SPLIT_RATIO = 0.6

# Floating-point tolerance for distances, always applied in the conservative direction.
EPSILON = 1e-9

# Fixed load per member on top of its shingle count. Caps members per region, since a task holds their pairs in memory.
_MEMBER_OVERHEAD = 256


def assign_cores(
    candidates_df: DataFrame, max_distance: float, max_load: int
) -> DataFrame:
    """Add ``core``: the first centroid within ``max_distance / 2`` in a node's first region, if it is oversized.

    By the triangle inequality, all nodes in a core match each other, so they need no pairwise comparison.
    A core's ID is the node ID of its centroid's pivot, although the pivot itself may not belong to the core.
    """
    assigned_df = candidates_df.withColumn("region", F.col("regions")[0])
    oversized_df = lookup(
        assigned_df,
        _compute_region_loads(assigned_df).filter(F.col("load") > max_load),
        ["region"],
        "left_semi",
    )
    nearby = F.filter(
        "centres",
        lambda centroid: _jaccard_distance(centroid, "shingles")
        <= max_distance / 2 - EPSILON,
    )
    with_centroids_df = lookup(
        assigned_df, _compute_centroids(oversized_df, max_distance), ["region"], "left"
    )
    return with_centroids_df.select(
        *candidates_df.columns, F.get(nearby, 0)["node"].alias("core")
    )


def split_oversized_regions(
    members_df: DataFrame, max_distance: float, max_load: int
) -> DataFrame:
    """Recursively split regions until none has substantially more than ``max_load`` shingles."""
    loads_df, metrics = stored_and_measured(
        _compute_region_loads(members_df).filter("members > 1"),
        "loads",
        most=F.max("load"),
    )
    within_limit_df = lookup(
        members_df,
        loads_df.filter(F.col("load") <= max_load).select("region"),
        ["region"],
        "left_semi",
    )
    if (metrics["most"] or 0) <= max_load:
        return within_limit_df

    oversized_df = lookup(
        members_df,
        loads_df.filter(F.col("load") > max_load).select("region"),
        ["region"],
        "left_semi",
    )
    assigned_df = stored(_assign_cells(oversized_df, max_distance), "cells")
    cell_sizes_df = (
        assigned_df.select("region", F.explode("cells").alias("cell"))
        .groupBy("region", "cell")
        .count()
    )
    pair_counts_df = (
        cell_sizes_df.groupBy("region")
        .agg(F.sum(F.pow("count", 2)).alias("pairs"))
        .join(loads_df, "region")
    )
    splittable_df = pair_counts_df.filter(
        F.col("pairs") <= MAX_SPLIT_RATIO * F.pow("members", 2)
    ).select("region")
    splittable_df, metrics = stored_and_measured(splittable_df, "worthwhile")

    result_df = within_limit_df.unionByName(
        _split_into_tiles(
            lookup(assigned_df, splittable_df, ["region"], "left_anti"), max_load
        )
    )
    if not metrics["rows"]:
        return result_df
    subregions_df = _cells_to_regions(
        lookup(assigned_df, splittable_df, ["region"], "left_semi")
    )
    return result_df.unionByName(
        split_oversized_regions(subregions_df, max_distance, max_load)
    )


def explode_regions(
    nodes_df: DataFrame, regions: Column, prior_regions: Column
) -> DataFrame:
    """Return one row per node and region. ``prior_regions`` lists the regions that precede all of ``regions``."""
    df = nodes_df.withColumn("regions", regions).drop("region")
    df = df.select("*", F.posexplode("regions").alias("at", "region"))
    prior_regions = F.concat(prior_regions, F.slice("regions", 1, F.col("at")))
    return df.select(
        "region", "node", "weight", "shingles", "core", prior_regions.alias("earlier")
    )


def _member_load() -> Column:
    return F.size("shingles") + _MEMBER_OVERHEAD


def _compute_region_loads(members_df: DataFrame) -> DataFrame:
    return members_df.groupBy("region").agg(
        F.count("*").alias("members"), F.sum(_member_load()).alias("load")
    )


def _sample_pivots(members_df: DataFrame, max_distance: float) -> DataFrame:
    """Sample a few members per region into ``drawn`` and select ``pivots`` from them.

    Samples within ``max_distance`` of an earlier sample are skipped, since they would only duplicate a cell.
    """
    sample_hash = F.xxhash64("region", "node")
    samples_df = members_df.groupBy(
        "region", F.pmod(sample_hash, F.lit(NUM_PIVOTS))
    ).agg(F.min_by(F.struct("node", "shingles"), sample_hash).alias("pivot"))

    def is_well_separated(pivot: Column, index: Column) -> Column:
        return F.forall(
            F.slice("drawn", 1, index),
            lambda prior: _jaccard_distance(prior, pivot["shingles"]) > max_distance,
        )

    region_samples_df = samples_df.groupBy("region").agg(
        F.sort_array(F.collect_list("pivot")).alias("drawn")
    )
    return region_samples_df.withColumn("pivots", F.filter("drawn", is_well_separated))


def _compute_centroids(members_df: DataFrame, max_distance: float) -> DataFrame:
    """Compute each pivot's centroid: the shingles present in a majority of the samples within ``max_distance``.

    Independently edited copies are twice as far from each other as from their original. A majority vote
    approximates that original, even if it is not in the corpus.
    """

    def collect_votes(pivot: Column) -> Column:
        neighbors = F.filter(
            "drawn",
            lambda member: _jaccard_distance(pivot, member["shingles"]) <= max_distance,
        )
        return pivot.withField(
            "shingles", F.sort_array(F.flatten(neighbors["shingles"]))
        ).withField("n", F.size(neighbors))

    def select_majority(votes: Column) -> Column:
        shingles = votes["shingles"]
        half = F.shiftright(votes["n"], 1)
        majority_shingles = F.filter(
            shingles, lambda shingle, index: F.get(shingles, index + half) == shingle
        )
        return F.struct(
            votes["node"].alias("node"),
            F.array_distinct(majority_shingles).alias("shingles"),
        )

    centroids = F.transform(F.transform("pivots", collect_votes), select_majority)
    return _sample_pivots(members_df, max_distance).select(
        "region", centroids.alias("centres")
    )


def _jaccard_distance(pivot: Column, shingles: Column | str) -> Column:
    union_size = F.size(F.array_union(shingles, pivot["shingles"]))
    return 2 - (F.size(shingles) + F.size(pivot["shingles"])) / union_size


def _assign_cells(members_df: DataFrame, max_distance: float) -> DataFrame:
    """Add ``cells``: the indices of the Voronoi cells each member is assigned to."""
    distances = F.array_append(
        F.transform("pivots", lambda pivot: _jaccard_distance(pivot, "shingles")),
        OUTER_DISTANCE,
    )
    cutoff = F.array_min("distances") + (max_distance + EPSILON)
    cells = F.filter(
        F.sequence(F.lit(0), F.size("pivots")),
        lambda cell: F.col("distances")[cell] <= cutoff,
    )
    pivots_df = _sample_pivots(members_df, max_distance).drop("drawn")
    distances_df = lookup(members_df, pivots_df, ["region"], "inner").withColumn(
        "distances", distances
    )
    return distances_df.select(*members_df.columns, cells.alias("cells"))


def _cells_to_regions(assigned_df: DataFrame) -> DataFrame:
    return explode_regions(
        assigned_df,
        F.transform("cells", lambda cell: F.xxhash64("region", cell)),
        F.col("earlier"),
    )


def _split_into_tiles(members_df: DataFrame, max_load: int) -> DataFrame:
    """Hash-partition each region into slices and create one region (tile) per pair of slices.

    This is the fallback when pivots prune too few pairs. Slices of a region's largest core are paired only with
    slices outside that core, since all matches within it are already known.
    """
    core_loads_df = members_df.groupBy("region", "core").agg(
        F.sum(F.least(_member_load(), F.lit(max_load))).alias("load")
    )
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("load", "core")))
    core_load = F.coalesce(largest_core["load"], F.lit(0))
    layout_df = core_loads_df.groupBy("region").agg(
        largest_core["core"].alias("largest_core"),
        F.ceil(core_load / max_load).alias("core_slices"),
        F.ceil((F.sum("load") - core_load) / max_load).alias("other_slices"),
    )
    in_core = F.col("core") == F.col("largest_core")
    n_other_slices = F.col("other_slices")
    node_hash = F.xxhash64("node")
    slice_id = F.when(
        in_core, n_other_slices + F.pmod(node_hash, F.col("core_slices"))
    ).otherwise(F.pmod(node_hash, n_other_slices))
    n_partners = F.when(in_core, n_other_slices).otherwise(
        n_other_slices + F.col("core_slices")
    )
    sliced_df = lookup(
        members_df, layout_df.filter(n_other_slices > 0), ["region"], "inner"
    ).withColumn("slice", slice_id)

    # Pairs within a slice are counted only in its diagonal tile (the slice paired with itself).
    is_diagonal = F.col("partner") == F.col("slice")
    prior_regions = F.array_append("earlier", F.xxhash64("region", "slice", "slice"))
    return sliced_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).select(
        F.xxhash64(
            "region", F.least("slice", "partner"), F.greatest("slice", "partner")
        ).alias("region"),
        "node",
        "weight",
        "shingles",
        "core",
        F.when(is_diagonal, F.col("earlier")).otherwise(prior_regions).alias("earlier"),
    )
