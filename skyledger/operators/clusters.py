"""Exact single-linkage clustering on the sphere.

Points are bucketed into grid cells small enough that all points in a cell are linked, which reduces a dense city
to a few cells. Clusters are then the connected components of the graph of linked neighboring cells.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    bounding_box,
    chord_km,
    cartesian_coordinates,
    vector_length,
)
from skyledger.operators.joins import lookup
from skyledger.operators.merge import unmatched_rows
from skyledger.sources.scratch import materialize, materialize_and_measure

_PAIR_KEY = ("cell_a", "cell_b")

# A cell's three grid indexes are packed into one bigint.
_INDEX_BITS = 21
_SHIFTS = (2 * _INDEX_BITS, _INDEX_BITS, 0)

# Linked points are at most this many cells apart along an axis.
_MAX_CELL_OFFSET = 2

# An unresolved part is split into this many slices per axis, or into individual points if it is small enough.
_SLICES_PER_AXIS = 4
_BRUTE_FORCE_MAX_POINTS = 32

# Connected components are first found within tiles of 256 cells per side, then within tiles eight times as wide.
_FIRST_TILE_BITS = 8
_TILE_GROWTH_BITS = 3


def cluster_by_distance(points: DataFrame, radius_km: float) -> DataFrame:
    """Assign a ``cluster`` ID to each ``lat``, ``lon``. Points connected by hops of at most ``radius_km`` share an ID."""
    chord = chord_km(radius_km)
    cell_size = chord / math.sqrt(3) * (1 - 1e-9)
    if cell_size * (2**_INDEX_BITS - 4 * _MAX_CELL_OFFSET) < 2 * EARTH_RADIUS_KM:
        raise ValueError(
            f"a radius of {radius_km} km is too small; the least is about 0.011 km"
        )
    index_bits = int(2 * EARTH_RADIUS_KM / cell_size + _MAX_CELL_OFFSET).bit_length()

    cell_id = sum(
        F.shiftleft(F.floor(F.col(axis) / cell_size) + _MAX_CELL_OFFSET, shift)
        for axis, shift in zip(AXES, _SHIFTS)
    )
    gridded_points = (
        points.select("lat", "lon")
        .withColumns(cartesian_coordinates())
        .withColumn("cell", cell_id)
    )
    clustered = gridded_points.select("lat", "lon", F.col("cell").alias("cluster"))
    for roots in _merge_components_by_tile(
        _find_linked_cells(gridded_points, chord, cell_size), index_bits
    ):
        clustered = _map_to_root(clustered, "cluster", roots)
    return clustered


def _find_linked_cells(
    gridded_points: DataFrame, chord: float, cell_size: float
) -> DataFrame:
    """Return the cell pairs in which a point of one cell is within ``chord`` of a point of the other.

    Most pairs are resolved by their bounding boxes or by one sample point per cell. The rest are subdivided
    into parts, and only parts that could still be linked are compared, until every pair is resolved.
    """
    points = gridded_points.select(*AXES, "cell", F.col("cell").alias("part"))
    pairs = _find_neighbor_cells(_summarize(points, "part"))
    links = []
    while True:
        close_pairs = materialize(_filter_close_pairs(pairs, chord), "cell-pairs")
        links.append(close_pairs.where("linked").select(*_PAIR_KEY))
        unresolved = unmatched_rows(
            close_pairs.where("NOT linked"), links[-1], _PAIR_KEY
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)
        cell_size /= _SLICES_PER_AXIS
        points = materialize(
            _subdivide_parts(points, unresolved, cell_size), "cell-parts"
        )
        pairs = _expand_child_pairs(unresolved, _summarize(points, "parent", "part"))


def _filter_close_pairs(pairs: DataFrame, chord: float) -> DataFrame:
    """Keep pairs whose bounding boxes are within ``chord``, and set ``linked`` if their sample points are too."""
    box_distance = vector_length(
        "greatest(a.low_{0} - b.high_{0}, b.low_{0} - a.high_{0}, 0)"
    )
    pair_cols = (
        F.col(f"{side}.{name}").alias(f"{name}_{side}")
        for side in "ab"
        for name in ("cell", "part", "size")
    )
    is_linked = vector_length("a.sample.{0} - b.sample.{0}") <= chord
    return pairs.where(box_distance <= chord).select(
        *pair_cols, is_linked.alias("linked")
    )


def _summarize(points: DataFrame, *keys: str) -> DataFrame:
    sample = F.min(F.struct(*AXES)).alias("sample")
    return points.groupBy("cell", *keys).agg(
        F.count("*").alias("size"), sample, *bounding_box()
    )


def _find_neighbor_cells(cells: DataFrame) -> DataFrame:
    """Return each pair of neighboring non-empty cells once, as structs ``a`` and ``b``."""
    deltas = product(range(-_MAX_CELL_OFFSET, _MAX_CELL_OFFSET + 1), repeat=len(AXES))
    offsets = (
        sum(step << shift for step, shift in zip(delta, _SHIFTS)) for delta in deltas
    )
    positive_offset = F.expr(
        f"explode(array({', '.join(f'{offset}L' for offset in offsets if offset > 0)}))"
    )
    return cells.select(F.struct("*").alias("a"), positive_offset.alias("offset")).join(
        cells.select(F.struct("*").alias("b")),
        F.col("a.cell") + F.col("offset") == F.col("b.cell"),
    )


def _subdivide_parts(
    points: DataFrame, unresolved: DataFrame, cell_size: float
) -> DataFrame:
    """Assign each point of an unresolved part to a smaller ``part``, keeping the original as ``parent``."""
    parts = unresolved.selectExpr(
        "stack(2, part_a, size_a, part_b, size_b) AS (part, size)"
    ).distinct()
    corner = (
        F.when(F.col("size") <= _BRUTE_FORCE_MAX_POINTS, F.col(axis))
        .otherwise(F.floor(F.col(axis) / cell_size) * cell_size)
        .alias(axis)
        for axis in AXES
    )
    return lookup(points, parts, ["part"], "inner").select(
        *AXES,
        "cell",
        F.col("part").alias("parent"),
        F.struct("cell", *corner).alias("part"),
    )


def _expand_child_pairs(unresolved: DataFrame, child_parts: DataFrame) -> DataFrame:
    pairs = unresolved.select("part_a", "part_b")
    for side in "ab":
        pairs = pairs.join(
            child_parts.select(F.struct("*").alias(side)),
            F.col(f"part_{side}") == F.col(f"{side}.parent"),
        )
    return pairs


def _merge_components_by_tile(links: DataFrame, index_bits: int) -> Iterator[DataFrame]:
    """Yield ``member`` to ``root`` mappings that, applied in order, map each cell to its component's smallest cell ID.

    The number of passes depends only on the grid, not on the graph diameter. The number of links per tile is
    bounded by its area in the first pass, and afterwards by the borders between the tiles it merges.
    """

    def find_tile_roots(tile: pd.DataFrame) -> pd.DataFrame:
        cells, endpoints = np.unique(
            tile[["cell_a", "cell_b"]].to_numpy(), return_inverse=True
        )
        a, b = endpoints.reshape(-1, 2).T
        root = np.arange(len(cells))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"member": cells, "root": cells[root]})

    for tile_bits in (
        *range(_FIRST_TILE_BITS, index_bits, _TILE_GROWTH_BITS),
        index_bits,
    ):
        links, metrics = materialize_and_measure(links.distinct(), "links")
        if not metrics["rows"]:
            return
        is_same_tile = _tile("cell_a", tile_bits) == _tile("cell_b", tile_bits)
        tiles = (
            links.where(is_same_tile)
            .withColumn("tile", _tile("cell_a", tile_bits))
            .groupBy("tile")
        )
        roots = materialize(
            tiles.applyInPandas(find_tile_roots, "member bigint, root bigint"), "roots"
        )
        yield roots
        links = _map_to_root(
            _map_to_root(links.where(~is_same_tile), "cell_a", roots), "cell_b", roots
        )


def _tile(cell_col: str, bits: int) -> Column:
    low_bits = sum((2**bits - 1) << shift for shift in _SHIFTS)
    return F.col(cell_col).bitwiseAND(~low_bits)


def _map_to_root(df: DataFrame, cell_col: str, roots: DataFrame) -> DataFrame:
    mapped = df.join(roots, F.col(cell_col) == F.col("member"), "left")
    return mapped.withColumn(cell_col, F.coalesce("root", cell_col)).drop(
        "member", "root"
    )
