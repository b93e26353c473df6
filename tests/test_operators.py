"""Test custom operators against brute-force implementations using hot keys, ties and edge cases."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.joins import BROADCAST_BYTES, lookup
from skyledger.operators.percentiles import exact_percentiles
from skyledger.operators.runs import find_consecutive_runs
from skyledger.operators.sampling import sample_per_group
from skyledger.reports.maps import map_sites, nearest_locations
from skyledger.session import tuned
from tests.builders import make_df
from tests.comparing import collect_sorted_rows, collect_sorted_values


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_exact_percentiles_match_numpy(spark, interpolate, method):
    rng = random.Random(1)
    groups = {
        "hot": [7.0] * 1000 + [rng.gauss(7, 0.01) for _ in range(2001)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-200, 200) for _ in range(501)
        ],
        "pair": [-1.0, 1.0],
        None: [3.0],
    }
    rows = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    percentiles = {f"p{percent}": percent for percent in (0, 5, 50, 95, 100)}
    result_df = exact_percentiles(
        make_df(spark, "key string, x double", rows),
        ["key"],
        "x",
        percentiles,
        interpolate,
    )
    assert {key: stats for key, *stats in result_df.collect()} == {
        key: pytest.approx(
            [
                len(values),
                *np.percentile(values, list(percentiles.values()), method=method),
            ],
            1e-9,
            1e-300,
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
@pytest.mark.parametrize(
    ("nulls_match", "matched"), [(False, [0.0, 0.0]), (True, [None, 0.0, 0.0])]
)
def test_broadcast_and_shuffle_joins_match_same_keys(
    spark, broadcast_bytes, nulls_match, matched
):
    df = make_df(spark, "key double", ({"key": key} for key in (0.0, -0.0, 1.0, None)))
    lookup_df = make_df(spark, "key double", [{"key": 0.0}, {"key": None}])
    with tuned(spark, {BROADCAST_BYTES: broadcast_bytes}):
        assert (
            collect_sorted_values(
                lookup(df, lookup_df, ["key"], "inner", nulls_match), "key"
            )
            == matched
        )


def test_consecutive_runs_match_sequential_scan(spark):
    rng = random.Random(2)
    rows = [{"key": 0, "at": pos, "label": "b"} for pos in range(-200, 200)]
    rows += [
        {"key": n % 3, "at": rng.randrange(-130, 130), "label": rng.choice("abbbbc")}
        for n in range(600)
    ]
    labels = defaultdict(list)
    for row in rows:
        labels[row["key"], row["at"]].append(row["label"])
    keyed_positions = [
        ((key, min(labels[key, pos]), pos - index), pos)
        for index, (key, pos) in enumerate(sorted(labels))
    ]
    runs = [
        (run_key[:2], [pos for _, pos in group])
        for run_key, group in groupby(keyed_positions, lambda item: item[0])
    ]

    result_df = find_consecutive_runs(
        make_df(spark, "key int, at bigint, label string", rows),
        ["key"],
        F.col("at"),
        "label",
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*series, positions[0], positions[-1]) for series, positions in runs
    )


@pytest.fixture(scope="module")
def population(spark):
    rows = [{"group": "large", "number": number} for number in range(2000)] + [
        {"group": "large", "number": -1}
    ] * 1000
    rows += [{"group": None, "number": None}] * 150 + [
        {"group": "small", "number": n % 3} for n in range(7)
    ]
    return make_df(spark, "group string, number int", rows)


def test_sample_has_exact_size_and_preserves_proportions(population):
    sample = collect_sorted_rows(sample_per_group(population, ["group"], 120, seed=0))
    assert Counter(group for group, _ in sample) == {
        "large": 120,
        None: 120,
        "small": 7,
    }
    assert Counter(sample) <= Counter(collect_sorted_rows(population))
    large_group_values = [number for group, number in sample if group == "large"]
    assert large_group_values.count(-1) == 40
    assert 25 <= sum(number >= 1000 for number in large_group_values) <= 55


def test_sample_depends_on_seed_not_partitioning(population):
    def collect_sample(df, seed):
        return collect_sorted_rows(sample_per_group(df, ["group"], 50, seed))

    assert (
        collect_sample(population.repartition(5), 1)
        == collect_sample(population, 1)
        != collect_sample(population, 2)
    )


@pytest.fixture(scope="module")
def places():
    """Return coordinates covering a dense city, a sparse region, a multi-tile chain, the poles and the date line."""
    rng = random.Random(3)
    return sorted(
        {
            *((rng.gauss(11, 0.002), rng.gauss(106, 0.002)) for _ in range(250)),
            *((rng.uniform(40, 40.7), rng.uniform(10, 10.9)) for _ in range(500)),
            *((-20.0, step * 0.028) for step in range(450)),
            *(
                (rng.uniform(-0.1, 0.1), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
                for _ in range(40)
            ),
            *((rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(30)),
            *((-90.0, float(lon)) for lon in range(-180, 180, 30)),
            (60.0, -100.0),
            (-50.0, 50.0),
            (-51.7, 50.0),
        }
    )


def make_coordinates_df(spark, coords):
    invalid_coords = [(91.0, 0.0), (None, 0.0)]
    return make_df(
        spark,
        "lat double, lon double",
        ({"lat": lat, "lon": lon} for lat, lon in coords + invalid_coords),
    )


def compute_pairwise_distances(coords):
    lat, lon = np.radians(coords).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.minimum(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term, 1))
        )
    )


def test_nearest_neighbours_match_brute_force(spark, places):
    expected = []
    for point, distances in zip(places, compute_pairwise_distances(places).round(9)):
        neighbours = sorted(
            (km, other)
            for km, other in zip(distances, places)
            if other != point and km <= 200
        )
        expected += [
            (*point, rank, *other)
            for rank, (_, other) in enumerate(neighbours[:3], start=1)
        ]
    assert (
        collect_sorted_rows(
            nearest_locations(make_coordinates_df(spark, places)).drop("distance_km")
        )
        == expected
    )


@pytest.mark.parametrize("radius_km", [3, 0.05])
def test_sites_match_brute_force_connected_components(spark, places, radius_km):
    adjacency, labels = compute_pairwise_distances(places) <= radius_km, np.arange(
        len(places)
    )
    while (
        labels != (min_labels := np.where(adjacency, labels, len(places)).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    expected = [
        (*point, *places[site], np.sum(labels == site))
        for point, site in zip(places, labels)
    ]
    assert (
        collect_sorted_rows(map_sites(make_coordinates_df(spark, places), radius_km))
        == expected
    )
