"""Test spatial joins, allocation and iterative graph algorithms against all-pairs brute force."""

from collections import defaultdict
from itertools import accumulate
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrame

from kickstand.functions.geo import place
from kickstand.operators import allocation, spatial
from kickstand.operators.allocation import allocate_nearest_first
from kickstand.operators.frames import create_literal_df
from kickstand.operators.graph import connected_components, stationary_distribution
from kickstand.operators.spatial import cluster_by_distance, knn_join, distance_join
from kickstand.plans.rebalancing import driving
from tests.brute_force import plan_greedy_moves, solve_stationary_distribution
from tests.builders import metres, rows_of


def generate_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate random points in a city, on both sides of the date line and near a pole.

    About a third of the points have identical coordinates.
    """
    rng = Random(seed)

    def sample_point() -> tuple[float, float]:
        lat_offset = rng.uniform(0, 0.015)
        lon_offset = rng.uniform(0, 0.02)
        in_city = (40 + lat_offset, -74 + lon_offset)
        at_pole = (90 - lat_offset / 3, rng.uniform(-180, 180))
        at_date_line = (lat_offset, rng.choice([-1, 1]) * (180 - lon_offset / 4))
        return rng.choice(
            [(40.007, -73.99)] * 2 + [in_city] * 2 + [at_pole, at_date_line]
        )

    return [sample_point() for _ in range(count)]


def make_location_df(
    spark, rows: list[tuple], schema: str, location_col: str
) -> DataFrame:
    """Build a DataFrame from rows ending in a (lat, lon) pair, which becomes `location_col`."""
    flat_rows = [(*row[:-1], *row[-1]) for row in rows]
    df = create_literal_df(spark, flat_rows, f"{schema}, lat double, lon double")
    return df.withColumn(location_col, place()).drop("lat", "lon")


def group_by_label(labelled_rows: list[tuple]) -> list[list]:
    groups = defaultdict(list)
    for member, label in labelled_rows:
        groups[str(label)].append(member)
    return sorted(map(sorted, groups.values()))


def test_distance_and_knn_joins_match_brute_force(spark):
    left_rows = list(enumerate(generate_points(1, 60)))
    right_rows = list(enumerate(generate_points(2, 90)))
    input_dfs = make_location_df(spark, left_rows, "a int", "place"), make_location_df(
        spark, right_rows, "b int", "other_place"
    )
    pairs = [
        (a, metres(left_point, right_point), b)
        for a, left_point in left_rows
        for b, right_point in right_rows
    ]
    pairs_in_radius = sorted(pair for pair in pairs if pair[1] <= 500)
    assert (
        rows_of(distance_join(*input_dfs, 500), "a", "metres", "b") == pairs_in_radius
    )

    nearest_pairs = [
        pair
        for a, _ in left_rows
        for pair in [pair for pair in pairs_in_radius if pair[0] == a][:3]
    ]
    assert (
        rows_of(knn_join(*input_dfs, "b", 3, 500), "a", "metres", "b") == nearest_pairs
    )


def test_distance_clusters_match_transitive_closure(spark):
    points = generate_points(3, 150)
    adjacency = np.array([[metres(a, b) <= 200 for b in points] for a in points])
    expected_labels = np.linalg.matrix_power(adjacency, len(points)).argmax(axis=1)
    clusters_df = cluster_by_distance(
        make_location_df(spark, list(enumerate(points)), "id int", "place"), 200
    )
    assert group_by_label(rows_of(clusters_df, "id", "group")) == group_by_label(
        enumerate(expected_labels)
    )


def test_long_path_is_one_connected_component(spark):
    edges = [
        *((node, node + 1) for node in range(200)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    assert group_by_label(rows_of(components_df)) == [list(range(201)), [500, 501]]


def test_stationary_distribution_converges_with_hub_cycle_self_loop_and_dangling_nodes(
    as_if_large,
):
    hub_edges = [(0, node, node) for node in range(1, 40)]
    cycle_edges = [(node, 100 + (node + 1) % 10, 1) for node in range(100, 110)]
    edges = [*hub_edges, *cycle_edges, (1, 0, 5), (1, 100, 1), (2, 2, 9)]
    edges_df = create_literal_df(
        as_if_large, edges, "source int, target int, weight bigint"
    )
    actual = dict(rows_of(stationary_distribution(edges_df, 0.85)))
    assert actual == pytest.approx(solve_stationary_distribution(edges), rel=0.001)


@pytest.mark.parametrize(
    "seed, max_per_place, max_per_cell",
    [(1, 1000, 1000), (1, 1, 1000), (2, 1, 1000), (3, 1000, 1)],
    ids=[
        "pair by pair",
        "in queues",
        "in queues with fewer donor places",
        "by growing reach",
    ],
)
def test_allocation_matches_sequential_greedy_allocation(
    spark, seed, max_per_place, max_per_cell
):
    rng = Random(seed)
    # A lattice at the equator produces many distance ties between different pairs of points.
    lattice = [
        (0.003 * lat_step, 0.003 * lon_step)
        for lat_step in range(3)
        for lon_step in range(5)
    ]
    skewed_points = lattice + [lattice[6]] * 7
    priorities = rng.sample(range(1000), 90)
    receivers = [
        (receiver_id, priority, rng.randint(-1, 30), rng.choice(skewed_points[seed:]))
        for receiver_id, priority in enumerate(priorities)
    ]
    donors = [
        (donor_id, rng.randint(0, 40), rng.choice(lattice[::seed]))
        for donor_id in range(60)
    ]
    pairs = sorted(
        (
            metres(receiver_point, donor_point),
            priority,
            donor_id,
            receiver_id,
            need,
            spare,
        )
        for receiver_id, priority, need, receiver_point in receivers
        for donor_id, spare, donor_point in donors
        if metres(receiver_point, donor_point) <= 800
    )
    moves_df = allocate_nearest_first(
        make_location_df(
            spark, receivers, "receiver_id int, priority int, need bigint", "place"
        ),
        make_location_df(spark, donors, "donor_id int, spare bigint", "other_place"),
        800,
        max_per_place,
        max_per_cell,
    )
    assert rows_of(moves_df) == plan_greedy_moves(pairs)


def test_allocation_resolves_long_dependency_chain_in_two_sweeps(spark):
    collinear_points = [
        (offset / 111_195, 0.0) for offset in accumulate(range(300, 540, 2))
    ]
    receivers = [(n, n, 1, point) for n, point in enumerate(collinear_points[1::2])]
    donors = [(n, 1, point) for n, point in enumerate(collinear_points[::2])]
    with patch.object(allocation, "_sweep", wraps=allocation._sweep) as sweep_spy:
        moves_df = allocate_nearest_first(
            make_location_df(
                spark, receivers, "receiver_id int, priority int, need bigint", "place"
            ),
            make_location_df(
                spark, donors, "donor_id int, spare bigint", "other_place"
            ),
            800,
        )
    assert rows_of(moves_df) == [(n, n, 302 + 4 * n, 1) for n in range(60)]
    assert sweep_spy.call_count == 2


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs produced by each grid search."""
    find_candidates = spatial._contenders
    pair_counts = []

    def candidates_spy(*args):
        pairs_df = find_candidates(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(spatial, "CROWD", 16)
    monkeypatch.setattr(spatial, "_contenders", candidates_spy)
    return pair_counts


def generate_two_clusters(size: int) -> list[np.ndarray]:
    """Generate two circular point clusters, each 100 metres wide, with a gap of just over 200 metres."""
    radius, angle = np.random.default_rng(1).random((2, 2, size))
    offsets = 50 * np.sqrt(radius) * np.exp(2j * np.pi * angle) + [[0], [301]]
    return [
        np.column_stack([cluster.real, cluster.imag]) / 111_195 for cluster in offsets
    ]


def test_knn_join_prunes_candidates_in_distant_dense_cluster(spark, compared):
    left_points, right_points = generate_two_clusters(2000)
    input_dfs = (
        make_location_df(
            spark, list(enumerate(left_points.tolist())), "a int", "place"
        ),
        make_location_df(
            spark, list(enumerate(right_points.tolist())), "b int", "other_place"
        ),
    )
    expected = [
        (a, *pair)
        for a, point in enumerate(left_points)
        for pair in sorted(
            zip(driving.great_circle_metres(point, right_points).tolist(), range(2000))
        )[:3]
    ]
    assert rows_of(knn_join(*input_dfs, "b", 3, 1000), "a", "metres", "b") == expected
    assert sum(compared) < 2000 * 2000 / 15


def test_clustering_avoids_all_pairs_comparison_for_clusters_just_out_of_range(
    spark, compared
):
    rows = list(enumerate(np.concatenate(generate_two_clusters(2000)).tolist()))
    clusters_df = cluster_by_distance(
        make_location_df(spark, rows, "id int", "place"), 200
    )
    assert group_by_label(rows_of(clusters_df, "id", "group")) == [
        [*range(2000)],
        [*range(2000, 4000)],
    ]
    assert sum(compared) < 2000


def test_allocation_prunes_candidate_pairs_between_dense_clusters(spark, monkeypatch):
    size = 600
    rng = Random(4)
    pair_counts = []
    original_settle = allocation._settle
    receiver_points, donor_points = generate_two_clusters(size)
    receivers = [
        (n, -n, rng.randint(1, 9), point)
        for n, point in enumerate(receiver_points.tolist())
    ]
    donors = [
        (n, rng.randint(1, 9), point) for n, point in enumerate(donor_points.tolist())
    ]
    pairs = sorted(
        (distance, priority, donor_id, receiver_id, need, spare)
        for receiver_id, priority, need, _ in receivers
        for (donor_id, spare, _), distance in zip(
            donors,
            driving.great_circle_metres(receiver_points[receiver_id], donor_points),
        )
    )

    def settle_spy(pairs_df: DataFrame) -> DataFrame:
        pair_counts.append(pairs_df.count())
        return original_settle(pairs_df)

    monkeypatch.setattr(allocation, "_settle", settle_spy)
    moves_df = allocate_nearest_first(
        make_location_df(
            spark, receivers, "receiver_id int, priority int, need bigint", "place"
        ),
        make_location_df(spark, donors, "donor_id int, spare bigint", "other_place"),
        500,
        max_per_cell=150,
    )
    assert rows_of(moves_df) == plan_greedy_moves(pairs)
    assert max(pair_counts) < size**2 / 10 and sum(pair_counts) < size**2 / 3
