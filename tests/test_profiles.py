"""Tests for nearest-neighbour search against brute force, and for cluster compactness."""

import numpy as np
import pytest

from coverline.operators.neighbours import find_nearest_neighbours
from coverline.plans import fits, players
from tests.building import make_df
from tests.comparing import assert_tables_equal

NEIGHBOURS_SCHEMA = (
    "group string, id long, place int, neighbour_id long, distance double"
)


def brute_force_knn(points, k):
    for group, point_id, vector in points:
        candidates = sorted(
            (float(np.sqrt(np.sum(np.subtract(vector, other_vector) ** 2))), other_id)
            for other_group, other_id, other_vector in points
            if other_group == group and other_id != point_id
        )
        for rank, (distance, other_id) in enumerate(candidates[:k], 1):
            yield group, point_id, rank, other_id, distance


def compute_z_scores(rates_pdf):
    features = rates_pdf.filter(like="_100")
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0)


def test_neighbours_are_exact_across_many_cells(spark):
    rng = np.random.default_rng(0)
    gaussian_points = rng.normal(size=(250, 3))
    grid_points = rng.integers(0, 3, (60, 3))
    vectors = np.vstack(
        [gaussian_points, grid_points, np.zeros((150, 3)), [[1e3, 0, 0]]]
    ).tolist()
    points = [("many", n, vector) for n, vector in enumerate(vectors)]
    points += [("pair", 1, [0.0] * 3), ("pair", 2, [1.0] * 3), ("alone", 1, [0.0] * 3)]
    points_df = make_df(spark, "group string, id long, vector array<double>", points)
    expected_df = make_df(spark, NEIGHBOURS_SCHEMA, list(brute_force_knn(points, 5)))
    assert_tables_equal(
        find_nearest_neighbours(points_df, k=5, cell_size=40), expected_df
    )


def test_similar_players_match_brute_force_knn(spark, medium):
    rates_pdf = (
        players.player_season_rates(spark, medium).where("total_poss >= 200").toPandas()
    )
    points = [
        (season, player_id, vector)
        for season, season_pdf in rates_pdf.groupby("season")
        for player_id, vector in zip(
            season_pdf.player_id, compute_z_scores(season_pdf).to_numpy(), strict=True
        )
    ]
    actual_df = fits.similar_players(spark, medium)
    expected_df = make_df(spark, NEIGHBOURS_SCHEMA, list(brute_force_knn(points, 5)))
    assert_tables_equal(actual_df, expected_df.toDF(*actual_df.columns))


def test_role_clusters_are_compact(spark, medium):
    rates_df = players.player_season_rates(spark, medium).where("total_poss >= 200")
    roles_df = fits.player_role_clusters(spark, medium)
    clustered_pdf = rates_df.join(roles_df, ["season", "player_id"], "full").toPandas()
    z_scores = compute_z_scores(clustered_pdf)
    centroids = z_scores.groupby(clustered_pdf.role_id).mean()
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(clustered_pdf.distance) == pytest.approx(
        distances[clustered_pdf.index, clustered_pdf.role_id]
    )
    assert (clustered_pdf.distance**2).sum() <= 0.6 * (z_scores.to_numpy() ** 2).sum()
    assert (distances.argmin(axis=1) == clustered_pdf.role_id).mean() >= 0.95
