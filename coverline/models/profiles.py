"""Player similarity and clustering based on per-possession statistics."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.analytics.production import PER_POSSESSION_STATS
from coverline.analytics.rosters import PLAYER_SEASON_KEY
from coverline.operators.neighbours import find_nearest_neighbours
from coverline.scratch import materialize

# Rates over fewer possessions than this are mostly noise.
MIN_POSSESSIONS = 200

_RATE_COLUMNS = [f"{stat}_100" for stat in PER_POSSESSION_STATS]


def standardise_profiles(rates: DataFrame, per_season: bool) -> DataFrame:
    """Build each player season's ``profile``, an array of its six rates as z-scores."""
    eligible = materialize(
        rates.filter(f"total_poss >= {MIN_POSSESSIONS}").selectExpr(
            *PLAYER_SEASON_KEY,
            *_RATE_COLUMNS,
            f"{'season' if per_season else repr('ALL')} AS peers",
        )
    )
    moment_exprs = (
        f"struct(avg({c}) AS mean, stddev_pop({c}) AS spread) AS usual_{c}"
        for c in _RATE_COLUMNS
    )
    moments = eligible.groupBy("peers").agg(*map(F.expr, moment_exprs))
    z_scores = (
        f"coalesce(try_divide({c} - usual_{c}.mean, usual_{c}.spread), 0)"
        for c in _RATE_COLUMNS
    )
    # Safe to broadcast: at most one row per season.
    return eligible.join(F.broadcast(moments), "peers").selectExpr(
        *PLAYER_SEASON_KEY, f"array({', '.join(z_scores)}) AS profile"
    )


def find_similar_players(rates: DataFrame, n_neighbours: int = 5) -> DataFrame:
    """Find each player's nearest neighbours by statistical profile within the same season."""
    points = standardise_profiles(rates, per_season=True).toDF("group", "id", "vector")
    return find_nearest_neighbours(points, n_neighbours).toDF(
        *PLAYER_SEASON_KEY, "place", "neighbour_id", "distance"
    )


def cluster_player_roles(
    rates: DataFrame, n_clusters: int = 4, seeds: Sequence[int] = (1, 2)
) -> DataFrame:
    """Cluster all player seasons into roles with k-means, with each one's distance to its centroid.

    K-means can converge to a poor local optimum, so fit once per seed and keep the lowest cost.
    """
    profiles = materialize(standardise_profiles(rates, per_season=False))
    if profiles.isEmpty():
        return profiles.selectExpr(*PLAYER_SEASON_KEY, "0 AS role_id", "0D AS distance")
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    models = (
        KMeans(k=n_clusters, seed=seed, predictionCol="role_id").fit(points)
        for seed in seeds
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    dimensions = range(len(_RATE_COLUMNS))
    centroids = clustered.groupBy("role_id").agg(
        F.expr(f"array({', '.join(f'avg(profile[{i}])' for i in dimensions)}) AS mean")
    )
    squared_distance = " + ".join(
        f"pow(profile[{i}] - mean[{i}], 2)" for i in dimensions
    )
    # Safe to broadcast: one row per role.
    return clustered.join(F.broadcast(centroids), "role_id").selectExpr(
        *PLAYER_SEASON_KEY, "role_id", f"sqrt({squared_distance}) AS distance"
    )
