"""Cluster films by their rating distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    desc,
    lit,
    sqrt,
    transform,
    zip_with,
)

from reelmill.plans.ratings.counts import COUNT_COLUMNS, counts_by_value
from reelmill.plans.ratings.validity import RATING_SCALE
from reelmill.workspace import materialize_with_metrics


def _squared_distance(centre: Column) -> Column:
    return aggregate(
        zip_with("shape", centre, lambda a, b: (a - b) * (a - b)),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _assign_clusters(
    distributions_df: DataFrame, centroids: list[list[float]]
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Assign each distribution to its nearest centroid's ``cluster`` and compute each non-empty cluster's mean."""
    distances = transform(lit(centroids), _squared_distance)
    assigned_df = distributions_df.withColumn(
        "nearest", array_min(distances)
    ).withColumn("cluster", (array_position(distances, col("nearest")) - 1).cast("int"))
    mean = array(*(avg(col("shape")[index]) for index in range(len(RATING_SCALE))))
    return assigned_df, dict(assigned_df.groupBy("cluster").agg(mean).collect())


def _mean_rating(shape: list[float]) -> float:
    return sum(proportion * rating for proportion, rating in zip(shape, RATING_SCALE))


def cluster_rating_distributions(
    ratings_df: DataFrame, k: int = 5, min_ratings: int = 20, seed: int = 0
) -> DataFrame:
    """Group movies with at least ``min_ratings`` ratings into ``k`` clusters by rating distribution, using k-means.

    Clusters are numbered by ascending mean rating. ``distance`` is the Euclidean distance from a movie's
    distribution to its cluster mean.
    """
    counts_df = (
        counts_by_value(ratings_df)
        .fillna(0)
        .withColumn("n_ratings", sum(map(col, COUNT_COLUMNS)))
    )
    distribution = array(*(col(name) / col("n_ratings") for name in COUNT_COLUMNS))
    eligible_df = counts_df.filter(col("n_ratings") >= min_ratings)
    distributions_df, metrics = materialize_with_metrics(
        eligible_df.select("movie_id", "n_ratings", distribution.alias("shape")),
        varied=F.min("shape") != F.max("shape"),
    )
    if not metrics["varied"]:
        return distributions_df.drop("shape").withColumns(
            {"cluster": lit(0), "distance": lit(0.0)}
        )

    model = KMeans(k=k, maxIter=40, tol=1e-3, seed=seed).fit(
        distributions_df.select(array_to_vector("shape").alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    assigned_df, means = _assign_clusters(
        distributions_df, sorted(centroids, key=_mean_rating)
    )
    while len(means) < k:
        # Reseed an empty cluster with the point farthest from its nearest centroid.
        assigned_df, means = _assign_clusters(
            distributions_df, sorted(means.values(), key=_mean_rating)
        )
        farthest = assigned_df.orderBy(desc("nearest"), "movie_id").first()
        if farthest.nearest < 1e-20:
            break
        assigned_df, means = _assign_clusters(
            distributions_df,
            sorted([*means.values(), farthest.shape], key=_mean_rating),
        )

    cluster_mean = lit([means.get(cluster, centroids[0]) for cluster in range(k)])[
        col("cluster")
    ]
    return assigned_df.select(
        "movie_id",
        "n_ratings",
        "cluster",
        sqrt(_squared_distance(cluster_mean)).alias("distance"),
    )
