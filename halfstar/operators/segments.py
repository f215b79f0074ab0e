"""User segmentation by k-means clustering of rating distributions."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    max_by,
    struct,
)

from halfstar.functions.scale import FIVE_STAR_SCALE, RatingScale
from halfstar.sources.scratch import materialize_with_metrics

Center = list[float]


def build_rating_profiles(
    ratings: DataFrame, min_ratings: int = 5, scale: RatingScale = FIVE_STAR_SCALE
) -> DataFrame:
    """Build a normalized rating histogram, `profile`, per user with at least `min_ratings` ratings.

    Ratings are rounded down to whole stars.
    """
    stars = range(math.floor(scale.low), math.floor(scale.high) + 1)
    shares = (count_if(floor("rating") == star) / count("*") for star in stars)
    return (
        ratings.groupBy("user_id")
        .agg(count("*").alias("n_ratings"), array(*shares).alias("profile"))
        .where(col("n_ratings") >= min_ratings)
    )


def fit_centers(
    profiles: DataFrame, n_segments: int = 6, seed: int = 0
) -> list[Center]:
    """Fit k-means centers with no empty clusters, sorted by ascending mean rating.

    Returns fewer than `n_segments` centers only if there are fewer distinct profiles. K-means runs
    on the distinct profiles, weighted by user count, since there are far fewer of them than users.
    """
    distinct_profiles, metrics = materialize_with_metrics(
        profiles.groupBy("profile").agg(count("*").alias("weight")), n=count("*")
    )
    if metrics["n"] <= n_segments:
        centers = [row.profile for row in distinct_profiles.collect()]
    else:
        kmeans = KMeans(
            k=n_segments, weightCol="weight", maxIter=30, tol=2e-3, seed=seed
        )
        model = kmeans.fit(
            distinct_profiles.withColumn("features", array_to_vector("profile"))
        )
        centers = [center.tolist() for center in model.clusterCenters()]
        centers = fill_empty_segments(distinct_profiles, centers, n_segments)
    return sorted(
        centers,
        key=lambda center: sum(star * share for star, share in enumerate(center)),
    )


def fill_empty_segments(
    profiles: DataFrame, centers: Sequence[Center], n_segments: int
) -> list[Center]:
    """Reseed missing or empty clusters in turn with the profile farthest from its nearest center."""
    while True:
        assignments = profiles.withColumn("nearest", _nearest_center(centers))
        used_segments, farthest_profile = assignments.agg(
            collect_set("nearest.segment"), max_by("profile", "nearest.distance")
        ).first()
        centers = [centers[segment] for segment in sorted(used_segments)]
        if len(centers) == n_segments:
            return centers
        centers.append(farthest_profile)


def assign_segments(profiles: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Assign each user a `segment`: the index of the center nearest to their profile."""
    segment = _nearest_center(centers)["segment"] if centers else lit(None).cast("int")
    return profiles.select("user_id", "n_ratings", segment.alias("segment"))


def _nearest_center(centers: Sequence[Center]) -> Column:
    """Return a struct of the squared `distance` and `segment` of a profile's nearest center."""

    def build_distance_struct(segment: int, center: Center) -> Column:
        diffs = [col("profile")[star] - share for star, share in enumerate(center)]
        distance = sum(diff * diff for diff in diffs)
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    return array_min(
        array(
            *(
                build_distance_struct(*indexed_center)
                for indexed_center in enumerate(centers)
            )
        )
    )
