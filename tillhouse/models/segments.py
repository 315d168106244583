"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_all
from tillhouse.plans.order_lines import RETAIL_REGIONS
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.runtime import checkpoint_dataframe, map_concurrently

MEASURES = ("recency_days", "frequency", "monetary")

Point = Sequence[float]


def segment_customers(
    lines: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster each feed's customers into non-empty segments, numbered from least to most valuable.

    A feed with fewer than ``num_segments`` distinct feature vectors gets one segment per vector.
    """
    customers_df = checkpoint_dataframe(
        _with_scaled_features(compute_rfm_metrics(lines))
    )

    def segment_region(region: str) -> DataFrame:
        region_df = customers_df.filter(F.col("feed") == region)
        centroids = _fit_centroids(region_df.select("point"), num_segments, seed)
        return region_df.select(
            "feed",
            "customer_id",
            *MEASURES,
            (_nearest_centroid(centroids)["centre"] + 1).alias("segment")
        )

    return union_all(
        map_concurrently(lines.sparkSession, segment_region, RETAIL_REGIONS)
    )


def _with_scaled_features(customers_df: DataFrame) -> DataFrame:
    """Add the log-transformed measures, standardised within each feed to mean 0 and variance 1."""
    log_features = [F.log1p(name) for name in MEASURES]
    feed_stats_df = customers_df.groupBy("feed").agg(
        F.array(*map(F.avg, log_features)).alias("means"),
        F.array(
            *(
                F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
                for feature in log_features
            )
        ).alias("deviations"),
    )
    z_scores = (
        (feature - F.col("means")[axis]) / F.col("deviations")[axis]
        for axis, feature in enumerate(log_features)
    )
    feature_vector = F.array(*(F.coalesce(value, F.lit(0.0)) for value in z_scores))
    return customers_df.join(F.broadcast(feed_stats_df), "feed").select(
        *customers_df.columns, feature_vector.alias("point")
    )


def _fit_centroids(points_df: DataFrame, num_segments: int, seed: int) -> list[Point]:
    """Fit k-means centroids, reseeding each empty cluster with the point farthest from its nearest centroid."""
    if points_df.isEmpty():
        return [[0.0] * len(MEASURES)]
    # The default solver fails when all points are equal.
    model = KMeans(
        featuresCol="point",
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
    ).fit(points_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        centroids.sort(key=lambda centroid: centroid[1] + centroid[2] - centroid[0])
        clusters = (
            points_df.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.centre")
            .agg(F.max(F.struct("nearest.distance", "point")).alias("farthest"))
            .collect()
        )
        centroids = [
            centroids[index] for index in sorted(cluster.centre for cluster in clusters)
        ]
        farthest = max(cluster.farthest for cluster in clusters)
        if len(centroids) == num_segments or farthest.distance == 0:
            return centroids
        centroids.append(farthest.point)


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the squared ``distance`` and index (``centre``) of the centroid nearest to the ``point`` column."""

    def build_distance_struct(index: int, centroid: Point) -> Column:
        distance = sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        return F.struct(distance.alias("distance"), F.lit(index).alias("centre"))

    return F.array_min(
        F.array(
            *(
                build_distance_struct(index, centroid)
                for index, centroid in enumerate(centroids)
            )
        )
    )
