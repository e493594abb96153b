"""Segment users by their visit, cart and purchase activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payloads import is_purchase
from tallyhouse.policy import ADD_TO_CART
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import USER_KEY, Table
from tallyhouse.sources.warehouse import Warehouse

SEGMENT_FEATURES = ("event_count", "active_days", "carts", "purchases")

SEGMENT_CENTERS = Table(
    "user_segment_centers",
    {
        "segment": "int",
        "users": "bigint",
        **{f"log_{name}": "double" for name in SEGMENT_FEATURES},
    },
    key=("segment",),
    derived=True,
)

# K-means can converge to a poor local minimum, so try several seeds and keep the lowest-cost fit.
_SEEDS = (1, 2, 3)


def segment_users(
    events: DataFrame, warehouse: Warehouse, num_segments: int = 5
) -> DataFrame:
    """Return each user's ``SEGMENT_FEATURES`` and k-means ``segment``.

    Segments are numbered from least to most active. Distances use log-transformed features.
    Each segment's center and size are saved to ``warehouse``.
    """
    scratch = ScratchDir(events.sparkSession)
    user_features = scratch.keep(
        events.groupBy(*USER_KEY).agg(
            F.count("*").alias("event_count"),
            F.count_distinct(F.to_date("event_time")).alias("active_days"),
            F.count_if(F.col("event_name") == ADD_TO_CART).alias("carts"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )
    # Many users have identical features, so fit on distinct points weighted by user count.
    points = scratch.keep(
        user_features.groupBy(*SEGMENT_FEATURES).count().orderBy(*SEGMENT_FEATURES)
    )
    segmented = user_features.withColumn(
        "segment", _nearest_center(_fit_centers(points, num_segments))
    )
    means = [F.avg(F.log1p(name)).alias(f"log_{name}") for name in SEGMENT_FEATURES]
    centers = segmented.groupBy("segment").agg(F.count("*").alias("users"), *means)
    warehouse.commit(replace={SEGMENT_CENTERS: centers})
    return segmented


def _fit_centers(points: DataFrame, num_segments: int) -> list[list[float]]:
    log_features = F.array(*map(F.log1p, SEGMENT_FEATURES))
    sample_points = sorted(
        point for (point,) in points.select(log_features).take(num_segments + 1)
    )
    if len(sample_points) <= num_segments:
        return sample_points or [[0.0] * len(SEGMENT_FEATURES)]
    vectors = points.withColumn("features", array_to_vector(log_features))

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=1e-3
        ).fit(vectors)
        return model.summary.trainingCost, sorted(
            c.tolist() for c in model.clusterCenters()
        )

    return min(run_concurrently(points.sparkSession, fit_kmeans, _SEEDS).values())[1]


def _nearest_center(centers: list[list[float]]) -> Column:
    def squared_distance(center: list[float]) -> Column:
        return sum(
            F.pow(F.log1p(name) - coord, 2)
            for name, coord in zip(SEGMENT_FEATURES, center, strict=True)
        )

    candidates = [
        F.struct(
            squared_distance(center).alias("distance"), F.lit(segment).alias("segment")
        )
        for segment, center in enumerate(centers)
    ]
    return F.array_min(F.array(*candidates))["segment"]
