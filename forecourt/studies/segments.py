"""Segmentation of municipal markets for like-for-like comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
    xxhash64,
)

from forecourt.runtime import scratch

FEATURES = ("log_volume", "relative_price", "relative_spread")
POINTS_PER_TASK = 250_000


def market_segments(
    municipal_mart: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster publishable markets with k-means on standardized size, relative price and price dispersion.

    Segments are numbered in ascending order of market size.
    """
    markets = scratch.materialize(
        municipal_mart.filter("publishable").selectExpr(
            "code",
            "state",
            "product",
            "year",
            "log1p(volume_litres) AS log_volume",
            "relative_price",
            "least(mean_spread / median_price, 1D) AS relative_spread",
        )
    )
    row_count, *feature_stats = markets.agg(
        count("*"), *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if not row_count:
        return markets.withColumn("segment", lit(0))

    # Seeded initialization depends on the exact points and their order. To keep it deterministic, round the means
    # and standard deviations to remove summation-order noise, and partition and sort the points by value only.
    standardized = array(
        *(
            (
                (col(name) - float(f"{mean:.9g}")) / float(f"{stddev:.9g}")
                if stddev
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        )
    )
    points = (
        markets.groupBy(*FEATURES)
        .count()
        .repartition(1 + row_count // POINTS_PER_TASK, xxhash64(*FEATURES))
        .sortWithinPartitions(*FEATURES)
        .select(array_to_vector(standardized).alias("features"), "count")
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        maxIter=100,
        tol=0.005,
        solver="row",
    ).fit(points)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = array(
        *(
            sum(
                (standardized[axis] - value) ** 2 for axis, value in enumerate(centroid)
            )
            for centroid in centroids
        )
    )
    nearest_segment = expr("int(array_position(distances, array_min(distances))) - 1")
    return markets.withColumn("distances", distances).select(
        *markets.columns, nearest_segment.alias("segment")
    )
