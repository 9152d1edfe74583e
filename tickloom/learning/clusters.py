"""Cluster symbol-days by feed behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import extend, aliased_columns
from tickloom.sources.storage import checkpoint_dataframe

FEATURES = {
    "activity": "ln(record_count)",
    "price_range": "coalesce(try_divide(double(max_price - min_price), double(max_price)), 0)",
    "duplicate_share": "(record_count - unique_timestamps) / record_count",
}

_MAX_ITERATIONS = 200
_SEEDS = range(10)

# K-means samples its initial centroids per partition, so reproducible results require
# deterministic partitioning and row order.
_ROWS_PER_PARTITION = 200_000


def symbol_day_clusters(report: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster the quality report's rows by k-means on their standardized ``FEATURES``.

    ``distance`` is the Euclidean distance to the centroid, which measures how unusual a row is
    within its cluster.
    """
    features = checkpoint_dataframe(
        report.select("symbol", "date", *aliased_columns(**FEATURES))
    )
    num_partitions = features.count() // _ROWS_PER_PARTITION + 1
    repartitioned = features.repartition(num_partitions, "symbol").sortWithinPartitions(
        "symbol", "date"
    )
    points = _standardize(checkpoint_dataframe(repartitioned))
    assigned = _assign_clusters(points, num_clusters)

    axes = range(len(FEATURES))
    centroid = aliased_columns(
        centre=f"array({', '.join(f'avg(point[{axis}])' for axis in axes)})"
    )
    squared_distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in axes
    )
    # Small enough to broadcast: one row per cluster.
    centroids = F.broadcast(assigned.groupBy("cluster").agg(*centroid))
    return assigned.join(centroids, "cluster").selectExpr(
        *features.columns, "cluster", f"sqrt({squared_distance}) AS distance"
    )


def _standardize(features: DataFrame) -> DataFrame:
    """Add ``point``, the features scaled to zero mean and unit variance (0 if constant)."""
    stats = features.selectExpr(
        *(f"struct(min({f}) < max({f}), avg({f}), stddev_pop({f}))" for f in FEATURES)
    ).first()
    scaled = [
        f"({name} - {mean:.14e}D) / {stddev:.14e}D" if has_variance else "0D"
        for name, (has_variance, mean, stddev) in zip(FEATURES, stats)
    ]
    return extend(features, point=f"array({', '.join(scaled)})")


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column, ensuring that no cluster is empty.

    With at most ``num_clusters`` distinct points, each one gets its own cluster.
    """
    distinct = points.select("point").distinct().limit(num_clusters + 1).collect()
    if len(distinct) <= num_clusters:
        centroids = F.lit(sorted(row.point for row in distinct)).cast(
            "array<array<double>>"
        )
        return points.withColumn(
            "cluster", (F.array_position(centroids, points.point) - 1).cast("int")
        )
    vectors = points.withColumn("features", array_to_vector("point"))
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
        )
        model = kmeans.fit(vectors)
        if all(model.summary.clusterSizes):
            return model.transform(vectors)
    raise ArithmeticError(f"k-means found no {num_clusters} non-empty clusters")
