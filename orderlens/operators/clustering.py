"""K-means clustering of buyers, initialised from the rule-based RFM segments.

This initialisation makes the result reproducible, with a squared error no higher than that of the segments, since
every k-means iteration reduces it. MLlib's DataFrame k-means does not accept initial centroids, so each iteration
is implemented as an aggregation: a single scan that collects only the cluster means.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr, lit, struct

from orderlens.operators.marts import RFM_SEGMENTS
from orderlens.session import materialize

NUM_CLUSTERS = len(RFM_SEGMENTS)
FEATURES = {
    "recency": "double(recency_days)",
    "frequency": "ln(order_cnt)",
    "spend": "log1p(greatest(monetary, 0))",
}

# Warm-start grid: cells are 0.25 standard deviations wide, with 16 on either side of the mean. Outliers
# are clamped to the outermost cells, so there are at most 33 ** 3 cells per segment.
CELL_WIDTH = 0.25
CELLS_PER_SIDE = 16

Centroids = list[tuple[float, ...]]


def buyer_clusters(
    rfm: DataFrame, tolerance: float = 0.01, max_steps: int = 100
) -> DataFrame:
    """Assign each buyer with a non-null recency to one of eight clusters, returned alongside their RFM segment.

    Stops once another iteration would reassign at most a ``tolerance`` fraction of the buyers, or with a warning
    after ``max_steps`` iterations.
    """
    points = _standardise_features(rfm.filter("recency_days IS NOT NULL"))
    centroids = _warm_start(points, max_steps)
    cluster = (
        _nearest_centroid(_k_means(points, centroids, tolerance, max_steps))
        if centroids
        else lit(0)
    )
    return points.select("customer_unique_id", "rfm_segment", cluster.alias("cluster"))


def _standardise_features(buyers: DataFrame) -> DataFrame:
    """Scale the features to zero mean and unit variance. Constant features are set to 0."""
    features = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    unscaled = buyers.selectExpr("customer_unique_id", "rfm_segment", *features)
    moments = unscaled.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    scaled = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    }
    return materialize(unscaled.withColumns(scaled))


def _warm_start(points: DataFrame, n_steps: int) -> Centroids:
    """Refine the segment means by running k-means on a histogram of the buyers, which avoids most full scans."""
    cell_coords = (
        expr(
            f"least(greatest(floor({name} / {CELL_WIDTH}), -{CELLS_PER_SIDE}), {CELLS_PER_SIDE})"
        )
        for name in FEATURES
    )
    grid = points.groupBy("rfm_segment", *cell_coords).agg(
        _mean_point(), count("*").alias("size")
    )
    cells = sorted(grid.select("rfm_segment", "mean", "size").collect())
    if not cells:
        return []
    labels, cell_means, sizes = map(np.array, zip(*cells, strict=True))
    for _ in range(n_steps):
        cluster_masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [
                np.average(cell_means[mask], axis=0, weights=sizes[mask])
                for mask in cluster_masks
            ]
        )
        labels = np.square(cell_means[:, None] - centroids).sum(axis=2).argmin(axis=1)
    return list(map(tuple, centroids.tolist()))


def _k_means(
    points: DataFrame, centroids: Centroids, tolerance: float, max_steps: int
) -> Centroids:
    """Run k-means over all buyers. Each iteration also counts the buyers reassigned by the previous one."""
    prev_centroids = None
    for _ in range(max_steps):
        reseeded = _seed_missing_centroids(points, centroids)
        if reseeded != centroids:
            prev_centroids, centroids = None, reseeded
        is_reassigned = (
            col("cluster") != _nearest_centroid(prev_centroids)
            if prev_centroids
            else lit(True)
        )
        clusters = sorted(
            points.withColumn("cluster", _nearest_centroid(centroids))
            .groupBy("cluster")
            .agg(
                _mean_point(),
                count("*").alias("size"),
                count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        if prev_centroids and sum(row.moved for row in clusters) <= tolerance * sum(
            row.size for row in clusters
        ):
            return prev_centroids
        prev_centroids = centroids
        centroids = [tuple(row.mean) for row in clusters]
    warnings.warn(
        f"the buyer clusters have not settled after {max_steps} steps",
        RuntimeWarning,
        stacklevel=3,
    )
    return centroids


def _seed_missing_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Seed each missing cluster at the point farthest from its nearest centroid, while distinct points remain."""
    while len(centroids) < NUM_CLUSTERS:
        squared_error = expr(f"array_min({_squared_distances_sql(centroids)})")
        max_error, *farthest_point = points.agg(
            F.max(struct(squared_error, *FEATURES))
        ).first()[0]
        if max_error < 1e-18:
            break
        centroids = [*centroids, tuple(farthest_point)]
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances_sql(centroids)
    return expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _squared_distances_sql(centroids: Centroids) -> str:
    """Build a SQL array expression of a row's squared distance to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(FEATURES, centroid, strict=True)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _mean_point() -> Column:
    return array(*map(avg, FEATURES)).alias("mean")
