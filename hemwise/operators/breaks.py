"""Exact one-dimensional k-means for values within known bounds.

In one dimension, every cluster is an interval. Spark pre-aggregates the values into a fixed number
of narrow bins, and each iteration assigns whole bins. Only bins that span a cluster boundary are
re-aggregated, so fixed-precision values need just one scan across all iterations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.sources.scratch import materialize

BINS = 10_000


class Break(NamedTuple):
    """A cluster's centroid and the number of values assigned to it."""

    centre: float
    size: int


def cluster_values(
    rows: DataFrame,
    start: Sequence[float],
    bounds: tuple[float, float],
    max_passes: int = 100,
) -> dict[str, list[Break]]:
    """Cluster the ``value`` column per ``group``, which should have low cardinality.

    ``start`` holds the initial centroids in ascending order. Each iteration assigns every value to
    the nearest centroid (the lower on a tie), then updates each non-empty cluster's centroid to
    the mean of its values.
    """
    counts = rows.groupBy("group", "value").agg(F.count("*").alias("times"))
    bin_index = F.width_bucket("value", *map(F.lit, bounds), BINS)
    counts = materialize(counts.withColumn("bin", bin_index))
    return {
        group: _iterate_until_converged(
            counts.where(F.col("group") == group), bins, start, max_passes
        )
        for group, bins in _aggregate_counts(counts, "group", "bin").groupby("group")
    }


def _iterate_until_converged(
    counts: DataFrame, bins: pd.DataFrame, start: Sequence[float], max_passes: int
) -> list[Break]:
    centroids, sizes = np.array(start, float), None
    for _ in range(max_passes):
        spans_boundary = _nearest_centroid_indices(
            bins["low"], centroids
        ) != _nearest_centroid_indices(bins["high"], centroids)
        segments = bins[~spans_boundary]
        if spans_boundary.any():
            boundary_counts = counts.where(
                F.col("bin").isin(bins["bin"][spans_boundary].tolist())
            )
            segments = pd.concat(
                [
                    segments,
                    _aggregate_counts(
                        boundary_counts, "bin", _nearest_centroid_column(centroids)
                    ),
                ]
            )
        assignments = _nearest_centroid_indices(segments["low"], centroids)
        prev_sizes = sizes
        sizes = np.bincount(assignments, segments["times"], len(centroids))
        # Converged: clusters are intervals, so unchanged sizes imply unchanged assignments.
        if np.array_equal(sizes, prev_sizes):
            break
        totals = np.bincount(assignments, segments["total"], len(centroids))
        centroids = np.where(sizes > 0, totals / np.maximum(sizes, 1), centroids)
    return [
        Break(float(centroid), int(size))
        for centroid, size in zip(centroids, sizes, strict=True)
    ]


def _aggregate_counts(counts: DataFrame, *keys: Column | str) -> pd.DataFrame:
    aggregated = counts.groupBy(*keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("times").alias("times"),
        F.sum(F.col("value") * F.col("times")).alias("total"),
    )
    return aggregated.toPandas().sort_values("low")


def _nearest_centroid_indices(values: pd.Series, centroids: np.ndarray) -> np.ndarray:
    return np.abs(values.to_numpy()[:, None] - centroids).argmin(axis=1)


def _nearest_centroid_column(centroids: np.ndarray) -> Column:
    distances = F.array(
        *(F.abs(F.col("value") - centroid) for centroid in centroids.tolist())
    )
    return F.array_position(distances, F.array_min(distances)).alias("cluster")
