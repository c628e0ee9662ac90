"""Lloyd's k-means with explicit initial centroids, fitted for a few groups at once.

MLlib's k-means does not accept initial centroids and fits one group at a time. Here each iteration
is a single aggregation over all groups, and only per-cluster aggregates are collected.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.operators.reshape import select_with_pushdown_barrier

Point = tuple[float, ...]
Centroids = Mapping[str, Sequence[Point]]


class Cluster(NamedTuple):
    """A centroid (``centre``) with the count and ``mean`` of the points assigned to it."""

    centre: Point
    size: int
    mean: Point


Clusters = dict[str, list[Cluster]]


@dataclass(frozen=True)
class GroupedKMeans:
    """Clusters the rows of each ``group`` on the feature columns ``axes``, which must be finite.

    The fit converges when, in every group, at most ``unsettled_share`` of the points are closer to
    another cluster's mean than to their own. An empty cluster is reseeded with the point farthest
    from its centroid, provided some cluster contains distinct points. Failing to converge within
    ``max_passes`` iterations raises ``RuntimeError``.
    """

    group: str
    axes: Sequence[str]
    unsettled_share: float
    max_passes: int = 100

    def fit(self, points: DataFrame, initial_centroids: Centroids) -> Clusters:
        """Fit each group's clusters. Materialize ``points`` first, as every iteration scans it."""
        clusters, _ = self._assign(points, initial_centroids, initial_centroids)
        for _ in range(self.max_passes):
            centroids = self._refilled_means(points, clusters)
            next_clusters, reassign_rate = self._assign(
                points, _get_centroids(clusters), centroids
            )
            if (
                centroids == _get_means(clusters)
                and reassign_rate <= self.unsettled_share
            ):
                return clusters
            clusters = next_clusters
        raise RuntimeError(f"The clusters did not settle in {self.max_passes} passes.")

    def predict(self, points: DataFrame, clusters: Clusters) -> DataFrame:
        """Add the ``index`` of each row's nearest cluster within its group."""
        assigned = self._with_nearest(points, _get_centroids(clusters), "nearest")
        return select_with_pushdown_barrier(
            assigned, points.columns, index=F.col("nearest")
        )

    def _with_nearest(
        self, points: DataFrame, centroids: Centroids, output_col: str
    ) -> DataFrame:
        """Add squared distances to the centroids (``squares``) and the first minimum's index."""

        def squared_distance(centroid: Point) -> Column:
            terms = zip(self.axes, centroid, strict=True)
            return F.expr(
                " + ".join(f"pow({axis} - {coord!r}D, 2)" for axis, coord in terms)
            )

        group_distances = (
            F.when(
                F.col(self.group) == group,
                F.array(*map(squared_distance, centroids[group])),
            )
            for group in centroids
        )
        df = points.withColumn("squares", F.coalesce(*group_distances, F.lit([0.0])))
        return df.withColumn(
            output_col, F.array_position("squares", F.array_min("squares")) - 1
        )

    def _assign(
        self, points: DataFrame, prev_centroids: Centroids, centroids: Centroids
    ) -> tuple[Clusters, float]:
        """Return the clusters for ``centroids`` and the highest reassignment rate of any group."""
        cluster_stats = (
            self._with_nearest(
                self._with_nearest(points, prev_centroids, "before"), centroids, "now"
            )
            .groupBy(self.group, "now")
            .agg(
                F.count("*"),
                F.count_if(F.col("before") != F.col("now")),
                *map(F.avg, self.axes),
            )
        )
        clusters = {
            group: [Cluster(c, 0, c) for c in centroids[group]] for group in centroids
        }
        sizes, reassigned = Counter(), Counter()
        for group, index, size, num_reassigned, *mean in cluster_stats.collect():
            clusters[group][index] = Cluster(centroids[group][index], size, tuple(mean))
            sizes[group] += size
            reassigned[group] += num_reassigned
        return clusters, max(
            (reassigned[group] / sizes[group] for group in sizes), default=0.0
        )

    def _refilled_means(self, points: DataFrame, clusters: Clusters) -> Centroids:
        """Return the cluster means, reseeding at most one empty cluster per group.

        The seed is the point farthest from its centroid among clusters with distinct points.
        """
        centroids = _get_means(clusters)
        point = F.struct(*self.axes)
        sizes = {
            group: [c.size for c in members] for group, members in clusters.items()
        }
        if groups_to_reseed := [group for group in sizes if 0 in sizes[group]]:
            outliers = (
                self._with_nearest(points, _get_centroids(clusters), "index")
                .where(F.col(self.group).isin(groups_to_reseed))
                .groupBy(self.group, "index")
                .agg(
                    (F.min(point) < F.max(point)).alias("is_mixed"),
                    F.max(F.struct(F.array_min("squares"), *self.axes)).alias(
                        "farthest"
                    ),
                )
                .where("is_mixed")
                .groupBy(self.group)
                .agg(F.max("farthest"))
            )
            for group, (_, *outlier) in outliers.collect():
                centroids[group][sizes[group].index(0)] = tuple(outlier)
        return centroids


def _get_centroids(clusters: Clusters) -> Centroids:
    return {
        group: [cluster.centre for cluster in members]
        for group, members in clusters.items()
    }


def _get_means(clusters: Clusters) -> dict[str, list[Point]]:
    return {
        group: [cluster.mean for cluster in members]
        for group, members in clusters.items()
    }
