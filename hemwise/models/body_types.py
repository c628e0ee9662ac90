"""Cluster users' body measurements to derive body types and chest sizes for the population."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.fitting.bodies import filter_fully_measured
from hemwise.functions.measures import sum_columns, count_true
from hemwise.operators.breaks import cluster_values
from hemwise.operators.joins import lookup
from hemwise.operators.kmeans import Centroids, Clusters, GroupedKMeans
from hemwise.schemas import BODY_MEASURES
from hemwise.sources.scratch import materialize
from hemwise.sources.tables import create_local_df

INITIAL_SIZES_CM = (85.0, 90.0, 95.0, 100.0, 105.0, 110.0)
PLAUSIBLE_CHEST_CM = (60.0, 150.0)
MAX_REASSIGNED_FRACTION = 0.02

_WAIST_INDEX = BODY_MEASURES.index("waist")


def cluster_shapes(
    bodies: DataFrame, num_clusters: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Cluster fully measured users by gender; return assignments and each type's mean proportions.

    Body types are numbered from 1 by waist proportion. K-means is initialized from equal-sized
    waist-proportion buckets, so the result is at least as good as that baseline.
    """
    total = sum_columns(F.col(measure) for measure in BODY_MEASURES)
    proportions = ((F.col(measure) / total).alias(measure) for measure in BODY_MEASURES)
    points = materialize(
        filter_fully_measured(bodies).select("user_id", "gender", *proportions)
    )
    kmeans = GroupedKMeans("gender", BODY_MEASURES, MAX_REASSIGNED_FRACTION)
    clusters = kmeans.fit(points, _init_centroids_by_waist(points, num_clusters))
    body_types = _number_body_types(bodies.sparkSession, clusters)
    assignments = lookup(
        kmeans.predict(points, clusters), body_types, ["gender", "index"]
    )
    return assignments.select("user_id", "gender", "cluster_no"), body_types.drop(
        "index"
    )


def design_size_breaks(
    bodies: DataFrame, initial_sizes_cm: Sequence[float] = INITIAL_SIZES_CM
) -> DataFrame:
    """Compute chest sizes per gender by running one-dimensional k-means to convergence."""
    plausible = bodies.where(F.col("chest").between(*PLAUSIBLE_CHEST_CM))
    chests = plausible.select(
        F.col("gender").alias("group"), F.col("chest").alias("value")
    )
    sizes = [
        (gender, size_no, *size)
        for gender, breaks in cluster_values(
            chests, initial_sizes_cm, PLAUSIBLE_CHEST_CM
        ).items()
        for size_no, size in enumerate(breaks, 1)
    ]
    schema = "gender string, size_no int, chest_cm double, user_count bigint"
    return create_local_df(bodies.sparkSession, sizes, schema)


def _init_centroids_by_waist(points: DataFrame, num_clusters: int) -> Centroids:
    """Return waist-proportion quantile bucket means, repeated if fewer than ``num_clusters``."""
    quantiles = points.groupBy("gender").agg(
        F.percentile_approx(
            "waist", [i / num_clusters for i in range(1, num_clusters)]
        ).alias("cuts")
    )
    bucket = count_true(
        F.col("cuts")[i] < F.col("waist") for i in range(num_clusters - 1)
    )
    bucket_means = (
        lookup(points, quantiles, ["gender"])
        .groupBy("gender", bucket)
        .avg(*BODY_MEASURES)
    )
    means = defaultdict(list)
    for gender, _, *centroid in sorted(bucket_means.collect()):
        means[gender].append(tuple(centroid))
    return {
        gender: (centroids * num_clusters)[:num_clusters]
        for gender, centroids in means.items()
    }


def _number_body_types(spark: SparkSession, clusters: Clusters) -> DataFrame:
    """Return the non-empty clusters, each with its ``index`` and its rank by waist proportion."""
    body_types = []
    for gender, gender_clusters in clusters.items():
        by_waist = sorted(
            (cluster.mean[_WAIST_INDEX], i)
            for i, cluster in enumerate(gender_clusters)
            if cluster.size
        )
        for cluster_no, (_, index) in enumerate(by_waist, 1):
            body_types.append(
                (
                    gender,
                    index,
                    cluster_no,
                    gender_clusters[index].size,
                    *gender_clusters[index].mean,
                )
            )
    measure_fields = ", ".join(f"{measure} double" for measure in BODY_MEASURES)
    schema = f"gender string, index bigint, cluster_no int, user_count bigint, {measure_fields}"
    return create_local_df(spark, body_types, schema)
