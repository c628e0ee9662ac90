"""Nearest-neighbor matching on body measurements, for cold-start users with no history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.fitting.bodies import filter_fully_measured
from hemwise.fitting.wearers import stated_size
from hemwise.functions.measures import all_of, is_measured
from hemwise.functions.text import first_letter
from hemwise.operators.neighbors import as_points, nearest
from hemwise.schemas import BODY_MEASURES

TORSO_MEASURES = ("chest", "waist", "hip")


def find_nearest_users(bodies: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest same-gender neighbors among fully measured users, on all measures."""
    points = as_points(
        filter_fully_measured(bodies), "user_id", [F.col("gender")], BODY_MEASURES
    )
    neighbors = nearest(points, k).select(
        "id", F.posexplode("matches").alias("place", "match")
    )
    return neighbors.select(
        F.col("id").alias("user_id"),
        (F.col("place") + 1).alias("rank_no"),
        F.col("match.id").alias("neighbor_id"),
        F.col("match.distance").alias("distance_cm"),
    )


def predict_top_size(bodies: DataFrame, wearers: DataFrame, k: int = 5) -> DataFrame:
    """Predict each user's top size as the most common among the ``k`` nearest known wearers.

    Distance is based on chest, waist and hip. Ties go to the size with the nearest neighbor.
    """
    has_torso_measures = all_of(
        is_measured(F.col(measure)) for measure in TORSO_MEASURES
    )
    labeled_wearers = wearers.where(has_torso_measures).dropna(
        subset=["sex", "top_size"]
    )
    labeled_wearers = labeled_wearers.withColumn("top_size", stated_size("top_size"))
    neighbors = nearest(
        as_points(
            bodies.where(has_torso_measures),
            "user_id",
            [first_letter("gender")],
            TORSO_MEASURES,
        ),
        k,
        as_points(
            labeled_wearers,
            "wearer_id",
            [F.col("sex")],
            TORSO_MEASURES,
            label="top_size",
        ),
    )
    neighbor_sizes = F.col("matches.label")

    def count_votes(size: Column, index: Column) -> Column:
        votes = F.size(neighbor_sizes) - F.size(F.array_remove(neighbor_sizes, size))
        return F.struct(
            votes.alias("votes"), (-index).alias("nearness"), size.alias("top_size")
        )

    matched_users = neighbors.where(F.size("matches") > 0)
    return matched_users.withColumn(
        "winner", F.array_max(F.transform(neighbor_sizes, count_votes))
    ).select(
        F.col("id").alias("user_id"),
        "winner.top_size",
        "winner.votes",
        F.get("matches.distance", 0).alias("nearest_cm"),
    )
