"""Measurement-based size recommendations that need no purchase history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.fitting.purchases import with_garment
from hemwise.fitting.requests import is_fitting_purchase, with_body_as_of_request
from hemwise.functions.measures import measured, to_body_scale
from hemwise.functions.size_choice import (
    select_best_size,
    non_null_bitmask,
    score_sizes,
    build_size_offer,
)
from hemwise.operators.joins import lookup
from hemwise.operators.reshape import pivot_measures
from hemwise.schemas import BODY_MEASURES

REQUEST_COLUMNS = ("request_id", "user_id", "product_id", "requested_at")
RECOMMENDATION_COLUMNS = ("outcome", "size_label", "score")
TARGET_BODY_COLUMNS = ("product_id", "size_label", "category", "gender", *BODY_MEASURES)


def build_size_offers(garments: DataFrame, profile: DataFrame) -> DataFrame:
    """Collect each product's sizes with their target body: garment measures minus mean ease."""
    join_keys = ["category", "gender"]
    ease = pivot_measures(profile, join_keys, F.col("mean_ease"), BODY_MEASURES, "ease")
    target_body = {
        measure: to_body_scale(measure, measured(F.col(measure)))
        - F.col(f"ease.{measure}")
        for measure in BODY_MEASURES
    }
    return (
        lookup(
            garments.dropna(subset=["product_id", "size_label"]),
            ease,
            join_keys,
            "left",
        )
        .groupBy("product_id")
        .agg(
            F.collect_list(build_size_offer(F.col("size_label"), target_body)).alias(
                "offers"
            )
        )
    )


def recommend_sizes(
    requests: DataFrame, user_sizes: DataFrame, offers: DataFrame
) -> DataFrame:
    """Recommend the size whose target body is closest to the user's, per deduplicated request.

    ``score`` is the mean absolute error in centimetres. If there is no recommendation,
    ``outcome`` gives the reason: ``no_body``, ``no_product`` or ``no_measure``.
    """
    body = {measure: F.col(f"body.{measure}") for measure in BODY_MEASURES}
    outcome = (
        F.when(F.col("body").isNull(), "no_body")
        .when(F.col("offers").isNull(), "no_product")
        .when(F.col("best").isNull(), "no_measure")
        .otherwise("ok")
    )
    return (
        lookup(
            with_body_as_of_request(requests, user_sizes),
            offers,
            ["product_id"],
            "left",
        )
        .withColumn("known", non_null_bitmask(list(body.values())))
        .withColumn(
            "scored", score_sizes(F.col("offers"), body, F.col("known"), mean=True)
        )
        .withColumn("best", select_best_size(F.col("scored")))
        .select(
            *requests.columns, outcome.alias("outcome"), "best.size_label", "best.score"
        )
    )


def compute_hit_rates(
    requests: DataFrame, user_sizes: DataFrame, garments: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compute how often the recommendation matches the size reported as fitting, per category."""
    recommendations = recommend_sizes(
        requests.where(is_fitting_purchase()), user_sizes, offers
    )
    return (
        with_garment(recommendations, garments)
        .groupBy("category")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("outcome") == "ok").alias("answered"),
            F.count_if(F.col("size_label") == F.col("bought_size")).alias("hits"),
        )
        .withColumn("hit_rate", F.try_divide("hits", "answered"))
    )
