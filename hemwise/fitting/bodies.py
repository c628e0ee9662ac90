"""User body measurements and their summary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.crawl import to_shape_ratios
from hemwise.catalog.feed import GARMENT_KEY
from hemwise.functions.measures import all_of, floor_to_bin, is_measured
from hemwise.operators.joins import lookup
from hemwise.operators.ranking import first_row_per_group
from hemwise.operators.reshape import unpivot_measures
from hemwise.operators.running import (
    materialize_with_hot_keys,
    sum_before,
    with_running_aggregates,
)
from hemwise.schemas import BODY_MEASURES, GENDERS, USER_MEASURES
from hemwise.sources.scratch import materialize

YOUNGEST_ADULT, OLDEST_ADULT = 19, 59
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def filter_adults(users: DataFrame) -> DataFrame:
    """Return users older than 18 and younger than 60."""
    return users.where(F.col("age").between(YOUNGEST_ADULT, OLDEST_ADULT))


def join_user_measurements(users: DataFrame, user_sizes: DataFrame) -> DataFrame:
    """Return all measurement records of the given users, with their gender and age."""
    measurements = lookup(user_sizes, users, ["user_id"])
    return measurements.select("measure_id", "user_id", *USER_MEASURES, "gender", "age")


def get_latest_measurements(users: DataFrame, user_sizes: DataFrame) -> DataFrame:
    """Return each male or female user's latest measurement record, without forward-filling."""
    latest_first = [F.desc("measured_at"), F.desc("measure_id")]
    return (
        first_row_per_group(user_sizes, ["user_id"], latest_first)
        .join(users.where(F.col("gender").isin(*GENDERS)), "user_id")
        .withColumnsRenamed(dict(zip(USER_MEASURES, BODY_MEASURES)))
        .select("user_id", "gender", "age", *BODY_MEASURES)
    )


def filter_fully_measured(bodies: DataFrame) -> DataFrame:
    """Return the rows that have all five body measures."""
    return bodies.where(
        all_of(is_measured(F.col(measure)) for measure in BODY_MEASURES)
    )


def profile_by_age(bodies: DataFrame) -> DataFrame:
    """Compute each measure's count, mean and standard deviation per gender and 10-year age band."""
    age_band = floor_to_bin(F.col("age"), 10).cast("int").alias("age_band")
    return (
        unpivot_measures(bodies, ["gender", age_band], BODY_MEASURES)
        .groupBy("gender", "age_band", "measure")
        .agg(
            F.count("*").alias("user_count"),
            F.avg("value").alias("mean_cm"),
            F.stddev_samp("value").alias("sd_cm"),
        )
    )


def compute_body_percentiles(bodies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate each measure's percentiles per gender, with a rank error of 1 / accuracy."""
    estimates = F.percentile_approx("value", list(PERCENTILES.values()), accuracy)
    return (
        unpivot_measures(bodies, ["gender"], BODY_MEASURES)
        .groupBy("gender", "measure")
        .agg(
            F.count("*").alias("user_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def match_shapes(bodies: DataFrame, products: DataFrame) -> DataFrame:
    """Count the users and matching products per gender and body shape."""
    shape_keys = ["gender", *BODY_MEASURES]
    flat_measures = filter_fully_measured(bodies).withColumn(
        "shoulder", F.col("shoulder") / 2
    )
    user_counts = (
        to_shape_ratios(flat_measures)
        .groupBy(*shape_keys)
        .agg(F.count("*").alias("user_count"))
    )
    product_counts = products.groupBy(*shape_keys).agg(F.count("*").alias("products"))
    return user_counts.join(product_counts, shape_keys, "left").fillna({"products": 0})


def compute_chest_coverage(
    garments: DataFrame,
    bodies: DataFrame,
    min_ease_cm: float = 4.0,
    max_ease_cm: float = 16.0,
) -> DataFrame:
    """Compute the count and share of same-gender users that each garment fits at the chest.

    A sweep line avoids a range join: user chest values are sorted together with the endpoints of
    each garment's fit range. A range's user count is the difference of its endpoints' running counts.
    """
    has_chest = is_measured(F.col("chest"))
    join_keys = ["gender", "chest"]
    garment_chests = materialize(
        garments.where(has_chest).select(*GARMENT_KEY, *join_keys)
    )
    user_counts = (
        bodies.where(has_chest)
        .groupBy("gender", F.col("chest").alias("at"))
        .agg(F.lit(0).alias("side"), F.count("*").alias("users"))
    )
    # On ties, `side` sorts users between the lower and upper endpoints, making the range inclusive.
    bounds = [
        F.struct((F.col("chest") - ease).alias("at"), F.lit(side).alias("side"))
        for ease, side in ((max_ease_cm, -1), (min_ease_cm, 1))
    ]
    endpoints = (
        garment_chests.select(*join_keys)
        .distinct()
        .select(*join_keys, F.inline(F.array(*bounds)))
    )
    events = endpoints.unionByName(user_counts, allowMissingColumns=True)
    materialized_events, hot_keys = materialize_with_hot_keys(events, ["gender"])
    running_aggs = {"below": sum_before(F.col("users"))}
    gender_totals = materialized_events.groupBy("gender").agg(
        F.sum("users").alias("audience")
    )
    fit_counts = (
        with_running_aggregates(
            materialized_events, ["gender"], ["at", "side"], running_aggs, hot_keys
        )
        .where(F.col("side") != 0)
        .groupBy(*join_keys)
        .agg(F.sum(F.col("side") * F.col("below")).alias("fitting_users"))
    )
    share = F.try_divide("fitting_users", "audience").alias("fitting_share")
    coverage = lookup(
        garment_chests, lookup(fit_counts, gender_totals, ["gender"]), join_keys
    )
    return coverage.select(*GARMENT_KEY, "fitting_users", share)
