"""Ease statistics: how much larger a correctly sized garment is than the wearer's body.

All statistics are over *pairs*: a garment with a category and a known wearer of the same sex and
size, for a measure that both have. Within a size the pairs form a Cartesian product, so means and
variances can be derived by pre-aggregating each side. Percentiles and counts of tight pairs cannot,
so they join each garment value to every distinct wearer value for that size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemwise.fitting.wearers import SIZE_KEY, explode_wearer_sizes
from hemwise.functions.measures import to_body_scale, snap_to_zero
from hemwise.functions.text import first_letter
from hemwise.operators.joins import join_panel, lookup
from hemwise.operators.quantiles import quantiles
from hemwise.operators.reshape import unpivot_measures
from hemwise.schemas import BODY_MEASURES

PROFILE_KEY = ("category", "gender", "measure")

_PAIR_KEY = (*SIZE_KEY, "measure")


def fit_ease_profile(garments: DataFrame, wearers: DataFrame) -> DataFrame:
    """Compute the pair count and the mean and standard deviation of ease per profile key."""
    garment_moments = (
        unpivot_garment_measures(garments)
        .groupBy("category", "gender", *_PAIR_KEY)
        .agg(*_moment_aggregates("garment"))
    )
    # Garment and wearer values are independent within a size, so their variances add.
    size_stats = lookup(
        garment_moments, _aggregate_wearer_moments(wearers), _PAIR_KEY
    ).select(
        *PROFILE_KEY,
        (F.col("garments") * F.col("wearers")).alias("pairs"),
        (F.col("garment_mean") - F.col("wearer_mean")).alias("ease"),
        (F.col("garment_variance") + F.col("wearer_variance")).alias("variance"),
    )
    pair_count = F.col("pairs")
    ease = F.col("ease")
    window = Window.partitionBy(*PROFILE_KEY)
    mean_ease = F.sum(pair_count * ease).over(window) / F.sum(pair_count).over(window)
    sum_of_squares = F.sum(
        pair_count * (F.col("variance") + (ease - F.col("mean_ease")) ** 2)
    )
    return (
        size_stats.withColumn("mean_ease", mean_ease)
        .groupBy(*PROFILE_KEY)
        .agg(
            F.sum(pair_count).alias("pairs"),
            F.max("mean_ease").alias("mean_ease"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(pair_count) - 1)).alias(
                "sd_ease"
            ),
        )
    )


def compute_ease_percentiles(garments: DataFrame, wearers: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th ease percentiles per profile key, without interpolation."""
    value_counts = (
        unpivot_garment_measures(garments)
        .groupBy("category", "gender", *_PAIR_KEY, "value")
        .agg(F.count("*").alias("garments"))
    )
    ease_values = join_panel(
        value_counts, _count_wearers_by_value(wearers), _PAIR_KEY
    ).withColumn("value", F.col("value") - F.col("wearer_cm"))
    return quantiles(
        ease_values,
        PROFILE_KEY,
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
        weight=F.col("garments") * F.col("wearers"),
        interpolate=False,
    ).withColumnRenamed("count", "pairs")


def summarize_product_fit(garments: DataFrame, wearers: DataFrame) -> DataFrame:
    """Compute mean errors and counts of pairs, sizes and tight pairs per product and measure."""
    error = F.col("value") - F.col("wearer_cm")
    weight = F.col("wearers")
    return (
        join_panel(
            unpivot_garment_measures(garments, ["product_id"]),
            _count_wearers_by_value(wearers),
            _PAIR_KEY,
        )
        .groupBy("product_id", "measure")
        .agg(
            F.sum(weight).alias("pairs"),
            F.count_distinct("size_label").alias("size_count"),
            (F.sum(weight * error) / F.sum(weight)).alias("mean_error"),
            (F.sum(weight * F.abs(error)) / F.sum(weight)).alias("mean_abs_error"),
            F.sum(F.when(error < 0, weight).otherwise(0)).alias("tight_pairs"),
        )
    )


def compute_brand_bias(
    garments: DataFrame, wearers: DataFrame, profile: DataFrame
) -> DataFrame:
    """Compute the mean amount by which ease exceeds the ``profile`` ease, per brand and measure."""
    brand_values = unpivot_garment_measures(
        garments.where(F.col("brand").isNotNull()), ["brand", "product_id"]
    )
    joined = with_wearer_means(brand_values, wearers)
    deviation = F.col("value") - F.col("wearer_mean") - F.col("mean_ease")
    weight = F.col("wearers")
    return (
        lookup(joined, profile, PROFILE_KEY)
        .groupBy("brand", "measure")
        .agg(
            F.sum(weight).alias("pairs"),
            F.count_distinct("product_id").alias("products"),
            snap_to_zero(F.sum(weight * deviation) / F.sum(weight), 1e-9).alias(
                "bias_cm"
            ),
        )
    )


def unpivot_garment_measures(
    garments: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot garments with a category to one row per ``measure``, with a body-scale ``value``."""
    return unpivot_measures(
        garments.where(F.col("category").isNotNull()).withColumn(
            "sex", first_letter("gender")
        ),
        [*id_columns, "category", "gender", *SIZE_KEY],
        {measure: to_body_scale(measure, F.col(measure)) for measure in BODY_MEASURES},
    )


def with_wearer_means(garment_values: DataFrame, wearers: DataFrame) -> DataFrame:
    """Inner join ``wearers`` and ``wearer_mean`` onto :func:`unpivot_garment_measures` rows."""
    return join_panel(garment_values, _aggregate_wearer_moments(wearers), _PAIR_KEY)


def _unpivot_wearer_measures(wearers: DataFrame) -> DataFrame:
    bodies = explode_wearer_sizes(wearers).select(*SIZE_KEY, "body.*")
    return unpivot_measures(bodies, SIZE_KEY, BODY_MEASURES)


def _count_wearers_by_value(wearers: DataFrame) -> DataFrame:
    values = _unpivot_wearer_measures(wearers).withColumnRenamed("value", "wearer_cm")
    return values.groupBy(*_PAIR_KEY, "wearer_cm").agg(F.count("*").alias("wearers"))


def _aggregate_wearer_moments(wearers: DataFrame) -> DataFrame:
    return (
        _unpivot_wearer_measures(wearers)
        .groupBy(*_PAIR_KEY)
        .agg(*_moment_aggregates("wearer"))
    )


def _moment_aggregates(prefix: str) -> list[Column]:
    return [
        F.count("*").alias(f"{prefix}s"),
        F.avg("value").alias(f"{prefix}_mean"),
        F.var_pop("value").alias(f"{prefix}_variance"),
    ]
