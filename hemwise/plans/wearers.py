"""Queries that compare feed garments with known wearers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hemwise.catalog.feed import (
    assemble_products,
    extract_feed_garments,
    filter_products,
)
from hemwise.fitting import ease, wardrobe
from hemwise.fitting.errors import compute_product_fit_errors
from hemwise.fitting.recommend import TARGET_BODY_COLUMNS
from hemwise.schemas import T_SHIRTS
from hemwise.sources.outputs import publish_table
from hemwise.sources.scratch import materialize
from hemwise.sources.tables import read_table


def fit_error_bottoms(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("청바지", "슬랙스", "스커트"),
    genders: Sequence[str] = ("female",),
    sex: str = "f",
    size_column: str = "bottom_size",
) -> DataFrame:
    """Compute fit errors for women's jeans, slacks and skirts in each wearer's bottom size.

    The error is the garment measurement minus the wearer's, or 0 if the garment's is missing.
    """
    garments, wearers = _load_inputs(spark, data_dir)
    products = filter_products(assemble_products(garments), categories, genders)
    return compute_product_fit_errors(products, wearers, sex, size_column).drop(
        "gender"
    )


def ease_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ease (garment minus body) profile per category, gender and measurement.

    The profile is fitted on known wearers and garments in their sizes. It is the only model
    needed for measurement-based recommendations.
    """
    return publish_table(
        ease.fit_ease_profile(*_load_inputs(spark, data_dir)), output, "ease_profile"
    )


def approx_ease_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ease percentiles per category, gender and measurement.

    Unlike the profile's mean, percentiles are robust to a few measurements in the wrong unit.
    """
    return ease.compute_ease_percentiles(*_load_inputs(spark, data_dir))


def product_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each product fits the known wearers of its sizes.

    ``tight_pairs`` counts the pairs in which the garment is smaller than the wearer.
    """
    return ease.summarize_product_fit(*_load_inputs(spark, data_dir))


def brand_size_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's sizing bias relative to the category averages.

    A positive ``bias_cm`` means above-average ease.
    """
    garments, wearers = _load_inputs(spark, data_dir)
    garments = materialize(garments.select("brand", *TARGET_BODY_COLUMNS))
    return ease.compute_brand_bias(
        garments, wearers, ease.fit_ease_profile(garments, wearers)
    )


def wearer_best_size(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = (T_SHIRTS,),
    genders: Sequence[str] = ("male",),
) -> DataFrame:
    """Find the size with the smallest total fit error for each wearer and men's T-shirt.

    ``is_known_size`` indicates whether it matches the wearer's actual size.
    """
    garments, wearers = _load_inputs(spark, data_dir)
    products = filter_products(assemble_products(garments), categories, genders)
    return wardrobe.find_best_sizes(products, wearers)


def wearer_top_garments(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the closest-fitting garments per wearer and category, excluding any too tight.

    Garments are ranked on shoulder and chest measurements, regardless of size label.
    """
    return wardrobe.find_closest_garments(*_load_inputs(spark, data_dir), count)


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    garments = extract_feed_garments(read_table(spark, data_dir, "garment_feed"))
    return garments, read_table(spark, data_dir, "wearers")
