"""Estimate the body measurements that each crawled garment size fits, using its group's mean ease.

A group is a prefix of the group code, such as ``m``, ``m-7``, ``m-7-012`` or ``m-7-012-4``. Deeper
groups are more homogeneous but smaller, so each measure uses the deepest one with enough products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.codebooks import GROUP_FIELDS
from hemwise.catalog.crawl import normalize_crawl
from hemwise.fitting.ease import unpivot_garment_measures, with_wearer_means
from hemwise.functions.text import trim
from hemwise.operators.joins import lookup
from hemwise.operators.ranking import first_row_per_group
from hemwise.schemas import BODY_MEASURES

MIN_PRODUCTS = 10

_PRODUCT_GROUP_KEY = ("product_key", "group_code")
_GARMENT_KEY = ("product_key", "size_label")


def get_grouped_garments(crawl: DataFrame, coded_products: DataFrame) -> DataFrame:
    """Deduplicate the crawl by product and size, keeping the first line of each.

    Group code, category and gender come from the product. Products without a code are dropped.
    """
    lines = (
        normalize_crawl(crawl)
        .dropna(subset=_GARMENT_KEY)
        .withColumn("size_label", trim("size_label"))
    )
    garments = first_row_per_group(
        lines.select("line_id", *_GARMENT_KEY, *BODY_MEASURES),
        _GARMENT_KEY,
        ["line_id"],
    )
    products = coded_products.select(*_PRODUCT_GROUP_KEY, "category", "gender").dropna(
        subset="group_code"
    )
    return lookup(garments, products, ["product_key"])


def fit_group_ease(
    garments: DataFrame, wearers: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Compute ``mean_ease`` over the garment-wearer pairs of each group and measure.

    Results based on fewer than ``min_products`` products are dropped.
    """
    ease_sum = F.sum(F.col("wearers") * (F.col("value") - F.col("wearer_mean")))
    product_ease = (
        with_wearer_means(
            unpivot_garment_measures(garments, _PRODUCT_GROUP_KEY), wearers
        )
        .groupBy(*_PRODUCT_GROUP_KEY, "measure")
        .agg(F.sum("wearers").alias("pairs"), ease_sum.alias("ease_sum"))
    )
    return (
        product_ease.select("*", _explode_code_prefixes())
        .groupBy("depth", "code_prefix", "measure")
        .agg(
            F.count("*").alias("products"),
            F.sum("pairs").alias("pairs"),
            (F.sum("ease_sum") / F.sum("pairs")).alias("mean_ease"),
        )
        .where(F.col("products") >= min_products)
    )


def estimate_target_bodies(garments: DataFrame, group_ease: DataFrame) -> DataFrame:
    """Compute ``body_cm`` as each garment measurement minus its group's ease; null if unknown."""
    prefixes = (
        garments.select("group_code").distinct().select("*", _explode_code_prefixes())
    )
    prefix_ease = lookup(prefixes, group_ease, ["depth", "code_prefix"])
    join_keys = ["group_code", "measure"]
    deepest_ease = first_row_per_group(prefix_ease, join_keys, [F.desc("depth")])
    return lookup(
        unpivot_garment_measures(garments, _PRODUCT_GROUP_KEY),
        deepest_ease,
        join_keys,
        "left",
    ).select(
        *_GARMENT_KEY,
        "measure",
        "code_prefix",
        "products",
        "mean_ease",
        (F.col("value") - F.col("mean_ease")).alias("body_cm"),
    )


def _explode_code_prefixes() -> Column:
    """Explode the group code into one row per prefix, with ``depth`` and ``code_prefix``."""

    def build_prefix_struct(depth: int) -> Column:
        prefix = F.substring_index("group_code", "-", depth)
        return F.struct(F.lit(depth).alias("depth"), prefix.alias("code_prefix"))

    return F.inline(F.array(*map(build_prefix_struct, range(1, len(GROUP_FIELDS) + 1))))
