"""The shop database: listings (cloths), their products (infos) and their sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.operators.joins import lookup
from hemwise.schemas import FEED_MEASURES


def build_shop_feed(
    listings: DataFrame, product_info: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Build one feed row per listing. An unmatched foreign key leaves its table's columns null."""
    products = product_info.withColumn("product_id", F.col("cloth_info_id"))
    enriched_listings = lookup(listings, products, ["cloth_info_id"], "left")
    return lookup(enriched_listings, sizes, ["cloth_size_id"], "left").select(
        F.col("cloth_id").alias("listing_id"),
        "product_id",
        F.col("cloth_name").alias("product_name"),
        F.col("cloth_gender").alias("gender"),
        F.col("cloth_category").alias("category"),
        "size_label",
        F.col("cloth_brand").alias("brand"),
        "color",
        *FEED_MEASURES,
    )


def audit_foreign_keys(
    listings: DataFrame, product_info: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return each referential integrity ``problem`` with the affected ``row_id``.

    Listings can have ``no_info``, ``unknown_info``, ``no_size`` and ``unknown_size``; products and
    sizes that no listing references are reported as ``unused_info`` and ``unused_size``.
    """
    return _find_foreign_key_violations(listings, product_info, "info").unionByName(
        _find_foreign_key_violations(listings, sizes, "size")
    )


def _find_foreign_key_violations(
    listings: DataFrame, dimension: DataFrame, entity: str
) -> DataFrame:
    key = f"cloth_{entity}_id"
    keyed_listings = listings.where(F.col(key).isNotNull())
    dimension = dimension.select(key)

    def to_violations(df: DataFrame, problem: str, id_column: str) -> DataFrame:
        return df.select(F.lit(f"{problem}_{entity}"), id_column).toDF(
            "problem", "row_id"
        )

    null_key_rows = listings.where(F.col(key).isNull())
    orphaned_rows = lookup(keyed_listings, dimension, [key], "left_anti")
    unreferenced_rows = dimension.join(
        keyed_listings.select(key).distinct(), key, "left_anti"
    )
    return (
        to_violations(null_key_rows, "no", "cloth_id")
        .union(to_violations(orphaned_rows, "unknown", "cloth_id"))
        .union(to_violations(unreferenced_rows, "unused", key))
    )
