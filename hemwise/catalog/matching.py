"""Entity resolution for products and nearest-neighbor matching for garments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.feed import GARMENT_KEY
from hemwise.functions.measures import count_true, is_measured, measured
from hemwise.functions.text import trim
from hemwise.operators.components import find_component_roots
from hemwise.operators.joins import lookup
from hemwise.operators.neighbors import as_points, nearest
from hemwise.schemas import GARMENT_MEASURES

MIN_SHARED_MEASURES = 2


def find_product_families(feed: DataFrame) -> DataFrame:
    """Return each product's ``family_id`` (the family's lowest product id) and ``family_size``.

    A family is a connected component of products linked by a shared listing, or by brand and name.
    """
    valid_pulls = feed.where(F.col("product_id").isNotNull())
    product_names = valid_pulls.select(
        "product_id", trim("brand").alias("brand"), trim("product_name").alias("name")
    ).where((F.col("brand") != "") & (F.col("name") != ""))
    edges = _build_star_edges(valid_pulls, ["listing_id"]).union(
        _build_star_edges(product_names, ["brand", "name"])
    )
    components = find_component_roots(edges).toDF("product_id", "family_id")
    family_sizes = components.groupBy("family_id").agg(
        (F.count("*") + 1).alias("family_size")
    )
    products = (
        valid_pulls.select("product_id")
        .distinct()
        .join(components, "product_id", "left")
        .withColumn("family_id", F.coalesce("family_id", "product_id"))
    )
    return lookup(products, family_sizes, ["family_id"], "left").select(
        "product_id",
        "family_id",
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def find_equivalent_garments(garments: DataFrame) -> DataFrame:
    """Find each garment's nearest comparable neighbor from a different brand and product.

    Garments are comparable if they share category and gender and have the same measures populated.
    """
    measures = [F.col(measure) for measure in GARMENT_MEASURES]
    measured_flags = [is_measured(measure) for measure in measures]
    points = as_points(
        garments.dropna(subset=[*GARMENT_KEY, "brand", "category"]).where(
            count_true(measured_flags) >= MIN_SHARED_MEASURES
        ),
        "product_id",
        group=[
            F.col("category"),
            F.col("gender"),
            *(flag.cast("int") for flag in measured_flags),
        ],
        point=[F.coalesce(measured(measure), F.lit(0.0)) for measure in measures],
        label="size_label",
        owner="brand",
    )
    matched = nearest(points, 1).select(
        "id", "label", F.explode("matches").alias("match")
    )
    return matched.select(
        "id", "label", "match.id", "match.label", "match.distance"
    ).toDF(*GARMENT_KEY, "match_product_id", "match_size_label", "distance_cm")


def _build_star_edges(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Link products sharing ``join_keys`` to their lowest product id, avoiding all-pairs edges."""
    product_keys = df.select(*join_keys, "product_id").distinct()
    min_ids = (
        product_keys.groupBy(*join_keys)
        .agg(F.min("product_id").alias("lowest_id"), F.count("*").alias("products"))
        .where(F.col("products") > 1)
    )
    return lookup(product_keys, min_ids, join_keys).select("product_id", "lowest_id")
