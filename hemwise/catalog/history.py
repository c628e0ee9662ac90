"""Listing change history and incremental state for listings and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.feed import (
    GARMENT_KEY,
    PRODUCT_TEXT_COLUMNS,
    PULL_KEY,
    build_garment_struct,
    collect_sorted_garments,
    normalize_feed,
)
from hemwise.operators.running import (
    find_hot_keys,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from hemwise.schemas import GARMENT_MEASURES

_TRACKED_COLUMNS = (*GARMENT_KEY, *GARMENT_MEASURES)


def build_listing_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's product, size and measures.

    Each valid pull that differs from the previous one starts a new version, effective from
    ``valid_from`` to ``valid_to``.
    """
    partition_by = ["listing_id"]
    order_by = ["fetched_at"]
    hot_listings = find_hot_keys(feed, partition_by)
    state = F.struct(*_TRACKED_COLUMNS)
    previous_agg = {
        "previous": max_before(F.struct("fetched_at", state.alias("state")))
    }
    pulls = with_running_aggregates(
        normalize_feed(feed), partition_by, order_by, previous_agg, hot_listings
    )
    changes = pulls.where(~state.eqNullSafe(F.col("previous.state"))).select(
        *PULL_KEY, *_TRACKED_COLUMNS
    )
    version_aggs = {
        "earlier": sum_before(F.lit(1)),
        "valid_to": min_after(F.col("fetched_at")),
    }
    return with_running_aggregates(
        changes, partition_by, order_by, version_aggs, hot_listings
    ).select(
        "listing_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        *_TRACKED_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def as_listing_states(feed: DataFrame) -> DataFrame:
    """Convert feed rows to the state schema expected by :func:`fold_listings`."""
    return feed.withColumn("first_fetched_at", F.col("fetched_at"))


def fold_listings(states: DataFrame) -> DataFrame:
    """Return the latest full record and the earliest fetch time for each listing."""
    pull = F.struct(*states.drop("listing_id", "first_fetched_at").columns)
    latest_pulls = states.groupBy("listing_id").agg(
        F.max_by(pull, "fetched_at").alias("pull"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return latest_pulls.select("listing_id", "pull.*", "first_fetched_at")


def as_product_states(feed: DataFrame) -> DataFrame:
    """Convert valid feed rows to the state schema expected by :func:`fold_products`."""
    return normalize_feed(feed).select(
        "product_id",
        F.array(build_garment_struct(*PRODUCT_TEXT_COLUMNS)).alias("garments"),
        F.col("fetched_at").alias("last_fetched_at"),
    )


def fold_products(states: DataFrame) -> DataFrame:
    """Merge states into one row per product.

    For each size, ``garments`` keeps the earliest pull of the lowest listing id for later merges.
    """
    last_fetched_at = F.max("last_fetched_at").alias("last_fetched_at")
    garments = (
        states.select(
            "product_id",
            "last_fetched_at",
            F.explode_outer("garments").alias("garment"),
        )
        .groupBy("product_id", "garment.size_label")
        .agg(F.min("garment").alias("winner"), last_fetched_at)
        .select("product_id", "winner.*", "last_fetched_at")
    )
    return garments.groupBy("product_id").agg(
        collect_sorted_garments(*PRODUCT_TEXT_COLUMNS), last_fetched_at
    )
