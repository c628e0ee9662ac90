"""Merge the feed, the shop database, the crawl and the size charts into one catalogue.

The sources share no ids, so garments are matched on a natural key of brand, name, gender and size.
A garment's *entries* are the rows that describe it in any source.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.chart_mapping import charts_to_feed
from hemwise.catalog.crawl import validate_crawl, with_girths
from hemwise.catalog.feed import normalize_valid_pulls, validate_feed
from hemwise.functions.measures import is_measured
from hemwise.functions.text import trim
from hemwise.schemas import GARMENT_MEASURES

# In priority order, most trusted first.
SOURCES = ("feed", "shop", "crawl", "chart")
CATALOG_KEY = ("brand", "product_name", "gender", "size_label")

_MISSING_FIELD_REASONS = {
    "brand": "no_brand",
    "product_name": "no_name",
    "size_label": "no_size",
}
_VALIDATION_COLUMNS = ("outcome", "record")


def union_catalog_sources(
    feed: DataFrame, shop_feed: DataFrame, crawl: DataFrame, charts: DataFrame
) -> DataFrame:
    """Union the four sources into a common schema with ``source`` and ``outcome`` columns.

    Rows whose outcome is not ``ok`` keep their original values as JSON in ``record``.
    """
    chart_feed = charts_to_feed(charts).withColumn("listing_id", F.col("product_id"))
    source_dfs = (
        _normalize_feed_entries(feed),
        _normalize_feed_entries(
            shop_feed.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
        ),
        _normalize_crawl_entries(crawl),
        _normalize_feed_entries(chart_feed, "entry_no"),
    )
    tagged_dfs = (
        df.withColumn("source", F.lit(name)) for name, df in zip(SOURCES, source_dfs)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Keep each garment's top-priority entry, coalescing its measures in priority order."""
    source_rank = F.array_position(F.lit(list(SOURCES)), F.col("source")).cast("int")
    sort_key = F.struct(source_rank, "source_id", "fetched_at", "entry_no")

    def coalesce_measure(name: str) -> Column:
        first_valid = F.min_by(name, F.when(is_measured(F.col(name)), sort_key))
        return F.coalesce(first_valid, F.lit(0.0)).alias(name)

    # Count sources with a bitmask to avoid the extra shuffle of a distinct count.
    source_bit = F.call_function("shiftleft", F.lit(1), source_rank)
    merged = entries.groupBy(*CATALOG_KEY).agg(
        F.min_by(F.struct("category", "source", "source_id"), sort_key).alias("first"),
        F.bit_count(F.bit_or(source_bit)).alias("source_count"),
        *map(coalesce_measure, GARMENT_MEASURES),
    )
    return merged.select(*CATALOG_KEY, "first.*", "source_count", *GARMENT_MEASURES)


def _normalize_feed_entries(feed: DataFrame, *extra_columns: str) -> DataFrame:
    entries = normalize_valid_pulls(
        _validate_catalog_key(validate_feed(feed)), *_VALIDATION_COLUMNS, *extra_columns
    )
    return entries.withColumnRenamed("listing_id", "source_id").drop("product_id")


def _normalize_crawl_entries(crawl: DataFrame) -> DataFrame:
    lines = _validate_catalog_key(
        validate_crawl(crawl).withColumnRenamed("title", "product_name")
    )
    return with_girths(lines.withColumn("pelvis", F.lit(0.0))).select(
        F.col("line_id").alias("source_id"),
        "gender",
        *(trim(name).alias(name) for name in (*_MISSING_FIELD_REASONS, "category")),
        *GARMENT_MEASURES,
        *_VALIDATION_COLUMNS,
    )


def _validate_catalog_key(validated: DataFrame) -> DataFrame:
    """Reject otherwise valid rows with a missing brand, name or size, and add ``record``."""
    outcome = F.col("outcome")
    key_errors = (
        F.when(trim(name) != "", None).otherwise(reason)
        for name, reason in _MISSING_FIELD_REASONS.items()
    )
    record = F.to_json(F.struct(*validated.drop("outcome").columns))
    return validated.withColumn(
        "outcome", F.coalesce(F.nullif(outcome, F.lit("ok")), *key_errors, outcome)
    ).withColumn("record", F.when(outcome != "ok", record))
