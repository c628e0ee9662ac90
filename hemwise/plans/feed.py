"""Queries over the garment feed and its source shop database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.catalog import feed, feed_audit, history, matching, shop, standards
from hemwise.jobs import incremental
from hemwise.jobs.catalog import merge_catalog
from hemwise.jobs.feed import export_feed
from hemwise.schemas import GARMENT_MEASURES, GENDERS, T_SHIRTS
from hemwise.sources.outputs import resolve_output_folder, publish, publish_table
from hemwise.sources.scratch import materialize
from hemwise.sources.tables import read_table, table_path

_SHOP_TABLES = ("cloths", "cloth_infos", "cloth_sizes")


def catalog_feed_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feed from the shop database, publish it as JSON and read it back.

    Every listing is exported as is, even if its product or size record is missing, so that
    downstream consumers can apply their own validation.
    """
    paths = (table_path(data_dir, name) for name in _SHOP_TABLES)
    return export_feed(spark, *paths, resolve_output_folder(spark, output))


def catalog_merge_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed, shop database, crawl and size charts into one garment catalogue.

    Records with the same brand, name, gender and size are merged, coalescing missing values.
    """
    tables = ("garment_feed", *_SHOP_TABLES, "raw_garments", "size_charts")
    paths = (table_path(data_dir, name) for name in tables)
    return merge_catalog(spark, *paths, resolve_output_folder(spark, output))


def catalog_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or dangling foreign keys and unreferenced rows in the shop database.

    These explain the nulls in the exported feed and the products missing from it.
    """
    return shop.audit_foreign_keys(
        *(read_table(spark, data_dir, name) for name in _SHOP_TABLES)
    )


def feed_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each feed row and write the full accepted and rejected rows separately.

    A valid row has a name, the gender ``male`` or ``female``, and all ten measurements numeric.
    """
    with publish(spark, output) as run:
        validated = feed.validate_feed(_load_feed(spark, data_dir))
        written = run.write_sorted_out("feed", validated, F.col("outcome") == "ok")
        return written.select(*feed.PULL_KEY, "outcome", "bad_column")


def feed_measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparsable and invalid values per brand and measurement to find parser bugs."""
    return feed_audit.audit_measures(_load_feed(spark, data_dir))


def feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed rows with trimmed text and six numeric measurements.

    Shops report either a flat width or a girth, so widths are doubled to convert them to girths.
    """
    return feed.normalize_feed(_load_feed(spark, data_dir))


def feed_color_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed by product and size, and publish it sorted by that key.

    Colour does not affect fit, so only the earliest valid record of the lowest listing ID is kept.
    Otherwise products with many colour variants would be overrepresented in every statistic.
    """
    return publish_table(
        _load_garments(spark, data_dir).orderBy(*feed.GARMENT_KEY), output, "garments"
    )


def product_assembly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per product with an array of sizes and six parallel measurement arrays.

    The arrays form the product's size chart: the same index in each refers to the same size.
    """
    return publish_table(
        feed.assemble_products(_load_garments(spark, data_dir)), output, "products"
    )


def product_size_lookup(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = (T_SHIRTS, "셔츠", "니트"),
    genders: Sequence[str] = GENDERS,
    size_label: str = "95",
) -> DataFrame:
    """Look up a size's position, shoulder and chest in each product matching the filters.

    ``size_position`` is 1-based, and is 0 if the product does not have the size.
    """
    products = feed.assemble_products(_load_garments(spark, data_dir))
    filtered_products = feed.filter_products(products, categories, genders)
    return feed.find_size(filtered_products, size_label, ["shoulder", "chest"])


def garment_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` garments, ordered by product and size."""
    return feed.get_first_garments(_load_garments(spark, data_dir), count)


def color_variant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product sizes with conflicting measurements across colour variants or fetches.

    Colour deduplication keeps only one row, which would hide these conflicts.
    """
    return feed_audit.find_variant_conflicts(
        feed.normalize_feed(_load_feed(spark, data_dir))
    )


def approx_brand_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct product and listing counts per brand, by month and overall."""
    return feed_audit.summarize_brand_assortment(_load_feed(spark, data_dir))


def standard_size_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide quartiles of each measurement per category, gender and size label.

    They show what a label such as 95 means in practice, and drive outlier detection and imputation.
    """
    return standards.compute_size_standards(_load_garments(spark, data_dir))


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements that are outliers for their category, gender and size.

    A value more than three interquartile ranges outside the quartiles is most likely a data entry
    error, and would skew the learned ease.
    """
    return _find_outliers(spark, data_dir).drop("low_cm", "high_cm")


def measure_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier with its likely data entry error and the corrected value."""
    return standards.explain_outliers(_find_outliers(spark, data_dir))


def missing_measure_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing garment measurements with the median for the category, gender and size.

    A measurement is imputed only if at least half of the garments in that group have it.
    """
    garments = _materialize_measures(spark, data_dir)
    return standards.impute_missing_measures(
        garments, standards.compute_size_standards(garments)
    )


def size_grading_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each measurement between a product's consecutive numeric sizes.

    A step flagged ``shrinks`` suggests that sizes were swapped or mistyped.
    """
    return standards.compute_grading_steps(_load_garments(spark, data_dir))


def letter_size_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each letter size to the closest numeric size, separately for chest and waist.

    This allows letter-sized garments to be recommended to users who give a numeric size.
    """
    size_standards = standards.compute_size_standards(
        _load_garments(spark, data_dir), ["chest", "waist"]
    )
    return standards.convert_letter_sizes(size_standards)


def equivalent_garments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each garment to the most similar garment from another brand.

    This lets users who know their size in one brand find the equivalent size in another.
    """
    return matching.find_equivalent_garments(_load_garments(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs that are duplicates of the same garment.

    Each family is a connected component of IDs linked by a shared listing or brand and name.
    """
    return matching.find_product_families(_load_feed(spark, data_dir))


def listing_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest record for each listing into the target table, month by month.

    The latest record is kept even if it is invalid, because the table mirrors the shop's state.
    """
    source_path = table_path(data_dir, "garment_feed")
    return incremental.upsert_listings(
        spark, source_path, resolve_output_folder(spark, output)
    )


def listing_measure_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each listing's size and measurements.

    The validity periods support point-in-time lookups. The current version has a null ``valid_to``.
    """
    return publish_table(
        history.build_listing_history(_load_feed(spark, data_dir)), output, "history"
    )


def product_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge the assembled products into the target table, month by month.

    The result matches ``product_assembly``, but each run cleans only the months that have changed.
    """
    source_path = table_path(data_dir, "garment_feed")
    return incremental.merge_products(
        spark, source_path, resolve_output_folder(spark, output)
    )


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "garment_feed")


def _load_garments(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.extract_feed_garments(_load_feed(spark, data_dir))


def _find_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    garments = _materialize_measures(spark, data_dir)
    return standards.find_outliers(garments, standards.compute_size_standards(garments))


def _materialize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the garment measurements so that a query cleans the feed only once."""
    columns = ["product_id", *standards.PEER_GROUP_KEY, *GARMENT_MEASURES]
    return materialize(_load_garments(spark, data_dir).select(columns))
