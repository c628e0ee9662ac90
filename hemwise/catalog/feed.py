"""Derive garments and products from the shop feed, which has one row per pull (fetch) of a listing.

A *listing* is one colour and size of a product. A *garment* is one size of a product, regardless of
colour. A *product* row holds all its sizes, with one array per measure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemwise.functions.measures import all_of, resolve_girth, is_numeric, to_number
from hemwise.functions.text import trim
from hemwise.operators.ranking import first_row_per_group
from hemwise.schemas import FEED_MEASURES, GARMENT_MEASURES, GENDERS

GARMENT_KEY = ("product_id", "size_label")
PULL_KEY = ("listing_id", "fetched_at")
PRODUCT_TEXT_COLUMNS = ("brand", "gender", "category", "product_name")


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add each row's ``outcome``: ``no_name``, ``bad_gender``, ``bad_measure`` or ``ok``.

    For ``bad_measure``, ``bad_column`` names the first measure that is not numeric.
    """
    has_name = _has_name()
    has_gender = _has_valid_gender()
    bad_columns = (F.when(~is_numeric(F.col(name)), name) for name in FEED_MEASURES)
    outcome = (
        F.when(F.col("bad_column").isNotNull(), "bad_measure")
        .when(~has_name, "no_name")
        .when(has_gender, "ok")
        .otherwise("bad_gender")
    )
    return feed.withColumn(
        "bad_column", F.when(has_name & has_gender, F.coalesce(*bad_columns))
    ).select(*feed.columns, outcome.alias("outcome"), "bad_column")


def filter_valid_pulls(feed: DataFrame) -> DataFrame:
    """Return the rows whose outcome is ``ok``, using a filter that allows predicate pushdown."""
    all_numeric = all_of(is_numeric(F.col(name)) for name in FEED_MEASURES)
    return feed.where(_has_name() & _has_valid_gender() & all_numeric)


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Return valid rows with trimmed text and six numeric measures.

    Flat widths are converted to girths, except for the shoulder.
    """
    return normalize_valid_pulls(filter_valid_pulls(feed))


def normalize_valid_pulls(pulls: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalize as in :func:`normalize_feed` without filtering, keeping ``extra_columns``."""

    def parse_measure(name: str) -> Column:
        return to_number(F.col(name))

    def compute_girth(part: str) -> Column:
        return resolve_girth(
            parse_measure(f"{part}_width"), parse_measure(f"{part}_round")
        ).alias(part)

    return pulls.select(
        *PULL_KEY,
        "product_id",
        trim("brand").alias("brand"),
        "gender",
        *(
            trim(name).alias(name)
            for name in ("category", "size_label", "product_name")
        ),
        parse_measure("shoulder_width").alias("shoulder"),
        compute_girth("chest"),
        compute_girth("waist"),
        parse_measure("pelvis_round").alias("pelvis"),
        compute_girth("hip"),
        compute_girth("thigh"),
        *extra_columns,
    )


def merge_colors(pulls: DataFrame) -> DataFrame:
    """Deduplicate normalized pulls by product and size.

    The earliest pull of the lowest ``listing_id`` is kept.
    """
    return first_row_per_group(pulls, GARMENT_KEY, PULL_KEY)


def extract_feed_garments(feed: DataFrame) -> DataFrame:
    """Normalize a raw feed and deduplicate it to one row per garment."""
    return merge_colors(normalize_feed(feed))


def build_garment_struct(*extra_columns: str) -> Column:
    """Build an element of a product's ``garments`` array. It sorts by listing, then fetch time."""
    return F.struct(*PULL_KEY, "size_label", *GARMENT_MEASURES, *extra_columns)


def collect_sorted_garments(*extra_columns: str) -> Column:
    """Collect a product's :func:`build_garment_struct` values into a sorted ``garments`` array.

    After the colour merge a product has one garment per size label, however many listings it has.
    """
    return F.sort_array(F.collect_list(build_garment_struct(*extra_columns))).alias(
        "garments"
    )


def product_columns(text_struct: Column) -> list[Column]:
    """Build an assembled product's columns from ``garments`` and a struct of its text columns."""
    garments = F.col("garments")
    return [
        F.col("product_id"),
        *(text_struct[name].alias(name) for name in PRODUCT_TEXT_COLUMNS),
        garments["size_label"].alias("sizes"),
        *(garments[measure].alias(measure) for measure in GARMENT_MEASURES),
    ]


def assemble_products(garments: DataFrame) -> DataFrame:
    """Aggregate garments into one row per product.

    Each row has the first garment's text columns, ``sizes``, and one parallel array per measure.
    """
    text_struct = F.min_by(F.struct(*PRODUCT_TEXT_COLUMNS), F.struct(*PULL_KEY)).alias(
        "text"
    )
    products = garments.groupBy("product_id").agg(
        collect_sorted_garments(), text_struct
    )
    return products.select(product_columns(F.col("text")))


def filter_products(
    products: DataFrame, categories: Sequence[str], genders: Sequence[str]
) -> DataFrame:
    """Filter products to the given categories and genders."""
    return products.where(
        F.col("category").isin(*categories) & F.col("gender").isin(*genders)
    )


def zip_size_entries() -> Column:
    """Zip an assembled product's arrays into structs of ``size_label`` and the six measures."""
    return F.arrays_zip(F.col("sizes").alias("size_label"), *GARMENT_MEASURES)


def explode_product_sizes(products: DataFrame) -> DataFrame:
    """Explode assembled products into one row per size, keeping the product-level text columns."""
    return products.select(
        "product_id", *PRODUCT_TEXT_COLUMNS, F.inline(zip_size_entries())
    )


def find_size(
    products: DataFrame, size_label: str, measures: Sequence[str]
) -> DataFrame:
    """Return a size's 1-based position (0 if absent) and its measures for each product."""
    position = F.array_position("sizes", size_label).cast("int")
    return products.select(
        "product_id",
        "category",
        "gender",
        F.size("sizes").alias("size_count"),
        position.alias("size_position"),
        *(F.get(measure, position - 1).alias(measure) for measure in measures),
    )


def get_first_garments(garments: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` garments by product and size label, numbered in ``line_no``."""
    sort_keys = [F.asc_nulls_last(name) for name in GARMENT_KEY]
    line_no = F.row_number().over(Window.orderBy(*sort_keys)).alias("line_no")
    first_garments = garments.orderBy(*sort_keys).limit(limit)
    return first_garments.select(
        line_no, *GARMENT_KEY, "product_name", *GARMENT_MEASURES
    )


def _has_name() -> Column:
    return F.col("product_name").isNotNull()


def _has_valid_gender() -> Column:
    return F.col("gender").isin(*GENDERS)
