"""Jobs that read or write the JSON garment feed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.catalog.feed import (
    assemble_products,
    merge_colors,
    normalize_valid_pulls,
    filter_products,
    validate_feed,
)
from hemwise.catalog.shop import build_shop_feed
from hemwise.fitting.errors import compute_product_fit_errors
from hemwise.schemas import CLOTH_INFOS, CLOTH_SIZES, CLOTHS, GARMENT_FEED, T_SHIRTS
from hemwise.sources.csv_tables import read_csv_table
from hemwise.sources.feed_json import UNREADABLE_FILE, read_feed_files, write_feed_files
from hemwise.sources.outputs import ACCEPTED, REJECTED, get_latest_run, publish
from hemwise.sources.tables import read_parquet


class FitStages(NamedTuple):
    """The tables from one :func:`fit_errors` run, in pipeline order."""

    rejected: DataFrame
    normalized: DataFrame
    garments: DataFrame
    products: DataFrame
    fit_errors: DataFrame


def ingest_feed(spark: SparkSession, feed_json: str, output: str) -> DataFrame:
    """Load JSON feed files into a typed table.

    Records are written to ``feed/status=accepted`` and the names of unreadable files to
    ``feed/status=rejected``.
    """
    with publish(spark, output) as run:
        records = read_feed_files(spark, feed_json)
        feed = run.write_sorted_out("feed", records, F.isnull(UNREADABLE_FILE))
        return feed.where(F.col("status") == ACCEPTED).select(GARMENT_FEED.names)


def fit_errors(
    spark: SparkSession,
    feed_json: str,
    wearers_csv: str,
    output: str,
    categories: Sequence[str] = (T_SHIRTS,),
    genders: Sequence[str] = ("male",),
    sex: str | None = None,
    size_column: str = "top_size",
) -> DataFrame:
    """Compute the fit error of the selected products against every known wearer of their sizes.

    Invalid feed rows and unreadable files are recorded as rejected. Use :func:`read_fit_stages` to
    read them along with every intermediate table.
    """
    wearers = read_csv_table(spark, wearers_csv, "wearers")
    with publish(spark, output) as run:
        records = validate_feed(read_feed_files(spark, feed_json))
        feed = run.write_sorted_out("feed", records, F.col("outcome") == "ok")
        garments = run.write("garments", merge_colors(_normalize_accepted(feed)))
        products = run.write("products", assemble_products(garments))
        selected_products = filter_products(products, categories, genders)
        errors = compute_product_fit_errors(
            selected_products, wearers, sex, size_column
        )
        return run.write("fit_errors", errors.drop("category"))


def read_fit_stages(spark: SparkSession, output: str) -> FitStages:
    """Read the tables from the latest completed :func:`fit_errors` run under ``output``."""
    run = get_latest_run(spark, output)
    feed = run.read("feed")
    rejected = feed.where(F.col("status") == REJECTED).drop("status")
    downstream_tables = map(run.read, ("garments", "products", "fit_errors"))
    return FitStages(rejected, _normalize_accepted(feed), *downstream_tables)


def export_feed(
    spark: SparkSession, cloths: str, cloth_infos: str, cloth_sizes: str, output: str
) -> DataFrame:
    """Build the garment feed from the shop's three Parquet tables and publish it as JSON files."""
    feed = read_shop_feed(spark, cloths, cloth_infos, cloth_sizes)
    with publish(spark, output) as run:
        write_feed_files(feed, run.path("feed"))
        return read_feed_files(spark, run.path("feed")).select(feed.columns)


def read_shop_feed(
    spark: SparkSession, cloths: str, cloth_infos: str, cloth_sizes: str
) -> DataFrame:
    """Read the shop's three Parquet tables and convert them to feed rows."""
    return build_shop_feed(
        read_parquet(spark, cloths, CLOTHS),
        read_parquet(spark, cloth_infos, CLOTH_INFOS),
        read_parquet(spark, cloth_sizes, CLOTH_SIZES),
    )


def _normalize_accepted(validated_feed: DataFrame) -> DataFrame:
    return normalize_valid_pulls(validated_feed.where(F.col("status") == ACCEPTED))
