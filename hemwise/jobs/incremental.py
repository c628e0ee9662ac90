"""Jobs that update a stored table incrementally, one calendar month of input at a time.

A run reads only the files added since the last completed run, and reads them once. Each batch is
one month of that delivery and its ID combines the two, so an interrupted run resumes with the
remaining months. If more files have arrived in the meantime, its months are merged again, which is
safe because the merge is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemwise.catalog import history
from hemwise.catalog.codebooks import assign_shape_codes
from hemwise.catalog.crawl import to_shape_ratios, normalize_crawl
from hemwise.catalog.feed import product_columns
from hemwise.schemas import BODY_MEASURES, GARMENT_FEED, RAW_GARMENTS
from hemwise.sources.batch_table import BatchTable
from hemwise.sources.deliveries import find_new_files
from hemwise.sources.folders import list_names
from hemwise.sources.scratch import scratch_path, scratch_scope
from hemwise.sources.tables import read_parquet, create_local_df


def get_listing_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table maintained by :func:`upsert_listings`. It can be read while the job runs."""
    empty_states = history.as_listing_states(create_local_df(spark, [], GARMENT_FEED))
    return BatchTable(spark, output, empty_states.schema, history.fold_listings)


def get_product_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table maintained by :func:`merge_products`, with product sizes in ``garments``."""
    empty_states = history.as_product_states(create_local_df(spark, [], GARMENT_FEED))
    return BatchTable(spark, output, empty_states.schema, history.fold_products)


def get_shape_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table maintained by :func:`extend_shape_book`."""
    ratio_ddl = ", ".join(f"{measure} double" for measure in BODY_MEASURES)
    schema = StructType.fromDDL(f"measure_code string, {ratio_ddl}, first_month date")
    return BatchTable(spark, output, schema)


def upsert_listings(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Upsert the latest record for each listing, preserving its first-seen timestamp."""
    table = get_listing_table(spark, output)
    return _merge_new_files(
        table, feed, GARMENT_FEED, history.as_listing_states, "fetched_at"
    )


def merge_products(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Update the assembled products without reprocessing earlier months of the feed."""
    table = get_product_table(spark, output)
    products = _merge_new_files(
        table, feed, GARMENT_FEED, history.as_product_states, "last_fetched_at"
    )
    return products.select(*product_columns(F.col("garments")[0]), "last_fetched_at")


def extend_shape_book(spark: SparkSession, crawl: str, output: str) -> DataFrame:
    """Assign the next available codes to each month's new shapes. Existing codes never change."""
    codebook = get_shape_table(spark, output)

    def assign_new_codes(lines: DataFrame) -> DataFrame:
        existing_shapes = codebook.read()
        new_shapes = (
            to_shape_ratios(normalize_crawl(lines))
            .groupBy(*BODY_MEASURES)
            .agg(F.min(F.trunc("crawled_at", "month")).alias("first_month"))
            .where(F.col("shoulder").isNotNull())
            .join(existing_shapes, list(BODY_MEASURES), "left_anti")
        )
        return assign_shape_codes(
            new_shapes, first=existing_shapes.count() + 1, after=["first_month"]
        )

    return _merge_new_files(
        codebook, crawl, RAW_GARMENTS, assign_new_codes, "first_month"
    )


def _merge_new_files(
    table: BatchTable,
    source_path: str,
    schema: StructType,
    compute_changes: Callable[[DataFrame], DataFrame],
    time_column: str,
) -> DataFrame:
    """Merge changes from new source files into the table, one batch per month of ``time_column``."""
    spark = table.spark
    if delivery := find_new_files(spark, source_path, f"{table.path}/ledger"):
        with scratch_scope(spark):
            changes = compute_changes(delivery.read(schema))
            staging_path = scratch_path(spark, "months")
            month = F.substring(F.col(time_column).cast("string"), 1, len("yyyy-mm"))
            changes.withColumn("month", month).write.partitionBy("month").parquet(
                staging_path
            )
            for partition_dir in list_names(spark, staging_path):
                if partition_dir.startswith("month="):
                    batch = read_parquet(
                        spark, f"{staging_path}/{partition_dir}", changes.schema
                    )
                    table.merge(
                        f"{partition_dir.removeprefix('month=')}-{delivery.name}", batch
                    )
        delivery.mark_done()
    return table.read()
