"""Job that merges all garment sources into one catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.catalog.merging import union_catalog_sources, merge_entries
from hemwise.jobs.feed import read_shop_feed
from hemwise.schemas import GARMENT_FEED, RAW_GARMENTS, SIZE_CHARTS
from hemwise.sources.outputs import ACCEPTED, publish
from hemwise.sources.tables import read_parquet


def merge_catalog(
    spark: SparkSession,
    feed: str,
    cloths: str,
    cloth_infos: str,
    cloth_sizes: str,
    crawl: str,
    charts: str,
    output: str,
) -> DataFrame:
    """Merge the feed, the shop database, the crawl and the size charts into one ``catalog``.

    The inputs are Parquet tables. Invalid rows are written to ``entries/status=rejected`` with
    their source, their original values and the rejection reason in ``outcome``.
    """
    entries = union_catalog_sources(
        read_parquet(spark, feed, GARMENT_FEED),
        read_shop_feed(spark, cloths, cloth_infos, cloth_sizes),
        read_parquet(spark, crawl, RAW_GARMENTS),
        read_parquet(spark, charts, SIZE_CHARTS),
    )
    with publish(spark, output) as run:
        stored_entries = run.write_sorted_out(
            "entries", entries, F.col("outcome") == "ok"
        )
        return run.write(
            "catalog", merge_entries(stored_entries.where(F.col("status") == ACCEPTED))
        )
