"""Streaming jobs that process the garment feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.feed import (
    GARMENT_KEY,
    PULL_KEY,
    merge_colors,
    normalize_feed,
    filter_products,
    validate_feed,
)
from hemwise.fitting.errors import compute_mean_fit_errors
from hemwise.schemas import GARMENT_MEASURES, T_SHIRTS
from hemwise.sources.batch_table import BatchTable
from hemwise.streaming.job import (
    StreamDeduplicator,
    StreamJob,
    build_merge_job,
    build_foreach_batch_job,
)


def build_current_garments_job(feed: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts garments by product and size and quarantines invalid rows."""
    schema = normalize_feed(feed).schema
    garments_table = BatchTable(
        feed.sparkSession, f"{output_dir}/table", schema, merge_colors
    )
    quarantine_table = get_quarantine_table(feed, output_dir)

    def write_batch(batch_id: str, batch_df: DataFrame) -> None:
        quarantine_table.merge(
            batch_id, validate_feed(batch_df).where(F.col("outcome") != "ok")
        )
        garments_table.merge(batch_id, normalize_feed(batch_df))

    return build_foreach_batch_job(feed, output_dir, garments_table, write_batch)


def get_quarantine_table(feed: DataFrame, output_dir: str) -> BatchTable:
    """Return the table of full rows rejected by :func:`build_current_garments_job`, with reasons."""
    return BatchTable(
        feed.sparkSession, f"{output_dir}/rejected", validate_feed(feed).schema
    )


def build_listing_scores_job(
    feed: DataFrame,
    wearers: DataFrame,
    output_dir: str,
    categories: Sequence[str] = (T_SHIRTS,),
    genders: Sequence[str] = ("male",),
) -> StreamJob:
    """Build a job that scores each matching pull once by mean fit error for wearers of its size."""
    filtered_df = filter_products(normalize_feed(feed), categories, genders)
    pulls_df = filtered_df.select(*PULL_KEY, *GARMENT_KEY, "gender", *GARMENT_MEASURES)
    deduplicator = StreamDeduplicator(pulls_df, PULL_KEY)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return compute_mean_fit_errors(deduplicator.firsts(batch_df), wearers)

    return build_merge_job(deduplicator.stream(), output_dir, prepare=score_batch)


def build_daily_quality_job(feed: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that counts ``deliveries`` and distinct ``pulls`` per day and outcome."""
    deduplicator = StreamDeduplicator(
        validate_feed(feed).select(*PULL_KEY, "outcome"), PULL_KEY
    )

    def prepare_counts(batch_df: DataFrame) -> DataFrame:
        dated_df = deduplicator.distinct(batch_df).withColumn(
            "fetch_date", F.col("fetched_at").cast("date")
        )
        return dated_df.withColumn("pulls", F.col("is_new").cast("int"))

    def aggregate_by_day(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("deliveries", "pulls"))
        return counts_df.groupBy("fetch_date", "outcome").agg(*sum_exprs)

    return build_merge_job(
        deduplicator.stream(), output_dir, aggregate_by_day, prepare_counts
    )
