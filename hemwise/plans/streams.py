"""Streaming queries that process all data currently available in their source tables.

When rerun with the same ``output``, a query processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from hemwise.catalog.feed import extract_feed_garments
from hemwise.jobs.learning import store_offers
from hemwise.sources.outputs import resolve_output_folder, publish
from hemwise.sources.tables import read_table, stream_table
from hemwise.streaming import charts, feed, users


def stream_garment_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed stream to one current garment per product and size.

    The final table matches ``feed_color_dedup`` regardless of the order in which rows arrive.
    """
    feed_stream = stream_table(spark, data_dir, "garment_feed")
    return feed.build_current_garments_job(
        feed_stream, resolve_output_folder(spark, output)
    ).catch_up()


def stream_fit_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the mean fit errors for each incoming men's T-shirt listing.

    Each feed record is scored once against the known wearers of its size, even if redelivered.
    """
    feed_stream = stream_table(spark, data_dir, "garment_feed")
    wearers = read_table(spark, data_dir, "wearers")
    return feed.build_listing_scores_job(
        feed_stream, wearers, resolve_output_folder(spark, output)
    ).catch_up()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count accepted and rejected rows per day in the feed stream.

    A spike in one outcome identifies the day on which a shop's export broke.
    """
    feed_stream = stream_table(spark, data_dir, "garment_feed")
    return feed.build_daily_quality_job(
        feed_stream, resolve_output_folder(spark, output)
    ).catch_up()


def stream_latest_body(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest body measurements for each adult user.

    A late-arriving record is counted, but does not overwrite a newer one.
    """
    measurements = stream_table(spark, data_dir, "user_sizes")
    app_users = read_table(spark, data_dir, "app_users")
    return users.build_latest_measurements_job(
        measurements, app_users, resolve_output_folder(spark, output)
    ).catch_up()


def stream_size_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the measurement names in incoming size charts and where each was first seen.

    A new name that already occurs frequently should be added to the mapping.
    """
    size_charts = stream_table(spark, data_dir, "size_charts")
    return charts.build_chart_keys_job(
        size_charts, resolve_output_folder(spark, output)
    ).catch_up()


def stream_size_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend a size for each incoming request. The ease profile is refitted on every start."""
    output = resolve_output_folder(spark, output)
    garments = extract_feed_garments(read_table(spark, data_dir, "garment_feed"))
    with publish(spark, f"{output}/model") as run:
        offers = store_offers(run, garments, read_table(spark, data_dir, "wearers"))
    requests = stream_table(spark, data_dir, "fit_requests")
    user_sizes = read_table(spark, data_dir, "user_sizes")
    return users.build_size_recommendations_job(
        requests, user_sizes, offers, output
    ).catch_up()


def stream_misfit_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag products whose majority verdict in a four-week sliding window is ``small`` or ``large``.

    An alert requires at least three verdicts, and suggests the product's measurements are wrong.
    """
    requests = stream_table(spark, data_dir, "fit_requests")
    return users.build_misfit_alerts_job(
        requests, resolve_output_folder(spark, output)
    ).catch_up()
