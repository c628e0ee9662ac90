"""Jobs that train and apply models."""

from pyspark.sql import DataFrame, SparkSession

from hemwise.catalog.feed import extract_feed_garments
from hemwise.fitting.ease import fit_ease_profile
from hemwise.fitting.recommend import (
    RECOMMENDATION_COLUMNS,
    TARGET_BODY_COLUMNS,
    REQUEST_COLUMNS,
    recommend_sizes,
    build_size_offers,
)
from hemwise.models import category
from hemwise.schemas import FIT_REQUESTS, GARMENT_FEED, USER_SIZES, WEARERS
from hemwise.sources.csv_tables import read_csv_table
from hemwise.sources.outputs import Run, publish
from hemwise.sources.scratch import materialize
from hemwise.sources.tables import read_parquet


def train_categories(spark: SparkSession, titles_csv: str, output: str) -> DataFrame:
    """Train the category classifier on labelled titles and publish it, replacing the previous one.

    The returned summary is computed with the model reloaded from ``output``.
    """
    titles = read_csv_table(spark, titles_csv, "study_titles")
    category.save(category.train(titles), spark, output)
    return category.training_summary(titles, category.load(spark, output))


def predict_sizes(
    spark: SparkSession,
    requests: str,
    user_sizes: str,
    feed: str,
    wearers: str,
    output: str,
) -> DataFrame:
    """Fit the ease profile on the known wearers and recommend a size for every request.

    The inputs are Parquet tables. Publishes ``recommendations``, plus ``ease_profile`` and
    ``offers`` for serving later requests. User purchases and feedback are never read.
    """
    fit_requests = read_parquet(spark, requests, FIT_REQUESTS).select(*REQUEST_COLUMNS)
    garments = extract_feed_garments(read_parquet(spark, feed, GARMENT_FEED))
    with publish(spark, output) as run:
        offers = store_offers(run, garments, read_parquet(spark, wearers, WEARERS))
        recommendations = recommend_sizes(
            fit_requests, read_parquet(spark, user_sizes, USER_SIZES), offers
        )
        return run.write(
            "recommendations",
            recommendations.select("request_id", *RECOMMENDATION_COLUMNS),
        )


def store_offers(run: Run, garments: DataFrame, wearers: DataFrame) -> DataFrame:
    """Write ``ease_profile`` and the ``offers`` derived from it, and return the offers."""
    garments = materialize(garments.select(*TARGET_BODY_COLUMNS))
    profile = run.write("ease_profile", fit_ease_profile(garments, wearers))
    return run.write(
        "offers",
        build_size_offers(garments, profile).sortWithinPartitions("product_id"),
    )
