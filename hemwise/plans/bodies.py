"""Queries over users' body measurements."""

from pyspark.sql import DataFrame, SparkSession

from hemwise.catalog.crawl import aggregate_crawl_products
from hemwise.catalog.feed import extract_feed_garments
from hemwise.fitting import bodies, lookalikes
from hemwise.models import body_types
from hemwise.sources.outputs import publish
from hemwise.sources.tables import read_table


def adult_body_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all measurements of adult users, with gender and age.

    Adults are users aged 19 to 59. Every record is kept as entered, for body size studies.
    """
    adults = bodies.filter_adults(read_table(spark, data_dir, "app_users"))
    return bodies.join_user_measurements(
        adults, read_table(spark, data_dir, "user_sizes")
    )


def body_profile_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize adults' latest measurements by gender and ten-year age band."""
    return bodies.profile_by_age(_load_adult_bodies(spark, data_dir))


def approx_body_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of adults' measurements, showing the range a size chart must cover."""
    return bodies.compute_body_percentiles(_load_adult_bodies(spark, data_dir))


def body_shape_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adults in each garment shape group, along with the products of that shape.

    A shape with many users and few products indicates a gap in the assortment.
    """
    products = aggregate_crawl_products(read_table(spark, data_dir, "raw_garments"))
    return bodies.match_shapes(_load_adult_bodies(spark, data_dir), products)


def size_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adults that each garment would fit at the chest.

    A garment fits if it leaves 4 to 16 cm of ease.
    """
    garments = extract_feed_garments(read_table(spark, data_dir, "garment_feed"))
    return bodies.compute_chest_coverage(garments, _load_adult_bodies(spark, data_dir))


def nearest_wearer_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an initial top size for each user by a vote of the five nearest known wearers."""
    wearers = read_table(spark, data_dir, "wearers")
    return lookalikes.predict_top_size(_load_bodies(spark, data_dir), wearers)


def similar_bodies(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each user's nearest neighbors by body measurements.

    The neighbors' purchases can guide recommendations for a user with no purchase history.
    """
    return lookalikes.find_nearest_users(_load_bodies(spark, data_dir), count)


def body_shape_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each adult to one of four body types per gender, and also write the centroids.

    Clustering uses unrounded ratios, so it can separate bodies that share a rounded shape.
    """
    users, centroids = body_types.cluster_shapes(_load_adult_bodies(spark, data_dir))
    with publish(spark, output) as run:
        run.write("centres", centroids)
        return run.write("body_types", users)


def size_break_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six chest sizes per gender to adults' measurements using k-means.

    Sizes start at 85 to 110 cm and are updated to the mean of their nearest users until convergence.
    """
    return body_types.design_size_breaks(_load_adult_bodies(spark, data_dir))


def _load_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_table(spark, data_dir, "app_users")
    return bodies.get_latest_measurements(
        users, read_table(spark, data_dir, "user_sizes")
    )


def _load_adult_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return bodies.filter_adults(_load_bodies(spark, data_dir))
