"""Queries over size requests and purchases, and the models trained on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.catalog.feed import extract_feed_garments
from hemwise.fitting import recommend
from hemwise.fitting.ease import fit_ease_profile
from hemwise.fitting.purchases import (
    ERROR_COLUMNS,
    compute_purchase_fit_errors,
    count_verdicts_by_error_bin,
)
from hemwise.fitting.requests import compute_purchase_histories
from hemwise.jobs.learning import predict_sizes, store_offers
from hemwise.models import collaborative, holdout, hybrid, looseness
from hemwise.models.top_size import TopSizeModel, filter_fitting_tops
from hemwise.models.verdict import VerdictModel
from hemwise.schemas import VERDICTS
from hemwise.sources.outputs import Run, resolve_output_folder, publish, publish_table
from hemwise.sources.scratch import materialize
from hemwise.sources.tables import read_table, table_path


def size_prediction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend a size for each request using only measurements.

    Selects the size closest to the user's body measurements plus the category's mean ease. This
    requires no purchase history, so it also works for new users and new products.
    """
    tables = ("fit_requests", "user_sizes", "garment_feed", "wearers")
    paths = (table_path(data_dir, name) for name in tables)
    return predict_sizes(spark, *paths, resolve_output_folder(spark, output))


def recommendation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommendation hit rate per category against purchases rated ``fit``."""
    requests, user_sizes, garments = _load_inputs(spark, data_dir)
    garments = materialize(garments.select("brand", *recommend.TARGET_BODY_COLUMNS))
    profile = fit_ease_profile(garments, read_table(spark, data_dir, "wearers"))
    offers = recommend.build_size_offers(garments, profile)
    return recommend.compute_hit_rates(requests, user_sizes, garments, offers)


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that lack the purchase history needed for collaborative filtering.

    A request is a cold start if its user or its product has no prior purchase rated ``fit``.
    """
    return compute_purchase_histories(read_table(spark, data_dir, "fit_requests"))


def purchase_fit_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each purchase's fit errors against the buyer's measurements as of the request.

    Together with the buyers' verdicts, these are the training data for the fit models.
    """
    return publish_table(
        _load_purchases(spark, data_dir).drop("garment", "body"), output, "purchases"
    )


def verdicts_by_ease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``small``, ``fit`` and ``large`` verdicts per category, measurement and fit error bin.

    The bins with the highest ``fit_share`` indicate the ease that buyers prefer.
    """
    return count_verdicts_by_error_bin(_load_purchases(spark, data_dir))


def ease_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit linear regressions of garment on body measurements for purchases rated ``fit``.

    A slope near 1 confirms that ease is constant across body sizes.
    """
    return publish_table(
        looseness.fit_linear_regressions(_load_purchases(spark, data_dir)),
        output,
        "lines",
    )


def brand_user_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate separate ease offsets for each brand's cut and each user's fit preference."""
    return looseness.fit_brand_and_user_offsets(_load_purchases(spark, data_dir))


def fit_verdict_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = holdout.CUTOFF,
) -> DataFrame:
    """Train the verdict model and return its predictions for the held-out purchases.

    The model is a decision tree over the fit errors. Purchases from ``cutoff`` on are held out.
    """
    rated = _load_purchases(spark, data_dir).where(F.col("verdict").isin(*VERDICTS))
    train, test = _split(rated, cutoff, "verdict", "category", *ERROR_COLUMNS)
    model = VerdictModel.fit(train)
    with publish(spark, output) as run:
        model.save(run)
        return _evaluate_and_save(
            run, model.predict(test), "verdict", "predicted_verdict"
        )


def top_size_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = holdout.CUTOFF,
) -> DataFrame:
    """Train the size model for tops and return its predictions for the held-out purchases.

    The only features are body measurements and gender. Purchases from ``cutoff`` on are held out.
    """
    tops = filter_fitting_tops(_load_purchases(spark, data_dir))
    train, test = _split(tops, cutoff, "bought_size", "gender", "body")
    model = TopSizeModel.fit(train)
    with publish(spark, output) as run:
        model.save(run)
        return _evaluate_and_save(
            run, model.predict(test), "bought_size", "predicted_size"
        )


def collaborative_size_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = holdout.CUTOFF,
) -> DataFrame:
    """Predict sizes for held-out purchases rated ``fit`` using collaborative filtering.

    No measurements are used, so both the user and the product must appear in the training data.
    """
    purchases = collaborative.get_fitting_purchases(
        read_table(spark, data_dir, "fit_requests")
    )
    predictions = collaborative.predict_from_history(
        *holdout.split_by_time(purchases, cutoff)
    )
    with publish(spark, output) as run:
        return _evaluate_and_save(run, predictions, "bought_size", "predicted_size")


def open_request_sizes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefer: str = "measures",
) -> DataFrame:
    """Recommend a size for each request without a purchase, from measurements or purchase history.

    Each method covers some requests that the other cannot. ``prefer`` sets which takes precedence
    when both apply: ``measures``, or ``history`` once enough purchases make it more accurate.
    The requests are still open, so both methods use all data, including records newer than them.
    """
    requests, user_sizes, garments = _load_inputs(spark, data_dir)
    open_requests = requests.where(F.col("bought_size").isNull())
    history = collaborative.get_fitting_purchases(requests)
    with publish(spark, output) as run:
        offers = store_offers(run, garments, read_table(spark, data_dir, "wearers"))
        recommendations = hybrid.answer_requests(
            open_requests, history, user_sizes, offers, prefer
        )
        return run.write("answers", recommendations)


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "fit_requests"),
        read_table(spark, data_dir, "user_sizes"),
        extract_feed_garments(read_table(spark, data_dir, "garment_feed")),
    )


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_purchase_fit_errors(*_load_inputs(spark, data_dir))


def _split(
    purchases: DataFrame, cutoff: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(purchases.select("request_id", "requested_at", *columns))
    return holdout.split_by_time(materialized, cutoff)


def _evaluate_and_save(
    run: Run, predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Write the ``predictions`` and ``accuracy`` tables, and return the written predictions."""
    written = run.write(
        "predictions", predictions.select("request_id", label_col, prediction_col)
    )
    run.write("accuracy", holdout.accuracy(written, label_col, prediction_col))
    return written
