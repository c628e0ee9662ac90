"""Hybrid size recommender that combines measurements and purchase history to maximize coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.fitting.recommend import REQUEST_COLUMNS, recommend_sizes
from hemwise.models.collaborative import predict_from_history

METHODS = ("measures", "history")

_MAX_DATE = "9999-12-31"


def answer_requests(
    requests: DataFrame,
    history: DataFrame,
    user_sizes: DataFrame,
    offers: DataFrame,
    prefer: str,
) -> DataFrame:
    """Return one row per request with its ``size_label`` and ``method``, null if none applies.

    ``measures`` applies when the user and the product both have measurements, and ``history`` when
    both have fitting purchases in ``history``. ``prefer`` selects the method when both apply. Both
    use current data (the user's latest measurements and all history), regardless of request time.
    """
    if prefer not in METHODS:
        raise ValueError(f"prefer must be one of {METHODS}, not {prefer!r}.")
    inputs = requests.select(*REQUEST_COLUMNS)
    as_of_cols = {
        "asked_at": F.col("requested_at"),
        "requested_at": F.lit(_MAX_DATE).cast("timestamp_ntz"),
    }
    recommendations = recommend_sizes(
        inputs.withColumns(as_of_cols), user_sizes, offers
    )
    by_measures = recommendations.withColumn("requested_at", F.col("asked_at"))
    by_history = predict_from_history(history, inputs.distinct())
    joined = by_measures.withColumnRenamed("size_label", "measures").join(
        by_history.select("request_id", F.col("predicted_size").alias("history")),
        "request_id",
        "left",
    )
    methods = sorted(METHODS, key=lambda method: method != prefer)
    return joined.select(
        *REQUEST_COLUMNS,
        F.coalesce(*methods).alias("size_label"),
        F.coalesce(*(F.when(F.isnotnull(method), method) for method in methods)).alias(
            "method"
        ),
    )
