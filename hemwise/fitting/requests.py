"""Point-in-time body measurements and purchase history for size requests.

A request can be delivered more than once; duplicates are identical in every column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.functions.measures import measured
from hemwise.operators.running import (
    find_hot_keys,
    max_before,
    materialize_with_hot_keys,
    sum_before,
    with_running_aggregates,
)
from hemwise.schemas import BODY_MEASURES


def is_fitting_purchase() -> Column:
    """Return whether the user bought a size and reported that it fits."""
    return F.col("bought_size").isNotNull() & (F.col("verdict") == "fit")


def with_body_as_of_request(requests: DataFrame, user_sizes: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``body``, the user's measurements as of the request, or null.

    Invalid measures are set to null. The as-of join unions measurements and requests into one
    timeline per user, so its cost scales with the sum of their row counts rather than the product.
    """
    partition_keys = ["user_id"]
    hot_keys = find_hot_keys(
        requests.select(partition_keys).union(user_sizes.select(partition_keys)),
        partition_keys,
    )
    body = F.struct(
        *(measured(F.col(f"{measure}_m")).alias(measure) for measure in BODY_MEASURES)
    )
    measurement_events = user_sizes.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("measured_at").alias("at"),
        F.struct("measured_at", "measure_id", body.alias("body")).alias("entry"),
    )
    # Measurements have a null request_id, so they sort before requests with the same timestamp.
    # Duplicate requests are adjacent, so they can be dropped here without an extra shuffle.
    request_events = requests.withColumn("at", F.col("requested_at"))
    order_by = ["at", "request_id"]
    running_aggs = {
        "latest": max_before(F.col("entry")),
        "previous": max_before(F.struct(*order_by)),
    }
    events = request_events.unionByName(measurement_events, allowMissingColumns=True)
    timeline = with_running_aggregates(
        events, partition_keys, order_by, running_aggs, hot_keys
    )
    is_first_occurrence = F.isnotnull("request_id") & ~F.equal_null(
        "request_id", "previous.request_id"
    )
    return timeline.where(is_first_occurrence).select(*requests.columns, "latest.body")


def compute_purchase_histories(requests: DataFrame) -> DataFrame:
    """Count the prior fitting purchases of each request's user and of its product.

    ``is_cold`` flags a cold start: either count is zero, so collaborative filtering has no data.
    """
    # Count each purchase on an extra row that sorts after all requests with the same timestamp.
    increments = F.when(is_fitting_purchase(), F.lit([0, 1])).otherwise(F.lit([0]))
    timeline = requests.distinct().select(
        "request_id",
        "user_id",
        "product_id",
        "requested_at",
        F.explode(increments).alias("counts"),
    )
    for key, output_column in (
        ("user_id", "user_fits"),
        ("product_id", "product_fits"),
    ):
        prior_fits = sum_before(F.when(F.col(key).isNotNull(), F.col("counts")))
        timeline, hot_keys = materialize_with_hot_keys(timeline, [key])
        timeline = with_running_aggregates(
            timeline,
            [key],
            ["requested_at", "counts"],
            {output_column: prior_fits},
            hot_keys,
        )
    is_cold_start = (F.least("user_fits", "product_fits") == 0).alias("is_cold")
    request_events = timeline.where(F.col("counts") == 0)
    return request_events.select(
        "request_id", "user_fits", "product_fits", is_cold_start
    )
