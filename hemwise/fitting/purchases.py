"""Compare purchased garments with the buyer's body measurements as of the request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.fitting.requests import with_body_as_of_request
from hemwise.functions.measures import floor_to_bin, is_measured, to_body_scale
from hemwise.operators.joins import lookup
from hemwise.schemas import BODY_MEASURES, VERDICTS

PURCHASED_GARMENT_KEY = ("product_id", "bought_size")
ERROR_COLUMNS = tuple(f"{measure}_error" for measure in BODY_MEASURES)


def with_garment(requests: DataFrame, garments: DataFrame) -> DataFrame:
    """Inner join requests to the purchased garment, adding its brand, category and gender.

    The ``garment`` struct holds its body-scale measures, with invalid values set to null.
    """
    measure_columns = (
        F.when(
            is_measured(F.col(measure)), to_body_scale(measure, F.col(measure))
        ).alias(measure)
        for measure in BODY_MEASURES
    )
    garment_lookup = garments.withColumnRenamed("size_label", "bought_size").select(
        *PURCHASED_GARMENT_KEY,
        "brand",
        "category",
        "gender",
        F.struct(*measure_columns).alias("garment"),
    )
    return lookup(requests, garment_lookup, PURCHASED_GARMENT_KEY)


def compute_purchase_fit_errors(
    requests: DataFrame, user_sizes: DataFrame, garments: DataFrame
) -> DataFrame:
    """Compute the five fit errors for each purchase that has both a ``garment`` and a ``body``."""
    purchases = requests.dropna(subset=["user_id", *PURCHASED_GARMENT_KEY])
    purchases_with_body = with_body_as_of_request(purchases, user_sizes).where(
        F.col("body").isNotNull()
    )
    errors = (
        (F.col(f"garment.{measure}") - F.col(f"body.{measure}")).alias(name)
        for measure, name in zip(BODY_MEASURES, ERROR_COLUMNS)
    )
    return with_garment(purchases_with_body, garments).select(
        *requests.columns, "brand", "category", "gender", *errors, "garment", "body"
    )


def count_verdicts_by_error_bin(
    purchases: DataFrame,
    measures: Sequence[str] = ("chest", "waist"),
    bin_width_cm: float = 2.0,
) -> DataFrame:
    """Count each buyer verdict per category, measure and error bin."""
    errors = [F.col(f"{measure}_error").alias(measure) for measure in measures]
    verdict = F.col("verdict")
    return (
        purchases.where(verdict.isin(*VERDICTS))
        .unpivot(["category", "verdict"], errors, "measure", "error")
        .where(F.col("error").isNotNull())
        .groupBy(
            "category",
            "measure",
            floor_to_bin(F.col("error"), bin_width_cm).alias("band_cm"),
        )
        .agg(
            *(
                F.count_if(verdict == label).alias(f"{label}_count")
                for label in VERDICTS
            ),
            (F.count_if(verdict == "fit") / F.count("*")).alias("fit_share"),
        )
    )
