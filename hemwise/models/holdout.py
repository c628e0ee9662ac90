"""Model evaluation on a time-based holdout set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFF = "2024-06-01"


def split_by_time(requests: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split requests into those before ``cutoff`` (ISO date or timestamp) and those at or after."""
    is_before_cutoff = F.col("requested_at") < F.lit(cutoff).cast("timestamp_ntz")
    return requests.where(is_before_cutoff), requests.where(~is_before_cutoff)


def confusion_counts(
    predictions: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Count the ``rows`` for each (actual, predicted) label pair."""
    return predictions.groupBy(actual_col, predicted_col).agg(
        F.count("*").alias("rows")
    )


def accuracy(predictions: DataFrame, actual_col: str, predicted_col: str) -> DataFrame:
    """Return row count, hits and accuracy per actual label, plus a total row with a null label."""
    hits = F.count_if(F.col(actual_col) == F.col(predicted_col)).alias("hits")
    grouped = predictions.withColumn("label", F.col(actual_col)).rollup("label")
    return grouped.agg(F.count("*").alias("rows"), hits).withColumn(
        "accuracy", F.try_divide("hits", "rows")
    )
