"""Exact quantiles per group.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module
builds a histogram and computes cumulative counts over it instead, which scales to any group size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.operators.running import (
    materialize_with_hot_keys,
    sum_after,
    sum_before,
    with_running_aggregates,
)


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    *,
    weight: Column | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Return each group's ``count`` of values and one quantile column per entry in ``probabilities``.

    Values are read from the ``value`` column, with ``weight`` as their frequency. Quantile q is at
    zero-based position q * (count - 1) of the sorted values. A fractional position is linearly
    interpolated, or takes the lower value if ``interpolate`` is false.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    counts_df = df.groupBy(*keys, "value").agg(frequency.alias("times"))
    histogram_df, hot_keys = materialize_with_hot_keys(counts_df, keys)
    running_counts = {
        "below": sum_before(F.col("times")),
        "above": sum_after(F.col("times")),
    }
    cumulative_df = with_running_aggregates(
        histogram_df, keys, ["value"], running_counts, hot_keys
    ).withColumn("count", F.col("below") + F.col("times") + F.col("above"))

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, F.col("value")))

    def quantile(probability: float) -> Column:
        position = (F.col("count") - 1) * probability
        low = value_at(F.floor(position))
        return (
            low + (value_at(F.ceil(position)) - low) * (position % 1)
            if interpolate
            else low
        )

    return cumulative_df.groupBy(*keys, "count").agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
