"""Top-N rows per group.

Spark optimizes a rank compared with a constant into a window group limit that is also applied
before the shuffle, so each task shuffles only its local top rows, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_no``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null is treated as a regular key value."""
    return top_n_per_group(df, keys, order, 1).drop("rank_no")


def filter_by_dense_rank(
    df: DataFrame, keys: Sequence[str], column: str, max_rank: int
) -> DataFrame:
    """Keep rows whose ``column`` is among the ``max_rank`` lowest distinct values in their group."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(column))
    return (
        df.withColumn("_place", rank).where(F.col("_place") <= max_rank).drop("_place")
    )
