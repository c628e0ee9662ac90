"""Queries over the ``part`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.functions.measures import double_unless_equal
from hemwise.sources.tables import read_table

DOUBLED_SIZES_SQL = (
    "SELECT p_partkey, 2 * nullif(p_size, 3)::BIGINT AS doubled FROM part"
)


def conditional_double(
    spark: SparkSession, data_dir: str, excluded: int = 3
) -> DataFrame:
    """Double each part's size, returning null where the size equals ``excluded``."""
    doubled = double_unless_equal(F.col("p_size"), excluded).alias("doubled")
    return read_table(spark, data_dir, "part").select("p_partkey", doubled)
