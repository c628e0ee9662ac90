"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_KEYS = 2_000_000
MAX_LISTED_IDS = 2_000
NUM_SALT_BUCKETS = 256

# Random suffixes avoid collisions with the caller's column names.
_ROUTE, _SALT = (f"_{name}_{uuid4().hex[:8]}" for name in ("route", "salt"))


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, tolerating skew. Either side may be of any size.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise
    splits skewed partitions. It only splits when both sides come directly from a shuffle and no
    downstream operator reuses the join's partitioning, which an adjacent aggregation on the same
    key violates. Adding the key's hash to the join keys gives the join its own partitioning, so a
    hot key can always be split. The join keys must have the same types on both sides.
    """
    rows, table = (df.withColumn(_ROUTE, F.hash(*on)) for df in (rows, table))
    return rows.join(table, [*on, _ROUTE], how).drop(_ROUTE)


def lookup_narrow(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a materialized lookup table with a few fixed-width columns.

    Counts the table and broadcasts it if it is small enough, to avoid shuffling the wide rows.
    Otherwise falls back to :func:`lookup`.
    """
    if table.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(table), list(on), how)
    return lookup(rows, table, on, how)


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose integer ``key`` is in ``batch``. Null keys never match.

    A small set of ids is pushed down as an ``IN`` predicate, letting the scan skip most of a table
    that is stored sorted by the key. Larger sets use a left semi join.
    """
    ids = batch.select(key).dropna().distinct()
    id_literals = [f"{row[key]:d}" for row in ids.take(MAX_LISTED_IDS + 1)]
    if len(id_literals) > MAX_LISTED_IDS:
        return lookup(table, ids, [key], "left_semi").select(table.columns)
    return table.where(
        f"`{key}` IN ({', '.join(id_literals)})" if id_literals else "false"
    )


def join_panel(rows: DataFrame, panel: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join ``rows`` to a narrow ``panel`` on a low-cardinality key, such as sex and size.

    Shuffling on such a key would concentrate the work in a few tasks, so the panel is counted and
    broadcast if small. Otherwise the join is salted: the panel is replicated to every salt bucket,
    and each key's rows are distributed across the buckets.
    """
    if panel.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(panel), list(on))
    salted = rows.withColumn(
        _SALT, F.pmod(F.hash(*rows.columns), F.lit(NUM_SALT_BUCKETS))
    )
    replicas = panel.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicas, [*on, _SALT]).drop(_SALT)
