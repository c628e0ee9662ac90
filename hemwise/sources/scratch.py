"""Intermediate tables, materialized on shared storage so that they survive executor loss.

They are written under ``spark.checkpoint.dir``, which is optional only in local mode, and are
deleted when the application ends or the enclosing :func:`scratch_scope` exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hemwise.sources.folders import TemporaryFolder
from hemwise.sources.tables import write_table

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch scope", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within the block on exit."""
    folder = _create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in scratch space."""
    folder = _scope.get() or _create_scratch_folder(spark)
    return f"{folder.path}/{name}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so that it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics for join planning.
    """
    return write_table(rows, scratch_path(rows.sparkSession, "table"))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return _write_with_metrics(rows, scratch_path(rows.sparkSession, "table"), metrics)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return write_table(compute(), path)


class LoopState:
    """A table checkpointed between loop iterations. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next version, then delete the previous one, which it may depend on."""
        return self.advance_with(rows)[0]

    def advance_with(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`advance`, but also return aggregate metrics observed during the write."""
        previous, self._folder = self._folder, _create_scratch_folder(rows.sparkSession)
        result = _write_with_metrics(rows, f"{self._folder.path}/table", metrics)
        if previous:
            previous.remove()
        return result


def _write_with_metrics(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    if not metrics:
        return write_table(rows, path), {}
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        write_table(rows.observe(observation, *metric_columns), path),
        observation.get,
    )


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if scope_folder := _scope.get():
        return TemporaryFolder(spark, scope_folder.path)
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return TemporaryFolder(spark, checkpoint_dir or tempfile.gettempdir())
