"""Atomic publishing of job outputs.

Each job run writes its tables to a new folder ``<output>/run-<number>-<tag>`` and then adds a
``_COMPLETE`` marker. The job's output is the latest complete run, so an interrupted run is never
visible, a rerun replaces all tables atomically, and readers of the previous run are unaffected.
Nothing is overwritten or deleted; expiring old runs is left to the storage retention policy.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.sources.folders import is_file, list_names, touch
from hemwise.sources.scratch import scratch_path
from hemwise.sources.tables import read_parquet, write_table

ACCEPTED, REJECTED = "accepted", "rejected"

_RUN_NAME_PATTERN = re.compile(r"run-(\d+)-\w+")
_COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Run:
    """The output folder of a single job run."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table, file set or model."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back for downstream steps."""
        return write_table(df, self.path(name))

    def write_sorted_out(
        self, name: str, df: DataFrame, is_accepted: Column
    ) -> DataFrame:
        """Write rows to the ``status=accepted`` and ``status=rejected`` partitions in one pass.

        Returns the written table with its ``status`` column, which supports partition pruning.
        """
        status_df = df.withColumn(
            "status", F.when(is_accepted, ACCEPTED).otherwise(REJECTED)
        )
        status_df.write.partitionBy("status").parquet(self.path(name))
        return read_parquet(self.spark, self.path(name), status_df.schema)

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from this run."""
        return self.spark.read.parquet(self.path(name))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a scratch path for results only this session will read."""
    return output or scratch_path(spark, "output")


@contextmanager
def publish(spark: SparkSession, output: str | None) -> Iterator[Run]:
    """Start a new run under ``output`` and commit it as the latest if the block succeeds."""
    output = resolve_output_folder(spark, output)
    run_number = max((number for number, _ in _list_runs(spark, output)), default=0) + 1
    run = Run(spark, f"{output}/run-{run_number:06d}-{uuid4().hex[:8]}")
    yield run
    touch(spark, run.path(_COMPLETION_MARKER))


def publish_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Publish a run containing a single Parquet table, and return the written table."""
    with publish(df.sparkSession, output) as run:
        return run.write(name, df)


def get_latest_run(spark: SparkSession, output: str) -> Run:
    """Return the latest complete run under ``output``."""
    for run in _iter_complete_runs(spark, output):
        return run
    raise FileNotFoundError(f"No complete run under {output}")


def has_complete_run(spark: SparkSession, output: str) -> bool:
    """Return whether a complete run exists under ``output``."""
    return any(_iter_complete_runs(spark, output))


def _iter_complete_runs(spark: SparkSession, output: str) -> Iterator[Run]:
    runs = (
        Run(spark, f"{output}/{name}")
        for _, name in sorted(_list_runs(spark, output))[::-1]
    )
    return (run for run in runs if is_file(spark, run.path(_COMPLETION_MARKER)))


def _list_runs(spark: SparkSession, output: str) -> list[tuple[int, str]]:
    matches = map(_RUN_NAME_PATTERN.fullmatch, list_names(spark, output))
    return [(int(match[1]), match[0]) for match in matches if match]
