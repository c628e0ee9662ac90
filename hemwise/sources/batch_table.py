"""An incrementally updated Parquet table backed by a commit log."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hemwise.sources.folders import list_names, touch
from hemwise.sources.tables import create_local_df

MergeFunction = Callable[[DataFrame], DataFrame]

_CHANGES = "changes"
_WHOLE = "whole"
_TAIL = "tail"


class _Commit(NamedTuple):
    """A log entry. ``batch`` is the batch ID or, for a compaction, the first folder's index."""

    number: str
    kind: str
    folder: str
    batch: str


@dataclass(frozen=True)
class BatchTable:
    """A single-writer, merge-on-read table that applies each batch exactly once.

    ``fold`` reduces rows to one per key and must give the same result when reapplied to its own
    partial results. Without it, batches are appended.

    A merge writes only the batch's reduced rows, and :meth:`read` merges all active folders.
    Compaction is tiered: when more than ``max_pending`` folders hold the same number of batches,
    they are compacted into one, so folder count and write amplification grow logarithmically with
    the batch count. Data is visible only once an empty marker file in ``commits/`` references it,
    so an interrupted merge leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: MergeFunction | None = None
    max_pending: int = 16

    def batches(self) -> set[str]:
        """Return the IDs of all committed batches."""
        return {commit.batch for commit in self._commits() if commit.kind == _CHANGES}

    def merge(self, batch_id: str, df: DataFrame) -> None:
        """Merge a batch idempotently, skipping it if its ID is already committed."""
        commits = self._commits()
        if any(
            commit.kind == _CHANGES and commit.batch == batch_id for commit in commits
        ):
            return
        self._commit(commits, _CHANGES, batch_id, self.fold(df) if self.fold else df)
        while (
            batch_counts := [count for _, count in _get_active_folders(commits)]
        ).count(batch_counts[-1]) > self.max_pending:
            self._rewrite(commits, batch_counts.index(batch_counts[-1]))

    def compact(self) -> None:
        """Compact the table into a single folder so that reads are plain scans."""
        if len(_get_active_folders(commits := self._commits())) > 1:
            self._rewrite(commits, 0)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._read(self._commits(), 0)

    def _commits(self) -> list[_Commit]:
        names = list_names(self.spark, f"{self.path}/commits")
        return [_Commit(*name.split("_", 3)) for name in names]

    def _read(self, commits: list[_Commit], start: int) -> DataFrame:
        folders = [
            f"{self.path}/data/{folder}"
            for folder, _ in _get_active_folders(commits)[start:]
        ]
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return (
            self.fold(df).select(self.schema.names) if self.fold and folders[1:] else df
        )

    def _rewrite(self, commits: list[_Commit], start: int) -> None:
        self._commit(
            commits, _TAIL if start else _WHOLE, str(start), self._read(commits, start)
        )

    def _commit(
        self, commits: list[_Commit], kind: str, batch: str, df: DataFrame
    ) -> None:
        commit = _Commit(f"{len(commits):010d}", kind, uuid4().hex, batch)
        df.select(self.schema.names).write.parquet(f"{self.path}/data/{commit.folder}")
        touch(self.spark, f"{self.path}/commits/{'_'.join(commit)}")
        commits.append(commit)


def _get_active_folders(commits: list[_Commit]) -> list[tuple[str, int]]:
    """Return the active data folders with their batch counts, oldest first."""
    active = []
    for commit in commits:
        if commit.kind == _CHANGES:
            active.append((commit.folder, 1))
        else:
            start = int(commit.batch) if commit.kind == _TAIL else 0
            active[start:] = [
                (commit.folder, sum(count for _, count in active[start:]))
            ]
    return active
