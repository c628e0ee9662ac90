"""Incremental discovery of source files that a job has not yet processed."""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemwise.sources.batch_table import BatchTable
from hemwise.sources.folders import as_pattern, is_folder
from hemwise.sources.tables import create_local_df


@dataclass(frozen=True)
class FileBatch:
    """New files in ``source``, keyed by path, size and mtime, so overwritten files count as new."""

    source: str
    files: list[tuple[str, int, int]]
    ledger: BatchTable

    @property
    def name(self) -> str:
        """A deterministic batch ID hashed from the file list."""
        return sha256(repr(self.files).encode()).hexdigest()[:20]

    def read(self, schema: StructType) -> DataFrame:
        """Read this batch's Parquet files without opening any other source file."""
        spark = self.ledger.spark
        options = {"basePath": self.source} if is_folder(spark, self.source) else {}
        paths = (as_pattern(path) for path, _, _ in self.files)
        return spark.read.schema(schema).options(**options).parquet(*paths)

    def mark_done(self) -> None:
        """Record the files as processed in the ledger so that later runs skip them."""
        self.ledger.merge(
            self.name,
            create_local_df(self.ledger.spark, self.files, self.ledger.schema),
        )


def find_new_files(
    spark: SparkSession, source: str, ledger_path: str
) -> FileBatch | None:
    """List source files not yet in the ledger without reading them; return ``None`` if none."""
    files_df = spark.read.format("binaryFile").load(source)
    files_df = files_df.select(
        "path", "length", F.unix_micros("modificationTime").alias("written_at")
    )
    ledger = BatchTable(spark, ledger_path, files_df.schema)
    new_files = files_df.join(ledger.read(), files_df.columns, "left_anti").collect()
    return (
        FileBatch(source, sorted(map(tuple, new_files)), ledger) if new_files else None
    )
