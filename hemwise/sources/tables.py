"""Read and write Parquet tables with explicit schemas."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemwise.schemas import TABLES
from hemwise.sources.folders import is_file

MAX_BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, so no file is opened for schema inference."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`hemwise.schemas.TABLES` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a path that must not exist yet, and read it back."""
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder, splitting any backlog into bounded micro-batches."""
    if is_file(spark, path):
        # The file source accepts only folders and globs, so convert a single file path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return a streaming DataFrame."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
