"""Read and write UTF-8 CSV files with a header, in a dialect that preserves strings exactly.

Values with commas, quotes or line breaks are quoted and embedded quotes are doubled. An unquoted
empty value is null and a quoted one is an empty string. Spark cannot split multiline CSV files, so
large inputs should be delivered as multiple files.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial, reduce
from io import StringIO
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hemwise.sources.folders import as_pattern, read_first_bytes
from hemwise.sources.tables import create_local_df

RAW_RECORD = "raw_record"
FILE, POSITION = ORIGIN = "_file", "_position"

_MAX_HEADER_BYTES = 2**16
_HEADER_READ_CONCURRENCY = 32
_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark reads a quoted empty value as null unless nullValue is overridden. Two Unicode
# noncharacters serve as the sentinel; unquoted empty values are still null.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": "\ufdd0\ufdd1"}

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Spark type for each inferred column kind, ordered from narrowest to widest.
_SPARK_TYPES = {"integer": "bigint", "decimal": "double", "text": "string"}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files to a folder that must not exist yet, and read them back."""
    df.write.options(**_WRITE_OPTIONS).csv(path)
    return df.sparkSession.read.options(**_READ_OPTIONS).csv(path, df.schema)


class Header(NamedTuple):
    """A CSV header. If ``line_end`` is unset, Spark infers it from the first line break."""

    names: tuple[str, ...]
    line_end: str | None = None


@dataclass(frozen=True)
class CsvFiles:
    """CSV file paths grouped by header."""

    spark: SparkSession
    by_header: Mapping[Header, Sequence[str]]

    @classmethod
    def under(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Discover the non-empty files at a path, reading only their first bytes."""
        files = sorted(map(unquote, spark.read.text(path).inputFiles()))
        by_header = defaultdict(list)
        with ThreadPoolExecutor(_HEADER_READ_CONCURRENCY) as pool:
            for file, header in zip(
                files, pool.map(partial(_header, spark), files), strict=True
            ):
                by_header[header].append(file)
        return cls(
            spark,
            {header: files for header, files in by_header.items() if header.names},
        )

    def lacking(self, columns: Sequence[str]) -> list[tuple[str, str]]:
        """Return a ``(file, column)`` pair for each of ``columns`` missing from a file."""
        files = (
            (file, header.names)
            for header, files in self.by_header.items()
            for file in files
        )
        return [
            (file, name)
            for file, present in files
            for name in columns
            if name not in present
        ]

    def having(self, columns: Sequence[str]) -> "CsvFiles":
        """Return the files that contain all of ``columns``."""
        matching_headers = (
            header for header in self.by_header if set(columns) <= set(header.names)
        )
        return replace(
            self,
            by_header={header: self.by_header[header] for header in matching_headers},
        )

    def require(self, columns: Sequence[str]) -> None:
        """Raise a ``ValueError`` if any file is missing one of ``columns``."""
        for file, name in self.lacking(columns):
            raise ValueError(f"The header of {file} lacks the column {name!r}.")

    def read(
        self, schema: StructType, *, checked: bool = False, with_origin: bool = False
    ) -> DataFrame:
        """Read the schema's columns by name. Missing and unparseable values become null.

        ``checked`` adds ``RAW_RECORD``, the raw text of each record with a type mismatch or the
        wrong number of fields. Spark validates only the columns a query reads, so materialize the
        result before pruning columns. ``with_origin`` adds each record's source ``FILE`` and a
        ``POSITION`` that increases monotonically within that file.
        """
        corrupt_fields = [StructField(RAW_RECORD, StringType())] if checked else []
        # The path is percent-encoded, but its plus signs must not be decoded as spaces.
        file_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        origin_columns = (
            {FILE: file_path, POSITION: F.monotonically_increasing_id()}
            if with_origin
            else {}
        )

        def read_file_group(header: Header, files: Sequence[str]) -> DataFrame:
            names, missing_columns = header.names, {}
            file_fields = [
                StructField(f"_{i}", StringType()) for i in range(len(names))
            ]
            for field in schema:
                if field.name in names:
                    file_fields[names.index(field.name)] = field
                else:
                    missing_columns[field.name] = F.lit(None).cast(field.dataType)
            df = self.spark.read.options(**_READ_OPTIONS).csv(
                list(map(as_pattern, files)),
                StructType(file_fields + corrupt_fields),
                lineSep=header.line_end,
                columnNameOfCorruptRecord=RAW_RECORD,
            )
            projection = (f"`{field.name}`" for field in [*schema, *corrupt_fields])
            return df.withColumns(missing_columns | origin_columns).select(
                *projection, *origin_columns
            )

        file_groups = self.by_header or {Header(tuple(schema.names)): []}
        return reduce(
            DataFrame.union, map(read_file_group, file_groups, file_groups.values())
        )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the schema's columns from CSV files by name. Every file must contain all of them.

    Without a schema, all files must share the same header, and every column is read as a string.
    """
    files = CsvFiles.under(spark, path)
    if schema:
        files.require(schema.names)
        return files.read(schema)
    if len(files.by_header) > 1:
        first, second, *_ = (paths[0] for paths in files.by_header.values())
        raise ValueError(f"The headers of {first} and {second} differ.")
    return spark.read.options(**_READ_OPTIONS).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the schema inferred by :func:`describe_csv`."""
    raw_df = read_csv(spark, path)
    columns = sorted(describe_csv(spark, path).collect())
    positional_df = _with_positional_columns(raw_df)
    typed_columns = (
        positional_df[column.column_no - 1].try_cast(_SPARK_TYPES[column.kind])
        for column in columns
    )
    return positional_df.select(*typed_columns).toDF(*raw_df.columns)


def describe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile CSV files, returning each column's name, inferred type and non-empty value count.

    All values are scanned. Spark's schema inference is not used because it parses size labels such
    as ``55F`` as numbers and would need a second pass for the counts.
    """
    raw_df = read_csv(spark, path)
    positional_df = _with_positional_columns(raw_df)
    cell = F.col("cell")
    type_rank = (
        F.when(cell.rlike(_INTEGER_PATTERN), 0)
        .when(cell.rlike(_DECIMAL_PATTERN), 1)
        .otherwise(2)
    )
    inferred_type = F.get(F.lit(list(_SPARK_TYPES)), F.max(type_rank))
    stats_df = (
        positional_df.select(
            F.posexplode(F.array(*positional_df.columns)).alias("place", "cell")
        )
        .where(cell != "")
        .groupBy("place")
        .agg(inferred_type.alias("kind"), F.count("*").alias("cells"))
    )
    header_df = create_local_df(
        spark, list(enumerate(raw_df.columns)), "place int, column_name string"
    )
    return header_df.join(stats_df, "place", "left").select(
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.coalesce("kind", F.lit("text")).alias("kind"),
        F.coalesce("cells", F.lit(0)).alias("filled_cells"),
    )


def _header(spark: SparkSession, file: str) -> Header:
    prefix = read_first_bytes(spark, file, _MAX_HEADER_BYTES).decode(
        "utf-8-sig", errors="replace"
    )
    buffer = StringIO(prefix, newline="")
    names = next(filter(None, csv.reader(buffer)), [])
    # Spreadsheets use LF for line breaks within a cell but terminate records with CRLF.
    has_mixed_newlines = "\n" in "".join(names) and prefix[: buffer.tell()].endswith(
        "\r\n"
    )
    return Header(
        tuple(name.strip() for name in names), "\r\n" if has_mixed_newlines else None
    )


def _with_positional_columns(df: DataFrame) -> DataFrame:
    """Rename columns by position, since header names may contain dots and backticks."""
    return df.toDF(*(f"cell_{i}" for i in range(len(df.columns))))
