"""Job that ingests the manually maintained CSV files of known wearers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemwise.schemas import WEARERS
from hemwise.sources.csv_files import FILE, POSITION, CsvFiles
from hemwise.sources.csv_tables import required_columns
from hemwise.sources.outputs import publish
from hemwise.sources.tables import create_local_df


def ingest_wearers(spark: SparkSession, wearers_csv: str, output: str) -> DataFrame:
    """Load wearer CSV files into the ``wearers`` table, resolving columns by each file's header.

    Rows are identified by ``file_name`` and a 1-based ``row_no``. Files missing a required column
    are skipped and listed in ``refused``, with one row per missing column.
    """
    files = CsvFiles.under(spark, wearers_csv)
    required = required_columns("wearers")
    input_schema = StructType([field for field in WEARERS if field.name != "wearer_id"])
    # Each file is already read by a single task, so this window does not limit parallelism further.
    row_no = F.row_number().over(Window.partitionBy(FILE).orderBy(POSITION))
    records = files.having(required).read(input_schema, with_origin=True)
    wearers = records.select(
        F.substring_index(FILE, "/", -1).alias("file_name"),
        row_no.alias("row_no"),
        *input_schema.names
    )
    rejected_files = create_local_df(
        spark, files.lacking(required), "file string, missing_column string"
    )
    with publish(spark, output) as run:
        run.write("refused", rejected_files)
        return run.write("wearers", wearers)
