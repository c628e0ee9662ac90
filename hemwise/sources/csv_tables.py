"""CSV input tables and their required and optional columns."""

from pyspark.sql import DataFrame, SparkSession

from hemwise.operators.running import with_row_number
from hemwise.schemas import LIMB_MEASURES, TABLES
from hemwise.sources.csv_files import ORIGIN, CsvFiles

ID_COLUMNS = {
    "raw_garments": "line_id",
    "study_titles": "title_id",
    "wearers": "wearer_id",
}
OPTIONAL_COLUMNS = {
    "raw_garments": ("crawled_at",),
    "wearers": ("bottom_size", *LIMB_MEASURES),
}


def required_columns(table_name: str) -> list[str]:
    """Return the columns that every file of a table must contain."""
    optional = ID_COLUMNS.get(table_name), *OPTIONAL_COLUMNS.get(table_name, ())
    return [name for name in TABLES[table_name].names if name not in optional]


def read_csv_table(
    spark: SparkSession, path: str, table_name: str, checked: bool = False
) -> DataFrame:
    """Read one of :data:`hemwise.schemas.TABLES` using :meth:`CsvFiles.read`.

    Raises ``ValueError`` if a file is missing a required column. If any file is missing the ID
    column, all rows are assigned sequential IDs from 1, ordered by file path and record position.
    """
    files = CsvFiles.under(spark, path)
    id_column = ID_COLUMNS.get(table_name)
    files.require(required_columns(table_name))
    if not id_column or not files.lacking([id_column]):
        return files.read(TABLES[table_name], checked=checked)
    df = files.read(TABLES[table_name], checked=checked, with_origin=True)
    return with_row_number(df.drop(id_column), ORIGIN, id_column).select(
        df.drop(*ORIGIN).columns
    )
