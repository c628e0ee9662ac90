"""The panel of known wearers: people whose measurements and sizes were recorded manually."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.schemas import GARMENT_MEASURES, LIMB_MEASURES

SIZE_COLUMNS = ("top_size", "bottom_size")
SIZE_KEY = ("sex", "size_label")


def stated_size(size: Column | str) -> Column:
    """Normalize a wearer's size to match garment labels; spreadsheets turn ``95`` into ``95.0``."""
    return F.regexp_replace(size, r"\.0\z", "")


def explode_wearer_sizes(
    wearers: DataFrame, size_columns: Sequence[str] = SIZE_COLUMNS
) -> DataFrame:
    """Return one row per wearer and distinct stated size, with their measurements in ``body``."""
    sizes = F.array_distinct(F.array(*map(stated_size, size_columns)))
    return wearers.select(
        "wearer_id",
        "sex",
        F.explode(sizes).alias("size_label"),
        F.struct(*GARMENT_MEASURES, *LIMB_MEASURES).alias("body"),
    ).dropna(subset=SIZE_KEY)
