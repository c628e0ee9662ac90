"""Queries over the crawled JSON size charts."""

from pyspark.sql import DataFrame, SparkSession

from hemwise.catalog import chart_mapping, charts
from hemwise.fitting.errors import compute_chart_fit_errors, compute_limb_fit_errors
from hemwise.sources.tables import read_table


def size_chart_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each chart into one typed row per size and measurement.

    ``value_cm`` is null for ranges and non-numeric text. Charts that are not strict JSON are skipped.
    """
    return charts.extract_chart_measures(_load_charts(spark, data_dir))


def size_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charts and brands that use each measurement key.

    The key inventory reads only each chart's first entry, so it misses keys with ``first_charts`` 0.
    """
    return charts.compute_key_coverage(_load_charts(spark, data_dir))


def size_key_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert size charts to feed rows, mapping shop-specific keys to the standard columns.

    This lets any consumer of the shop feed process crawled charts. A key that could mean either a
    width or a circumference is interpreted consistently within a chart.
    """
    return chart_mapping.charts_to_feed(_load_charts(spark, data_dir))


def size_key_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each measurement key is mapped, to help identify common unmapped keys."""
    keys = charts.compute_key_coverage(_load_charts(spark, data_dir)).select(
        "measure_key", "charts"
    )
    return chart_mapping.classify_measure_keys(keys)


def limb_fit_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arm, leg and calf fit errors between chart sizes and known wearers.

    Only the standard Korean keys are read; ``chart_fit_error`` also maps shop-specific keys.
    """
    return compute_limb_fit_errors(
        _load_charts(spark, data_dir), read_table(spark, data_dir, "wearers")
    )


def chart_fit_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six body and three limb fit errors between chart sizes and known wearers."""
    return compute_chart_fit_errors(
        _load_charts(spark, data_dir), read_table(spark, data_dir, "wearers")
    )


def _load_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "size_charts")
