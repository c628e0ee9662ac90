"""Fit errors: how much larger a garment is than each known wearer of its size.

An error is 0 if the garment's measure is missing, and null if only the wearer's is missing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.chart_mapping import extract_chart_garments
from hemwise.catalog.charts import extract_limb_measures
from hemwise.catalog.crawl import normalize_crawl
from hemwise.catalog.feed import GARMENT_KEY, PULL_KEY, explode_product_sizes
from hemwise.fitting.wearers import SIZE_COLUMNS, SIZE_KEY, explode_wearer_sizes
from hemwise.functions.measures import fit_error, to_body_scale
from hemwise.functions.text import first_letter
from hemwise.operators.joins import join_panel
from hemwise.schemas import BODY_MEASURES, GARMENT_MEASURES, GENDERS, LIMB_MEASURES


def get_comparable_measures(
    garment: Mapping[str, Column] | Column,
) -> dict[str, Column]:
    """Convert a feed garment's six measures to body scale for comparison with a wearer's.

    A waistband sits on the pelvis, so the garment's waist is used as its pelvis when present.
    """
    values = {
        measure: to_body_scale(measure, garment[measure])
        for measure in GARMENT_MEASURES
    }
    waist = values["waist"]
    return values | {"pelvis": F.when(waist != 0, waist).otherwise(values["pelvis"])}


def compute_product_fit_errors(
    products: DataFrame,
    wearers: DataFrame,
    sex: str | None = None,
    size_column: str = "top_size",
) -> DataFrame:
    """Compute the six fit errors of each assembled product for every wearer of a size it offers.

    Wearers are matched on the ``sex`` code, which defaults to the code for the product's gender.
    """
    sizes = explode_product_sizes(products).withColumn(
        "sex", F.lit(sex) if sex else first_letter("gender")
    )
    return join_panel(
        sizes, explode_wearer_sizes(wearers, [size_column]), SIZE_KEY
    ).select(
        "product_id",
        "wearer_id",
        "product_name",
        "gender",
        "category",
        "size_label",
        *_fit_error_columns(_comparable_measure_columns()),
    )


def compute_mean_fit_errors(
    pulls: DataFrame, wearers: DataFrame, size_column: str = "top_size"
) -> DataFrame:
    """Compute each normalized pull's six fit errors, averaged over wearers of its sex and size.

    The mean error equals the error against the mean body, so each pull joins to one pre-aggregated
    row. No aggregation is needed after the join, so ``pulls`` can be a streaming DataFrame.
    """
    mean_body = F.struct(
        *(F.avg(f"body.{measure}").alias(measure) for measure in GARMENT_MEASURES)
    )
    wearer_means = (
        explode_wearer_sizes(wearers, [size_column])
        .groupBy(*SIZE_KEY)
        .agg(F.count("*").alias("wearer_count"), mean_body.alias("body"))
    )
    return join_panel(
        pulls.withColumn("sex", first_letter("gender")), wearer_means, SIZE_KEY
    ).select(
        *PULL_KEY,
        *GARMENT_KEY,
        "wearer_count",
        *_fit_error_columns(_comparable_measure_columns()),
    )


def compute_crawl_fit_errors(crawl: DataFrame, wearers: DataFrame) -> DataFrame:
    """Compute the five fit errors per valid crawl line and wearer of the same sex and top size."""
    lines = normalize_crawl(crawl).withColumn("sex", first_letter("gender"))
    values = {
        measure: to_body_scale(measure, F.col(measure)) for measure in BODY_MEASURES
    }
    return join_panel(
        lines, explode_wearer_sizes(wearers, ["top_size"]), SIZE_KEY
    ).select(
        "line_id",
        "wearer_id",
        "product_key",
        "gender",
        "size_label",
        *_fit_error_columns(values),
    )


def compute_limb_fit_errors(charts: DataFrame, wearers: DataFrame) -> DataFrame:
    """Compute arm, leg and calf fit errors per chart entry and wearer of the same sex and size."""
    entries = extract_limb_measures(charts).withColumn("sex", first_letter("gender"))
    values = {measure: F.col(measure) for measure in LIMB_MEASURES}
    return join_panel(
        entries, explode_wearer_sizes(wearers, SIZE_COLUMNS), SIZE_KEY
    ).select(
        "chart_id", "entry_no", "wearer_id", "size_label", *_fit_error_columns(values)
    )


def compute_chart_fit_errors(charts: DataFrame, wearers: DataFrame) -> DataFrame:
    """Compute all nine fit errors of each chart entry, normalizing shop-specific measure names."""
    entries = extract_chart_garments(charts.where(F.col("gender").isin(*GENDERS)))
    entries = entries.withColumn("sex", first_letter("gender"))
    values = _comparable_measure_columns() | {
        measure: F.col(measure) for measure in LIMB_MEASURES
    }
    return join_panel(
        entries, explode_wearer_sizes(wearers, SIZE_COLUMNS), SIZE_KEY
    ).select(
        "chart_id", "entry_no", "wearer_id", "size_label", *_fit_error_columns(values)
    )


def _comparable_measure_columns() -> dict[str, Column]:
    return get_comparable_measures(
        {measure: F.col(measure) for measure in GARMENT_MEASURES}
    )


def _fit_error_columns(garment_values: Mapping[str, Column]) -> list[Column]:
    return [
        fit_error(value, F.col(f"body.{measure}")).alias(f"{measure}_error")
        for measure, value in garment_values.items()
    ]
