"""Parse crawled size charts: JSON arrays with one object per size and shop-specific keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.functions import strict_json
from hemwise.functions.measures import resolve_girth
from hemwise.functions.text import trim
from hemwise.operators.reshape import select_with_pushdown_barrier
from hemwise.schemas import GENDERS

# Chart keys for the size label, sleeve length, leg length, calf width and calf girth.
SIZE_KEY = "사이즈"
ARM_KEY = "소매길이"
LEG_KEY = "다리길이"
CALF_WIDTH_KEY = "종아리단면"
CALF_GIRTH_KEY = "종아리둘레"


def extract_first_entry_keys(json_column: Column | str) -> Column:
    """Return the keys of the object at index 0 of a strict JSON array, or null for other input."""
    first_entry = F.get(strict_json.parse_array(json_column), 0)
    return F.map_keys(strict_json.members(first_entry))


def get_distinct_keys(charts: DataFrame, json_column: str = "size_detail") -> DataFrame:
    """Return the distinct keys across the charts' first entries, in the ``cate`` column."""
    return charts.select(
        F.explode(extract_first_entry_keys(json_column)).alias("cate")
    ).distinct()


def explode_chart_entries(charts: DataFrame) -> DataFrame:
    """Return one row per JSON object, with its ``entry_no``, ``size_label`` and ``cells`` map."""
    elements = F.posexplode(strict_json.parse_array("size_detail"))
    return (
        charts.select("*", elements.alias("place", "entry"))
        .where(strict_json.is_object(F.col("entry")))
        .withColumns(
            {
                "entry_no": F.col("place") + 1,
                "cells": strict_json.members(F.col("entry")),
            }
        )
        .withColumn("size_label", strict_json.label_value(F.col("cells")[SIZE_KEY]))
        .drop("size_detail", "place", "entry")
    )


def parse_centimetres(cell: Column) -> Column:
    """Parse a cell as a number. Ranges, values with units and other non-numeric text yield null."""
    return strict_json.numeric_value(cell, padded=True)


def extract_chart_measures(charts: DataFrame) -> DataFrame:
    """Return one row per chart, size and measurement."""
    entry_key = ("chart_id", "entry_no")
    return (
        explode_chart_entries(charts)
        .select(
            *entry_key,
            "size_label",
            F.explode_outer("cells").alias("measure_key", "cell")
        )
        .where(F.col("measure_key") != SIZE_KEY)
        .select(
            *entry_key,
            "measure_key",
            "size_label",
            parse_centimetres(F.col("cell")).alias("value_cm")
        )
    )


def compute_key_coverage(charts: DataFrame) -> DataFrame:
    """Count the charts and brands using each key, and the charts using it in their first entry."""
    entry_keys = F.transform(
        strict_json.parse_array("size_detail"),
        lambda entry: F.map_keys(strict_json.members(entry)),
    )
    distinct_keys = F.array_distinct(F.flatten(F.array_compact("entry_keys")))
    in_first_entry = F.array_contains(F.get("entry_keys", 0), F.col("measure_key"))
    return (
        charts.select(trim("brand").alias("brand"), entry_keys.alias("entry_keys"))
        .withColumn("measure_key", F.explode(distinct_keys))
        .groupBy("measure_key")
        .agg(
            F.count("*").alias("charts"),
            F.count_if(in_first_entry).alias("first_charts"),
            F.count_distinct("brand").alias("brands"),
        )
    )


def extract_limb_measures(charts: DataFrame) -> DataFrame:
    """Return men's and women's chart entries with a nonzero ``arm``, ``leg`` or ``calf``."""

    def parse_measure(key: str) -> Column:
        return F.coalesce(parse_centimetres(F.col("cells")[key]), F.lit(0.0))

    limbs = select_with_pushdown_barrier(
        explode_chart_entries(charts.where(F.col("gender").isin(*GENDERS))),
        ["chart_id", "entry_no", "gender"],
        size_label=F.col("size_label"),
        arm=parse_measure(ARM_KEY),
        leg=parse_measure(LEG_KEY),
        calf=resolve_girth(
            parse_measure(CALF_WIDTH_KEY), parse_measure(CALF_GIRTH_KEY)
        ),
    )
    return limbs.where((F.col("arm") != 0) | (F.col("leg") != 0) | (F.col("calf") != 0))
