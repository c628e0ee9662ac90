"""Group codes and the category, gender, shape and material codebooks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemwise.catalog.materials import MATERIAL_CODES
from hemwise.functions.text import first_letter, trim, zero_padded
from hemwise.operators.joins import lookup
from hemwise.operators.running import with_row_number
from hemwise.schemas import BODY_MEASURES
from hemwise.sources.scratch import materialize
from hemwise.sources.tables import create_local_df

OTHER_GENDER = "etc"
GROUP_FIELDS = ("gender_code", "label_id", "measure_code", "size_count")


def build_category_codebook(category_labels: DataFrame) -> DataFrame:
    """Map each category title to its three-digit code, with ``line_no`` ordered by title."""
    return with_row_number(
        _build_label_lookup(category_labels), ["title"], "line_no"
    ).select(
        "line_no",
        F.col("title").alias("category_title"),
        zero_padded("label_id").alias("category_code"),
    )


def build_gender_codebook(products: DataFrame) -> DataFrame:
    """Build codes for the product genders (at most two after validation) and a catch-all value."""
    fallback = create_local_df(
        products.sparkSession, [(OTHER_GENDER,)], "gender string"
    )
    line_no = F.row_number().over(Window.orderBy("gender")).alias("line_no")
    genders = products.select("gender").union(fallback).distinct()
    return genders.select(
        line_no, "gender", first_letter("gender").alias("gender_code")
    )


def build_material_codebook(spark: SparkSession) -> DataFrame:
    """Return the known materials with their two-digit codes."""
    rows = [
        (line_no, *entry) for line_no, entry in enumerate(MATERIAL_CODES.items(), 1)
    ]
    return create_local_df(
        spark, rows, "line_no int, material_name string, material_code string"
    )


def assign_shape_codes(
    shapes: DataFrame, first: int = 1, after: Sequence[str] = ()
) -> DataFrame:
    """Assign a sequential ``line_no`` and ``measure_code`` to distinct shapes.

    Numbering starts at ``first``, in ascending order of the ``after`` columns and then the ratios.
    """
    numbered = with_row_number(shapes, [*after, *BODY_MEASURES], "line_no", first)
    return numbered.withColumn("measure_code", zero_padded("line_no"))


def build_shape_codebook(products: DataFrame) -> DataFrame:
    """Return each distinct shape with its sequential code and ``products`` count."""
    with_shape = products.where(F.col("shoulder").isNotNull())
    return assign_shape_codes(
        with_shape.groupBy(*BODY_MEASURES).agg(F.count("*").alias("products"))
    )


def combine_codebooks(
    categories: DataFrame, genders: DataFrame, shapes: DataFrame, materials: DataFrame
) -> DataFrame:
    """Left join the codebooks onto ``shapes`` by ``line_no``, padding with empty strings."""

    def fill_nulls(codebook: DataFrame) -> list[Column]:
        return [
            F.coalesce(name, F.lit("")).alias(name)
            for name in codebook.drop("line_no").columns
        ]

    joined = shapes
    for codebook in (categories, genders, materials):
        joined = joined.join(codebook, "line_no", "left")
    return joined.select(
        F.col("line_no").cast("int"),
        *fill_nulls(categories),
        *fill_nulls(genders),
        F.array(*BODY_MEASURES).alias("measure_ratios"),
        "measure_code",
        *fill_nulls(materials),
    )


def with_category_label(df: DataFrame, category_labels: DataFrame) -> DataFrame:
    """Add the ``label_id`` for each row's ``category``, or null if there is no match."""
    labels = _build_label_lookup(category_labels).withColumnRenamed("title", "_stated")
    with_join_key = df.withColumn("_stated", trim("category"))
    return lookup(with_join_key, labels, ["_stated"], "left").drop("_stated")


def with_group_code(products: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add a code such as ``m-7-012-4`` to products that have a ``label_id`` and a ``size_count``.

    Its fields are gender, category, shape and size count. The code is null if any field is null.
    """
    joined = lookup(
        products, shapes.select(*BODY_MEASURES, "measure_code"), BODY_MEASURES, "left"
    )
    is_complete = F.col("label_id").isNotNull() & F.col("measure_code").isNotNull()
    return joined.withColumn("gender_code", first_letter("gender")).withColumn(
        "group_code", F.when(is_complete, _concat_code_fields(GROUP_FIELDS))
    )


def assign_group_codes(
    products: DataFrame, category_labels: DataFrame, *extra_columns: str
) -> DataFrame:
    """Assign group codes using each product's ``category``, passing through ``extra_columns``."""
    materialized = materialize(
        products.select(
            *extra_columns, "category", "gender", "size_count", *BODY_MEASURES
        )
    )
    return with_group_code(
        with_category_label(materialized, category_labels),
        build_shape_codebook(materialized),
    )


def roll_up_groups(products: DataFrame) -> DataFrame:
    """Count products, distinct brands and distinct material codes for each group code prefix."""
    return (
        products.where(F.col("group_code").isNotNull())
        .rollup(*GROUP_FIELDS)
        .agg(
            F.count("*").alias("products"),
            F.count_distinct(trim("brand")).alias("brands"),
            F.count_distinct("material_code").alias("materials"),
            (len(GROUP_FIELDS) - F.bit_count(F.grouping_id())).alias("depth"),
        )
        .withColumn("code_prefix", _concat_code_fields(GROUP_FIELDS))
        .select("depth", "code_prefix", "products", "brands", "materials")
    )


def _build_label_lookup(category_labels: DataFrame) -> DataFrame:
    return category_labels.groupBy("title").agg(F.max("label_id").alias("label_id"))


def _concat_code_fields(fields: Sequence[str]) -> Column:
    return F.concat_ws("-", *(F.col(name).cast("string") for name in fields))
