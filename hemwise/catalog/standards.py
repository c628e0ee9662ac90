"""Market size standards per category, gender and size, and outlier detection against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemwise.catalog.feed import GARMENT_KEY
from hemwise.functions.measures import count_true, is_measured, measured
from hemwise.operators.joins import lookup
from hemwise.operators.quantiles import quantiles
from hemwise.operators.ranking import first_row_per_group
from hemwise.operators.reshape import pivot_measures, unpivot_measures
from hemwise.schemas import CM_PER_INCH, GARMENT_MEASURES

PEER_GROUP_KEY = ("category", "gender", "size_label")
LETTER_SIZES = ("XS", "S", "M", "L", "XL", "XXL", "3XL")
# Common data entry errors, mapped to the factor that corrects each one.
CORRECTION_FACTORS = {
    "millimetres": 0.1,
    "inches": CM_PER_INCH,
    "girth_as_width": 0.5,
    "width_as_girth": 2.0,
}


def compute_size_standards(
    garments: DataFrame, measures: Sequence[str] = GARMENT_MEASURES
) -> DataFrame:
    """Compute the exact quartiles of each measure per category, gender and size."""
    values = unpivot_measures(
        garments.dropna(subset=PEER_GROUP_KEY), PEER_GROUP_KEY, measures
    )
    probabilities = {"q1_cm": 0.25, "median_cm": 0.5, "q3_cm": 0.75}
    return quantiles(
        values, [*PEER_GROUP_KEY, "measure"], probabilities
    ).withColumnRenamed("count", "garments")


def find_outliers(
    garments: DataFrame,
    standards: DataFrame,
    *,
    iqr_multiplier: float = 3.0,
    min_iqr_cm: float = 2.0,
    min_garments: int = 5,
) -> DataFrame:
    """Return values more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.

    ``low_cm`` and ``high_cm`` are the inclusive bounds of the accepted range.
    """
    margin = (
        F.greatest(F.col("q3_cm") - F.col("q1_cm"), F.lit(min_iqr_cm)) * iqr_multiplier
    )
    bounds = standards.where(F.col("garments") >= min_garments).withColumns(
        {"low_cm": F.col("q1_cm") - margin, "high_cm": F.col("q3_cm") + margin}
    )
    values = unpivot_measures(
        garments, ["product_id", *PEER_GROUP_KEY], GARMENT_MEASURES
    )
    return (
        lookup(
            values.withColumnRenamed("value", "value_cm"),
            bounds,
            [*PEER_GROUP_KEY, "measure"],
        )
        .where(~_is_within_bounds(F.col("value_cm")))
        .select(*GARMENT_KEY, "measure", "value_cm", "median_cm", "low_cm", "high_cm")
    )


def explain_outliers(outliers: DataFrame) -> DataFrame:
    """Infer the most likely ``mistake`` and ``repaired_cm`` for each :func:`find_outliers` row.

    Of the :data:`CORRECTION_FACTORS` that bring the value within bounds, use the one whose result
    is closest to the median. Both columns are null if none qualifies.
    """

    def try_correction(error_type: str, factor: float) -> Column:
        corrected_cm = F.col("value_cm") * factor
        deviation = F.abs(corrected_cm - F.col("median_cm")).alias("gap")
        correction = F.struct(
            deviation,
            F.lit(error_type).alias("mistake"),
            corrected_cm.alias("repaired_cm"),
        )
        return F.when(_is_within_bounds(corrected_cm), correction)

    best_correction = F.least(
        *(
            try_correction(error_type, factor)
            for error_type, factor in CORRECTION_FACTORS.items()
        )
    )
    return outliers.withColumn("best", best_correction).select(
        *GARMENT_KEY, "measure", "value_cm", "best.mistake", "best.repaired_cm"
    )


def impute_missing_measures(garments: DataFrame, standards: DataFrame) -> DataFrame:
    """Impute each missing measure with its peer group median, or 0 if under half the group has it.

    The threshold prevents a few bad records from populating measures that do not apply to a
    category, such as a shirt's thigh.
    """
    peer_counts = garments.groupBy(*PEER_GROUP_KEY).agg(F.count("*").alias("peers"))
    eligible_standards = standards.join(peer_counts, list(PEER_GROUP_KEY)).where(
        F.col("garments") * 2 >= F.col("peers")
    )
    medians = pivot_measures(
        eligible_standards,
        PEER_GROUP_KEY,
        F.col("median_cm"),
        GARMENT_MEASURES,
        "median",
    )

    def impute(measure: str) -> Column:
        return F.coalesce(
            measured(F.col(measure)), f"median.{measure}", F.lit(0.0)
        ).alias(measure)

    def is_imputed(measure: str) -> Column:
        return ~is_measured(F.col(measure)) & F.isnotnull(f"median.{measure}")

    return lookup(garments, medians, PEER_GROUP_KEY, "left").select(
        *GARMENT_KEY,
        *map(impute, GARMENT_MEASURES),
        count_true(map(is_imputed, GARMENT_MEASURES)).alias("filled_count"),
    )


def compute_grading_steps(garments: DataFrame) -> DataFrame:
    """Compute each measure's change from one numeric size of a product to the next that has it."""
    numeric_sizes = garments.where(F.col("product_id").isNotNull() & _is_numeric_size())
    # Partitions are bounded: one garment per product and label, and only 1,110 labels of 1-3 digits.
    size_window = Window.partitionBy("product_id", "measure").orderBy(
        F.col("size_label").try_cast("int"), "size_label"
    )
    steps = unpivot_measures(numeric_sizes, GARMENT_KEY, GARMENT_MEASURES).select(
        "product_id",
        "measure",
        F.col("size_label").alias("from_size"),
        F.lead("size_label").over(size_window).alias("to_size"),
        (F.lead("value").over(size_window) - F.col("value")).alias("step_cm"),
    )
    return steps.where(F.col("to_size").isNotNull()).withColumn(
        "shrinks", F.col("step_cm") < 0
    )


def convert_letter_sizes(standards: DataFrame) -> DataFrame:
    """Map letter sizes to the numeric size with the closest median; the most common wins ties."""
    join_keys = ["category", "gender", "measure"]
    letter_sizes = standards.where(F.col("size_label").isin(*LETTER_SIZES)).select(
        *join_keys,
        F.col("size_label").alias("letter_size"),
        F.col("median_cm").alias("letter_cm"),
    )
    # Join fan-out is bounded: each numeric size matches at most seven letter sizes.
    candidates = (
        standards.where(_is_numeric_size())
        .join(letter_sizes, join_keys)
        .withColumn("gap_cm", F.col("letter_cm") - F.col("median_cm"))
    )
    order_by = [F.abs("gap_cm"), F.desc("garments"), "size_label"]
    return first_row_per_group(
        candidates, [*join_keys, "letter_size"], order_by
    ).select(
        *join_keys, "letter_size", F.col("size_label").alias("numeric_size"), "gap_cm"
    )


def _is_within_bounds(value: Column) -> Column:
    return value.between(F.col("low_cm"), F.col("high_cm"))


def _is_numeric_size() -> Column:
    return F.col("size_label").rlike(r"\A[0-9]{1,3}\z")
