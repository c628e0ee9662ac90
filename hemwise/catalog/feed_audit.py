"""Data quality and assortment reports for the shop feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.feed import GARMENT_KEY
from hemwise.functions.measures import is_finite, is_numeric, measured, to_number
from hemwise.functions.text import trim
from hemwise.operators.joins import lookup
from hemwise.schemas import FEED_MEASURES, GARMENT_MEASURES
from hemwise.sources.scratch import materialize

# 2**13 registers give a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13


def audit_measures(feed: DataFrame) -> DataFrame:
    """Profile each measure column by brand.

    Values are counted as null, unparsable, non-finite, zero, negative or positive.
    """
    text, number = F.col("text"), F.col("number")
    unpivoted = (
        feed.withColumn("brand", trim("brand"))
        .unpivot("brand", list(FEED_MEASURES), "measure_column", "text")
        .withColumn("number", F.when(is_numeric(text), to_number(text)))
    )
    finite = is_finite(number)
    return unpivoted.groupBy("brand", "measure_column").agg(
        F.count_if(text.isNull()).alias("null_count"),
        F.count_if(text.isNotNull() & number.isNull()).alias("unparsable_count"),
        F.count_if(~finite).alias("nonfinite_count"),
        F.count_if(number == 0).alias("zero_count"),
        F.count_if(finite & (number < 0)).alias("negative_count"),
        F.count_if(finite & (number > 0)).alias("positive_count"),
    )


def find_variant_conflicts(pulls: DataFrame) -> DataFrame:
    """Find measures with conflicting values across normalized pulls of the same product and size.

    A single aggregation detects all conflicts, so only conflicting values are exploded and counted.
    """

    def name_if_conflicting(measure: str) -> Column:
        return F.when(F.min(measure) < F.max(measure), measure)

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*GARMENT_KEY).alias("garment")
    measures = {
        measure: measured(F.col(measure)).alias(measure) for measure in GARMENT_MEASURES
    }
    pulls = materialize(pulls.select(join_key, "listing_id", *measures.values()))
    conflicting_measures = F.array_compact(
        F.array(*map(name_if_conflicting, measures))
    ).alias("disputed")
    conflicting_garments = (
        pulls.groupBy("garment").agg(conflicting_measures).where(F.size("disputed") > 0)
    )
    values = (
        lookup(pulls, conflicting_garments, ["garment"])
        .withColumn("measure", F.explode("disputed"))
        .withColumn(
            "value",
            F.coalesce(*(F.when(F.col("measure") == m, F.col(m)) for m in measures)),
        )
        .dropna(subset="value")
    )
    # One row per distinct value and one per distinct listing, with the other column null.
    group_keys = ["garment", "measure"]
    count_columns = ["value", "listing_id"]
    distinct = values.groupingSets(
        [[*group_keys, name] for name in count_columns], *group_keys, *count_columns
    ).count()
    conflicts = distinct.groupBy(*group_keys).agg(
        F.min("value").alias("low_cm"),
        F.max("value").alias("high_cm"),
        F.count("value").alias("distinct_values"),
        F.count("listing_id").alias("listings"),
    )
    return conflicts.select("garment.*", *conflicts.columns[1:])


def summarize_brand_assortment(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct products and listings per brand, by month and for ``all``.

    The feed is scanned once: monthly HyperLogLog sketches are merged to get the overall estimates.
    """
    id_columns = {"products": "product_id", "listings": "listing_id"}
    monthly = (
        feed.where(F.col("brand").isNotNull())
        .groupBy(
            trim("brand").alias("brand"), F.trunc("fetched_at", "month").alias("month")
        )
        .agg(
            F.count("*").alias("deliveries"),
            *(
                F.hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
                for name, column in id_columns.items()
            ),
        )
    )
    periods = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    return (
        monthly.withColumn("fetch_month", periods)
        .groupBy("brand", "fetch_month")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )
