"""From the crawl, with one row per size of a product per visit, to shapes and products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.functions.measures import (
    sum_columns,
    all_of,
    count_true,
    resolve_girth,
    is_finite,
    proportions,
)
from hemwise.functions.text import last_two_words
from hemwise.schemas import BODY_MEASURES, CRAWL_MEASURES, GENDERS

PRODUCT_TEXT_COLUMNS = ("brand", "category", "title", "gender", "material")
LINES_PER_CHUNK = 1_000_000


def validate_crawl(crawl: DataFrame) -> DataFrame:
    """Add each row's ``outcome``: the first test that it fails, or ``ok``."""
    failures = (
        F.when(passes, None).otherwise(reason)
        for reason, passes in _validation_rules().items()
    )
    return crawl.withColumn("outcome", F.coalesce(*failures, F.lit("ok")))


def filter_valid_lines(crawl: DataFrame) -> DataFrame:
    """The rows whose outcome is ``ok``, selected by a filter that reaches the scan."""
    return crawl.where(all_of(_validation_rules().values()))


def normalize_crawl(crawl: DataFrame) -> DataFrame:
    """The usable rows, with a shoulder width and four girths in place of the nine measures."""
    return with_girths(filter_valid_lines(crawl))


def with_girths(lines: DataFrame) -> DataFrame:
    """:func:`crawl_girths` without its filter."""
    girths = {
        "shoulder": F.col("shoulder_width"),
        "chest": resolve_girth(F.col("breast_side"), F.col("breast_peripheral")),
        **{
            part: resolve_girth(
                F.col(f"{part}_section"), F.col(f"{part}_circumference")
            )
            for part in ("waist", "hip", "thigh")
        },
    }
    return lines.withColumns(girths).drop(*CRAWL_MEASURES)


def to_shape_ratios(rows: DataFrame) -> DataFrame:
    """Replace the five measures by their rounded proportions, which do not depend on the size."""
    return rows.withColumns(
        proportions({measure: F.col(measure) for measure in BODY_MEASURES})
    )


def filter_top_shapes(shapes: DataFrame) -> DataFrame:
    """The shapes that look like tops: with a shoulder and a chest but no waist."""
    return shapes.where(
        (F.col("shoulder") != 0) & (F.col("chest") != 0) & (F.col("waist") == 0)
    )


def filter_by_shoulder_ratio(
    shapes: DataFrame, gender: str, low: float, high: float
) -> DataFrame:
    """The shapes of one gender whose shoulder proportion is within a range, ends included."""
    return shapes.where(
        (F.col("gender") == gender) & F.col("shoulder").between(low, high)
    )


def guess_categories(crawl: DataFrame) -> DataFrame:
    """Each usable title with its last two words, a first guess for those who label titles."""
    guess = F.coalesce(last_two_words("title"), F.lit("null"))
    return filter_valid_lines(crawl).select(
        "line_id", "title", guess.alias("rough_category")
    )


def aggregate_crawl_products(crawl: DataFrame) -> DataFrame:
    """One row per product: the text and shape of its first usable line, and counts of its sizes.

    Each column is an aggregate of its own, so a query pays only for those that it uses.
    """
    lines = normalize_crawl(crawl)
    products = lines.groupBy("product_key").agg(
        *(
            F.min_by(name, "line_id").alias(name)
            for name in PRODUCT_TEXT_COLUMNS + BODY_MEASURES
        ),
        F.count("*").cast("int").alias("size_count"),
        F.count_distinct("size_label").cast("int").alias("distinct_sizes"),
    )
    measure_count = count_true(F.col(measure) != 0 for measure in BODY_MEASURES)
    return to_shape_ratios(products).withColumn("measure_count", measure_count)


def assemble_crawl_products(crawl: DataFrame) -> DataFrame:
    """One row per product: the text and shape of its first usable line, and every line's size.

    Lines are put in order stretch by stretch of the crawl, so for a much-visited product the last
    step only chains finished lists. Prefer :func:`crawl_products` where counts are enough.
    """

    def chained(rows: DataFrame, *keys: Column | str) -> DataFrame:
        in_order = F.sort_array(F.collect_list(F.struct("line.line_id", "sizes")))
        sizes = F.flatten(in_order["sizes"]).alias("sizes")
        return rows.groupBy(*keys).agg(
            F.min_by("line", "line.line_id").alias("line"), sizes
        )

    lines = normalize_crawl(crawl).select(
        "product_key",
        F.struct("line_id", *PRODUCT_TEXT_COLUMNS, *BODY_MEASURES).alias("line"),
        F.array("size_label").alias("sizes"),
    )
    stretches = chained(
        lines, "product_key", F.expr(f"line.line_id div {LINES_PER_CHUNK}")
    )
    products = to_shape_ratios(
        chained(stretches, "product_key").select("product_key", "sizes", "line.*")
    )
    return products.select(
        "product_key", *PRODUCT_TEXT_COLUMNS, "sizes", *BODY_MEASURES
    )


def register_temp_view(crawl: DataFrame, name: str = "cloth") -> None:
    """Make the uncleaned crawl available to the session's SQL, replacing an earlier view."""
    crawl.createOrReplaceTempView(name)


def _validation_rules() -> dict[str, Column]:
    """What a usable row must satisfy, by the reason given when it does not."""
    measures = [F.col(name) for name in CRAWL_MEASURES]
    return {
        "no_title": F.col("title").isNotNull(),
        "bad_gender": F.col("gender").isin(*GENDERS),
        "missing_measure": all_of(map(is_finite, measures)),
        "zero_sum": sum_columns(measures) != 0,
    }
