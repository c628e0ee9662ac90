"""Queries over the crawled data: shapes, products, materials and group codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.catalog import codebooks, crawl, materials
from hemwise.jobs.incremental import extend_shape_book
from hemwise.schemas import BODY_MEASURES
from hemwise.sources.outputs import resolve_output_folder, publish, publish_table
from hemwise.sources.tables import read_table, table_path


def crawl_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each crawled row, and write the full accepted and rejected rows separately.

    A valid row has a title, the gender ``male`` or ``female``, and nine finite measures with a
    non-zero sum.
    """
    with publish(spark, output) as run:
        validated_df = crawl.validate_crawl(_load_crawl(spark, data_dir))
        written_df = run.write_sorted_out(
            "crawl", validated_df, F.col("outcome") == "ok"
        )
        return written_df.select("line_id", "outcome")


def crawl_circumferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each valid crawled row to one shoulder width and four circumferences.

    If a shop provides both a flat width and a circumference, the doubled width takes precedence.
    """
    return crawl.normalize_crawl(_load_crawl(spark, data_dir)).drop("crawled_at")


def shape_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape of each valid crawled row as five rounded ratios.

    Each measure is divided by the total and rounded to one decimal, so a style's sizes share a shape.
    """
    shapes = crawl.to_shape_ratios(crawl.normalize_crawl(_load_crawl(spark, data_dir)))
    return shapes.select(
        "line_id", "product_key", "gender", "size_label", *BODY_MEASURES
    )


def crawl_product_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crawled product with the list of its sizes.

    Text and shape come from the product's first valid row. Sizes are not deduplicated.
    """
    return crawl.assemble_crawl_products(_load_crawl(spark, data_dir))


def product_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measures and sizes of each crawled product.

    The counts show how much data is available for recommending a product.
    """
    products = _load_products(spark, data_dir)
    return products.select(
        "product_key", "measure_count", "size_count", "distinct_sizes"
    )


def female_shoulder_range(
    spark: SparkSession, data_dir: str, low: float = 0.2, high: float = 0.33
) -> DataFrame:
    """Return the women's products whose shoulder ratio is within the given range."""
    filtered_df = crawl.filter_by_shoulder_ratio(
        _load_products(spark, data_dir), "female", low, high
    )
    return filtered_df.select("product_key", "title", "shoulder", "chest")


def crawl_sql_view(
    spark: SparkSession, data_dir: str, gender: str = "male"
) -> DataFrame:
    """Select the crawled rows of one gender from the temporary view ``cloth`` using SQL.

    The view exposes the raw crawl and stays registered in the session for further queries.
    """
    crawl.register_temp_view(_load_crawl(spark, data_dir), "cloth")
    columns = "line_id, product_key, brand, title, gender, size_label"
    return spark.sql(
        f"SELECT {columns} FROM cloth WHERE gender = :gender", {"gender": gender}
    )


def material_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each crawled product's layer count and three main materials as a short code.

    ``10903`` is one layer, mostly of material 09, then 03. Equal codes suggest similar stretch.
    """
    encoded_df = materials.with_material_code(_load_products(spark, data_dir))
    return encoded_df.select("product_key", "material_code")


def material_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shell and lining materials by category.

    Materials without a code are included to help identify those that need one.
    """
    return materials.summarize_material_usage(_load_products(spark, data_dir))


def material_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose material cannot be fully encoded, with the reasons."""
    return materials.find_material_errors(_load_products(spark, data_dir))


def measure_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign a sequential code to each distinct product shape.

    The code is the third field of a group code. It can change when new shapes appear;
    use ``measure_labels_append`` for stable codes.
    """
    codebook = codebooks.build_shape_codebook(_load_products(spark, data_dir))
    labels = codebook.select("measure_code", *BODY_MEASURES, "products")
    return publish_table(labels, output, "measure_labels")


def measure_labels_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a persisted shape codebook for all crawled rows incrementally, month by month."""
    source_path = table_path(data_dir, "raw_garments")
    return extend_shape_book(spark, source_path, resolve_output_folder(spark, output))


def group_codes_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each crawled product a group code based on its declared category.

    Products with the same code share gender, category, shape and size count. If the declared
    categories are unreliable, the ``group_codes`` job predicts them from the titles.
    """
    products = _load_products(spark, data_dir)
    labels = _load_labels(spark, data_dir)
    encoded_df = codebooks.assign_group_codes(products, labels, "product_key")
    return encoded_df.select("product_key", *codebooks.GROUP_FIELDS, "group_code")


def group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products, brands and material codes at every level of the group code.

    This shows the finest level at which a group is still large enough to train on.
    """
    products = materials.with_material_code(_load_products(spark, data_dir))
    labels = _load_labels(spark, data_dir)
    encoded_df = codebooks.assign_group_codes(
        products, labels, "brand", "material_code"
    )
    return codebooks.roll_up_groups(encoded_df)


def _load_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_garments")


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.aggregate_crawl_products(_load_crawl(spark, data_dir))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_labels")
