"""Jobs that process the crawler's CSV files.

Invalid lines never fail a job. :func:`ingest_crawl` and :func:`size_guide` store them with a
rejection reason. The other jobs skip the same lines, so they only need to read the columns they use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hemwise.catalog import codebooks
from hemwise.catalog.charts import get_distinct_keys
from hemwise.catalog.crawl import (
    to_shape_ratios,
    assemble_crawl_products,
    normalize_crawl,
    aggregate_crawl_products,
    guess_categories,
    filter_top_shapes,
    validate_crawl,
)
from hemwise.catalog.materials import with_material_code
from hemwise.fitting.errors import compute_crawl_fit_errors
from hemwise.fitting.size_guide import (
    MIN_PRODUCTS,
    estimate_target_bodies,
    get_grouped_garments,
    fit_group_ease,
)
from hemwise.models import category
from hemwise.schemas import BODY_MEASURES
from hemwise.sources.csv_files import RAW_RECORD, read_csv, write_csv
from hemwise.sources.csv_tables import read_csv_table
from hemwise.sources.outputs import ACCEPTED, publish, publish_table
from hemwise.sources.scratch import materialize


def ingest_crawl(spark: SparkSession, crawl_csv: str, output: str) -> DataFrame:
    """Load crawl files into the typed table ``crawl``, copying malformed records to ``quarantine``.

    Malformed records also stay in ``crawl``, flagged and with unparseable fields set to null.
    ``unusable`` holds the lines that the other jobs skip, with the rejection reason in ``outcome``.
    """
    records = read_csv_table(spark, crawl_csv, "raw_garments", checked=True)
    with publish(spark, output) as run:
        crawl = run.write(
            "crawl", records.withColumn("malformed", F.isnotnull(RAW_RECORD))
        )
        run.write("quarantine", crawl.where("malformed"))
        run.write("unusable", validate_crawl(crawl).where(F.col("outcome") != "ok"))
        return crawl.drop(RAW_RECORD)


def group_codes(
    spark: SparkSession, crawl_csv: str, model_path: str, output: str
) -> DataFrame:
    """Assign a shape, material code and group code to every crawled product.

    The category in the group code is predicted from the title. Publishes ``group_codes``,
    ``products`` and the codebooks ``gender_labels`` and ``measure_labels``.
    """
    model = category.load(spark, model_path)
    with publish(spark, output) as run:
        products = run.write(
            "products", assemble_crawl_products(_read_crawl(spark, crawl_csv))
        )
        run.write("gender_labels", codebooks.build_gender_codebook(products))
        shape_codebook = run.write(
            "measure_labels", codebooks.build_shape_codebook(products)
        )
        labelled_products = category.with_predicted_label(products, model).withColumns(
            {"label_id": F.col("predicted_label"), "size_count": F.size("sizes")}
        )
        coded_products = with_material_code(
            codebooks.with_group_code(labelled_products, shape_codebook)
        ).select(
            "product_key",
            "brand",
            "category",
            "gender",
            "sizes",
            "material_code",
            *BODY_MEASURES,
            "measure_code",
            "predicted_label",
            "group_code",
        )
        return run.write("group_codes", coded_products)


def label_catalog(
    spark: SparkSession, crawl_csv: str, labels_csv: str, output: str
) -> DataFrame:
    """Publish the four full codebooks and a ``catalog`` table that shows them side by side."""
    products = aggregate_crawl_products(_read_crawl(spark, crawl_csv))
    products = materialize(products.select("gender", *BODY_MEASURES))
    labels = read_csv_table(spark, labels_csv, "category_labels")
    codebooks_by_name = {
        "category_labels": codebooks.build_category_codebook(labels),
        "gender_labels": codebooks.build_gender_codebook(products),
        "measure_labels": codebooks.build_shape_codebook(products),
        "material_labels": codebooks.build_material_codebook(spark),
    }
    with publish(spark, output) as run:
        stored_codebooks = [
            run.write(name, codebook) for name, codebook in codebooks_by_name.items()
        ]
        return run.write("catalog", codebooks.combine_codebooks(*stored_codebooks))


def title_study(spark: SparkSession, crawl_csv: str, output: str) -> DataFrame:
    """Publish valid titles with a heuristic category as CSV files for manual labelling."""
    with publish(spark, output) as run:
        return write_csv(
            guess_categories(_read_crawl(spark, crawl_csv)), run.path("titles")
        )


def top_shape_view(spark: SparkSession, crawl_csv: str, output: str) -> DataFrame:
    """Publish the shoulder and chest proportions of the crawled lines that are shaped like tops."""
    tops = filter_top_shapes(
        to_shape_ratios(normalize_crawl(_read_crawl(spark, crawl_csv)))
    )
    return publish_table(
        tops.select("line_id", "shoulder", "chest", "gender"), output, "tops"
    )


def crawl_errors(
    spark: SparkSession, crawl_csv: str, wearers_csv: str, output: str
) -> DataFrame:
    """Compute the fit error of every valid crawled line against the known wearers of its size."""
    wearers = read_csv_table(spark, wearers_csv, "wearers")
    return publish_table(
        compute_crawl_fit_errors(_read_crawl(spark, crawl_csv), wearers),
        output,
        "fit_errors",
    )


def size_guide(
    spark: SparkSession,
    crawl_csv: str,
    labels_csv: str,
    wearers_csv: str,
    output: str,
    min_products: int = MIN_PRODUCTS,
) -> DataFrame:
    """Estimate target body measurements for every crawled size, even those with no known wearer.

    Publishes ``size_guide``, ``crawl`` partitioned by validation status, and ``group_ease``, which
    is fitted for each group with at least ``min_products`` products that have matching wearers.
    """
    labels = read_csv_table(spark, labels_csv, "category_labels")
    wearers = read_csv_table(spark, wearers_csv, "wearers")
    lines = validate_crawl(_read_crawl(spark, crawl_csv))
    with publish(spark, output) as run:
        stored_lines = run.write_sorted_out("crawl", lines, F.col("outcome") == "ok")
        crawl = stored_lines.where(F.col("status") == ACCEPTED)
        products = codebooks.assign_group_codes(
            aggregate_crawl_products(crawl), labels, "product_key"
        )
        garments = materialize(get_grouped_garments(crawl, products))
        group_ease = run.write(
            "group_ease", fit_group_ease(garments, wearers, min_products)
        )
        return run.write("size_guide", estimate_target_bodies(garments, group_ease))


def size_key_inventory(
    spark: SparkSession, charts_csv: str, output: str, json_column: str = "size_detail"
) -> DataFrame:
    """Publish the distinct measurement names in the size charts' JSON column as CSV files."""
    charts = read_csv(spark, charts_csv, StructType().add(json_column, StringType()))
    with publish(spark, output) as run:
        return write_csv(get_distinct_keys(charts, json_column), run.path("keys"))


def _read_crawl(spark: SparkSession, crawl_csv: str) -> DataFrame:
    return read_csv_table(spark, crawl_csv, "raw_garments")
