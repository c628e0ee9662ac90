"""Queries that train, evaluate and apply the category classifier for product titles."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.catalog.codebooks import with_category_label
from hemwise.models import category, holdout
from hemwise.sources.outputs import (
    has_complete_run,
    resolve_output_folder,
    publish,
    publish_table,
)
from hemwise.sources.scratch import scratch_path
from hemwise.sources.tables import read_table, stream_table
from hemwise.streaming.charts import build_chart_categories_job


def title_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the labelled titles to hashed term-frequency vectors.

    These are the classifier's features: word counts in 10,000 buckets, without a vocabulary.
    """
    return category.build_term_vectors(read_table(spark, data_dir, "study_titles"))


def category_cross_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation and write the predictions, confusion counts and accuracy.

    Each labelled title gets an out-of-fold prediction, so data leakage does not inflate accuracy.
    """
    predictions = category.cross_validate(read_table(spark, data_dir, "study_titles"))
    with publish(spark, output) as run:
        written = run.write("predictions", predictions)
        run.write(
            "confusion",
            holdout.confusion_counts(written, "label_id", "predicted_label"),
        )
        run.write("accuracy", holdout.accuracy(written, "label_id", "predicted_label"))
        return written


def category_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict a category for each crawled title and flag mismatches with the stated category.

    Loads the classifier from ``model_path`` if given, otherwise trains one on the labelled titles.
    """
    titled_garments = read_table(spark, data_dir, "raw_garments").where(
        F.col("title").isNotNull()
    )
    model = _load_or_train_model(
        spark, data_dir, model_path, scratch_path(spark, "model")
    )
    predictions = category.with_predicted_label(titled_garments, model)
    label_comparison = with_category_label(
        predictions, read_table(spark, data_dir, "category_labels")
    ).select(
        "line_id",
        "predicted_label",
        F.col("label_id").alias("stated_label"),
        (F.col("predicted_label") != F.col("label_id")).alias("disagrees"),
    )
    return publish_table(label_comparison, output, "predictions")


def stream_category_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict a category from the title of each incoming size chart.

    Loads the classifier from ``model_path`` if given. Otherwise the first run trains one on the
    labelled titles and saves it under ``output``, so predictions stay consistent across restarts.
    """
    charts = stream_table(spark, data_dir, "size_charts")
    output = resolve_output_folder(spark, output)
    model = _load_or_train_model(spark, data_dir, model_path, f"{output}/model")
    return build_chart_categories_job(charts, model, output).catch_up()


def _load_or_train_model(
    spark: SparkSession, data_dir: str, model_path: str | None, own_path: str
) -> PipelineModel:
    """Load the model at ``model_path``, or fall back to ``own_path`` and train it if missing."""
    if model_path is None and not has_complete_run(spark, own_path):
        category.save(
            category.train(read_table(spark, data_dir, "study_titles")), spark, own_path
        )
    return category.load(spark, model_path or own_path)
