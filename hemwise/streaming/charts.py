"""Streaming jobs for size charts."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.charts import extract_first_entry_keys
from hemwise.models.category import with_predicted_label
from hemwise.streaming.job import StreamJob, build_append_job, build_merge_job


def build_chart_keys_job(charts: DataFrame, output: str) -> StreamJob:
    """Build a job that tracks the earliest chart and the chart count per measurement name."""
    key_occurrences = charts.select(
        F.explode(extract_first_entry_keys("size_detail")).alias("cate"),
        F.col("crawled_at").alias("first_seen_at"),
        F.col("chart_id").alias("first_chart_id"),
        F.lit(1).cast("bigint").alias("charts"),
    )

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        first_seen = F.min(F.struct("first_seen_at", "first_chart_id")).alias("first")
        aggregated_df = df.groupBy("cate").agg(
            first_seen, F.sum("charts").alias("charts")
        )
        return aggregated_df.select("cate", "first.*", "charts")

    return build_merge_job(key_occurrences, output, aggregate_by_key)


def build_chart_categories_job(
    charts: DataFrame, model: PipelineModel, output: str
) -> StreamJob:
    """Build a job that appends each chart's title with its predicted category label."""
    return build_append_job(
        with_predicted_label(charts.select("chart_id", "title"), model), output
    )
