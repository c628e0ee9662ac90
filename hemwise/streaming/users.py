"""Streaming jobs that process user measurements, size requests and fit verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hemwise.fitting.bodies import filter_adults
from hemwise.fitting.recommend import REQUEST_COLUMNS, recommend_sizes
from hemwise.operators.joins import filter_by_batch_keys
from hemwise.schemas import USER_MEASURES, VERDICTS
from hemwise.sources.batch_table import BatchTable
from hemwise.sources.scratch import scratch_path, scratch_scope
from hemwise.sources.tables import read_parquet
from hemwise.streaming.job import (
    StreamDeduplicator,
    StreamJob,
    build_merge_job,
    build_foreach_batch_job,
)

# Windows are aligned to the Unix epoch, 1 January 1970, which was a Thursday.
_MONDAY_WINDOW_OFFSET = "4 days"


def build_latest_measurements_job(
    user_sizes: DataFrame, users: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that maintains each adult's full latest record and ``entries`` count."""
    body_columns = ["gender", "age", "measure_id", *USER_MEASURES, "measured_at"]

    def get_latest_per_user(df: DataFrame) -> DataFrame:
        record = F.struct(*df.drop("user_id", "entries").columns)
        latest = F.max_by(record, F.struct("measured_at", "measure_id")).alias("latest")
        latest_df = df.groupBy("user_id").agg(latest, F.sum("entries").alias("entries"))
        return latest_df.select("user_id", "latest.*", "entries")

    def prepare_adult_measurements(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate so each user contributes one row to the join, regardless of entry count.
        latest_df = get_latest_per_user(batch_df.withColumn("entries", F.lit(1)))
        adults_df = filter_adults(filter_by_batch_keys(users, batch_df, "user_id"))
        return latest_df.join(adults_df, "user_id").select(
            "user_id", *body_columns, "entries"
        )

    return build_merge_job(
        user_sizes, output_dir, get_latest_per_user, prepare_adult_measurements
    )


def build_size_recommendations_job(
    requests: DataFrame, user_sizes: DataFrame, offers: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that recommends from ``offers`` once per request, using request-time measurements."""
    spark = requests.sparkSession
    requests_df = requests.select(*REQUEST_COLUMNS)
    deduplicator = StreamDeduplicator(requests_df, ["request_id"])
    result_schema = StructType.fromDDL(
        "outcome string, size_label string, score double"
    )
    table = BatchTable(
        spark, f"{output_dir}/table", StructType([*requests_df.schema, *result_schema])
    )

    def write_batch(batch_id: str, batch_df: DataFrame) -> None:
        # Stage the batch so it can be read twice and can use AQE, which streaming disables.
        with scratch_scope(spark):
            path = scratch_path(spark, "batch")
            deduplicator.firsts(batch_df).write.parquet(path)
            staged_df = read_parquet(spark, path, requests_df.schema)
            measurements_df = filter_by_batch_keys(user_sizes, staged_df, "user_id")
            batch_offers_df = filter_by_batch_keys(offers, staged_df, "product_id")
            table.merge(
                batch_id, recommend_sizes(staged_df, measurements_df, batch_offers_df)
            )

    return build_foreach_batch_job(
        deduplicator.stream(), output_dir, table, write_batch
    )


def build_misfit_alerts_job(
    requests: DataFrame, output_dir: str, period_weeks: int = 4, min_verdicts: int = 3
) -> StreamJob:
    """Build a job that flags products and periods with a majority verdict of small or large.

    Periods are sliding windows starting every Monday. The table stores counts for every product and
    period. Rows with a ``direction`` are read as alerts, so later verdicts can raise or clear one.
    """
    verdict = F.col("verdict")
    key_columns = ["product_id", "period_start"]
    misfits = ("small", "large")
    rated_df = requests.where(F.col("product_id").isNotNull() & verdict.isin(*VERDICTS))
    period = F.window(
        "requested_at", f"{period_weeks} weeks", "1 week", _MONDAY_WINDOW_OFFSET
    )
    verdicts_df = rated_df.select("request_id", "product_id", "verdict", "requested_at")
    deduplicator = StreamDeduplicator(verdicts_df, ["request_id"])

    def prepare_counts(batch_df: DataFrame) -> DataFrame:
        return deduplicator.firsts(batch_df).select(
            "product_id",
            period["start"].cast("date").alias("period_start"),
            *((verdict == misfit).cast("int").alias(misfit) for misfit in misfits),
            F.lit(1).alias("verdicts"),
        )

    def aggregate_by_period(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in (*misfits, "verdicts"))
        majority_exprs = (
            F.when(F.col(misfit) * 2 > F.col("verdicts"), misfit) for misfit in misfits
        )
        direction = F.when(
            F.col("verdicts") >= min_verdicts, F.coalesce(*majority_exprs)
        )
        return (
            counts_df.groupBy(*key_columns)
            .agg(*sum_exprs)
            .withColumn("direction", direction)
        )

    job = build_merge_job(
        deduplicator.stream(), output_dir, aggregate_by_period, prepare_counts
    )

    def read_alerts() -> DataFrame:
        alerts_df = job.read().where(F.col("direction").isNotNull())
        return alerts_df.select(
            *key_columns, "direction", F.greatest(*misfits).alias("misfits"), "verdicts"
        )

    return StreamJob(job.writer, read_alerts)
