"""Builders for streaming jobs that write to a table.

The table and the stream's checkpoint share one output directory. A job restarted on that directory
resumes from the checkpoint without losing or duplicating rows. These jobs set no watermark,
because late data must be processed regardless of its delay.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hemwise.sources.batch_table import BatchTable, MergeFunction
from hemwise.sources.tables import read_parquet, create_local_df


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function to ``read`` its output table at any time."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available rows, stop the query, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamDeduplicator:
    """Deduplicates a stream by ``key``, distinguishing first deliveries from redeliveries.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them map-side. The aggregation emits a key on every delivery. A key is new if all its
    deliveries have the same micro-batch timestamp, which Spark preserves when replaying a batch.
    State holds only keys and timestamps. Full rows bypass it and are matched to keys in each batch.
    """

    rows: DataFrame
    key: Sequence[str]

    def stream(self) -> DataFrame:
        """Union rows with new keys, for :func:`build_merge_job` or :func:`build_foreach_batch_job`."""
        arrivals = self.rows.select(
            *self.key, F.current_timestamp().alias("at")
        ).groupBy(*self.key)
        new_keys_df = arrivals.agg((F.min("at") == F.max("at")).alias("is_new")).where(
            "is_new"
        )
        return self.rows.unionByName(new_keys_df, allowMissingColumns=True)

    def distinct(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a batch by key, adding a ``deliveries`` count and an ``is_new`` flag."""
        value_columns = self.rows.drop(*self.key).columns
        return batch_df.groupBy(*self.key).agg(
            *(
                F.any_value(name, ignoreNulls=True).alias(name)
                for name in value_columns
            ),
            F.count_if(F.isnull("is_new")).alias("deliveries"),
            (F.count("is_new") > 0).alias("is_new"),
        )

    def firsts(self, batch_df: DataFrame) -> DataFrame:
        """Return one row for each key not seen in an earlier batch."""
        return self.distinct(batch_df).where("is_new").select(self.rows.columns)


def build_append_job(stream_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that appends a stateless stream to Parquet using Spark's built-in file sink."""
    path = f"{output_dir}/table"
    writer = (
        _create_checkpointed_writer(stream_df, output_dir)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        writer, lambda: read_parquet(stream_df.sparkSession, path, stream_df.schema)
    )


def build_merge_job(
    stream_df: DataFrame,
    output_dir: str,
    merge_fn: MergeFunction | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that upserts each prepared batch with ``merge_fn``, or appends if none is given."""
    prepared_df = prepare(create_local_df(stream_df.sparkSession, [], stream_df.schema))
    schema = (merge_fn(prepared_df) if merge_fn else prepared_df).schema
    table = BatchTable(stream_df.sparkSession, f"{output_dir}/table", schema, merge_fn)
    return build_foreach_batch_job(
        stream_df,
        output_dir,
        table,
        lambda batch_id, df: table.merge(batch_id, prepare(df)),
    )


def build_foreach_batch_job(
    stream_df: DataFrame,
    output_dir: str,
    table: BatchTable,
    write_batch: Callable[[str, DataFrame], None],
) -> StreamJob:
    """Build a ``foreachBatch`` job. ``write_batch`` must merge into ``table`` as its last step."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.batches():
            # Already merged before a restart. The batch must still run to rebuild Spark's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(str(batch_id), batch_df)

    writer = (
        _create_checkpointed_writer(stream_df, output_dir)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    return StreamJob(writer, table.read)


def _create_checkpointed_writer(
    stream_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
