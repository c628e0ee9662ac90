"""Test job outputs, batch tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hemwise.sources.batch_table import BatchTable
from hemwise.sources.outputs import get_latest_run, publish, publish_table
from hemwise.sources.scratch import (
    LoopState,
    materialize,
    materialize_result,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)
from hemwise.sources.tables import create_local_df
from tests.support import assert_rows


def test_rerun_replaces_output_without_affecting_existing_readers(spark, tmp_path):
    first_run_df = publish_table(spark.range(1), str(tmp_path), "ids")
    publish_table(spark.range(5, 7), str(tmp_path), "ids")
    assert_rows(get_latest_run(spark, str(tmp_path)).read("ids"), [(5,), (6,)])
    assert_rows(first_run_df, [(0,)])


def test_interrupted_run_is_not_published(spark, tmp_path):
    def simulate_interrupted_run():
        with pytest.raises(InterruptedError), publish(spark, str(tmp_path)) as run:
            run.write("ids", spark.range(9))
            raise InterruptedError

    simulate_interrupted_run()
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, str(tmp_path))
    publish_table(spark.range(1), str(tmp_path), "ids")
    simulate_interrupted_run()
    assert_rows(get_latest_run(spark, str(tmp_path)).read("ids"), [(0,)])


def create_counts_df(spark, **amounts):
    return create_local_df(spark, list(amounts.items()), "key string, amount bigint")


def create_sum_table(spark, table_dir, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return BatchTable(
        spark, str(table_dir), create_counts_df(spark).schema, sum_by_key, **options
    )


def test_batch_merge_is_idempotent_across_compactions(spark, tmp_path):
    table = create_sum_table(spark, tmp_path, max_pending=2)
    assert_rows(table.read(), [])
    for batch_id in ("a_1", "b", "a_1", "c", "d", "b"):
        table.merge(batch_id, create_counts_df(spark, every=1, **{batch_id: 5}))
    assert table.batches() == {"a_1", "b", "c", "d"}
    assert_rows(table.read(), [("every", 4), ("a_1", 5), ("b", 5), ("c", 5), ("d", 5)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_append_only_table_uses_tiered_compaction(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), create_counts_df(spark).schema, max_pending=1
    )
    dirs_by_batch = []
    for batch_id in range(7):
        table.merge(str(batch_id), create_counts_df(spark, same=batch_id))
        dirs_by_batch.append({Path(file).parent for file in table.read().inputFiles()})
    assert (
        list(map(len, dirs_by_batch)) == [1, 1, 2, 1, 2, 2, 3]
        and dirs_by_batch[3] < dirs_by_batch[6]
    )
    assert_rows(table.read(), [("same", batch_id) for batch_id in range(7)])


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    table.merge("1", create_counts_df(spark, a=1))
    failing_df = spark.range(1).select(F.lit("a"), F.raise_error("stop").cast("bigint"))
    with pytest.raises(PySparkException):
        table.merge("2", failing_df.toDF("key", "amount"))
    assert_rows(table.read(), [("a", 1)])
    table.merge("2", create_counts_df(spark, a=2))
    assert_rows(table.read(), [("a", 3)])


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(4), total=F.sum("id")
    )
    assert metrics == {"total": 6}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert materialize(spark.range(0)).columns == ["id"]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists()
    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not scoped_file.exists()
    )


def test_loop_state_and_materialize_result_keep_only_final_table(spark):
    def count_scratch_tables():
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).rglob("_SUCCESS")))

    def run_increment_loop():
        state, df = LoopState(), spark.range(1)
        for _ in range(3):
            df = state.advance(df.withColumn("id", F.col("id") + 1))
        return df

    initial_count = count_scratch_tables()
    result_dfs = run_increment_loop(), materialize_result(
        spark, lambda: materialize(run_increment_loop())
    )
    assert count_scratch_tables() == initial_count + 2
    assert [df.collect() for df in result_dfs] == [[(3,)]] * 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "table")
