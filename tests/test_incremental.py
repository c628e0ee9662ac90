"""Tests for monthly incremental loads: reruns, failure recovery and late-arriving rows."""

import os

import pytest
from pyspark.sql import functions as F

from hemwise.jobs.incremental import get_listing_table
from hemwise.plans import crawl, feed
from hemwise.sources.batch_table import BatchTable
from hemwise.sources.deliveries import FileBatch
from tests.odd_tables import generate_edge_case_tables
from tests.rows import add_file, day, line, pull
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, assert_rows

# Maps each job to its source table and two January rows that each add a row to the target table.
INCREMENTAL_CASES = {
    feed.listing_upsert: ("garment_feed", pull(1), pull(2)),
    feed.product_incremental_merge: ("garment_feed", pull(1), pull(2, product_id=2)),
    crawl.measure_labels_append: ("raw_garments", line(1), line(2, shoulder_width=0)),
}


@pytest.fixture
def merges(monkeypatch):
    """Record the rows of each merged batch by month. Set a month to None to make its merge fail."""
    rows_by_month = {}
    original_merge = BatchTable.merge

    def spy_merge(table, batch_id, rows):
        month = batch_id[:7]
        if rows_by_month.get(month, rows) is None:
            raise InterruptedError
        if month.startswith("2024-") and batch_id not in table.batches():
            rows_by_month[month] = rows
        original_merge(table, batch_id, rows)

    monkeypatch.setattr(BatchTable, "merge", spy_merge)
    return rows_by_month


def corrupt_file(path):
    """Zero out a file, preserving its size and mtime so that only reading it fails."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize("query", INCREMENTAL_CASES)
def test_interrupted_job_resumes_with_pending_months(
    spark, odd_dir, tmp_path, merges, query
):
    merges["2024-02"] = None
    with pytest.raises(InterruptedError):
        query(spark, odd_dir, str(tmp_path))
    for pending_months in (["2024-02", "2024-03"], []):
        merges.clear()
        assert_matches_sql(
            query(spark, odd_dir, str(tmp_path)), STATEMENTS[query], odd_dir
        )
        assert list(merges) == pending_months


@pytest.mark.parametrize("query", INCREMENTAL_CASES)
def test_merges_second_delivery_with_same_month_and_size(spark, tmp_path, query):
    source, *rows = INCREMENTAL_CASES[query]
    for number, row in enumerate(rows, 1):
        data_dir = tmp_path / f"delivery {number} of 100%"
        add_file(data_dir, source, [row]).rename(
            data_dir / f"{source}.parquet" / "part [1]"
        )
        assert query(spark, str(data_dir), str(tmp_path / "output")).count() == number


@pytest.mark.parametrize("query", INCREMENTAL_CASES)
def test_late_row_merge_skips_processed_files_and_replay_is_idempotent(
    spark, tmp_path, query
):
    (source, first_row, late_row), output = INCREMENTAL_CASES[query], str(
        tmp_path / "output"
    )
    processed_file = add_file(tmp_path, source, [first_row])
    query(spark, str(tmp_path), output)
    corrupt_file(processed_file)
    add_file(tmp_path, source, [late_row])
    merged_rows = query(spark, str(tmp_path), output).collect()
    add_file(tmp_path, source, [first_row, late_row])
    assert len(merged_rows) == 2
    assert_rows(query(spark, str(tmp_path), output), merged_rows)


def test_overwritten_file_is_reprocessed(spark, tmp_path):
    for listing_id in (1, 2):
        file = add_file(tmp_path, "garment_feed", [pull(listing_id)])
        file.replace(file.with_name("latest.parquet"))
        merged_df = feed.listing_upsert(spark, str(tmp_path), str(tmp_path / "output"))
    assert_rows(merged_df.select("listing_id"), [(1,), (2,)])


@pytest.mark.parametrize("query", [feed.listing_upsert, feed.product_incremental_merge])
def test_merges_late_rows_and_out_of_order_months(spark, tmp_path, query):
    feed_rows = sorted(
        generate_edge_case_tables()["garment_feed"],
        key=lambda row: row["fetched_at"],
        reverse=True,
    )
    for batch in (feed_rows[:200], feed_rows[200:]):
        add_file(tmp_path, "garment_feed", batch)
        merged_df = query(spark, str(tmp_path), str(tmp_path / "output"))
    assert_matches_sql(merged_df, STATEMENTS[query], str(tmp_path))


def test_last_committed_version_is_readable_after_interruption(spark, tmp_path, merges):
    add_file(
        tmp_path, "garment_feed", [pull(1), pull(1, color="black", fetched_at=day(40))]
    )
    merges["2024-02"], output = None, str(tmp_path / "output")
    with pytest.raises(InterruptedError):
        feed.listing_upsert(spark, str(tmp_path), output)
    assert_rows(get_listing_table(spark, output).read().select("color"), [("white",)])


def test_initial_load_scans_feed_once(spark, tmp_path, monkeypatch):
    add_file(
        tmp_path, "garment_feed", [pull(i, fetched_at=day(40 * i)) for i in range(3)]
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_read = FileBatch.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        FileBatch,
        "read",
        lambda *args: original_read(*args).mapInArrow(count_rows, args[1]),
    )
    assert feed.listing_upsert(spark, str(tmp_path)).count() == rows_read.value == 3


def test_assigned_measure_codes_are_stable_across_runs(spark, tmp_path):
    for row in (
        line(1, crawled_at=day(40)),
        line(2, shoulder_width=0, crawled_at=day(0)),
    ):
        add_file(tmp_path, "raw_garments", [row])
        labels_df = crawl.measure_labels_append(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    codes_df = labels_df.select("measure_code", "shoulder", F.month("first_month"))
    assert_rows(codes_df, [("001", 0.3, 2), ("002", 0.0, 1)])
