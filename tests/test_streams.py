"""Test streaming queries with multiple micro-batches, late and duplicate rows, and restarts."""

import pytest

from hemwise.plans import streams, titles
from hemwise.sources.tables import stream_table
from hemwise.streaming.feed import build_current_garments_job, get_quarantine_table
from tests.odd_tables import generate_edge_case_tables
from tests.rows import add_file, chart, day, pull, request, write_tables
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, assert_rows

SOURCES = {
    streams.stream_garment_dedup: "garment_feed",
    streams.stream_fit_error: "garment_feed",
    streams.stream_feed_quality: "garment_feed",
    streams.stream_latest_body: "user_sizes",
    streams.stream_size_keys: "size_charts",
    streams.stream_size_requests: "fit_requests",
    streams.stream_misfit_alerts: "fit_requests",
}


@pytest.mark.parametrize("query", SOURCES)
def test_restart_preserves_exactly_once_output(spark, tmp_path, query):
    source = SOURCES[query]
    tables = generate_edge_case_tables()
    rows = tables.pop(source)
    output_dir = tmp_path / "output"
    data_dir = write_tables(tmp_path / "tables", **tables)
    for batch_id in (0, 1):
        add_file(data_dir, source, rows[batch_id::3])
        query(spark, data_dir, str(output_dir))
    # Simulate a crash after the second batch is written but before Spark updates the commit log.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "checkpoint" / "commits" / commit_file).unlink()
    add_file(data_dir, source, rows[2::3])
    assert_matches_sql(
        query(spark, data_dir, str(output_dir)), STATEMENTS[query], data_dir
    )


def test_title_label_is_stable_across_restart_with_new_training_data(spark, tmp_path):
    for run_number, label_id in enumerate((7, 8), 1):
        training_rows = [
            {"title": "plain tee", "label_id": label_id},
            {"title": "jeans", "label_id": 1},
        ]
        add_file(tmp_path, "study_titles", training_rows * 10**run_number)
        add_file(tmp_path, "size_charts", [chart(run_number, None, title="plain tee")])
        predictions_df = titles.stream_category_predict(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_rows(predictions_df, [(1, "plain tee", 7), (2, "plain tee", 7)])


def test_state_store_holds_only_keys_and_timestamps(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", garment_feed=[pull(1), pull(1)])
    streams.stream_fit_error(spark, data_dir, str(tmp_path / "output"))
    (state,) = (
        spark.read.format("statestore")
        .load(str(tmp_path / "output/checkpoint"))
        .collect()
    )
    assert state.key == (1, day(0)) and len(state.value) == 2


def test_later_verdicts_retract_alerts(spark, tmp_path):
    def process_requests(new_requests):
        add_file(tmp_path, "fit_requests", new_requests)
        return streams.stream_misfit_alerts(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    too_small_rows = [
        request(i, verdict="small", requested_at=day(0)) for i in range(3)
    ]
    mondays = [day(-7 * weeks).date() for weeks in range(4)]
    assert_rows(
        process_requests(too_small_rows),
        [(1, monday, "small", 3, 3) for monday in mondays],
    )
    good_fit_rows = [request(i, requested_at=day(7)) for i in range(3, 6)]
    assert_rows(
        process_requests(too_small_rows + good_fit_rows),
        [(1, mondays[-1], "small", 3, 3)],
    )


def test_running_stream_updates_output_tables(spark, tmp_path):
    add_file(tmp_path, "garment_feed", [pull(5), pull(1, gender="unisex")])
    feed_df = stream_table(spark, str(tmp_path), "garment_feed")
    output_dir = str(tmp_path / "output")
    job = build_current_garments_job(feed_df, output_dir)
    streaming_query = job.start(every="100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        assert_rows(job.read().select("listing_id"), [(5,)])
        add_file(tmp_path, "garment_feed", [pull(3)])
        streaming_query.processAllAvailable()
        assert_rows(job.read().select("listing_id"), [(3,)])
    finally:
        streaming_query.stop()
    quarantine_df = get_quarantine_table(feed_df, output_dir).read()
    assert_rows(quarantine_df.select("listing_id", "outcome"), [(1, "bad_gender")])
