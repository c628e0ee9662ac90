"""Test the built-in queries against their DuckDB reference SQL."""

import pytest

from hemwise.plans import bodies, charts, crawl, feed, purchases, streams, titles
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, sample_tables_path, fetch_sql_rows


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_reference_sql_on_edge_case_tables(spark, odd_dir, query):
    assert fetch_sql_rows(STATEMENTS[query], odd_dir)
    assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        feed.product_assembly,
        crawl.group_rollup,
        charts.size_chart_measures,
        purchases.size_prediction_job,
        streams.stream_garment_dedup,
    ],
)
def test_matches_reference_sql_on_sample_tables(spark, query):
    data_dir = sample_tables_path("sf0.001")
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [feed.listing_upsert, crawl.measure_labels_append, streams.stream_misfit_alerts],
)
def test_results_are_independent_of_session_time_zone(spark, odd_dir, configure, query):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)


@pytest.mark.parametrize(
    "query",
    [
        feed.catalog_feed_export_job,
        feed.feed_validate,
        feed.product_incremental_merge,
        feed.product_families,
        crawl.group_rollup,
        bodies.similar_bodies,
        bodies.body_shape_clusters,
        bodies.size_break_design,
        purchases.fit_verdict_model,
        purchases.top_size_model,
        purchases.open_request_sizes,
        titles.stream_category_predict,
        streams.stream_feed_quality,
    ],
)
def test_queries_that_write_or_train_handle_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
