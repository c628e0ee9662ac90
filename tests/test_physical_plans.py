"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from hemwise.operators import joins, running
from hemwise.plans import bodies, charts, crawl, feed, purchases, wearers
from hemwise.sources import scratch
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, get_physical_plan

# The JVM never JIT-compiles methods above this size, so they always run interpreted.
JIT_LIMIT_BYTES = 8000


def get_scan_details(df, field_name):
    return re.findall(rf"{field_name}: (.*)", get_physical_plan(df))


def test_validation_filters_are_pushed_down(spark, odd_dir):
    for query in (feed.feed_normalize, crawl.shape_ratios):
        (pushed_filters,) = get_scan_details(query(spark, odd_dir), "PushedFilters")
        assert "In(gender, [female,male])" in pushed_filters


def test_unused_columns_are_pruned(spark, odd_dir):
    (read_schema,) = get_scan_details(
        crawl.product_measure_counts(spark, odd_dir), "ReadSchema"
    )
    assert "material" not in read_schema and "brand" not in read_schema
    (read_schema,) = get_scan_details(
        feed.size_grading_steps(spark, odd_dir), "ReadSchema"
    )
    assert "color" not in read_schema and "brand" not in read_schema


@pytest.mark.parametrize("query", [feed.garment_preview, bodies.body_profile_by_age])
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"row_number\(\), 1, Partial", get_physical_plan(query(spark, odd_dir))
    )


@pytest.mark.parametrize("query", [charts.size_chart_measures, charts.size_key_mapping])
def test_charts_are_parsed_once_and_not_shuffled(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert plan.count("regexp_replace") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        feed.feed_normalize,
        crawl.shape_ratios,
        charts.size_key_mapping,
        charts.chart_fit_error,
    ],
)
def test_generated_methods_stay_within_jit_limit(spark, odd_dir, configure, query):
    # Disable AQE because adaptive plans only expose their generated code after execution.
    configure("spark.sql.adaptive.enabled", "false")
    code = get_physical_plan(query(spark, odd_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= JIT_LIMIT_BYTES
    )


@pytest.mark.parametrize(
    "query",
    [
        feed.listing_measure_history,
        feed.standard_size_table,
        wearers.fit_error_bottoms,
        wearers.wearer_top_garments,
        bodies.size_coverage,
        purchases.cold_start_requests,
        purchases.recommendation_accuracy,
    ],
)
def test_large_data_code_paths_match_reference_sql(
    spark, odd_dir, configure, monkeypatch, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 20)
    result_df = query(spark, odd_dir)
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, STATEMENTS[query], odd_dir)


def test_purchase_history_uses_one_dedup_scan_and_one_user_window(
    spark, odd_dir, monkeypatch
):
    plans = []
    original_write_table = scratch.write_table

    def capture_plan_and_write(df, path):
        plans.append(get_physical_plan(df, "simple"))
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", capture_plan_and_write)
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 20)
    plan_text = get_physical_plan(
        purchases.cold_start_requests(spark, odd_dir), "simple"
    ) + "".join(plans)
    assert "_slice" in plan_text
    assert len(re.findall(r"FileScan parquet \[.*bought_size", plan_text)) == 1
    assert len(re.findall(r"Window \[.*windowspecdefinition\(user_id", plan_text)) == 1


def test_only_conflicting_measures_are_expanded(spark, odd_dir):
    plan = get_physical_plan(feed.color_variant_conflicts(spark, odd_dir), "simple")
    above_join, below_join = plan.split("Join")
    assert "Expand" in above_join and not re.search("Expand|Generate", below_join)
