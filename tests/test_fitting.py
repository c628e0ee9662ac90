"""Worked examples for fit errors and size recommendations."""

import json
import math

import pytest

from hemwise.catalog.feed import assemble_products, extract_feed_garments
from hemwise.fitting import errors, requests
from hemwise.plans.purchases import open_request_sizes, size_prediction_job
from hemwise.schemas import T_SHIRTS
from hemwise.sources.outputs import get_latest_run
from tests.rows import (
    chart,
    day,
    entry,
    pull,
    request,
    create_table_df,
    wearer,
    write_tables,
)
from tests.support import assert_rows

# The wearer of size 95 has 4 cm of ease at the shoulder and 8 cm at the chest.
TWO_SIZES = [pull(1), pull(2, size_label="100", shoulder_width="47", chest_width="55")]


def test_errors_are_zero_for_unmeasured_garments_and_null_for_unmeasured_wearers(spark):
    feed_rows = [
        pull(1, pelvis_round="90"),
        pull(2, size_label="100", waist_width="46", pelvis_round="90", hip_round="inf"),
    ]
    wearer_rows = [
        wearer(1, top_size="95.0", chest=None, hip=None),
        wearer(2, top_size="100"),
        wearer(3, sex="f"),
        wearer(4, top_size=None),
    ]
    products_df = assemble_products(
        extract_feed_garments(create_table_df(spark, "garment_feed", feed_rows))
    )
    result_df = errors.compute_product_fit_errors(
        products_df, create_table_df(spark, "wearers", wearer_rows)
    )
    assert_rows(
        result_df.select("wearer_id", result_df.colRegex("`.*_error`")),
        [(1, 4, None, 0, 2, 0, 0), (2, 4, 8, 12, 4, math.inf, 0)],
    )


def test_chart_fit_errors_cover_all_nine_measurements(spark):
    entries = [
        {"사이즈": "95", "어깨": 45, "Chest": 52, "Sleeve": 60, "소매단면": 17},
        {
            "사이즈": 32,
            "허리 (cm)": 41,
            "힙": 100,
            "허벅지단면": 30,
            "인심": 75,
            "종아리": 19,
        },
        {"사이즈": "95", "총장": 70},
    ]
    charts_df = create_table_df(spark, "size_charts", [chart(1, json.dumps(entries))])
    assert_rows(
        errors.compute_chart_fit_errors(
            charts_df, create_table_df(spark, "wearers", [wearer(7)])
        ),
        [
            (1, 1, 7, "95", 4, 8, 0, 0, 0, 0, 2, 0, 0),
            (1, 2, 7, "32", 0, 0, 2, -6, 6, 6, 0, -1, 2),
        ],
    )


def test_joins_body_measurements_as_of_request_time(spark):
    measurements = [
        entry(9, measured_at=day(1), chest_m=90),
        entry(2, measured_at=day(3), chest_m=91),
        entry(3, measured_at=day(3), chest_m=92),
        entry(1, measured_at=day(5), chest_m=0),
        entry(4, user_id=None),
    ]
    fit_requests = [request(i, requested_at=day(i)) for i in (0, 2, 3, 3, 6)]
    fit_requests = create_table_df(
        spark, "fit_requests", [*fit_requests, request(7, user_id=None)]
    )
    result_df = requests.with_body_as_of_request(
        fit_requests, create_table_df(spark, "user_sizes", measurements)
    )
    assert_rows(
        result_df.select("request_id", "body.chest", "body.waist"),
        [(0, None, None), (2, 90, 80), (3, 92, 80), (6, None, 80), (7, None, None)],
    )


def test_purchase_history_excludes_requests_with_same_timestamp(spark):
    rows = [
        request(1),
        request(1),
        request(2),
        request(3, requested_at=day(2), verdict="small"),
    ]
    rows.append(request(4, user_id=None, requested_at=day(3)))
    assert_rows(
        requests.compute_purchase_histories(
            create_table_df(spark, "fit_requests", rows)
        ),
        [(1, 0, 0, True), (2, 0, 0, True), (3, 2, 2, False), (4, 0, 2, True)],
    )


def test_recommends_size_closest_to_typical_ease(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        garment_feed=TWO_SIZES,
        wearers=[wearer(1)],
        user_sizes=[
            entry(1, chest_m=97),
            entry(2, user_id=2, shoulder_m=88, chest_m=99),
            entry(3, user_id=3, shoulder_m=0, chest_m=None),
        ],
        fit_requests=[request(i, user_id=i) for i in (1, 2, 3, 4)]
        + [request(5, product_id=9)],
    )
    output = str(tmp_path / "output")
    assert_rows(
        size_prediction_job(spark, data_dir, output),
        [
            (1, "ok", "95", 0.5),
            (2, "ok", "100", 2.5),
            (3, "no_measure", None, None),
            (4, "no_body", None, None),
            (5, "no_product", None, None),
        ],
    )
    assert_rows(
        get_latest_run(spark, output).read("ease_profile"),
        [
            (T_SHIRTS, "male", "shoulder", 1, 4, None),
            (T_SHIRTS, "male", "chest", 1, 8, None),
        ],
    )


@pytest.mark.parametrize(("prefer", "size"), [("measures", "95"), ("history", "100")])
def test_open_requests_use_preferred_method_with_fallback(
    spark, tmp_path, prefer, size
):
    purchases = [request(10 + i, user_id=i, bought_size="100") for i in (1, 3)]
    open_requests = [
        request(i, user_id=i, bought_size=None, verdict=None) for i in (1, 2, 3, 4)
    ]
    data_dir = write_tables(
        tmp_path,
        garment_feed=TWO_SIZES,
        wearers=[wearer(1)],
        user_sizes=[entry(1), entry(2, user_id=2)],
        fit_requests=purchases + open_requests * 2,
    )
    recommendations_df = open_request_sizes(spark, data_dir, prefer=prefer)
    assert_rows(
        recommendations_df.select("request_id", "size_label", "method"),
        [
            (1, size, prefer),
            (2, "95", "measures"),
            (3, "100", "history"),
            (4, None, None),
        ],
    )
