"""Boundary-value and tie-breaking tests for queries, with hand-calculated expected results."""

import math

import pytest
from pyspark.sql import functions as F

from hemwise.functions.measures import floor_to_bin
from hemwise.plans import bodies, crawl, feed, purchases, wearers
from hemwise.schemas import T_SHIRTS
from hemwise.sources.tables import create_local_df
from tests.rows import day, entry, line, pull, request, user, wearer, write_tables
from tests.support import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_garment(product_id, chest, **overrides):
    """Build a feed row for a single-size product with only a chest circumference by default."""
    measurements = {
        "shoulder_width": "0",
        "chest_width": "0",
        "chest_round": str(chest),
    }
    return pull(product_id, product_id=product_id, **measurements | overrides)


def test_size_coverage_includes_4_and_16_cm_ease_bounds(run):
    chests = [100.5, 100, 88, 87.5, 96, 96]
    ages = [19, 30, 59, 30, 18, 60]
    result_df = run(
        bodies.size_coverage,
        garment_feed=[
            make_garment(1, 104),
            make_garment(2, 104, gender="female"),
            make_garment(3, 0),
        ],
        app_users=[user(i, age=age) for i, age in enumerate(ages)],
        user_sizes=[
            entry(i, user_id=i, chest_m=chest) for i, chest in enumerate(chests)
        ],
    )
    assert_rows(result_df, [(1, "95", 2, 0.5), (2, "95", 0, None)])


def test_values_at_outlier_bounds_are_not_flagged(run):
    # Both quartiles are 100, so the IQR is clamped to its minimum of 2, giving bounds 94 and 106.
    chests = [93.5, 94, 106, 106.5, *[100] * 5]
    small_group = [
        make_garment(20 + i, cm, size_label="90")
        for i, cm in enumerate([90, 90, 90, 900])
    ]
    feed_rows = [make_garment(i, cm) for i, cm in enumerate(chests)] + small_group
    assert_rows(
        run(feed.measure_outliers, garment_feed=feed_rows),
        [(0, "95", "chest", 93.5, 100), (3, "95", "chest", 106.5, 100)],
    )


def test_imputes_missing_measurement_when_exactly_half_of_peers_have_it(run):
    feed_rows = [
        make_garment(1, 100, hip_round="90"),
        make_garment(2, 105),
        make_garment(3, 0),
        make_garment(4, "nan"),
    ]
    imputed_df = run(feed.missing_measure_fill, garment_feed=feed_rows)
    assert_rows(
        imputed_df.select("product_id", "chest", "hip", "filled_count"),
        [(1, 100, 90, 0), (2, 105, 0, 0), (3, 102.5, 0, 1), (4, 102.5, 0, 1)],
    )


def test_letter_size_conversion_breaks_ties_by_frequency_then_lexicographically(run):
    sizes = [("90", 96), ("S", 98), ("95", 100), ("95", 100), ("M", 102)]
    sizes += [("100", 104), ("100", 104), ("l", 104), ("1000", 102)]
    feed_rows = [
        make_garment(i, cm, size_label=size) for i, (size, cm) in enumerate(sizes)
    ]
    assert_rows(
        run(feed.letter_size_conversion, garment_feed=feed_rows).drop(
            "category", "gender"
        ),
        [("chest", "S", "95", -2), ("chest", "M", "100", -2)],
    )


def test_top_garments_allow_zero_ease_and_break_ties_by_product_and_size(run):
    # The wearer's shoulder is 86 cm and chest is 96 cm.
    sizes = [
        (9, "M", 96),
        (2, "M", 98),
        (2, "L", 98),
        (2, None, 98),
        (1, "S", 98),
        (None, "A", 98),
    ]
    feed_rows = [
        make_garment(i, cm, shoulder_width="43", size_label=size)
        | {"product_id": product_id}
        for i, (product_id, size, cm) in enumerate([*sizes, (3, "S", 95.9)])
    ]
    result_df = run(
        wearers.wearer_top_garments, garment_feed=feed_rows, wearers=[wearer(1)]
    )
    assert_rows(
        result_df.drop("wearer_id", "category"),
        [
            (1, 9, "M", 0),
            (2, 1, "S", 2),
            (3, 2, "L", 2),
            (4, 2, "M", 2),
            (5, 2, None, 2),
        ],
    )


def test_nearest_wearer_size_breaks_distance_ties_by_id_and_vote_ties_by_rank(run):
    # All wearers are 1 cm from the user. The sixth would change the vote but is outside the top 5.
    sizes = ["90", "95.0", "100", "100", "95", "100"]
    wearer_rows = [
        wearer(i, top_size=size, chest=96 + (-1) ** i) for i, size in enumerate(sizes)
    ]
    tables = {"app_users": [user(1)], "user_sizes": [entry(1)], "wearers": wearer_rows}
    assert_rows(run(bodies.nearest_wearer_size, **tables), [(1, "95", 2, 1)])


def test_brand_bias_baseline_includes_unbranded_garments(run):
    # For chests of 95 and 97, mean ease per garment is 12, 10, 7 and -1; the overall mean is 7.
    brands = [("Alder", 108), (" Alder ", 106), ("alder", 103), (None, 95)]
    feed_rows = [
        make_garment(i, cm, brand=brand) for i, (brand, cm) in enumerate(brands)
    ]
    feed_rows += [feed_rows[0], feed_rows[0] | {"listing_id": 9, "chest_round": "200"}]
    wearer_rows = [wearer(1, chest=95), wearer(2, chest=97)]
    assert_rows(
        run(wearers.brand_size_bias, garment_feed=feed_rows, wearers=wearer_rows),
        [("Alder", "chest", 4, 2, 4), ("alder", "chest", 2, 1, 0)],
    )


def test_ease_regression_includes_fit_errors_up_to_50_cm(run):
    # The first three points fit y = 3x - 176 with residuals of 6, -12 and 6.
    # The fourth has 50.5 cm of ease and is excluded.
    points = [(90, 100), (100, 112), (110, 160), (95, 145.5)]
    result_df = run(
        purchases.ease_regression,
        garment_feed=[
            make_garment(i, y, hip_round="99") for i, (_, y) in enumerate(points)
        ],
        user_sizes=[entry(i, user_id=i, chest_m=x) for i, (x, _) in enumerate(points)],
        fit_requests=[request(i, user_id=i, product_id=i) for i in (0, 0, 1, 2, 3)],
    )
    assert_rows(result_df, [(T_SHIRTS, "male", "chest", 3, 3, -176, math.sqrt(72))])


def test_rollup_counts_products_per_group_code_prefix(run):
    crawl_rows = [line(1), line(2, product_key=2, brand=" Alder", material=None)]
    crawl_rows += [line(i, product_key=3, brand="alder") for i in (3, 4)]
    crawl_rows += [line(5, product_key=4, gender="female", brand=None)]
    crawl_rows += [line(6, product_key=5, category="hats")]
    labels = [{"title": T_SHIRTS, "label_id": 7}]
    female_prefixes = ["f", "f-7", "f-7-001", "f-7-001-1"]
    assert_rows(
        run(crawl.group_rollup, raw_garments=crawl_rows, category_labels=labels),
        [
            (0, "", 4, 2, 1),
            *(
                (depth, code, 3, 2, 1)
                for depth, code in enumerate(["m", "m-7", "m-7-001"], 1)
            ),
            (4, "m-7-001-1", 2, 1, 1),
            (4, "m-7-001-2", 1, 1, 1),
            *((depth, code, 1, 0, 1) for depth, code in enumerate(female_prefixes, 1)),
        ],
    )


def test_open_requests_use_later_measurements_and_purchases(run):
    no_purchase = {"bought_size": None, "verdict": None}
    later_date = day(9)
    result_df = run(
        purchases.open_request_sizes,
        garment_feed=[pull(1), pull(2, size_label="105", chest_width="57")],
        wearers=[wearer(1)],
        user_sizes=[entry(1), entry(2, chest_m=106, measured_at=later_date)],
        fit_requests=[
            request(1, **no_purchase),
            request(2, user_id=2, **no_purchase),
            request(3, user_id=2, requested_at=later_date),
        ],
    )
    assert_rows(
        result_df,
        [(1, 1, 1, day(1), "105", "measures"), (2, 2, 1, day(1), "95", "history")],
    )


def test_floor_to_bin_handles_extreme_and_boundary_values(spark):
    cases = [
        (1e30, 1e30),
        (-1e30, -1e30),
        (3.9, 2),
        (4, 4),
        (-4, -4),
        (-0.1, -2),
        (-1e-20, -2),
    ]
    df = create_local_df(spark, cases, "value double, expected double")
    assert df.where(floor_to_bin(F.col("value"), 2) != F.col("expected")).isEmpty()
