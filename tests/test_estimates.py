"""Tests that approximate queries match exact results within their error bounds."""

import numpy as np
import pytest

from hemwise.plans import bodies, feed, wearers
from hemwise.plans.bodies_sql import ADULT_BODIES_SQL
from hemwise.plans.common_sql import (
    BODY_MEASURE_NAMES,
    trim_whitespace,
    is_finite_positive,
)
from hemwise.plans.wearers_sql import EASE_PAIRS_SQL
from tests.support import sample_tables_path, fetch_sql_rows


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_tables_path(request.param)


def assert_ranks_within(actual_df, groups, probabilities, relative_error):
    """Assert that each quantile estimate is within the rank error bound.

    Each row of ``actual_df`` holds a group key, its value count and its quantile estimates.
    """
    for row, (*key, values) in zip(
        sorted(actual_df.collect()), sorted(groups), strict=True
    ):
        values = np.array(values)
        estimates = list(row[-len(probabilities) :])
        assert row[: -len(probabilities)] == (*key, len(values))
        assert estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + relative_error) * len(
                values
            ) + 1
            assert (values <= estimate).sum() >= (probability - relative_error) * len(
                values
            ) - 1


def test_body_percentiles(spark, data_dir):
    groups = fetch_sql_rows(
        f"""SELECT gender, measure, list(cm)
            FROM (UNPIVOT ({ADULT_BODIES_SQL}) ON {", ".join(BODY_MEASURE_NAMES)} INTO NAME measure VALUE cm)
            WHERE {is_finite_positive("cm")} GROUP BY ALL""",
        data_dir,
    )
    actual_df = bodies.approx_body_percentiles(spark, data_dir)
    assert_ranks_within(actual_df, groups, [0.05, 0.25, 0.5, 0.75, 0.95], 0.005)


def test_ease_percentiles(spark, data_dir):
    ease_sql = f"SELECT category, gender, measure, list(ease) FROM ({EASE_PAIRS_SQL}) GROUP BY ALL"
    actual_df = wearers.approx_ease_percentiles(spark, data_dir)
    assert_ranks_within(
        actual_df, fetch_sql_rows(ease_sql, data_dir), [0.05, 0.5, 0.95], 0.01
    )


def test_brand_assortment(spark, data_dir):
    expected = fetch_sql_rows(
        f"""SELECT name, coalesce(period, 'all'), count(*), count(DISTINCT product_id),
                   count(DISTINCT listing_id)
            FROM (SELECT *, {trim_whitespace("brand")} AS name, strftime(fetched_at, '%Y-%m') AS period
                  FROM garment_feed WHERE brand IS NOT NULL)
            GROUP BY name, ROLLUP (period)""",
        data_dir,
    )
    actual, expected = sorted(
        feed.approx_brand_assortment(spark, data_dir).collect()
    ), sorted(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    exact_counts = np.array([row[3:] for row in expected])
    abs_errors = np.abs(np.array([row[3:] for row in actual]) - exact_counts)
    assert (abs_errors <= np.maximum(0.05 * exact_counts, 2)).all()
