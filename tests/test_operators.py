"""Test joins, running aggregates, quantiles, components and offsets against brute-force results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemwise.operators import joins, running
from hemwise.operators.additive import Factor, fit_additive_offsets
from hemwise.operators.components import find_component_roots
from hemwise.operators.quantiles import quantiles
from hemwise.sources.tables import create_local_df, write_table
from tests.support import assert_rows, get_physical_plan


@pytest.fixture(params=["one window", "slices"])
def group_handling(request, monkeypatch):
    if request.param == "slices":
        monkeypatch.setattr(running, "HOT_KEY_ROWS", 20)


def test_lookup_uses_skew_join_with_aggregation_on_join_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    # AQE detects skew relative to the median partition size, so it needs enough partitions.
    configure("spark.sql.shuffle.partitions", "64")
    df = spark.range(60_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    joined_df = joins.lookup(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] for row in joined_df.collect()) == 20_000**2 + 40_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("limit", [100, 2])
def test_join_panel_broadcasts_only_small_panels(spark, configure, monkeypatch, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    rows = [(key, row_id) for row_id, key in enumerate(["m", "m", "f", None] * 10)]
    panel = [("m", 1), ("m", 2), ("x", 3), (None, 4)]
    joined_df = joins.join_panel(
        create_local_df(spark, rows, "sex string, id int"),
        create_local_df(spark, panel, "sex string, wearer int"),
        ["sex"],
    )
    assert_rows(
        joined_df,
        [(*row, wearer) for row in rows if row[0] == "m" for wearer in (1, 2)],
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == (limit >= len(panel))


@pytest.mark.parametrize("limit", [3, 2])
def test_batch_key_filter_is_pushed_down_for_small_key_sets(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_LISTED_IDS", limit)
    rows = [("a", -(2**63)), ("b", 7), ("c", 7), ("d", 8), ("e", None)]
    df = write_table(
        create_local_df(spark, rows, "name string, id bigint"), str(tmp_path / "table")
    )
    batch_df = create_local_df(
        spark, [(7,), (7,), (None,), (-(2**63),), (99,)], "id bigint"
    )
    filtered_df = joins.filter_by_batch_keys(df, batch_df, "id")
    assert_rows(filtered_df, rows[:3])
    assert ("PushedFilters: [In(id" in get_physical_plan(filtered_df)) == (limit == 3)
    assert_rows(joins.filter_by_batch_keys(df, batch_df.where("id IS NULL"), "id"), [])


@pytest.mark.usefixtures("group_handling")
def test_group_totals_are_joined_back_only_for_hot_keys(spark):
    keys = ["hot"] * 100 + [None] * 60 + [str(i % 30) for i in range(140)]
    rows = [(key, i % 7 or None) for i, key in enumerate(keys)]
    df = create_local_df(spark, rows, "key string, value int")
    hot_keys = running.find_hot_keys(df, ["key"])
    result_df = running.with_group_totals(
        df, ["key"], {"total": F.col("value")}, hot_keys
    )
    totals = {
        key: sum(value or 0 for row_key, value in rows if row_key == key)
        for key in keys
    }
    assert_rows(result_df, [(key, value, totals[key]) for key, value in rows])
    assert ("Join" in get_physical_plan(result_df)) == (running.HOT_KEY_ROWS < 60)


@pytest.mark.usefixtures("group_handling")
def test_running_aggregates(spark):
    rng = random.Random(1)
    keys = ["hot"] * 100 + [None] * 60 + [str(rng.randrange(30)) for _ in range(140)]
    timestamps = rng.sample(range(1000), len(keys))
    rows = [
        (*row, rng.choice([None, 1, 5, 9]))
        for row in zip(keys, timestamps, strict=True)
    ]
    df = create_local_df(spark, rows, "key string, at int, value int")
    value_col = F.col("value")
    aggregates = {
        "sum_before": running.sum_before(value_col),
        "sum_after": running.sum_after(value_col),
        "max_before": running.max_before(value_col),
        "min_after": running.min_after(value_col),
    }

    def compute_expected_row(key, timestamp, value):
        non_null_rows = [row for row in rows if row[0] == key and row[2] is not None]
        preceding = [row[2] for row in non_null_rows if row[1] < timestamp]
        following = [row[2] for row in non_null_rows if row[1] > timestamp]
        extremes = max(preceding, default=None), min(following, default=None)
        return key, timestamp, value, sum(preceding), sum(following), *extremes

    hot_keys = running.find_hot_keys(df, ["key"])
    result_df = running.with_running_aggregates(
        df, ["key"], ["at"], aggregates, hot_keys
    )
    assert_rows(result_df, [compute_expected_row(*row) for row in rows])


def test_identical_hot_key_rows_are_spread_across_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 100)
    df = spark.range(3000).select(F.lit(1).alias("key"), F.lit(0).alias("at"))
    hot_keys = running.find_hot_keys(df, ["key"])
    position = running.sum_before(F.lit(1))
    result_df = running.with_running_aggregates(
        df, ["key"], ["at"], {"place": position}, hot_keys
    )
    positions, partition_ids = zip(
        *result_df.select("place", F.spark_partition_id()).collect(), strict=True
    )
    assert sorted(positions) == list(range(3000))
    assert np.bincount(partition_ids).max() < 1000


@pytest.mark.usefixtures("group_handling")
def test_row_numbers_are_consecutive(spark):
    numbered_df = running.with_row_number(
        spark.range(0, 300, 3), ["id"], "number", first=11
    )
    assert_rows(numbered_df, [(3 * i, i + 11) for i in range(100)])


@pytest.mark.usefixtures("group_handling")
@pytest.mark.parametrize("method", ["linear", "lower"])
def test_weighted_quantiles(spark, method):
    rng = random.Random(2)
    probabilities = {"p05": 0.05, "p50": 0.5, "p100": 1.0}
    rows = [("many", rng.randrange(60) / 2, rng.randrange(1, 4)) for _ in range(200)]
    rows += [(None, 7.0, 1), ("two", 1.0, 1), ("two", 2.0, 1)]

    def compute_expected_row(key):
        values = [
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        ]
        return (
            key,
            len(values),
            *np.quantile(values, list(probabilities.values()), method=method),
        )

    df = create_local_df(spark, rows, "key string, value double, copies int")
    result_df = quantiles(
        df, ["key"], probabilities, weight=df.copies, interpolate=method == "linear"
    )
    assert_rows(result_df, map(compute_expected_row, ["many", None, "two"]))


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(250, leaf) for leaf in range(200, 250)] * 2
    edges += [(-1, -2), (-2, -3), (-3, -1), (999, 999)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 251)
    ]
    roots_df = find_component_roots(
        create_local_df(spark, edges, "one bigint, other bigint")
    )
    assert_rows(roots_df, [*expected, (-1, -3), (-2, -3)])


@pytest.mark.parametrize("hot_key_rows", [running.HOT_KEY_ROWS, 4])
def test_offsets_match_closed_form_ridge_solution(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr(running, "HOT_KEY_ROWS", hot_key_rows)
    rng = np.random.default_rng(4)
    n_users = 30
    n_brands = 6
    user_ids = np.concatenate(
        [np.arange(n_users), np.zeros(60, int), rng.integers(n_users, size=90)]
    )
    brand_ids = rng.integers(n_brands, size=len(user_ids))
    y = rng.normal(8, 4, len(user_ids))
    design = np.hstack([np.eye(n_users)[user_ids], np.eye(n_brands)[brand_ids]])
    penalties = np.diag([0.5] * n_users + [5.0] * n_brands)
    expected = np.linalg.solve(design.T @ design + penalties, design.T @ (y - y.mean()))

    rows = list(zip(user_ids.tolist(), brand_ids.tolist(), y.tolist(), strict=True))
    df = create_local_df(spark, rows, "user int, brand int, y double")
    offset_dfs = fit_additive_offsets(
        df, Factor("user", 0.5), Factor("brand", 5.0), tolerance=1e-4
    )
    actual = [row for offset_df in offset_dfs for row in sorted(offset_df.collect())]
    assert [row.rows for row in actual] == design.sum(axis=0).tolist()
    assert [row.offset for row in actual] == pytest.approx(expected, abs=1e-4)
