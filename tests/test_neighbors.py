"""Tests for the nearest-neighbor join, validated against a brute-force search."""

import math
import random
import re
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from hemwise.operators import neighbors
from hemwise.plans.feed import equivalent_garments
from hemwise.plans.feed_sql import GARMENTS_SQL
from hemwise.schemas import GARMENT_MEASURES
from hemwise.sources.tables import create_local_df
from tests.support import assert_rows, get_physical_plan, fetch_sql_rows


class Point(NamedTuple):
    id: int
    size: str
    kind: str
    brand: str
    x: float
    y: float


@pytest.fixture(params=["few cells", "many cells"], autouse=True)
def search_strategy(request, monkeypatch):
    if request.param == "many cells":
        monkeypatch.setattr(neighbors, "MAX_PANEL_POINTS", 100)
        monkeypatch.setattr(neighbors, "CELL_POINTS", 100)
        monkeypatch.setattr(neighbors, "CELL_QUERIES", 100)


@pytest.fixture
def points():
    """Return grid points with many ties, distant outliers and groups of one or two points.

    The data is skewed: a third of all rows share the same coordinates.
    """
    rng = random.Random(5)
    locations = [
        (rng.choice("ab"), rng.randrange(30), rng.randrange(30)) for _ in range(600)
    ]
    locations += [("a", 7, 7)] * 300 + [("a", 900, 0), ("b", -50, 4000)]
    locations += [("alone", 1, 1), ("pair", 1, 1), ("pair", 29, 29)]
    brands = rng.choices(["big", "small", "tiny"], [20, 2, 1], k=len(locations))
    return [
        Point(i // 2, "SM"[i % 2], kind, brand, x, y)
        for i, ((kind, x, y), brand) in enumerate(zip(locations, brands, strict=True))
    ]


def create_points_df(spark, points, **options):
    schema = "id bigint, size string, kind string, brand string, x double, y double"
    df = create_local_df(spark, points, schema)
    return neighbors.as_points(
        df, "id", [F.col("kind")], ["x", "y"], label="size", **options
    )


def brute_force_neighbors(queries, candidates, k, is_eligible):
    def rank_candidates(query):
        return sorted(
            (
                math.sqrt((query.x - other.x) ** 2 + (query.y - other.y) ** 2),
                other.id,
                other.size,
            )
            for other in candidates
            if other.kind == query.kind and is_eligible(query, other)
        )

    return [(query.id, query.size, rank_candidates(query)[:k]) for query in queries]


def test_self_join_matches_brute_force(spark, points):
    expected = brute_force_neighbors(
        points, points, 3, lambda query, other: query.id != other.id
    )
    assert_rows(neighbors.nearest(create_points_df(spark, points), 3), expected)


def test_excludes_neighbors_with_same_owner(spark, points):
    expected = brute_force_neighbors(
        points,
        points,
        1,
        lambda query, other: query.id != other.id and query.brand != other.brand,
    )
    assert_rows(
        neighbors.nearest(create_points_df(spark, points, owner="brand"), 1), expected
    )


def test_join_with_separate_candidates_matches_brute_force(spark, points):
    candidates = [point for point in points if point.kind == "a"]
    result_df = neighbors.nearest(
        create_points_df(spark, points), 5, create_points_df(spark, candidates)
    )
    assert_rows(
        result_df,
        brute_force_neighbors(points, candidates, 5, lambda query, other: True),
    )


def test_self_join_collects_only_a_sample_and_partitions_the_search(spark, monkeypatch):
    points_df = spark.range(4000).withColumns({"x": F.rand(1), "y": F.rand(2)})
    collected_tables = []
    original_to_arrow = type(points_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(neighbors, "CELL_POINTS", 50_000)
    monkeypatch.setattr(type(points_df), "toArrow", spy_to_arrow)
    result_df = neighbors.nearest(
        neighbors.as_points(points_df, "id", [F.lit(0)], ["x", "y"]), 1
    )
    assert sum(map(len, collected_tables)) < 400
    assert re.search(
        r"hashpartitioning\(cell#\w+, [\w#]+, 8\)", get_physical_plan(result_df)
    )


def test_single_point_has_no_neighbors(spark, points):
    assert_rows(
        neighbors.nearest(create_points_df(spark, points[:1]), 3), [(0, "S", [])]
    )


def test_equivalent_garments_match_brute_force(spark, odd_dir):
    columns = [
        "product_id",
        "size_label",
        "brand",
        "category",
        "gender",
        *GARMENT_MEASURES,
    ]
    garment_rows = fetch_sql_rows(
        f"SELECT {', '.join(columns)} FROM ({GARMENTS_SQL})", odd_dir
    )
    garments = [
        (
            *row[:3],
            row[3:5],
            {i: cm for i, cm in enumerate(row[5:]) if 0 < cm < math.inf},
        )
        for row in garment_rows
        if None not in row
    ]
    expected = []
    for product_id, size, brand, group, measurements in garments:
        candidates = [
            (
                math.sqrt(sum((cm - other[i]) ** 2 for i, cm in measurements.items())),
                *garment_key,
            )
            for *garment_key, other_brand, other_group, other in garments
            if (other_group, other.keys()) == (group, measurements.keys())
            and other_brand != brand
            and garment_key[0] != product_id
        ]
        if candidates and len(measurements) >= 2:
            distance, *nearest_key = min(candidates)
            expected.append((product_id, size, *nearest_key, distance))
    assert len(expected) > 100
    assert_rows(equivalent_garments(spark, odd_dir), expected)
