"""Tests for body shape clusters and size breaks against a NumPy k-means reference."""

import numpy as np
import pytest

from hemwise.operators import breaks
from hemwise.operators.kmeans import GroupedKMeans
from hemwise.plans.bodies import body_shape_clusters, size_break_design
from hemwise.plans.bodies_sql import ADULT_BODIES_SQL
from hemwise.schemas import GENDERS
from hemwise.sources.outputs import get_latest_run
from hemwise.sources.tables import create_local_df
from tests.rows import entry, user, write_tables
from tests.support import assert_rows, sample_tables_path, fetch_sql_rows

INITIAL_CENTROIDS = (85, 90, 95, 100, 105, 110)


def reference_natural_breaks(values, max_iterations=100):
    values, centroids = np.array(values), list(INITIAL_CENTROIDS)
    for _ in range(max_iterations):
        assignments = np.abs(values[:, None] - centroids).argmin(axis=1)
        clusters = [values[assignments == i] for i in range(len(centroids))]
        prev_centroids = centroids
        centroids = [
            cluster.mean() if len(cluster) else prev_centroids[i]
            for i, cluster in enumerate(clusters)
        ]
        if centroids == prev_centroids:
            break
    return [
        (float(centroid), len(cluster))
        for centroid, cluster in zip(centroids, clusters, strict=True)
    ]


@pytest.mark.parametrize(("bins", "passes"), [(10_000, 100), (10_000, 2), (7, 6)])
def test_breaks_are_independent_of_bin_count(spark, monkeypatch, bins, passes):
    monkeypatch.setattr(breaks, "BINS", bins)
    samples = (
        np.random.default_rng(6).normal(92, 6, 300).tolist()
        + [60.0, 150.0]
        + [87.5] * 150
    )
    groups = {"spread": samples, "tie": [92.5]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_df(spark, rows, "group string, value double")
    actual = breaks.cluster_values(df, INITIAL_CENTROIDS, (60.0, 150.0), passes)
    for group, values in groups.items():
        assert np.allclose(actual[group], reference_natural_breaks(values, passes))


def test_size_breaks_match_reference_for_in_range_chest_measurements(spark):
    data_dir = sample_tables_path("sf0.01")
    chests_by_gender = fetch_sql_rows(
        f"SELECT gender, list(chest) FROM ({ADULT_BODIES_SQL}) "
        "WHERE chest BETWEEN 60 AND 150 GROUP BY gender",
        data_dir,
    )
    expected = [
        (gender, size_no, *size_stats)
        for gender, values in chests_by_gender
        for size_no, size_stats in enumerate(reference_natural_breaks(values), 1)
    ]
    assert_rows(size_break_design(spark, data_dir), expected)


def within_cluster_sum_of_squares(clusters):
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_body_clusters_converge_and_outperform_waist_quartiles(
    spark, odd_dir, tmp_path, tables
):
    data_dir = odd_dir if tables == "odd" else sample_tables_path(tables)
    actual = body_shape_clusters(spark, data_dir, str(tmp_path)).collect()
    cluster_by_user = {row.user_id: row.cluster_no for row in actual}
    valid_rows = [
        row
        for row in fetch_sql_rows(ADULT_BODIES_SQL, data_dir)
        if all(cm is not None and 0 < cm < np.inf for cm in row[3:])
    ]
    assert_rows([row[:2] for row in actual], [row[:2] for row in valid_rows])
    saved_centroids = sorted(
        get_latest_run(spark, str(tmp_path)).read("centres").collect()
    )
    for gender in GENDERS:
        gender_rows = [row for row in valid_rows if row[1] == gender]
        points = np.array([np.array(row[3:]) / sum(row[3:]) for row in gender_rows])
        assignments = np.array([cluster_by_user[row[0]] for row in gender_rows])
        clusters = [points[assignments == cluster_id] for cluster_id in (1, 2, 3, 4)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
        assert (nearest == assignments).mean() >= 0.97
        assert (np.diff(centroids[:, 2]) >= 0).all()
        assert within_cluster_sum_of_squares(clusters) <= within_cluster_sum_of_squares(
            np.array_split(points[points[:, 2].argsort()], 4)
        )
        assert np.allclose(
            [row[3:] for row in saved_centroids if row.gender == gender], centroids
        )


@pytest.mark.parametrize(
    ("hips", "count"), [([94], 1), ([90, 92, 94], 3), (range(90, 96), 4)]
)
def test_cluster_count_matches_distinct_shapes_up_to_k(spark, tmp_path, hips, count):
    # All rows have the same waist ratio, so clustering starts with a single initial centroid.
    bodies = [{"hip_m": hip, "thigh_m": 148 - hip} for hip in [*hips, *[94] * 20]]
    data_dir = write_tables(
        tmp_path,
        app_users=[user(i) for i in range(len(bodies))],
        user_sizes=[entry(i, user_id=i, **body) for i, body in enumerate(bodies)],
    )
    cluster_ids = {
        row.cluster_no for row in body_shape_clusters(spark, data_dir).collect()
    }
    assert cluster_ids == set(range(1, count + 1))


def test_kmeans_raises_when_not_converged(spark):
    points_df = create_local_df(
        spark, [("a", float(x)) for x in range(100)], "kind string, x double"
    )
    initial_centroids = {"a": [(0.0,), (1.0,)]}
    with pytest.raises(RuntimeError, match="did not settle in 2 passes"):
        GroupedKMeans("kind", ["x"], 0.0, max_passes=2).fit(
            points_df, initial_centroids
        )
