"""End-to-end tests for the file-based jobs. The corrupt fields and files are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hemwise.catalog.materials import MATERIALS
from hemwise.jobs import crawl, feed, learning
from hemwise.jobs.wearers import ingest_wearers
from hemwise.plans.crawl import crawl_validate
from hemwise.plans.feed import feed_color_dedup, feed_validate, listing_measure_history
from hemwise.plans.purchases import ease_regression
from hemwise.plans.titles import category_cross_validation
from hemwise.schemas import T_SHIRTS
from hemwise.sources.csv_files import write_csv
from hemwise.sources.feed_json import UNREADABLE_FILE, write_feed_files
from hemwise.sources.outputs import get_latest_run
from hemwise.sources.tables import read_table
from tests.rows import chart, line, pull, create_table_df, wearer
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, assert_rows

JEANS = {
    "title": "Birch slim jeans",
    "shoulder_width": 0,
    "breast_side": 0,
    "waist_section": 41,
}
CRAWL = [
    line(1),
    line(2, size_label="100"),
    line(3, product_key=2, gender="female", size_label="32", material="denim", **JEANS),
    line(4, product_key=3, gender="unisex"),
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_csv(spark, tmp_path):
    def write_table(table_name, rows):
        path = str(tmp_path / table_name)
        write_csv(create_table_df(spark, table_name, rows), path)
        return path

    return write_table


@pytest.fixture
def feed_json(spark, tmp_path):
    feed_rows = [
        pull(1),
        pull(2, color="black", chest_width="60"),
        pull(3, size_label="100", chest_width="55cm"),
        pull(4, product_id=2, category="청바지", size_label="32", waist_width="41"),
    ]
    write_feed_files(
        create_table_df(spark, "garment_feed", feed_rows), str(tmp_path / "feed")
    )
    (tmp_path / "feed" / "page.json").write_text("Bad Gateway")
    return str(tmp_path / "feed")


def test_fit_errors_job_publishes_all_stages(spark, feed_json, as_csv, output):
    wearers_csv = as_csv("wearers", [wearer(7)])
    assert_rows(
        feed.fit_errors(spark, feed_json, wearers_csv, output),
        [(1, 7, "Plain tee", "male", "95", 4, 8, 0, 0, 0, 0)],
    )
    feed.fit_errors(
        spark, feed_json, wearers_csv, output, ["청바지"], size_column="bottom_size"
    )
    stages = feed.read_fit_stages(spark, output)
    assert [stage.count() for stage in stages] == [2, 3, 2, 2, 1]
    assert_rows(stages.fit_errors.select("product_id", "waist_error"), [(2, 2)])


def test_feed_ingest_reports_unreadable_files(spark, feed_json, output):
    assert feed.ingest_feed(spark, feed_json, output).count() == 4
    (rejected_row,) = (
        get_latest_run(spark, output).read("feed/status=rejected").collect()
    )
    assert rejected_row[UNREADABLE_FILE].endswith("/page.json")


def test_wearer_csv_allows_reordered_columns_extra_columns_and_missing_ids(
    spark, feed_json, tmp_path, output
):
    csv_path = tmp_path / "team.csv"
    csv_path.write_text(
        "name,waist,chest,thigh,hip,pelvis,shoulder,top_size,sex\n"
        "A,70,84,50,90,80,76,55,f\n"
        "B,80,96,54,94,88,86,95.0,m\n"
    )
    assert_rows(
        feed.fit_errors(spark, feed_json, str(csv_path), output),
        [(1, 2, "Plain tee", "male", "95", 4, 8, 0, 0, 0, 0)],
    )
    csv_path.write_text(csv_path.read_text().replace("chest", "bust"))
    with pytest.raises(ValueError, match="team.csv lacks the column 'chest'"):
        feed.fit_errors(spark, feed_json, str(csv_path), output)


def test_wearer_ingest_assigns_row_numbers_and_reports_rejected_files(
    spark, tmp_path, output
):
    input_dir = tmp_path / "teams"
    required_cols = "sex,top_size,shoulder,chest,waist,pelvis,hip,thigh"
    input_dir.mkdir()
    (input_dir / "a+b c.csv").write_text(
        f"{required_cols}\n" + "m,95.0,1,2,3,4,5,6\n" * 2
    )
    (input_dir / "b.csv").write_text(
        f'calf,memo,{required_cols}\n36,"a,\nb", f,"",1,0,3,4,5,6\n'
    )
    (input_dir / "c.csv").write_text(
        "sex,top_size,shoulder,waist,pelvis,hip\nm,95,1,3,4,5\n"
    )
    wearers_df = ingest_wearers(spark, str(input_dir), output)
    assert_rows(
        wearers_df.select("file_name", "row_no", "sex", "top_size", "chest", "calf"),
        [
            ("a+b c.csv", 1, "m", "95.0", 2, None),
            ("a+b c.csv", 2, "m", "95.0", 2, None),
            ("b.csv", 1, " f", "", 0, 36),
        ],
    )
    rejected_df = get_latest_run(spark, output).read("refused")
    assert_rows(
        rejected_df,
        [(f"file://{input_dir}/c.csv", name) for name in ("chest", "thigh")],
    )


def test_size_guide_uses_most_specific_group_with_min_products(spark, as_csv, output):
    # The wearer's chest is 96 cm. Products 1 and 2 have one size each, with 8 and 10 cm of ease.
    rows = [line(1, breast_side=52), line(2, product_key=2, breast_side=53)]
    rows += [line(3, product_key=3, size_label=" 95", breast_side=55.5, hip_section=1)]
    rows += [
        line(4, product_key=3),
        line(5, product_key=3, size_label="110", breast_side=60),
    ]
    rows += [
        line(6, product_key=4, category="hats"),
        line(7, product_key=None, category="hats"),
    ]
    input_paths = (
        as_csv("raw_garments", [*rows, line(8, title=None)]),
        as_csv("category_labels", [{"title": T_SHIRTS, "label_id": 7}]),
        as_csv("wearers", [wearer(1), wearer(2, sex="f")]),
    )
    guide_df = crawl.size_guide(spark, *input_paths, output, min_products=2)
    assert_rows(
        guide_df.where(F.col("measure") != "shoulder"),
        [
            (1, "95", "chest", "m-7-001-1", 2, 9, 95),
            (2, "95", "chest", "m-7-001-1", 2, 9, 97),
            (3, "95", "chest", "m-7-001", 3, 11, 100),
            (3, "95", "hip", None, None, None, None),
            (3, "110", "chest", "m-7-001", 3, 11, 109),
        ],
    )
    run = get_latest_run(spark, output)
    assert run.read("group_ease").count() == 4 * 2
    assert_rows(
        run.read("crawl/status=rejected").select("line_id", "outcome"),
        [(8, "no_title")],
    )


@pytest.mark.parametrize(
    ("query", "source", "name"),
    [
        (feed_validate, "garment_feed", "feed"),
        (crawl_validate, "raw_garments", "crawl"),
    ],
)
def test_validation_stores_all_rows_unchanged(
    spark, odd_dir, output, query, source, name
):
    query(spark, odd_dir, output)
    stored_df = get_latest_run(spark, output).read(name)
    source_df = read_table(spark, odd_dir, source)
    assert_rows(stored_df.select(source_df.columns), source_df)
    statuses_df = stored_df.select("status", F.col("outcome") == "ok").distinct()
    assert_rows(statuses_df, [("accepted", True), ("rejected", False)])


@pytest.mark.parametrize(
    ("query", "name"),
    [(ease_regression, "lines"), (listing_measure_history, "history")],
)
def test_published_table_matches_reference_sql(spark, odd_dir, output, query, name):
    query(spark, odd_dir, output)
    assert_matches_sql(
        get_latest_run(spark, output).read(name), STATEMENTS[query], odd_dir
    )


def test_confusion_matrix_matches_prediction_counts(spark, odd_dir, output):
    predictions = category_cross_validation(spark, odd_dir, output).collect()
    counts = Counter((row.label_id, row.predicted_label) for row in predictions)
    expected = [(*labels, count) for labels, count in counts.items()]
    assert len(expected) > 1
    assert_rows(get_latest_run(spark, output).read("confusion"), expected)


def test_garment_output_is_sorted_by_product_id(spark, odd_dir, configure, output):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    feed_color_dedup(spark, odd_dir, output)
    files = sorted(Path(get_latest_run(spark, output).path("garments")).glob("part-*"))
    product_ids = pq.read_table(files)["product_id"].drop_null().to_pylist()
    assert len(files) > 1 and product_ids == sorted(product_ids)


def test_crawl_ingest_quarantines_malformed_records(spark, tmp_path, output):
    hip_col = F.when(F.col("line_id") == 2, "n/a").when(F.col("line_id") > 2, "50.5")
    path = str(tmp_path / "crawl")
    write_csv(
        create_table_df(spark, "raw_garments", CRAWL).withColumn(
            "hip_section", hip_col
        ),
        path,
    )
    assert_rows(
        crawl.ingest_crawl(spark, path, output).select(
            "line_id", "hip_section", "malformed"
        ),
        [(1, None, False), (2, None, True), (3, 50.5, False), (4, 50.5, False)],
    )
    (malformed_row,) = get_latest_run(spark, output).read("quarantine").collect()
    assert malformed_row.size_label == "100" and "n/a" in malformed_row.raw_record
    assert_rows(
        get_latest_run(spark, output).read("unusable").select("line_id", "outcome"),
        [(1, "missing_measure"), (2, "missing_measure"), (4, "bad_gender")],
    )


def test_group_codes_include_predicted_category(spark, as_csv, tmp_path, output):
    titles = [
        {"title": "plain tee", "label_id": 7},
        {"title": "slim jeans", "label_id": 1001},
    ]
    model_path = str(tmp_path / "model")
    learning.train_categories(spark, as_csv("study_titles", titles), model_path)
    codes_df = crawl.group_codes(
        spark, as_csv("raw_garments", CRAWL), model_path, output
    )
    assert_rows(
        codes_df.select("product_key", "sizes", "material_code", "group_code"),
        [(1, ["95", "100"], "100", "m-7-002-2"), (2, ["32"], None, "f-1001-001-1")],
    )
    lookup_dfs = map(
        get_latest_run(spark, output).read, ("gender_labels", "measure_labels")
    )
    assert [df.count() for df in lookup_dfs] == [3, 2]


def test_label_catalog_has_one_row_per_measure_label(spark, as_csv, output):
    labels_csv = as_csv(
        "category_labels", [{"title": T_SHIRTS, "label_id": i} for i in (3, 7)]
    )
    assert_rows(
        crawl.label_catalog(spark, as_csv("raw_garments", CRAWL), labels_csv, output),
        [
            (
                1,
                T_SHIRTS,
                "007",
                "etc",
                "e",
                [0, 0, 1, 0, 0],
                "001",
                MATERIALS[0],
                "00",
            ),
            (2, "", "", "female", "f", [0.3, 0.7, 0, 0, 0], "002", MATERIALS[1], "01"),
        ],
    )
    assert get_latest_run(spark, output).read("material_labels").count() == len(
        MATERIALS
    )


def test_title_study_is_idempotent(spark, as_csv, output):
    crawl_csv = as_csv("raw_garments", [*CRAWL, line(5, title="")])
    expected = [(1, "plain tee"), (2, "plain tee"), (3, "slim jeans"), (5, "null")]
    for _ in range(2):
        assert_rows(crawl.title_study(spark, crawl_csv, output).drop("title"), expected)


def test_top_shape_view_and_crawl_errors(spark, as_csv, output):
    crawl_csv = as_csv("raw_garments", CRAWL)
    wearers_csv = as_csv("wearers", [wearer(7)])
    assert_rows(
        crawl.top_shape_view(spark, crawl_csv, output),
        [(i, 0.3, 0.7, "male") for i in (1, 2)],
    )
    assert_rows(
        crawl.crawl_errors(spark, crawl_csv, wearers_csv, output),
        [(1, 7, 1, "male", "95", 4, 9, 0, 0, 0)],
    )


def test_size_key_inventory_supports_custom_json_column(spark, as_csv, output):
    charts = [
        chart(1, None, title='[{"": 1, " a,\\"b\\"\\r\\n": 2}]'),
        chart(2, '[{"c": 1}]'),
    ]
    keys_df = crawl.size_key_inventory(
        spark, as_csv("size_charts", charts), output, "title"
    )
    assert keys_df.columns == ["cate"]
    assert_rows(keys_df, [("",), (' a,"b"\r\n',)])
