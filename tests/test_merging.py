"""Tests for merging the feed, shop, crawl and size chart sources into one catalog."""

import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

from hemwise.catalog.feed import normalize_feed
from hemwise.plans.charts import size_key_mapping
from hemwise.plans.crawl import crawl_circumferences
from hemwise.plans.feed import (
    catalog_feed_export_job,
    catalog_merge_job,
    feed_normalize,
)
from hemwise.schemas import FEED_MEASURES, GARMENT_MEASURES
from hemwise.sources.outputs import get_latest_run
from tests.rows import chart, day, line, pull, write_tables
from tests.support import assert_rows, sample_tables_path


def test_lower_priority_sources_fill_missing_measurements(spark, tmp_path):
    product = {
        "cloth_name": "Plain tee",
        "cloth_gender": "male",
        "cloth_brand": "Alder",
    }
    size = dict.fromkeys(FEED_MEASURES, "0") | {"size_label": "95", "waist_round": "80"}
    entries = [{"사이즈": 95, "힙": 99, "골반": cm} for cm in (88, 89)] + [
        {"사이즈": 100, "가슴": 55}
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        garment_feed=[
            pull(5, chest_width="60"),
            pull(4, chest_width="53", fetched_at=day(2)),
            pull(4, chest_width="nan", category=None),
            pull(1, brand="　"),
            pull(2, hip_width="50cm"),
        ],
        cloths=[
            {"cloth_id": 1, "cloth_info_id": 1, "cloth_size_id": 1},
            {"cloth_id": 2},
        ],
        cloth_infos=[{"cloth_info_id": 1, **product}],
        cloth_sizes=[{"cloth_size_id": 1, **size}],
        raw_garments=[
            line(1, title=" Plain tee", waist_section=50, hip_section=47),
            line(2, title="plain tee", thigh_section=-1),
            line(3, size_label=None),
        ],
        size_charts=[
            chart(2**50, json.dumps([*entries, {"가슴": 50}]), title="Plain tee")
        ],
    )
    output = str(tmp_path / "output")
    assert_rows(
        catalog_merge_job(spark, data_dir, output).drop("brand", "gender"),
        [
            ("Plain tee", "95", None, "feed", 4, 4, 45, 106, 80, 88, 94, 0),
            ("plain tee", "95", "티셔츠", "crawl", 2, 1, 45, 105, 0, 0, 0, 0),
            ("Plain tee", "100", "티셔츠", "chart", 2**50, 1, 0, 110, 0, 0, 0, 0),
        ],
    )
    rejected_df = get_latest_run(spark, output).read("entries/status=rejected")
    assert_rows(
        rejected_df.select(
            "source", "source_id", "outcome", F.col("record").contains("50cm")
        ),
        [
            ("feed", 1, "no_brand", False),
            ("feed", 2, "bad_measure", True),
            ("shop", 2, "no_name", False),
            ("crawl", 3, "no_size", False),
            ("chart", 2**50, "no_size", False),
        ],
    )


def test_catalog_merge_matches_python_reference_implementation(spark):
    data_dir = sample_tables_path("sf0.01")
    shop_df = catalog_feed_export_job(spark, data_dir).withColumn(
        "fetched_at", F.lit(0)
    )
    crawl_df = crawl_circumferences(spark, data_dir).withColumnRenamed(
        "title", "product_name"
    )
    sources = {
        "feed": (feed_normalize(spark, data_dir), "listing_id", "fetched_at"),
        "shop": (normalize_feed(shop_df), "listing_id"),
        "crawl": (crawl_df.withColumn("pelvis", F.lit(0)), "line_id"),
        "chart": (
            normalize_feed(size_key_mapping(spark, data_dir)),
            "product_id",
            "listing_id",
        ),
    }
    entries_by_key = defaultdict(list)
    for source, (df, *sort_cols) in sources.items():
        for row in df.orderBy(*sort_cols).collect():
            text_fields = (
                row.brand,
                row.product_name,
                row.gender,
                row.size_label,
                row.category,
            )
            *key, category = (text and text.strip() for text in text_fields)
            if all(key):
                entries_by_key[tuple(key)].append(
                    (category, source, row[sort_cols[0]], row)
                )

    def merge_entries(entries):
        candidates = (
            [entry[3][measure] for entry in entries] for measure in GARMENT_MEASURES
        )
        first_valid = (
            next((cm for cm in values if 0 < cm < math.inf), 0) for values in candidates
        )
        return *entries[0][:3], len({entry[1] for entry in entries}), *first_valid

    expected = [
        (*key, *merge_entries(entries)) for key, entries in entries_by_key.items()
    ]
    assert_rows(catalog_merge_job(spark, data_dir), expected)
