"""Example-based tests for the feed, crawl, material and size chart transformations.

The corrupted measurements and JSON strings are synthetic test data.
"""

import json
import math
import unicodedata

import pytest
from pyspark.errors import PySparkException

from hemwise.catalog import (
    chart_mapping,
    charts,
    crawl,
    feed,
    history,
    materials,
    standards,
)
from hemwise.sources.tables import create_local_df
from tests.rows import chart, day, line, pull, create_table_df
from tests.support import assert_rows


def test_validate_feed_reports_first_failed_check(spark):
    feed_rows = [
        pull(1, product_name=""),
        pull(2, product_name=None, gender="Male", hip_width="x"),
        pull(3, gender=None, hip_width="x"),
        pull(4, chest_round=None, hip_width="52cm"),
    ]
    validated_df = feed.validate_feed(create_table_df(spark, "garment_feed", feed_rows))
    assert_rows(
        validated_df.select("listing_id", "outcome", "bad_column"),
        [
            (1, "ok", None),
            (2, "no_name", None),
            (3, "bad_gender", None),
            (4, "bad_measure", "chest_round"),
        ],
    )


def test_product_assembly_keeps_first_valid_record_per_size(spark):
    feed_rows = [
        pull(9, size_label=None, chest_width="0", chest_round="98"),
        pull(5, size_label="95", chest_width="55"),
        pull(3, size_label=" 95\xa0", chest_width="54", fetched_at=day(8)),
        pull(3, size_label="95", chest_width="53", fetched_at=day(7)),
        pull(2, size_label="100", chest_width="nan", brand=None),
        pull(1, size_label="95", chest_width="48~50"),
    ]
    garments_df = feed.extract_feed_garments(
        create_table_df(spark, "garment_feed", feed_rows * 2)
    )
    assert_rows(
        feed.assemble_products(garments_df).select("brand", "sizes", "chest"),
        [(None, ["100", "95", None], [math.nan, 106.0, 98.0])],
    )
    assert_rows(feed.merge_colors(garments_df), garments_df)


def test_listing_history_adds_version_only_when_values_change(spark):
    widths = ["52", "52.0", "oops", "nan", "NaN", "52"]
    feed_rows = [
        pull(1, chest_width=width, fetched_at=day(i)) for i, width in enumerate(widths)
    ]
    history_df = history.build_listing_history(
        create_table_df(spark, "garment_feed", feed_rows * 2)
    )
    assert_rows(
        history_df.select("version_no", "chest", "valid_from", "valid_to"),
        [
            (1, 104.0, day(0), day(3)),
            (2, math.nan, day(3), day(5)),
            (3, 104.0, day(5), None),
        ],
    )


def test_explain_outliers_classifies_and_repairs_measurement_errors(spark):
    widths = ["520", "20.5", "104", "26", "3"] + ["51", "52", "53"] * 5
    feed_rows = [
        pull(i, product_id=i, chest_width=width) for i, width in enumerate(widths)
    ]
    garments_df = feed.extract_feed_garments(
        create_table_df(spark, "garment_feed", feed_rows)
    )
    outliers_df = standards.find_outliers(
        garments_df, standards.compute_size_standards(garments_df)
    )
    assert_rows(
        standards.explain_outliers(outliers_df).select(
            "product_id", "mistake", "repaired_cm"
        ),
        [
            (0, "millimetres", 104),
            (1, "inches", 104.14),
            (2, "girth_as_width", 104),
            (3, "width_as_girth", 104),
            (4, None, None),
        ],
    )


def test_validate_crawl_reports_first_failed_check(spark):
    expected = {
        "ok": line(1, product_key=45, hip_section=-1),
        "no_title": line(2, title=None, gender=None),
        "bad_gender": line(3, gender="male ", hip_section=None),
        "missing_measure": line(4, hip_section=math.nan),
        "zero_sum": line(5, breast_side=-45),
    }
    validated_df = crawl.validate_crawl(
        create_table_df(spark, "raw_garments", list(expected.values()))
    )
    assert_rows(validated_df.select("line_id", "outcome"), enumerate(expected, 1))


def test_shape_ratios_are_scale_invariant(spark):
    crawl_rows = [
        line(1),
        line(2, shoulder_width=90, breast_side=0, breast_peripheral=210),
        line(3, shoulder_width=-105),
    ]
    ratios_df = crawl.to_shape_ratios(
        crawl.normalize_crawl(create_table_df(spark, "raw_garments", crawl_rows))
    )
    assert_rows(
        ratios_df.select("line_id", "shoulder", "chest", "waist"),
        [(1, 0.3, 0.7, 0.0), (2, 0.3, 0.7, 0.0), (3, None, None, None)],
    )


def test_crawl_product_assembly_keeps_all_sizes_in_order_across_chunks(spark):
    line_ids = [i * crawl.LINES_PER_CHUNK // 3 for i in range(-7, 8)]
    sizes = ["95", None, " 95"] * 5
    crawl_rows = [
        line(line_id, size_label=sizes[i], title=str(line_id))
        for i, line_id in enumerate(line_ids)
    ]
    products_df = crawl.assemble_crawl_products(
        create_table_df(spark, "raw_garments", crawl_rows[::-1])
    )
    assert_rows(products_df.select("title", "sizes"), [(str(line_ids[0]), sizes)])


def test_material_codes_and_validation_errors(spark):
    cases = [
        ('{"겉감": {"나일론": 20, "실크": "80"}, "안감": ""}', "10903", []),
        ('{"겉감": {"실크": 9, "앙고라": 91}, "안감": {"실크": 100}}', "20911", []),
        (
            '{"겉감": {"실크": 25, "레이온": 25, "앙고라": 25, "나일론": 25}}',
            "1030409",
            [],
        ),
        ('{"겉감": {"실크": 99, "나일론": 60, "실크": 40}, "안감": {}}', "20309", []),
        ('{"겉감": {"대나무": 90, "실크": 5}}', "109", ["unknown_name", "bad_total"]),
        (
            '{"겉감": {"실크": "5%"}, "안감": "mixed"}',
            "2",
            ["bad_percent", "bad_layer"],
        ),
        ('{"충전재": {"실크": 100}, "겉감": null}', "0", ["no_layer"]),
        ('{"겉감": {"실크": 100}} etc', None, ["not_object"]),
        (None, None, ["no_material"]),
    ]
    products_df = create_table_df(
        spark,
        "raw_garments",
        [
            line(key, product_key=key, material=case[0])
            for key, case in enumerate(cases)
        ],
    )
    assert_rows(
        materials.with_material_code(products_df).select("material", "material_code"),
        [case[:2] for case in cases],
    )
    assert_rows(
        materials.find_material_errors(products_df),
        [(key, error) for key, case in enumerate(cases) for error in case[2]],
    )


def test_distinct_keys_include_only_top_level_keys_of_first_entry(spark):
    details = [
        '[{"a": {"inner": 1}, "\\u0041 ": null}, {"later": 1}]',
        '[1, {"b": 1}]',
        '{"c": 1}',
    ]
    charts_df = create_table_df(
        spark, "size_charts", [chart(i, detail) for i, detail in enumerate(details)]
    )
    assert_rows(charts.get_distinct_keys(charts_df), [("a",), ("A ",)])


def test_chart_key_aliases_map_to_same_garment(spark):
    entries = [
        {"어깨너비": 45, "가슴단면": "52", "골반둘레": 90, "소매통": 17},
        {"Shoulder": " 45 ", "chest_round": 104, "PELVIS": 45},
        {"어깨 (cm)": 90, "가슴 (cm)": 104, "골반 단면\xa0": 45, "가슴길이": 20},
        {
            "어깨": 45,
            "bust": "50~54",
            unicodedata.normalize("NFD", "가슴"): 52,
            "골반": 90,
        },
        {"총장": 70, "소매길이": 20},
    ]
    chart_rows = [
        chart(i, json.dumps([{"사이즈": 95, **cells}]))
        for i, cells in enumerate(entries)
    ]
    garments_df = feed.extract_feed_garments(
        chart_mapping.charts_to_feed(create_table_df(spark, "size_charts", chart_rows))
    )
    assert_rows(
        garments_df.select(
            "product_id", "size_label", "shoulder", "chest", "waist", "pelvis"
        ),
        [(i, "95", 45, 104, 0, 90) for i in range(4)],
    )


@pytest.mark.parametrize(
    ("waists", "girths"),
    [([58, 62, 66], [58, 62, 66]), ([46.5, 52.5, 58.5, 61.5], [93, 105, 117, 123])],
)
def test_ambiguous_key_is_resolved_consistently_within_chart(spark, waists, girths):
    entries = [{"사이즈": str(cm), "허리": cm, "가슴": 104, "hip": 50} for cm in waists]
    charts_df = create_table_df(
        spark, "size_charts", [chart(1, json.dumps([7, *entries]))]
    )
    expected = [(104, girth, 100) for girth in girths]
    feed_df = chart_mapping.charts_to_feed(charts_df)
    garments_df = chart_mapping.extract_chart_garments(charts_df)
    assert_rows(feed.normalize_feed(feed_df).select("chest", "waist", "hip"), expected)
    assert_rows(garments_df.select("chest", "waist", "hip"), expected)
    assert_rows(
        feed_df.select("entry_no", "size_label"), enumerate(map(str, waists), 2)
    )


def test_chart_listing_ids_do_not_collide(spark):
    def get_listing_ids(*chart_ids):
        charts_df = create_table_df(
            spark,
            "size_charts",
            [chart(chart_id, '[{"가슴": 52}]') for chart_id in chart_ids],
        )
        return {
            row.listing_id for row in chart_mapping.charts_to_feed(charts_df).collect()
        }

    assert len(get_listing_ids(1, -1, 2**43 - 1, -(2**43))) == 4
    with pytest.raises(PySparkException, match=f"chart {2**44 + 1} fits no listing id"):
        get_listing_ids(1, 2**44 + 1)


def test_classifies_keys_by_measure_and_measurement_type(spark):
    expected = [
        ("허리둘레", "waist", "round"),
        ("Hip width (cm)", "hip", "width"),
        ("힙", "hip", "by_value"),
        ("소매길이 ", "arm", "length"),
        ("밑단, 단면", None, None),
    ]
    keys_df = create_local_df(
        spark, [row[:1] for row in expected], "measure_key string"
    )
    assert_rows(chart_mapping.classify_measure_keys(keys_df), expected)
