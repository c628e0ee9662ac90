"""Tests for the text, measurement and size selection column expressions."""

import math
import sys

from pyspark.sql import functions as F

from hemwise.functions import measures, size_choice, text
from hemwise.sources.tables import create_local_df
from tests.support import assert_rows


def assert_maps(spark, data_type, transform, expected):
    input_df = create_local_df(
        spark, [(value,) for value in expected], f"x {data_type}"
    )
    assert_rows(input_df.select("x", transform(F.col("x"))), expected.items())


def test_whitespace_list_and_pattern_match_same_characters(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    matched_df = create_local_df(
        spark, [(char,) for char in characters], "x string"
    ).where(F.col("x").rlike(text.WHITE_SPACE_PATTERN))
    assert_rows(matched_df, [(char,) for char in text.WHITE_SPACE])


def test_trim_strips_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"　a \xa0b\t\n": "a \xa0b", "  ": "", "​a": "​a", None: None}
    assert_maps(spark, "string", text.trim, expected)


def test_zero_padding_does_not_truncate(spark):
    assert_maps(spark, "bigint", text.zero_padded, {7: "007", 1234: "1234", None: None})


def test_last_two_words_preserves_empty_tokens(spark):
    expected = {
        "a b c": "b c",
        "a b": "a b",
        "a b ": "b ",
        "a  ": " ",
        "a\tb": None,
        "": None,
    }
    assert_maps(spark, "string", text.last_two_words, expected)


def test_parses_all_supported_numeric_formats(spark):
    expected = {
        "52": 52.0,
        "　+52.\xa0": 52.0,
        ".5": 0.5,
        "520E-1": 52.0,
        "-52": -52.0,
        "1e999": math.inf,
        "-Infinity": -math.inf,
        "+INF": math.inf,
        "-nan": math.nan,
    }
    assert_maps(spark, "string", measures.is_numeric, dict.fromkeys(expected, True))
    assert_maps(spark, "string", measures.to_number, expected)


def test_is_numeric_rejects_malformed_strings(spark):
    # Synthetic examples of malformed numeric strings.
    invalid_values = [
        None,
        "",
        " ",
        ".",
        "e5",
        "5e",
        "52f",
        "52d",
        "0x1p3",
        "52_5",
        "５２",
        "5 2",
        "\x0152",
    ]
    assert_maps(
        spark, "string", measures.is_numeric, dict.fromkeys(invalid_values, False)
    )


def test_to_number_normalizes_negative_zero(spark):
    parsed = spark.range(1).select(measures.to_number(F.lit("-0"))).first()[0]
    assert math.copysign(1, parsed) == 1


def test_measured_keeps_only_finite_positive_values(spark):
    valid_cases = {1.5: 1.5, sys.float_info.max: sys.float_info.max}
    invalid_cases = dict.fromkeys([0.0, -1.0, math.inf, math.nan, None])
    assert_maps(spark, "double", measures.measured, valid_cases | invalid_cases)


def test_resolve_girth_prefers_nonzero_flat_width(spark):
    expected = {50.0: 100.0, -1.0: -2.0, 0.0: 90.0, math.nan: math.nan}
    assert_maps(
        spark,
        "double",
        lambda width: measures.resolve_girth(width, F.lit(90.0)),
        expected,
    )


def test_proportions_round_half_away_from_zero(spark):
    def to_proportion(value):
        return measures.proportions({"own": value, "rest": 100 - value})["own"]

    assert_maps(
        spark, "double", to_proportion, {15.0: 0.2, 35.0: 0.4, 34.9: 0.3, -15.0: -0.2}
    )


def test_floor_to_bin_returns_inclusive_lower_bound(spark):
    expected = {-0.5: -2.0, 0.0: 0.0, 3.9: 2.0, 4.0: 4.0}
    assert_maps(
        spark, "double", lambda value: measures.floor_to_bin(value, 2), expected
    )


def test_doubling_skips_excluded_value_and_does_not_overflow(spark):
    expected = {1: 2, 3: None, None: None, 2**31 - 1: 2**32 - 2}
    assert_maps(
        spark, "int", lambda value: measures.double_unless_equal(value, 3), expected
    )


def choose_size(spark, offers, body_measures, mean):
    def to_columns(values):
        return {
            name: F.lit(cm).cast("double")
            for name, cm in zip("ab", values, strict=True)
        }

    offer_cols = [
        size_choice.build_size_offer(F.lit(label), to_columns(values))
        for label, values in offers.items()
    ]
    non_null_mask = size_choice.non_null_bitmask(
        list(to_columns(body_measures).values())
    )
    scored_sizes = size_choice.score_sizes(
        F.array(*offer_cols), to_columns(body_measures), non_null_mask, mean
    )
    return spark.range(1).select(size_choice.select_best_size(scored_sizes)).first()[0]


def test_size_scoring_ignores_measures_missing_on_either_side(spark):
    offers = {"L": (None, None), "M": (12, 22), "S": (13, None)}
    assert choose_size(spark, offers, (10, 20), mean=True) == ("M", 2.0)
    assert choose_size(spark, offers, (10, 20), mean=False) == ("S", 3.0)
    assert choose_size(spark, {"S": (13, None)}, (None, 20), mean=True) is None


def test_ties_within_tolerance_are_broken_by_lowest_label(spark):
    offers = {"95": (1, None), "100": (1 + 9e-10, None), "10": (1 + 2e-9, None)}
    assert choose_size(spark, offers, (0, None), mean=True).size_label == "100"
