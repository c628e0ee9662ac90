"""Normalize size charts by mapping shop-specific measurement names to the standard measures.

A name is a body part, optionally followed by the measure type and the unit, as in ``가슴단면``,
``Waist`` or ``엉덩이 (cm)``. Matching ignores case, whitespace and Unicode form. If a name does
not specify flat width or girth, the type is inferred from the median of its values in the chart, so
that all sizes in a chart are interpreted consistently.
"""

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.charts import SIZE_KEY, parse_centimetres
from hemwise.functions import strict_json
from hemwise.functions.measures import is_measured
from hemwise.functions.text import WHITE_SPACE_PATTERN, literal_map
from hemwise.operators.reshape import select_with_pushdown_barrier
from hemwise.schemas import FEED_MEASURES, GARMENT_MEASURES, LIMB_MEASURES

# Shop aliases for each body part, and the keywords that indicate a flat width or a girth.
BODY_PART_ALIASES = {
    "shoulder": ("어깨", "shoulder"),
    "chest": ("가슴", "chest", "bust"),
    "waist": ("허리", "waist"),
    "pelvis": ("골반", "pelvis"),
    "hip": ("엉덩이", "힙", "hip"),
    "thigh": ("허벅지", "thigh"),
    "arm": ("소매", "소매길이", "sleeve"),
    "leg": ("다리", "다리길이", "인심", "inseam"),
    "calf": ("종아리", "calf"),
}
WIDTH_KEYWORDS = ("단면", "너비", "넓이", "폭", "width")
GIRTH_KEYWORDS = ("둘레", "round", "girth", "circumference")
COLOR_KEY = "색상"
# Thresholds for untyped values (no width or girth keyword). At or above these, a value is too large
# for an adult's flat width. Untyped values of other body parts are treated as lengths.
MIN_GIRTH_CM = {
    "shoulder": 65,
    "chest": 75,
    "waist": 60,
    "pelvis": 68,
    "hip": 72,
    "thigh": 43,
    "calf": 28,
}

# Low bits of a listing id reserved for the entry number. The high bits hold the chart id.
_ENTRY_BITS = 20


def charts_to_feed(charts: DataFrame) -> DataFrame:
    """Convert each chart entry that has a feed measure to a feed row. Each chart is one product.

    Unmapped columns default to ``0``, the feed's "not measured" sentinel. If several cells map to
    one column, the first is used. The output also includes ``entry_no`` and can be used wherever
    the shop feed is accepted. ``listing_id`` packs the chart id and entry number; evaluating it
    raises an error if they exceed 44 and 20 bits respectively.
    """
    measures = {column: _get_measure_value(column) for column in FEED_MEASURES}
    measures |= {
        "shoulder_width": _as_width("shoulder"),
        "pelvis_round": _as_girth("pelvis"),
    }
    return _map_chart_entries(charts, measures).select(
        _build_listing_id().alias("listing_id"),
        F.col("chart_id").alias("product_id"),
        F.col("title").alias("product_name"),
        "gender",
        "category",
        "size_label",
        "brand",
        "color",
        *(
            F.ifnull(F.col(name).cast("string"), F.lit("0")).alias(name)
            for name in FEED_MEASURES
        ),
        F.col("crawled_at").alias("fetched_at"),
        "entry_no",
    )


def extract_chart_garments(charts: DataFrame) -> DataFrame:
    """Return the six garment and three limb measures of each chart entry with a known measure."""
    measures = {part: _as_girth(part) for part in GARMENT_MEASURES + LIMB_MEASURES}
    measures |= {"shoulder": _as_width("shoulder")}
    measures |= {
        part: _get_measure_value(f"{part}_length")
        for part in BODY_PART_ALIASES
        if part not in MIN_GIRTH_CM
    }
    entries = _map_chart_entries(charts, measures).fillna(0.0, subset=list(measures))
    return entries.select("chart_id", "entry_no", "gender", "size_label", *measures)


def classify_measure_keys(keys: DataFrame) -> DataFrame:
    """Add the ``body_part`` and measure type (``taken``) parsed from each ``measure_key``."""
    key = F.col("measure_key")
    part = F.col("body_part")
    default_type = F.when(part.isin(*MIN_GIRTH_CM), "by_value").otherwise("length")
    measure_type = F.when(
        part.isNotNull(), F.coalesce(_parse_measure_type(key), default_type)
    )
    with_body_part = keys.withColumn(
        "body_part", literal_map(_body_parts_by_alias())[_extract_part_alias(key)]
    )
    return with_body_part.withColumn("taken", measure_type)


def _build_listing_id() -> Column:
    chart_id = F.col("chart_id")
    entry_no = F.col("entry_no")
    packed = F.shiftleft(chart_id, _ENTRY_BITS).bitwiseOR(entry_no)
    in_range = (F.shiftright(packed, _ENTRY_BITS) == chart_id) & (
        entry_no < 2**_ENTRY_BITS
    )
    error_message = F.format_string(
        "Entry %d of chart %d fits no listing id.", entry_no, chart_id
    )
    return F.when(in_range, packed).otherwise(F.raise_error(error_message))


def _map_chart_entries(charts: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Evaluate ``measures`` for each chart entry, dropping entries where all of them are null.

    The expressions access the entry's cells through :func:`_get_measure_value`.
    """

    def resolve_column_name(cell: Column) -> Column:
        inferred_type = F.when(
            F.array_contains("girth_names", cell["name"]), "round"
        ).otherwise("width")
        return F.concat_ws("_", cell["part"], F.coalesce(cell["way"], inferred_type))

    chart_columns = charts.drop("size_detail").columns
    parsed = charts.select(
        *chart_columns, _parse_measure_cells(F.col("size_detail")).alias("entries")
    )
    untyped_cells = F.filter(
        F.flatten("entries.cells"), lambda cell: cell["way"].isNull()
    )
    classified = parsed.withColumn("unmarked", untyped_cells).withColumn(
        "girth_names", _infer_girth_names()
    )
    entries = select_with_pushdown_barrier(
        classified.select(
            *chart_columns,
            "girth_names",
            F.posexplode_outer("entries").alias("place", "entry"),
        ),
        chart_columns,
        entry_no=F.col("place") + 1,
        size_label=F.col("entry.size_label"),
        color=F.col("entry.color"),
        columns=F.transform("entry.cells", resolve_column_name),
        # array_position is 1-based and returns 0 for a missing column, so index 0 holds null.
        cms=F.array_prepend("entry.cells.cm", None),
    )
    return select_with_pushdown_barrier(entries, entries.columns, **measures).dropna(
        how="all", subset=list(measures)
    )


def _parse_measure_cells(size_detail: Column) -> Column:
    """Parse each entry's size label, colour and measured ``cells``.

    A cell's measure type (``way``) is null if it still has to be inferred.
    """
    parts_by_alias = literal_map(_body_parts_by_alias())

    def with_name(cell: Column) -> Column:
        return cell.withField("name", _extract_part_alias(cell["key"]))

    def parse_cell(cell: Column) -> Column:
        part = parts_by_alias[cell["name"]]
        cm = parse_centimetres(cell["value"])
        measure_type = F.coalesce(
            _parse_measure_type(cell["key"]),
            F.when(~part.isin(*MIN_GIRTH_CM), "length"),
        )
        return F.struct(
            cell["name"].alias("name"),
            part.alias("part"),
            measure_type.alias("way"),
            cm.alias("cm"),
        )

    def parse_entry(members: Column) -> Column:
        recognized = F.filter(
            F.transform(F.map_entries(members), with_name), lambda c: c["name"] != ""
        )
        cells = F.filter(
            F.transform(recognized, parse_cell), lambda cell: is_measured(cell["cm"])
        )
        return F.struct(
            strict_json.label_value(members[SIZE_KEY]).alias("size_label"),
            strict_json.string_value(members[COLOR_KEY]).alias("color"),
            F.coalesce(cells, F.array()).alias("cells"),
        )

    objects = F.transform(strict_json.parse_array(size_detail), strict_json.members)
    return F.transform(objects, parse_entry)


def _infer_girth_names() -> Column:
    """Return the aliases for which most of a chart's ``unmarked`` cells reach ``MIN_GIRTH_CM``."""
    min_girth = literal_map(MIN_GIRTH_CM)

    def is_girth(name: Column) -> Column:
        def add_vote(acc: Column, cell: Column) -> Column:
            vote = F.when(cell["cm"] >= min_girth[cell["part"]], 1).otherwise(-1)
            return acc + F.when(cell["name"] == name, vote).otherwise(0)

        return F.aggregate("unmarked", F.lit(0), add_vote) > 0

    return F.filter(F.array_distinct("unmarked.name"), is_girth)


def _spelling_variants(words: Iterable[str]) -> list[str]:
    forms = (
        unicodedata.normalize(form, word) for word in words for form in ("NFC", "NFD")
    )
    return list(dict.fromkeys(forms))


def _build_keyword_pattern(words: Iterable[str]) -> str:
    return f"(?i:{'|'.join(_spelling_variants(words))})"


def _body_parts_by_alias() -> dict[str, str]:
    return {
        alias: part
        for part, aliases in BODY_PART_ALIASES.items()
        for alias in _spelling_variants(aliases)
    }


def _extract_part_alias(key: Column) -> Column:
    """Extract the ``BODY_PART_ALIASES`` alias from a key, or an empty string if none matches."""
    separator = f"[_{WHITE_SPACE_PATTERN}]*+"
    suffix = rf"{separator}{_build_keyword_pattern(WIDTH_KEYWORDS + GIRTH_KEYWORDS)}?{separator}(?i:\(cm\)|cm)?{separator}\z"
    return F.lower(
        F.regexp_extract(
            key,
            rf"\A{separator}({_build_keyword_pattern(_body_parts_by_alias())}){suffix}",
            1,
        )
    )


def _parse_measure_type(key: Column) -> Column:
    """Return a key's measure type (``round`` or ``width``), or null if it is unspecified."""
    is_girth, is_width = (
        key.rlike(_build_keyword_pattern(words))
        for words in (GIRTH_KEYWORDS, WIDTH_KEYWORDS)
    )
    return F.when(is_girth, "round").when(is_width, "width")


def _get_measure_value(column: str) -> Column:
    return F.col("cms")[F.array_position("columns", column)]


def _as_width(part: str) -> Column:
    return F.coalesce(
        _get_measure_value(f"{part}_width"), _get_measure_value(f"{part}_round") / 2
    )


def _as_girth(part: str) -> Column:
    return F.coalesce(
        _get_measure_value(f"{part}_width") * 2, _get_measure_value(f"{part}_round")
    )
