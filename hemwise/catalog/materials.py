"""Product material composition, parsed from JSON with material percentages for each layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.functions import strict_json
from hemwise.functions.text import literal_map, trim

# The JSON keys of the shell and the lining.
LAYERS = ("겉감", "안감")
# Known materials. Each material's code is its zero-padded index, starting at 00.
MATERIALS = (
    "면/코튼",
    "폴리우레탄",
    "폴리에스터",
    "나일론",
    "레이온",
    "모/울",
    "캐시미어",
    "아크릴",
    "스판덱스",
    "실크",
    "마/린넨",
    "앙고라",
)
MATERIAL_CODES = {name: f"{code:02d}" for code, name in enumerate(MATERIALS)}
MAX_CODED_MATERIALS = 3
PERCENT_TOTAL_TOLERANCE = 0.01


def with_material_code(products: DataFrame) -> DataFrame:
    """Add ``material_code``: the layer count followed by the codes of the top three materials.

    Unknown names and unparseable percentages are skipped. A material in both layers is ranked by
    its higher percentage. The code is null unless ``material`` is a JSON object.
    """
    code_map = literal_map(MATERIAL_CODES)

    def to_ranked_code(part: Column) -> Column:
        entry = F.struct(
            (-part["percent"]).alias("rank"), code_map[part["name"]].alias("code")
        )
        return F.when(part["percent"].isNotNull(), entry)

    sorted_parts = F.sort_array(F.transform(F.flatten("layers.parts"), to_ranked_code))
    top_codes = F.slice(
        F.array_compact(F.array_distinct(sorted_parts["code"])), 1, MAX_CODED_MATERIALS
    )
    code = F.concat(F.array_size("layers").cast("string"), F.array_join(top_codes, ""))
    return _with_layers(products).select(*products.columns, code.alias("material_code"))


def summarize_material_usage(products: DataFrame) -> DataFrame:
    """Return product count and mean percentage per category, layer and material (known or not)."""
    layers = _with_layers(products).select(
        trim("category").alias("category"), F.inline_outer("layers")
    )
    return (
        layers.select("category", "layer", F.inline("parts"))
        .where(F.col("percent").isNotNull())
        .groupBy("category", "layer", F.col("name").alias("material_name"))
        .agg(F.count("*").alias("products"), F.avg("percent").alias("mean_percent"))
    )


def find_material_errors(products: DataFrame) -> DataFrame:
    """Return one row per ``problem`` that prevents fully encoding a product's material."""

    def has_invalid_total(parts: Column) -> Column:
        total = F.aggregate(
            parts["percent"], F.lit(0.0), lambda acc, percent: acc + percent
        )
        return (F.size(parts) > 0) & (F.abs(total - 100) > PERCENT_TOTAL_TOLERANCE)

    parts = F.flatten("layers.parts")
    checks = {
        "no_material": F.col("material").isNull(),
        "not_object": F.col("material").isNotNull() & F.col("layers").isNull(),
        "no_layer": F.array_size("layers") == 0,
        "bad_layer": F.array_contains("layers.is_object", False),
        "unknown_name": F.exists(parts, lambda part: ~part["name"].isin(*MATERIALS)),
        "bad_percent": F.exists(parts, lambda part: part["percent"].isNull()),
        "bad_total": F.exists("layers.parts", has_invalid_total),
    }
    errors = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return _with_layers(products).select(
        "product_key", F.explode(errors).alias("problem")
    )


def _with_layers(products: DataFrame) -> DataFrame:
    """Add ``layers``, an array of the present layers and their ``parts``; null for non-objects."""

    def is_present_layer(entry: Column) -> Column:
        is_blank = strict_json.string_value(entry["value"]).eqNullSafe("")
        return entry["key"].isin(*LAYERS) & entry["value"].isNotNull() & ~is_blank

    def parse_part(entry: Column) -> Column:
        percent = strict_json.numeric_value(entry["value"])
        return F.struct(entry["key"].alias("name"), percent.alias("percent"))

    def parse_layer(entry: Column) -> Column:
        parts = F.transform(
            F.map_entries(strict_json.members(entry["value"])), parse_part
        )
        return F.struct(
            entry["key"].alias("layer"),
            strict_json.is_object(entry["value"]).alias("is_object"),
            F.coalesce(parts, F.array()).alias("parts"),
        )

    entries = F.map_entries(strict_json.parse_object("material"))
    return products.withColumn(
        "layers", F.transform(F.filter(entries, is_present_layer), parse_layer)
    )
