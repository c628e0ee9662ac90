"""DuckDB SQL reference queries for :mod:`hemwise.plans.crawl`."""

from hemwise.catalog.materials import MATERIALS
from hemwise.plans.common_sql import (
    BODY_MEASURE_NAMES,
    expand_template,
    parse_json_number,
    trim_whitespace,
    try_parse_json,
)
from hemwise.schemas import CRAWL_MEASURES

RATIO_COLUMNS = expand_template("@", BODY_MEASURE_NAMES)
MATERIAL_NAMES = f"""[{expand_template("'@'", MATERIALS)}]"""

_OUTCOME_EXPR = f"""CASE
    WHEN title IS NULL THEN 'no_title'
    WHEN gender IS NULL OR gender NOT IN ('male', 'female') THEN 'bad_gender'
    WHEN {expand_template("@ IS NULL OR NOT isfinite(@)", CRAWL_MEASURES, " OR ")} THEN 'missing_measure'
    WHEN {expand_template("@", CRAWL_MEASURES, " + ")} = 0 THEN 'zero_sum'
    ELSE 'ok' END"""

CRAWL_OUTCOMES_SQL = f"SELECT line_id, {_OUTCOME_EXPR} AS outcome FROM raw_garments"

_GIRTHS_SQL = f"""
SELECT * EXCLUDE ({expand_template("@", CRAWL_MEASURES)}), shoulder_width AS shoulder,
       if(breast_side <> 0, 2 * breast_side, breast_peripheral) AS chest,
       {expand_template("if(@_section <> 0, 2 * @_section, @_circumference) AS @", BODY_MEASURE_NAMES[2:])}
FROM raw_garments WHERE {_OUTCOME_EXPR} = 'ok'
"""

_SHAPES_SQL = f"""
SELECT * REPLACE ({expand_template("round(@ / total, 1) + 0::DOUBLE AS @", BODY_MEASURE_NAMES)})
FROM (SELECT *, nullif({expand_template("@", BODY_MEASURE_NAMES, " + ")}, 0) AS total FROM ({_GIRTHS_SQL}))
"""

CRAWL_GIRTHS_SQL = f"SELECT * EXCLUDE (crawled_at) FROM ({_GIRTHS_SQL})"

SHAPE_RATIOS_SQL = f"SELECT line_id, product_key, gender, size_label, {RATIO_COLUMNS} FROM ({_SHAPES_SQL})"

_FIRST_VALUE_TEMPLATE = "first(@ ORDER BY line_id) AS @"

CRAWL_PRODUCTS_SQL = f"""
SELECT product_key, {expand_template(_FIRST_VALUE_TEMPLATE, ("brand", "category", "title", "gender", "material"))},
       list(size_label ORDER BY line_id) AS sizes, {expand_template(_FIRST_VALUE_TEMPLATE, BODY_MEASURE_NAMES)}
FROM ({_SHAPES_SQL}) GROUP BY product_key
"""

MEASURE_COUNTS_SQL = f"""
SELECT product_key, {expand_template("coalesce(@ <> 0, false)::INT", BODY_MEASURE_NAMES, " + ")} AS measure_count,
       len(sizes)::INT AS size_count, list_unique(sizes)::INT AS distinct_sizes
FROM ({CRAWL_PRODUCTS_SQL})
"""

SHOULDER_RANGE_SQL = f"""
SELECT product_key, title, shoulder, chest FROM ({CRAWL_PRODUCTS_SQL})
WHERE gender = 'female' AND shoulder BETWEEN 0.2 AND 0.33
"""

MALE_LINES_SQL = """
SELECT line_id, product_key, brand, title, gender, size_label
FROM raw_garments WHERE gender = 'male'
"""

_LAYERS_CTE = f"""
WITH products AS (SELECT *, {try_parse_json("material", "OBJECT")} AS root FROM ({CRAWL_PRODUCTS_SQL})),
layers AS (
    SELECT product_key, category, entry.key AS layer, entry.value AS content
    FROM products, json_each(root) entry
    WHERE entry.key IN ('겉감', '안감') AND entry.type <> 'NULL' AND entry.value::VARCHAR <> '""'),
parts AS (
    SELECT product_key, category, layer, entry.key AS name,
           list_position({MATERIAL_NAMES}, entry.key) - 1 AS code,
           {parse_json_number("entry.value", "(entry.value ->> '$')")} AS share
    FROM layers, json_each({try_parse_json("content", "OBJECT")}) entry)
"""
_PRODUCT_JOIN_CONDITION = "product_key IS NOT DISTINCT FROM p.product_key"

MATERIAL_CODES_SQL = f"""
{_LAYERS_CTE},
known AS (SELECT product_key, code, max(share) AS share FROM parts
          WHERE code IS NOT NULL AND share IS NOT NULL GROUP BY ALL)
SELECT product_key, if(root IS NULL, NULL, concat(
    (SELECT count(*) FROM layers WHERE {_PRODUCT_JOIN_CONDITION}),
    (SELECT array_to_string(list(printf('%02d', code) ORDER BY share DESC, code)[:3], '')
     FROM known WHERE {_PRODUCT_JOIN_CONDITION}))) AS material_code
FROM products p
"""

MATERIAL_SHARES_SQL = f"""
{_LAYERS_CTE}
SELECT {trim_whitespace("category")} AS category, layer, name AS material_name, count(*) AS products,
       avg(share) AS mean_percent
FROM parts WHERE share IS NOT NULL GROUP BY ALL
"""

MATERIAL_PROBLEMS_SQL = f"""
{_LAYERS_CTE}
SELECT product_key, if(material IS NULL, 'no_material', 'not_object') AS problem
FROM products WHERE root IS NULL
UNION SELECT product_key, 'no_layer' FROM products p
      WHERE root IS NOT NULL AND NOT EXISTS (FROM layers WHERE {_PRODUCT_JOIN_CONDITION})
UNION SELECT product_key, 'bad_layer' FROM layers WHERE json_type(content) <> 'OBJECT'
UNION SELECT product_key, 'unknown_name' FROM parts WHERE code IS NULL
UNION SELECT product_key, 'bad_percent' FROM parts WHERE share IS NULL
UNION SELECT product_key, 'bad_total' FROM parts GROUP BY product_key, layer
      HAVING count(share) = count(*) AND abs(sum(share) - 100) > 0.01
"""

_NUMBERED_SHAPES_SQL = f"""
SELECT row_number() OVER (ORDER BY {RATIO_COLUMNS}) AS line_no, printf('%03d', line_no) AS measure_code, *
FROM (SELECT {RATIO_COLUMNS}, count(*) AS products FROM ({CRAWL_PRODUCTS_SQL})
      WHERE shoulder IS NOT NULL GROUP BY ALL)
"""

SHAPE_CODEBOOK_SQL = f"SELECT * EXCLUDE (line_no) FROM ({_NUMBERED_SHAPES_SQL})"

MONTHLY_SHAPE_CODEBOOK_SQL = f"""
SELECT printf('%03d', row_number() OVER (ORDER BY first_month, {RATIO_COLUMNS})) AS measure_code, *
FROM (SELECT {RATIO_COLUMNS}, date_trunc('month', min(crawled_at))::DATE AS first_month FROM ({_SHAPES_SQL})
      WHERE shoulder IS NOT NULL GROUP BY ALL)
"""

STATED_GROUP_CODES_SQL = f"""
SELECT product_key, gender[1] AS gender_code, label_id, measure_code, len(sizes)::INT AS size_count,
       gender_code || '-' || label_id || '-' || measure_code || '-' || size_count AS group_code
FROM ({CRAWL_PRODUCTS_SQL})
LEFT JOIN ({SHAPE_CODEBOOK_SQL}) USING ({RATIO_COLUMNS})
LEFT JOIN (SELECT title AS stated, max(label_id) AS label_id FROM category_labels GROUP BY ALL)
ON stated = {trim_whitespace("category")}
"""

GROUP_ROLLUP_SQL = f"""
SELECT depth::INT AS depth,
       concat_ws('-', if(depth > 0, gender_code, NULL), if(depth > 1, label_id, NULL),
                 if(depth > 2, measure_code, NULL), if(depth > 3, size_count, NULL)) AS code_prefix,
       count(*) AS products, count(DISTINCT {trim_whitespace("brand")}) AS brands,
       count(DISTINCT material_code) AS materials
FROM ({STATED_GROUP_CODES_SQL}) g
JOIN ({CRAWL_PRODUCTS_SQL}) p ON p.product_key IS NOT DISTINCT FROM g.product_key
JOIN ({MATERIAL_CODES_SQL}) m ON m.product_key IS NOT DISTINCT FROM g.product_key,
range(5) levels(depth)
WHERE group_code IS NOT NULL GROUP BY ALL
"""
