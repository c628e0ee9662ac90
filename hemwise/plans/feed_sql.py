"""DuckDB SQL reference queries for :mod:`hemwise.plans.feed`."""

from hemwise.plans.common_sql import (
    GARMENT_MEASURE_NAMES,
    expand_template,
    trim_whitespace,
    is_finite_positive,
)
from hemwise.schemas import FEED_MEASURES

_IS_NUMERIC_TEMPLATE = (
    f"coalesce(regexp_full_match({trim_whitespace('@')}, "
    r"'(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)'), false)"
)
_TO_DOUBLE_TEMPLATE = f"(try_cast({trim_whitespace('@')} AS DOUBLE) + 0::DOUBLE)"
_TEXT_COLUMNS = ("brand", "gender", "category", "size_label", "product_name")
_GIRTH_TEMPLATE = "if(@_width <> 0, 2 * @_width, @_round) AS @"

SHOP_FEED_SQL = f"""
SELECT cloth_id AS listing_id, i.cloth_info_id AS product_id, cloth_name AS product_name,
       cloth_gender AS gender, cloth_category AS category, size_label, cloth_brand AS brand, color,
       {expand_template("@", FEED_MEASURES)}
FROM cloths c
LEFT JOIN cloth_infos i ON i.cloth_info_id = c.cloth_info_id
LEFT JOIN cloth_sizes s ON s.cloth_size_id = c.cloth_size_id
"""

LINK_PROBLEMS_SQL = expand_template(
    """
SELECT if(cloth_@_id IS NULL, 'no_@', 'unknown_@') AS problem, cloth_id AS row_id FROM cloths c
WHERE NOT EXISTS (FROM cloth_@s t WHERE t.cloth_@_id = c.cloth_@_id)
UNION ALL
SELECT 'unused_@', cloth_@_id FROM cloth_@s t
WHERE NOT EXISTS (FROM cloths c WHERE t.cloth_@_id = c.cloth_@_id)
""",
    ("info", "size"),
    "UNION ALL",
)

_OUTCOME_EXPR = f"""CASE
    WHEN product_name IS NULL THEN 'no_name'
    WHEN gender IS NULL OR gender NOT IN ('male', 'female') THEN 'bad_gender'
    WHEN {expand_template(_IS_NUMERIC_TEMPLATE, FEED_MEASURES, " AND ")} THEN 'ok'
    ELSE 'bad_measure' END"""

FEED_OUTCOMES_SQL = f"""
SELECT listing_id, fetched_at, {_OUTCOME_EXPR} AS outcome,
       CASE WHEN outcome <> 'bad_measure' THEN NULL
            {expand_template(f"WHEN NOT {_IS_NUMERIC_TEMPLATE} THEN '@'", FEED_MEASURES, " ")} END AS bad_column
FROM garment_feed
"""

MEASURE_AUDIT_SQL = f"""
SELECT brand, measure_column,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell IS NOT NULL AND number IS NULL) AS unparsable_count,
       count(*) FILTER (NOT isfinite(number)) AS nonfinite_count,
       count(*) FILTER (number = 0) AS zero_count,
       count(*) FILTER (isfinite(number) AND number < 0) AS negative_count,
       count(*) FILTER (isfinite(number) AND number > 0) AS positive_count
FROM (
    SELECT *, {expand_template(f"if({_IS_NUMERIC_TEMPLATE}, {_TO_DOUBLE_TEMPLATE}, NULL)", ("cell",))} AS number
    FROM (
        SELECT {trim_whitespace("brand")} AS brand, unnest([{expand_template("@", FEED_MEASURES)}]) AS cell,
               unnest([{expand_template("'@'", FEED_MEASURES)}]) AS measure_column
        FROM garment_feed))
GROUP BY ALL
"""

NORMALIZED_FEED_SQL = f"""
SELECT listing_id, fetched_at, product_id,
       {expand_template(f"{trim_whitespace('@')} AS @", _TEXT_COLUMNS)},
       shoulder_width AS shoulder, {expand_template(_GIRTH_TEMPLATE, ("chest", "waist"))},
       pelvis_round AS pelvis, {expand_template(_GIRTH_TEMPLATE, ("hip", "thigh"))}
FROM (
    SELECT * REPLACE ({expand_template(f"{_TO_DOUBLE_TEMPLATE} AS @", FEED_MEASURES)})
    FROM garment_feed WHERE {_OUTCOME_EXPR} = 'ok')
"""

GARMENTS_SQL = f"""
SELECT * FROM ({NORMALIZED_FEED_SQL})
QUALIFY row_number() OVER (PARTITION BY product_id, size_label ORDER BY listing_id, fetched_at) = 1
"""

PRODUCTS_SQL = f"""
SELECT product_id,
       {expand_template("first(@ ORDER BY pull) AS @", ("brand", "gender", "category", "product_name"))},
       list(size_label ORDER BY pull) AS sizes, {expand_template("list(@ ORDER BY pull) AS @", GARMENT_MEASURE_NAMES)}
FROM (SELECT *, (listing_id, fetched_at) AS pull FROM ({GARMENTS_SQL}))
GROUP BY product_id
"""

SIZE_LOOKUP_SQL = f"""
SELECT product_id, category, gender, len(sizes)::INT AS size_count,
       coalesce(list_position(sizes, '95'), 0) AS size_position,
       {expand_template("@[list_position(sizes, '95')] AS @", ("shoulder", "chest"))}
FROM ({PRODUCTS_SQL}) WHERE category IN ('티셔츠', '셔츠', '니트')
"""

FIRST_GARMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY product_id NULLS LAST, size_label NULLS LAST)::INT AS line_no,
       product_id, size_label, product_name, {expand_template("@", GARMENT_MEASURE_NAMES)}
FROM ({GARMENTS_SQL}) QUALIFY line_no <= 20
"""

_UNPIVOT_MEASURES_EXPR = f"""unnest([{expand_template("'@'", GARMENT_MEASURE_NAMES)}]) AS measure, unnest([{expand_template("@", GARMENT_MEASURE_NAMES)}]) AS cm"""
_GARMENT_VALUES_SQL = f"FROM (SELECT *, {_UNPIVOT_MEASURES_EXPR} FROM ({GARMENTS_SQL})) WHERE {is_finite_positive('cm')}"

VARIANT_CONFLICTS_SQL = f"""
SELECT product_id, size_label, measure, min(cm) AS low_cm, max(cm) AS high_cm,
       count(DISTINCT cm) AS distinct_values, count(DISTINCT listing_id) AS listings
FROM (SELECT *, {_UNPIVOT_MEASURES_EXPR} FROM ({NORMALIZED_FEED_SQL})) WHERE {is_finite_positive("cm")}
GROUP BY ALL HAVING distinct_values > 1
"""

STANDARD_SIZES_SQL = f"""
SELECT category, gender, size_label, measure, count(*) AS garments,
       quantile_cont(cm, 0.25) AS q1_cm, quantile_cont(cm, 0.5) AS median_cm,
       quantile_cont(cm, 0.75) AS q3_cm
FROM ({_GARMENT_VALUES_SQL}) WHERE category IS NOT NULL AND size_label IS NOT NULL
GROUP BY ALL
"""

_OUTLIERS_WITH_BOUNDS_SQL = f"""
SELECT product_id, size_label, measure, cm AS value_cm, median_cm,
       q1_cm - 3 * spread AS low_cm, q3_cm + 3 * spread AS high_cm
FROM ({_GARMENT_VALUES_SQL})
JOIN (SELECT *, greatest(q3_cm - q1_cm, 2) AS spread FROM ({STANDARD_SIZES_SQL}))
USING (category, gender, size_label, measure)
WHERE garments >= 5 AND cm NOT BETWEEN low_cm AND high_cm
"""

OUTLIERS_SQL = f"SELECT * EXCLUDE (low_cm, high_cm) FROM ({_OUTLIERS_WITH_BOUNDS_SQL})"

UNIT_REPAIRS_SQL = f"""
SELECT product_id, size_label, measure, value_cm, mistake, value_cm * factor AS repaired_cm
FROM ({_OUTLIERS_WITH_BOUNDS_SQL})
LEFT JOIN (VALUES ('millimetres', 0.1::DOUBLE), ('inches', 2.54), ('girth_as_width', 0.5),
                  ('width_as_girth', 2)) mistakes(mistake, factor)
ON value_cm * factor BETWEEN low_cm AND high_cm
QUALIFY row_number() OVER (PARTITION BY product_id, size_label, measure
                           ORDER BY abs(repaired_cm - median_cm), mistake) = 1
"""

_PEER_MEDIAN_TEMPLATE = f"""
if(category IS NOT NULL AND size_label IS NOT NULL AND NOT {is_finite_positive("@")}
   AND 2 * count(*) FILTER {is_finite_positive("@")} OVER peers >= count(*) OVER peers,
   median(@) FILTER {is_finite_positive("@")} OVER peers, NULL) AS fill_@"""

IMPUTED_MEASURES_SQL = f"""
SELECT product_id, size_label, {expand_template(f"if({is_finite_positive('@')}, @, coalesce(fill_@, 0)) AS @", GARMENT_MEASURE_NAMES)},
       {expand_template("(fill_@ IS NOT NULL)::INT", GARMENT_MEASURE_NAMES, " + ")} AS filled_count
FROM (
    SELECT *, {expand_template(_PEER_MEDIAN_TEMPLATE, GARMENT_MEASURE_NAMES)} FROM ({GARMENTS_SQL})
    WINDOW peers AS (PARTITION BY category, gender, size_label))
"""

GRADING_STEPS_SQL = f"""
SELECT product_id, measure, lag(size_label) OVER sizes AS from_size, size_label AS to_size,
       cm - lag(cm) OVER sizes AS step_cm, step_cm < 0 AS shrinks
FROM ({_GARMENT_VALUES_SQL})
WHERE product_id IS NOT NULL AND regexp_full_match(size_label, '[0-9][0-9]?[0-9]?')
WINDOW sizes AS (PARTITION BY product_id, measure ORDER BY try_cast(size_label AS INT), size_label)
QUALIFY from_size IS NOT NULL
"""

LETTER_SIZES_SQL = f"""
WITH usual AS (FROM ({STANDARD_SIZES_SQL}) WHERE measure IN ('chest', 'waist'))
SELECT category, gender, measure, l.size_label AS letter_size, n.size_label AS numeric_size,
       l.median_cm - n.median_cm AS gap_cm
FROM usual l JOIN usual n USING (category, gender, measure)
WHERE l.size_label IN ('XS', 'S', 'M', 'L', 'XL', 'XXL', '3XL')
  AND regexp_full_match(n.size_label, '[0-9][0-9]?[0-9]?')
QUALIFY row_number() OVER (PARTITION BY category, gender, measure, l.size_label
                           ORDER BY abs(gap_cm), n.garments DESC, n.size_label) = 1
"""

PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE filed AS (
    SELECT DISTINCT product_id, listing_id, nullif({trim_whitespace("brand")}, '') AS brand,
           nullif({trim_whitespace("product_name")}, '') AS name
    FROM garment_feed WHERE product_id IS NOT NULL),
named AS (SELECT DISTINCT product_id, brand, name FROM filed),
links AS (
    SELECT a.product_id AS here, b.product_id AS there FROM filed a JOIN filed b USING (listing_id)
    UNION
    SELECT a.product_id, b.product_id FROM named a JOIN named b USING (brand, name)),
reached AS (
    FROM links
    UNION
    SELECT reached.here, links.there FROM reached JOIN links ON links.here = reached.there)
SELECT here AS product_id, min(there) AS family_id, count(*) AS family_size
FROM reached GROUP BY ALL
"""

CURRENT_LISTINGS_SQL = """
SELECT *, min(fetched_at) OVER (PARTITION BY listing_id) AS first_fetched_at FROM garment_feed
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC) = 1
"""

_TRACKED_COLUMNS = ("product_id", "size_label", *GARMENT_MEASURE_NAMES)

LISTING_VERSIONS_SQL = f"""
SELECT listing_id, row_number() OVER versions::INT AS version_no, {expand_template("@", _TRACKED_COLUMNS)},
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM ({NORMALIZED_FEED_SQL}))
    WINDOW pulls AS (PARTITION BY listing_id ORDER BY fetched_at)
    QUALIFY row_number() OVER pulls = 1
         OR {expand_template("@ IS DISTINCT FROM lag(@) OVER pulls", _TRACKED_COLUMNS, " OR ")})
WINDOW versions AS (PARTITION BY listing_id ORDER BY fetched_at)
"""

MERGED_PRODUCTS_SQL = f"""
SELECT p.*, last_fetched_at FROM ({PRODUCTS_SQL}) p
JOIN (SELECT product_id, max(fetched_at) AS last_fetched_at
      FROM ({NORMALIZED_FEED_SQL}) GROUP BY ALL) l
ON p.product_id IS NOT DISTINCT FROM l.product_id
"""
