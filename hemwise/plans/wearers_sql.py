"""DuckDB SQL equivalents of the queries in :mod:`hemwise.plans.wearers`."""

from hemwise.plans.common_sql import (
    BODY_MEASURE_NAMES,
    GARMENT_MEASURE_NAMES,
    expand_template,
    fit_error,
    scale_shoulder,
    is_finite_positive,
    normalize_worn_size,
)
from hemwise.plans.feed_sql import GARMENTS_SQL, PRODUCTS_SQL

COMPARISON_PROJECTION = (
    "* REPLACE (2 * shoulder AS shoulder, if(waist <> 0, waist, pelvis) AS pelvis)"
)
MEASURE_ERROR_COLUMNS = expand_template(
    f"{fit_error('g.@', 'w.@')} AS @_error", GARMENT_MEASURE_NAMES
)

PRODUCT_SIZES_SQL = f"""
SELECT {COMPARISON_PROJECTION} FROM (
    SELECT product_id, product_name, gender, category, unnest(sizes) AS size_label,
           {expand_template("unnest(@) AS @", GARMENT_MEASURE_NAMES)}
    FROM ({PRODUCTS_SQL}))
"""

BOTTOM_ERRORS_SQL = f"""
SELECT product_id, wearer_id, product_name, category, size_label, {MEASURE_ERROR_COLUMNS}
FROM ({PRODUCT_SIZES_SQL}) g JOIN wearers w ON size_label = {normalize_worn_size("bottom_size")}
WHERE category IN ('청바지', '슬랙스', '스커트') AND gender = 'female' AND sex = 'f'
"""

_EASE_TEMPLATE = f"if({is_finite_positive('g.@')} AND {is_finite_positive('w.@')}, {scale_shoulder('g.@')} - w.@, NULL)"

EASE_PAIRS_SQL = f"""
FROM (
    SELECT product_id, size_label, brand, category, gender,
           unnest([{expand_template("'@'", BODY_MEASURE_NAMES)}]) AS measure, unnest([{expand_template(_EASE_TEMPLATE, BODY_MEASURE_NAMES)}]) AS ease
    FROM ({GARMENTS_SQL}) g
    JOIN (SELECT *, {normalize_worn_size("top_size")} AS top, {normalize_worn_size("bottom_size")} AS bottom FROM wearers) w
    ON sex = gender[1] AND size_label IN (top, bottom))
WHERE category IS NOT NULL AND ease IS NOT NULL
"""

EASE_PROFILE_SQL = f"""
SELECT category, gender, measure, count(*) AS pairs, avg(ease) AS mean_ease,
       stddev_samp(ease) AS sd_ease
FROM ({EASE_PAIRS_SQL}) GROUP BY ALL
"""

PRODUCT_FIT_SQL = f"""
SELECT product_id, measure, count(*) AS pairs, count(DISTINCT size_label) AS size_count,
       avg(ease) AS mean_error, avg(abs(ease)) AS mean_abs_error,
       count(*) FILTER (ease < 0) AS tight_pairs
FROM ({EASE_PAIRS_SQL}) GROUP BY ALL
"""

BRAND_BIAS_SQL = f"""
SELECT brand, measure, count(*) AS pairs, count(DISTINCT product_id) AS products,
       if(abs(avg(deviation)) <= 1e-9, 0, avg(deviation)) AS bias_cm
FROM (SELECT *, ease - avg(ease) OVER (PARTITION BY category, gender, measure) AS deviation
      FROM ({EASE_PAIRS_SQL}))
WHERE brand IS NOT NULL GROUP BY ALL
"""

BEST_SIZES_SQL = f"""
SELECT product_id, wearer_id, min(size_label) AS size_label,
       arg_min(total, size_label) AS total_error, arg_min(is_known, size_label) AS is_known_size
FROM (
    SELECT product_id, wearer_id, size_label,
           list_sum([{expand_template(f"if({is_finite_positive('g.@')} AND {is_finite_positive('w.@')}, abs(g.@ - w.@), NULL)", GARMENT_MEASURE_NAMES)}])
               AS total,
           size_label IS NOT DISTINCT FROM {normalize_worn_size("top_size")} AS is_known
    FROM ({PRODUCT_SIZES_SQL}) g JOIN wearers w ON sex = gender[1]
    WHERE category = '티셔츠' AND gender = 'male' AND size_label IS NOT NULL
    QUALIFY total <= min(total) OVER (PARTITION BY product_id, wearer_id) + 1e-9)
GROUP BY ALL
"""

CLOSEST_GARMENTS_SQL = f"""
SELECT wearer_id, category,
       row_number() OVER (PARTITION BY wearer_id, category
                          ORDER BY slack_cm, product_id, size_label)::INT AS rank_no,
       product_id, size_label, slack_cm
FROM (
    SELECT wearer_id, category, product_id, size_label,
           (2 * g.shoulder - w.shoulder) + (g.chest - w.chest) AS slack_cm
    FROM ({GARMENTS_SQL}) g JOIN wearers w ON sex = gender[1]
    WHERE category IS NOT NULL AND 2 * g.shoulder >= w.shoulder AND g.chest >= w.chest
      AND {expand_template(is_finite_positive("@"), ("g.shoulder", "g.chest", "w.shoulder", "w.chest"), " AND ")})
QUALIFY rank_no <= 5
"""
