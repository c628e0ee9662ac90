"""DuckDB reference queries for :mod:`hemwise.plans.bodies`."""

from hemwise.plans.common_sql import (
    BODY_MEASURE_NAMES,
    expand_template,
    is_finite_positive,
    normalize_worn_size,
)
from hemwise.plans.crawl_sql import CRAWL_PRODUCTS_SQL, RATIO_COLUMNS
from hemwise.plans.feed_sql import GARMENTS_SQL

_TORSO_MEASURES = ("chest", "waist", "hip")

ADULT_MEASUREMENTS_SQL = f"""
SELECT measure_id, user_id, {expand_template("@_m", BODY_MEASURE_NAMES)}, gender, age
FROM user_sizes JOIN app_users USING (user_id) WHERE age > 18 AND age < 60
"""

CURRENT_BODIES_SQL = f"""
SELECT user_id, gender, age, {expand_template("@_m AS @", BODY_MEASURE_NAMES)}
FROM user_sizes JOIN app_users USING (user_id) WHERE gender IN ('male', 'female')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY measured_at DESC, measure_id DESC) = 1
"""

ADULT_BODIES_SQL = f"FROM ({CURRENT_BODIES_SQL}) WHERE age > 18 AND age < 60"

BODY_PROFILE_SQL = f"""
SELECT gender, age // 10 * 10 AS age_band, measure, count(*) AS user_count, avg(cm) AS mean_cm,
       stddev_samp(cm) AS sd_cm
FROM (UNPIVOT ({ADULT_BODIES_SQL}) ON {RATIO_COLUMNS} INTO NAME measure VALUE cm)
WHERE {is_finite_positive("cm")} GROUP BY ALL
"""

SHAPE_MATCH_SQL = f"""
SELECT gender, {RATIO_COLUMNS}, user_count, coalesce(products, 0) AS products
FROM (
    SELECT gender, {expand_template(f"round(@ / ({' + '.join(BODY_MEASURE_NAMES)}), 1) AS @", BODY_MEASURE_NAMES)}, count(*) AS user_count
    FROM (SELECT * REPLACE (shoulder / 2 AS shoulder) FROM ({ADULT_BODIES_SQL})
          WHERE {expand_template(is_finite_positive("@"), BODY_MEASURE_NAMES, " AND ")})
    GROUP BY ALL)
LEFT JOIN (SELECT gender, {RATIO_COLUMNS}, count(*) AS products FROM ({CRAWL_PRODUCTS_SQL}) GROUP BY ALL)
USING (gender, {RATIO_COLUMNS})
"""

CHEST_COVERAGE_SQL = f"""
SELECT product_id, size_label,
       coalesce(sum(users) FILTER (g.chest - u.chest BETWEEN 4 AND 16), 0)::BIGINT AS fitting_users,
       fitting_users / sum(users) AS fitting_share
FROM ({GARMENTS_SQL}) g
LEFT JOIN (SELECT gender, chest, count(*) AS users FROM ({ADULT_BODIES_SQL})
           WHERE {is_finite_positive("chest")} GROUP BY ALL) u USING (gender)
WHERE {is_finite_positive("g.chest")} GROUP BY product_id, size_label
"""

VOTED_SIZES_SQL = f"""
WITH voters AS (
    SELECT user_id, {normalize_worn_size("top_size")} AS top_size,
           sqrt({expand_template("(u.@ - w.@) * (u.@ - w.@)", _TORSO_MEASURES, " + ")}) AS distance,
           row_number() OVER (PARTITION BY user_id ORDER BY distance, wearer_id) AS place
    FROM ({CURRENT_BODIES_SQL}) u JOIN wearers w ON sex = gender[1]
    WHERE top_size IS NOT NULL AND {expand_template(f"{is_finite_positive('u.@')} AND {is_finite_positive('w.@')}", _TORSO_MEASURES, " AND ")}
    QUALIFY place <= 5)
SELECT user_id, top_size, count(*)::INT AS votes,
       min(min(distance)) OVER (PARTITION BY user_id) AS nearest_cm
FROM voters GROUP BY user_id, top_size
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, min(place)) = 1
"""

NEAREST_USERS_SQL = f"""
WITH whole AS (FROM ({CURRENT_BODIES_SQL}) WHERE {expand_template(is_finite_positive("@"), BODY_MEASURE_NAMES, " AND ")})
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY distance_cm, neighbor_id)::INT AS rank_no,
       neighbor_id, distance_cm
FROM (
    SELECT a.user_id, b.user_id AS neighbor_id,
           sqrt({expand_template("(a.@ - b.@) * (a.@ - b.@)", BODY_MEASURE_NAMES, " + ")}) AS distance_cm
    FROM whole a JOIN whole b ON a.gender = b.gender AND a.user_id <> b.user_id)
QUALIFY rank_no <= 5
"""
