"""DuckDB SQL reference queries for :mod:`hemwise.plans.purchases`."""

from hemwise.plans.common_sql import (
    BODY_MEASURE_NAMES,
    expand_template,
    scale_shoulder,
    is_finite_positive,
)
from hemwise.plans.feed_sql import GARMENTS_SQL
from hemwise.plans.wearers_sql import EASE_PROFILE_SQL

_DISTINCT_REQUESTS_SQL = "SELECT DISTINCT * FROM fit_requests"
_MEASURE_NAME_EXPR = (
    f"""unnest([{expand_template("'@'", BODY_MEASURE_NAMES)}]) AS measure"""
)
_ERROR_TEMPLATE = f"if({is_finite_positive('@')} AND {is_finite_positive('@_m')}, {scale_shoulder('@')} - @_m, NULL)"

_REQUESTS_WITH_BODY_SQL = f"""
SELECT r.*, measure_id, {expand_template("@_m", BODY_MEASURE_NAMES)}
FROM ({_DISTINCT_REQUESTS_SQL}) r LEFT JOIN user_sizes s ON s.user_id = r.user_id AND measured_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY measured_at DESC, measure_id DESC) = 1
"""

RECOMMENDATIONS_SQL = f"""
WITH asked AS ({_REQUESTS_WITH_BODY_SQL}),
candidates AS (FROM asked JOIN ({GARMENTS_SQL}) USING (product_id) WHERE size_label IS NOT NULL),
scores AS (
    SELECT request_id, size_label, avg(abs(ease - mean_ease)) AS score
    FROM (SELECT *, {_MEASURE_NAME_EXPR}, unnest([{expand_template(_ERROR_TEMPLATE, BODY_MEASURE_NAMES)}]) AS ease FROM candidates)
    JOIN ({EASE_PROFILE_SQL}) USING (category, gender, measure)
    GROUP BY request_id, size_label
    QUALIFY score <= min(score) OVER (PARTITION BY request_id) + 1e-9),
best AS (
    SELECT request_id, min(size_label) AS size_label, arg_min(score, size_label) AS score
    FROM scores GROUP BY ALL)
SELECT request_id,
       CASE WHEN measure_id IS NULL THEN 'no_body'
            WHEN request_id NOT IN (SELECT request_id FROM candidates) THEN 'no_product'
            WHEN score IS NULL THEN 'no_measure' ELSE 'ok' END AS outcome,
       size_label, score
FROM asked LEFT JOIN best USING (request_id)
"""

HIT_RATES_SQL = f"""
SELECT category, count(*) AS requests, count(*) FILTER (outcome = 'ok') AS answered,
       count(*) FILTER (a.size_label = bought_size) AS hits, hits / nullif(answered, 0) AS hit_rate
FROM ({_DISTINCT_REQUESTS_SQL}) r
JOIN ({GARMENTS_SQL}) g ON g.product_id = r.product_id AND g.size_label = bought_size
JOIN ({RECOMMENDATIONS_SQL}) a USING (request_id)
WHERE verdict = 'fit' GROUP BY category
"""

_PRIOR_FITS_TEMPLATE = """
if(@_id IS NULL, 0, count(*) FILTER (bought_size IS NOT NULL AND verdict = 'fit') OVER (
    PARTITION BY @_id ORDER BY requested_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)) AS @_fits"""

PURCHASE_HISTORIES_SQL = f"""
SELECT request_id, {expand_template(_PRIOR_FITS_TEMPLATE, ("user", "product"))},
       user_fits = 0 OR product_fits = 0 AS is_cold
FROM ({_DISTINCT_REQUESTS_SQL})
"""

MEASURED_PURCHASES_SQL = f"""
SELECT *, {expand_template(f"{_ERROR_TEMPLATE} AS @_error", BODY_MEASURE_NAMES)}
FROM ({_REQUESTS_WITH_BODY_SQL}) JOIN (SELECT *, size_label AS bought_size FROM ({GARMENTS_SQL}))
USING (product_id, bought_size) WHERE measure_id IS NOT NULL
"""

PURCHASE_ERRORS_SQL = f"""
SELECT request_id, user_id, product_id, bought_size, verdict, requested_at, brand, category, gender,
       {expand_template("@_error", BODY_MEASURE_NAMES)}
FROM ({MEASURED_PURCHASES_SQL})
"""

VERDICT_BANDS_SQL = f"""
SELECT category, measure, floor(cm / 2) * 2 AS band_cm,
       {expand_template("count(*) FILTER (verdict = '@') AS @_count", ("small", "fit", "large"))},
       avg((verdict = 'fit')::INT) AS fit_share
FROM (SELECT *, unnest(['chest', 'waist']) AS measure, unnest([chest_error, waist_error]) AS cm
      FROM ({PURCHASE_ERRORS_SQL}))
WHERE verdict IN ('small', 'fit', 'large') AND cm IS NOT NULL GROUP BY ALL
"""

_SNAP_TO_ZERO_TEMPLATE = "if(abs(@) <= 1e-5, 0, @) AS @"

FITTED_LINES_SQL = f"""
WITH points AS (
    FROM (SELECT category, gender, {_MEASURE_NAME_EXPR}, unnest([{expand_template("@_error", BODY_MEASURE_NAMES)}]) AS cm,
                 unnest([{expand_template("@_m", BODY_MEASURE_NAMES)}]) AS x, unnest([{expand_template(scale_shoulder("@"), BODY_MEASURE_NAMES)}]) AS y
          FROM ({MEASURED_PURCHASES_SQL}) WHERE verdict = 'fit' AND category IS NOT NULL)
    WHERE cm BETWEEN -50 AND 50),
lines AS (
    SELECT category, gender, measure, count(*) AS purchases, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL HAVING count(DISTINCT x) > 1)
SELECT * REPLACE ({expand_template(_SNAP_TO_ZERO_TEMPLATE, ("slope", "intercept", "rmse_cm"))})
FROM (SELECT lines.*, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_cm
      FROM lines JOIN points USING (category, gender, measure) GROUP BY ALL)
"""
