"""DuckDB SQL reference queries for the final results of :mod:`hemwise.plans.streams`."""

from hemwise.plans.charts_sql import CHART_CELLS_SQL
from hemwise.plans.common_sql import (
    BODY_MEASURE_NAMES,
    GARMENT_MEASURE_NAMES,
    expand_template,
    fit_error,
    normalize_worn_size,
)
from hemwise.plans.feed_sql import FEED_OUTCOMES_SQL, NORMALIZED_FEED_SQL
from hemwise.plans.purchases_sql import RECOMMENDATIONS_SQL
from hemwise.plans.wearers_sql import COMPARISON_PROJECTION

LISTING_SCORES_SQL = f"""
SELECT listing_id, fetched_at, product_id, size_label, count(*) AS wearer_count,
       {expand_template(f"avg({fit_error('g.@', 'w.@')}) AS @_error", GARMENT_MEASURE_NAMES)}
FROM (SELECT DISTINCT {COMPARISON_PROJECTION} FROM ({NORMALIZED_FEED_SQL})) g
JOIN wearers w ON size_label = {normalize_worn_size("top_size")}
WHERE category = '티셔츠' AND gender = 'male' AND sex = 'm' GROUP BY ALL
"""

DAILY_QUALITY_SQL = f"""
SELECT fetched_at::DATE AS fetch_date, outcome, count(*) AS deliveries,
       count(DISTINCT (listing_id, fetched_at)) AS pulls
FROM ({FEED_OUTCOMES_SQL}) GROUP BY ALL
"""

LATEST_BODIES_SQL = f"""
SELECT user_id, gender, age, measure_id, {expand_template("@_m", BODY_MEASURE_NAMES)}, measured_at,
       count(*) OVER (PARTITION BY user_id) AS entries
FROM user_sizes JOIN app_users USING (user_id) WHERE age > 18 AND age < 60
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY measured_at DESC, measure_id DESC) = 1
"""

FIRST_SEEN_KEYS_SQL = f"""
SELECT measure_key AS cate, min(crawled_at) AS first_seen_at,
       first(chart_id ORDER BY crawled_at, chart_id) AS first_chart_id, count(*) AS charts
FROM ({CHART_CELLS_SQL}) WHERE entry_no = 1 GROUP BY ALL
"""

SIZE_ANSWERS_SQL = f"""
FROM (SELECT DISTINCT request_id, user_id, product_id, requested_at FROM fit_requests)
JOIN ({RECOMMENDATIONS_SQL}) USING (request_id)
"""

MISFIT_ALERTS_SQL = """
SELECT product_id, date_trunc('week', requested_at)::DATE - 7 * weeks_back::INT AS period_start,
       verdict AS direction, count(*) AS misfits,
       sum(count(*)) OVER (PARTITION BY product_id, period_start)::BIGINT AS verdicts
FROM (SELECT DISTINCT * FROM fit_requests), range(4) earlier(weeks_back)
WHERE product_id IS NOT NULL AND verdict IN ('small', 'fit', 'large')
GROUP BY product_id, period_start, verdict
QUALIFY verdict <> 'fit' AND verdicts >= 3 AND 2 * misfits > verdicts
"""
