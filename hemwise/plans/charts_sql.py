"""DuckDB reference queries for :mod:`hemwise.plans.charts`."""

from hemwise.plans.common_sql import (
    expand_template,
    fit_error,
    parse_json_number,
    trim_whitespace,
    try_parse_json,
    normalize_worn_size,
)

CHART_CELLS_SQL = f"""
SELECT chart_id, brand, crawled_at, entry.key::INT + 1 AS entry_no, cell.key AS measure_key,
       cell.value AS content, entry.value -> '사이즈' AS label
FROM size_charts, json_each({try_parse_json("size_detail", "ARRAY")}) entry,
     json_each({try_parse_json("entry.value", "OBJECT")}) cell
QUALIFY row_number() OVER (PARTITION BY chart_id, entry_no, measure_key ORDER BY cell.id DESC) = 1
"""

CHART_MEASURES_SQL = f"""
SELECT chart_id, entry_no, measure_key,
       if(json_type(label) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), label ->> '$', NULL) AS size_label,
       {parse_json_number("content", trim_whitespace("content ->> '$'"))} AS value_cm
FROM ({CHART_CELLS_SQL}) WHERE measure_key <> '사이즈'
"""

KEY_COVERAGE_SQL = f"""
SELECT measure_key, count(DISTINCT chart_id) AS charts,
       count(*) FILTER (entry_no = 1) AS first_charts, count(DISTINCT {trim_whitespace("brand")}) AS brands
FROM ({CHART_CELLS_SQL}) GROUP BY ALL
"""

LIMB_ERRORS_SQL = f"""
SELECT chart_id, entry_no, wearer_id, size_label,
       {expand_template(f"{fit_error('e.@', 'w.@')} AS @_error", ("arm", "leg", "calf"))}
FROM (
    SELECT chart_id, entry_no, size_label,
           coalesce(max(value_cm) FILTER (measure_key = '소매길이'), 0) AS arm,
           coalesce(max(value_cm) FILTER (measure_key = '다리길이'), 0) AS leg,
           coalesce(2 * nullif(max(value_cm) FILTER (measure_key = '종아리단면'), 0),
                    max(value_cm) FILTER (measure_key = '종아리둘레'), 0) AS calf
    FROM ({CHART_MEASURES_SQL}) GROUP BY ALL) e
JOIN size_charts USING (chart_id)
JOIN wearers w ON sex = gender[1] AND size_label IN ({normalize_worn_size("top_size")}, {normalize_worn_size("bottom_size")})
WHERE gender IN ('male', 'female') AND (e.arm <> 0 OR e.leg <> 0 OR e.calf <> 0)
"""
