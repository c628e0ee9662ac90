"""Reference DuckDB statements for all queries that can be expressed in SQL."""

from hemwise.plans import (
    bodies,
    bodies_sql,
    charts,
    charts_sql,
    crawl,
    crawl_sql,
    feed,
    feed_sql,
    parts,
    purchases,
    purchases_sql,
    streams,
    streams_sql,
    wearers,
    wearers_sql,
)

STATEMENTS = {
    feed.catalog_feed_export_job: feed_sql.SHOP_FEED_SQL,
    feed.catalog_link_audit: feed_sql.LINK_PROBLEMS_SQL,
    feed.feed_validate: feed_sql.FEED_OUTCOMES_SQL,
    feed.feed_measure_audit: feed_sql.MEASURE_AUDIT_SQL,
    feed.feed_normalize: feed_sql.NORMALIZED_FEED_SQL,
    feed.feed_color_dedup: feed_sql.GARMENTS_SQL,
    feed.product_assembly: feed_sql.PRODUCTS_SQL,
    feed.product_size_lookup: feed_sql.SIZE_LOOKUP_SQL,
    feed.garment_preview: feed_sql.FIRST_GARMENTS_SQL,
    feed.color_variant_conflicts: feed_sql.VARIANT_CONFLICTS_SQL,
    feed.standard_size_table: feed_sql.STANDARD_SIZES_SQL,
    feed.measure_outliers: feed_sql.OUTLIERS_SQL,
    feed.measure_unit_repair: feed_sql.UNIT_REPAIRS_SQL,
    feed.missing_measure_fill: feed_sql.IMPUTED_MEASURES_SQL,
    feed.size_grading_steps: feed_sql.GRADING_STEPS_SQL,
    feed.letter_size_conversion: feed_sql.LETTER_SIZES_SQL,
    feed.product_families: feed_sql.PRODUCT_FAMILIES_SQL,
    feed.listing_upsert: feed_sql.CURRENT_LISTINGS_SQL,
    feed.listing_measure_history: feed_sql.LISTING_VERSIONS_SQL,
    feed.product_incremental_merge: feed_sql.MERGED_PRODUCTS_SQL,
    crawl.crawl_validate: crawl_sql.CRAWL_OUTCOMES_SQL,
    crawl.crawl_circumferences: crawl_sql.CRAWL_GIRTHS_SQL,
    crawl.shape_ratios: crawl_sql.SHAPE_RATIOS_SQL,
    crawl.crawl_product_assembly: crawl_sql.CRAWL_PRODUCTS_SQL,
    crawl.product_measure_counts: crawl_sql.MEASURE_COUNTS_SQL,
    crawl.female_shoulder_range: crawl_sql.SHOULDER_RANGE_SQL,
    crawl.crawl_sql_view: crawl_sql.MALE_LINES_SQL,
    parts.conditional_double: parts.DOUBLED_SIZES_SQL,
    crawl.material_codes: crawl_sql.MATERIAL_CODES_SQL,
    crawl.material_mix: crawl_sql.MATERIAL_SHARES_SQL,
    crawl.material_problems: crawl_sql.MATERIAL_PROBLEMS_SQL,
    crawl.measure_labels: crawl_sql.SHAPE_CODEBOOK_SQL,
    crawl.measure_labels_append: crawl_sql.MONTHLY_SHAPE_CODEBOOK_SQL,
    crawl.group_codes_by_label: crawl_sql.STATED_GROUP_CODES_SQL,
    crawl.group_rollup: crawl_sql.GROUP_ROLLUP_SQL,
    charts.size_chart_measures: charts_sql.CHART_MEASURES_SQL,
    charts.size_key_coverage: charts_sql.KEY_COVERAGE_SQL,
    charts.limb_fit_error: charts_sql.LIMB_ERRORS_SQL,
    wearers.fit_error_bottoms: wearers_sql.BOTTOM_ERRORS_SQL,
    wearers.ease_profile: wearers_sql.EASE_PROFILE_SQL,
    wearers.product_fit_summary: wearers_sql.PRODUCT_FIT_SQL,
    wearers.brand_size_bias: wearers_sql.BRAND_BIAS_SQL,
    wearers.wearer_best_size: wearers_sql.BEST_SIZES_SQL,
    wearers.wearer_top_garments: wearers_sql.CLOSEST_GARMENTS_SQL,
    bodies.adult_body_extract_job: bodies_sql.ADULT_MEASUREMENTS_SQL,
    bodies.body_profile_by_age: bodies_sql.BODY_PROFILE_SQL,
    bodies.body_shape_match: bodies_sql.SHAPE_MATCH_SQL,
    bodies.size_coverage: bodies_sql.CHEST_COVERAGE_SQL,
    bodies.nearest_wearer_size: bodies_sql.VOTED_SIZES_SQL,
    bodies.similar_bodies: bodies_sql.NEAREST_USERS_SQL,
    purchases.size_prediction_job: purchases_sql.RECOMMENDATIONS_SQL,
    purchases.recommendation_accuracy: purchases_sql.HIT_RATES_SQL,
    purchases.cold_start_requests: purchases_sql.PURCHASE_HISTORIES_SQL,
    purchases.purchase_fit_errors: purchases_sql.PURCHASE_ERRORS_SQL,
    purchases.verdicts_by_ease: purchases_sql.VERDICT_BANDS_SQL,
    purchases.ease_regression: purchases_sql.FITTED_LINES_SQL,
    streams.stream_garment_dedup: feed_sql.GARMENTS_SQL,
    streams.stream_fit_error: streams_sql.LISTING_SCORES_SQL,
    streams.stream_feed_quality: streams_sql.DAILY_QUALITY_SQL,
    streams.stream_latest_body: streams_sql.LATEST_BODIES_SQL,
    streams.stream_size_keys: streams_sql.FIRST_SEEN_KEYS_SQL,
    streams.stream_size_requests: streams_sql.SIZE_ANSWERS_SQL,
    streams.stream_misfit_alerts: streams_sql.MISFIT_ALERTS_SQL,
}
