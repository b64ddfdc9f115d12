"""Each job against reference SQL that states its result, on the small and the odd tables."""

import pytest

from clickpath.plans import activity as a
from clickpath.plans import audience as au
from clickpath.plans import catalog_jobs as c
from clickpath.plans import co_clicks as g
from clickpath.plans import lake_reports as r
from clickpath.plans import topic_reports as t
from clickpath.plans import trends as tr
from clickpath.plans import visitors as v
from oracle import assert_same

CASES = {
    "product_activity_load": (a.product_activity_load, a.PRODUCT_ACTIVITY_LOAD_SQL),
    "product_activity_for_hours": (a.product_activity_for_hours, a.PRODUCT_ACTIVITY_FOR_HOURS_SQL),
    "category_activity": (a.category_activity, a.CATEGORY_ACTIVITY_SQL),
    "category_price_band_activity": (a.category_price_band_activity, a.CATEGORY_PRICE_BAND_ACTIVITY_SQL),
    "enriched_events": (a.enriched_events, a.ENRICHED_EVENTS_SQL),
    "etl_stage_counts": (a.etl_stage_counts, a.ETL_STAGE_COUNTS_SQL),
    "top_products_per_category": (a.top_products_per_category, a.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "category_share_by_day": (a.category_share_by_day, a.CATEGORY_SHARE_BY_DAY_SQL),
    "verify_warehouse_load": (a.verify_warehouse_load, a.VERIFY_WAREHOUSE_LOAD_SQL),
    "upsert_product_activity": (a.upsert_product_activity, a.UPSERT_PRODUCT_ACTIVITY_SQL),
    "hourly_action_counts": (r.hourly_action_counts, r.HOURLY_ACTION_COUNTS_SQL),
    "daily_product_counts": (r.daily_product_counts, r.DAILY_PRODUCT_COUNTS_SQL),
    "top_products": (r.top_products, r.TOP_PRODUCTS_SQL),
    "search_click_ratio": (r.search_click_ratio, r.SEARCH_CLICK_RATIO_SQL),
    "distinct_users_per_product": (r.distinct_users_per_product, r.DISTINCT_USERS_PER_PRODUCT_SQL),
    "hourly_active_users": (r.hourly_active_users, r.HOURLY_ACTIVE_USERS_SQL),
    "user_product_interactions": (r.user_product_interactions, r.USER_PRODUCT_INTERACTIONS_SQL),
    "lake_partition_summary": (r.lake_partition_summary, r.LAKE_PARTITION_SUMMARY_SQL),
    "high_volume_users": (r.high_volume_users, r.HIGH_VOLUME_USERS_SQL),
    "unknown_product_events": (r.unknown_product_events, r.UNKNOWN_PRODUCT_EVENTS_SQL),
    "products_without_events": (r.products_without_events, r.PRODUCTS_WITHOUT_EVENTS_SQL),
    "cumulative_daily_product_counts": (tr.cumulative_daily_product_counts, tr.CUMULATIVE_DAILY_PRODUCT_COUNTS_SQL),
    "daily_product_rank_changes": (tr.daily_product_rank_changes, tr.DAILY_PRODUCT_RANK_CHANGES_SQL),
    "weekly_product_trend": (tr.weekly_product_trend, tr.WEEKLY_PRODUCT_TREND_SQL),
    "product_day_spikes": (tr.product_day_spikes, tr.PRODUCT_DAY_SPIKES_SQL),
    "rolling_24h_product_counts": (tr.rolling_24h_product_counts, tr.ROLLING_24H_PRODUCT_COUNTS_SQL),
    "user_activity_summary": (v.user_activity_summary, v.USER_ACTIVITY_SUMMARY_SQL),
    "first_product_per_user": (v.first_product_per_user, v.FIRST_PRODUCT_PER_USER_SQL),
    "user_sessions": (v.user_sessions, v.USER_SESSIONS_SQL),
    "session_summary_by_day": (v.session_summary_by_day, v.SESSION_SUMMARY_BY_DAY_SQL),
    "search_then_click": (v.search_then_click, v.SEARCH_THEN_CLICK_SQL),
    "weekly_user_retention": (v.weekly_user_retention, v.WEEKLY_USER_RETENTION_SQL),
    "user_product_affinity_drift": (v.user_product_affinity_drift, v.USER_PRODUCT_AFFINITY_DRIFT_SQL),
    "conform_catalog": (c.conform_catalog, c.CONFORM_CATALOG_SQL),
    "catalog_quality_report": (c.catalog_quality_report, c.CATALOG_QUALITY_REPORT_SQL),
    "prices_from_cents": (c.prices_from_cents, c.PRICES_FROM_CENTS_SQL),
    "topic_hourly_throughput": (t.topic_hourly_throughput, t.TOPIC_HOURLY_THROUGHPUT_SQL),
    "topic_partition_summary": (t.topic_partition_summary, t.TOPIC_PARTITION_SUMMARY_SQL),
    "repeated_message_payloads": (t.repeated_message_payloads, t.REPEATED_MESSAGE_PAYLOADS_SQL),
    "rolling_active_users": (au.rolling_active_users, au.ROLLING_ACTIVE_USERS_SQL),
    "next_product_paths": (au.next_product_paths, au.NEXT_PRODUCT_PATHS_SQL),
    "co_clicked_product_pairs": (g.co_clicked_product_pairs, g.CO_CLICKED_PRODUCT_PAIRS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    job, sql = CASES[name]
    assert_same(job(spark, small), small, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
