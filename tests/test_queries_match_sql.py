"""Every query that SQL can state, compared row for row with that SQL run by DuckDB.

Each query runs over the whole of the small tables and over the ``odd``
tables (nulls, exactly repeated rows, repeated keys).  Streaming replays are
compared with the SQL of their table counterpart: replayed in one pass, a
stream must reach the same final result.
"""

from __future__ import annotations

import os

import pytest

from eventlens.plans import ads, landing, logins, marketing, orders, payments, reports, shoppers, storefront, upserts, weblogs
from eventlens.streaming import analyses as streams

from tests.oracle import assert_same_rows

BATCH = [
    (storefront.hot_items_topn, storefront.HOT_ITEMS_TOPN_SQL),
    (storefront.hot_categories_topn, storefront.HOT_CATEGORIES_TOPN_SQL),
    (storefront.hot_items_by_category_daily, storefront.HOT_ITEMS_BY_CATEGORY_DAILY_SQL),
    (storefront.page_views_hourly, storefront.PAGE_VIEWS_HOURLY_SQL),
    (storefront.behavior_counts_hourly, storefront.BEHAVIOR_COUNTS_HOURLY_SQL),
    (storefront.item_conversion_daily, storefront.ITEM_CONVERSION_DAILY_SQL),
    (storefront.unique_visitors_hourly, storefront.UNIQUE_VISITORS_HOURLY_SQL),
    (storefront.unique_visitors_daily, storefront.UNIQUE_VISITORS_DAILY_SQL),
    (storefront.new_visitor_feed, storefront.NEW_VISITOR_FEED_SQL),
    (storefront.unique_visitors_bitmap, storefront.UNIQUE_VISITORS_BITMAP_SQL),
    (storefront.visitor_bitmap_error, storefront.VISITOR_BITMAP_ERROR_SQL),
    (weblogs.ingest_access_log, weblogs.INGEST_ACCESS_LOG_SQL),
    (weblogs.hot_urls_topn, weblogs.HOT_URLS_TOPN_SQL),
    (weblogs.hot_urls_topn_by_host, weblogs.HOT_URLS_TOPN_BY_HOST_SQL),
    (weblogs.url_views_daily, weblogs.URL_VIEWS_DAILY_SQL),
    (marketing.channel_behavior_counts, marketing.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (marketing.channel_unique_users_daily, marketing.CHANNEL_UNIQUE_USERS_DAILY_SQL),
    (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (ads.ad_clicks_by_city_sliding, ads.AD_CLICKS_BY_CITY_SLIDING_SQL),
    (ads.ad_blacklist_alerts, ads.AD_BLACKLIST_ALERTS_SQL),
    (ads.ad_blacklist_alerts_replay, ads.AD_BLACKLIST_ALERTS_REPLAY_SQL),
    (ads.ad_user_blacklist_alerts, ads.AD_USER_BLACKLIST_ALERTS_SQL),
    (ads.ad_clicks_filtered, ads.AD_CLICKS_FILTERED_SQL),
    (ads.ad_click_unique_users_daily, ads.AD_CLICK_UNIQUE_USERS_DAILY_SQL),
    (ads.route_by_status, ads.ROUTE_BY_STATUS_SQL),
    (logins.login_fail_consecutive, logins.LOGIN_FAIL_CONSECUTIVE_SQL),
    (logins.login_fail_repeated, logins.LOGIN_FAIL_REPEATED_SQL),
    (logins.login_fail_by_ip, logins.LOGIN_FAIL_BY_IP_SQL),
    (logins.login_fail_alerts_by_user_daily, logins.LOGIN_FAIL_ALERTS_BY_USER_DAILY_SQL),
    (orders.order_paid_in_time, orders.ORDER_PAID_IN_TIME_SQL),
    (orders.order_pattern_timeouts, orders.ORDER_PATTERN_TIMEOUTS_SQL),
    (orders.order_payment_timeouts, orders.ORDER_PAYMENT_TIMEOUTS_SQL),
    (orders.order_payment_status, orders.ORDER_PAYMENT_STATUS_SQL),
    (orders.order_deadline_alerts, orders.ORDER_DEADLINE_ALERTS_SQL),
    (orders.order_status_daily, orders.ORDER_STATUS_DAILY_SQL),
    (orders.order_pay_latency_quantiles, orders.ORDER_PAY_LATENCY_QUANTILES_SQL),
    (orders.order_events_dedup, orders.ORDER_EVENTS_DEDUP_SQL),
    (orders.order_timeout_rate_daily, orders.ORDER_TIMEOUT_RATE_DAILY_SQL),
    (payments.payment_receipt_interval_join, payments.PAYMENT_RECEIPT_INTERVAL_JOIN_SQL),
    (payments.payment_receipt_unmatched, payments.PAYMENT_RECEIPT_UNMATCHED_SQL),
    (payments.receipt_delay_by_channel, payments.RECEIPT_DELAY_BY_CHANNEL_SQL),
    (payments.payment_channel_daily, payments.PAYMENT_CHANNEL_DAILY_SQL),
    (landing.ingest_user_behavior, landing.INGEST_USER_BEHAVIOR_SQL),
    (landing.ingest_ad_clicks, landing.INGEST_AD_CLICKS_SQL),
    (landing.ingest_logins, landing.INGEST_LOGINS_SQL),
    (landing.ingest_orders, landing.INGEST_ORDERS_SQL),
    (landing.ingest_receipts, landing.INGEST_RECEIPTS_SQL),
    (landing.landing_quarantine, landing.LANDING_QUARANTINE_SQL),
    (landing.landing_quality_report, landing.LANDING_QUALITY_REPORT_SQL),
    (shoppers.shopper_sessions, shoppers.SHOPPER_SESSIONS_SQL),
    (shoppers.visitor_retention_daily, shoppers.VISITOR_RETENTION_DAILY_SQL),
    (ads.ad_purchase_attribution, ads.AD_PURCHASE_ATTRIBUTION_SQL),
    (payments.order_settlement_ledger, payments.ORDER_SETTLEMENT_LEDGER_SQL),
    (reports.topn_report, reports.TOPN_REPORT_SQL),
    (reports.sink_roundtrip, reports.SINK_ROUNDTRIP_SQL),
    (upserts.visitor_count_upsert, upserts.VISITOR_COUNT_UPSERT_SQL),
    (upserts.order_status_upsert, upserts.ORDER_STATUS_UPSERT_SQL),
]

STREAMS = [
    (streams.stream_page_views, storefront.PAGE_VIEWS_HOURLY_SQL),
    (streams.stream_unique_visitors, storefront.UNIQUE_VISITORS_HOURLY_SQL),
    (streams.stream_visitors_running, storefront.UNIQUE_VISITORS_BITMAP_SQL),
    (streams.stream_channel_counts, marketing.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (streams.stream_ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (streams.stream_hot_items, storefront.HOT_ITEMS_TOPN_SQL),
    (streams.stream_hot_urls, weblogs.HOT_URLS_TOPN_SQL),
    (streams.stream_login_failures, logins.LOGIN_FAIL_CONSECUTIVE_SQL),
    (streams.stream_login_fail_repeated, logins.LOGIN_FAIL_REPEATED_SQL),
    (streams.stream_order_paid_in_time, orders.ORDER_PATTERN_TIMEOUTS_SQL),
    (streams.stream_order_deadlines, orders.ORDER_DEADLINE_ALERTS_SQL),
    (streams.stream_order_status, orders.ORDER_PAYMENT_STATUS_SQL),
    (streams.stream_payment_receipt_join, payments.PAYMENT_RECEIPT_INTERVAL_JOIN_SQL),
    (streams.stream_ad_blacklist, ads.AD_BLACKLIST_ALERTS_SQL),
    (streams.stream_ad_clicks_filtered, ads.AD_CLICKS_FILTERED_SQL),
    (streams.stream_access_log_ingest, weblogs.INGEST_ACCESS_LOG_SQL),
]

def _ids(cases):
    return [fn.__name__ for fn, _ in cases]


@pytest.mark.parametrize("query,sql", BATCH, ids=_ids(BATCH))
def test_batch_query_small(spark, small, query, sql):
    assert_same_rows(query(spark, small), sql, small)


@pytest.mark.parametrize("query,sql", BATCH, ids=_ids(BATCH))
def test_batch_query_odd(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


@pytest.mark.parametrize("query,sql", STREAMS, ids=_ids(STREAMS))
def test_stream_replay_small(spark, small, query, sql):
    assert_same_rows(query(spark, small), sql, small)


@pytest.mark.parametrize("query,sql", STREAMS, ids=_ids(STREAMS))
def test_stream_replay_odd(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_results_are_not_empty(spark, small):
    """The small tables hold enough activity that the headline queries find something."""
    for query in (storefront.hot_items_topn, weblogs.hot_urls_topn, logins.login_fail_consecutive,
                  orders.order_pattern_timeouts, payments.payment_receipt_interval_join, ads.ad_clicks_by_province):
        assert query(spark, small).limit(1).count() == 1, query.__name__


def test_small_tables_exist(small):
    for name in ("user_behavior", "access_lines", "ad_clicks", "logins", "order_events", "receipts"):
        assert os.path.exists(os.path.join(small, f"{name}.parquet"))
