"""Data-quality checks and analytics against their SQL statements."""

import pytest

from tillroll.plans import analytics as A
from tillroll.plans import quality as Q
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

CASES = [
    (Q.run_orphan_order_lines, Q.ORPHAN_ORDER_LINES_SQL),
    (Q.run_delivered_orders_without_shipment, Q.DELIVERED_ORDERS_WITHOUT_SHIPMENT_SQL),
    (Q.run_shipment_sequence_violations, Q.SHIPMENT_SEQUENCE_VIOLATIONS_SQL),
    (Q.run_duplicate_customer_ids, Q.DUPLICATE_CUSTOMER_IDS_SQL),
    (Q.run_duplicate_product_ids, Q.DUPLICATE_PRODUCT_IDS_SQL),
    (Q.run_namesake_customers, Q.NAMESAKE_CUSTOMERS_SQL),
    (Q.run_dedupe_order_lines, Q.DEDUPE_ORDER_LINES_SQL),
    (Q.run_customers_without_orders, Q.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (Q.run_status_value_profile, Q.STATUS_VALUE_PROFILE_SQL),
    (Q.run_shipments_for_unknown_orders, Q.SHIPMENTS_FOR_UNKNOWN_ORDERS_SQL),
    (Q.run_customer_status_profile, Q.CUSTOMER_STATUS_PROFILE_SQL),
    (A.run_volume_with_delivered_count, A.VOLUME_WITH_DELIVERED_COUNT_SQL),
    (A.run_running_quantity_by_customer_product, A.RUNNING_QUANTITY_BY_CUSTOMER_PRODUCT_SQL),
    (A.run_product_rank_by_customer, A.PRODUCT_RANK_BY_CUSTOMER_SQL),
    (A.run_top_k_customers_by_spend, A.TOP_K_CUSTOMERS_BY_SPEND_SQL),
    (A.run_delivered_volume_report_lines, A.DELIVERED_VOLUME_REPORT_LINES_SQL),
    (A.run_order_product_lists, A.ORDER_PRODUCT_LISTS_SQL),
    (A.run_product_order_counts, A.PRODUCT_ORDER_COUNTS_SQL),
    (A.run_shipment_periods_by_order, A.SHIPMENT_PERIODS_BY_ORDER_SQL),
    (A.run_spend_by_customer_product_id, A.SPEND_BY_CUSTOMER_PRODUCT_ID_SQL),
    (A.run_daily_spend_by_customer_id, A.DAILY_SPEND_BY_CUSTOMER_ID_SQL),
    (A.run_delivered_volume_normalized_status, A.DELIVERED_VOLUME_NORMALIZED_STATUS_SQL),
    (A.run_monthly_delivered_revenue, A.MONTHLY_DELIVERED_REVENUE_SQL),
    (A.run_customer_lifetime_summary, A.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (A.run_status_breakdown_by_day, A.STATUS_BREAKDOWN_BY_DAY_SQL),
    (A.run_cancel_rate_by_product, A.CANCEL_RATE_BY_PRODUCT_SQL),
    (A.run_route_delivery_stats, A.ROUTE_DELIVERY_STATS_SQL),
    (A.run_repeat_purchase_pairs, A.REPEAT_PURCHASE_PAIRS_SQL),
    (A.run_product_co_purchase_counts, A.PRODUCT_CO_PURCHASE_COUNTS_SQL),
    (A.run_first_orders_per_customer, A.FIRST_ORDERS_PER_CUSTOMER_SQL),
    (A.run_product_type_revenue, A.PRODUCT_TYPE_REVENUE_SQL),
    (A.run_order_totals, A.ORDER_TOTALS_SQL),
    (A.run_top_k_products_by_quantity, A.TOP_K_PRODUCTS_BY_QUANTITY_SQL),
    (A.run_customer_cohort_retention, A.CUSTOMER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sample_dir, job, sql):
    con = duck_connection(sample_dir)
    expected = rows_of_duck(con, sql)
    assert expected
    assert_same_rows(rows_of_spark(job(spark, sample_dir)), expected)
