"""The eleven reports against their SQL statements, on generated and odd tables."""

import pytest

from tillroll.plans import reports as R
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

CASES = [
    (R.run_delivered_volume_by_customer, R.DELIVERED_VOLUME_BY_CUSTOMER_SQL),
    (R.run_products_never_ordered, R.PRODUCTS_NEVER_ORDERED_SQL),
    (R.run_daily_spend_by_customer, R.DAILY_SPEND_BY_CUSTOMER_SQL),
    (R.run_spend_by_customer_product, R.SPEND_BY_CUSTOMER_PRODUCT_SQL),
    (R.run_avg_order_size_by_customer, R.AVG_ORDER_SIZE_BY_CUSTOMER_SQL),
    (R.run_order_profile_by_customer, R.ORDER_PROFILE_BY_CUSTOMER_SQL),
    (R.run_product_discount_and_type, R.PRODUCT_DISCOUNT_AND_TYPE_SQL),
    (R.run_delivered_lines_in_period, R.DELIVERED_LINES_IN_PERIOD_SQL),
    (R.run_delivered_spend_stats, R.DELIVERED_SPEND_STATS_SQL),
    (R.run_favorite_product_by_customer, R.FAVORITE_PRODUCT_BY_CUSTOMER_SQL),
    (R.run_order_status_history, R.ORDER_STATUS_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sample_dir, job, sql):
    con = duck_connection(sample_dir)
    expected = rows_of_duck(con, sql)
    assert expected, "the SQL statement selects nothing"
    assert_same_rows(rows_of_spark(job(spark, sample_dir)), expected)


def test_discounted_prices_are_exact(spark, sample_dir):
    """A tenth off is price - price / 10, to the last bit (0.9 * price differs for some prices)."""
    def prices(rows):
        return sorted((r[0], r[2], r[3]) for r in rows if r[3] is not None)

    found = prices(R.run_product_discount_and_type(spark, sample_dir).collect())
    assert found and found == prices(duck_connection(sample_dir).execute(R.PRODUCT_DISCOUNT_AND_TYPE_SQL).fetchall())
    assert all(new == price - price / 10 for _, price, new in found)
