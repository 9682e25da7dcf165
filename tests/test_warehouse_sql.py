"""Warehouse jobs against their SQL statements, on the sample and the odd tables."""

import pytest

from lakeloom.plans import query_jobs as q
from lakeloom.plans import warehouse_jobs as w
from oracle import assert_same

CASES = {
    "clean_customers": (w.clean_customers, w.CLEAN_CUSTOMERS_SQL),
    "quarantine_bad_customers": (w.quarantine_bad_customers, w.QUARANTINE_BAD_CUSTOMERS_SQL),
    "enrich_orders": (w.enrich_orders, w.ENRICH_ORDERS_SQL),
    "standardize_products": (w.standardize_products, w.STANDARDIZE_PRODUCTS_SQL),
    "quarantine_bad_prices": (w.quarantine_bad_prices, w.QUARANTINE_BAD_PRICES_SQL),
    "orphan_order_items": (w.orphan_order_items, w.ORPHAN_ORDER_ITEMS_SQL),
    "sessionize_clicks": (w.sessionize_clicks, w.SESSIONIZE_CLICKS_SQL),
    "page_flow": (w.page_flow, w.PAGE_FLOW_SQL),
    "checkout_funnel": (w.checkout_funnel, w.CHECKOUT_FUNNEL_SQL),
    "products_bought_together": (w.products_bought_together, w.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "daily_sales_totals": (w.daily_sales_totals, w.DAILY_SALES_TOTALS_SQL),
    "assign_surrogate_keys": (w.assign_surrogate_keys, w.ASSIGN_SURROGATE_KEYS_SQL),
    "max_measure_for_entity": (w.max_measure_for_entity, w.MAX_MEASURE_FOR_ENTITY_SQL),
    "load_product_dim": (w.load_product_dim, w.LOAD_PRODUCT_DIM_SQL),
    "load_product_dim_overwrite": (w.load_product_dim_overwrite, w.LOAD_PRODUCT_DIM_OVERWRITE_SQL),
    "changed_customers": (w.changed_customers, w.CHANGED_CUSTOMERS_SQL),
    "new_customers": (w.new_customers, w.NEW_CUSTOMERS_SQL),
    "expire_customer_versions": (w.expire_customer_versions, w.EXPIRE_CUSTOMER_VERSIONS_SQL),
    "load_customer_dim_scd2": (w.load_customer_dim_scd2, w.LOAD_CUSTOMER_DIM_SCD2_SQL),
    "warehouse_full_load": (w.warehouse_full_load, w.WAREHOUSE_FULL_LOAD_SQL),
    "raw_quality_summary": (w.raw_quality_summary, w.RAW_QUALITY_SUMMARY_SQL),
    "describe_tables": (q.describe_tables, q.DESCRIBE_TABLES_SQL),
    "run_readonly_sql": (q.run_readonly_sql, q.RUN_READONLY_SQL_SQL),
    "preview_rows": (q.preview_rows, q.PREVIEW_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    job, sql = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_prices_on_sf01(spark):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(w.standardize_products(spark, path), path, w.STANDARDIZE_PRODUCTS_SQL)
    assert_same(w.quarantine_bad_prices(spark, path), path, w.QUARANTINE_BAD_PRICES_SQL)
