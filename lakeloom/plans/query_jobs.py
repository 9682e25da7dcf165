"""Database assistant jobs: list tables, run read-only SQL, preview rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.operators import catalog
from lakeloom.sources.tables import read_table, table_path

ASSISTANT_TABLES = ["stg_orders", "stg_order_items", "stg_customers_raw",
                    "stg_products_nested", "stg_web_clickstream", "test_accounts"]

ORDERS_PER_CUSTOMER_SQL = (
    "SELECT customer_id, COUNT(*) AS n_orders FROM stg_orders GROUP BY customer_id;")


def _register(spark: SparkSession, tables: str, names: list[str]) -> None:
    catalog.register_views({n: read_table(spark, tables, n) for n in names})


def describe_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Columns of the six raw tables, answering 'which tables are there?'."""
    # Without a declared schema, so that the answer is what the files hold.
    catalog.register_views({n: spark.read.parquet(table_path(tables, n)) for n in ASSISTANT_TABLES})
    return catalog.describe_tables(spark, ASSISTANT_TABLES)


DESCRIBE_TABLES_SQL = """
SELECT table_name, ordinal, column_name, data_type, nullable FROM (VALUES
 ('stg_orders', 1, 'order_id', 'bigint', true), ('stg_orders', 2, 'customer_id', 'bigint', true),
 ('stg_orders', 3, 'order_date', 'timestamp', true), ('stg_orders', 4, 'received_at', 'timestamp', true),
 ('stg_order_items', 1, 'order_id', 'bigint', true), ('stg_order_items', 2, 'line_no', 'int', true),
 ('stg_order_items', 3, 'product_id', 'bigint', true), ('stg_order_items', 4, 'quantity', 'int', true),
 ('stg_order_items', 5, 'unit_price', 'decimal(10,2)', true),
 ('stg_customers_raw', 1, 'customer_id', 'string', true), ('stg_customers_raw', 2, 'email', 'string', true),
 ('stg_customers_raw', 3, 'phone', 'string', true),
 ('stg_customers_raw', 4, 'full_address_messy', 'string', true),
 ('stg_customers_raw', 5, 'extract_date', 'date', true),
 ('stg_products_nested', 1, 'product_id', 'bigint', true),
 ('stg_products_nested', 2, 'product_name', 'string', true),
 ('stg_products_nested', 3, 'category', 'string', true), ('stg_products_nested', 4, 'specs', 'string', true),
 ('stg_products_nested', 5, 'updated_at', 'timestamp', true),
 ('stg_web_clickstream', 1, 'cookie_id', 'string', true),
 ('stg_web_clickstream', 2, 'timestamp_utc', 'timestamp', true),
 ('stg_web_clickstream', 3, 'page_url', 'string', true),
 ('stg_web_clickstream', 4, 'referrer_url', 'string', true),
 ('stg_web_clickstream', 5, 'http_status', 'int', true),
 ('stg_web_clickstream', 6, 'received_at', 'timestamp', true),
 ('test_accounts', 1, 'customer_id', 'bigint', true), ('test_accounts', 2, 'reason', 'string', true),
 ('test_accounts', 3, 'added_on', 'date', true)
) AS t(table_name, ordinal, column_name, data_type, nullable)
"""


def run_readonly_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Orders per customer through the read-only SQL entry point."""
    _register(spark, tables, ["stg_orders"])
    return catalog.run_readonly_sql(spark, ORDERS_PER_CUSTOMER_SQL)


RUN_READONLY_SQL_SQL = ORDERS_PER_CUSTOMER_SQL.rstrip(";")


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """First five order headers by order_id."""
    return catalog.preview(read_table(spark, tables, "stg_orders"), 5, ["order_id"])


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS rank, * FROM
 (SELECT * FROM stg_orders ORDER BY order_id LIMIT 5)
"""
