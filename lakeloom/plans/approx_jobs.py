"""Approximate monitoring queries over the clickstream and order headers."""

from __future__ import annotations

from lakeloom.operators import approx, sessions
from lakeloom.plans.warehouse_jobs import RUN_TIME
from lakeloom.sources.tables import read_table

TOP_PAGES = 20


def approx_daily_distinct_cookies(spark, tables):
    """Hits and estimated distinct visitors per day."""
    return approx.daily_distinct_cookies(read_table(spark, tables, "stg_web_clickstream"))


def approx_daily_distinct_customers(spark, tables):
    """Distinct orders and estimated distinct ordering customers per day."""
    return approx.daily_distinct_customers(read_table(spark, tables, "stg_orders"))


def approx_session_duration_quantiles(spark, tables):
    """Approximate median, 90th and 99th percentile session length per day."""
    s = sessions.sessionize(read_table(spark, tables, "stg_web_clickstream"), RUN_TIME)
    return approx.daily_duration_quantiles(s)


def approx_top_pages(spark, tables):
    """The twenty most requested page URLs (a heavy-hitter sketch)."""
    return approx.approx_top_values(read_table(spark, tables, "stg_web_clickstream"), "page_url",
                                    TOP_PAGES, "page_url", "hits")


# The exact top pages; the approximate job may differ within its stated error.
EXACT_TOP_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, page_url) AS INTEGER) AS rank, page_url, hits FROM (
  SELECT page_url, count(*) AS hits FROM stg_web_clickstream GROUP BY page_url
  ORDER BY hits DESC, page_url LIMIT {TOP_PAGES})
"""
