"""The monthly incremental load against a plain-Python replay, stopped after every write, and run again."""

import datetime as dt
import os
from collections import Counter

import pytest

from lakeloom.plans import incremental_jobs as inc
from lakeloom.plans import warehouse_jobs as w
from lakeloom.session import job_dir
from oracle import duck, norm, rows_of_spark, rows_of_sql

LINES_SQL = f"""
SELECT e.*, o.received_at FROM ({w.ENRICH_ORDERS_SQL}) e
JOIN (SELECT order_id, min(received_at) AS received_at FROM stg_orders GROUP BY order_id) o USING (order_id)"""


def _replay(folder):
    """(facts, repaired facts) with dictionaries as dimensions."""
    con = duck(folder)
    days = [r[0] for r in con.sql("SELECT DISTINCT extract_date FROM stg_customers_raw ORDER BY 1").fetchall()]
    products = con.sql(f"SELECT product_id, min(updated_at) FROM ({w.STANDARDIZE_PRODUCTS_SQL}) GROUP BY 1").fetchall()
    lines = con.sql(f"SELECT order_id, order_date, customer_id, product_id, quantity, gross_sales_line_total, received_at FROM ({LINES_SQL})").fetchall()
    current, first, product_sk, facts, start = {}, {}, {}, [], None
    last_sk = 0
    for day in days:
        end = None if day == days[-1] else dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        source = con.sql(f"SELECT customer_id, email, city, country FROM ({w.clean_customers_sql(str(day), f'{day} 00:00:00')})").fetchall()
        for customer, *values in sorted(source):
            if customer not in current or current[customer][1] != values:
                last_sk += 1
                current[customer] = last_sk, values
                first.setdefault(customer, last_sk)
        for product in sorted(p for p, since in products if p not in product_sk and (end is None or since < end)):
            product_sk[product] = len(product_sk) + 1
        for order, date, customer, product, quantity, amount, received in lines:
            if (start is None or received >= start) and (end is None or received < end):
                facts.append((order, date and int(date.strftime("%Y%m%d")), current.get(customer, (-1,))[0], product_sk.get(product, -1),
                              quantity, amount, customer, product))
        start = end
    repaired = [(*f[:2], first.get(f[6], -1) if f[2] == -1 else f[2], product_sk.get(f[7], -1) if f[3] == -1 else f[3], *f[4:6]) for f in facts]
    return [Counter(tuple(norm(x) for x in r[:6]) for r in rows) for rows in (facts, repaired)]


def _files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, files in os.walk(folder) for f in files}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loads_and_repairs_equal_a_replay(spark, request, folder):
    path = request.getfixturevalue(folder)
    facts, repaired = _replay(path)
    run = f"replay-{folder}"
    assert rows_of_spark(inc.incremental_sales_load(spark, path, run)) == facts
    assert sum(facts.values()) == sum(rows_of_sql(path, w.ENRICH_ORDERS_SQL, ["order_id"]).values())
    assert rows_of_spark(inc.repair_unmatched_facts(spark, path, run)) == repaired != facts
    # Running everything again changes no file.
    state = job_dir(spark, path, "incremental_sales_load", run).removeprefix("file:")
    before = _files(state)
    assert len(before) > 100
    inc.repair_unmatched_facts(spark, path, run)
    assert _files(state) == before
    # The daily totals of the last run are those of a full load.
    last = max(os.listdir(f"{state}/agg_regional_daily"))
    daily = spark.read.parquet(f"{state}/agg_regional_daily/{last}")
    assert rows_of_spark(daily) == rows_of_sql(path, w.DAILY_SALES_TOTALS_SQL, daily.columns)


def test_stopped_after_every_write(spark, monkeypatch):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    want, real, writes = _replay(path)[0], inc.write_once, 0

    def stopping(df, target):
        nonlocal writes
        done = inc.is_complete(spark, target)
        out = real(df, target)
        if not done:
            writes += 1
            if writes % 2:  # every other write is the last one before a stop
                raise InterruptedError
        return out

    monkeypatch.setattr(inc, "write_once", stopping)
    for attempt in range(100):
        try:
            found = inc.incremental_sales_load(spark, path, "stopped")
            break
        except InterruptedError:
            pass
    assert attempt > 15 and rows_of_spark(found) == want


MONTHLY_SQL = """
SELECT CAST(date_trunc('month', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month, country, category,
       count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity, sum(sales_amount) AS sales
FROM fact LEFT JOIN customers USING (customer_sk) LEFT JOIN products USING (product_sk) GROUP BY ALL"""


def test_monthly_report_equals_sql_over_its_tables(spark, odd):
    import duckdb
    report = inc.monthly_sales_report(spark, odd)
    con = duckdb.connect()
    frames = {"fact": w.build_sales_fact(spark, odd), "customers": w.warehouse_monthly_reloads(spark, odd).select("customer_sk", "country"),
              "products": w.load_product_dim(spark, odd).select("product_sk", "category")}
    for name, df in frames.items():
        con.register(name, df.toArrow())
    want = Counter(tuple(norm(x) for x in r) for r in con.sql(MONTHLY_SQL).fetchall())
    assert rows_of_spark(report) == want
