"""Retail warehouse jobs over a folder of raw tables.

Each job takes ``(spark, tables_dir)``, reads the raw tables with their
declared schemas, writes what the load step writes under the session's
warehouse folder, and returns the table it produced (read back from
storage).  The ``*_SQL`` constants state the same results in plain SQL over
views named like the raw tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import sessions, warehouse as wh
from lakeloom.session import job_dir
from lakeloom.sources.storage import is_complete, write_once, write_table
from lakeloom.sources.tables import read_table

RUN_DATE = dt.date(2026, 7, 1)
RUN_TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
PREVIOUS_EXTRACT = dt.date(2026, 6, 1)
PRODUCT_FIRST_RUN_BEFORE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
EXISTING_MAX_KEY = 1000


def silver_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched order lines of all raw orders."""
    return wh.enrich_orders(read_table(spark, tables, "stg_orders"),
                            read_table(spark, tables, "stg_order_items"),
                            read_table(spark, tables, "test_accounts"), RUN_TIME)


# ------------------------------------------------------------------ silver

def clean_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Silver customers_master of the July extract."""
    out = wh.clean_customers(read_table(spark, tables, "stg_customers_raw"), RUN_DATE, RUN_TIME)
    return write_table(out, f"{job_dir(spark, tables, 'clean_customers')}/silver/customers_master")


def clean_customers_sql(extract: str, run_time: str) -> str:
    """Silver customers of one extract in SQL (``extract`` and ``run_time`` as ISO text)."""
    return f"""
WITH conv AS (
  SELECT *, CASE WHEN regexp_matches(trim(customer_id), '^[0-9]+$')
                 THEN TRY_CAST(trim(customer_id) AS INTEGER) END AS cid
  FROM stg_customers_raw WHERE extract_date = DATE '{extract}'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY email DESC NULLS LAST,
            phone DESC NULLS LAST, full_address_messy DESC NULLS LAST) AS rn
  FROM conv WHERE cid IS NOT NULL)
SELECT cid AS customer_id, email,
       CASE WHEN phone IS NULL OR phone = '' THEN 'N/A' ELSE phone END AS cleaned_phone,
       trim(split_part(full_address_messy, ',', 2)) AS city,
       trim(split_part(full_address_messy, ',', 3)) AS country,
       TIMESTAMPTZ '{run_time}+00' AS ingestion_dt
FROM ranked WHERE rn = 1
"""


CLEAN_CUSTOMERS_SQL = clean_customers_sql("2026-07-01", "2026-07-01 00:00:00")


def quarantine_bad_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Raw customer rows of every extract whose id does not convert."""
    out = wh.quarantine_customers(read_table(spark, tables, "stg_customers_raw"))
    return write_table(out, f"{job_dir(spark, tables, 'quarantine_bad_customers')}/quarantine/customers")


QUARANTINE_BAD_CUSTOMERS_SQL = """
SELECT customer_id, email, phone, full_address_messy, extract_date,
  CASE WHEN customer_id IS NULL THEN 'null_id'
       WHEN trim(customer_id) = '' THEN 'empty_id' ELSE 'not_integer' END AS reason
FROM stg_customers_raw
WHERE customer_id IS NULL OR NOT regexp_matches(trim(customer_id), '^[0-9]+$')
   OR TRY_CAST(trim(customer_id) AS INTEGER) IS NULL
"""


def standardize_products(spark: SparkSession, tables: str) -> DataFrame:
    """Silver products_catalog with conformed categories and decimal prices."""
    out = wh.standardize_products(read_table(spark, tables, "stg_products_nested"), RUN_TIME)
    return write_table(out, f"{job_dir(spark, tables, 'standardize_products')}/silver/products_catalog")


def quarantine_bad_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Product rows whose price cannot be read from the specs."""
    out = wh.quarantine_prices(read_table(spark, tables, "stg_products_nested"))
    return write_table(out, f"{job_dir(spark, tables, 'quarantine_bad_prices')}/quarantine/products")


_PRICE_PARTS_SQL = r"""
WITH p AS (
  SELECT *, coalesce(CASE WHEN json_valid(specs) THEN json_type(specs) = 'OBJECT' END, false) AS obj
  FROM stg_products_nested),
q AS (
  SELECT *, CASE WHEN obj THEN json_type(specs, '$.price') END AS pk,
            CASE WHEN obj THEN json_extract_string(specs, '$.price') END AS pt FROM p),
r AS (
  SELECT *, coalesce(pk IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR (pk = 'VARCHAR' AND regexp_matches(pt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')),
            false) AS num FROM q)
SELECT *, CASE WHEN num THEN TRY_CAST(round(TRY_CAST(pt AS DECIMAL(38,18)), 2) AS DECIMAL(10,2))
          END AS price FROM r
"""

STANDARDIZE_PRODUCTS_SQL = f"""
SELECT product_id, product_name,
  CASE WHEN category IN ('Cell Phones', 'Mobile Devs') THEN 'Electronics - Mobile'
       WHEN category IS NULL THEN 'Uncategorized' ELSE category END AS standardize_cat,
  price AS unit_price, updated_at, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingestion_dt
FROM ({_PRICE_PARTS_SQL})
"""

QUARANTINE_BAD_PRICES_SQL = f"""
SELECT product_id, updated_at, specs,
  CASE WHEN specs IS NULL THEN 'no_specs' WHEN NOT obj THEN 'bad_json'
       WHEN pk IS NULL OR pk = 'NULL' THEN 'no_price'
       WHEN num THEN 'out_of_range' ELSE 'not_numeric' END AS reason
FROM ({_PRICE_PARTS_SQL}) WHERE price IS NULL
"""


def enrich_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Silver orders_enriched."""
    return write_table(silver_lines(spark, tables),
                       f"{job_dir(spark, tables, 'enrich_orders')}/silver/orders_enriched")


ENRICH_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, i.line_no, i.product_id, CAST(o.order_date AS DATE) AS order_date,
       i.quantity, i.unit_price,
       CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price AS gross_sales_line_total,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingestion_dt
FROM stg_orders o JOIN stg_order_items i ON o.order_id = i.order_id
WHERE o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM test_accounts)
"""


def orphan_order_items(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct order lines whose header never arrived."""
    return wh.orphan_items(read_table(spark, tables, "stg_orders"),
                           read_table(spark, tables, "stg_order_items"))


ORPHAN_ORDER_ITEMS_SQL = """
SELECT DISTINCT order_id, line_no, product_id, quantity, unit_price FROM stg_order_items
WHERE order_id NOT IN (SELECT order_id FROM stg_orders)
"""


def sessionize_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Silver user_sessions with a 30 minute idle gap."""
    out = sessions.sessionize(read_table(spark, tables, "stg_web_clickstream"), RUN_TIME)
    return write_table(out, f"{job_dir(spark, tables, 'sessionize_clicks')}/silver/user_sessions")


SESSIONIZE_CLICKS_SQL = """
WITH h AS (
  SELECT cookie_id, timestamp_utc AS ts, page_url FROM stg_web_clickstream
  WHERE cookie_id IS NOT NULL AND cookie_id <> '' AND timestamp_utc IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
  FROM h WINDOW w AS (PARTITION BY cookie_id ORDER BY ts)),
n AS (
  SELECT *, sum(st) OVER (PARTITION BY cookie_id ORDER BY ts
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM f)
SELECT cookie_id || '-' || CAST(sno AS VARCHAR) AS unique_session_id, cookie_id,
       min(ts) AS session_start_utc, max(ts) AS session_end_utc,
       count(DISTINCT page_url) AS total_pages_viewed,
       CAST(floor(epoch_us(max(ts)) / 1000000) - floor(epoch_us(min(ts)) / 1000000) AS BIGINT)
         AS session_duration_sec,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingestion_dt
FROM n GROUP BY cookie_id, sno
"""


def page_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Moves from page to page within sessions, with the pages where sessions start and end."""
    return sessions.page_moves(read_table(spark, tables, "stg_web_clickstream"))


PAGE_FLOW_SQL = """
WITH h AS (
  SELECT DISTINCT cookie_id AS c, timestamp_utc AS ts, page_url AS p FROM stg_web_clickstream
  WHERE cookie_id IS NOT NULL AND cookie_id <> '' AND timestamp_utc IS NOT NULL),
n AS (
  SELECT c, ts, p, lag(p) OVER w AS before, lead(p) OVER w AS after,
         coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000, true) AS opens,
         coalesce(epoch_us(lead(ts) OVER w) - epoch_us(ts) > 1800000000, true) AS closes
  FROM h WINDOW w AS (PARTITION BY c ORDER BY ts, p)),
m AS (SELECT CASE WHEN NOT opens THEN before END AS from_page, p AS to_page FROM n
      UNION ALL SELECT p, NULL FROM n WHERE closes)
SELECT from_page, to_page, count(*) AS moves FROM m GROUP BY ALL
"""


CHECKOUT_PAGES = ["/cart", "/checkout/step-1", "/checkout/step-2", "/checkout/step-3"]


def checkout_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions per day that get from the cart through each checkout step, to see where buyers give up."""
    return sessions.funnel(read_table(spark, tables, "stg_web_clickstream"), CHECKOUT_PAGES)


CHECKOUT_FUNNEL_SQL = r"""
WITH h AS (
  SELECT cookie_id AS c, timestamp_utc AS ts,
         lower(rtrim(regexp_replace(regexp_replace(page_url, '^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*', ''), '[?#].*', '', 's'), '/')) AS p
  FROM stg_web_clickstream WHERE cookie_id <> '' AND timestamp_utc IS NOT NULL),
f AS (
  SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS opens
  FROM h WINDOW w AS (PARTITION BY c ORDER BY ts)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY c ORDER BY ts) AS no FROM f),
s AS (SELECT c, no, CAST(min(ts) AS DATE) AS day, min(ts) FILTER (p = '/cart') AS t1 FROM n GROUP BY c, no),
s2 AS (SELECT s.c, s.no, day, t1, min(ts) AS t2 FROM s LEFT JOIN n ON n.c = s.c AND n.no = s.no
       AND p = '/checkout/step-1' AND ts >= t1 GROUP BY ALL),
s3 AS (SELECT s.c, s.no, day, t1, t2, min(ts) AS t3 FROM s2 s LEFT JOIN n ON n.c = s.c AND n.no = s.no
       AND p = '/checkout/step-2' AND ts >= t2 GROUP BY ALL),
s4 AS (SELECT s.c, s.no, day, t1, t2, t3, min(ts) AS t4 FROM s3 s LEFT JOIN n ON n.c = s.c AND n.no = s.no
       AND p = '/checkout/step-3' AND ts >= t3 GROUP BY ALL)
SELECT day, 1 AS step, '/cart' AS page, count(t1) AS sessions, count(*) AS day_sessions FROM s4 GROUP BY day
UNION ALL SELECT day, 2, '/checkout/step-1', count(t2), count(*) FROM s4 GROUP BY day
UNION ALL SELECT day, 3, '/checkout/step-2', count(t3), count(*) FROM s4 GROUP BY day
UNION ALL SELECT day, 4, '/checkout/step-3', count(t4), count(*) FROM s4 GROUP BY day
"""


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """The five products most often in one order with each product, for recommendations in the shop."""
    return wh.bought_together(silver_lines(spark, tables))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH h AS (SELECT DISTINCT order_id, product_id FROM ({ENRICH_ORDERS_SQL}) WHERE product_id IS NOT NULL),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS rank FROM p)
SELECT *, (SELECT count(*) FROM h WHERE h.product_id = r.product_id) AS product_orders FROM r WHERE rank <= 5
"""


# -------------------------------------------------------------------- gold

def daily_sales_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Gold agg_regional_daily from the enriched orders."""
    out = wh.daily_sales(silver_lines(spark, tables))
    return write_table(out, f"{job_dir(spark, tables, 'daily_sales_totals')}/gold/agg_regional_daily")


DAILY_SALES_TOTALS_SQL = f"""
WITH e AS ({ENRICH_ORDERS_SQL})
SELECT order_date, 'USA' AS country_code_simulated, count(DISTINCT order_id) AS total_orders,
       sum(gross_sales_line_total) AS total_sales
FROM e GROUP BY order_date
"""


def assign_surrogate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys for the distinct product ids, continuing after an existing key of 1000."""
    ids = (read_table(spark, tables, "stg_products_nested").select("product_id")
           .filter(F.col("product_id").isNotNull()).distinct())
    from lakeloom.operators.keys import assign_surrogate_keys as assign
    return assign(ids, "product_id", start_after=EXISTING_MAX_KEY, sk="product_sk")


ASSIGN_SURROGATE_KEYS_SQL = """
SELECT product_id, 1000 + row_number() OVER (ORDER BY product_id) AS product_sk
FROM (SELECT DISTINCT product_id FROM stg_products_nested WHERE product_id IS NOT NULL)
"""


def _product_dimension(spark: SparkSession, tables: str, overwrite: bool, run: str | None = None) -> DataFrame:
    """Two loads of the product dimension, each a new snapshot; naming an earlier run resumes it."""
    name = "load_product_dim_overwrite" if overwrite else "load_product_dim"
    base = job_dir(spark, tables, name, run)
    catalog = wh.standardize_products(read_table(spark, tables, "stg_products_nested"), RUN_TIME)
    runs = [catalog.filter(F.col("updated_at") < F.lit(PRODUCT_FIRST_RUN_BEFORE)), catalog]
    dim = None
    for number, rows in enumerate(runs, start=1):
        snapshot = f"{base}/gold/dim_product/run={number}"
        if not is_complete(spark, snapshot):
            if not overwrite:
                # Stage the products new to the dimension first; the load reads them from there.
                rows = wh.latest_products(rows)
                if dim is not None:
                    rows = rows.join(dim.select("product_id"), "product_id", "left_anti")
                rows = write_table(rows, f"{base}/tmp_dim_product/run={number}")
            write_table(wh.load_product_dimension(dim, rows, overwrite=overwrite), snapshot)
        dim = spark.read.parquet(snapshot)
    return dim


def load_product_dim(spark: SparkSession, tables: str) -> DataFrame:
    """Insert-only product dimension after two runs."""
    return _product_dimension(spark, tables, overwrite=False)


def load_product_dim_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Type 1 product dimension after two runs: attributes overwritten, keys kept."""
    return _product_dimension(spark, tables, overwrite=True)


def _customer_dim_inputs(spark: SparkSession, tables: str):
    raw = read_table(spark, tables, "stg_customers_raw")
    first = wh.clean_customers(raw, PREVIOUS_EXTRACT, PREVIOUS_EXTRACT)
    dim1 = wh.initial_customer_dimension(first, PREVIOUS_EXTRACT)
    source = wh.clean_customers(raw, RUN_DATE, RUN_TIME)
    return dim1, source


def changed_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customers of the July extract whose tracked attributes changed since June."""
    dim1, source = _customer_dim_inputs(spark, tables)
    return write_table(wh.changed_customers(source, dim1),
                       f"{job_dir(spark, tables, 'changed_customers')}/tmp_changed_customers")


def new_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customers of the July extract with no version in the June dimension."""
    dim1, source = _customer_dim_inputs(spark, tables)
    return write_table(wh.new_customers(source, dim1),
                       f"{job_dir(spark, tables, 'new_customers')}/tmp_new_customers")


def expire_customer_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The June dimension with changed customers' versions closed on June 30."""
    dim1, source = _customer_dim_inputs(spark, tables)
    base = job_dir(spark, tables, "expire_customer_versions")
    dim1 = write_table(dim1, f"{base}/gold/dim_customer_scd2/run_date={PREVIOUS_EXTRACT}")
    changed = wh.changed_customers(source, dim1)
    return write_table(wh.expire_versions(dim1, changed, RUN_DATE),
                       f"{base}/gold/dim_customer_scd2/run_date={RUN_DATE}")


def load_customer_dim_scd2(spark: SparkSession, tables: str) -> DataFrame:
    """The June dimension after the July type 2 load."""
    dim1, source = _customer_dim_inputs(spark, tables)
    base = job_dir(spark, tables, "load_customer_dim_scd2")
    dim1 = write_table(dim1, f"{base}/gold/dim_customer_scd2/run_date={PREVIOUS_EXTRACT}")
    return write_table(wh.load_customer_scd2(dim1, source, RUN_DATE),
                       f"{base}/gold/dim_customer_scd2/run_date={RUN_DATE}")


def monthly_customer_reloads(spark: SparkSession, raw: DataFrame, state_dir: str) -> DataFrame:
    """Run the type 2 customer load once per extract date, in date order, resumably.

    Each run reads the previous run's snapshot and writes its own folder, so
    no run overwrites what it reads.  A run date is recorded as finished
    only after its snapshot is complete; a restart skips finished dates.
    """
    dates = sorted(r[0] for r in raw.select("extract_date").distinct()
                   .filter(F.col("extract_date").isNotNull()).collect())
    previous = None
    for d in dates:
        snapshot = f"{state_dir}/dim_customer_scd2/run_date={d}"
        marker = f"{state_dir}/finished_runs/run_date={d}"
        if not (is_complete(spark, marker) and is_complete(spark, snapshot)):
            dim = spark.read.parquet(previous) if previous else None
            run_time = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
            source = wh.clean_customers(raw, d, run_time)
            wh.load_customer_scd2(dim, source, d).write.mode("overwrite").parquet(snapshot)
            spark.createDataFrame([(d, )], "run_date date").write.mode("overwrite").parquet(marker)
        previous = snapshot
    if previous is None:
        return spark.createDataFrame([], "customer_sk long, customer_id int, email string, "
                                         "city string, country string, start_date date, "
                                         "end_date date, is_current boolean")
    return spark.read.parquet(previous)


def warehouse_monthly_reloads(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """Full type 2 customer history after loading every monthly extract; naming an earlier run resumes it."""
    return monthly_customer_reloads(spark, read_table(spark, tables, "stg_customers_raw"),
                                    job_dir(spark, tables, "warehouse_monthly_reloads", run))


AS_OF_DAY = dt.date(2026, 4, 15)


def customer_dim_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Customer versions valid on 15 April 2026, from the monthly type 2 history."""
    return wh.versions_as_of(warehouse_monthly_reloads(spark, tables), AS_OF_DAY)


def _sales_fact(spark: SparkSession, tables: str) -> DataFrame:
    dim_c = warehouse_monthly_reloads(spark, tables)
    dim_p = load_product_dim(spark, tables)
    return wh.build_sales_fact(silver_lines(spark, tables), dim_c, dim_p)


def build_sales_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Gold fact_sales_transactions over the monthly customer history and product dimension."""
    return write_table(_sales_fact(spark, tables),
                       f"{job_dir(spark, tables, 'build_sales_fact')}/gold/fact_sales_transactions")


def unmatched_fact_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, fact rows whose dimension lookups failed."""
    return wh.unmatched_fact_keys(build_sales_fact(spark, tables))


def reconcile_fact_to_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, whether the fact and the daily aggregate agree."""
    return wh.reconcile_fact_to_daily(build_sales_fact(spark, tables),
                                      daily_sales_totals(spark, tables))


def warehouse_full_load(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """The whole load for one run date into an empty gold layer; returns the sales fact.

    Every table is written once per run folder.  A restart that names the
    stopped run skips tables that were completely written and rewrites the
    rest, so the result never holds duplicates.
    """
    base = job_dir(spark, tables, "warehouse_full_load", run) + f"/run_date={RUN_DATE}"
    raw_customers = read_table(spark, tables, "stg_customers_raw")
    raw_products = read_table(spark, tables, "stg_products_nested")
    write_once(wh.quarantine_customers(raw_customers), f"{base}/quarantine/customers")
    write_once(wh.quarantine_prices(raw_products), f"{base}/quarantine/products")
    customers = write_once(wh.clean_customers(raw_customers, RUN_DATE, RUN_TIME),
                           f"{base}/silver/customers_master")
    catalog = write_once(wh.standardize_products(raw_products, RUN_TIME),
                         f"{base}/silver/products_catalog")
    lines = write_once(silver_lines(spark, tables), f"{base}/silver/orders_enriched")
    write_once(sessions.sessionize(read_table(spark, tables, "stg_web_clickstream"), RUN_TIME),
               f"{base}/silver/user_sessions")
    dim_p = write_once(wh.load_product_dimension(None, catalog), f"{base}/gold/dim_product")
    dim_c = write_once(wh.initial_customer_dimension(customers, RUN_DATE),
                       f"{base}/gold/dim_customer_scd2")
    fact = write_once(wh.build_sales_fact(lines, dim_c, dim_p),
                      f"{base}/gold/fact_sales_transactions")
    write_once(wh.daily_sales(lines), f"{base}/gold/agg_regional_daily")
    return fact


def raw_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, exact repeats and missing keys of each raw staging table."""
    from lakeloom.operators.quality import profile_tables
    keys = {"stg_orders": "order_id", "stg_order_items": "order_id",
            "stg_customers_raw": "customer_id", "stg_products_nested": "product_id",
            "stg_web_clickstream": "cookie_id"}
    out = profile_tables({name: read_table(spark, tables, name) for name in keys}, keys)
    return write_table(out, f"{job_dir(spark, tables, 'raw_quality_summary')}/profile")


def max_measure_for_entity(spark: SparkSession, tables: str) -> DataFrame:
    """Largest order line total per July customer living in Norway."""
    from lakeloom.operators.catalog import max_for_entity
    customers = wh.clean_customers(read_table(spark, tables, "stg_customers_raw"), RUN_DATE, RUN_TIME)
    chosen = customers.filter(F.col("country") == "Norway").select("customer_id")
    facts = silver_lines(spark, tables).select(
        F.col("customer_id").cast("long").alias("customer_id"), "gross_sales_line_total")
    out = max_for_entity(chosen.select(F.col("customer_id").cast("long").alias("customer_id")),
                         facts, "customer_id", "gross_sales_line_total", "max_line_total")
    return out.select(F.col("customer_id").cast("int").alias("customer_id"), "max_line_total")


MAX_MEASURE_FOR_ENTITY_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}), e AS ({ENRICH_ORDERS_SQL})
SELECT c.customer_id, max(e.gross_sales_line_total) AS max_line_total
FROM c JOIN e ON e.customer_id = c.customer_id
WHERE c.country = 'Norway' AND e.gross_sales_line_total IS NOT NULL
GROUP BY c.customer_id
"""



# ------------------------------------------------------ SQL of the dimensions

def _latest_sql(rows: str) -> str:
    return f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
               ORDER BY updated_at DESC) AS rn FROM ({rows})) WHERE rn = 1"""



def _product_dim_sql(overwrite: bool) -> str:
    run1 = f"SELECT * FROM ({STANDARDIZE_PRODUCTS_SQL}) WHERE updated_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'"
    run2 = STANDARDIZE_PRODUCTS_SQL
    keys = f"""
WITH l1 AS ({_latest_sql(run1)}), l2 AS ({_latest_sql(run2)}),
d1 AS (SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id, product_name,
              standardize_cat AS category, unit_price AS current_price FROM l1),
d2 AS (SELECT * FROM d1 UNION ALL
       SELECT (SELECT coalesce(max(product_sk), 0) FROM d1) + row_number() OVER (ORDER BY product_id),
              product_id, product_name, standardize_cat, unit_price
       FROM l2 WHERE product_id NOT IN (SELECT product_id FROM d1))"""
    if not overwrite:
        return keys + "\nSELECT * FROM d2"
    return keys + """
SELECT d2.product_sk, d2.product_id, l2.product_name, l2.standardize_cat AS category,
       l2.unit_price AS current_price FROM d2 JOIN l2 USING (product_id)"""


LOAD_PRODUCT_DIM_SQL = _product_dim_sql(False)
LOAD_PRODUCT_DIM_OVERWRITE_SQL = _product_dim_sql(True)

_DIM1 = f"""SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id, email, city, country,
  DATE '2026-06-01' AS start_date, DATE '9999-12-31' AS end_date, true AS is_current
  FROM ({clean_customers_sql('2026-06-01', '2026-06-01 00:00:00')})"""

CHANGED_CUSTOMERS_SQL = f"""
WITH d AS ({_DIM1}), s AS ({CLEAN_CUSTOMERS_SQL})
SELECT s.customer_id, s.email, s.city, s.country, d.customer_sk AS existing_sk_to_expire
FROM s JOIN d ON s.customer_id = d.customer_id AND d.is_current
WHERE NOT (s.email IS NOT DISTINCT FROM d.email AND s.city IS NOT DISTINCT FROM d.city
           AND s.country IS NOT DISTINCT FROM d.country)
"""

NEW_CUSTOMERS_SQL = f"""
WITH d AS ({_DIM1}), s AS ({CLEAN_CUSTOMERS_SQL})
SELECT * FROM s WHERE customer_id NOT IN (SELECT customer_id FROM d)
"""

EXPIRE_CUSTOMER_VERSIONS_SQL = f"""
WITH d AS ({_DIM1}), c AS ({CHANGED_CUSTOMERS_SQL})
SELECT customer_sk, customer_id, email, city, country, start_date,
  CASE WHEN customer_sk IN (SELECT existing_sk_to_expire FROM c) THEN DATE '2026-06-30' ELSE end_date END AS end_date,
  CASE WHEN customer_sk IN (SELECT existing_sk_to_expire FROM c) THEN false ELSE is_current END AS is_current
FROM d
"""

LOAD_CUSTOMER_DIM_SCD2_SQL = f"""
WITH d AS ({_DIM1}), c AS ({CHANGED_CUSTOMERS_SQL}), n AS ({NEW_CUSTOMERS_SQL}),
a AS (SELECT customer_id, email, city, country FROM c UNION ALL SELECT customer_id, email, city, country FROM n)
SELECT * FROM ({EXPIRE_CUSTOMER_VERSIONS_SQL})
UNION ALL
SELECT (SELECT max(customer_sk) FROM d) + row_number() OVER (ORDER BY customer_id), customer_id, email, city,
       country, DATE '2026-07-01', DATE '9999-12-31', true FROM a
"""

WAREHOUSE_FULL_LOAD_SQL = f"""
WITH e AS ({ENRICH_ORDERS_SQL}),
p AS (SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id
      FROM ({_latest_sql(STANDARDIZE_PRODUCTS_SQL)})),
c AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id FROM ({CLEAN_CUSTOMERS_SQL}))
SELECT e.order_id, CAST(strftime(e.order_date, '%Y%m%d') AS INTEGER) AS date_key,
       coalesce(c.customer_sk, -1) AS customer_sk, coalesce(p.product_sk, -1) AS product_sk,
       e.quantity, e.gross_sales_line_total AS sales_amount
FROM e LEFT JOIN c ON c.customer_id = e.customer_id LEFT JOIN p ON p.product_id = e.product_id
"""


def _profile_sql(table: str, key: str, text_key: bool) -> str:
    missing = f"{key} IS NULL" + (f" OR trim({key}) = ''" if text_key else "")
    return f"""SELECT '{table}' AS table_name, count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  count(*) FILTER (WHERE {missing}) AS missing_key FROM {table}"""


RAW_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join([
    _profile_sql("stg_orders", "order_id", False),
    _profile_sql("stg_order_items", "order_id", False),
    _profile_sql("stg_customers_raw", "customer_id", True),
    _profile_sql("stg_products_nested", "product_id", False),
    _profile_sql("stg_web_clickstream", "cookie_id", True)])
