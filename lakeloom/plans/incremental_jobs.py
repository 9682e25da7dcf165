"""The retail load as it runs every month: only what is new, on top of what earlier runs left.

The gold layer of one load lies in a state folder.  Every run writes its own
folders, named after its date, and enters itself in a ledger as its last step:

* ``dim_customer_scd2`` and ``dim_product``: the whole dimension after the run;
* ``fact_sales_transactions``: the facts that the run appends;
* ``agg_regional_daily``: the daily totals after the run;
* ``finished_runs``: the ledger.

A run reads only what finished runs wrote and writes a folder of its own anew
if it is incomplete.  So a rerun of a finished run does nothing, and a load that was
stopped at any point resumes with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import warehouse as wh
from lakeloom.session import job_dir
from lakeloom.sources.storage import is_complete, write_once, write_table
from lakeloom.sources.tables import read_table

FACT_COLUMNS = ["order_id", "date_key", "customer_sk", "product_sk", "quantity", "sales_amount"]
# The facts also keep the business keys they were looked up by, for later repairs.
STORED_FACT = ("order_id bigint, date_key int, customer_sk bigint, product_sk bigint, quantity int, "
               "sales_amount decimal(21,2), customer_id bigint, product_id bigint")


def run_dates(customers: DataFrame) -> list[dt.date]:
    """Dates of the customer extracts, one run each."""
    return sorted(r[0] for r in customers.select("extract_date").distinct().collect() if r[0])


def _received(time: str, since: dt.date | None, before: dt.date | None) -> Column:
    """Rows that a run takes, from the last run's midnight (UTC) up to its own; null means without limit."""
    at = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    taken = F.lit(True) if since is None else F.col(time) >= at(since)
    return taken if before is None else taken & (F.col(time) < at(before))


def daily_totals_after(before: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Daily totals with a run's lines added.

    An order is taken by one run only, so its day gains the order once and the
    distinct orders of the runs add up; facts of earlier runs aren't read again.
    """
    new = wh.daily_sales(lines)
    if before is None:
        return new
    return (before.unionByName(new).groupBy("order_date", "country_code_simulated")
            .agg(F.sum("total_orders").alias("total_orders"), F.sum("total_sales").cast("decimal(31,2)").alias("total_sales"))
            .select(*new.columns))


def load_run(spark: SparkSession, tables: str, state: str, day: dt.date, previous: dt.date | None, last: bool) -> None:
    """One run: both dimensions, the facts of newly received orders, the daily totals, then the ledger entry.

    The last run takes all remaining orders and product rows, also those received after its date.
    """
    entry = f"{state}/finished_runs/run={day}"
    if is_complete(spark, entry):
        return
    earlier = lambda name: spark.read.parquet(f"{state}/{name}/run={previous}") if previous else None
    own = lambda name: f"{state}/{name}/run={day}"
    time = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    until = None if last else day
    customers = wh.clean_customers(read_table(spark, tables, "stg_customers_raw"), day, time)
    dim_customer = write_once(wh.load_customer_scd2(earlier("dim_customer_scd2"), customers, day), own("dim_customer_scd2"))
    products = read_table(spark, tables, "stg_products_nested").filter(_received("updated_at", None, until))
    dim_product = write_once(wh.load_product_dimension(earlier("dim_product"), wh.standardize_products(products, time)),
                             own("dim_product"))
    orders = read_table(spark, tables, "stg_orders").filter(_received("received_at", previous, until))
    lines = write_once(wh.enrich_orders(orders, read_table(spark, tables, "stg_order_items"),
                                        read_table(spark, tables, "test_accounts"), time), own("orders_enriched"))
    write_once(wh.sales_facts_with_keys(lines, dim_customer, dim_product), own("fact_sales_transactions"))
    write_once(daily_totals_after(earlier("agg_regional_daily"), lines), own("agg_regional_daily"))
    write_once(spark.createDataFrame([(day,)], "run_date date"), entry)


def load_all_runs(spark: SparkSession, tables: str, state: str) -> list[dt.date]:
    """Every run that the ledger lacks, in order; returns the dates of all runs."""
    days = run_dates(read_table(spark, tables, "stg_customers_raw"))
    for day, previous in zip(days, [None, *days]):
        load_run(spark, tables, state, day, previous, last=day == days[-1])
    return days


def _facts(spark: SparkSession, state: str, days: list[dt.date]) -> DataFrame:
    return spark.read.schema(STORED_FACT).parquet(*[f"{state}/fact_sales_transactions/run={d}" for d in days]) \
        if days else spark.createDataFrame([], STORED_FACT)


def incremental_sales_load(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """All sales facts after one load per monthly extract, each under the customer versions current then.

    Naming an earlier run's folder resumes it, or does nothing if it was finished.
    """
    state = job_dir(spark, tables, "incremental_sales_load", run)
    return _facts(spark, state, load_all_runs(spark, tables, state)).select(*FACT_COLUMNS)


def repair_unmatched_facts(spark: SparkSession, tables: str, run: str | None = None) -> DataFrame:
    """The incremental load's facts after late dimension rows: unknown keys are looked up again."""
    state = job_dir(spark, tables, "incremental_sales_load", run)
    days = load_all_runs(spark, tables, state)
    facts = _facts(spark, state, days)
    if not days:
        return facts.select(*FACT_COLUMNS)
    dims = [spark.read.parquet(f"{state}/{name}/run={days[-1]}") for name in ("dim_customer_scd2", "dim_product")]
    return write_once(wh.repair_missing_keys(facts, *dims), f"{state}/repaired/fact_sales_transactions").select(*FACT_COLUMNS)


def monthly_sales_report(spark: SparkSession, tables: str) -> DataFrame:
    """Orders, pieces and sales per month, country of the customer and product category."""
    from lakeloom.plans import warehouse_jobs
    base = job_dir(spark, tables, "monthly_sales_report")
    dim_customer = warehouse_jobs.warehouse_monthly_reloads(spark, tables)
    dim_product = warehouse_jobs.load_product_dim(spark, tables)
    lines = warehouse_jobs.silver_lines(spark, tables)
    fact = write_table(wh.build_sales_fact(lines, dim_customer, dim_product), f"{base}/fact_sales_transactions")
    return write_table(wh.monthly_sales(fact, dim_customer, dim_product), f"{base}/report")
