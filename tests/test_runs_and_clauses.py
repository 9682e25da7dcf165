"""Jobs side by side, grown tables, and input that the sample tables lack."""

import datetime as dt
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from lakeloom.operators import keys, lineage, payloads
from lakeloom.plans import warehouse_jobs
from lakeloom.sources import keyed


def test_jobs_that_share_a_load_run_at_the_same_time(spark, sf001):
    jobs = [warehouse_jobs.customer_dim_as_of, warehouse_jobs.build_sales_fact,
            warehouse_jobs.warehouse_monthly_reloads, warehouse_jobs.reconcile_fact_to_daily]
    with ThreadPoolExecutor(4) as pool:
        assert all(pool.map(lambda job: job(spark, sf001).count() > 0, jobs))


def test_grown_table_gives_a_grown_dimension(spark, sf001, tmp_path):
    products = spark.read.parquet(f"{sf001}/stg_products_nested.parquet")
    path = f"{tmp_path}/stg_products_nested.parquet"
    products.filter("product_id % 2 = 0").write.parquet(path)
    before = warehouse_jobs.load_product_dim(spark, str(tmp_path)).count()
    products.filter("product_id % 2 = 1").write.mode("append").parquet(path)
    after = warehouse_jobs.load_product_dim(spark, str(tmp_path)).count()
    assert before < after == products.filter("product_id is not null").select("product_id").distinct().count()


def test_stopped_monthly_load_resumes_by_its_name(spark, sf001):
    first = warehouse_jobs.warehouse_monthly_reloads(spark, sf001, run="resumed")
    stamp = os.path.getmtime(first.inputFiles()[0].removeprefix("file://"))
    again = warehouse_jobs.warehouse_monthly_reloads(spark, sf001, run="resumed")
    assert os.path.getmtime(again.inputFiles()[0].removeprefix("file://")) == stamp


def test_run_times_are_utc_in_any_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        text = spark.range(1).select(F.lit(warehouse_jobs.RUN_TIME).cast("string")).first()[0]
    finally:
        monkeypatch.setenv("TZ", "UTC")
        time.tzset()
    assert text == "2026-07-01 00:00:00"


def test_surrogate_keys_of_text(spark):
    rows = spark.createDataFrame([(f"k{n:04}",) for n in range(500)], "id string").repartition(4)
    got = {r.id: r.sk for r in keys.assign_surrogate_keys(rows, "id", buckets=5).collect()}
    assert got == {f"k{n:04}": n + 1 for n in range(500)}


def test_arguments_that_are_not_text_are_null(spark):
    # Made-up replies for this test.
    reply = '{"tool": "build_from_text", "args": {"text": 5, "model": "m"}}'
    row = payloads.triage(spark.createDataFrame([(1, reply)], "reply_id long, reply_text string")).first()
    assert (row.kind, row.arg_text, row.arg_model) == ("call", None, "m")


def test_mysql_port_has_a_default():
    settings = {"host": "h", "user": "u", "password": "p", "database": "d"}  # made up for this test
    assert keyed.jdbc_url("mysql", settings) == "jdbc:mysql://h:3306/d"


def test_column_impact_walks_wildcards_and_cycles(spark):
    def step(n, source, target, *pairs):
        return (n, "INSERT", source, "table", target, "table", "x",
                [{"source_attribute": a, "target_attribute": b, "transformation": "t"} for a, b in pairs])

    schema = ("script_name string, lineage array<struct<step_id int, operation string, source_name string, "
              "source_type string, target_name string, target_type string, logic string, attributes "
              "array<struct<source_attribute string, target_attribute string, transformation string>>>>")
    manifest = spark.createDataFrame([("s", [
        step(1, "raw.a, raw.b", "t1", ("a.email", "mail"), ("b.name", "name")),
        step(2, "t1", "t2", ("*", "*")),
        step(3, "t2", "raw.a", ("mail", "email"), ("N/A", "day"))])], schema)
    got = {tuple(r) for r in lineage.column_impact(manifest, "raw.a", "email").collect()}
    assert got == {("t1", "mail", 1), ("t2", "mail", 2)}


def _manifest(spark, steps):
    """One manifest with a COPY step per (source, target, source column, target column)."""
    rows = [(n, "COPY", source, "", target, "", "", [(column, to, "Direct Map")]) for n, (source, target, column, to) in enumerate(steps)]
    step = ("step_id int, operation string, source_name string, source_type string, target_name string, target_type string, "
            "logic string, attributes array<struct<source_attribute:string,target_attribute:string,transformation:string>>")
    return spark.createDataFrame([("a.sql", rows)], f"script_name string, lineage array<struct<{step}>>")


def test_source_impact_stores_fewer_rows_than_pairs(spark, monkeypatch):
    steps = [(f"raw{n}", "hub", "id", "id") for n in range(600)] + [("hub", f"mart{n}", "id", "id") for n in range(200)]
    steps += [("mart7", "hub", "id", "id"), ("mart7", "last", "id", "id")]
    stored, keep = [], lineage.checkpointed

    def counted(df):
        df = keep(df)
        stored.append(df.count())
        return df

    monkeypatch.setattr(lineage, "checkpointed", counted)
    got = {r.source_name: (r.downstream_tables, r.max_depth) for r in lineage.source_impact(_manifest(spark, steps)).collect()}
    assert got == {f"raw{n}": (202, 3) for n in range(600)} | {"hub": (201, 2), "mart7": (201, 2)}
    assert sum(stored) < 10_000  # of 120,000 pairs


def test_column_impact_broadcasts_no_columns(spark, monkeypatch):
    plans, keep = [], lineage.checkpointed

    def noted(df):
        stored = keep(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())  # as it ran
        return stored

    monkeypatch.setattr(lineage, "checkpointed", noted)
    steps = [("raw.a", "b", "email", "mail"), ("b", "c", "mail", "post")]
    got = lineage.column_impact(_manifest(spark, steps), "raw.a", "email").collect()
    assert {tuple(r) for r in got} == {("b", "mail", 1), ("c", "post", 2)}
    assert "SortMergeJoin" in plans[-1] and not any("Broadcast" in p for p in plans)
