"""Read-only SQL guard, and plan checks over the table jobs."""

import inspect

import pytest

from lakeloom.operators import catalog
from lakeloom.plans import ( query_jobs,
                            )


@pytest.mark.parametrize("sql", [
    "INSERT INTO stg_orders SELECT * FROM stg_orders",
    "DROP VIEW stg_orders", "CREATE TABLE t AS SELECT 1", "DELETE FROM stg_orders",
    "UPDATE stg_orders SET order_id = 1", "ALTER VIEW stg_orders RENAME TO x",
    "SELECT 1; SELECT 2", "SELECT 1; DROP VIEW stg_orders", "", "   ;  ",
    "SET spark.sql.ansi.enabled=false", "CACHE TABLE stg_orders",
    "SELECT java_method('java.lang.System', 'setProperty', 'lakeloom.test', 'x')",
    "SELECT order_id FROM stg_orders WHERE `reflect`('java.lang.System', 'setProperty', 'lakeloom.test', 'x') = ''",
    "WITH x AS (SELECT try_reflect('java.lang.System', 'setProperty', 'lakeloom.test', 'x') a) SELECT * FROM x",
    "SELECT 1 WHERE EXISTS (SELECT java_method('java.lang.System', 'setProperty', 'lakeloom.test', 'x'))",
    "SELECT (SELECT max(reflect('java.lang.System', 'setProperty', 'lakeloom.test', 'x'))) FROM stg_orders",
    "SELECT 1 WHERE '1' IN (SELECT reflect('java.lang.System', 'setProperty', 'lakeloom.test', 'x'))"])
def test_writes_and_multiple_statements_are_rejected(spark, sf001, sql):
    query_jobs._register(spark, sf001, ["stg_orders"])
    before = spark.table("stg_orders").count()
    with pytest.raises(catalog.WriteRejected):
        catalog.run_readonly_sql(spark, sql)
    assert spark.table("stg_orders").count() == before
    assert spark.catalog.tableExists("stg_orders")
    assert spark.sparkContext._jvm.System.getProperty("lakeloom.test") is None


def test_harmless_texts_are_not_rejected(spark):
    assert catalog.run_readonly_sql(spark, "SELECT 'reflect(java_method(' AS a, (SELECT 2) AS b").first() == ("reflect(java_method(", 2)


def test_one_trailing_semicolon_and_parameters(spark, sf001):
    query_jobs._register(spark, sf001, ["stg_orders"])
    got = catalog.run_readonly_sql(spark, "  SELECT count(*) AS n FROM stg_orders WHERE order_id > :lo ;\n",
                                   {"lo": 0}).first().n
    assert got == spark.table("stg_orders").filter("order_id > 0").count()
# Jobs whose Python stage is the point: a caller-supplied model or k-means restarts run by Spark ML.
PYTHON_ALLOWED = set()
