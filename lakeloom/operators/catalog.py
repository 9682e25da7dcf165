"""Questions over registered tables: what is there, read-only SQL, previews."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class WriteRejected(ValueError):
    """Raised when a statement would change data or the catalog, or holds several statements."""


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under their names.

    A temporary view over a DataFrame cannot be the target of INSERT or
    other writes, so callers only ever read through these names.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table and top-level column: position, name, simple type, nullability.

    Only the schemas are read (a few rows of metadata on the driver).
    """
    rows = []
    for name in names:
        for i, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString(), field.nullable))
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string, nullable boolean")


# Expressions that call any Java method by its name.
_JAVA_CALLS = {"CallMethodViaReflection", "TryReflect"}


def _items(seq) -> list:
    return [seq.apply(k) for k in range(seq.size())]


def _is_java_call(expression) -> bool:
    return (expression.getClass().getSimpleName() in _JAVA_CALLS
            or any(map(_is_java_call, _items(expression.children()))))


def _calls_java(plan) -> bool:
    """Whether an analysed plan, its inputs or its subqueries call Java methods by name."""
    return (any(map(_is_java_call, _items(plan.expressions())))
            or any(map(_calls_java, [*_items(plan.children()), *_items(plan.innerChildren())])))


_TRAILING = re.compile(r";\s*$")


def checked_select(spark: SparkSession, sql: str, args: dict | None = None) -> str:
    """Return the statement if it is one read-only query, else raise WriteRejected.

    The text (one trailing semicolon allowed) is analysed wrapped as
    ``SELECT * FROM (...)``: Spark's own parser accepts that only for a single
    query, so INSERT, DROP, CREATE, UPDATE, DELETE, ALTER, SET and multiple
    statements fail before anything runs.  Functions that call Java methods by name are
    looked for in the analysed plan.  Nothing is executed here.
    """
    text = _TRAILING.sub("", sql.strip())
    if not text:
        raise WriteRejected("empty statement")
    try:
        wrapped = f"SELECT * FROM (\n{text}\n)"
        analysed = (spark.sql(wrapped, args) if args else spark.sql(wrapped))._jdf.queryExecution().analyzed()
    except (ParseException, AnalysisException) as err:
        raise WriteRejected(f"not a single read-only query: {err.getMessage()[:200]}") from err
    if _calls_java(analysed):
        raise WriteRejected("functions that call Java methods can have side effects")
    return text


def run_readonly_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run one caller-given read-only query over the registered views."""
    text = checked_select(spark, sql, args)
    return spark.sql(text, args) if args else spark.sql(text)


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in the stated order, all columns, with a 1-based rank.

    ``orderBy().limit()`` plans a top-k (each task keeps its best n rows), so
    no full sort or single-partition window over the table is needed.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    # The window sees at most n rows.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def max_for_entity(entities: DataFrame, facts: DataFrame, key: str, measure: str,
                   out: str) -> DataFrame:
    """Largest non-null measure per chosen entity; entities without facts are absent."""
    return (facts.filter(F.col(measure).isNotNull())
            .join(entities.select(key).distinct(), key, "left_semi")
            .groupBy(key).agg(F.max(measure).alias(out)))
