"""Declared schemas of the raw inputs and the reader for a folder of tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``.  Raw inputs are always read with their declared schema,
so a file that drifts from it fails instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ATTRIBUTE = T.StructType([
    T.StructField("source_attribute", T.StringType()),
    T.StructField("target_attribute", T.StringType()),
    T.StructField("transformation", T.StringType()),
])
_STEP = T.StructType([
    T.StructField("step_id", T.IntegerType()),
    T.StructField("operation", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("target_type", T.StringType()),
    T.StructField("logic", T.StringType()),
    T.StructField("attributes", T.ArrayType(_ATTRIBUTE)),
])
_PROPERTY = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
_NODE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.ArrayType(_PROPERTY)),
])
_RELATION = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.ArrayType(_PROPERTY)),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stg_orders": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()),
        ("order_date", T.TimestampType()), ("received_at", T.TimestampType())),
    "stg_order_items": _schema(
        ("order_id", T.LongType()), ("line_no", T.IntegerType()),
        ("product_id", T.LongType()), ("quantity", T.IntegerType()),
        ("unit_price", T.DecimalType(10, 2))),
    "stg_customers_raw": _schema(
        ("customer_id", T.StringType()), ("email", T.StringType()),
        ("phone", T.StringType()), ("full_address_messy", T.StringType()),
        ("extract_date", T.DateType())),
    "stg_products_nested": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("specs", T.StringType()),
        ("updated_at", T.TimestampType())),
    "stg_web_clickstream": _schema(
        ("cookie_id", T.StringType()), ("timestamp_utc", T.TimestampType()),
        ("page_url", T.StringType()), ("referrer_url", T.StringType()),
        ("http_status", T.IntegerType()), ("received_at", T.TimestampType())),
    "test_accounts": _schema(
        ("customer_id", T.LongType()), ("reason", T.StringType()),
        ("added_on", T.DateType())),
    "lineage_manifests": _schema(
        ("script_name", T.StringType()), ("dialect", T.StringType()),
        ("layer", T.StringType()), ("generated_at", T.TimestampType()),
        ("lineage", T.ArrayType(_STEP))),
    "graph_documents": _schema(
        ("doc_id", T.LongType()), ("nodes", T.ArrayType(_NODE)),
        ("relationships", T.ArrayType(_RELATION)),
        ("extracted_at", T.TimestampType()), ("extractor", T.StringType())),
    "graph_texts": _schema(("doc_id", T.LongType()), ("text", T.StringType())),
    "partner_graphs": _schema(
        ("doc_id", T.LongType()), ("nodes", T.ArrayType(_NODE)),
        ("relationships", T.ArrayType(_RELATION))),
    "model_replies": _schema(
        ("reply_id", T.LongType()), ("doc_id", T.LongType()),
        ("agent", T.StringType()), ("reply_text", T.StringType()),
        ("replied_at", T.TimestampType())),
    "agent_messages": _schema(
        ("conv_id", T.LongType()), ("seq", T.IntegerType()),
        ("source", T.StringType()), ("content", T.StringType()),
        ("sent_at", T.TimestampType()), ("app", T.StringType())),
    "taxonomy_replies": _schema(
        ("reply_id", T.LongType()), ("model", T.StringType()),
        ("taxonomy_text", T.StringType()), ("created_at", T.TimestampType())),
    "stop_words": _schema(("lang", T.StringType()), ("word", T.StringType())),
    "documents": _schema(
        ("doc_id", T.LongType()), ("text", T.StringType()),
        ("lang", T.StringType()), ("source", T.StringType()),
        ("n_chars", T.LongType())),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when known.

    Every job reads its inputs through here, so this is also where the
    session settings the jobs rely on are applied (UTC dates, last value of
    a repeated JSON key).
    """
    from lakeloom.session import apply_job_settings
    apply_job_settings(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
