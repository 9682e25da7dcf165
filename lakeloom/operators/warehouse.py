"""Bronze to silver to gold retail load as DataFrame functions.

Each function takes DataFrames and returns a DataFrame; writing is left to
the jobs in ``lakeloom.plans``.  Run dates and run times are parameters, so
reruns give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import (PLAIN_DECIMAL, int_id_reason, single_json,
                                        to_int_id, utc_date, variant_kind)
from lakeloom.operators.keys import assign_surrogate_keys, max_key

OPEN_END = dt.date(9999, 12, 31)

# Categories that the catalog folds into one mobile category (exact, case-sensitive).
MOBILE_CATEGORIES = ["Cell Phones", "Mobile Devs"]
MOBILE_LABEL = "Electronics - Mobile"
NO_CATEGORY_LABEL = "Uncategorized"

DIM_CUSTOMER_COLUMNS = ["customer_sk", "customer_id", "email", "city", "country",
                        "start_date", "end_date", "is_current"]
TRACKED_CUSTOMER_ATTRIBUTES = ["email", "city", "country"]


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------- customers

def clean_customers(raw: DataFrame, extract_date, run_time) -> DataFrame:
    """Silver customer master of one extract.

    Rows whose id does not convert to a 32-bit integer are dropped (see
    :func:`quarantine_customers`).  Among rows of one id the greatest
    ``(email, phone, full_address_messy)`` wins, nulls lowest, so the result
    does not depend on row order.  City and country are the 2nd and 3rd
    comma-separated address parts with U+0020 trimmed.
    """
    rows = (raw.filter(F.col("extract_date") == F.lit(extract_date).cast("date"))
            .withColumn("cid", to_int_id(F.col("customer_id")))
            .filter(F.col("cid").isNotNull()))
    best = (rows.groupBy("cid")
            .agg(F.max(F.struct("email", "phone", "full_address_messy")).alias("r")))
    phone = F.col("r.phone")
    addr = F.col("r.full_address_messy")
    return best.select(
        F.col("cid").alias("customer_id"),
        F.col("r.email").alias("email"),
        F.when(phone.isNull() | (phone == ""), F.lit("N/A")).otherwise(phone).alias("cleaned_phone"),
        F.trim(F.split_part(addr, F.lit(","), F.lit(2))).alias("city"),
        F.trim(F.split_part(addr, F.lit(","), F.lit(3))).alias("country"),
        _ts(run_time).alias("ingestion_dt"),
    )


def quarantine_customers(raw: DataFrame) -> DataFrame:
    """Raw customer rows whose id does not convert, with the reason."""
    return (raw.withColumn("reason", int_id_reason(F.col("customer_id")))
            .filter(F.col("reason").isNotNull())
            .select("customer_id", "email", "phone", "full_address_messy",
                    "extract_date", "reason"))


# ----------------------------------------------------------------- products

def with_price_parts(df: DataFrame, specs: str = "specs") -> DataFrame:
    """Add ``_price`` (DECIMAL(10,2) or null) and ``_price_problem`` from a JSON specs column.

    The specs text is parsed once per row; each later column refers to the
    previous ones instead of repeating the parse, which keeps the generated
    code small.  The price is the ``price`` key of a JSON object, as a JSON
    number or a string holding a plain decimal, rounded half away from zero
    to 2 decimals; more than 8 integer digits does not fit.
    """
    v = F.col("_v")
    price = F.col("_pv")
    kind = F.col("_pk")
    text = F.try_variant_get(price, "$", "string")
    staged = (df.withColumn("_v", single_json(F.col(specs)))
              .withColumn("_obj", variant_kind(v) == "object")
              .withColumn("_pv", F.when(F.col("_obj"), F.variant_get(v, "$.price", "variant")))
              .withColumn("_pk", variant_kind(price))
              .withColumn("_num", (kind == "number") | ((kind == "string") & text.rlike(PLAIN_DECIMAL)))
              .withColumn("_exact", F.when(kind == "number", F.try_variant_get(price, "$", "decimal(38,18)"))
                          .when(F.col("_num"), text.try_cast("decimal(38,18)")))
              .withColumn("_price", F.when(F.col("_num"),
                                           F.round(F.col("_exact"), 2).try_cast("decimal(10,2)"))))
    problem = (F.when(F.col(specs).isNull(), F.lit("no_specs"))
               .when(~F.coalesce(F.col("_obj"), F.lit(False)), F.lit("bad_json"))
               .when(kind.isNull() | (kind == "null"), F.lit("no_price"))
               .when(F.col("_num") & F.col("_price").isNull(), F.lit("out_of_range"))
               .when(~F.col("_num"), F.lit("not_numeric")))
    return (staged.withColumn("_price_problem", problem)
            .drop("_v", "_obj", "_pv", "_pk", "_num", "_exact"))


def standardize_category(category: Column) -> Column:
    return (F.when(category.isin(*MOBILE_CATEGORIES), F.lit(MOBILE_LABEL))
            .when(category.isNull(), F.lit(NO_CATEGORY_LABEL))
            .otherwise(category))


def standardize_products(raw: DataFrame, run_time) -> DataFrame:
    """Silver product catalog: one row per input row, category and price conformed."""
    return with_price_parts(raw).select(
        "product_id", "product_name",
        standardize_category(F.col("category")).alias("standardize_cat"),
        F.col("_price").alias("unit_price"),
        "updated_at",
        _ts(run_time).alias("ingestion_dt"),
    )


def quarantine_prices(raw: DataFrame) -> DataFrame:
    """Product rows without a readable price, with the reason."""
    return (with_price_parts(raw).withColumnRenamed("_price_problem", "reason")
            .filter(F.col("reason").isNotNull())
            .select("product_id", "updated_at", "specs", "reason"))


def latest_products(catalog: DataFrame) -> DataFrame:
    """Latest ``updated_at`` version of each product (ties are identical rows)."""
    best = (catalog.groupBy("product_id")
            .agg(F.max(F.struct("updated_at", "product_name", "standardize_cat",
                                "unit_price")).alias("r")))
    return best.select("product_id", "r.product_name", "r.standardize_cat", "r.unit_price",
                       "r.updated_at")


# ------------------------------------------------------------------- orders

def enrich_orders(orders: DataFrame, items: DataFrame, test_accounts: DataFrame,
                  run_time) -> DataFrame:
    """Silver orders_enriched: order x line pairs, test accounts removed.

    Repeated input rows multiply as an inner join does.  Orders of test
    accounts are removed before the join, so the anti join runs on headers
    rather than on lines.
    """
    real = orders.join(test_accounts.select("customer_id").distinct(), "customer_id", "left_anti")
    pairs = real.select("order_id", "customer_id", "order_date").join(
        items.select("order_id", "line_no", "product_id", "quantity", "unit_price"), "order_id")
    return pairs.select(
        "order_id", "customer_id", "line_no", "product_id",
        utc_date(F.col("order_date")).alias("order_date"),
        "quantity", "unit_price",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("gross_sales_line_total"),
        _ts(run_time).alias("ingestion_dt"),
    )


def orphan_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct order lines whose order header never arrived."""
    return (items.join(orders.select("order_id").distinct(), "order_id", "left_anti")
            .select("order_id", "line_no", "product_id", "quantity", "unit_price")
            .distinct())


def bought_together(lines: DataFrame, top: int = 5) -> DataFrame:
    """(product_id, rank, other_product_id, orders_together, product_orders): the best companions of each product.

    An order counts once per product, however many lines hold it; lines without a product do not count.
    Companions rank by the number of distinct orders that hold both, then by the smaller id.

    Pairs are joined by order and counted in each task before they are shuffled, each pair in one direction only.
    """
    held = (lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
            .repartition("order_id").distinct())
    other = held.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = (held.join(other, "order_id").filter(F.col("product_id") < F.col("other_product_id"))
             .groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders_together")))
    both = pairs.select("orders_together", F.inline(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    orders = held.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    return (both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .join(orders, "product_id")
            .select("product_id", "rank", "other_product_id", "orders_together", "product_orders"))


def daily_sales(lines: DataFrame, country: str = "USA") -> DataFrame:
    """Gold agg_regional_daily: distinct orders and total sales per order date."""
    return (lines.groupBy("order_date")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("gross_sales_line_total").alias("total_sales"))
            .select("order_date", F.lit(country).alias("country_code_simulated"),
                    "total_orders", "total_sales"))


# --------------------------------------------------------------- dimensions

def new_dimension_rows(rows: DataFrame, key: str, sk: str, dim: DataFrame | None) -> DataFrame:
    """Key ``rows`` (one per ``key``) after the dimension's largest ``sk``."""
    start = max_key(dim, sk) if dim is not None else 0
    return assign_surrogate_keys(rows, key, start_after=start, sk=sk)


def load_product_dimension(dim: DataFrame | None, catalog_rows: DataFrame,
                           overwrite: bool = False) -> DataFrame:
    """One run of the product dimension load (insert-only, or type 1 with ``overwrite``).

    Products missing from the dimension take their latest version in
    ``catalog_rows`` and new keys in product_id order.  Existing products
    keep their key; with ``overwrite`` they also take the latest attributes.
    """
    latest = latest_products(catalog_rows).select(
        "product_id", "product_name", F.col("standardize_cat").alias("category"),
        F.col("unit_price").alias("current_price"))
    cols = ["product_sk", "product_id", "product_name", "category", "current_price"]
    if dim is None:
        return new_dimension_rows(latest, "product_id", "product_sk", None).select(*cols)
    fresh = latest.join(dim.select("product_id"), "product_id", "left_anti")
    added = new_dimension_rows(fresh, "product_id", "product_sk", dim).select(*cols)
    kept = _overwrite_attributes(dim, latest, cols) if overwrite else dim.select(*cols)
    return kept.unionByName(added)


def _overwrite_attributes(dim: DataFrame, latest: DataFrame, cols: list[str]) -> DataFrame:
    d = dim.alias("d")
    l = latest.alias("l")
    has_new = F.col("l.product_id").isNotNull()
    return d.join(l, F.col("d.product_id") == F.col("l.product_id"), "left").select(
        F.col("d.product_sk").alias("product_sk"),
        F.col("d.product_id").alias("product_id"),
        *[F.when(has_new, F.col(f"l.{c}")).otherwise(F.col(f"d.{c}")).alias(c)
          for c in cols[2:]])


def initial_customer_dimension(source: DataFrame, run_date) -> DataFrame:
    """A type 2 customer dimension built from one clean extract, keys 1.. in id order."""
    keyed = assign_surrogate_keys(
        source.select("customer_id", *TRACKED_CUSTOMER_ATTRIBUTES), "customer_id",
        start_after=0, sk="customer_sk")
    return _current_versions(keyed, run_date)


def _current_versions(rows: DataFrame, run_date) -> DataFrame:
    return rows.select(
        "customer_sk", "customer_id", *TRACKED_CUSTOMER_ATTRIBUTES,
        F.lit(run_date).cast("date").alias("start_date"),
        F.lit(OPEN_END).alias("end_date"),
        F.lit(True).alias("is_current"))


def changed_customers(source: DataFrame, dim: DataFrame) -> DataFrame:
    """Source customers whose tracked attributes differ (null-safely) from their current version."""
    cur = dim.filter(F.col("is_current")).alias("c")
    s = source.alias("s")
    same = None
    for a in TRACKED_CUSTOMER_ATTRIBUTES:
        eq = F.col(f"s.{a}").eqNullSafe(F.col(f"c.{a}"))
        same = eq if same is None else same & eq
    return (s.join(cur, F.col("s.customer_id") == F.col("c.customer_id"))
            .filter(~same)
            .select(F.col("s.customer_id").alias("customer_id"),
                    *[F.col(f"s.{a}").alias(a) for a in TRACKED_CUSTOMER_ATTRIBUTES],
                    F.col("c.customer_sk").alias("existing_sk_to_expire")))


def new_customers(source: DataFrame, dim: DataFrame) -> DataFrame:
    """Source customers with no version at all in the dimension."""
    return source.join(dim.select("customer_id").distinct(), "customer_id", "left_anti")


def expire_versions(dim: DataFrame, changed: DataFrame, run_date) -> DataFrame:
    """Close the versions named by ``existing_sk_to_expire``: not current, ended the day before."""
    hit = changed.select(F.col("existing_sk_to_expire").alias("customer_sk"),
                         F.lit(True).alias("_expire")).distinct()
    j = dim.join(hit, "customer_sk", "left")
    expire = F.coalesce(F.col("_expire"), F.lit(False))
    return j.select(
        "customer_sk", "customer_id", *TRACKED_CUSTOMER_ATTRIBUTES, "start_date",
        F.when(expire, F.date_sub(F.lit(run_date).cast("date"), 1))
         .otherwise(F.col("end_date")).alias("end_date"),
        F.when(expire, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"))


def load_customer_scd2(dim: DataFrame | None, source: DataFrame, run_date) -> DataFrame:
    """One type 2 load: expire changed versions, add changed and new customers as current.

    Reloading the same source on the same date adds and changes nothing, and
    customers missing from the source stay current.
    """
    if dim is None:
        return initial_customer_dimension(source, run_date)
    changed = changed_customers(source, dim)
    fresh = new_customers(source, dim)
    arriving = (changed.select("customer_id", *TRACKED_CUSTOMER_ATTRIBUTES)
                .unionByName(fresh.select("customer_id", *TRACKED_CUSTOMER_ATTRIBUTES)))
    keyed = assign_surrogate_keys(arriving, "customer_id",
                                  start_after=max_key(dim, "customer_sk"), sk="customer_sk")
    return (expire_versions(dim, changed, run_date).select(*DIM_CUSTOMER_COLUMNS)
            .unionByName(_current_versions(keyed, run_date).select(*DIM_CUSTOMER_COLUMNS)))


def versions_as_of(dim: DataFrame, day) -> DataFrame:
    """Type 2 versions valid on ``day``: started on or before it, ended on or after it.

    A version closed the day before it started (a second change on one day)
    is valid on no day.  A filter only: no shuffle.
    """
    d = F.lit(day).cast("date")
    return dim.filter((F.col("start_date") <= d) & (F.col("end_date") >= d))


# --------------------------------------------------------------------- fact

def build_sales_fact(lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Gold fact_sales_transactions: surrogate keys of current versions, -1 when missing.

    Both lookups are left joins on current rows only (one per business key),
    so the fact has exactly one row per line.  Adaptive execution broadcasts a
    dimension when its measured size allows and splits skewed customers.
    """
    cust = (dim_customer.filter(F.col("is_current"))
            .select(F.col("customer_id").cast("long").alias("customer_id"), "customer_sk"))
    prod = dim_product.select("product_id", "product_sk")
    j = lines.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    return j.select(
        "order_id",
        F.date_format("order_date", "yyyyMMdd").cast("int").alias("date_key"),
        F.coalesce("customer_sk", F.lit(-1)).cast("long").alias("customer_sk"),
        F.coalesce("product_sk", F.lit(-1)).cast("long").alias("product_sk"),
        "quantity",
        F.col("gross_sales_line_total").alias("sales_amount"))


def sales_facts_with_keys(lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """:func:`build_sales_fact` with the business keys ``customer_id`` and ``product_id`` kept beside the surrogate keys."""
    cust = (dim_customer.filter("is_current")
            .select(F.col("customer_id").cast("long").alias("customer_id"), "customer_sk"))
    keyed = (lines.join(cust, "customer_id", "left").join(dim_product.select("product_id", "product_sk"), "product_id", "left"))
    return keyed.select(
        "order_id", F.date_format("order_date", "yyyyMMdd").cast("int").alias("date_key"),
        F.coalesce("customer_sk", F.lit(-1)).cast("long").alias("customer_sk"),
        F.coalesce("product_sk", F.lit(-1)).cast("long").alias("product_sk"),
        "quantity", F.col("gross_sales_line_total").alias("sales_amount"), "customer_id", "product_id")


def repair_missing_keys(facts: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Give facts with an unknown customer or product (-1) their key, where the dimension has it by now.

    A customer gets the version with the earliest start date.  Other keys and all
    measures stay, row for row; only rows with a missing key look anything up, so repairing again changes nothing.
    """
    first = (dim_customer.groupBy(F.col("customer_id").cast("long").alias("_customer"))
             .agg(F.min(F.struct("start_date", "customer_sk"))["customer_sk"].alias("_customer_sk")))
    product = dim_product.select(F.col("product_id").alias("_product"), F.col("product_sk").alias("_product_sk"))
    lost = lambda sk, key: F.when(F.col(sk) == -1, F.col(key))  # null where nothing is to be repaired
    found = (facts.join(first, lost("customer_sk", "customer_id") == F.col("_customer"), "left")
             .join(product, lost("product_sk", "product_id") == F.col("_product"), "left"))
    return found.withColumns({"customer_sk": F.coalesce("_customer_sk", "customer_sk"),
                              "product_sk": F.coalesce("_product_sk", "product_sk")}).select(*facts.columns)


def monthly_sales(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """(month, country, category, orders, quantity, sales) of the facts; null where a key is unknown.

    Facts are summed per order and key pair before the dimensions are joined, so repeated lines of an order travel once.
    """
    month = F.trunc(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), "month")
    orders = (fact.groupBy(month.alias("month"), "order_id", "customer_sk", "product_sk")
              .agg(F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales")))
    known = (orders.join(dim_customer.select("customer_sk", "country"), "customer_sk", "left")
             .join(dim_product.select("product_sk", "category"), "product_sk", "left"))
    return (known.groupBy("month", "country", "category")
            .agg(F.countDistinct("order_id").alias("orders"), F.sum("quantity").alias("quantity"),
                 F.sum("sales").cast("decimal(31,2)").alias("sales")))


def unmatched_fact_keys(fact: DataFrame) -> DataFrame:
    """Per date key, fact rows whose customer or product lookup failed."""
    return (fact.groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.count(F.when(F.col("customer_sk") == -1, 1)).alias("missing_customer"),
                 F.count(F.when(F.col("product_sk") == -1, 1)).alias("missing_product"))
            .filter((F.col("missing_customer") > 0) | (F.col("missing_product") > 0)))


def reconcile_fact_to_daily(fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Per order date, compare the fact's orders and sales with the daily aggregate."""
    f = (fact.withColumn("order_date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
         .groupBy("order_date")
         .agg(F.countDistinct("order_id").alias("fact_orders"),
              F.sum("sales_amount").alias("fact_sales"))).alias("f")
    a = daily.select("order_date", F.col("total_orders").alias("agg_orders"),
                     F.col("total_sales").alias("agg_sales")).alias("a")
    j = f.join(a, F.col("f.order_date").eqNullSafe(F.col("a.order_date")), "full_outer")
    return j.select(
        F.coalesce(F.col("f.order_date"), F.col("a.order_date")).alias("order_date"),
        F.coalesce(F.col("fact_orders"), F.lit(0)).cast("long").alias("fact_orders"),
        F.col("agg_orders").cast("long").alias("agg_orders"),
        F.col("fact_sales").cast("decimal(31,2)").alias("fact_sales"),
        F.col("agg_sales").cast("decimal(31,2)").alias("agg_sales"),
        (F.coalesce(F.col("fact_orders"), F.lit(0)).eqNullSafe(F.col("agg_orders"))
         & F.col("fact_sales").eqNullSafe(F.col("agg_sales"))).alias("matches"))
