"""Monthly type 2 history and the sales fact against a plain-Python replay."""

import datetime as dt
import re

import pytest

from lakeloom.plans import warehouse_jobs as w

OPEN = dt.date(9999, 12, 31)


def _cid(text):
    if text is None:
        return None
    s = text.strip()
    if not re.fullmatch(r"[0-9]+", s) or int(s) > 2**31 - 1:
        return None
    return int(s)


def _part(addr, i):
    if addr is None:
        return None
    parts = addr.split(",")
    return parts[i].strip(" ") if len(parts) > i else ""


def _clean(rows, day):
    best = {}
    for r in rows:
        if r.extract_date != day or _cid(r.customer_id) is None:
            continue
        key = tuple((x is not None, x or "") for x in (r.email, r.phone, r.full_address_messy))
        cid = _cid(r.customer_id)
        if cid not in best or key > best[cid][0]:
            best[cid] = (key, r)
    return {c: (r.email, _part(r.full_address_messy, 1), _part(r.full_address_messy, 2))
            for c, (_, r) in best.items()}


def replay(rows):
    dim = []
    for day in sorted({r.extract_date for r in rows if r.extract_date is not None}):
        src = _clean(rows, day)
        current = {v["id"]: v for v in dim if v["cur"]}
        known = {v["id"] for v in dim}
        changed = [c for c, a in src.items() if c in current and current[c]["attrs"] != a]
        fresh = [c for c in src if c not in known]
        for c in changed:
            current[c]["cur"] = False
            current[c]["end"] = day - dt.timedelta(days=1)
        top = max((v["sk"] for v in dim), default=0)
        for i, c in enumerate(sorted(changed + fresh), start=1):
            dim.append({"sk": top + i, "id": c, "attrs": src[c], "start": day, "end": OPEN, "cur": True})
    return {(v["sk"], v["id"], *v["attrs"], v["start"], v["end"], v["cur"]) for v in dim}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_history_matches_replay(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{path}/stg_customers_raw.parquet").collect()
    want = replay(rows)
    got = w.warehouse_monthly_reloads(spark, path).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
    # Every customer has exactly one current version.
    ids = [r.customer_id for r in got if r.is_current]
    assert len(ids) == len(set(ids))
    # Running again finds every date finished and changes nothing.
    again = w.warehouse_monthly_reloads(spark, path).collect()
    assert {tuple(r) for r in again} == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fact_keys_and_reconciliation(spark, request, folder):
    path = request.getfixturevalue(folder)
    history = replay(spark.read.parquet(f"{path}/stg_customers_raw.parquet").collect())
    current = {v[1]: v[0] for v in history if v[7]}
    products = {r.product_id: r.product_sk for r in w.load_product_dim(spark, path).collect()}
    lines = w.enrich_orders(spark, path).collect()
    fact = w.build_sales_fact(spark, path).collect()
    assert len(fact) == len(lines)
    want = list((l.order_id, int(l.order_date.strftime("%Y%m%d")) if l.order_date else None,
                   current.get(l.customer_id, -1), products.get(l.product_id, -1), l.quantity,
                   l.gross_sales_line_total) for l in lines)
    key = lambda r: tuple((x is None, x if x is not None else 0) for x in r)
    got = sorted((tuple(r) for r in fact), key=key)
    assert got == sorted(want, key=key)
    rec = w.reconcile_fact_to_daily(spark, path).collect()
    assert rec and all(r.matches for r in rec)
    unmatched = {r.date_key: (r.fact_rows, r.missing_customer, r.missing_product)
                 for r in w.unmatched_fact_keys(spark, path).collect()}
    expect = {}
    for f in want:
        a = expect.setdefault(f[1], [0, 0, 0])
        a[0] += 1
        a[1] += f[2] == -1
        a[2] += f[3] == -1
    assert unmatched == {k: tuple(v) for k, v in expect.items() if v[1] or v[2]}


def test_versions_as_of_a_day(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/stg_customers_raw.parquet").collect()
    day = w.AS_OF_DAY
    want = {v for v in replay(rows) if v[5] <= day <= v[6]}
    got = {tuple(r) for r in w.customer_dim_as_of(spark, sf001).collect()}
    assert got == want
    ids = [v[1] for v in got]
    assert len(ids) == len(set(ids))
