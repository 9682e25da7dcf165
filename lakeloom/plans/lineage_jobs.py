"""Lineage jobs over the ``lineage_manifests`` table.

The ``*_SQL`` constants state the same results in SQL over a view named
``lineage_manifests``; walks use recursive queries bounded by the number of
tables, so they end on cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.operators import lineage as lin
from lakeloom.sources.tables import read_table

DOWNSTREAM_SEED = "bronze_staging.stg_orders"
UPSTREAM_SEED = "gold_layer.fact_sales_transactions"


def _manifests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "lineage_manifests")


def table_lineage_edges(spark, tables):
    """One edge per step and source table."""
    return lin.table_lineage_edges(_manifests(spark, tables))


def column_lineage_edges(spark, tables):
    """One edge per source and target column."""
    return lin.column_lineage_edges(_manifests(spark, tables))


def trace_downstream(spark, tables):
    """Tables fed by the raw orders table, with the shortest depth."""
    return lin.trace(lin.table_graph(_manifests(spark, tables)), DOWNSTREAM_SEED, "downstream")


def trace_upstream(spark, tables):
    """Tables feeding the sales fact, with the shortest depth."""
    return lin.trace(lin.table_graph(_manifests(spark, tables)), UPSTREAM_SEED, "upstream")


def lineage_cycle_tables(spark, tables):
    """Tables on lineage cycles, grouped by strongly connected component."""
    return lin.cycle_tables(lin.table_graph(_manifests(spark, tables)))


def table_rebuild_order(spark, tables):
    """The wave in which each warehouse table can be rebuilt, after all tables it is loaded from."""
    return lin.rebuild_order(lin.table_graph(_manifests(spark, tables)))


def lineage_quality_flags(spark, tables):
    """Scripts and steps whose lineage is missing or suspicious."""
    return lin.quality_flags(_manifests(spark, tables))


def source_impact_counts(spark, tables):
    """Downstream reach of every raw source loaded by a COPY step."""
    return lin.source_impact(_manifests(spark, tables))


_STEPS = "(SELECT script_name, unnest(lineage) AS st FROM lineage_manifests)"
_PIECES = "list_filter(list_transform(string_split({0}, ','), lambda x: trim(x)), lambda x: x <> '')"

TABLE_LINEAGE_EDGES_SQL = f"""
SELECT DISTINCT script_name, st.step_id AS step_id, st.operation AS operation,
       trim(x) AS source_table, st.target_name AS target_table
FROM {_STEPS} s, unnest(string_split(st.source_name, ',')) AS u(x)
WHERE st.source_name IS NOT NULL AND st.target_name IS NOT NULL AND trim(x) <> ''
"""

_WILD = "(piece = '*' OR starts_with(piece, '* (') OR ends_with(piece, '.*'))"

COLUMN_LINEAGE_EDGES_SQL = f"""
WITH a AS (
  SELECT script_name, st.step_id AS step_id, st.target_name AS target_table,
         {_PIECES.format('st.source_name')} AS srcs, unnest(st.attributes) AS atr FROM {_STEPS} s),
r AS (
  SELECT *, unnest(CASE WHEN atr.source_attribute IS NULL OR atr.source_attribute = 'N/A'
                        THEN [NULL::VARCHAR] ELSE {_PIECES.format('atr.source_attribute')} END) AS piece
  FROM a)
SELECT script_name, step_id,
  CASE WHEN piece IS NULL THEN NULL
       WHEN contains(piece, '.') THEN left(piece, length(piece) - length(split_part(piece, '.', -1)) - 1)
       WHEN len(srcs) = 1 THEN srcs[1] END AS source_table,
  CASE WHEN piece IS NULL THEN NULL WHEN {_WILD} THEN '*' ELSE split_part(piece, '.', -1) END AS source_column,
  target_table, atr.target_attribute AS target_column,
  CASE WHEN piece IS NULL THEN 'generated' WHEN {_WILD} THEN 'wildcard'
       WHEN atr.transformation IN ('Direct Map', 'Direct Load') THEN 'direct' ELSE 'derived' END AS kind,
  atr.transformation AS transformation
FROM r
"""

_EDGES = f"SELECT DISTINCT source_table AS src, target_table AS dst FROM ({TABLE_LINEAGE_EDGES_SQL})"


def _walk_sql(seed: str, forward: bool) -> str:
    a, b = ("src", "dst") if forward else ("dst", "src")
    return f"""
WITH RECURSIVE e AS ({_EDGES}),
n AS (SELECT count(*) AS c FROM (SELECT src FROM e UNION SELECT dst FROM e)),
w(node, depth) AS (
  SELECT '{seed}', 0
  UNION SELECT e.{b}, w.depth + 1 FROM w JOIN e ON e.{a} = w.node WHERE w.depth < (SELECT c FROM n))
SELECT node AS table_name, CAST(min(depth) AS INTEGER) AS depth FROM w
WHERE node <> '{seed}' GROUP BY node
"""


TRACE_DOWNSTREAM_SQL = _walk_sql(DOWNSTREAM_SEED, True)
TRACE_UPSTREAM_SQL = _walk_sql(UPSTREAM_SEED, False)

LINEAGE_CYCLE_TABLES_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
r(a, b) AS (SELECT src, dst FROM e UNION SELECT r.a, e.dst FROM r JOIN e ON e.src = r.b),
c AS (SELECT a AS v FROM r WHERE a = b),
m AS (SELECT c.v, r1.b AS u FROM c JOIN r r1 ON r1.a = c.v JOIN r r2 ON r2.a = r1.b AND r2.b = c.v)
SELECT v AS table_name, min(u) AS cycle_group, CAST(count(DISTINCT u) AS INTEGER) AS size
FROM m GROUP BY v
"""

TABLE_REBUILD_ORDER_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
t AS (SELECT src AS v FROM e UNION SELECT dst FROM e),
r(a, b) AS (SELECT v, v FROM t UNION SELECT r.a, e.dst FROM r JOIN e ON e.src = r.b),
g AS (SELECT r.a AS v, min(r.b) AS grp, count(*) AS size FROM r JOIN r back ON back.a = r.b AND back.b = r.a GROUP BY r.a),
ge AS (SELECT DISTINCT s.grp AS f, d.grp AS t FROM e JOIN g s ON s.v = e.src JOIN g d ON d.v = e.dst WHERE s.grp <> d.grp),
w(grp, wave) AS (SELECT grp, 1 FROM g UNION SELECT ge.t, w.wave + 1 FROM w JOIN ge ON ge.f = w.grp)
SELECT g.v AS table_name, max(w.wave) AS wave, g.grp AS group_name, g.size AS group_size
FROM g JOIN w ON w.grp = g.grp GROUP BY ALL
"""


def column_impact(spark, tables):
    """Every column fed by the raw customers' email address, for example to find personal data."""
    return lin.column_impact(read_table(spark, tables, "lineage_manifests"),
                                 "bronze_staging.stg_customers_raw", "email")


LINEAGE_QUALITY_FLAGS_SQL = f"""
WITH s AS {_STEPS},
f AS (
  SELECT script_name, NULL::INTEGER AS step_id, 'no_lineage' AS flag FROM lineage_manifests
  WHERE lineage IS NULL OR len(lineage) = 0
  UNION ALL SELECT script_name, st.step_id, 'no_attributes' FROM s
  WHERE st.attributes IS NULL OR len(st.attributes) = 0
  UNION ALL SELECT script_name, st.step_id, 'self_loop' FROM s
  WHERE list_contains({_PIECES.format('st.source_name')}, st.target_name)
  UNION ALL SELECT script_name, st.step_id, 'no_logic' FROM s WHERE st.logic IS NULL
  UNION ALL SELECT script_name, st.step_id, 'mixed_sources' FROM s
  WHERE len({_PIECES.format('st.source_name')}) > 1)
SELECT DISTINCT * FROM f
"""

SOURCE_IMPACT_COUNTS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
src AS (SELECT DISTINCT trim(x) AS seed FROM {_STEPS} s, unnest(string_split(st.source_name, ',')) AS u(x)
        WHERE st.operation = 'COPY' AND trim(x) <> ''),
n AS (SELECT count(*) AS c FROM (SELECT src FROM e UNION SELECT dst FROM e)),
w(seed, node, depth) AS (
  SELECT seed, seed, 0 FROM src
  UNION SELECT w.seed, e.dst, w.depth + 1 FROM w JOIN e ON e.src = w.node WHERE w.depth < (SELECT c FROM n)),
d AS (SELECT seed, node, min(depth) AS depth FROM w WHERE node <> seed GROUP BY seed, node)
SELECT src.seed AS source_name, count(d.node) AS downstream_tables, CAST(max(d.depth) AS INTEGER) AS max_depth
FROM src LEFT JOIN d ON d.seed = src.seed GROUP BY src.seed
"""
