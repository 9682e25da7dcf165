"""Lineage jobs against their SQL statements, on the sample and the odd tables."""

import pytest

from lakeloom.plans import lineage_jobs as lj
from oracle import assert_same

CASES = {
    "table_lineage_edges": (lj.table_lineage_edges, lj.TABLE_LINEAGE_EDGES_SQL),
    "column_lineage_edges": (lj.column_lineage_edges, lj.COLUMN_LINEAGE_EDGES_SQL),
    "trace_downstream": (lj.trace_downstream, lj.TRACE_DOWNSTREAM_SQL),
    "trace_upstream": (lj.trace_upstream, lj.TRACE_UPSTREAM_SQL),
    "lineage_cycle_tables": (lj.lineage_cycle_tables, lj.LINEAGE_CYCLE_TABLES_SQL),
    "table_rebuild_order": (lj.table_rebuild_order, lj.TABLE_REBUILD_ORDER_SQL),
    "lineage_quality_flags": (lj.lineage_quality_flags, lj.LINEAGE_QUALITY_FLAGS_SQL),
    "source_impact_counts": (lj.source_impact_counts, lj.SOURCE_IMPACT_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    job, sql = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)
