"""Table and column lineage from a table of ETL lineage manifests, and walks over it.

A manifest row holds a script's steps; each step names its source tables (a
comma-separated list), its target and its attribute mappings.  Edges are
plain DataFrames; walks are breadth-first rounds of joins with a visited
set removed by an anti join, so cycles terminate, and every round's state
is checkpointed so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import strip_unicode
from lakeloom.operators.iterate import checkpointed
from lakeloom.operators.keys import assign_surrogate_keys

# Transformations that copy a column unchanged.
DIRECT_TRANSFORMATIONS = ["Direct Map", "Direct Load"]
# Bigint columns that mark which seeds reach a table, 64 in each.
MARKS = [f"marks{k}" for k in range(8)]


def steps(manifests: DataFrame) -> DataFrame:
    """One row per step of every non-null lineage list, with the script name."""
    return manifests.select("script_name", F.inline("lineage"))


def _pieces(col: Column) -> Column:
    """Split on ',' and strip each piece of surrounding white space."""
    return F.transform(F.split(col, ","), lambda p: strip_unicode(p))


def table_lineage_edges(manifests: DataFrame) -> DataFrame:
    """One edge per step and source table; empty pieces and null names give none."""
    s = steps(manifests).filter(F.col("source_name").isNotNull() & F.col("target_name").isNotNull())
    e = s.select("script_name", "step_id", "operation",
                 F.explode(_pieces(F.col("source_name"))).alias("source_table"),
                 F.col("target_name").alias("target_table"))
    return e.filter(F.col("source_table") != "").distinct()


def column_lineage_edges(manifests: DataFrame) -> DataFrame:
    """One edge per source and target column, classed as direct, wildcard, derived or generated."""
    s = steps(manifests).withColumn("_sources", F.filter(_pieces(F.col("source_name")),
                                                          lambda p: p != ""))
    a = s.select("script_name", "step_id", "target_name", "_sources",
                 F.inline("attributes"))
    generated = F.col("source_attribute").isNull() | (F.col("source_attribute") == "N/A")
    rows = a.select(
        "*",
        F.explode(F.when(generated, F.array(F.lit(None).cast("string")))
                  .otherwise(F.filter(_pieces(F.col("source_attribute")), lambda p: p != "")))
        .alias("piece"))
    piece = F.col("piece")
    wildcard = (piece == "*") | piece.startswith("* (") | piece.endswith(".*")
    has_dot = piece.contains(".")
    before_dot = F.expr("substring(piece, 1, length(piece) - length(substring_index(piece, '.', -1)) - 1)")
    only_source = F.when(F.size("_sources") == 1, F.col("_sources")[0])
    return rows.select(
        "script_name", "step_id",
        F.when(piece.isNull(), F.lit(None)).when(has_dot, before_dot).otherwise(only_source)
        .alias("source_table"),
        F.when(piece.isNull(), F.lit(None)).when(wildcard, F.lit("*"))
        .otherwise(F.substring_index(piece, ".", -1)).alias("source_column"),
        F.col("target_name").alias("target_table"),
        F.col("target_attribute").alias("target_column"),
        F.when(piece.isNull(), F.lit("generated")).when(wildcard, F.lit("wildcard"))
        .when(F.col("transformation").isin(DIRECT_TRANSFORMATIONS), F.lit("direct"))
        .otherwise(F.lit("derived")).alias("kind"),
        "transformation")


def table_graph(manifests: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) table edges over all manifests."""
    return (table_lineage_edges(manifests)
            .select(F.col("source_table").alias("src"), F.col("target_table").alias("dst"))
            .distinct())


def reachable(edges: DataFrame, seeds: DataFrame, direction: str = "downstream") -> DataFrame:
    """Shortest number of steps from any of ``seeds`` (column ``seed``) to each other table.

    Returns ``(seed, table_name, depth)`` for every table reachable from a
    seed in at least one step, the seed itself excluded even on a cycle.
    ``direction='upstream'`` walks edges backwards.
    """
    if direction == "downstream":
        step_edges = edges.select(F.col("src").alias("_from"), F.col("dst").alias("_to"))
    elif direction == "upstream":
        step_edges = edges.select(F.col("dst").alias("_from"), F.col("src").alias("_to"))
    else:
        raise ValueError(f"direction must be downstream or upstream, not {direction!r}")
    step_edges = checkpointed(step_edges.distinct())
    start = seeds.select("seed").distinct()
    # The seed is marked visited at depth 0 so that a walk back to it stops there.
    visited = checkpointed(start.select("seed", F.col("seed").alias("table_name"),
                                            F.lit(0).alias("depth")))
    frontier = visited
    for depth in count(1):
        nxt = (frontier.join(step_edges, F.col("table_name") == F.col("_from"))
               .select("seed", F.col("_to").alias("table_name")).distinct()
               .join(visited.select("seed", "table_name"), ["seed", "table_name"], "left_anti")
               .withColumn("depth", F.lit(depth)))
        nxt = checkpointed(nxt)
        if nxt.isEmpty():
            return visited.filter(F.col("depth") > 0)
        visited = checkpointed(visited.unionByName(nxt))
        frontier = nxt


def reach_counts(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(seed, tables, depth): how many other tables each seed feeds and the longest shortest path to them.

    ``seeds`` holds each seed once.  Pairs of seed and table are bits, as they may be
    many times more than the edges: a row is a table and a block of 512 seeds.
    """
    edges = checkpointed(edges.select("src", "dst").distinct())
    numbered = checkpointed(assign_surrogate_keys(seeds.select("seed"), "seed", start_after=-1, sk="n"))
    width = 64 * len(MARKS)
    mark = F.expr("shiftleft(1L, cast(n % 64 as int))")
    start = numbered.select(F.col("seed").alias("node"), F.expr(f"n div {width}").alias("block"), F.lit(0).alias("depth"), *[
        F.when(F.expr(f"n % {width} div 64") == k, mark).otherwise(F.lit(0).cast("bigint")).alias(m)
        for k, m in enumerate(MARKS)])
    rounds = [checkpointed(start)]
    none = F.lit(0).cast("bigint")
    for depth in count(1):
        # Not broadcast: the edges grow with the manifests.
        passed = (rounds[-1].join(edges.hint("merge"), F.col("node") == F.col("src"))
                  .select(F.col("dst").alias("node"), "block", *MARKS, F.lit(True).alias("new")))
        known = reduce(DataFrame.unionByName, rounds).select("node", "block", *MARKS, F.lit(False).alias("new"))
        both = passed.unionByName(known).groupBy("node", "block").agg(
            *[F.bit_or(F.when(F.col("new"), F.col(m)).otherwise(none)).alias(m) for m in MARKS],
            *[F.bit_or(F.when(F.col("new"), none).otherwise(F.col(m))).alias(f"old_{m}") for m in MARKS])
        fresh = both.select("node", "block", F.lit(depth).alias("depth"), *[
            F.col(m).bitwiseAND(F.bitwise_not(f"old_{m}")).alias(m) for m in MARKS])
        fresh = checkpointed(fresh.filter(reduce(Column.__or__, [F.col(m) != 0 for m in MARKS])))
        if fresh.isEmpty():
            break
        rounds.append(fresh)
    # Count the marks of every seed, for 64 seeds at a time.
    bits = [F.sum(F.shiftrightunsigned("marks", i).bitwiseAND(F.lit(1))) for i in range(64)]
    counts = (reduce(DataFrame.unionByName, rounds).filter("depth > 0")
              .select("block", "depth", F.posexplode(F.array(*MARKS)).alias("word", "marks"))
              .groupBy("block", "depth", "word").agg(F.array(*bits).alias("tables"))
              .select("block", "depth", "word", F.posexplode("tables").alias("bit", "tables")).filter("tables > 0")
              .groupBy((F.col("block") * width + F.col("word") * 64 + F.col("bit")).alias("n"))
              .agg(F.sum("tables").alias("tables"), F.max("depth").alias("depth")))
    return numbered.join(counts, "n").select("seed", "tables", "depth")


def trace(edges: DataFrame, seed: str, direction: str) -> DataFrame:
    """Tables fed by (downstream) or feeding (upstream) one seed table, with the shortest depth."""
    spark = edges.sparkSession
    seeds = spark.createDataFrame([(seed,)], "seed string")
    return reachable(edges, seeds, direction).select("table_name", "depth")


def _trim(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop nodes without an incoming or outgoing edge (other than a self loop), repeatedly."""
    size = nodes.count()
    while True:
        e = edges.filter(F.col("src") != F.col("dst"))
        keep = (nodes.join(e.select(F.col("dst").alias("node")), "node", "left_semi")
                .join(e.select(F.col("src").alias("node")), "node", "left_semi"))
        keep = checkpointed(keep)
        kept = keep.count()
        if kept == size:
            return nodes, edges
        nodes, size = keep, kept
        edges = checkpointed(_restrict(edges, nodes))


def _restrict(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return (edges.join(nodes.select(F.col("node").alias("src")), "src", "left_semi")
            .join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi"))


def strongly_connected(edges: DataFrame) -> DataFrame:
    """Strongly connected components with more than one table: ``(node, component)``.

    ``component`` is the smallest name in the component.  Forward-backward
    colouring: every node takes the smallest name that reaches it (a fixed
    point of min-propagation along edges); a node whose colour is its own
    name is a root, and its component is the nodes of its colour that reach
    it back.  Those components are removed and the rest is coloured again.
    Nodes without an in- or out-edge are trimmed first, as they lie on no cycle.
    """
    e = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes, e = _trim(checkpointed(nodes), checkpointed(e))
    found = None
    while not nodes.isEmpty():
        color = checkpointed(nodes.select("node", F.col("node").alias("color")))
        while True:
            pushed = (color.join(e, F.col("node") == F.col("src"))
                      .select(F.col("dst").alias("node"), "color"))
            new = checkpointed(color.unionByName(pushed).groupBy("node")
                                   .agg(F.min("color").alias("color")))
            changed = new.join(color.withColumnRenamed("color", "_old"), "node") \
                .filter(F.col("color") < F.col("_old"))
            color = new
            if changed.isEmpty():
                break
        same = (e.join(color.withColumnRenamed("node", "src").withColumnRenamed("color", "_cs"), "src")
                .join(color.withColumnRenamed("node", "dst").withColumnRenamed("color", "_cd"), "dst")
                .filter(F.col("_cs") == F.col("_cd")).select("src", "dst"))
        same = checkpointed(same)
        comp = checkpointed(color.filter(F.col("node") == F.col("color")))
        frontier = comp
        while True:
            back = (frontier.join(same, F.col("node") == F.col("dst"))
                    .select(F.col("src").alias("node"), "color").distinct()
                    .join(comp.select("node"), "node", "left_anti"))
            back = checkpointed(back)
            if back.isEmpty():
                break
            comp = checkpointed(comp.unionByName(back))
            frontier = back
        comp = comp.withColumnRenamed("color", "component")
        found = comp if found is None else checkpointed(found.unionByName(comp))
        nodes = checkpointed(nodes.join(comp.select("node"), "node", "left_anti"))
        e = checkpointed(_restrict(e, nodes))
    if found is None:
        return edges.sparkSession.createDataFrame([], "node string, component string")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes.filter(F.col("size") > 1), "component").select("node", "component")


def cycle_tables(edges: DataFrame) -> DataFrame:
    """Tables on a cycle (a self loop counts) with their component's smallest name and size."""
    comps = strongly_connected(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    multi = comps.join(sizes, "component").select(
        F.col("node").alias("table_name"), F.col("component").alias("cycle_group"), "size")
    loops = (edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("table_name"))
             .distinct().join(multi.select("table_name"), "table_name", "left_anti")
             .select("table_name", F.col("table_name").alias("cycle_group"), F.lit(1).alias("size")))
    return multi.unionByName(loops)


def rebuild_order(edges: DataFrame) -> DataFrame:
    """(table_name, wave, group_name, group_size): when to rebuild each table of the lineage.

    Tables that feed each other form one group, named after its smallest table, and share a wave.
    Every other edge leads to a later wave, and each group comes as early as that allows.

    A group is in wave n or later when one in wave n - 1 or later feeds it.  So each round
    keeps only the edges behind the groups just reached; the rounds are as many as the waves.
    """
    names = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = checkpointed(names.join(strongly_connected(edges), "node", "left")
                          .select("node", F.coalesce("component", "node").alias("group")))
    between = (edges.join(groups.select(F.col("node").alias("src"), F.col("group").alias("from")), "src")
               .join(groups.select(F.col("node").alias("dst"), F.col("group").alias("to")), "dst")
               .filter(F.col("from") != F.col("to")).select("from", "to").distinct())
    left = checkpointed(between)
    waves = groups.select("group", F.lit(1).alias("wave")).distinct()
    for wave in count(2):
        reached = left.select(F.col("to").alias("group")).distinct()
        if reached.isEmpty():
            break
        waves = waves.unionByName(reached.withColumn("wave", F.lit(wave)))
        if wave % 20 == 0:  # keep the plan short on long chains
            waves = checkpointed(waves.groupBy("group").agg(F.max("wave").alias("wave")))
        left = checkpointed(left.join(reached, F.col("from") == F.col("group"), "left_semi"))
    last = waves.groupBy("group").agg(F.max("wave").alias("wave"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return (groups.join(last, "group").join(sizes, "group")
            .select(F.col("node").alias("table_name"), "wave", F.col("group").alias("group_name"), "group_size"))


def quality_flags(manifests: DataFrame) -> DataFrame:
    """Problems to review: scripts without lineage and suspicious steps."""
    no_lineage = (manifests.filter(F.col("lineage").isNull() | (F.size("lineage") == 0))
                  .select("script_name", F.lit(None).cast("int").alias("step_id"),
                          F.lit("no_lineage").alias("flag")))
    s = steps(manifests).withColumn("_src", F.filter(_pieces(F.col("source_name")), lambda p: p != ""))
    flags = F.array(
        F.when(F.col("attributes").isNull() | (F.size("attributes") == 0), F.lit("no_attributes")),
        F.when(F.array_contains(F.col("_src"), F.col("target_name")), F.lit("self_loop")),
        F.when(F.col("logic").isNull(), F.lit("no_logic")),
        F.when(F.size("_src") > 1, F.lit("mixed_sources")))
    step_flags = (s.select("script_name", "step_id", F.explode(flags).alias("flag"))
                  .filter(F.col("flag").isNotNull()))
    return no_lineage.unionByName(step_flags).distinct()


def source_impact(manifests: DataFrame) -> DataFrame:
    """For each source of a COPY step: tables it feeds downstream and the longest shortest path."""
    copy_sources = (steps(manifests).filter(F.col("operation") == "COPY")
                    .select(F.explode(_pieces(F.col("source_name"))).alias("seed"))
                    .filter(F.col("seed") != "").distinct())
    reach = reach_counts(table_graph(manifests), copy_sources)
    return (copy_sources.join(reach, "seed", "left")
            .select(F.col("seed").alias("source_name"),
                    F.coalesce("tables", F.lit(0)).cast("long").alias("downstream_tables"),
                    F.col("depth").cast("int").alias("max_depth")))


def _column_edges(manifests: DataFrame) -> DataFrame:
    """(source_table, source_column, target_table, target_column) with sources resolved within their step.

    A column of a qualified name belongs to the listed tables whose name ends
    in its qualifier, or to the qualifier itself; a bare one belongs to every
    listed table.  ``*`` as source_column stands for all columns.
    """
    a = (steps(manifests).withColumn("_sources", F.filter(_pieces(F.col("source_name")), lambda p: p != ""))
         .select("target_name", "_sources", F.inline("attributes"))
         .filter(F.col("target_attribute").isNotNull() & (F.col("source_attribute") != "N/A"))
         .select("target_name", "target_attribute", "_sources",
                 F.explode(F.filter(_pieces(F.col("source_attribute")), lambda p: p != "")).alias("piece")))
    table = F.expr("substring(piece, 1, length(piece) - length(substring_index(piece, '.', -1)) - 1)")
    listed = F.filter("_sources", lambda s: (s == table) | s.endswith(F.concat(F.lit("."), table)))
    tables = (F.when(~F.col("piece").contains("."), F.col("_sources"))
              .when(F.size(listed) > 0, listed).otherwise(F.array(table)))
    wildcard = (F.col("piece") == "*") | F.col("piece").startswith("* (") | F.col("piece").endswith(".*")
    return a.select(F.explode(tables).alias("source_table"),
                    F.when(wildcard, "*").otherwise(F.substring_index("piece", ".", -1)).alias("source_column"),
                    F.col("target_name").alias("target_table"),
                    F.col("target_attribute").alias("target_column")).distinct()


def column_impact(manifests: DataFrame, table: str, column: str) -> DataFrame:
    """(table_name, column_name, depth) of every column that a source column feeds.

    ``depth`` is the number of steps on the shortest path.  A target ``*``
    keeps the name of the column it comes from.  The source column itself is never returned.
    """
    edges = checkpointed(_column_edges(manifests))
    visited = manifests.sparkSession.createDataFrame([(table, column, 0)],
                                                     "table_name string, column_name string, depth int")
    rounds = [visited]
    for depth in count(1):
        keeps = F.when(F.col("target_column") == "*", F.col("column_name")).otherwise(F.col("target_column"))
        # Neither join is broadcast: edges and columns found grow with the manifests.
        step = (rounds[-1].join(edges.hint("merge"), F.col("table_name") == F.col("source_table"))
                .filter((F.col("source_column") == "*") | (F.col("source_column") == F.col("column_name")))
                .select(F.col("target_table").alias("table_name"), keeps.alias("column_name")).distinct())
        fresh = checkpointed(step.join(visited.hint("merge"), ["table_name", "column_name"], "left_anti")
                             .withColumn("depth", F.lit(depth)))
        if fresh.isEmpty():
            return visited.filter("depth > 0")
        rounds.append(fresh)
        visited = visited.unionByName(fresh)
