"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Every node of a tree is labelled with the interval of leaf ranks it covers.
The nodes of some levels that share an ancestor lie in one bucket, an aligned
interval, so a row finds its ancestors there by containment, and its siblings as
what the parent's interval covers besides its own.  The top of each bucket is a leaf
of the levels above; joining buckets to their tops completes the proofs.  No
task holds more than one bucket, and no step handles more nodes than there are rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.operators.keys import assign_surrogate_keys
from lakeloom.sources.storage import written

BUCKET_LEVELS = 12        # levels of a tree that one task builds: at most 4,096 nodes at the bottom
BROADCAST_TREES = 100_000  # more trees than this are joined by a shuffle
_PATH = "array<struct<before:boolean,digest:binary>>"
_SIBLINGS = pa.struct([("before", pa.bool_()), ("digest", pa.binary())])


def leaf_digest(*columns: str | Column) -> Column:
    """Hex SHA-256 of a row's values, each written as ``<bytes>:<value>`` or ``-`` for null.

    The byte counts keep values apart, so no two different rows are hashed as one text.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _bucket(done: int, most: int):
    """Function that adds each node's top of the bucket and its siblings on the way there.

    The nodes given to it cover ``2 ** done`` leaf ranks each, the last one of a tree maybe fewer.
    """
    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("lo")
        leaf, size = table["lo"].to_numpy(), table["size"][0].as_py()
        low, digests = leaf, [d.hex() for d in table["digest"].to_pylist()]
        high = np.minimum(low + (1 << done), size)
        levels = min(most, max(0, (size - 1).bit_length() - done))
        before, found = [], []
        for _ in range(levels):
            parent_low, parent_high = low[::2], np.r_[high[1::2], high[-1:]][:len(low[::2])]
            own = np.searchsorted(low, leaf, "right") - 1
            parent = np.searchsorted(parent_low, leaf, "right") - 1
            left = parent_low[parent] < low[own]
            right = high[own] < parent_high[parent]
            sibling = np.searchsorted(low, np.where(left, parent_low[parent], high[own]))
            raw = [bytes.fromhex(d) for d in digests] + [None]
            found.append([raw[k] for k in np.where(left | right, sibling, len(low)).tolist()])
            before.append(left)
            digests = [hashlib.sha256("".join(digests[k:k + 2]).encode()).hexdigest() for k in range(0, len(low), 2)]
            low, high = parent_low, parent_high
        n = len(leaf)
        flat = pa.StructArray.from_arrays(
            [pa.array(np.array(before, bool).reshape(levels, n).T.ravel()),
             pa.array([d for row in zip(*found) for d in row], pa.binary())], fields=list(_SIBLINGS))
        siblings = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * levels, pa.int32()), flat)
        return (table.append_column("top", pa.array(np.full(n, low[0])))
                .append_column("top_digest", pa.array([bytes.fromhex(digests[0])] * n, pa.binary()))
                .append_column("siblings", siblings))

    return climb


def _proofs(nodes: DataFrame, height: int, most: int, done: int = 0) -> DataFrame:
    """Add ``root`` (digest of the tree) and ``path`` (siblings from the node up) to nodes (tree, size, lo, digest)."""
    if done >= height:
        return nodes.select("*", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    added = T.StructType.fromDDL(f"top bigint, top_digest binary, siblings {_PATH}")
    schema = T.StructType([*nodes.schema, *added])
    members = written(nodes.groupBy("tree", F.shiftright("lo", done + most))
                      .applyInArrow(_bucket(done, most), schema), "manifest")
    tops = members.filter("lo = top").select("tree", "size", "lo", F.col("top_digest").alias("digest"))
    above = _proofs(tops, height, most, done + most).select("tree", F.col("lo").alias("top"), "root", "path")
    return (members.join(above, ["tree", "top"])
            .select(*[c for c in members.columns if c not in ("top", "top_digest", "siblings")], "root",
                    F.concat("siblings", "path").alias("path")))


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf",
          bucket_levels: int = BUCKET_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and give every row its proof.

    The rows of each ``group`` form one tree in the order of ``order``: two
    neighbours become their common digest, level by level, and a last one
    without a neighbour is hashed alone.  The roots of the groups, in the order of the
    groups' values by bytes, form the top tree.  ``leaf`` names the hex digest of a row.

    Returns all columns of ``rows`` under ``row``, with ``subroot`` and ``root`` (hex) and
    ``path``: per level from the leaf to the root the sibling's digest and whether it
    comes before; a null digest where a node has no sibling.  Nulls come first, both
    as a group of their own and in the order; rows of equal order are sorted by digest.
    No rows give no rows.  Pass ids and digests, not the texts: the rows are shuffled.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    place = F.struct(F.col(group).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("leaf"))
    listed = written(rows.select(kept, place.alias("place")), "leaves")
    ranked = assign_surrogate_keys(listed, "place", start_after=-1, sk="rank")
    trees = ranked.groupBy(F.col("place.tree").alias("value")).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    trees = written(assign_surrogate_keys(trees, "first", start_after=-1, sk="tree"), "trees")
    number, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    few = F.broadcast if number <= BROADCAST_TREES else lambda df: df
    leaves = (ranked.join(few(trees), F.col("place.tree").eqNullSafe(F.col("value")))
              .select("tree", "size", (F.col("rank") - F.col("first")).alias("lo"),
                      F.unhex("place.leaf").alias("digest"), "row"))
    proven = _proofs(leaves, max(0, largest - 1).bit_length(), bucket_levels)
    subroots = proven.filter("lo = 0").select(F.lit(0).cast("bigint").alias("tree"), F.lit(number).cast("bigint").alias("size"),
                                              F.col("tree").alias("lo"), F.col("root").alias("digest"))
    above = _proofs(subroots, max(0, number - 1).bit_length(), bucket_levels).select(
        F.col("lo").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("rest"))
    return proven.join(few(above), "tree").select(
        "row", _hex(F.col("root")).alias("subroot"), _hex(F.col("whole")).alias("root"),
        F.concat("path", "rest").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """Root that a leaf's digest and its siblings lead to; equal to the manifest's if the row is unchanged."""
    def step(own: Column, sibling: Column) -> Column:
        other = F.coalesce(_hex(sibling["digest"]), F.lit(""))
        return F.sha2(F.when(sibling["before"], F.concat(other, own)).otherwise(F.concat(own, other)), 256)

    return F.aggregate(path, leaf, step)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: _hex(s["digest"])), ""), 256)
