"""Learn from finished extractions how texts word relations, and extract typed relations from new texts.

Texts are searched for known entity names.  What stands between two neighbouring
names of a sentence is a wording; one that mostly goes with a single relation type and
direction in the finished extractions becomes a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORD = r"\p{L}\p{M}\p{N}"
_PIECES = rf"[{_WORD}]+|[^{_WORD}]+"  # words and what stands between them
SENTENCE_END = r"[.!?\n]"
NAMES_BROADCAST_ROWS = 1_000_000       # longer name lists are joined by a shuffle
NAME_LENGTHS = 1_000                   # different numbers of words and gaps that names may have


def relation_type(x: Column) -> Column:
    """Relation types in one form: upper case, ``_`` for spaces."""
    return F.upper(F.replace(x, F.lit(" "), F.lit("_")))


def _pieces(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))


def find_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(doc_id, found): the names in each text in order, as (start, stop, name) in pieces of the text.

    A name is found as written, between ends of words; of a name inside another only the longer one counts.  Names
    must begin and end with a letter, mark or digit.  Word sequences as long as some name are looked up by one hash each.
    """
    names = names.select("name").distinct()
    lengths = sorted(r[0] for r in names.select(F.size(_pieces("name"))).distinct().limit(NAME_LENGTHS + 1).collect())
    if len(lengths) > NAME_LENGTHS:
        raise ValueError(f"names of more than {NAME_LENGTHS} different lengths")
    if names.count() <= NAMES_BROADCAST_ROWS:
        names = F.broadcast(names)
    # The arrays are used more than once below, so Spark builds them once per text.
    split = texts.select("doc_id", _pieces("text").alias("_p"), F.when(F.col("text").rlike(rf"\A[{_WORD}]"), 1).otherwise(2)
                         .alias("_first")).withColumn("_n", F.size("_p"))

    def sequences(n: int) -> Column:
        last = F.col("_n") - n + 1
        starts = F.when(last >= F.col("_first"), F.sequence(F.col("_first"), last, F.lit(2))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(
            at.alias("start"), (at + n).alias("stop"), F.array_join(F.slice("_p", at, n), "").alias("name")))

    nothing = F.array().cast("array<struct<start:int,stop:int,name:string>>")
    spans = (split.select("doc_id", F.inline_outer(F.concat(nothing, *[sequences(n) for n in lengths if n % 2])))
             .join(names, "name"))
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("stop")).rowsBetween(Window.unboundedPreceding, -1)
    outer = spans.withColumn("_reached", F.max("stop").over(before)).filter("_reached is null or stop > _reached")
    return outer.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "stop", "name"))).alias("found"))


def neighbour_wordings(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(doc_id, first, wording, second): neighbouring names of one sentence and the text between them."""
    placed = (texts.join(find_names(texts, names), "doc_id").select("doc_id", _pieces("text").alias("_p"), "found")
              .withColumn("_n", F.size("found")).filter("_n > 1 and size(_p) > 0"))
    pairs = F.transform(F.sequence(F.lit(1), F.col("_n") - 1), lambda k: F.struct(
        F.get("found", k - 1)["name"].alias("first"),
        F.array_join(F.slice("_p", F.get("found", k - 1)["stop"], F.greatest(
            F.get("found", k)["start"] - F.get("found", k - 1)["stop"], F.lit(0))), "").alias("wording"),
        F.get("found", k)["name"].alias("second")))
    return placed.select("doc_id", F.inline_outer(pairs)).filter(~F.col("wording").rlike(SENTENCE_END))


def _relations(graphs: DataFrame) -> DataFrame:
    """(doc_id, source, target, relation_type): the distinct relationships of each document."""
    return (graphs.select("doc_id", F.inline_outer("relationships"))
            .select("doc_id", "source", "target", relation_type(F.col("type")).alias("relation_type")).dropna().distinct())


def learn_wordings(graphs: DataFrame, texts: DataFrame, names: DataFrame, min_support: int = 3,
                   min_share: float = 0.7) -> DataFrame:
    """(wording, relation_type, forward): wordings that tell a relation.

    A wording is kept if at least ``min_support`` neighbours with it, and the share ``min_share`` of all neighbours with it,
    have one relation type in one direction in their document; ``forward`` is whether the first name is the source.
    """
    pairs = neighbour_wordings(texts, names)
    both = _relations(graphs)
    said = [pairs.join(both.select("doc_id", F.col("source").alias(a), F.col("target").alias(b), "relation_type"),
                       ["doc_id", "first", "second"]).withColumn("forward", F.lit(a == "first"))
            for a, b in (("first", "second"), ("second", "first"))]
    told = said[0].unionByName(said[1]).groupBy("wording", "relation_type", "forward").agg(F.count("*").alias("told"))
    all_pairs = pairs.groupBy("wording").agg(F.count("*").alias("used"))
    best = told.groupBy("wording").agg(F.max(F.struct("told", "relation_type", "forward")).alias("best"))
    return (best.join(all_pairs, "wording").filter((F.col("best.told") >= min_support) & (F.col("best.told") >= min_share * F.col("used")))
            .select("wording", "best.relation_type", "best.forward"))


def entity_types(graphs: DataFrame) -> DataFrame:
    """(name, type): every node id with its most frequent type, ties to the smallest; null if it never has one."""
    nodes = graphs.select(F.inline_outer("nodes")).filter("id is not null").groupBy(F.col("id").alias("name"), "type").count()
    best = F.min(F.when(F.col("type").isNotNull(), F.struct(-F.col("count"), "type")))
    return nodes.groupBy("name").agg(best["type"].alias("type"))


def extract_relations(texts: DataFrame, wordings: DataFrame, types: DataFrame) -> DataFrame:
    """(doc_id, source, source_type, relation_type, target, target_type): the distinct relations that texts state.

    ``types`` (name, type) lists the known entities.  Null and blank texts give no rows.
    """
    told = neighbour_wordings(texts, types).join(wordings, "wording")
    side = lambda a, b: F.when(F.col("forward"), F.col(a)).otherwise(F.col(b))
    found = told.select("doc_id", side("first", "second").alias("source"), "relation_type", side("second", "first").alias("target")).distinct()
    typed = lambda end: types.select(F.col("name").alias(end), F.col("type").alias(f"{end}_type"))
    return found.join(typed("source"), "source").join(typed("target"), "target").select(
        "doc_id", "source", "source_type", "relation_type", "target", "target_type")


def extraction_quality(found: DataFrame, graphs: DataFrame, names: DataFrame) -> DataFrame:
    """(found, right, stated, precision, recall) against finished extractions of the same documents.

    Only relationships between known names count as stated.
    """
    known = names.select("name")
    truth = (_relations(graphs).join(known.withColumnRenamed("name", "source"), "source", "left_semi")
             .join(known.withColumnRenamed("name", "target"), "target", "left_semi"))
    keys = ["doc_id", "source", "relation_type", "target"]
    rows = (found.select(*keys, F.lit(1).alias("f")).join(truth.select(*keys, F.lit(1).alias("t")), keys, "full")
            .agg(F.count("f").alias("found"), F.count(F.when(F.col("f").isNotNull(), F.col("t"))).alias("right"), F.count("t").alias("stated")))
    return rows.withColumns({"precision": F.try_divide("right", "found"), "recall": F.try_divide("right", "stated")})
