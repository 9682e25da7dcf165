"""Importance of the entities of a graph: much linked to by important entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.iterate import checkpointed

# Rounds between two checkpoints.
ROUNDS = 4


def rank_entities(triples: DataFrame, damping: float = 0.85, error: float = 0.002) -> DataFrame:
    """(entity, score, links_in) of every subject and object of ``triples``; the scores add up to 1.

    Each entity hands the share ``damping`` of its score to the entities it links to, in equal
    parts; all else, also what entities without links would hand on, goes to all alike.  Parallel
    triples are one link, and an entity may link to itself.

    Every entity starts with one unit that it still has to pass on.  What arrives is passed on in
    the next round, until no entity holds more than ``error`` units.  As one unit more everywhere would
    double every score, no score is then off by more than that share.  What entities without links keep
    would raise all scores by the same factor, so it is left out and the sum is set to 1 at the end.
    """
    links = checkpointed(triples.select("subject", "object").distinct())
    degrees = links.groupBy("subject").agg((F.lit(damping) / F.count("*")).alias("share"))
    # A row without share keeps what its entity has; so a round is one join and one aggregate.
    entities = links.select(F.explode(F.array("subject", "object")).alias("subject")).distinct()
    flows = checkpointed(links.join(degrees, "subject").unionByName(
        entities.select("subject", F.col("subject").alias("object"), F.lit(None).cast("double").alias("share"))))
    state = entities.select(F.col("subject").alias("entity"), F.lit(0.0).alias("score"), F.lit(1.0).alias("held"))
    while True:
        for _ in range(ROUNDS):
            passed = F.when(F.col("held") > error, F.col("held")).otherwise(0.0)
            own = F.col("share").isNull()
            state = (state.join(flows, F.col("entity") == F.col("subject"))
                     .groupBy(F.col("object").alias("entity"))
                     .agg(F.sum(F.when(own, F.col("score") + passed).otherwise(0.0)).alias("score"),
                          F.sum(F.when(own, F.col("held") - passed).otherwise(passed * F.col("share"))).alias("held")))
        state = checkpointed(state)
        if state.filter(F.col("held") > error).isEmpty():
            break
    total = state.agg(F.sum("score")).first()[0]
    links_in = links.groupBy(F.col("object").alias("entity")).agg(F.count("*").alias("links_in"))
    return (state.join(links_in, "entity", "left")
            .select("entity", (F.col("score") / F.lit(total)).alias("score"),
                    F.coalesce("links_in", F.lit(0).cast("bigint")).alias("links_in")))
