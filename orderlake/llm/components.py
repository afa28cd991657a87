"""Connected components of a link table, by alternating star contractions.

Each round hangs the larger neighbours of every node on the smallest node around it (large
star), then does the same for the smaller neighbours (small star). The table ends as one star
per component, centred on its smallest id. Every round is a partial aggregation and an equi-join
whose one side is unique, so a node with very many links can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlake.llm.storage import written


def _hang(neighbours: DataFrame, keep) -> DataFrame:
    """Link each kept neighbour ``v`` of ``u`` to the smallest id among ``u`` and its neighbours."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    return neighbours.where(keep).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id that has a link to another one.

    ``links`` holds two long columns ``a`` and ``b`` in any order; repeated links, self links and
    nulls are allowed. The component id is the smallest id that can be reached.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both, F.col("v") > F.col("u")).where("u <> v")
        # A node's own link to its smallest neighbour is kept, so no component falls apart.
        small_in = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        least = small_in.groupBy("u").agg(F.min("v").alias("m"))
        small = (small_in.join(least, "u")
                 .select(F.explode(F.array(F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u <> v").distinct())
        edges = written(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    centres = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(centres)
