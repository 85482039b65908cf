"""Connected components of a link table, by alternating star contractions.

Every round links each vertex's larger neighbours to its smallest one (large
star), then its smaller neighbours to the smallest of them (small star), until
each component is one star around its smallest vertex. Minima are aggregated
and stored before they are joined back: a vertex with very many links is summed
up in every task first, and the join is free to split its rows over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    # the smallest neighbour of a vertex is found among the lower ends of its links, so no link is turned round
    least = stored(edges.groupBy("src").agg(F.min("dst").alias("m")), "least")
    return edges.join(least.withColumnRenamed("src", "dst"), "dst", "left").select("src", F.coalesce("m", "dst").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = stored(edges.groupBy("src").agg(F.min("dst").alias("m")), "least")
    moved = edges.join(least, "src").where("dst > m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(least.select("src", F.col("m").alias("dst"))).distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(``src``, ``dst``) links of integer vertices -> (``vertex``, ``component``), the component being
    its smallest vertex. Vertices without a link to another one are not listed; links with a null end
    and links of a vertex to itself say nothing and are ignored."""
    # comparisons may report a link many times; every round reads it once, from its larger end to its smaller one
    edges = stored(edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    before = _mark(edges)
    while before[0]:
        edges = stored(_small_star(stored(_large_star(edges), "links")), "links")
        after = _mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
