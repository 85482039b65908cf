"""Mixing sources to target weights: capped water-filling, then seeded repetition.

Each source should get a share of the mix proportional to its weight, but no
more than ``max_epochs`` times its own size. Sources above that cap are clamped
and their excess goes to the others by weight, until none is above.

A source's documents are then repeated whole as often as its target allows, and
a seeded part of them once more: documents are put in the order of a hash, and
those before a cut are taken until the rest of the target is met. The cut is
found from sums per hash range first and then within one range only, so a
source that holds most of the corpus is never sorted in one task. Whether a
document is taken depends on its own hash and its source's cut alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinderlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
_RANGES = 4096
_RANGE = (1 << 62) // _RANGES


def text_size(text: Column) -> Column:
    """Number of words of a text; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """A document's place in its source's order, 0 to 2^62 - 1, from its id and text."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 62))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(``source``, ``weight``): the weights in turn over the distinct sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.select("source").distinct().withColumn("at", F.row_number().over(order) - 1)
    return ranked.select("source", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("at") % len(weights) + 1).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to (``source``, ``source_size``, ``weight``): shares of the sum of all sizes by
    weight, none above ``max_epochs`` times its source's size.

    The water level is the target per unit of weight. It rises as clamped sources hand on their excess;
    each round needs two sums, and the level settles after at most as many rounds as sources get clamped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / weight if weight else 0.0
    while True:
        clamped = cap <= F.col("weight") * level
        full, open_weight = sources.agg(F.sum(F.when(clamped, cap)), F.sum(F.when(~clamped, F.col("weight")))).first()
        higher = (total - (full or 0.0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] | DataFrame, max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """Per ``source``: ``source_size``, ``weight``, ``target``, the ``whole`` repetitions of all its
    documents and the ``cut`` below which a document's draw earns it one more.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``weights`` is a (``source``, ``weight``) table, or
    numbers dealt in turn to the sources in code-point order, null last. A source without words gets nothing.
    """
    sized = stored(docs.select("source", text_size(F.col("text")).alias("size"), draw(seed).alias("draw")), "sizes")
    ranges = stored(sized.groupBy("source", F.expr(f"draw div {_RANGE}").alias("part")).agg(F.sum("size").alias("size")), "ranges")
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights if isinstance(weights, DataFrame) else cyclic_weights(sizes, weights)
    given = given.select(F.col("source").alias("named"), "weight")
    sources = stored(sizes.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named"), "sources")
    filled = water_fill(sources, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    filled = stored(filled, "targets")
    rest = filled.select(F.col("source").alias("named"), "rest")
    same = F.col("source").eqNullSafe(F.col("named"))

    before = F.sum("size").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    crossing = ranges.withColumn("before", F.coalesce(before, F.lit(0))).join(rest, same).where(
        "before <= rest and before + size > rest").select("named", F.col("part").alias("at"), "before", "rest")
    inside = sized.join(crossing, same & (F.expr(f"draw div {_RANGE}") == F.col("at")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0))
    # a document is taken while at least half of it still fits
    taken = inside.withColumn("through", F.col("before") + running).where("through - size / 2 <= rest")
    cuts = crossing.join(taken.groupBy(F.col("source").alias("of")).agg((F.max("draw") + 1).alias("cut")),
                         F.col("named").eqNullSafe(F.col("of")), "left").select(
        "named", F.coalesce("cut", F.col("at") * _RANGE).alias("cut"))
    return stored(filled.join(cuts, same, "left").select(
        "source", "source_size", "weight", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut")), "plan")


def mix(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with ``copies``, how often the mix takes each document, and its source's ``source_size``
    and ``target``; ``seed`` is the plan's. Columns of ``docs`` that have one of these three names are replaced."""
    plan = plan.select(F.col("source").alias("named"), F.struct("source_size", "target", "whole", "cut").alias("plan"))
    packed = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), draw(seed).alias("draw"))
    copies = (F.col("plan.whole") + (F.col("draw") < F.col("plan.cut")).cast("int")).cast("long")
    added = {"source_size": F.col("plan.source_size"), "target": F.col("plan.target"), "copies": copies}
    return packed.join(plan, F.col("of").eqNullSafe(F.col("named")), "left").select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in added], *[v.alias(k) for k, v in added.items()])
