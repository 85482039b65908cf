"""Chat logs as training texts, without the snapshots of unfinished conversations.

A conversation logged again after every turn leaves a trail of snapshots, each a
prefix of the next. Every turn gets a digest of the conversation up to it; a
conversation whose whole digest is some longer one's prefix digest is a snapshot
and is dropped by an anti-join, and of equal conversations one is kept. What is
left is rendered in a chat template.

Digests are sums of turn hashes that include the turn's number, so they can be
added up piece by piece: conversations are summed in parts of ``PART_TURNS``
turns, and rendered in the same parts, so a conversation of any length is never
held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinderlens.llm.storage import stored

PART_TURNS = 1024
_TEMPLATE = ("<|im_start|>", "\n", "<|im_end|>\n")
_DIGEST = ["turns", "sum_a", "sum_b"]


def _part(turn: str = "turn"):
    return F.floor(F.coalesce(F.col(turn), F.lit(-1)) / PART_TURNS)


def prefix_digests(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Digests of every turn's prefix and of every whole conversation, each (``conv_id``, ``turns``,
    ``sum_a``, ``sum_b``). Turns with the same number belong to one prefix."""
    def hashed(seed: int):  # 36 bits, so that over a hundred million turns add up without overflow
        return F.pmod(F.xxhash64(F.lit(seed), "turn", "role", "text"), F.lit(1 << 36))

    turns = conversations.select("conv_id", _part().alias("part"), F.coalesce("turn", F.lit(-1)).alias("turn"),
                                 hashed(1).alias("a"), hashed(2).alias("b")).distinct()
    turns = stored(turns, "turns")
    sums = [F.count(F.lit(1)), F.sum("a"), F.sum("b")]
    parts = turns.groupBy("conv_id", "part").agg(*[s.alias(n) for s, n in zip(sums, _DIGEST)])
    whole = parts.groupBy("conv_id").agg(*[F.sum(n).alias(n) for n in _DIGEST])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("conv_id", "part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in _DIGEST])
    inside = Window.partitionBy("conv_id", "part").orderBy("turn")
    running = turns.select("conv_id", "part", *[s.over(inside).alias(n) for s, n in zip(sums, _DIGEST)])
    return running.join(offsets, ["conv_id", "part"]).select(
        "conv_id", *[(F.col(n) + F.col(f"{n}_before")).alias(n) for n in _DIGEST]), whole


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(``conv_id``, ``turns``, ``copies``) of conversations that are no prefix of a longer one; the
    smallest id stands for equal ones, ``copies`` of them."""
    prefixes, whole = prefix_digests(conversations)
    lengths = whole.select("conv_id", F.col("turns").alias("length"))
    proper = prefixes.join(lengths, "conv_id").where("turns < length").select(_DIGEST).distinct()
    distinct = whole.groupBy(_DIGEST).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    return distinct.join(proper, _DIGEST, "left_anti").select("conv_id", "turns", "copies")


def format_chats(conversations: DataFrame, template: tuple[str, str, str] = _TEMPLATE) -> DataFrame:
    """(``conv_id``, ``part``, ``turns``, ``copies``, ``text``): maximal conversations in a chat template.

    ``template`` is what stands before a role, between role and text, and after the text. The text of a
    conversation longer than ``PART_TURNS`` turns comes in parts that join up in order. Turns go by
    number, role and text; a null number comes first, null roles and texts render empty, and a row logged
    twice counts once. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    given = conversations.select(*[F.col(c).cast(t).alias(c) for c, t in (
        ("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string"))]).where("conv_id is not null")
    kept = stored(maximal_conversations(given), "conversations")
    before, between, after = map(F.lit, template)
    rendered = F.transform(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))), lambda t: F.concat(
        before, F.coalesce(t["role"], F.lit("")), between, F.coalesce(t["text"], F.lit("")), after))
    return given.join(kept, "conv_id").groupBy("conv_id", _part().alias("part"), "turns", "copies").agg(
        F.array_join(rendered, "").alias("text"))
