"""A Merkle tree over a dataset, whose documents can be checked one by one.

Every document is a leaf. Three neighbouring nodes are hashed into a parent until
one is left per source, and the sources' roots likewise into the dataset's root.

A digest written as hexadecimal text fills exactly one 64-byte block of SHA-256.
So a parent can keep the hash's state before each child's slot, 32 bytes each. To
check a changed child, the state before its slot is resumed with the new digest
and the siblings to its right; those to its left are not hashed again.

Trees are built in blocks of 3^7 neighbouring nodes, each within one task, so a
source of any size takes one shuffle per seven levels. Above its block, a
document's path to the root is the same for the whole block and is kept once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinderlens.llm.storage import stored

FANOUT = 3
LEVELS = 7  # of a block
_STEPS = "array<struct<slot: int, run: binary, before: binary>>"


def _root_bits(prime: int, degree: int) -> int:
    """The first 32 bits after the point of a prime's square or cube root."""
    low, high = 0, prime << 32
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**degree <= prime << 32 * degree else (low, middle - 1)
    return low % (1 << 32)


_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, n))]
_START = np.array([_root_bits(p, 2) for p in _PRIMES[:8]], dtype=np.uint32)
_ROUNDS = np.array([_root_bits(p, 3) for p in _PRIMES], dtype=np.uint32)
_HEX = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x >> np.uint32(bits)) | (x << np.uint32(32 - bits))


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """SHA-256 states (n, 8) after one more block (n, 16) each."""
    words = list(blocks.T)
    a, b, c, d, e, f, g, h = states.T
    for at, constant in enumerate(_ROUNDS):
        if at >= 16:
            early, late = words[at - 15], words[at - 2]
            words.append(words[at - 16] + words[at - 7] + (_turn(early, 7) ^ _turn(early, 18) ^ early >> np.uint32(3))
                         + (_turn(late, 17) ^ _turn(late, 19) ^ late >> np.uint32(10)))
        one = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (e & f ^ ~e & g) + constant + words[at]
        two = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + (a & b ^ a & c ^ b & c)
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def as_text(digests: np.ndarray) -> np.ndarray:
    """Digests (n, 8) as blocks (n, 16) that hold their lowercase hexadecimal text."""
    data = np.ascontiguousarray(digests).astype(">u4").view(np.uint8).reshape(len(digests), 32)
    return _HEX[np.stack([data >> 4, data & 15], axis=2).reshape(len(digests), 64)].view(">u4").astype(np.uint32)


def finish(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Digests of states that have absorbed whole ``blocks`` and nothing else."""
    last = np.zeros((len(states), 16), dtype=np.uint32)
    last[:, 0] = 1 << 31
    last[:, 15] = blocks * 512
    return absorb(states, last)


@dataclass
class Parents:
    """One level of parents: their children's digests (n, 3, 8), how many each has, and the hash
    state ``before`` each child's slot."""

    children: np.ndarray
    sizes: np.ndarray
    before: np.ndarray
    digests: np.ndarray


def parents_of(digests: np.ndarray) -> Parents:
    n = -(-len(digests) // FANOUT)
    sizes = np.full(n, FANOUT)
    sizes[-1] = len(digests) - FANOUT * (n - 1)
    children = np.zeros((n, FANOUT, 8), dtype=np.uint32)
    children.reshape(-1, 8)[: len(digests)] = digests
    states = np.tile(_START, (n, 1))
    before = []
    for slot in range(FANOUT):
        before.append(states)
        states = np.where((slot < sizes)[:, None], absorb(states, as_text(children[:, slot])), states)
    return Parents(children, sizes, np.stack(before, axis=1), finish(states, sizes))


def levels_above(digests: np.ndarray, size: int, height: int) -> list[Parents]:
    """All levels of a block: ``height`` if it is part of a larger tree, whose ``size`` tells, else up to its root."""
    levels: list[Parents] = []
    while len(digests) > 1 or size > FANOUT**height and len(levels) < height:
        levels.append(parents_of(digests))
        digests = levels[-1].digests
    return levels


def resume(digests: np.ndarray, slots: np.ndarray, sizes: np.ndarray, children: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Parents' digests after the children in ``slots`` were replaced by ``digests``."""
    states = absorb(before, as_text(digests))
    for slot in range(1, FANOUT):
        right = np.flatnonzero((slots < slot) & (slot < sizes))
        states[right] = absorb(states[right], as_text(children[right, slot]))
    return finish(states, sizes)


def _digests(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=">u4").reshape(-1, 8).astype(np.uint32)


def _binary(digests: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(digests).astype(">u4")]


def _climb(nodes: pa.Table, with_steps: bool, height: int) -> pa.Table:
    """The top of one block, on the row of its first node, and every node's steps up to it."""
    nodes = nodes.sort_by("at")
    digests = _digests(nodes["digest"])
    levels = levels_above(digests, nodes["n"][0].as_py(), height)
    top = levels[-1].digests if levels else digests
    steps: list[list[dict]] = [[] for _ in range(len(digests) if with_steps else 0)]
    for row, found in enumerate(steps):
        at = row
        for level in levels:
            at, slot = divmod(at, FANOUT)
            run = b"".join(_binary(level.children[at, : level.sizes[at]]))
            found.append({"slot": slot, "run": run, "before": level.before[at, slot].astype(">u4").tobytes()})
    if not with_steps:
        nodes = nodes.slice(0, 1)
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.binary()), ("before", pa.binary())]))
    return nodes.select(["tree", "at", "n"]).append_column("steps", pa.array(steps or [[]], kind)).append_column(
        "top", pa.array(_binary(top) + [None] * (nodes.num_rows - 1), pa.binary()))


def _climbed(nodes: DataFrame, with_steps: bool, height: int) -> DataFrame:
    tree = nodes.schema["tree"].dataType.simpleString()
    return stored(nodes.groupBy("tree", F.expr(f"at div {FANOUT**height}")).applyInArrow(
        lambda block: _climb(block, with_steps, height), f"tree {tree}, at long, n long, steps {_STEPS}, top binary"), "manifest-nodes")


def _tops(climbed: DataFrame, height: int) -> DataFrame:
    block = FANOUT**height
    return climbed.where("top is not null").select(
        "tree", F.expr(f"at div {block}").alias("at"), F.expr(f"(n + {block - 1}) div {block}").alias("n"), F.col("top").alias("digest"))


def _trees(nodes: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """(``tree``, ``root``), and for every node (``tree``, ``at``, ``steps``), its steps up to the root."""
    tiers = []
    while not tiers or not nodes.where("n > 1").isEmpty():
        tiers.append(_climbed(nodes, True, height))
        nodes = _tops(tiers[-1], height)
    paths = tiers.pop().select("tree", "at", "steps")
    for tier in reversed(tiers):
        above = paths.select(F.col("tree").alias("of"), F.col("at").alias("block"), F.col("steps").alias("more"))
        paths = tier.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.expr(f"at div {FANOUT**height}") == F.col("block"))).select(
            "tree", "at", F.concat("steps", "more").alias("steps"))
    return nodes.select("tree", F.col("digest").alias("root")), paths


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, each row's place in its ``tree`` by ``order``, and the tree's size ``n``. Rows are
    sorted over all tasks and counted per task, so no tree is numbered in one task."""
    keys = [F.col(c).asc_nulls_first() for c in ["tree", *order]]
    lined = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("line", F.monotonically_increasing_id()), "manifest-rows")
    parts = lined.groupBy(F.col("tree").alias("of"), F.shiftright("line", 33).alias("part")).agg(
        F.min("line").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("of")
    parts = parts.withColumn("before", F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).withColumn("n", F.sum("rows").over(tree))
    return lined.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.shiftright("line", 33) == F.col("part"))).withColumn(
        "at", F.col("line") - F.col("first") + F.col("before")).select(*rows.columns, "at", "n")


def _fold(leaves: pa.Table, path: pa.Table, height: int) -> pa.Table:
    """Every leaf of one block with its proof and the root that its ``changed`` digest leads to."""
    leaves = leaves.sort_by("at")
    given, folded = _digests(leaves["digest"]), _digests(leaves["changed"])
    proof, hashed = np.tile(_START, (len(given), 1)), np.zeros(len(given), dtype=np.int64)
    at = np.arange(len(given))

    def rise(slots: np.ndarray, sizes: np.ndarray, children: np.ndarray, before: np.ndarray) -> np.ndarray:
        for slot in range(FANOUT):
            others = np.flatnonzero((slots != slot) & (slot < sizes))
            proof[others] = absorb(proof[others], as_text(children[others, slot]))
            hashed[others] += 1
        return resume(folded, slots, sizes, children, before)

    for level in levels_above(given, leaves["n"][0].as_py(), height):
        at, slots = at // FANOUT, at % FANOUT
        folded = rise(slots, level.sizes[at], level.children[at], level.before[at, slots])
    for step in path["steps"][0].as_py():
        run = np.zeros((FANOUT, 8), dtype=np.uint32)
        size = len(step["run"]) // 32
        run[:size] = _digests(pa.array([step["run"]]))
        every = np.ones(len(given), dtype=np.int64)
        folded = rise(every * step["slot"], every * size, np.broadcast_to(run, (len(given), FANOUT, 8)),
                      np.broadcast_to(_digests(pa.array([step["before"]])), (len(given), 8)))
    root = _digests(path["root"])
    columns = {"leaf": given, "subroot": np.tile(_digests(path["subroot"]), (len(given), 1)), "root": np.tile(root, (len(given), 1)),
               "proof_sha256": finish(proof, hashed), "folded_root": folded}
    found = leaves.select(["doc_id"])
    for name, digests in columns.items():
        found = found.append_column(name, pa.array([row.hex() for row in _binary(digests)]))
    return found.append_column("verified", pa.array((folded == root).all(axis=1)))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' values in turn: ``-`` for a null, else the length in UTF-8 bytes, a
    colon and the value as text."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v), F.lit(":"), v)) for v in values]), 256)


def verify_documents(leaves: DataFrame, height: int = LEVELS) -> DataFrame:
    """Build the tree over (``doc_id``, ``source``, ``leaf``) and check every document's present digest,
    ``changed``, against its root. Both digests are hexadecimal.

    Returns per row ``doc_id``, ``leaf``, ``subroot`` (its source's root), ``root``, ``proof_sha256`` (hash
    of all siblings on the way up, left to right), ``folded_root`` (the root that ``changed`` leads to)
    and ``verified``, whether that is the true one. Leaves are in order of ``doc_id``, null first, and
    rows that repeat an id in order of their digests; sources are in order of their bytes, null first.
    A single leaf is its source's root, and a single source's root is the dataset's. No rows give none.
    ``height`` is the number of levels hashed in one task; results don't depend on it.
    """
    # hashed once, then sorted
    given = stored(leaves.select(F.col("source").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                                 F.unhex("leaf").alias("digest"), F.unhex("changed").alias("changed")), "manifest-digests")
    rows = stored(placed(given, ["doc_id", "digest", "changed"]), "manifest-leaves")
    subroots, inside = _trees(_tops(_climbed(rows, False, height), height), height)
    ranked = stored(placed(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest")), ["source"]),
                    "manifest-sources")
    root, between = _trees(ranked, height)
    sources = ranked.join(between.select("at", F.col("steps").alias("more")), "at").crossJoin(F.broadcast(root.select("root"))).select(
        "source", F.col("digest").alias("subroot"), "more", "root")
    paths = inside.join(sources, F.col("tree").eqNullSafe(F.col("source"))).select(
        "tree", F.col("at").alias("block"), F.concat("steps", "more").alias("steps"), "subroot", "root")
    blocks = rows.withColumn("block", F.expr(f"at div {FANOUT**height}")).groupBy("tree", "block")
    return blocks.cogroup(paths.groupBy("tree", "block")).applyInArrow(
        lambda block, path: _fold(block, path, height),
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
