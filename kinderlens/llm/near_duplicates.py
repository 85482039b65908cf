"""Near-duplicate documents: an inverted join on MinHash signature coordinates.

1. Every text becomes its set of distinct 5-word shingles and a signature of 32
   minima. Texts with equal sets are one class, so exact copies cost one row.
2. Each class is posted under its (coordinate, value) pairs. Classes above the
   similarity threshold agree in at least ``min_matches`` coordinates (all but
   one such pair in a million does), so a class that shares fewer values with
   anyone is dropped, and the rest are posted only under their rarest values:
   two classes with that many matches always meet within these prefixes. The
   common values, such as those of widely repeated passages, are skipped.
3. Within a posting list, the equal coordinates of every two signatures are counted.
   Texts are fetched only for classes that reach ``min_matches`` with another one,
   and their full shingle sets decide.
4. Long lists are cut into blocks. Each block is first compared with itself and with
   the list's most typical member, which joins most copies of one text at a cost in
   proportion to their number. Only members still apart from that one are then
   compared with all other blocks, so no link is lost.
5. Links are joined into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinderlens.llm import texts
from kinderlens.llm.components import connected_components
from kinderlens.llm.storage import stored

COORDINATES = 32
BLOCK_BYTES = 1_000_000
BLOCK_TEXTS = 1000
_MISS = 1e-6


def min_matches(percent: int, coordinates: int = COORDINATES, miss: float = _MISS) -> int:
    """Most coordinates that a pair at the threshold reaches but for a chance of ``miss``, one in a million."""
    p, missed = percent / 100, 0.0
    for k in range(coordinates + 1):
        missed += math.comb(coordinates, k) * p**k * (1 - p) ** (coordinates - k)
        if missed > miss:
            return max(1, k)
    return coordinates


def _shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    split = texts.split_words(*texts.text_bytes(column), lower=True)
    hashes, _, bounds = split.shingles(split.hashes(), words)
    return texts.distinct_per_text(hashes, bounds)


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 62, COORDINATES, dtype=np.uint64)
    for batch in texts.chunks(batches):
        values, bounds = _shingles(batch.column("text"), words)
        mixed = texts.mix(values)
        minima = [texts.per_text(np.minimum, mixed * a + b, bounds) >> np.uint64(33) for a, b in zip(factors, shifts)]
        signature = np.stack(minima, axis=1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            batch.column("text_hash"),
            pa.array(np.diff(bounds)),
            pa.array(texts.per_text(np.add, mixed, bounds).view(np.int64)),
            pa.array(texts.per_text(np.bitwise_xor, texts.mix(mixed), bounds).view(np.int64)),
            _byte_lengths(batch.column("text")),
            pa.ListArray.from_arrays(np.arange(len(signature) + 1, dtype=np.int32) * COORDINATES, signature.ravel()),
        ], names=["doc_id", "text_hash", "n_shingles", "set_sum", "set_xor", "n_bytes", "signature"])


def _byte_lengths(column: pa.Array) -> pa.Array:
    return pa.array(np.diff(texts.text_bytes(column)[1]))


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row of its connected component."""
    first = np.full(len(linked), -1)
    for at in range(len(linked)):
        if first[at] < 0:
            reached = np.array([at])
            while len(reached):
                first[reached] = at
                reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def _similar(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Which texts have 100 * intersection >= percent * union, as a matrix. Only values found in
    several texts can meet; their incidence matrix times itself counts the intersections."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column = (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[shared][order]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        incidence = np.zeros((len(sizes), width), dtype=np.float32)
        incidence[owner[a:b], column[a:b] - low] = 1
        common += incidence @ incidence.T
    both = sizes[:, None] + sizes[None, :] - common
    return (100 * common.astype(np.float64) >= percent * both) & (common > 0)


def _match(batches: Iterator[pa.RecordBatch], matches: int) -> Iterator[pa.RecordBatch]:
    """Rows hold the signatures of one comparison each; returns the groups of members that are connected
    by pairs with enough equal coordinates, leaving out pairs that are known to belong together."""
    for batch in batches:
        groups = []
        for row in range(batch.num_rows):
            members = batch.column("members").slice(row, 1).flatten()
            ids = members.field("rep").to_numpy(zero_copy_only=False)
            known = members.field("component").to_numpy(zero_copy_only=False)
            signatures = members.field("signature").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), COORDINATES)
            equal = np.zeros((len(ids), len(ids)), dtype=np.uint8)
            for values in signatures.T:
                equal += values[:, None] == values[None, :]
            first = spanning_links((equal >= matches) & (known[:, None] != known[None, :]))
            order = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[order])) + 1
            groups += [np.unique(ids[part]) for part in np.split(order, cuts) if len(part) > 1]
        yield pa.RecordBatch.from_arrays([pa.array(groups, pa.list_(pa.int64()))], names=["reps"])


def _link(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows hold the texts of one block comparison each; returns the links found."""
    for batch in batches:
        for row in range(batch.num_rows):
            members = batch.column("members").slice(row, 1).flatten()
            ids = members.field("doc_id").to_numpy(zero_copy_only=False)
            values, bounds = _shingles(members.field("text"), words)
            first = spanning_links(_similar(values, bounds, percent))
            out = first != np.arange(len(first))
            if out.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[out]), pa.array(ids[first[out]])], names=["src", "dst"])


def candidate_lists(classes: DataFrame, matches: int) -> DataFrame:
    """(``rep``, ``n_bytes``, ``key``, ``members``, ``bytes``, ``typical``) of classes posted under their rarest
    shared coordinate values, lists with the same members once only. ``typical`` is the member whose
    values are the most common ones."""
    posts = classes.select("rep", "n_bytes", F.posexplode("signature").alias("at", "value")).select(
        "rep", "n_bytes", (F.col("at").cast("long") * (1 << 32) + F.col("value")).alias("key"))
    shared = posts.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    per_class = posts.join(shared, "key").groupBy("rep", "n_bytes").agg(
        F.sum("holders").alias("common"),
        F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("values")).where(F.size("values") >= matches)
    # the values that nobody shares are the rarest ones and use up their part of the prefix
    posted = stored(per_class.select("rep", "n_bytes", "common", F.explode(F.expr(
        f"slice(values, 1, size(values) - {matches - 1})")).alias("v")).select("rep", "n_bytes", "common", "v.key"), "posts")
    lists = posted.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.sum("n_bytes").alias("bytes"), F.max(F.struct("common", "rep")).alias("t"),
        F.bit_xor(F.xxhash64("rep")).alias("x"),
        F.sum(F.pmod(F.xxhash64("rep", F.lit(1)), F.lit(1 << 32))).alias("s")).where("members > 1")
    lists = lists.groupBy("members", "x", "s").agg(
        F.min(F.struct("key", "bytes", F.col("t.rep").alias("typical"))).alias("l")).select("members", "l.*")
    return posted.drop("common").join(stored(lists, "lists"), "key")


def _blocks(size: str, count: str) -> Column:
    return F.greatest(F.ceil(F.col(size) / BLOCK_BYTES), F.ceil(F.col(count) / BLOCK_TEXTS)).cast("int")


def in_blocks(members: DataFrame) -> DataFrame:
    """Adds ``blocks``, the number of blocks that a member's list is cut into."""
    return members.withColumn("blocks", _blocks("bytes", "members"))


def _spread(salt: int, blocks: str) -> Column:
    return F.pmod(F.xxhash64("rep", F.lit(salt)), F.col(blocks)).cast("int")


def matching_groups(compared: DataFrame, classes: DataFrame, matches: int) -> DataFrame:
    """(``group``, ``rep``) of classes that reach ``matches`` equal coordinates with another one among the
    ``compared`` (``key``, ``a``, ``b``, ``rep``, ``component``) rows of the same key, a and b."""
    members = compared.join(classes.select("rep", "signature"), "rep").groupBy("key", "a", "b").agg(
        F.collect_list(F.struct("rep", "component", "signature")).alias("members")).select("members")
    groups = members.mapInArrow(partial(_match, matches=matches), "reps array<long>")
    # pairs that meet in several lists are fetched once
    return stored(groups.select(F.xxhash64("reps").alias("group"), F.explode("reps").alias("rep")).distinct(), "matches")


def first_comparisons(members: DataFrame) -> DataFrame:
    """Every block of a list with itself and the list's typical member."""
    own = members.select("key", _spread(7, "blocks").alias("a"), "rep")
    typical = members.where("blocks > 1 and rep = typical").select("key", F.explode(F.expr("sequence(0, blocks - 1)")).alias("a"), "rep")
    return own.unionByName(typical).distinct().select("key", "a", F.lit(0).alias("b"), "rep", F.col("rep").alias("component"))


def remaining_comparisons(members: DataFrame, found: DataFrame, within: bool = False) -> DataFrame:
    """Members that are not yet connected with the typical one of their list, in blocks of their own, with each
    other and with all blocks of the rest; also ``within`` their own block if that was not compared before."""
    placed = stored(members.join(found, F.col("rep") == found["vertex"], "left").select(
        "key", "rep", "typical", "n_bytes", "blocks", F.coalesce("component", "rep").alias("component")), "placed")
    centre = placed.where("rep = typical").select("key", F.col("component").alias("centre")).distinct()
    apart = stored(placed.join(centre, "key").withColumn("apart", F.col("component") != F.col("centre")), "apart")
    sizes = apart.where("apart").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("size"))
    sizes = stored(sizes.select("key", _blocks("size", "n").alias("own_blocks")), "sizes")
    block = F.when(F.col("apart"), _spread(8, "own_blocks")).otherwise(F.col("own_blocks") + _spread(7, "blocks"))
    others = F.expr(f"filter(sequence(0, own_blocks - 1 + if(apart, blocks, 0)), other -> {within} or other <> block)")
    return apart.join(sizes, "key").withColumn("block", block).withColumn("other", F.explode(others)).select(
        "key", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "rep", "component")


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stored(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        partial(_sketch, words=shingle_words),
        "doc_id long, text_hash long, n_shingles long, set_sum long, set_xor long, n_bytes long, signature array<int>"), "sketches")


def linked_classes(classes: DataFrame, docs: DataFrame, percent: int, shingle_words: int, matches: int) -> DataFrame:
    """(``vertex``, ``component``) of the ``classes`` (``rep``, ``n_bytes``, ``signature``) that are linked with another
    one. The ``rep`` is the ``doc_id`` of one of its texts in ``docs``."""
    members = stored(in_blocks(candidate_lists(classes, matches)), "members")

    def confirmed(groups: DataFrame) -> DataFrame:
        fetched = groups.join(docs, groups["rep"] == docs["doc_id"]).groupBy("group").agg(F.collect_list(F.struct("doc_id", "text")).alias("members")).select("members")
        return stored(fetched.mapInArrow(partial(_link, words=shingle_words, percent=percent), "src long, dst long"), "confirmed")

    # the matches grow with the documents, so they are not for broadcasting
    links = confirmed(matching_groups(first_comparisons(members), classes, matches).hint("merge"))
    found = connected_components(links)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = confirmed(matching_groups(remaining_comparisons(large, found), classes, matches))
        found = connected_components(links.unionByName(found.select(F.col("vertex").alias("src"), F.col("component").alias("dst"))))
    return found


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = texts.SHINGLE_WORDS) -> DataFrame:
    """Groups of near-duplicate documents: (``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_hash``).

    Two documents are linked when 100 * intersection >= ``percent`` * union of their sets of distinct
    shingles, with A-Z lower-cased; a text with fewer words than a shingle is one shingle.
    ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept`` marks that document.
    Null, empty and blank texts have no shingles and link with nothing. Rows with a null ``doc_id`` are
    kept and stand for no one else. Every input row is returned once; rows that repeat an id are judged
    by their own text, which ``text_hash`` (Spark's ``xxhash64``) tells apart. Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = _sketches(docs, shingle_words)
    a_set = ["n_shingles", "set_sum", "set_xor"]
    classes = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(a_set).agg(
        F.min(F.struct("doc_id", "n_bytes", "signature")).alias("m")).select(
        *a_set, F.col("m.doc_id").alias("rep"), "m.n_bytes", "m.signature"), "classes")
    found = linked_classes(classes, docs, percent, shingle_words, min_matches(percent))
    named = classes.select(*a_set, "rep").join(found, F.col("rep") == found["vertex"], "left").select(
        *a_set, F.coalesce("component", "rep").alias("group"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return sketches.select("doc_id", "text_hash", *a_set).join(named, a_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")
