"""One text of each group of near copies that share a label, with DataFrame operations only.

Texts are linked as in ``near_duplicates``: signatures of minima pick the pairs whose sets of
word runs are compared in full. Every text is compared with the most typical one of its lists
first, which joins most copies at a cost in proportion to their number. Only texts still apart
from that one are then compared with all others of the list, in blocks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.llm.components import connected_components
from kinderlens.llm.near_duplicates import COORDINATES, candidate_lists, in_blocks, min_matches, remaining_comparisons
from kinderlens.llm.storage import stored

_EQUAL = " + ".join(f"int(x.signature[{at}] = y.signature[{at}])" for at in range(COORDINATES))


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(``doc_id``, ``shingles``): hashes of the distinct runs of ``words`` words, with A-Z lower-cased. A text
    with fewer words is one run."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    split = docs.select("doc_id", F.regexp_extract_all(lowered, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"))
    return split.select("doc_id", F.expr(f"""array_distinct(if(size(words) = 0, cast(array() as array<bigint>),
        transform(sequence(1, greatest(size(words) - {words - 1}, 1)), at -> xxhash64(slice(words, at, {words})))))""").alias("shingles"))


def _labelled(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` with ``rep``, a number for each row, and the signature of its text. Values of different labels never meet."""
    minima = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")).groupBy("doc_id", "n").agg(
        *[F.min(F.xxhash64("shingle", F.lit(at))).alias(f"m{at}") for at in range(COORDINATES)])
    own = [F.pmod(F.xxhash64(f"m{at}", "label"), F.lit(1 << 31)).cast("int") for at in range(COORDINATES)]
    return labels.join(minima, "doc_id").select(
        "label", "doc_id", F.xxhash64("label", "doc_id").alias("rep"), (F.col("n") * 8).alias("n_bytes"), F.array(*own).alias("signature"))


def _similar(percent: int) -> str:
    """Whether the sets of x and y have 100 * intersection >= ``percent`` * union; sizes alone rule out many."""
    x, y = "bigint(size(x.shingles))", "bigint(size(y.shingles))"
    return (f"100 * least({x}, {y}) >= {percent} * greatest({x}, {y})"
            f" and {100 + percent} * size(array_intersect(x.shingles, y.shingles)) >= {percent} * ({x} + {y})")


def _links_with_typical(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, matches: int) -> DataFrame:
    """(``src``, ``dst``) of members that are linked with the typical one of a list."""
    x, y = classes.alias("x"), classes.alias("y")
    pairs = members.where("rep <> typical").select("rep", "typical").distinct().alias("p")
    near = stored(pairs.join(x, F.expr("p.rep = x.rep")).join(y, F.expr("p.typical = y.rep")).where(f"{_EQUAL} >= {matches}").select(
        F.col("x.rep").alias("src"), F.col("y.rep").alias("dst"), F.col("x.doc_id").alias("of_src"), F.col("y.doc_id").alias("of_dst")), "near-typical")
    return near.join(sets.alias("x").hint("merge"), F.expr("of_src = x.doc_id")).join(
        sets.alias("y").hint("merge"), F.expr("of_dst = y.doc_id")).where(_similar(percent)).select("src", "dst")


def _links_in_blocks(compared: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, matches: int) -> DataFrame:
    """(``src``, ``dst``) of components that a link joins, from the rows of ``remaining_comparisons``."""
    signed = compared.join(classes.select("rep", "signature"), "rep")
    apart = f"x.component <> y.component and {_EQUAL} >= {matches}"
    matched = signed.alias("x").join(signed.alias("y").hint("merge"), F.expr(f"x.key = y.key and x.a = y.a and x.b = y.b and {apart}"), "left_semi")
    # sets are read for texts that match another one, and once for lists with the same ones
    groups = stored(matched.groupBy("key", "a", "b").agg(F.sort_array(F.collect_set(F.struct("rep", "component"))).alias("members")).select(
        F.xxhash64("members").alias("group"), F.explode("members").alias("m")).distinct().select("group", "m.*"), "matches")
    full = groups.join(classes.select("rep", "doc_id", "signature"), "rep").join(sets, "doc_id").select("group", "component", "signature", "shingles")
    return full.alias("x").join(full.alias("y").hint("merge"), F.expr(f"x.group = y.group and {apart} and x.component < y.component and {_similar(percent)}")).select(
        F.col("x.component").alias("src"), F.col("y.component").alias("dst")).distinct()


def distinct_texts(docs: DataFrame, labels: DataFrame, percent: int, shingle_words: int, miss: float = 0.001) -> DataFrame:
    """(``label``, ``doc_id``) of ``labels``, with one document only of each group of near duplicates that have the same label.

    ``docs`` holds every ``doc_id`` once, with its ``text``; ``labels`` every pair once. Documents are linked when
    100 * intersection >= ``percent`` * union of their sets of runs of ``shingle_words`` words, but only over documents
    with that label. A pair at the threshold is missed with a chance of ``miss`` at most; less would compare all
    documents that share a notice or footer. Texts without words link with nothing.
    """
    matches = min_matches(percent, miss=miss)
    sets = stored(_shingle_sets(docs, shingle_words), "shingles")
    classes = stored(_labelled(sets, labels), "labelled")
    members = stored(in_blocks(candidate_lists(classes, matches)), "members")
    found = connected_components(_links_with_typical(members, classes, sets, percent, matches))
    links = _links_in_blocks(remaining_comparisons(members, found, within=True), classes, sets, percent, matches)
    found = connected_components(links.unionByName(found.select(F.col("vertex").alias("src"), F.col("component").alias("dst"))))
    copies = found.where("vertex <> component").select("vertex")
    return labels.join(copies, F.xxhash64("label", "doc_id") == F.col("vertex"), "left_anti").select("label", "doc_id")
