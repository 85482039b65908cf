"""Document quality by weak supervision.

Simple rules look at a text's statistics and vote *good*, vote *bad* or
abstain. Nobody says which rules to trust: expectation-maximisation estimates,
from how the rules agree over the whole corpus, how accurate each one is on
good and on bad texts, and gives every text the probability that it is good.

A text's votes are one of at most 3^rules patterns, so the estimation runs on
the corpus-wide count of each pattern, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.llm import texts

SYMBOLS = b"#*$%&|<>"

# Everyday words of English, German, French and Spanish; running text is full of them.
COMMON_WORDS = """the of and to in is for that with as are this der die das und ist von den ein eine zu mit dem
le la les de des et un une est que qui du pour dans el los las en y por con del para"""

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_common_words",
              "n_capitals", "n_letters", "n_exclamations")

# (name, votes bad when, votes good when); a rule abstains when neither holds. Rules without a
# good case only speak up against a text.
RULES = (
    ("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    ("capitals", "n_capitals > 0.3 * n_letters", "false"),
    ("exclamations", "n_exclamations > 0.1 * n_words", "false"),
    ("repeated_phrases", "n_repeat_words > 0.15 * n_words", "false"),
    ("repeated_lines", "n_dup_lines > 0.3 * n_lines", "false"),
    ("common_words", "n_common_words < 0.02 * n_words", "n_common_words > 0.1 * n_words"),
    ("word_length", "word_chars not between 2.5 * n_words and 12 * n_words", "false"),
)


def _repeated_words(hashes: np.ndarray, words: texts.Words) -> np.ndarray:
    """Per text, the number of words inside 5-word windows that the text holds at least twice."""
    windows, at, bounds = words.shingles(hashes)
    cover = np.zeros(len(hashes) + texts.SHINGLE_WORDS + 1, dtype=np.int64)
    total = len(words.first) - 1
    for low in range(0, total, 1 << 16):
        part = slice(bounds[low], bounds[min(low + (1 << 16), total)])
        owner = np.repeat(np.arange(len(np.diff(bounds[low : low + (1 << 16) + 1])), dtype=np.uint64), np.diff(bounds[low : low + (1 << 16) + 1]))
        keys = (owner << np.uint64(48)) | (windows[part] >> np.uint64(16))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        begins = at[part][again]
        np.add.at(cover, begins, 1)
        np.add.at(cover, begins + texts.SHINGLE_WORDS, -1)
    inside = (np.cumsum(cover)[: len(hashes)] > 0).astype(np.int64)
    return texts.per_text(np.add, inside, words.first)


def _lines(words: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines that hold a word and how many of them equal an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.bounds[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    stop = np.minimum(np.append(start[1:], len(words.data)), len(words.data))
    ends_with_break = words.data[stop - 1] == 10 if len(stop) else np.zeros(0, dtype=bool)
    filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    start, stop = start[filled], (stop - ends_with_break)[filled]
    owner = np.searchsorted(start, words.bounds)
    _, distinct = texts.distinct_per_text(texts.spans_hash(words.data, start, stop), owner)
    return np.diff(owner), np.diff(owner) - np.diff(distinct)


def _statistics(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    listed = [w.encode() for w in COMMON_WORDS.split()]
    common = texts.split_words(np.frombuffer(b" ".join(listed), np.uint8), np.array([0, len(b" ".join(listed))])).hashes()
    symbol, first_bytes = np.zeros(256, dtype=bool), np.ones(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    first_bytes[0x80:0xC0] = False
    first_bytes[list(texts.BLANKS)] = False
    for batch in texts.chunks(batches):
        words = texts.split_words(*texts.text_bytes(batch.column("text")))
        hashes = words.hashes()
        over = lambda flags: texts.per_text(np.add, flags.astype(np.int64), words.bounds)
        capitals = (words.data >= 65) & (words.data <= 90)
        lines, repeated_lines = _lines(words)
        found = {
            "n_words": words.counts,
            "word_chars": over(first_bytes[words.data]),
            "n_symbols": over(symbol[words.data]),
            "n_dup_lines": repeated_lines,
            "n_repeat_words": _repeated_words(hashes, words),
            "n_lines": lines,
            "n_common_words": texts.per_text(np.add, np.isin(hashes, common).astype(np.int64), words.first),
            "n_capitals": over(capitals),
            "n_letters": over(capitals | ((words.data >= 97) & (words.data <= 122))),
            "n_exclamations": over(words.data == 33),
        }
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(found[n].astype(np.int64)) for n in STATISTICS)], names=["row", *STATISTICS])


def text_statistics(docs: DataFrame, carry: list[str]) -> DataFrame:
    """``STATISTICS`` of every whole ``text``, with the columns ``carry`` packed into the struct ``row``,
    where their names cannot clash."""
    row = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(0).alias("none"))
    given = docs.select(row.alias("row"), F.col("text").cast("string").alias("text"))
    schema = given.select("row", *[F.lit(0).cast("long").alias(n) for n in STATISTICS]).schema
    return given.mapInArrow(partial(_statistics, names=list(STATISTICS)), schema)


def with_votes(statistics: DataFrame) -> DataFrame:
    """Adds ``votes``: one character per rule, ``-`` bad, ``+`` good, ``.`` abstained."""
    return statistics.withColumn("votes", F.concat(*[
        F.when(F.col("n_words") == 0, F.lit(".")).when(F.expr(bad), F.lit("-")).when(F.expr(good), F.lit("+")).otherwise(F.lit("."))
        for _, bad, good in RULES]))


def estimate_quality(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Expectation-maximisation over vote patterns and their counts: the probability of *good* for each.

    For good and for bad texts apart, every rule has a chance to vote good, vote bad or abstain. The
    start takes each text at its votes' word; counts are smoothed by one text of each kind, so a rule
    that never votes, or always alike, does no harm.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    weight = np.array([patterns[n] for n in names], dtype=float)
    vote = np.array([[[c == v for v in "-.+"] for c in n] for n in names], dtype=float)
    against, in_favour = vote[:, :, 0].sum(1), vote[:, :, 2].sum(1)
    good = (in_favour + 1) / (in_favour + 3 * against + 1.25)
    for _ in range(rounds):
        shares = []
        for of_class in (weight * good, weight * (1 - good)):
            chance = (np.einsum("n,nrv->rv", of_class, vote) + 1) / (of_class.sum() + 3)
            shares.append(np.log(of_class.sum() + 1) + np.einsum("nrv,rv->n", vote, np.log(chance)))
        before, good = good, 1 / (1 + np.exp(np.clip(shares[1] - shares[0], -700, 700)))
        if np.abs(good - before).max() < 1e-9:
            break
    return dict(zip(names, good.tolist()))


def assess_quality(docs: DataFrame, carry: list[str], min_words: int = 10, max_repeated_percent: int = 20,
                   min_quality: float = 0.5) -> DataFrame:
    """Judge every document: ``row`` (the columns ``carry``), the statistics, ``base_failed``, ``votes``,
    ``quality`` (probability that the text is good) and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or more than ``max_repeated_percent``
    per cent of their words in repeated 5-word windows; they are never kept. Null, empty and blank texts
    have no words and fail. Every input row is returned once.
    """
    counted = with_votes(text_statistics(docs, [])).groupBy("votes").count().collect()  # at most 3^rules rows
    model = estimate_quality({r["votes"]: r["count"] for r in counted})
    learned = docs.sparkSession.createDataFrame(list(model.items()), "votes string, quality double")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (with_votes(text_statistics(docs, carry)).join(F.broadcast(learned), "votes", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("quality", F.lit(0.0)) >= min_quality)))
