"""Toxicity of texts that may be disguised.

Words such as ``m0r0n``, ``i d i o t`` or ``clooown`` are taken for the output of
a noisy channel. Each disguised stretch becomes a lattice of what its
characters may stand for (a look-alike letter, a repetition or a separator to
drop), and the Viterbi path under a character model of the whole corpus is the
restored word. A stretch with no such character has one path, itself.

Restored texts are scored by a lexicon of word stems that the labelled texts
show to be toxic. It is found by sequential covering: the purest stems in the
most toxic texts first, then those that explain what is left. Words that merely
appear in a toxic text explain little further and stay out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.llm import texts
from kinderlens.llm.storage import stored

# What a character may stand for in a disguised word.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = " .-_*"
STEM_SIZES = (4, 5, 6, 7, 8)
MAX_LABELLED = 40_000

_SIGN = r"(?:[^\W_]|[@$!|+])"  # a letter, or what may stand for one
_SPELLED = rf"(?<![^\W_]){_SIGN}(?:[.\-_*]{_SIGN})+(?![^\W_])"
_PIECE = re.compile(rf"{_SPELLED}|{_SIGN}{{3,}}")
_APART = re.compile(r"[^\w@$!|+ .*-]+")  # punctuation that disguises nothing
_REPEATED = re.compile(r"(.)\1{3,}", re.DOTALL)

_KINDS = 30  # blank, a-z, other letters, digits, other characters
_KIND = np.full(256, 29, dtype=np.int64)
_KIND[list(texts.BLANKS)] = 0
_KIND[97:123] = np.arange(1, 27)
_KIND[65:91] = np.arange(1, 27)
_KIND[0x80:] = 27
_KIND[48:58] = 28
_LETTER = (_KIND > 0) & (_KIND < 28)
_LEET = np.zeros(256, dtype=bool)
_LEET[[ord(c) for c in LOOK_ALIKES]] = True
_BETWEEN = np.zeros(256, dtype=bool)
_BETWEEN[[ord(c) for c in SEPARATORS.strip()]] = True
_HELD_STEMS = 1_000_000
_U = np.uint64


@dataclass
class ToxicityModel:
    """``characters`` holds the costs of character triples; ``stems`` sorted stem hashes with the
    ``purity`` of each; ``rest`` is the share of toxic texts among those without a stem."""

    characters: np.ndarray
    stems: np.ndarray
    purity: np.ndarray
    rest: float


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_KINDS**3, dtype=np.int64)
    for batch in texts.chunks(batches):
        kinds = _KIND[texts.text_bytes(batch.column("text"))[0]]
        total += np.bincount((kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])


def character_costs(docs: DataFrame) -> np.ndarray:
    """-log P(third | first two) for kinds of characters, counted over all texts (30^3 sums)."""
    counts = np.full(_KINDS**3, 0.1)
    for row in docs.select("text").mapInArrow(_triples, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(_KINDS, _KINDS, _KINDS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, costs: np.ndarray) -> str:
    """The most likely word behind a disguised one: Viterbi over the last two characters written.
    Longer repetitions count as three; time and memory grow with the length of the word."""
    word = _REPEATED.sub(r"\1\1\1", word.lower())
    # by state: cost, and what was written as (all before, last character)
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for char in word:
        choices = [(char, 2.0 if char in LOOK_ALIKES else 0.0)] + [(c, 0.5) for c in LOOK_ALIKES.get(char, "")]
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}

        def offer(state: tuple[int, int], cost: float, written: tuple | None) -> None:
            if state not in after or cost < after[state][0]:
                after[state] = cost, written

        for (a, b), (cost, written) in paths.items():
            if char in SEPARATORS:
                offer((a, b), cost + 0.5, written)
            elif written and any(written[1] == c for c, _ in choices):
                offer((a, b), cost + 1.0, written)  # one more of the last character
            for c, channel in choices:
                kind = int(_KIND[ord(c)]) if ord(c) < 128 else 27
                offer((b, kind), cost + channel + costs[a, b, kind], (written, c))
        paths = after
    _, written = paths[min(paths, key=lambda state: (paths[state][0] + costs[*state, 0], state))]
    found = []
    while written:
        written, char = written
        found.append(char)
    return "".join(reversed(found))


def readings(stretch: str, costs: np.ndarray) -> str:
    """The restored words of a stretch of any length: of each part between punctuation that disguises
    nothing, and of the pieces between separators in it, as in an address."""
    parts = [part for part in _APART.split(stretch.lower()) if part]
    pieces = [piece for part in parts for piece in _PIECE.findall(part)]
    return " ".join(restore(part, costs) for part in dict.fromkeys(parts + pieces))


def _disguised(words: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) word of every stretch that needs decoding."""
    data = words.data
    letter = _LETTER[data]
    before, after = np.append(False, letter[:-1]), np.append(letter[1:], False)
    odd = _LEET[data] & after | (_KIND[data] == 28) & before
    if len(data) > 4:
        odd[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:]) & (data[:-2] < 0x80)
        odd[:-4] |= letter[:-4] & _BETWEEN[data[1:-3]] & letter[2:-2] & _BETWEEN[data[3:-1]] & letter[4:]
    through = np.concatenate([[0], np.cumsum(odd)])
    lettered = np.concatenate([[0], np.cumsum(letter)])
    size = words.end - words.start
    alone = np.flatnonzero((through[words.end] > through[words.start]) & (lettered[words.end] > lettered[words.start]))
    # four or more words of one character each are a word spelled out
    short = (size == 1) & (letter | _LEET[data])[words.start]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], short, [False]]).astype(np.int8)))
    first, last = edges[::2], edges[1::2] - 1
    last = np.minimum(last, words.first[np.searchsorted(words.first, first, side="right")] - 1)  # a run ends with its text
    long = last - first >= 3
    return np.concatenate([alone, first[long]]), np.concatenate([alone, last[long]])


def _stems(words: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, stem hash) of the beginnings of all words, punctuation around them left out, and of whole words.
    Three bits of a hash, the lowest that ``distinct_per_text`` keeps, tell how general the stem is: 0 for a
    whole word, more for shorter beginnings."""
    start, end = words.start.copy(), words.end.copy()
    plain = _LETTER | (_KIND == 28)
    for _ in range(3):
        start += (start < end) & ~plain[words.data[np.minimum(start, len(words.data) - 1)]] if len(start) else 0
        end -= (end > start) & ~plain[words.data[end - 1]] if len(end) else 0
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    owners, stems = [], []
    for salt, size in enumerate((*STEM_SIZES, None)):
        fits = np.flatnonzero(end - start >= (size or 3))
        stops = start[fits] + size if size else end[fits]
        hashes = texts.spans_hash(words.data, start[fits], stops) * _U(2 * salt + 1)
        stems.append(hashes & ~_U(7 << 16) | _U(len(STEM_SIZES) - salt << 16))
        owners.append(owner[fits])
    return np.concatenate(owners), np.concatenate(stems)


def restored_stems(column: pa.Array, costs: np.ndarray, known: dict[bytes, str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, stem hash) of all words as they stand and of all disguised words as restored."""
    words = texts.split_words(*texts.text_bytes(column), lower=True)
    owner, stems = _stems(words)
    first, last = _disguised(words)
    if not len(first):
        return owner, stems
    found = []
    for a, b in zip(words.start[first], words.end[last]):
        stretch = words.data[a:b].tobytes()
        if stretch not in known:
            known[stretch] = readings(stretch.decode(errors="replace"), costs)
        found.append(known[stretch])
    text = np.searchsorted(words.first, first, side="right") - 1
    again, more = _stems(texts.split_words(*texts.text_bytes(pa.array(found)), lower=True))
    return np.concatenate([owner, text[again]]), np.concatenate([stems, more])


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds three minima over a text's shingles, which near copies share."""
    for batch in texts.chunks(batches):
        words = texts.split_words(*texts.text_bytes(batch.column("text")), lower=True)
        shingles, _, at = words.shingles(words.hashes())
        marks = [pa.array(texts.per_text(np.minimum, shingles * _U(odd), at).view(np.int64)) for odd in (1, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), *marks, batch.column("text")], names=["toxic", "mark_1", "mark_2", "mark_3", "text"])


def _distinct_stems(batch: pa.RecordBatch, costs: np.ndarray, known: dict[bytes, str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct stems of each text, and their bounds per text."""
    owner, stems = restored_stems(batch.column("text"), costs, known)
    order = np.argsort(owner, kind="stable")
    return texts.distinct_per_text(stems[order], np.searchsorted(owner[order], np.arange(batch.num_rows + 1)))


def _stem_counts(batches: Iterator[pa.RecordBatch], costs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts, and toxic texts, of this task each stem occurs; summed up before the shuffle."""
    known: dict[bytes, str] = {}
    sums = np.zeros((3, 0), dtype=np.int64)

    def summed(parts: list[np.ndarray]) -> np.ndarray:
        stems, toxic, n = np.concatenate(parts, axis=1)
        order = np.argsort(stems)
        first = np.flatnonzero(np.diff(stems[order], prepend=-1))
        return np.stack([stems[order][first], *(np.add.reduceat(x[order], first) for x in (toxic, n))]) if len(first) else sums

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in sums], names=["stem", "toxic", "n"])

    for batch in texts.chunks(batches):
        values, bounds = _distinct_stems(batch, costs, known)
        toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(bounds))
        sums = summed([sums, np.stack([values.view(np.int64), toxic, np.ones_like(toxic)])])
        if sums.shape[1] > _HELD_STEMS:
            yield flush()
            sums = sums[:, :0]
    yield flush()


def _stem_lists(batches: Iterator[pa.RecordBatch], costs: np.ndarray) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, str] = {}
    for batch in texts.chunks(batches):
        values, bounds = _distinct_stems(batch, costs, known)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))], names=["text", "stems"])


def cover(found: DataFrame, min_texts: float) -> dict[int, float]:
    """The stems, with their purity, that explain the toxic texts in ``found`` (``text``, ``stem``, ``purity``).

    In every round each text votes for the stem in it that explains most texts, and stems with enough votes
    are taken. A text counts half as much with every stem that explains it, and of stems found in the same
    texts one is taken, of equally pure ones the shortest beginning, which other forms of the word share: the
    words that copies of one toxic text share add up to nothing, while a term seen in many different texts is
    always found. The stem that explains most gets all votes of its texts, so the rounds end when no stem
    is left that explains ``min_texts``.
    """
    alike = found.groupBy("stem", "purity").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("text")).alias("x"),
        F.sum(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 32))).alias("s"))
    single = alike.groupBy("n", "x", "s").agg(
        F.max(F.struct("purity", F.col("stem").bitwiseAND(7).alias("general"), "stem")).alias("best")).select("best.stem")
    left = found.join(single, "stem", "left_semi").withColumn("weight", F.lit(1.0))
    chosen: dict[int, float] = {}
    while True:
        explains = left.groupBy("stem").agg(F.sum("weight").alias("explains")).where(F.col("explains") >= min_texts)
        left = stored(left.join(explains, "stem"), "unexplained")
        votes = left.groupBy("text").agg(F.first("weight").alias("weight"), F.max(
            F.struct((F.col("explains") * F.col("purity")).alias("score"), "purity", "stem")).alias("best"))
        taken = votes.groupBy("best.stem", "best.purity").agg(F.sum("weight").alias("votes")).where(F.col("votes") >= min_texts).select("stem", "purity")
        taken = {r["stem"]: r["purity"] for r in taken.collect()}
        if not taken:
            return chosen
        chosen |= taken
        new = F.broadcast(left.sparkSession.createDataFrame([(s,) for s in taken], "stem long"))
        times = left.join(new, "stem", "left_semi").groupBy("text").agg(F.count(F.lit(1)).alias("times"))
        left = left.drop("explains").join(new, "stem", "left_anti").join(times, "text", "left").select(
            "text", "stem", "purity", (F.col("weight") * F.pow(F.lit(0.5), F.coalesce("times", F.lit(0)))).alias("weight"))


def draw_labels(labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """About ``max_labelled`` of the ``labels`` at most, drawn by the hash of their ``doc_id``. They are few
    enough to be sent to the texts, which then stay where they are."""
    share = min(1.0, max_labelled / max(labels.count(), 1))
    return F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * share)))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, min_texts: int = 2, min_purity: float = 0.9) -> ToxicityModel:
    """Learn character costs from all ``docs`` and toxic stems from ``labelled`` (``text``, ``toxic`` 0 or 1).

    Near copies among the labelled texts count once. Without labels every text scores low.
    """
    costs = character_costs(docs)
    sample = labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        _marks, "toxic int, mark_1 long, mark_2 long, mark_3 long, text string")
    sample = stored(sample.withColumn("id", F.monotonically_increasing_id()), "labelled")
    distinct = sample.drop("text")
    for mark in ("mark_1", "mark_2", "mark_3"):
        distinct = distinct.dropDuplicates([mark, "toxic"])
    distinct = stored(distinct.select("id", "toxic"), "distinct-labelled")
    sample = sample.select("id", "toxic", "text").join(distinct.select("id"), "id", "left_semi")
    counts = sample.mapInArrow(partial(_stem_counts, costs=costs), "stem long, toxic long, n long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where((F.col("toxic") >= min_texts) & (F.col("toxic") >= min_purity * F.col("n")))
    toxic_texts = sample.where("toxic = 1").mapInArrow(partial(_stem_lists, costs=costs), "text long, stems array<long>")
    pure = stored(counts.select("stem", ((F.col("toxic") + 0.5) / (F.col("n") + 1)).alias("purity")), "stems")
    found = stored(toxic_texts.select("text", F.explode("stems").alias("stem")).join(pure, "stem"), "toxic-stems")
    purity = cover(found, min_texts)
    chosen = sorted(purity)
    lexicon = docs.sparkSession.createDataFrame([(s,) for s in chosen], "stem long")
    explained = found.join(F.broadcast(lexicon), "stem", "left_semi").select("text").distinct().count()
    toxic, n = distinct.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    rest = (toxic - explained + 0.5) / (n - explained + 10)
    return ToxicityModel(costs, np.array(chosen, dtype=np.int64).view(_U), np.array([purity[s] for s in chosen]), min(0.29, rest))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, str] = {}
    for batch in texts.chunks(batches):
        owner, stems = restored_stems(batch.column("text"), model.characters, known)
        scores = np.full(batch.num_rows, model.rest)
        if len(model.stems):
            stems = stems >> _U(16)
            at = np.minimum(np.searchsorted(model.stems, stems), len(model.stems) - 1)
            hit = np.flatnonzero(model.stems[at] == stems)
            clean = np.ones(batch.num_rows)
            np.multiply.at(clean, owner[hit], 1 - model.purity[at[hit]])
            scores = 1 - (1 - model.rest) * clean
        if len(known) > 200_000:
            known.clear()
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], names=["row", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str]) -> DataFrame:
    """``row`` (the columns ``carry``) and ``score``, 0 to 1, of every whole ``text``: the chance that not
    all toxic stems found in it are innocent. Null and empty texts score as texts without such stems."""
    given = docs.select(F.struct(*carry).alias("row"), F.col("text").cast("string").alias("text"))
    schema = given.select("row", F.lit(0.0).alias("score")).schema
    return given.mapInArrow(partial(_score, model=model), schema)
