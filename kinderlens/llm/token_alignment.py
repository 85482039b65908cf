"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers encode whole texts. Where tokens of both end at the same byte, the
text is cut into groups, the smallest stretches that both cover with whole tokens.
A token is linked with all tokens of the other side in its group.

Places where both sides end a token and both go on with one that begins with a
space are anchors. They split a text into short windows, mostly one word each. A
window's groups depend on its token ids alone, so they are worked out once for all
windows of a batch with the same ids, and looked up for each.

How telling a link is shows in the number of documents that hold it. Tasks process
texts in pieces and keep one list of distinct id pairs per piece. These lists are
summed up and joined with the sums, then each piece's texts meet its list again. A
piece is kept as one row per text, so that memory does not grow with the number of
pieces that a task or a file holds.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinderlens.llm import texts
from kinderlens.llm.storage import stored
from kinderlens.llm.token_files import gather

PIECE_BYTES = 8_000_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK_RUN = re.compile(r"\s{10000}")  # too long for the quicker library
_PER_TEXT = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
_PIECE = ("piece long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
          " pair_at array<int>, pair_n array<int>, listed int, pairs array<long>, pair_docs array<int>")


@dataclass
class Vocabulary:
    """How to encode texts, and the bytes of every token, their number and whether a space comes first."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]
    size: np.ndarray = field(init=False)
    spaced: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.size = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.spaced = np.array([t.startswith(b" ") for t in self.tokens])


def byte_level_vocabulary(file: str) -> Vocabulary:
    """A byte-level BPE from its ``tokenizers`` file. Ids are in order of merging, which is all that the
    quicker library needs; special tokens in texts are plain text."""
    with open(file, encoding="utf-8") as content:
        vocabulary = json.load(content)["model"]["vocab"]
    # bytes that print stand for themselves, the others for the characters from 256 on
    printed = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in printed]
    byte = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token) and not re.fullmatch(r"<\|.*\|>", token)}
    encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    slower = Tokenizer.from_file(file)
    slower.encode_special_tokens = True

    def encode(given: list[str]) -> list[list[int]]:
        return [slower.encode(" " + text, add_special_tokens=False).ids if _BLANK_RUN.search(text) else encoding.encode_ordinary(" " + text)
                for text in given]

    return Vocabulary(encode, tokens)


def piece_vocabulary(file: str) -> Vocabulary:
    """A SentencePiece model, which puts a space before each text by itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    tokens = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    return Vocabulary(lambda given: model.encode(given, num_threads=1), tokens)


_loaded: dict[tuple[str, str], tuple[Vocabulary, Vocabulary]] = {}


@dataclass
class Windows:
    """Distinct windows: the number of groups in each, their groups as text, ``a1,a2|b1;a3|b2;``, and their
    links, ``a << 32 | b`` with the number of times each occurs, one window after the other."""

    groups: np.ndarray
    text: list[bytes]
    links: np.ndarray
    times: np.ndarray
    n_links: np.ndarray


def _slices(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def align_windows(ids_a: np.ndarray, sizes_a: np.ndarray, ids_b: np.ndarray, sizes_b: np.ndarray, a: Vocabulary, b: Vocabulary) -> Windows:
    """Groups of windows that are given as the ids of both sides and their number in each window."""
    _, last_a, last_b = np.intersect1d(np.cumsum(a.size[ids_a]), np.cumsum(b.size[ids_b]), assume_unique=True, return_indices=True)
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    groups = np.arange(len(last_a))
    window = np.searchsorted(np.cumsum(sizes_a), last_a, side="right")
    # every distinct a id of a group with every distinct b id
    (key_a, count_a), (key_b, count_b) = (np.unique(np.repeat(groups, n) << 32 | ids, return_counts=True) for n, ids in ((n_a, ids_a), (n_b, ids_b)))
    distinct_b = np.bincount(key_b >> 32, minlength=len(groups))
    owner = key_a >> 32
    partner = gather(np.arange(len(key_b)), _slices(distinct_b)[owner], distinct_b[owner])
    one = np.repeat(np.arange(len(key_a)), distinct_b[owner])
    links = (key_a[one] & 0xFFFFFFFF) << 32 | key_b[partner] & 0xFFFFFFFF
    # both sides' ids in the order in which they are written, each with its separator
    order = np.argsort(np.concatenate([np.repeat(2 * groups, n_a), np.repeat(2 * groups + 1, n_b)]), kind="stable")
    ids = np.concatenate([ids_a, ids_b])[order]
    names = np.frombuffer("".join(f"{i}," for i in range(int(ids.max()) + 1)).encode(), dtype=np.uint8)
    name_size = np.diff(np.flatnonzero(names == ord(",")), prepend=-1)
    text = gather(names, _slices(name_size)[ids], name_size[ids])
    ends = np.cumsum(name_size[ids]) - 1
    text[ends[np.cumsum(n_a + n_b) - n_b - 1]] = ord("|")
    stops = ends[np.cumsum(n_a + n_b) - 1]
    text[stops] = ord(";")
    n = len(sizes_a)
    groups_of = np.bincount(window, minlength=n)
    written, stops = text.tobytes(), np.append(0, stops + 1)[np.append(0, np.cumsum(groups_of))].tolist()
    return Windows(groups_of, [written[x:y] for x, y in zip(stops, stops[1:])], links, count_a[one] * count_b[partner],
                   np.bincount(window[owner], distinct_b[owner], minlength=n).astype(np.int64))


class _Piece:
    """Collects aligned texts that share one list of id pairs."""

    def __init__(self) -> None:
        self.doc_ids: list[pa.Array] = []
        self.parts: dict[str, list[np.ndarray]] = {}
        self.bytes = 0

    def add(self, batch: pa.RecordBatch, aligned: dict[str, np.ndarray]) -> None:
        self.doc_ids.append(batch.column("doc_id"))
        for name, values in aligned.items():
            self.parts.setdefault(name, []).append(values)
        self.bytes += batch.column("text").nbytes

    def batch(self, number: int) -> pa.RecordBatch:
        """One row per text with its pairs, as places in the piece's list. The list itself is dealt to the
        rows in equal parts, each beginning at ``listed``."""
        columns = {name: np.concatenate(parts) for name, parts in self.parts.items()}
        pairs, at, count = np.unique(columns["codes"], return_inverse=True, return_counts=True)  # a text lists each of its pairs once
        own = np.append(0, np.cumsum(columns["n_pairs"]))
        dealt = np.arange(len(own)) * len(pairs) // (len(own) - 1)
        lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind)) for bounds, values, kind in (
            (own, at, pa.int32()), (own, columns["pair_n"], pa.int32()), (dealt, pairs, pa.int64()), (dealt, count, pa.int32()))]
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(own) - 1, number)), pa.concat_arrays(self.doc_ids), *[pa.array(columns[name]) for name in _PER_TEXT[1:]],
            *lists[:2], pa.array(dealt[:-1], pa.int32()), *lists[2:]], names=["piece", *_PER_TEXT, "pair_at", "pair_n", "listed", "pairs", "pair_docs"])


def _encoded(vocabulary: Vocabulary, given: list[str], whole: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, ids per text, and which texts the tokens spell out exactly."""
    ids = vocabulary.encode(given)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(itertools.chain.from_iterable(ids), np.int64, int(sizes.sum()))
    right = [b"".join(map(vocabulary.tokens.__getitem__, found)) == text for found, text in zip(ids, whole)]
    return flat, sizes, np.array(right, dtype=bool)


def _align(column: pa.Array, a: Vocabulary, b: Vocabulary) -> dict[str, np.ndarray]:
    """Per text the figures of ``align_tokens`` but for corpus-wide counts, and its links."""
    n = len(column)
    result = {name: np.zeros(n, dtype=np.int64) for name in ("n_a", "n_b", "n_groups", "n_links", "n_pairs")}
    result |= {"groups_sha256": np.full(n, "", dtype=object), "pair_n": np.zeros(0, np.int64), "codes": np.zeros(0, np.int64)}
    given = column.to_pylist()
    some = np.array([k for k, text in enumerate(given) if text], dtype=np.int64)
    given = [given[k] for k in some]
    whole = [b" " + text.encode() for text in given]
    (ids_a, sizes_a, right_a), (ids_b, sizes_b, right_b) = _encoded(a, given, whole), _encoded(b, given, whole)
    right = right_a & right_b
    some = some[right]
    if not len(some):
        return result
    ids_a, ids_b, sizes_a, sizes_b = ids_a[np.repeat(right, sizes_a)], ids_b[np.repeat(right, sizes_b)], sizes_a[right], sizes_b[right]
    # windows begin where both sides begin a token with a space; every text does
    spaces_a, spaces_b = np.flatnonzero(a.spaced[ids_a]), np.flatnonzero(b.spaced[ids_b])
    _, at_a, at_b = np.intersect1d(_slices(a.size[ids_a])[spaces_a], _slices(b.size[ids_b])[spaces_b], assume_unique=True, return_indices=True)
    at_a, at_b = spaces_a[at_a], spaces_b[at_b]
    length_a, length_b = np.diff(at_a, append=len(ids_a)), np.diff(at_b, append=len(ids_b))
    same = texts.mix(texts.spans_hash(ids_a, at_a, at_a + length_a)) ^ texts.spans_hash(ids_b, at_b, at_b + length_b)
    _, first, window = np.unique(same, return_index=True, return_inverse=True)
    known = align_windows(gather(ids_a, at_a[first], length_a[first]), length_a[first],
                          gather(ids_b, at_b[first], length_b[first]), length_b[first], a, b)
    bounds = np.append(np.searchsorted(at_a, _slices(sizes_a)), len(at_a))
    # the links of a text: those of its windows, equal ones summed up
    distinct, local = np.unique(known.links, return_inverse=True)
    starts, taken = _slices(known.n_links)[window], known.n_links[window]
    owner = np.repeat(np.repeat(np.arange(len(some)), np.diff(bounds)), taken)
    linked, link = np.unique(owner * len(distinct) + gather(local, starts, taken), return_inverse=True)
    result["pair_n"] = np.bincount(link, gather(known.times, starts, taken)).astype(np.int64)
    result["codes"] = distinct[linked % len(distinct)]
    owner = linked // len(distinct)
    result["n_pairs"][some] = np.bincount(owner, minlength=len(some))
    result["n_links"][some] = np.bincount(owner, result["pair_n"], minlength=len(some)).astype(np.int64)
    result["n_a"][some], result["n_b"][some] = sizes_a, sizes_b
    result["n_groups"][some] = np.add.reduceat(known.groups[window], bounds[:-1])
    order = window.tolist()
    result["groups_sha256"][some] = [hashlib.sha256(b"".join(map(known.text.__getitem__, order[x:y]))[:-1]).hexdigest()
                                     for x, y in zip(bounds, bounds[1:])]
    return result


def _pieces(batches: Iterator[pa.RecordBatch], file_a: str, file_b: str) -> Iterator[pa.RecordBatch]:
    if (file_a, file_b) not in _loaded:
        _loaded[file_a, file_b] = byte_level_vocabulary(file_a), piece_vocabulary(file_b)
    a, b = _loaded[file_a, file_b]
    number, piece = TaskContext.get().partitionId() << 32, _Piece()
    for batch in texts.chunks(batches):
        piece.add(batch, _align(batch.column("text"), a, b))
        if piece.bytes >= PIECE_BYTES:
            yield piece.batch(number)
            number, piece = number + 1, _Piece()
    if piece.doc_ids:
        yield piece.batch(number)


def _weigh(piece: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of a piece with the sums over their links, from the ``counts`` of the piece's pairs."""
    at = counts.column("at").to_numpy()
    count, best = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
    count[at] = counts.column("n").to_numpy()
    best[at] = counts.column("best").to_numpy()
    pair, times = (pc.list_flatten(piece.column(name)).to_numpy().astype(np.int64) for name in ("pair_at", "pair_n"))
    first = np.append(0, np.cumsum(pc.list_value_length(piece.column("pair_at")).to_numpy()))
    sums = [pa.array(texts.per_text(np.add, times * of[pair], first)) for of in (best, count)]
    return piece.select(_PER_TEXT).append_column("n_best", sums[0]).append_column("count_sum", sums[1])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Links between the tokens of two tokenizers in every whole text of (``doc_id``, ``text``).

    ``byte_level_file`` is a byte-level BPE for the ``tokenizers`` library (side a) and ``piece_file`` a
    SentencePiece model (side b); executors must be able to read both. Returns per row ``doc_id``, the tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` (of the groups written as
    ``a1,a2|b1;a3|b2,b3``), ``n_best``, the links whose pair is held by most documents among the pairs
    of its a token (ties included), and ``count_sum``, the documents that hold each link's pair, summed up.

    A text that is null or empty, or that either side can't spell out exactly, has no tokens: zeros
    and an empty hash. Every input row is returned once and counts as a document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(docs.mapInArrow(partial(_pieces, file_a=byte_level_file, file_b=piece_file), _PIECE), "aligned-pieces")
    lists = pieces.select("piece", "listed", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "p")).select(
        "piece", (F.col("listed") + F.col("at")).alias("at"), F.col("p.pairs").alias("pair"), F.col("p.pair_docs").alias("docs"))
    counts = stored(lists.groupBy("pair").agg(F.sum("docs").alias("n")), "pair-counts")
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    counts = stored(counts.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-weights")
    weighed = lists.join(counts.hint("merge"), "pair").select(F.col("piece").alias("listing"), "at", "n", "best")
    return pieces.select("piece", *_PER_TEXT, "pair_at", "pair_n").groupBy("piece").cogroup(weighed.groupBy("listing")).applyInArrow(
        _weigh, ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in _PER_TEXT) + ", n_best long, count_sum long")
