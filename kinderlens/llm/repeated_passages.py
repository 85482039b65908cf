"""Removing passages that an earlier document has already.

A passage is a run of words. Comparing every document with an index of all others
would grow with the square of the corpus, so the text is dealt by content first:

1. Every window of words has an anchor, the word group in it with the smallest
   hash. Equal windows have equal anchors. Consecutive windows with the same
   anchor form a fragment.
2. Only anchors are compared at first. Most occur in one document alone and their
   fragments are done.
3. The other fragments go to shards by anchor. Every shard indexes its fragments
   in a compressed full-text index and streams them past it: the backward search
   tells where each window occurs, and so the first document that has it.
4. Words covered by a window that an earlier document has are removed.

Tasks hold texts in pieces of a few megabytes. A fragment found several times in a
piece is sent once. Anchors found in very many pieces, as in a notice that much of
the corpus carries, are dealt by window instead, so they spread over all shards.
The pieces are stored in buckets, so texts are never shuffled.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.llm import texts
from kinderlens.llm.fm_index import FmIndex
from kinderlens.llm.storage import fresh_folder, stored
from kinderlens.llm.token_files import gather

PIECE_BYTES = 4_000_000
COMMON = 1000
_ANCHOR_WORDS = 4
_CODE_BYTES = 5
_U = np.uint64
_SENT = "shard int, piece long, at array<int>, sizes array<int>, docs array<long>, words binary"


@dataclass
class Fragments:
    """Fragments of some texts: the ``first`` word of each, its number of ``windows``, its ``anchor`` and
    ``text``. ``same`` is the fragment with the same words in the text with the smallest id."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    same: np.ndarray


def fragments(words: texts.Words, codes: np.ndarray, ids: np.ndarray, size: int) -> Fragments:
    group = min(_ANCHOR_WORDS, size)
    total = np.zeros(len(codes), dtype=_U)
    for k in range(group):
        total[: len(codes) - k] += codes[k:] * _U(0x9E3779B97F4A7C15 * (2 * k + 1) % (1 << 64))
    total = texts.mix(total)
    start = np.arange(max(len(codes) - size + 1, 0))
    text = np.searchsorted(words.first, start, side="right") - 1
    start, text = (x[start + size <= words.first[text + 1]] for x in (start, text))
    span = size - group + 1
    if not len(start):
        return Fragments(start, start, total[:0], text, start)
    anchor = start + np.lib.stride_tricks.sliding_window_view(total, span)[start].argmin(axis=1)
    begins = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    first, windows = start[begins], np.diff(begins, append=len(start))
    # equal fragments: the first one in the text with the smallest id stands for all
    whole = texts.spans_hash(codes, first, first + windows + size - 1)
    order = np.lexsort((first, ids[text[begins]], whole))
    new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
    same = np.zeros(len(first), dtype=np.int64)
    same[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return Fragments(first, windows, total[anchor[begins]], text[begins], same)


def _ids(column: pa.Array) -> np.ndarray:
    """Document ids; rows without one come last."""
    return column.fill_null(np.iinfo(np.int64).max).to_numpy()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches, size=PIECE_BYTES):
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, batch.num_rows], batch.column(name)) for name in ("doc_id", "text")],
                                         names=["doc_id", "text"])


def _opened(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
    """Each piece with its row, document ids, words, word codes and fragments."""
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            words = texts.split_words(*texts.text_bytes(one.column("text").flatten()))
            codes = words.hashes() >> _U(64 - 8 * _CODE_BYTES)
            ids = one.column("doc_id").flatten()
            yield one, ids, words, codes, fragments(words, codes, _ids(ids), size)


def _deal(owner: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of each number in ``owner``."""
    order = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[order], np.arange(count + 1))
    return ((k, order[bounds[k] : bounds[k + 1]]) for k in np.flatnonzero(np.diff(bounds)))


def _anchors(batches: Iterator[pa.RecordBatch], size: int, slots: int) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of every piece, dealt to ``slots``; the lowest bit marks those in several texts."""
    for piece, _, _, _, found in _opened(batches, size):
        keys = found.anchor & ~_U(1)
        order = np.lexsort((found.text, keys))
        keys, text = keys[order], found.text[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        last = np.append(new[1:], len(keys)) - 1
        keys = keys[new] | (text[new] != text[last]).astype(_U)
        rows = [(slot, keys[at].view(np.int64)) for slot, at in _deal((keys >> _U(1)) % _U(slots), slots)]
        yield pa.RecordBatch.from_arrays([
            pa.array([int(r[0]) for r in rows], pa.int32()), pa.array(piece.column("piece").to_pylist() * len(rows), pa.int64()),
            pa.array([r[1] for r in rows], pa.list_(pa.int64()))], names=["slot", "piece", "anchors"])


def _shared(slot: pa.Table, common: int) -> pa.Table:
    """The anchors of each piece that other texts have too; the lowest bit marks common ones."""
    slot = slot.combine_chunks()
    lists = slot["anchors"].combine_chunks()
    keys, owner = lists.flatten().to_numpy().view(_U), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    distinct, which, count = np.unique(keys >> _U(1), return_inverse=True, return_counts=True)
    several = np.bincount(which, keys & _U(1)) + count > 1
    kept = several[which]
    keys = (distinct[which] << _U(1) | (count > common)[which].astype(_U))[kept].view(np.int64)
    ends = np.searchsorted(owner[kept], np.arange(len(lists) + 1)).astype(np.int32)
    return pa.table({"piece": slot["piece"], "anchors": pa.ListArray.from_arrays(ends, pa.array(keys))})


def _send(batches: Iterator[pa.RecordBatch], size: int, shards: int) -> Iterator[pa.RecordBatch]:
    """The fragments of shared anchors, dealt to ``shards``."""
    for piece, ids, _, codes, found in _opened(batches, size):
        shared = piece.column("shared").flatten().flatten().to_numpy().view(_U)
        shared = np.sort(shared)
        once = np.flatnonzero(found.same == np.arange(len(found.first)))
        keys = found.anchor[once] & ~_U(1)
        at = np.searchsorted(shared, keys)
        held = shared[np.minimum(at, max(len(shared) - 1, 0))] if len(shared) else keys + _U(2)
        once, keys, held = (x[held & ~_U(1) == keys] for x in (once, keys, held))
        common = (held & _U(1)).astype(bool)
        # common anchors: every window by itself
        windows = gather(np.arange(len(codes)), found.first[once[common]], found.windows[once[common]])
        first = np.concatenate([found.first[once[~common]], windows])
        length = np.concatenate([found.windows[once[~common]] + size - 1, np.full(len(windows), size)])
        doc = _ids(ids)[np.concatenate([found.text[once[~common]], np.repeat(found.text[once[common]], found.windows[once[common]])])]
        owner = np.concatenate([texts.mix(keys[~common]), texts.spans_hash(codes, windows, windows + size)]) % _U(shards)
        rows = []
        for shard, at in _deal(owner, shards):
            packed = np.ascontiguousarray(gather(codes, first[at], length[at])).view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES]
            rows.append((int(shard), piece.column("piece")[0].as_py(), first[at], length[at], doc[at], packed.tobytes()))
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
        names = [part.split()[0] for part in _SENT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)], names=names)


def first_documents(words: np.ndarray, sizes: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``size`` words in some fragments: its fragment, its place in it, and the smallest
    of ``docs`` with the same window."""
    symbols = np.unique(words, return_inverse=True)[1] + 1
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes - size + 1)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - size + 1) - (sizes - size + 1), sizes - size + 1)
    text = np.insert(symbols, np.cumsum(sizes), 0)
    index = FmIndex(text, size)
    # equal windows are searched once
    at = starts[owner] + place
    _, once, which = np.unique(texts.spans_hash(symbols, at, at + size), return_index=True, return_inverse=True)
    low, high = index.search(np.lib.stride_tricks.sliding_window_view(symbols, size)[at[once]])
    holder = np.append(np.repeat(docs, sizes + 1)[index.order], np.iinfo(np.int64).max)
    order = np.argsort(low, kind="stable")
    first = np.zeros(len(low), dtype=np.int64)
    first[order] = np.minimum.reduceat(holder, np.stack([low[order], high[order]], axis=1).ravel())[::2]
    return owner, place, first[which]


def _match(shard: pa.Table, size: int) -> pa.Table:
    """Per piece the first words of windows that an earlier document has."""
    lists = {name: shard[name].combine_chunks() for name in ("at", "sizes", "docs")}
    at, sizes, docs = (lists[name].flatten().to_numpy().astype(np.int64) for name in ("at", "sizes", "docs"))
    packed = np.frombuffer(b"".join(shard["words"].to_pylist()), dtype=np.uint8).reshape(-1, _CODE_BYTES)
    words = np.zeros((len(packed), 8), dtype=np.uint8)
    words[:, :_CODE_BYTES] = packed
    owner, place, first = first_documents(words.view(np.int64).ravel(), sizes, docs, size)
    repeated = first < docs[owner]
    row = np.repeat(np.arange(shard.num_rows), lists["at"].value_lengths().to_numpy())[owner[repeated]]
    ends = np.searchsorted(row, np.arange(shard.num_rows + 1)).astype(np.int32)
    return pa.table({"piece": shard["piece"], "windows": pa.ListArray.from_arrays(ends, pa.array((at[owner] + place)[repeated].astype(np.int32)))})


def _remove(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for piece, ids, words, codes, found in _opened(batches, size):
        repeated = np.zeros(len(codes) + 1, dtype=bool)
        repeated[piece.column("windows").flatten().flatten().to_numpy()] = True
        numbers = _ids(ids)
        windows = gather(np.arange(len(codes)), found.first, found.windows)
        twin = gather(np.arange(len(codes)), found.first[found.same], found.windows)
        later = np.repeat(numbers[found.text] > numbers[found.text[found.same]], found.windows)
        windows = windows[later | repeated[twin]]
        cover = np.zeros(len(codes) + 1, dtype=np.int64)
        np.add.at(cover, windows, 1)
        np.add.at(cover, windows + size, -1)
        kept = np.cumsum(cover)[:-1] == 0
        n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
        length = (words.end - words.start)[kept] + 1
        # every word with the character behind it, which becomes a space
        data = gather(np.append(words.data, np.uint8(32)), words.start[kept], length)
        data[np.cumsum(length) - 1] = 32
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(n_kept)])]
        kept_texts = [data[a : max(a, b - 1)].tobytes() for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([
            ids, pa.array(words.counts), pa.array(words.counts - n_kept), pa.array([hashlib.sha256(t).hexdigest() for t in kept_texts]),
            pa.array(kept_texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def _bucketed(df: DataFrame, key: str) -> DataFrame:
    """``df`` stored in buckets by ``key``, which later joins on it read in place."""
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("path", fresh_folder(spark, "pieces")).saveAsTable(name)
    return spark.table(name)


def remove_repeated_passages(docs: DataFrame, size: int = 13, common: int = COMMON) -> DataFrame:
    """Remove every word covered by ``size`` consecutive words that also stand in a document with a smaller
    ``doc_id``, whatever is removed there.

    Returns per row of (``doc_id``, ``text``) ``n_words``, ``n_removed``, and what is left as ``kept_text``, words
    joined by one space, with its hash ``kept_sha256``. Words are runs of characters other than ASCII blanks,
    compared as they are. Null texts have none. Repetition within a document, and among rows that
    share an id, stays. Rows without an id come after all others. Anchors found in more than
    ``common`` pieces are dealt by window; results don't depend on it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = _bucketed(docs.mapInArrow(_pack, "doc_id array<long>, text array<string>").withColumn("piece", F.monotonically_increasing_id()), "piece")
    count = pieces.select("piece").count()
    anchors = pieces.mapInArrow(partial(_anchors, size=size, slots=count // 8 + 8), "slot int, piece long, anchors array<long>")
    shared = anchors.groupBy("slot").applyInArrow(lambda slot: _shared(slot, common), "piece long, anchors array<long>")
    shared = shared.where(F.size("anchors") > 0).groupBy(F.col("piece").alias("of")).agg(F.collect_list("anchors").alias("shared"))
    sent = pieces.join(shared.hint("merge"), F.col("piece") == F.col("of")).mapInArrow(partial(_send, size=size, shards=count // 2 + 8), _SENT)
    windows = sent.groupBy("shard").applyInArrow(lambda shard: _match(shard, size), "piece long, windows array<int>")
    windows = stored(windows.where(F.size("windows") > 0), "repeated-windows").groupBy(F.col("piece").alias("of")).agg(F.collect_list("windows").alias("windows"))
    return pieces.join(windows.hint("merge"), F.col("piece") == F.col("of"), "left").mapInArrow(
        partial(_remove, size=size), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
