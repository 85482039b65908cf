"""SentencePiece encoding and decoding with a suffix array.

The distinct words of a batch are joined to one text and its suffixes sorted.
Binary search finds, for every piece of the vocabulary, the range of suffixes
that begin with it: all its occurrences, as edges over the text. The edges are
sorted by where they end and relaxed from left to right, all words at once.

For byte-pair models the relaxation is exact. The encoding of a word's prefix
ends in one particular piece, and a piece may follow another one only if the
merges of the two together keep them apart; so at every position exactly one
edge survives. Whether two pieces stay apart is worked out once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kinderlens.llm import texts
from kinderlens.llm.token_files import gather

CHUNK_BYTES = 1_500_000
_DECODED_IDS = 500_000
_SPACE = "▁"
_SLOTS = 1 << 21
_PAIRS = 500_000  # pairs remembered at once; any other is worked out again
_U = np.uint64
_loaded: dict[str, Pieces] = {}


class Pieces:
    """A byte-pair SentencePiece model: its pieces as bytes, with a blank for the space mark."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        self.byte_id = np.full(256, model.unk_id())
        self.text: list[bytes] = []
        self.rank: dict[bytes, tuple[float, int]] = {}
        for i in every:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[3:-1], 16)] = i
                self.text.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.text.append(b"")
            else:
                self.text.append(piece.replace(_SPACE, " ").encode())
                self.rank[self.text[-1]] = (-model.get_score(i), i)
        if any(b" " in piece.lstrip(b" ") for piece in self.rank):
            raise ValueError("the model has pieces that reach over the end of a word")
        listed = [(piece, i) for piece, (_, i) in self.rank.items() if self.merged(piece) == [piece]]
        self.sizes = np.array([len(p) for p, _ in listed], dtype=np.int32)
        self.ids = np.array([i for _, i in listed], dtype=np.int32)
        width = -(-max(self.sizes) // 8) * 8
        self.keys = np.frombuffer(b"".join(p.ljust(width, b"\0") for p, _ in listed), ">u8").reshape(len(listed), -1).astype(_U)
        self.single = {p for p in self.rank if len(p.decode()) == 1}
        self.pairs, self.slot_key, self.slot_value = {}, np.zeros(_SLOTS, _U), np.zeros(_SLOTS, bool)
        self.flat = np.frombuffer(b"".join(self.text), np.uint8)
        self.flat_sizes = np.array([len(t) for t in self.text])

    def merged(self, word: bytes) -> list[bytes]:
        """Byte-pair encoding by its definition: join the best-ranked neighbours until none are left."""
        parts = [c.encode() for c in word.decode()]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda k: self.rank.get(parts[k] + parts[k + 1], (np.inf,)))
            if parts[best] + parts[best + 1] not in self.rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of piece ids, whether the right one may follow the left one."""
        keys = (left.astype(_U) << _U(32)) | right.astype(_U)
        slots = (texts.mix(keys) % _U(_SLOTS)).astype(np.int64)
        out = self.slot_value[slots]
        missing = np.flatnonzero(self.slot_key[slots] != keys)
        if len(missing):
            new, back = np.unique(keys[missing], return_inverse=True)
            values = np.array([self._apart(int(k)) for k in new])
            out[missing] = values[back]
            at = (texts.mix(new) % _U(_SLOTS)).astype(np.int64)
            # of several pairs for one slot the last one stays, with its own value
            at, last = np.unique(at[::-1], return_index=True)
            self.slot_key[at], self.slot_value[at] = new[::-1][last], values[::-1][last]
        return out

    def _apart(self, key: int) -> bool:
        if key not in self.pairs:
            if len(self.pairs) >= _PAIRS:
                self.pairs.clear()
            left, right = self.text[key >> 32], self.text[key & 0xFFFFFFFF]
            self.pairs[key] = self.merged(left + right) == [left, right]
        return self.pairs[key]


def load_pieces(model_file: str) -> Pieces:
    if model_file not in _loaded:
        _loaded[model_file] = Pieces(model_file)
    return _loaded[model_file]


def _edges(data: np.ndarray, word_end: np.ndarray, model: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, piece id) of every occurrence of a piece in ``data`` that stays inside its word."""
    padded = np.concatenate([data, np.zeros(8 * model.keys.shape[1] + 8, np.uint8)]).astype(_U)
    size = len(data) + 8 * model.keys.shape[1]
    window = np.zeros(size, dtype=_U)
    for k in range(8):
        window |= padded[k : k + size] << _U(56 - 8 * k)
    suffixes = np.argsort(window[: len(data)]).astype(np.int32)
    ordered = window[suffixes]
    head = np.minimum(model.sizes, 8)
    free = ~_U(0) >> (head.astype(_U) * _U(8) % _U(64))
    free[head == 8] = 0
    low = np.searchsorted(ordered, model.keys[:, 0], side="left")
    high = np.searchsorted(ordered, model.keys[:, 0] | free, side="right")
    start, piece = gather(suffixes, low, high - low), np.repeat(np.arange(len(low), dtype=np.int32), high - low)
    for k in range(1, model.keys.shape[1]):  # the ranges of long pieces are narrowed by their further bytes
        long = np.flatnonzero(model.sizes[piece] > 8 * k)
        if len(long):
            rest = np.minimum(model.sizes[piece[long]] - 8 * k, 8).astype(_U)
            mask = ~np.where(rest == 8, _U(0), ~_U(0) >> (rest * _U(8) % _U(64)))
            wrong = (window[start[long] + 8 * k] & mask) != model.keys[piece[long], k]
            kept = np.ones(len(start), bool)
            kept[long[wrong]] = False
            start, piece = start[kept], piece[kept]
    end = start + model.sizes[piece]
    inside = end <= word_end[start]
    return start[inside], end[inside], model.ids[piece[inside]]


def _encode_words(data: np.ndarray, bounds: np.ndarray, model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the words ``data[bounds[i]:bounds[i + 1]]`` and their number in each word."""
    bounds, sizes = bounds.astype(np.int32), np.diff(bounds).astype(np.int32)
    word_start, word_end = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
    start, end, piece = _edges(data, word_end, model)
    # characters that are no piece are spelled in bytes, which never merge
    covered = np.zeros(len(data) + 1, bool)
    begins = (data & 0xC0) != 0x80
    char_end = np.append(np.flatnonzero(begins)[1:], len(data))[np.cumsum(begins) - 1] if len(data) else np.zeros(0, int)
    covered[start[end == char_end[start]]] = True
    spelled = np.flatnonzero(~covered[np.flatnonzero(begins)[np.cumsum(begins) - 1]]) if len(data) else np.zeros(0, int)
    spelled = spelled.astype(np.int32)
    spelling = np.zeros(len(data) + 1, bool)
    spelling[spelled] = True
    start, end = np.concatenate([start, spelled]), np.concatenate([end, spelled + 1])
    piece = np.concatenate([piece, model.byte_id[data[spelled]].astype(np.int32)])

    step = end - word_start[start]
    order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 1 << 16 else step, kind="stable")
    start, end, piece, step = start[order], end[order], piece[order], step[order]
    last = np.full(len(data) + 1, -1)  # by where a piece ends: the piece, where it starts, how many lead to it
    origin, count = np.zeros(len(data) + 1, int), np.zeros(len(data) + 1, int)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(step)) + 1, [len(step)]]) if len(step) else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        s, e, p = start[a:b], end[a:b], piece[a:b]
        first = s == word_start[s]
        before = np.where(first, -1, last[s])
        fits = first | spelling[s] | (before >= 0) & spelling[s - 1]
        ask = np.flatnonzero(~fits & (before >= 0))
        fits[ask] = model.stay_apart(before[ask], p[ask])
        s, e, p, first = s[fits], e[fits], p[fits], first[fits]
        last[e], origin[e], count[e] = p, s, np.where(first, 0, count[s]) + 1
        # a word's end is the next one's start, but nothing is read there before the next word's own pieces

    total = count[bounds[1:]] * (sizes > 0)
    offset = np.cumsum(total) - total
    out = np.zeros(int(total.sum()), dtype=np.int32)
    at, word = bounds[1:].copy(), np.flatnonzero(total)
    left = total.copy()
    while len(word):
        left[word] -= 1
        out[offset[word] + left[word]] = last[at[word]]
        at[word] = origin[at[word]]
        word = word[left[word] > 0]
    return out, total


def encode_texts(column: pa.Array, model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of some texts and their number in each."""
    column = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), _SPACE, " ")
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, bounds = texts.text_bytes(pc.if_else(pc.equal(column, ""), column, pc.binary_join_element_wise(blank, column, nothing)))
    blank = data == 32
    starts = blank.copy()
    starts[1:] &= ~blank[:-1]
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    start = np.flatnonzero(starts)
    end = np.append(start[1:], len(data))[: len(start)]
    _, example, word = np.unique(texts.spans_hash(data, start, end), return_index=True, return_inverse=True)
    sizes = (end - start)[example]
    ids, counts = _encode_words(gather(data, start[example], sizes), np.concatenate([[0], np.cumsum(sizes)]), model)
    through = np.concatenate([[0], np.cumsum(counts[word])])
    return gather(ids, (np.cumsum(counts) - counts)[word], counts[word]), np.diff(through[np.searchsorted(start, bounds)])


def decode_ids(ids: np.ndarray, sizes: np.ndarray, model: Pieces) -> pa.Array:
    """Texts of piece ids, without the blank that encoding puts first. Bytes that are no text become U+FFFD."""
    lengths = model.flat_sizes[ids]
    data = gather(model.flat, (np.cumsum(model.flat_sizes) - model.flat_sizes)[ids], lengths)
    through = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
    raw = data.tobytes()
    return pa.array([raw[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(through[:-1], through[1:])], pa.string())


def _encode(batches: Iterator[pa.RecordBatch], model_file: str, decode: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches, size=CHUNK_BYTES):
        ids, sizes = encode_texts(batch.column("text"), load_pieces(model_file))
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids)
        columns = [batch.column("row"), lists]
        if decode:
            columns.append(pc.equal(decode_ids(ids, sizes, load_pieces(model_file)), pc.fill_null(batch.column("text"), "")))
        yield pa.RecordBatch.from_arrays(columns, names=["row", "piece_ids", "restored"][: len(columns)])
        pa.default_memory_pool().release_unused()


def _decode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        through = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("piece_ids")), 0).to_numpy())
        at = 0
        while at < batch.num_rows:  # about half a million ids at a time, or one longer text
            before = through[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(through, before + _DECODED_IDS, side="right")))
            part = batch.slice(at, stop - at)
            text = decode_ids(part.column("piece_ids").flatten().to_numpy(), np.diff(through[at:stop], prepend=before), load_pieces(model_file))
            yield pa.RecordBatch.from_arrays([part.column("row"), text], names=["row", "text"])
            pa.default_memory_pool().release_unused()
            at = stop


def encode_pieces(docs: DataFrame, model_file: str, carry: list[str]) -> DataFrame:
    """``row`` (the columns ``carry``) and ``piece_ids`` of every whole ``text``, as the SentencePiece library
    gives them for a byte-pair model that leaves its input as it is. Null and empty texts have no ids.
    ``model_file`` must be readable on every executor."""
    given = docs.select(F.struct(*carry).alias("row"), F.col("text").cast("string").alias("text"))
    schema = given.select("row", F.array(F.lit(0)).alias("piece_ids")).schema
    return given.mapInArrow(partial(_encode, model_file=model_file), schema)


def decode_pieces(encoded: DataFrame, model_file: str, carry: list[str]) -> DataFrame:
    """``row`` (the columns ``carry``) and the ``text`` of ``piece_ids``; null or no ids give an empty text.
    The space mark U+2581 of an encoded text comes back as a blank."""
    given = encoded.select(F.struct(*carry).alias("row"), "piece_ids")
    return given.mapInArrow(partial(_decode, model_file=model_file), given.select("row", F.lit("").alias("text")).schema)


def encode_and_restore(docs: DataFrame, model_file: str, carry: list[str]) -> DataFrame:
    """The columns ``carry``, the ``piece_ids`` and ``n_pieces`` of every text, and whether the ids alone
    decode to it (``restored``; a null text counts as empty).

    Ids are decoded beside their texts, some at a time, so that a task runs one Python worker and neither
    texts nor ids are written or sent twice.
    """
    given = docs.select(F.struct(*carry).alias("row"), F.col("text").cast("string").alias("text"))
    schema = given.select("row", F.array(F.lit(0)).alias("piece_ids"), F.lit(True).alias("restored")).schema
    return given.mapInArrow(partial(_encode, model_file=model_file, decode=True), schema).select(
        "row.*", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")
