"""Corpora as files of token ids.

Ids are ranked by their frequency in the whole corpus and written in as few
bytes as their rank needs, one to four. How many bytes each takes stands apart,
in two bits per id, four ids to a control byte. A reader looks up each control byte in a
table of four lengths and gathers all ids at once.

A file holds whole documents and can be read by itself: a header of five
little-endian 64-bit integers (format mark, documents, ids, bytes of ids, ranks),
the documents' numbers (64 bits each), a byte for each that is 0 for a null
number, their id counts (64 bits), the ids by rank up to the last rank that the
file uses (32 bits), the control bytes, and the id bytes. Files sort by name in the order of the documents.

Files are written through ``pyarrow.fs``, so the folder may be a local or
mounted path or the address of an object store. A file is written under a
temporary name and renamed when complete; a task that runs again writes the
same bytes to the same name.
"""

from __future__ import annotations

import itertools
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinderlens.llm import texts
from kinderlens.llm.storage import stored

MARK = 0x31534449
FILE_IDS = 4_000_000
_CHUNK = 8_000_000
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_LINE_WORDS = 1000
_PLAIN = r"^(?P<core>\p{L}+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"
_loaded: dict[str, tuple[Tokenizer, np.ndarray]] = {}


def pack(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and id bytes of unsigned 32-bit ranks."""
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[: len(ranks)] = size - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)
    used = np.arange(4) < size[:, None]
    return np.bitwise_or.reduce(control, axis=1).astype(np.uint8), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    size = _LENGTHS[control].ravel()[:count]
    start = np.cumsum(size) - size
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    out = padded[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        out[longer] |= padded[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + size]``, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _one_by_one(words: pa.Array, tokenizer: Tokenizer) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]


def _flatten(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes


def _plain_words(words: pa.Array, tokenizer: Tokenizer, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words made of letters only. They are encoded in long lines and told apart by the tokens
    that end a word; where a tokenizer has none, one by one."""
    listed = words.to_pylist()
    lines = [" ".join(listed[k : k + _LINE_WORDS]) for k in range(0, len(listed), _LINE_WORDS)]
    flat, _ = _flatten([e.ids for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
    ends = np.flatnonzero(last[flat]) + 1
    if len(ends) != len(listed) or len(flat) and ends[-1] != len(flat):
        return _flatten(_one_by_one(words, tokenizer))
    return flat, np.diff(ends, prepend=0)


def _word_ids(words: pa.Array, tokenizer: Tokenizer, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words and their number in each. Most are letters with punctuation behind, which
    the tokenizer separates anyway; both halves repeat a lot and are encoded once."""
    parts = pc.extract_regex(pc.ascii_lower(words), _PLAIN)
    plain = np.asarray(parts.is_valid())
    halves = parts.filter(pa.array(plain))
    core, tail = (pc.struct_field(halves, k).dictionary_encode() for k in ("core", "tail"))
    coded = [_plain_words(core.dictionary, tokenizer, last), _flatten(_one_by_one(tail.dictionary, tokenizer)),
             _flatten(_one_by_one(words.filter(pa.array(~plain)), tokenizer))]
    flat, sizes = np.concatenate([c[0] for c in coded]), np.concatenate([c[1] for c in coded])
    entry = np.full((len(words), 2), len(sizes))  # the entry past the end is empty
    entry[plain, 0] = core.indices
    entry[plain, 1] = len(core.dictionary) + np.asarray(tail.indices)
    entry[~plain, 0] = len(core.dictionary) + len(tail.dictionary) + np.arange(int((~plain).sum()))
    starts, sizes = np.append(np.cumsum(sizes) - sizes, 0), np.append(sizes, 0)
    return gather(flat, starts[entry.ravel()], sizes[entry.ravel()]), sizes[entry].sum(axis=1)


def token_ids(column: pa.Array, tokenizer_file: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of some texts, each closed by ``end_id``, and the number of ids of each text.

    For lower-casing tokenizers that split at white space and punctuation and drop the white space:
    every distinct word is encoded once.
    """
    if tokenizer_file not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        last = np.zeros(max(tokenizer.get_vocab().values()) + 1, dtype=bool)
        last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        _loaded[tokenizer_file] = tokenizer, last
    words = pc.ascii_split_whitespace(pc.fill_null(column.cast(pa.large_string()), ""))
    bounds = words.offsets.to_numpy().astype(np.int64)
    coded = words.flatten().dictionary_encode()
    flat, sizes = _word_ids(coded.dictionary, *_loaded[tokenizer_file])
    flat, sizes = np.append(flat, np.uint32(end_id)), np.append(sizes, 1)
    order = np.insert(coded.indices.to_numpy(), bounds[1:] - bounds[0], len(sizes) - 1)
    taken = sizes[order]
    through = np.concatenate([[0], np.cumsum(taken)])[np.cumsum(np.diff(bounds) + 1)]
    return gather(flat, (np.cumsum(sizes) - sizes)[order], taken), np.diff(through, prepend=0)


def encode_file(numbers: pa.Array, sizes: np.ndarray, ids: np.ndarray, by_rank: np.ndarray) -> bytes:
    rank = np.zeros(by_rank.max(initial=0) + 1, dtype=np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    ranks = rank[ids]
    by_rank = by_rank[: int(ranks.max(initial=0)) + 1]
    control, data = pack(ranks)
    return b"".join([
        np.array([MARK, len(sizes), len(ids), len(data), len(by_rank)], dtype="<i8").tobytes(),
        pc.fill_null(numbers, 0).to_numpy().astype("<i8").tobytes(),
        numbers.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes(),
        sizes.astype("<i8").tobytes(), by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()])


def _sections(content: bytes) -> tuple[int, list[np.ndarray]]:
    """The number of ids in a file and what follows its header."""
    mark, documents, count, size, ranks = (int(x) for x in np.frombuffer(content, "<i8", 5))
    if mark != MARK:
        raise ValueError("not a token file")
    at, found = 40, []
    for kind, length in (("<i8", documents), ("u1", documents), ("<i8", documents), ("<u4", ranks), ("u1", -(-count // 4)), ("u1", size)):
        found.append(np.frombuffer(content, kind, length, at))
        at += found[-1].nbytes
    return count, found


def file_ranks(content: bytes) -> np.ndarray:
    """The ids that a file lists by rank."""
    return _sections(content)[1][3]


def decode_file(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document numbers, id counts and ids of one file."""
    count, (numbers, valid, sizes, by_rank, control, data) = _sections(content)
    return pa.array(numbers, mask=valid == 0), sizes, by_rank[unpack(control, data, count)]


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids as big-endian numbers, which sort like the ids, in two bytes each if the vocabulary allows."""
    for batch in texts.chunks(batches, size=_CHUNK):
        ids, sizes = token_ids(batch.column("text"), tokenizer_file, end_id)
        width = 2 if max(len(_loaded[tokenizer_file][1]) - 1, end_id) < 1 << 16 else 4
        bounds = np.append(0, np.cumsum(sizes) * width).astype(np.int64)
        packed = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype(f">u{width}"))])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int32()), packed.cast(pa.binary())], names=["doc_id", "n_ids", "ids"])


def _unpacked(batch: pa.RecordBatch) -> np.ndarray:
    """All ids of a batch from ``_encode``; every document has one at least."""
    column = batch.column("ids").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    width = int(bounds[-1] - bounds[0]) // int(batch.column("n_ids").to_numpy().sum())
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(f">u{width}").astype(np.uint32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            found = np.bincount(_unpacked(batch), minlength=len(total))
            found[: len(total)] += total
            total = found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])


def ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """All ids in ``encoded``, the most frequent first; no more than the tokenizer's vocabulary has."""
    counts = encoded.select("n_ids", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = counts.column("id").to_numpy(), counts.column("n").to_numpy()
    return ids[np.lexsort((ids, -n))]


def _write(batches: Iterator[pa.RecordBatch], folder: str, by_rank: np.ndarray) -> Iterator[pa.RecordBatch]:
    store, root = pa.fs.FileSystem.from_uri(folder)
    part, file, held = TaskContext.get().partitionId(), 0, []

    def flush() -> pa.RecordBatch:
        numbers, sizes, ids = pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
        name = f"ids-{part:06d}-{file:06d}.bin"
        unfinished = f"{root}/.{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished) as out:
            out.write(encode_file(numbers, sizes, ids, by_rank))
        store.move(unfinished, f"{root}/{name}")
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(ids)])], names=["file", "n_ids"])

    for batch in batches:
        if batch.num_rows:
            held.append((batch.column("doc_id"), batch.column("n_ids").to_numpy(), _unpacked(batch)))
        if sum(len(h[2]) for h in held) >= FILE_IDS:
            yield flush()
            file, held = file + 1, []
    if held:
        yield flush()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every whole text of (``doc_id``, ``text``) and write the ids to files in ``folder``, in
    ascending ``doc_id`` order, null first, each document closed by ``end_id``. Null and empty texts have
    only that. Returns (``file``, ``start``, ``n_ids``), ``start`` being the ids in all files before.

    ``tokenizer_file`` must be readable on every executor; no special tokens are added.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = stored(docs.mapInArrow(partial(_encode, tokenizer_file=tokenizer_file, end_id=end_id), "doc_id long, n_ids int, ids binary"), "token-ids")
    store, root = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    written = encoded.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "ids").mapInArrow(
        partial(_write, folder=folder, by_rank=ids_by_frequency(encoded)), "file string, n_ids long")
    written = stored(written, "token-file-list")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"), "n_ids")


def _read(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, content in zip(batch.column("start").to_pylist(), batch.column("content")):
            numbers, sizes, ids = decode_file(content.as_buffer())
            ends = np.cumsum(sizes)
            check = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
            columns = [numbers, pa.array(start + ends - sizes), pa.array(sizes), pa.array(check, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(columns)])


def read_token_files(spark: SparkSession, folder: str, files: DataFrame, with_ids: bool = True) -> DataFrame:
    """(``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``) of every document in the files that
    ``write_token_files`` listed. ``start`` counts the ids of all documents before; the checksum is over
    the ids as little-endian unsigned 32-bit integers."""
    content = spark.read.format("binaryFile").option("pathGlobFilter", "ids-*.bin").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return content.join(files.select("file", "start"), "file").select("start", "content").mapInArrow(
        partial(_read, with_ids=with_ids), schema)
