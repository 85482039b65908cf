"""Whole texts as flat numpy arrays: words, word hashes and word shingles of an Arrow column.

Tasks get their rows as Arrow batches and work on a few megabytes of text at a
time, so memory is bounded by ``CHUNK_BYTES`` or the longest single text. A
*word* is a run of bytes other than the ASCII blanks (space, tab to carriage
return), which is the same in UTF-8 bytes as in characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
BLANKS = (9, 10, 11, 12, 13, 32)
SHINGLE_WORDS = 5

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_MIXERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=_U)
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[list(BLANKS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (a bijection)."""
    values = (values ^ (values >> _U(30))) * _MIXERS[0]
    values = (values ^ (values >> _U(27))) * _MIXERS[1]
    return values ^ (values >> _U(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, CHUNK_BYTES), base, dtype=_U)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 4 * CHUNK_BYTES:  # tables for an unusually long text are not kept
            _POWERS[int(base)] = known
    return known[:count]


@dataclass
class Words:
    """Words of some texts. Word ``i`` spans bytes ``start[i]:end[i]`` of ``data``; text ``d``
    spans bytes ``bounds[d]:bounds[d + 1]`` and owns words ``first[d]:first[d + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, from prefix sums of a polynomial over the bytes."""
        return spans_hash(self.data, self.start, self.end)

    def shingles(self, hashes: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, the position of each run's first word, and per
        text the bounds of its runs. A text with fewer words has its whole sequence as one run."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.arange(len(hashes))
        total = np.zeros(len(hashes), dtype=_U)
        for k in range(size):
            part = np.zeros(len(hashes), dtype=_U)
            part[: len(hashes) - k] = hashes[k:] * _MIXERS[k % 5] * _U(2 * k + 1)
            total += np.where(at + k < last, part, _U(0))
        short = np.repeat((self.counts < size) & (self.counts > 0), self.counts)
        begins = np.zeros(len(hashes), dtype=bool)
        begins[self.first[:-1][self.counts > 0]] = True
        whole = np.flatnonzero((at + size <= last) | (short & begins))
        return mix(total[whole]), whole, np.searchsorted(whole, self.first)


def spans_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum((data.astype(_U) + _U(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, len(data) + 1)[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the bounds of each text in them; a null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    if lower:
        data = _LOWER[data]
    inside = _WORD_BYTE[data]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begin, stop = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    begin[edges] = inside[edges]
    stop[:-1] &= ~inside[1:]
    cut = edges[edges > 0] - 1
    stop[cut] = inside[cut]
    start = np.flatnonzero(begin)
    return Words(data, bounds, start, np.flatnonzero(stop) + 1, np.searchsorted(start, bounds))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of ``column``, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def per_text(reduce, values: np.ndarray, first: np.ndarray, empty: int = 0) -> np.ndarray:
    """``reduce`` (a numpy ufunc) over each text's slice of ``values``; ``empty`` where it has none."""
    out = np.full(len(first) - 1, empty, dtype=values.dtype)
    some = np.flatnonzero(np.diff(first) > 0)
    if len(some):
        out[some] = reduce.reduceat(values, first[:-1][some])
    return out


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, ascending, as 48-bit hashes, with their bounds per text."""
    total = len(first) - 1
    kept, sizes = [], []
    for low in range(0, total, 1 << 16):
        high = min(low + (1 << 16), total)
        owner = np.repeat(np.arange(high - low, dtype=_U), np.diff(first[low : high + 1]))
        keys = np.sort((owner << _U(48)) | (values[first[low] : first[high]] >> _U(16)))
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        sizes.append(np.bincount((keys >> _U(48)).astype(np.int64), minlength=high - low))
        kept.append(keys & _U((1 << 48) - 1))
    return np.concatenate(kept or [np.zeros(0, _U)]), np.concatenate([[0], np.cumsum(np.concatenate(sizes or [np.zeros(0, int)]))])
