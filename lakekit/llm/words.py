"""Words of whole text columns as NumPy arrays: where they lie and 64-bit hashes.

The functions work on the bytes of an Arrow string column, a slice of about a
megabyte at a time, so a task's memory does not depend on the number or length
of its texts beyond the longest single one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 20

#: Bytes that belong to a word: everything but blank and \t \n \v \f \r.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to a word: ASCII letters and digits, and all of UTF-8 beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_first : _last + 1] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; different inputs give different outputs."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One name for each ordered pair of names."""
    return mix(left * U64(0x9E3779B97F4A7C15) + U64(0x632BE59BD9B4E019) ^ right)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (NULL as empty) and the offsets of its texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (with a closing total)."""
    inside = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    if len(data):
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = offsets[:-1] < offsets[1:]
        edges = offsets[:-1][full]
        starts[edges] = inside[edges]
        edges = offsets[1:][full] - 1
        ends[edges] = inside[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    hashes = mix(length.astype(U64) + U64(0x51ED270B9F652295) ^ eight[starts] & _LOW_BYTES[np.minimum(length, 8)])
    done, rest = 8, np.flatnonzero(length > 8)
    while len(rest) and done < 64:
        left = length[rest] - done
        hashes[rest] = combine(hashes[rest], eight[starts[rest] + done] & _LOW_BYTES[np.minimum(left, 8)])
        done += 8
        rest = rest[left > 8]
    for i in rest:
        tail = hashlib.blake2b(data[starts[i] + done : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i : i + 1] = combine(hashes[i : i + 1], np.frombuffer(tail, dtype="<u8"))
    return hashes


def window_hashes(names: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive names, from runs of doubling length."""
    total = len(names) - length + 1
    if total <= 0:
        return np.zeros(0, dtype=U64)
    done, out, power, runs = 0, None, 1, names
    while True:
        if length & power:
            part = runs[done : done + total]
            out = part if out is None else combine(out, part)
            done += power
        power *= 2
        if power > length:
            return out
        half = power // 2
        runs = combine(runs[:-half], runs[half:])


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a run of ``length`` places from one of ``starts``."""
    change = np.bincount(starts, minlength=total + 1) - np.bincount(np.minimum(starts + length, total), minlength=total + 1)
    return np.cumsum(change[:total]) > 0
