"""Vectorised word hashing over whole Arrow text columns.

Operators that compare or count words need a number per word, not the word
itself. ``hash_words`` turns a text column into one flat array of 64-bit word
hashes, reading the column's UTF-8 buffer directly, in steps of about a
megabyte that end between words. No text is cut and no word is split, however
long it is; A-Z count as a-z unless told otherwise, and null texts have no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: Bytes that separate words: white space only, or everything but ASCII letters, digits and non-ASCII.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: What each byte counts as in a hash: itself, or A-Z as a-z.
AS_IT_IS = np.arange(256, dtype=np.uint8)
LOWER_CASE = AS_IT_IS.copy()
LOWER_CASE[0x41:0x5B] += 32


class Words(NamedTuple):
    """Hashes of all words of a batch; text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``.

    ``begins`` and ``ends`` are the words' places in the column's bytes, as ``utf8`` returns them.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, STEP_BYTES + (1 << 16))
            factors = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1)
        return self.up, self.down


_powers = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _step_end(data: np.ndarray, borders: np.ndarray, start: int, separators: np.ndarray) -> int:
    """The end of a step from ``start``: a separator or a text's border at least STEP_BYTES on."""
    at = start + STEP_BYTES
    while at < len(data):
        found = np.flatnonzero(separators[data[at:at + STEP_BYTES]])
        border = borders[np.searchsorted(borders, at)]
        if len(found) or border < at + STEP_BYTES:
            return int(min(border, at + found[0] if len(found) else border))
        at += STEP_BYTES
    return len(data)


def hash_words(texts: pa.Array, separators: np.ndarray, letters: np.ndarray = LOWER_CASE) -> Words:
    """Hash every word of every text, in order."""
    data, borders = utf8(texts)
    hashes, begins, finishes, start = [], [], [], 0
    while start < len(data):
        end = _step_end(data, borders, start, separators)
        part = letters[data[start:end]]
        inside = np.concatenate([[False], ~separators[part], [False]])
        first = np.zeros(len(part) + 1, bool)
        low, high = np.searchsorted(borders, [start, end])
        first[borders[low:high] - start] = True
        first[-1] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
        up, down = _powers.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        begins.append(starts + start)
        finishes.append(ends + start)
        start = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(borders), np.int64), none, none)
    begins = np.concatenate(begins)
    return Words(np.concatenate(hashes), np.searchsorted(begins, borders), begins, np.concatenate(finishes))


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers wait for further tasks, and several may wait beside those at work. What
    they keep of a finished task is missing to the executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def in_parts(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text, or a single longer text.

    After the last one, memory that the task has freed goes back to the system.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = utf8(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and offsets of all runs of ``width`` words; a text of fewer words, but not none, is one run."""
    counts = np.diff(offsets)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], runs)
    last = np.repeat(offsets[1:], runs)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    value = np.zeros(len(at), np.uint64)
    for i in range(width):
        value = mix(value * np.uint64(_BASE) + np.where(at + i < last, padded[at + i], np.uint64(0)) + np.uint64(1))
    return value, out
