"""Words of texts: as Spark expressions, and as vectors of 64-bit keys for work inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Keys come from a polynomial hash over the UTF-8 bytes, so a whole batch of texts is cut and
hashed with a few vector operations and no loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GAP = "[ \\t-\\r]+"
WORD = "[^ \\t-\\r]+"

#: Texts are worked on in slices of about this many bytes, to bound the memory of the vectors.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def word_array(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluates ``value`` once for all its uses in ``body``, and only where the result is asked for."""
    return F.transform(F.array(value), body)[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit key."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


@lru_cache(maxsize=2)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n (at least) of the hash base and of its inverse modulo 2**64."""
    size = SLICE_BYTES * 2
    return _power_tables(size) if n < size else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """h[i]: hash of the first i bytes; bytes i to j have the key (h[j] - h[i]) * inverse[i]."""
    out = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum((data.astype(_U) + _U(1)) * power_tables(len(data))[0][: len(data)], out=out[1:])
    return out


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a column of texts (null: empty) into slices: first and last row, bytes, and each row's start."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


_GAPS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_keys(data: np.ndarray, starts: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words of a slice, and where each row's words start among them.

    ``lower`` makes A to Z small first; other letters stay as they are.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_GAPS[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = prefix_hashes(_LOWER[data] if lower else data)
    keys = mixed((sums[ends] - sums[begins]) * power_tables(len(data))[1][begins])
    return keys, np.searchsorted(begins, starts)


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words in each text (null: 0)."""
    out = [np.empty(0, dtype=np.int64)]
    for _, _, data, starts in slices(texts):
        inside = ~_GAPS[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = starts[:-1][np.diff(starts) > 0]
        begins[edges] = inside[edges]
        out.append(np.diff(np.concatenate([[0], np.cumsum(begins)])[starts]))
    return np.concatenate(out)


_SPREAD = [_U(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]


def shingle_keys(keys: np.ndarray, starts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows of ``size`` words in each row; a shorter row with words is one window."""
    lengths = np.diff(starts)
    counts = np.where(lengths >= size, lengths - size + 1, (lengths > 0).astype(lengths.dtype))
    begins = np.concatenate([[0], np.cumsum(counts)])
    padded = np.concatenate([keys, np.zeros(size, dtype=_U)])
    at = np.arange(begins[-1]) + np.repeat(starts[:-1] - begins[:-1], counts)
    left = np.repeat(lengths, counts)
    out = np.zeros(len(at), dtype=_U)
    for k in range(size):
        word = padded[at + k]
        if k:
            word = np.where(left > k, word, _U(0))
        out = mixed(out * _SPREAD[k % 5] + word + _U(k))
    return out, begins


def distinct_sets(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts each row's keys and drops repeats."""
    keys = keys.copy()
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        keys[a:b].sort()
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    return keys[new], np.concatenate([[0], np.cumsum(new)])[starts]


def pack(values: np.ndarray) -> bytes:
    """Bytes of equal rank side by side: sorted keys and small numbers then compress well in a shuffle."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T).view(kind).ravel()


def split_points(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of 64-bit keys begins in the sorted ``keys``, and their end."""
    edges = np.array([k * (1 << 64) // buckets for k in range(buckets)], dtype=_U)
    return np.append(np.searchsorted(keys, edges), len(keys))
