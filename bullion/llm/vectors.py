"""Text of Arrow batches as numpy arrays: bytes, words, their hashes, and packed rows for shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that end a word: white space only, or everything in ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
LINE_END = np.arange(256) == 10

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of several texts in order: text index, first byte, byte after the last, 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, so that arrays per byte stay small."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins and the last ends. Null counts as empty."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string()).fill_null("")
    else:
        column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)[begins[0] : begins[-1]]
    return data, begins - begins[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over the output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


#: A 64-bit code for each byte, so that short strings differ in all bits.
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


#: Powers of a number by exponent are products of two of these: of the exponent's last POWER_BITS bits, and of the rest.
POWER_BITS = 12


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Small tables from which every power of `base` below `count` is one product."""
    low = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full((1 << POWER_BITS) - 1, base, np.uint64)]))
    step = pow(base, 1 << POWER_BITS, 1 << 64)
    return low, np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count >> POWER_BITS, step, np.uint64)]))


class SpanHashes:
    """Hashes of any byte ranges of one buffer, from sums over its prefixes."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        low, high = powers(_BASE, n)
        low *= np.uint64(_BASE)
        self.undo = powers(_BASE_INVERSE, n)
        self.sums = np.zeros(n + 1, np.uint64)
        for k, begin in enumerate(range(0, n, len(low))):
            codes = BYTE_CODES.take(data[begin : begin + len(low)])
            codes *= low[: len(codes)]
            codes *= high[k]
            codes[:1] += self.sums[begin : begin + 1]
            np.cumsum(codes, out=self.sums[begin + 1 : begin + 1 + len(codes)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        low, high = self.undo
        return mixed((self.sums[end] - self.sums[start]) * low[start & (len(low) - 1)] * high[start >> POWER_BITS])


def words(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of bytes that `ends` doesn't mark, never across texts; A-Z are lower-cased if asked."""
    data = LOWER.take(data) if lower else data
    n = len(data)
    inside = ~ends.take(data)
    apart = np.zeros(n + 1, bool)
    apart[offsets] = True
    apart[1:n] |= ~inside[: n - 1] | ~inside[1:n]
    start = np.flatnonzero(inside & apart[:n])
    end = np.flatnonzero(inside & apart[1:]) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, end, SpanHashes(data).of(start, end))


def grams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of n words within a text."""
    count = max(len(found.hash) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + found.hash[k : k + count]
    whole = found.text[:count] == found.text[n - 1 : n - 1 + count]
    return found.text[:count][whole], mixed(total[whole])


def squeezed(rows: np.ndarray) -> bytes:
    """The rows of an array compressed byte by byte: first bytes of all rows, then second ones, and so on."""
    columns = np.ascontiguousarray(rows.view(np.uint8).reshape(len(rows), rows.itemsize).T)
    return len(rows).to_bytes(8, "little") + (pa.compress(columns, "zstd", asbytes=True) if len(rows) else b"")


def unsqueezed(data: bytes, kind: np.dtype) -> np.ndarray:
    """The array that `squeezed` has compressed."""
    if not (size := int.from_bytes(data[:8], "little")):
        return np.zeros(0, kind)
    columns = np.frombuffer(pa.decompress(data[8:], size * kind.itemsize, "zstd"), np.uint8).reshape(kind.itemsize, size)
    return np.ascontiguousarray(columns.T).reshape(-1).view(kind)


def scattered(bucket: np.ndarray, rows: np.ndarray, pack: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> pa.RecordBatch:
    """The rows of a structured array as one binary value for each bucket they go to: (bucket, rows)."""
    order = np.argsort(bucket, kind="stable")
    bucket, rows = bucket[order], rows[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, int)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts[:-1]].astype(np.int32)), pa.array([pack(rows[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())],
        names=["bucket", "rows"],
    )


def gathered(column: pa.ChunkedArray | pa.Array, kind: np.dtype) -> np.ndarray:
    """The structured array of all rows that `scattered` sent to one bucket."""
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)
