"""Words, lines and word windows of many texts at once, as arrays over their UTF-8 bytes.

All separators are ASCII, and no byte of a longer UTF-8 character is, so cutting bytes cuts characters. A text
column of an Arrow batch is read in place; words are byte ranges and are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in pieces of about this many bytes, so the arrays of a piece stay small.
PIECE_BYTES = 2 << 20
#: Spans are hashed in runs of about this many bytes.
HASH_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD6E8FEB86659FD93 | 1
_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def space_words() -> np.ndarray:
    """Word bytes of ``[^\\x20\\x09-\\x0D]+``: everything but ASCII white space."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def letter_words() -> np.ndarray:
    """Word bytes of lower-cased text that are digits, letters a to z, or not ASCII."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x61:0x7B] = table[0x80:] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case; other letters stay."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that sums of them do not cancel."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n."""
    have = _cache.get(base)
    if have is None or len(have[0]) <= n:
        size = 1 << max(16, int(n + 1).bit_length())
        out = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            out.append(np.cumprod(steps))
        have = _cache[base] = (out[0], out[1])
    return have


def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each span; starts and ends must each be in ascending order."""
    out = np.empty(len(starts), np.uint64)
    values, i = _byte_values(), 0
    while i < len(starts):
        first = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, first + HASH_BYTES, "right")))
        part = data[first:int(ends[j - 1])]
        power, inverse = _powers(_BASE, len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * power[:len(part)], out=total[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values; the i-th starts at value i. Runs may cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    step = 1 << 17
    for i in range(0, n, step):
        part = hashes[i:i + step + size - 1]
        power, inverse = _powers(_WINDOW_BASE, step + size)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[:len(part)], out=total[1:])
        m = len(part) - size + 1
        out[i:i + m] = mix((total[size:] - total[:m]) * inverse[:m])
    return out


class Texts:
    """Some texts of one batch: their bytes, where each begins and ends, and their position in the batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.count = len(offsets) - 1

    def cut(self, table: np.ndarray, data: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes marked in ``table``: starts, ends, and the number of runs in each text."""
        data = self.data if data is None else data
        inside = table[data]
        if not inside.any():
            none = np.empty(0, np.int64)
            return none, none, np.zeros(self.count, np.int64)
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        before = np.empty(len(data), bool)
        before[0], before[1:] = False, inside[:-1]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.empty(len(data), bool)
        after[-1], after[:-1] = False, inside[1:]
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.diff(np.searchsorted(starts, self.offsets))


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in pieces of about ``limit`` bytes, each text whole; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        j = min(j, len(column))
        yield Texts(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], i)
        i = j


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` values each, one after the other."""
    total = int(counts.sum())
    if not total:
        return np.empty(0, np.int64)
    first = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - first, counts)
