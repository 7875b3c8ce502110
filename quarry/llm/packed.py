"""Texts of an Arrow batch as one flat byte array, cut into units and hashed with numpy.

A *chunk* holds the UTF-8 bytes of some whole texts back to back.  *Units* are
the words, lines or bytes of a chunk; ``bounds[i]:bounds[i + 1]`` are those of
text i.  Hashes are polynomials over 64-bit unit values modulo 2**64, so the
hash of any run of units comes from two prefix sums.  Equal runs always get
equal hashes; different runs get equal ones about once in 2**60 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Each byte of a chunk of byte units takes over a hundred bytes of arrays, so those chunks are smaller.
SMALL_CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Chunk:
    first: int  # row of the batch
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Units:
    values: np.ndarray  # uint64, one per unit
    bounds: np.ndarray  # int64, one more than there are texts
    starts: np.ndarray  # first byte of each unit
    ends: np.ndarray  # one past its last byte


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole texts, about ``size`` bytes each; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _powers(kind: str, n: int) -> np.ndarray:
    if len(_POWERS[kind]) < n:
        step = np.full(1 << int(n).bit_length(), _BASE if kind == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        step[0] = 1
        _POWERS[kind] = np.cumprod(step, dtype=np.uint64)
    return _POWERS[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class RunHash:
    """Hashes of runs of units, from prefix sums."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers("up", len(values)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        down = _powers("down", len(self.sums))
        return mix((self.sums[stop] - self.sums[start]) * down[start])


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the bytes of each unit, computed for about a chunk's worth of text at a time."""
    values = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK_BYTES, side="right")))
        begin, stop = starts[first], ends[last - 1]
        hashes = RunHash(_BYTE_VALUES[data[begin:stop]])
        values[first:last] = hashes(starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return values


def byte_units(chunk: Chunk) -> Units:
    at = np.arange(len(chunk.data))
    return Units(_BYTE_VALUES[chunk.data], chunk.offsets, at, at + 1)


def word_units(chunk: Chunk, separators: np.ndarray = _SPACE) -> Units:
    """Words between separator bytes, by default ASCII white space."""
    word = np.zeros(len(chunk.data) + 2, bool)
    np.logical_not(separators[chunk.data], out=word[1:-1])
    first = word[1:] & ~word[:-1]
    last = word[:-1] & ~word[1:]
    cut = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < len(chunk.data))]
    both = cut[word[cut] & word[cut + 1]]  # two texts that meet in the middle of a word
    first[both] = last[both] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    values = _hashed(chunk.data, starts, ends)
    return Units(values, np.searchsorted(starts, chunk.offsets), starts, ends)


def line_units(chunk: Chunk) -> Units:
    """Lines that hold more than white space, without their line feeds."""
    feeds = np.flatnonzero(chunk.data == 0x0A)
    starts = np.union1d(chunk.offsets[:-1], feeds + 1)
    starts = starts[starts < len(chunk.data)]
    ends = chunk.offsets[np.searchsorted(chunk.offsets, starts, side="right")]
    ends = np.minimum(ends, np.append(feeds, len(chunk.data))[np.searchsorted(feeds, starts)])
    ink = np.concatenate(([0], np.cumsum(~_SPACE[chunk.data])))
    full = ink[ends] > ink[starts]
    starts, ends = starts[full], ends[full]
    values = _hashed(chunk.data, starts, ends)
    return Units(values, np.searchsorted(starts, chunk.offsets), starts, ends)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Every unit at which a run of ``length`` units of one text starts."""
    n = int(bounds[-1])
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    return np.flatnonzero(room >= length)


def leftmost_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """For each i, the position of the smallest of ``keys[i:i + width]``, the first one of ties.

    Only the upper 32 bits of a key are compared; runs over the end are cut short.
    """
    best = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        if step < len(best):
            best[:-step] = np.minimum(best[:-step], best[step:])
        span += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
