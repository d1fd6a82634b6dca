"""64-bit hashes of the words and word shingles of many texts at once, with numpy.

A word is a run of bytes other than the ASCII white space characters; letters
A-Z count as a-z.  The functions take an Arrow string array and work on its
UTF-8 buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
SLOTS = np.array([pow(0xD6E8FEB86659FD93, i + 1, 2**64) for i in range(16)], dtype=np.uint64)
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes of text, or of one longer text."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most, side="right")) - 1)
        yield row, stop
        row = stop


def as_texts(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one array of large strings without nulls (null counts as empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def words(texts: pa.Array, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, offsets, starts, ends)``: the words of text i are those from offsets[i] to offsets[i + 1].

    ``starts`` and ``ends`` are byte positions in the texts joined together.
    ``gaps`` tells for each byte value whether it parts words.
    """
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[first:last]
    bounds = bounds - first
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):  # in blocks, so that long texts need little room besides their own
        stop = max(done + 1, int(np.searchsorted(ends, starts[done] + BLOCK_BYTES, side="right")))
        low, high = int(starts[done]), int(ends[stop - 1])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((LOWER[data[low:high]] + np.uint64(1)) * powers(BASE, high - low), out=sums[1:])
        a, b = starts[done:stop] - low, ends[done:stop] - low
        hashes[done:stop] = mixed((sums[b] - sums[a]) * powers(INVERSE, high - low)[a])
        done = stop
    return hashes, np.searchsorted(starts, bounds), starts, ends


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: the distinct ``width``-word shingles of each text, sorted within it.

    A text of fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    hashes, offsets, _, _ = words(texts)
    counts = np.diff(offsets)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n)])
    owner = np.repeat(np.arange(len(n)), n)
    at = np.arange(out_offsets[-1]) - out_offsets[owner] + offsets[owner]
    length = np.minimum(counts, width)[owner]
    out = length.astype(np.uint64)
    for i in range(width):
        there = at + i
        out += np.where(i < length, hashes[np.minimum(there, max(len(hashes) - 1, 0))] * SLOTS[i], np.uint64(0))
    out = mixed(out)
    for a, b in zip(out_offsets[:-1], out_offsets[1:], strict=True):
        out[a:b].sort()
    fresh = np.ones(len(out), dtype=bool)
    fresh[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[fresh], np.concatenate([[0], np.cumsum(np.bincount(owner[fresh], minlength=len(n)))]).astype(np.int64)
