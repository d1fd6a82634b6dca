"""Suffix arrays of byte strings by induced sorting, in numpy, and the long repeats that they show.

The suffixes are classified by whether they are smaller than their right
neighbour, the substrings between leftmost-smaller suffixes are named in order
and the names of neighbours paired recursively, and from these suffixes the
whole array is induced in two passes.  Suffixes are induced in waves, a bucket
at a time, so every step works on whole arrays.

Only the first ``width`` bytes of suffixes are told apart.  That is enough to
bring all strings of that length that are equal next to each other.
"""

from __future__ import annotations

import numpy as np

END = 0xFF  # never a byte of UTF-8 text; parts the texts joined in one array


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the last is not."""
    change = np.zeros(len(text), dtype=np.int8)
    change[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    at = np.where(change != 0, np.arange(len(text)), len(text) - 1)
    return change[np.minimum.accumulate(at[::-1])[::-1]] > 0


def ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def order_leftmost(text: np.ndarray, leftmost: np.ndarray, width: int) -> np.ndarray:
    """The leftmost-smaller suffixes, sorted by at least their first ``width`` bytes."""
    lengths = np.diff(leftmost, append=len(text) - 1) + 1
    padded = np.concatenate([text, np.full(8, END, dtype=np.uint8)])
    names, offset = np.zeros(len(leftmost), dtype=np.uint64), 0
    while offset == 0 or (lengths > offset).any():
        block = np.zeros(len(leftmost), dtype=np.uint64)
        for i in range(offset, offset + 8):  # a substring that ends sorts behind those that go on
            byte = np.where(i < lengths, padded[np.minimum(leftmost + i, len(text))], np.uint8(END))
            block = block << np.uint64(8) | byte.astype(np.uint64)
        names = ranks(block) if offset == 0 else ranks(names << np.uint64(32) | ranks(block))
        offset += 8
    return np.argsort(pair_names(names, 1, width), kind="stable")


def pair_names(names: np.ndarray, span: int, width: int) -> np.ndarray:
    """Names of suffixes, from names that each cover ``span`` substrings (of two bytes or more)."""
    if 2 * span > width or len(names) == 0 or int(names.max()) + 1 == len(names):
        return names
    after = np.zeros_like(names)
    after[:-span] = names[span:] + np.uint64(1)
    return pair_names(ranks(names << np.uint64(32) | after), 2 * span, width)


def suffix_array(text: np.ndarray, width: int) -> np.ndarray:
    """Starts of all suffixes, in the order of their first ``width`` bytes or more."""
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    leftmost = leftmost[order_leftmost(text, leftmost, width)] if len(leftmost) else leftmost
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    array = np.empty(len(text), dtype=np.int64)
    heads, tails = ends - sizes, ends.copy()

    def induce(sorted_suffixes: np.ndarray, up: bool) -> None:
        before = sorted_suffixes[sorted_suffixes > 0] - 1
        before = before[smaller[before] != up]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        counts = np.bincount(first, minlength=256)
        rank = np.arange(len(first)) - (np.cumsum(counts) - counts)[first]
        if up:
            array[heads[first] + rank] = before
            heads[:] += counts
        else:
            array[tails[first] - 1 - rank] = before
            tails[:] -= counts

    cuts = np.searchsorted(text[leftmost], np.arange(257))
    induce(np.array([len(text)]), True)
    for byte in np.flatnonzero(sizes):
        done = ends[byte] - sizes[byte]
        while done < heads[byte]:
            done, wave = heads[byte], array[done:heads[byte]]
            induce(wave, True)
        induce(leftmost[cuts[byte]:cuts[byte + 1]], True)
    for byte in np.flatnonzero(sizes)[::-1]:
        done = ends[byte]
        while done > tails[byte]:
            done, wave = tails[byte], array[tails[byte]:done][::-1]
            induce(wave, False)
        induce(array[ends[byte] - sizes[byte]:heads[byte]][::-1], False)
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(previous, common)`` in text order: the suffix before each in the array, and their common prefix.

    If the suffixes one byte earlier are neighbours too, the prefix is theirs
    less one byte; only the others are compared.  ``fresh`` marks starts that
    are compared in any case, the first of every joined text.
    """
    previous = np.full(len(text), -1, dtype=np.int64)
    previous[array[1:]] = array[:-1]
    follows = np.zeros(len(text), dtype=bool)
    follows[1:] = (previous[1:] == previous[:-1] + 1) & (previous[1:] > 0) & (text[:-1] == text[previous[1:] - 1])
    compared = np.flatnonzero(~follows | fresh)
    padded = np.concatenate([text, np.full(16, END, dtype=np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded, shape=(len(text) + 8, 8), strides=(1, 1))
    common = np.zeros(len(text), dtype=np.int64)
    left, right = compared[previous[compared] >= 0], previous[compared[previous[compared] >= 0]]
    start = left
    while len(left):
        same = eight[left] == eight[right]
        ended = eight[left] == END
        stop = ~same | ended
        whole = ~stop.any(axis=1)
        common[start] += np.where(whole, 8, stop.argmax(axis=1))
        start, left, right = start[whole], left[whole] + 8, right[whole] + 8
        inside = right < len(text)
        start, left, right = start[inside], left[inside], right[inside]
    last = np.zeros(len(text), dtype=np.int64)
    last[compared] = compared
    last = np.maximum.accumulate(last)
    return previous, np.maximum(common[last] - (np.arange(len(text)) - last), 0)


def repeated_starts(texts: list[bytes], width: int) -> list[np.ndarray]:
    """For each text, the starts of strings of ``width`` bytes that also start elsewhere in these texts."""
    text = np.frombuffer(b"".join(t + bytes([END]) for t in texts), dtype=np.uint8)
    lengths = np.array([len(t) + 1 for t in texts])
    firsts = np.cumsum(lengths) - lengths
    fresh = np.zeros(len(text), dtype=bool)
    fresh[firsts] = True
    previous, common = common_prefixes(text, suffix_array(text, width), fresh)
    long = np.flatnonzero(common >= width)
    repeated = np.zeros(len(text), dtype=bool)
    repeated[long] = repeated[previous[long]] = True
    return [np.flatnonzero(repeated[a:a + n]) for a, n in zip(firsts, lengths, strict=True)]
