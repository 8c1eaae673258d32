"""Words of many texts at once, as 64-bit hashes, with no Python object per word.

Texts stay UTF-8 bytes.  Only ASCII letters are ever lower-cased, so both word kinds below
can be read off single bytes: the bytes of a non-ASCII character are all word bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; working arrays take about 60 times as much at their peak.
BLOCK_BYTES = 1 << 18
PIECE_BYTES = 1 << 17
BASE = 0x9E3779B97F4A7C15
_tables = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_classes(separators: bytes, fold_case: bool) -> np.ndarray:
    """For each byte: 0 if it separates words, else the number it is hashed as."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[list(separators)] = 0
    return table


WHITESPACE = b" \t\n\v\f\r"
#: Runs of anything but ASCII whitespace, with case or without.
SPACED = byte_classes(WHITESPACE, fold_case=False)
SPACED_FOLDED = byte_classes(WHITESPACE, fold_case=True)
#: Runs of ASCII letters and digits and of non-ASCII characters, without case.
ALPHANUMERIC_FOLDED = byte_classes(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins (one offset more than texts); null is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``utf8`` of successive runs of texts, each of about ``size`` bytes or of one longer text."""
    data, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the murmur3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    if len(_tables["up"]) < n:
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            row = np.full(max(n, 2 * PIECE_BYTES), factor, np.uint64)
            row[0] = 1
            _tables[name] = np.multiply.accumulate(row)
    return _tables["up"], _tables["down"]


def hash_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, first byte and end, and the number of the first word of every text (and the end)."""
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    low = 0
    while low < len(data):
        high = min(low + PIECE_BYTES, len(data))
        while high < len(data) and classes[data[high]]:  # never cut a word
            gap = np.flatnonzero(classes[data[high:high + PIECE_BYTES]] == 0)
            high = min(high + (int(gap[0]) if len(gap) else PIECE_BYTES), len(data))
        value = classes[data[low:high]]
        inside = value != 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edge = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, high)] - low
        first[edge] = inside[edge]  # a word ends with its text, even where the next text follows at once
        last[edge - 1] = inside[edge - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(len(value))
        total = np.zeros(len(value) + 1, np.uint64)
        np.cumsum(value * up[:len(value)], out=total[1:])
        hashes.append(mix((total[end] - total[start]) * down[start]))
        starts.append(start + low)
        ends.append(end + low)
        low = high
    start = np.concatenate(starts)
    return np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= np.uint64(BASE)
        total += hashes[k:k + n]
    return mix(total)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct ``width``-word shingles (case-folded); a shorter text is one shingle."""
    hashes, _, _, words = hash_words(data, offsets, SPACED_FOLDED)
    grams = windows(hashes, width)
    for a, b in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(grams[a:b - width + 1])
        else:
            yield windows(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)
