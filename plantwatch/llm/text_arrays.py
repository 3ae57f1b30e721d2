"""Words and shingles of whole Arrow text columns, as NumPy arrays.

The helpers work on the UTF-8 bytes of many texts at once, so a task spends its
time in vectorised code instead of a loop over words. A word is a run of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return;
those bytes never occur inside a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
# One random 64-bit value per byte, and an odd base: a word's hash is the sum of byte value x base^position.
_BYTE_VALUES = np.random.default_rng(20260214).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """Words of a slice of texts: 64-bit hashes, byte ranges, and each text's first word (one more entry than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of about ``slice_bytes``; a null counts as an empty text.

    Yields (first row, row after the last, bytes, bounds): text ``i`` of the run is ``bytes[bounds[i]:bounds[i + 1]]``.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def words_of(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False, breaks: bytes | None = None) -> Words:
    """Find and hash every word; ``fold_case`` hashes A-Z as a-z, ``breaks`` names other ASCII characters to split at."""
    space = _SPACE
    if breaks is not None:
        space = np.zeros(256, dtype=bool)
        space[list(breaks)] = True
    solid = ~space[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    opens[inner] = solid[inner]
    starts = np.flatnonzero(opens)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, starts, first)
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    closes[inner - 1] = solid[inner - 1]
    ends = np.flatnonzero(closes) + 1
    lengths = ends - starts
    base = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    base[0] = 1
    powers = np.multiply.accumulate(base)
    chars = data[solid]
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(begins, lengths)
    values = _BYTE_VALUES[_FOLD[chars] if fold_case else chars] * powers[place]
    return Words(mix64(np.add.reduceat(values, begins)), starts, ends, first)


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans that follow each other from the first byte to the last."""
    lengths = np.diff(starts, append=len(data))
    base = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    base[0] = 1
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mix64(np.add.reduceat(_BYTE_VALUES[data] * np.multiply.accumulate(base)[place], starts))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, the whole sequence; a text without words has none.
    """
    h = words.hashes
    runs = np.zeros(max(0, len(h) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + h[k : len(h) - size + 1 + k] if len(runs) else runs
    runs = mix64(runs)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - begin >= size:
            yield np.unique(runs[begin : end - size + 1])
        elif end > begin:
            whole = np.uint64(end - begin)
            with np.errstate(over="ignore"):
                for x in h[begin:end]:
                    whole = whole * np.uint64(_BASE) + x
            yield mix64(np.array([whole]))
        else:
            yield np.empty(0, np.uint64)
