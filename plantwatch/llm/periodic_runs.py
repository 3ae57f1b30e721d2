"""Stretches of a text in which the same words come again and again, found exactly.

A dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words, so that equal stretches have equal names. If
a stretch comes again within twice its length, the distance may be a period. Occurrences that close form an arithmetic
progression, of which two members are enough; each proposal is extended as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plantwatch.llm.text_arrays import Words, mix64, text_slices, words_of

_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = "array<struct<start: long, length: long, period: long>>"


class _Factors:
    """Names of all factors whose length is a power of two, for the texts of a slice; equal names mean equal words of the same text."""

    def __init__(self, words: Words):
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        self.begins, self.ends = words.first[:-1][text], words.first[1:][text]
        self.names = [mix64(words.hashes + text.astype(np.uint64) * _ODD)]

    def double(self) -> None:
        """Name the factors that are twice as long as the longest named ones."""
        last, half = self.names[-1], 1 << (len(self.names) - 1)
        longer = np.zeros_like(last)
        longer[:-half] = mix64(last[:-half] * _ODD + last[half:])
        self.names.append(longer)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words after the places ``a`` and ``b`` (further on in the same text) are equal."""
        size = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.names))):
            inside = b + size + (1 << k) <= self.ends[a]
            at = np.flatnonzero(inside)
            at = at[self.names[k][a[at] + size[at]] == self.names[k][b[at] + size[at]]]
            size[at] += 1 << k
        return size


def _proposals(factors: _Factors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (a, b) of equal factors, b - a being at least the factor's length and less than twice that; and the progression's step, or 0.

    Of a progression of three or more places only the first is given. Ends where no text has a factor of that length twice.
    """
    active, found = np.arange(len(factors.ends)), []
    while len(active):
        size = 1 << (len(factors.names) - 1)
        active = active[active + size <= factors.ends[active]]
        keys = factors.names[-1][active]
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], active[order]
        same = keys[1:] == keys[:-1]
        again = np.append(same, False) | np.insert(same, 0, False) if len(keys) else np.empty(0, bool)
        group = np.cumsum(np.insert(~same, 0, False))[again] if len(keys) else np.empty(0, np.int64)
        places = places[again]
        if not len(places):
            break
        ranked = group * np.int64(4 * len(factors.ends)) + places
        low, high = np.searchsorted(ranked, ranked + size), np.searchsorted(ranked, ranked + 2 * size)
        hit = np.flatnonzero(high > low)
        first = places[low[hit]]
        second = places[np.minimum(low[hit] + 1, len(places) - 1)]
        members = (high - low)[hit]
        found.append((places[hit], first, np.where(members > 2, second - first, 0)))
        found.append((places[hit][members == 2], second[members == 2], np.zeros((members == 2).sum(), dtype=np.int64)))
        repeated = np.zeros(len(factors.ends) + size, dtype=bool)
        repeated[places] = True
        active = np.flatnonzero(repeated[:-size] & repeated[size:])
        factors.double()
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def runs_of(words: Words, shortest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in the texts of a slice: (first word, length, period), by first word and period; words are numbered through the slice.

    A run is a stretch of at least ``shortest`` words and two periods that no neighbouring word extends; its period is the smallest one.
    """
    factors = _Factors(words)
    a, b, step = _proposals(factors)

    def opens(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # A run begins where the words before both places differ, or where the text begins.
        return (a == factors.begins[a]) | (factors.names[0][a - 1] != factors.names[0][b - 1])

    # In a progression the factor itself is periodic. Inside such a stretch its first member is enough; where one begins, the
    # words can only go on being equal if both stretches end alike.
    many = np.flatnonzero(step)
    many = many[opens(a[many], a[many] + step[many])]
    ends = [at + step[many] + factors.common(at, at + step[many]) for at in (a[many], b[many])]
    a, b = np.append(a, a[many]), np.append(b, a[many] + ends[1] - ends[0])
    begins = (b > a) & opens(a, b)
    a, b = a[begins], b[begins]
    period = b - a
    length = period + factors.common(a, b)
    long = (length >= 2 * period) & (length >= shortest)
    a, period, length = a[long], period[long], length[long]
    order = np.lexsort((period, length, a))
    a, period, length = a[order], period[order], length[order]
    fresh = np.ones(len(a), dtype=bool)  # a stretch has its smallest period; multiples of that are proposed too
    fresh[1:] = (a[1:] != a[:-1]) | (length[1:] != length[:-1])
    a, length, period = a[fresh], length[fresh], period[fresh]
    order = np.lexsort((period, a))
    return a[order], length[order], period[order]


def _kept(n: int, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Which words no run has after its first period."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) == 0


def _joined(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    at = np.flatnonzero(kept)
    text = np.searchsorted(words.first, at, side="right") - 1
    inner = np.append(text[1:] == text[:-1], False) if len(at) else np.empty(0, bool)
    sizes = words.ends[at] - words.starts[at] + inner
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    source = np.arange(offsets[-1]) + np.repeat(words.starts[at] - offsets[:-1], sizes)
    out = data[source]  # a word and the white space after it
    out[offsets[1:][inner] - 1] = 0x20
    bounds = offsets[np.searchsorted(at, words.first)]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``docs`` with each run of repeated words cut to its first period, and a column ``runs``.

    ``runs`` lists (start, length, period) in words, from 0, by start and then period. Words are what white space divides. A word goes if any run has it
    after that run's first period. The words that stay are joined by single spaces, also in texts without runs; a null text becomes empty and has no runs. Every row
    stays, with its other columns; a column of ``docs`` named runs is replaced.
    """
    names = [c for c in docs.columns if c != "runs"]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index("text"))
            for row, end, data, bounds in text_slices(texts):
                words = words_of(data, bounds)
                start, length, period = runs_of(words, shortest)
                text = np.searchsorted(words.first, start, side="right") - 1
                values = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(length), pa.array(period)], fields=list(_RUN))
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first), pa.int32()), values)
                columns = dict(zip(names, batch.slice(row, end - row).columns, strict=True))
                columns |= {"text": _joined(data, words, _kept(len(words.hashes), start, length, period)), "runs": runs}
                yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([f for f in docs.schema.fields if f.name != "runs"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return docs.select(names).mapInArrow(collapse, f"{fields}, runs {RUNS}")
