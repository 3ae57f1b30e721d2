"""Work done once for each distinct word of a run of texts, then looked up for every occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from plantwatch.llm.text_arrays import Words, text_slices, words_of

#: Texts are taken together up to about this many bytes, so that their distinct words are worked on once.
RUN_BYTES = 4 << 20


class Ragged(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, one after another."""
        lengths = (self.bounds[1:] - self.bounds[:-1])[rows]
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        index = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1][rows] - bounds[:-1], lengths)
        return Ragged(self.values[index], bounds)


class Run(NamedTuple):
    """A slice of texts: its rows, for each word its number among the run's distinct words, and what ``notes`` found."""

    begin: int
    end: int
    words: np.ndarray
    first: np.ndarray
    notes: Any


def distinct_words(
    column: pa.Array, breaks: bytes | None = None, notes: Callable[[np.ndarray, np.ndarray, Words], Any] | None = None, run_bytes: int = RUN_BYTES
) -> Iterator[tuple[list[bytes], list[Run]]]:
    """For each run of texts: its distinct words, and where they occur.

    ``notes`` may look at the bytes of each slice (data, bounds, words) while they are at hand.
    """
    hashes: list[np.ndarray] = []
    spelled: list[list[bytes]] = []
    parts: list[tuple] = []
    size = 0
    for begin, end, data, bounds in text_slices(column):
        words = words_of(data, bounds, breaks=breaks)
        own, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        spelled.append([raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
        hashes.append(own)
        parts.append((begin, end, inverse.astype(np.int32), words.first, notes(data, bounds, words) if notes else None))
        size += len(data)
        if size >= run_bytes:
            yield _join(hashes, spelled, parts)
            hashes, spelled, parts, size = [], [], [], 0
    if parts:
        yield _join(hashes, spelled, parts)


def _join(hashes: list[np.ndarray], spelled: list[list[bytes]], parts: list[tuple]) -> tuple[list[bytes], list[Run]]:
    _, at, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    every = [w for s in spelled for w in s]
    number = np.split(number, np.cumsum([len(h) for h in hashes])[:-1])
    return [every[i] for i in at.tolist()], [Run(b, e, n[inverse], first, note) for (b, e, inverse, first, note), n in zip(parts, number, strict=True)]


def map_runs(column: pa.Array, work: Callable[[list[bytes]], Ragged]) -> Iterator[tuple[int, int, Ragged]]:
    """Apply ``work`` to the distinct words; yields (first row, row after the last, the joined results of each text)."""
    for words, runs in distinct_words(column):
        table = work(words)
        for run in runs:
            got = table.take(run.words)
            yield run.begin, run.end, Ragged(got.values, got.bounds[run.first])
