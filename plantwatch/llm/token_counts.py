"""Exact token counts at every prefix of a text, for a SentencePiece BPE model.

In BPE, the tokens of a prefix are the tokens of a shorter prefix and one more
token, and exactly one choice of that last token is possible: the one that would not
merge across the seam with the token before it. So counts[i] = counts[i - length of
the last token] + 1, from left to right, without encoding any prefix again. Pieces
never reach over the start of a space-marked word, so this is done once for each
distinct word, and a text's counts are running sums over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.text_arrays import Words, mix64
from plantwatch.llm.word_table import Ragged, Run, distinct_words
from plantwatch.sources.tables import read_table

_MARK = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 1 << 30
# No piece holds one of these characters beside another one, so words can be counted apart.
_BREAKS = b" \t\n\x0b\x0c"
_CONTROL = np.zeros(256, dtype=bool)
_CONTROL[list(_BREAKS[1:])] = True
_CACHE_BITS = 20
# Longer words, such as encoded data or text without spaces, are too few to be counted side by side.
_LONG_WORD = 200


class _Index:
    """Positions of unique 64-bit keys, by two direct look-ups and a search for the few that clash twice."""

    def __init__(self, keys: np.ndarray, bits: int = 21):
        self._keys, self._bits = np.append(keys, 0), bits
        self._tables, rest = [], np.arange(len(keys))
        for shift in (0, 21):
            table = np.full(1 << bits, len(keys), dtype=np.int32)
            slot = self._slot(keys[rest], shift)
            table[slot] = rest
            rest = rest[table[slot] != rest]
            self._tables.append((shift, table))
        order = np.argsort(keys[rest])
        self._rest_keys, self._rest = np.append(keys[rest][order], np.uint64(2**64 - 1)), np.append(rest[order], len(keys))

    def _slot(self, keys: np.ndarray, shift: int) -> np.ndarray:
        return (keys >> np.uint64(shift)) & np.uint64((1 << self._bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        for shift, table in self._tables:
            at = table[self._slot(keys, shift)]
            np.copyto(out, at, where=(self._keys[at] == keys) & (at < len(self._keys) - 1))
        if len(self._rest) > 1:
            at = np.searchsorted(self._rest_keys, keys)
            np.copyto(out, self._rest[at], where=(out < 0) & (self._rest_keys[at] == keys))
        return out


def _no_crossing_of(merges: dict[int, int], made: list[int], left: list[int], right: list[int], a: int, b: int) -> bool:
    """Whether no merge crosses the seam of tokens ``a`` and ``b``; ``merges`` has the rank of each pair, ``made`` that of the merge that made a token."""
    a_until = b_until = _NEVER
    while True:
        rank = merges.get(a << 32 | b, _NEVER)
        if rank < a_until and rank <= b_until:
            return False
        if made[a] < 0 and made[b] < 0:
            return True
        if made[a] > made[b]:
            a, a_until = right[a], made[a]
        else:
            b, b_until = left[b], made[b]


class PrefixCounter:
    """Counts tokens at every prefix of words, for a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        usual = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): k for k, i in enumerate(usual)}
        # Merges that make a better-scored piece come first.
        scores = -np.array([model.get_score(i) for i in usual])
        self._rank = np.unique(scores, return_inverse=True)[1].astype(np.int64)
        pairs = {(pieces[p[:k]], pieces[p[k:]]): i for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces}
        self._pairs = _Index(mix64(np.array([a << 32 | b for a, b in pairs], dtype=np.uint64)))
        self._merged = np.append(np.array(list(pairs.values()), dtype=np.int64), -1)
        self._left = np.full(len(pieces), -1, dtype=np.int64)
        self._right = np.full(len(pieces), -1, dtype=np.int64)
        reached = np.ones(len(pieces), dtype=bool)
        for p, i in pieces.items():
            if len(p) > 1:
                parts = self._last_two([pieces.get(c, -1) for c in p], pairs)
                reached[i] = parts is not None
                if parts:
                    self._left[i], self._right[i] = parts
        texts = [p for p, i in pieces.items() if reached[i]]
        self._longest = max(map(len, texts))
        self._piece_at = {p: pieces[p] for p in texts}
        self._reach: dict[str, int] = {}  # the longest piece that ends with two characters
        for p in texts:
            self._reach[p[-2:]] = max(len(p), self._reach.get(p[-2:], 1))
        made = np.where(self._left >= 0, self._rank, -1).tolist()
        ranks = self._rank.tolist()
        merges = {a << 32 | b: ranks[i] for (a, b), i in pairs.items()}
        self._fits_beside = lru_cache(maxsize=1 << 18)(partial(_no_crossing_of, merges, made, self._left.tolist(), self._right.tolist()))
        self._piece_of = np.append(np.array([pieces[p] for p in texts], dtype=np.int64), -1)
        self._pieces = _Index(np.array([self._hashes(np.array(list(map(ord, p))))[0] for p in texts], dtype=np.uint64))
        self._seen_pair = np.full(1 << _CACHE_BITS, -1, dtype=np.int64)
        self._seen_fit = np.zeros(1 << _CACHE_BITS, dtype=bool)
        self.spaces = lru_cache(maxsize=10_000)(lambda n: int(self.prefix_counts([_MARK * n]).values[-1]) if n else 0)

    def _last_two(self, symbols: list[int], pairs: dict) -> tuple[int, int] | None:
        """The two symbols whose merge completes a piece, or None if BPE doesn't arrive at the whole piece."""
        while len(symbols) > 1:
            found = [(self._rank[m], k) for k in range(len(symbols) - 1) if (m := pairs.get((symbols[k], symbols[k + 1]))) is not None]
            if not found:
                return None
            k = min(found)[1]
            if len(symbols) == 2:
                return symbols[0], symbols[1]
            symbols[k : k + 2] = [pairs[symbols[k], symbols[k + 1]]]
        return None

    @staticmethod
    def _hashes(codes: np.ndarray) -> tuple[np.uint64, np.ndarray]:
        """Hash of a whole code point sequence."""
        h = np.uint64(0)
        with np.errstate(over="ignore"):
            for c in codes.astype(np.uint64):
                h = h * _BASE + c + np.uint64(1)
        return mix64(np.array([h]))[0], codes

    def _fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` can stand side by side: no merge crosses their seam while either is being built."""
        key = a << 32 | b
        slot = (mix64(key.astype(np.uint64)) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        known = self._seen_pair[slot] == key
        fit = self._seen_fit[slot]
        new = np.flatnonzero(~known)
        if len(new):
            fit[new] = self._no_crossing(a[new], b[new])
            self._seen_pair[slot[new]] = key[new]
            self._seen_fit[slot[new]] = fit[new]
            # Two new pairs may share a slot; only the last one's key and answer may stay together.
            self._seen_fit[slot[new]] = np.where(self._seen_pair[slot[new]] == key[new], fit[new], self._seen_fit[slot[new]])
        return fit

    def _no_crossing(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # Walk both merge histories backwards along the seam. a_until: the rank of the merge that used a up.
        fit = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        a_until = np.full(len(a), _NEVER)
        b_until = a_until.copy()
        while len(at):
            merged = self._merged[self._pairs.find(mix64((a << 32 | b).astype(np.uint64)))]
            rank = np.where(merged >= 0, self._rank[merged], _NEVER)
            crosses = (rank < a_until) & (rank <= b_until) & (merged >= 0)
            fit[at[crosses]] = False
            a_made = np.where(self._left[a] >= 0, self._rank[a], -1)
            b_made = np.where(self._left[b] >= 0, self._rank[b], -1)
            go = ~crosses & ((a_made >= 0) | (b_made >= 0))
            # Undo the later of the two merges that made a and b; of equal ones, the left one came first.
            undo_a = a_made > b_made
            a_until, b_until = np.where(undo_a, a_made, a_until)[go], np.where(undo_a, b_until, b_made)[go]
            a, b, at = np.where(undo_a, self._right[a], a)[go], np.where(undo_a, b, self._left[b])[go], at[go]
        return fit

    def _counts_of_long(self, word: str) -> list[int]:
        """The counts of :meth:`prefix_counts` for one word, by plain look-ups."""
        counts, last = [0] * (len(word) + 1), [-1] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self._reach.get(word[max(0, end - 2) : end], 1)), end):
                piece = self._piece_at.get(word[start:end])
                if piece is not None and (last[start] < 0 or self._fits_beside(last[start], piece)):
                    counts[end], last[end] = counts[start] + 1, piece
                    break
            else:
                counts[end] = counts[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
        return counts

    def prefix_counts(self, words: list[str]) -> Ragged:
        """For each word, the number of tokens of each of its prefixes, the empty one first."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        bounds = np.concatenate(([0], np.cumsum(lengths + 1)))
        codes = np.frombuffer("".join(w + "\n" for w in words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        fallback = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF)
        count = np.zeros(len(codes) + 1, dtype=np.int32)
        last = np.full(len(codes) + 1, -1, dtype=np.int64)
        for k in np.flatnonzero(lengths > _LONG_WORD).tolist():
            count[bounds[k] : bounds[k + 1]] = self._counts_of_long(words[k])
        lengths[lengths > _LONG_WORD] = 0
        order = np.argsort(-lengths, kind="stable")
        begins, ordered = bounds[:-1][order], lengths[order]
        powers = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(self._longest, _BASE))))
        running = np.zeros((self._longest + 1, len(words)), dtype=np.uint64)  # word hashes at the last prefixes
        for i in range(1, int(lengths.max(initial=0)) + 1):
            live = int(np.searchsorted(-ordered, -i, side="right"))
            end = begins[:live] + i
            now = running[i % len(running), :live] = running[(i - 1) % len(running), :live] * _BASE + codes[end - 1] + np.uint64(1)
            open_ = np.arange(live)
            for size in range(min(i, self._longest), 0, -1):
                part = now[open_] - running[(i - size) % len(running), open_] * powers[size]
                piece = self._piece_of[self._pieces.find(mix64(part))]
                hit = np.flatnonzero(piece >= 0)
                if not len(hit):
                    continue
                start = end[open_[hit]] - size
                before = last[start]
                good = before < 0  # the word's start, or a character that no piece holds
                check = np.flatnonzero(~good)
                good[check] = self._fits(before[check], piece[hit[check]])
                hit, start = hit[good], start[good]
                last[end[open_[hit]]] = piece[hit]
                count[end[open_[hit]]] = count[start] + 1
                open_ = np.delete(open_, hit)
                if not len(open_):
                    break
            count[end[open_]] = count[end[open_] - 1] + fallback[end[open_] - 1]
        return Ragged(count[:-1], bounds)


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a model file, loaded once for each worker process."""
    return PrefixCounter(path)


class _Gaps(NamedTuple):
    """What stands between the words of a slice."""

    spaces: np.ndarray  # before each word; a text's start counts as one
    controls: np.ndarray  # tokens of control characters and of spaces that no word follows, for each text
    inside: np.ndarray  # the same tokens, by the word they come before
    starts: np.ndarray
    ends: np.ndarray


def _gaps(counter: PrefixCounter, data: np.ndarray, bounds: np.ndarray, words: Words) -> _Gaps:
    solid = np.where(data != 0x20, np.arange(len(data)), -1)
    last_solid = np.concatenate(([-1], np.maximum.accumulate(solid))) if len(data) else np.array([-1])

    def spaces_before(at: np.ndarray, text: np.ndarray) -> np.ndarray:
        run = np.maximum(last_solid[at] + 1, bounds[text])
        return at - run + (run == bounds[text])

    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
    controls = np.flatnonzero(_CONTROL[data])
    filled = np.flatnonzero(np.diff(bounds))
    at = np.concatenate((controls, bounds[1:][filled]))
    text = np.concatenate((np.searchsorted(bounds, controls, side="right") - 1, filled))
    tokens = np.array([counter.spaces(n) for n in spaces_before(at, text).tolist()], dtype=np.int64)
    # After a word or a control character, no space at all means no token; at a text's start it is the mark.
    tokens[: len(controls)] += 1
    tokens[len(controls) :][data[bounds[1:][filled] - 1] != 0x20] = 0
    before = np.searchsorted(words.starts, at)
    inner = before < words.first[1:][text]
    return _Gaps(
        spaces_before(words.starts, text_of),
        np.bincount(text, tokens, len(bounds) - 1).astype(np.int64),
        np.bincount(before[inner], tokens[inner], len(words.starts)).astype(np.int64),
        words.starts,
        words.ends,
    )


class _Counted(NamedTuple):
    begin: int
    end: int
    run: Run
    unit: np.ndarray  # each word's row in prefixes
    prefixes: Ragged
    tokens: np.ndarray  # of each word with the spaces before it

    def totals(self) -> np.ndarray:
        upto = np.concatenate(([0], np.cumsum(self.tokens)))
        return upto[self.run.first[1:]] - upto[self.run.first[:-1]] + self.run.notes.controls


def _counted(column: pa.Array, path: str) -> Iterator[_Counted]:
    counter = prefix_counter(path)
    column = pc.replace_substring(column.cast(pa.large_string()), _MARK, " ")  # the model reads both alike
    for words, runs in distinct_words(column, _BREAKS, partial(_gaps, counter)):
        texts = b"\n".join(words).decode("utf-8", "replace").split("\n")
        # A word with one space before it is the usual case; other cases are added as they occur.
        units = {(k, 1): k for k in range(len(words))}
        rows = []
        for run in runs:
            unit = run.words.astype(np.int64)
            for i in np.flatnonzero(run.notes.spaces != 1).tolist():
                unit[i] = units.setdefault((int(unit[i]), int(run.notes.spaces[i])), len(units))
            rows.append(unit)
        prefixes = counter.prefix_counts([_MARK * spaces + texts[k] for k, spaces in units])
        whole = prefixes.values[prefixes.bounds[1:] - 1].astype(np.int64)
        for run, unit in zip(runs, rows, strict=True):
            yield _Counted(run.begin, run.end, run, unit, prefixes, whole[unit])


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """The number of tokens of every whole text.

    Returns (doc_id, n_bytes, n_tokens), one row for each input row. ``path`` is a SentencePiece BPE model
    without text normalisation, readable on every executor. No begin or end tokens are counted, and strings like ``<s>`` in a
    text are ordinary text. Null and empty texts have 0 bytes and 0 tokens. Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            for part in _counted(batch.column(1), path):
                rows = part.begin, part.end - part.begin
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(*rows), size.slice(*rows), pa.array(part.totals())], ["doc_id", "n_bytes", "n_tokens"]
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def cut_to_budget(docs: DataFrame, path: str, budget: int) -> DataFrame:
    """Every text cut so that its start has at most ``budget`` tokens, read off the stored prefix counts.

    Returns (doc_id, text). Texts within the budget stay whole; a null text becomes an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _counted(batch.column(1), path):
                texts = batch.column(1).slice(part.begin, part.end - part.begin).to_pylist()
                totals, gaps, first = part.totals(), part.run.notes, part.run.first
                upto = np.cumsum(part.tokens + gaps.inside)
                for row in np.flatnonzero(totals > budget).tolist():
                    texts[row] = _cut(texts[row], part, upto, int(first[row]), int(first[row + 1]), budget)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.begin, len(texts)), pa.array([t or "" for t in texts])], ["doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, text string")


def _cut(text: str, part: _Counted, upto: np.ndarray, first: int, after: int, budget: int) -> str:
    gaps = part.run.notes
    before = int(upto[first - 1]) if first else 0
    k = first + int(np.searchsorted(upto[first:after] - before, budget, side="right"))
    raw = text.replace(_MARK, " ").encode()
    origin = int(gaps.starts[first]) - (len(raw) - len(raw.lstrip(_BREAKS))) if first < after else 0
    whole_words = raw[: int(gaps.ends[k - 1]) - origin].decode() if k > first else ""
    if k == after:
        return text[: len(whole_words)]
    left = budget - int(upto[k] - part.tokens[k] - before)
    unit = int(part.unit[k])
    inside = part.prefixes.values[part.prefixes.bounds[unit] : part.prefixes.bounds[unit + 1]]
    fits = int(np.flatnonzero(inside <= left)[-1]) - int(gaps.spaces[k]) if left > 0 else 0
    return text[: len(raw[: int(gaps.starts[k]) - origin].decode()) + fits] if fits > 0 else text[: len(whole_words)]


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of the whole ``documents`` table, and which documents have more than ``limit`` tokens.

    ``tokenizers`` is the folder of tokenizer files (default: $TOKENIZER_DIR).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
