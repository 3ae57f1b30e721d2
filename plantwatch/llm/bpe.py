"""Byte-pair encoding and decoding of whole texts with a word-level tokenizer file.

All distinct words of a run of texts are encoded together. An index lists, for each
pair of neighbouring symbols that can merge, every position where it stands. Merges
run in ascending rank; each one rewrites all its positions at once and enters the
new neighbour pairs into the index.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plantwatch.llm.word_table import Ragged, map_runs
from plantwatch.sources.tables import read_table

_NONE = 1 << 30
# Words of these characters need no Unicode normalisation, and Python's classes split them as the tokenizer's do.
_PLAIN = re.compile("[\n!-~À-ÖØ-öø-įı-ž]*")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\w\s]|_)+|\n")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in shown}
    hidden = (b for b in range(256) if b not in letters)
    return [x for _, x in sorted((letters | {b: chr(256 + k) for k, b in enumerate(hidden)}).items())]


class WordBpe:
    """Encoder and decoder for a ``tokenizers`` JSON file: BPE over the bytes of lower-cased words, with word ends."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._library = Tokenizer.from_file(path)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = _byte_letters()
        self._letter_byte = {x: b for b, x in enumerate(letters)}
        self._inner = np.array([vocabulary[x] for x in letters], dtype=np.int64)
        self._last = np.array([vocabulary[x + end] for x in letters], dtype=np.int64)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 16 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        self._into = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        self._doubles = {r for r, (a, b) in enumerate(pairs) if a == b}
        self._order = np.argsort(keys).astype(np.int64)
        self._keys = keys[self._order]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else re.compile("(?!)()")
        tokens = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self._tokens = [tokens.get(i, "").encode() for i in range(max(tokens) + 1)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids`` in UTF-8, special tokens included: the file has no decoder, so tokens are joined by spaces."""
        return b" ".join(map(self._tokens.__getitem__, ids.tolist()))

    def encode_words(self, words: list[bytes]) -> Ragged:
        """The ids of each word; words hold no ASCII white space."""
        pieces: dict[bytes | str, int] = {t: k for k, t in enumerate(self.special)}
        simple = b"\n".join(words).decode("utf-8", "replace")
        texts = simple.split("\n")
        plain = [True] * len(words)
        if "<|" in simple or not _PLAIN.fullmatch(simple):
            plain = [bool(_PLAIN.fullmatch(t)) and "<|" not in t for t in texts]
            simple = "\n".join(t for t, p in zip(texts, plain, strict=True) if p)
        number = defaultdict(count().__next__, {"\n": -1})
        found = np.array([*map(number.__getitem__, _PIECES.findall(simple.lower())), -1], dtype=np.int64)
        del number["\n"]
        pieces |= {p.encode(): k + len(pieces) for p, k in number.items()}
        found[found >= 0] += len(self.special)
        ends = np.flatnonzero(found < 0)
        table = Ragged(found[found >= 0], np.concatenate(([0], ends - np.arange(len(ends)))))
        others = [[pieces.setdefault(p, len(pieces)) for p in self._split(t)] for t, p in zip(texts, plain, strict=True) if not p]
        rows = np.empty(len(words), dtype=np.int64)
        is_plain = np.array(plain, dtype=bool)
        rows[is_plain] = np.arange(is_plain.sum())
        rows[~is_plain] = np.arange(len(others)) + len(table.bounds) - 1
        more = np.cumsum([len(x) for x in others], dtype=np.int64) + table.bounds[-1]
        table = Ragged(np.concatenate((table.values, np.array([i for x in others for i in x], dtype=np.int64))), np.concatenate((table.bounds, more)))
        piece_of = table.take(rows)
        ids = self._merge(list(pieces)[len(self.special) :])
        ids = Ragged(
            np.concatenate((np.array(list(self.special.values()), dtype=np.int64), ids.values)),
            np.concatenate((np.arange(len(self.special)), ids.bounds + len(self.special))),
        )
        got = ids.take(piece_of.values)
        return Ragged(got.values, got.bounds[piece_of.bounds])

    def _split(self, word: str) -> list[bytes | str]:
        """Special tokens and pieces of any word, by the library's own normaliser and splitter."""
        out: list[bytes | str] = []
        for part in self._special.split(word):
            if part in self.special:
                out.append(part)
            elif part:
                split = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(part))
                out += [bytes(map(self._letter_byte.__getitem__, piece)) for piece, _ in split]
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 16 | right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._order[at], _NONE)

    def _merge(self, pieces: list[bytes]) -> Ragged:
        """Merge the bytes of every piece into tokens, all pieces together."""
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        ends = np.cumsum(lengths)
        n = int(lengths.sum())
        raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        # Position n stands for "no neighbour"; its symbol is in no pair.
        symbol = np.append(self._inner[raw], 0xFFFF)
        symbol[ends - 1] = self._last[raw[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[ends - lengths] = n
        rank = np.append(self._rank(symbol[:-1], symbol[after[:-1]]), _NONE)
        active = np.flatnonzero(rank < _NONE)
        active = active[np.argsort(rank[active], kind="stable")]
        ranks, begins = np.unique(rank[active], return_index=True)
        places: dict[int, list[np.ndarray]] = {r: [p] for r, p in zip(ranks.tolist(), np.split(active, begins[1:]), strict=True)} if n else {}
        queue = ranks.tolist()  # ascending, so already a heap
        while queue:
            r = heapq.heappop(queue)
            at = places.pop(r)
            at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
            at = at[rank[at] == r]
            if r in self._doubles:
                at = self._apart(at, after)
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            symbol[at] = self._into[r]
            symbol[gone] = -1
            rank[gone] = _NONE
            after[at] = beyond
            before[beyond] = at
            left = before[at]
            touched = np.concatenate((at, left[left < n]))
            new = self._rank(symbol[touched], symbol[after[touched]])
            rank[touched] = new
            live = new < _NONE
            touched, new = touched[live], new[live]
            if not len(new):
                continue
            order = np.argsort(new, kind="stable")
            touched, new = touched[order], new[order]
            cuts = np.flatnonzero(new[1:] != new[:-1]) + 1
            begin = 0
            for r2, end in zip(new[np.concatenate(([0], cuts))].tolist(), [*cuts.tolist(), len(new)], strict=True):
                if r2 in places:
                    places[r2].append(touched[begin:end])
                else:
                    places[r2] = [touched[begin:end]]
                    heapq.heappush(queue, r2)
                begin = end
        kept = symbol[:-1] >= 0
        return Ragged(symbol[:-1][kept], np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))])

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping places of a symbol pair like (a, a), every other one from the left."""
        kept, blocked = [], -1
        for i in at.tolist():
            if i != blocked:
                kept.append(i)
                blocked = int(after[i])
        return np.array(kept, dtype=np.int64)


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The codec of a tokenizer file, loaded once for each worker process."""
    return WordBpe(path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.Array, Ragged]]:
    codec = word_bpe(path)
    for batch in batches:
        for begin, end, ids in map_runs(batch.column(1), codec.encode_words):
            yield batch.column(0).slice(begin, end - begin), ids


def encode_documents(docs: DataFrame, path: str, text: bool = True) -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Returns (doc_id, ids array<int>, decoded string), or without ``decoded`` if ``text`` is false. ``path`` is a word-level BPE
    file for the tokenizers library, readable on every executor. No special tokens are added; their strings
    inside a text become special tokens, as the library does. A null text is encoded as an empty
    one: no ids. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_bpe(path)
        for doc_id, ids in _encoded(batches, path):
            lists = pa.ListArray.from_arrays(pa.array(ids.bounds, pa.int32()), pa.array(ids.values, pa.int32()))
            columns = {"doc_id": doc_id, "ids": lists}
            if text:
                columns["decoded"] = pa.array([codec.decode(x) for x in _rows(ids)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>" + ", decoded string" * text)


def _rows(ids: Ragged) -> Iterator[np.ndarray]:
    bounds = ids.bounds.tolist()
    return (ids.values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every whole text, and keep what is needed to compare two runs or two implementations.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers) and decoded_sha256 (of the decoded text in UTF-8),
    with one row per input row. See :func:`encode_documents` for nulls and special tokens.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_bpe(path)
        for doc_id, ids in _encoded(batches, path):
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": doc_id,
                    "n_tokens": pa.array(np.diff(ids.bounds)),
                    "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in _rows(ids)],
                    "decoded_sha256": [hashlib.sha256(codec.decode(x)).hexdigest() for x in _rows(ids)],
                }
            )

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_document_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the encoded ``documents`` table; ``tokenizers`` is the folder of tokenizer files (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(read_table(spark, folder, "documents"), path)
