"""Corpus operators against brute force, libraries and round trips, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from plantwatch.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    mixing,
    personal_data,
    substring_dedup,
    token_counts,
    toxicity,
)
from plantwatch.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, count int, label string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéstö", k=rng.randint(2, 9))) for _ in range(n))


def texts() -> list[str | None]:
    """Made-up texts: plain, copied, nearly copied, null, empty, blank, very long, and with unusual characters."""
    base = words(120, 1)
    near = [base.replace(base.split()[k], f"changed{k}", 1) for k in (5, 50, 90)]
    odd = [None, "", "  \n\t ", "one", "two words", "a　b 日本語 é é ﬁ Ⅳ", "x" * 5000, words(6000, 2), "\n", "tail \n", "▁▁a <s> b"]
    return [base, base, *near, base + "\n" + words(300, 3), words(200, 4) + "\n" + base, *odd, "", None, *(words(40, s) for s in range(10, 16))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], i, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def groups(links: list[tuple[int, int]], ids) -> dict[int, int]:
    to = {i: i for i in ids}
    for _ in range(len(to)):
        for a, b in links:
            to[a] = to[b] = min(to[a], to[b])
    return to


def test_components_of_chains_and_stars(spark):
    links = [(k + 1, k) for k in range(100, 140)] + [(1, k) for k in range(2, 60)] + [(7, 7), (200, 150)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for x in links for i in x}
    assert got == groups(links, ids)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates_equal_sql(spark, docs):
    got = sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()))
    documents = docs.select("doc_id", "text").toPandas()
    assert got == sorted(duckdb.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 2048), (5, 80, 2), (2, 60, 3)])
def test_jaccard_groups_equal_brute_force(docs, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block)
    sets = {i: shingles(t, size) for i, t in enumerate(texts())}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = {i: (len(sets[i]), g) for i, g in groups(links, sets).items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(docs, size, percent).collect()}
    assert got == expected
    kept = jaccard_join.one_of_each_group(docs, size, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, g) in expected.items() if i == g}


def test_segment_keys_meet_for_every_similar_pair():
    rng = np.random.default_rng(3)
    for size in [*range(1, 40), 100, 333, 1000]:
        for percent in (60, 80, 90):
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            drop = jaccard_join.differences(size, percent) // 2 if size > 1 else 0
            b = np.unique(np.concatenate((a[drop:], rng.integers(0, 2**64, drop, dtype=np.uint64))))
            common = len(np.intersect1d(a, b))
            if common * 100 >= percent * (len(a) + len(b) - common):
                assert np.intersect1d(jaccard_join.segment_keys(a, percent), jaccard_join.segment_keys(b, percent)).size


def test_mix_meets_targets_and_repeats(docs):
    rows = mixing.mix_quotas(docs, shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts())))
    assert all(r.taken <= 3 * r["size"] for r in rows)
    assert rows == mixing.mix_quotas(docs, shards=4).collect()
    mixed = mixing.mix_documents(docs, shards=4)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.shards) for r in rows)
    assert mixing.mix_quotas(docs.limit(0)).count() == 0


def test_source_targets_reshare_what_is_over():
    got = mixing.source_targets({"b": 100, "a": 10, None: 90, "c": 0})
    assert got["a"] == 30 and got["c"] == 0
    assert got["b"] == pytest.approx(2 * got[None] / 5)
    assert sum(got.values()) == pytest.approx(200)


def test_splitting_tree_keeps_quotas():
    quotas = np.array([7, 0, 100, 13])
    dealt = mixing.split_quotas(quotas, 9, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and dealt.shape == (9, 4)
    assert np.ptp(dealt.sum(axis=1)) <= 2


def test_personal_data_equals_plain_patterns(spark):
    # Addresses and numbers are made up for the test; the card numbers are public test numbers.
    rows = [
        None, "", "a@b.c@d.e x", "a@b.cc+x@y.z", "1.2.3.4.5.6.7.8 001.2.3.255 256.1.1.1 1.2.3", "4111 1111-1111 1111 4111111111111112",
        "+1 (234) 567-8901, +12 +1234567890123456", "é😀 a.b@c-d.e. x..y@z.w", "a@b..c", "1\x012@a.b", "7 " * 4000, "a." * 3000 + "@" + "b." * 3000 + "c",
        "10.0.0.1 127.0.0.1 1.1.1.0 000.00.0.000 0.0.0.256 0001.0.0.00255 0.0.0.0300", 'token = "00aa11bb22cc33dd44ee55ff66aa77bb88cc99dd"',
    ]
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    for r in got:
        expected = []
        for kind, pattern in personal_data.BASE_KINDS.items():
            for m in re.finditer(pattern, rows[r.doc_id] or ""):
                digits = re.sub("[^0-9]", "", m.group())
                doubled = "".join(str(int(c) * (1 + k % 2)) if int(c) * (1 + k % 2) < 10 else str(int(c) * 2 - 9) for k, c in enumerate(digits[::-1]))
                good = {
                    "email": True,
                    "ip": kind == "ip" and max(map(int, m.group().split("."))) <= 255,
                    "card": 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15,
                }
                expected += [(kind, *m.span())] * good[kind]
        assert [(s.kind, s.start, s.end) for s in r.base] == expected
    assert [s.kind for s in got[-1].spans] == ["secret"]


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_encoding_equals_library_and_decodes(docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    digests = {r.doc_id: r for r in bpe.encoding_digests(docs, path).collect()}
    for r in bpe.encode_documents(docs, path).collect():
        ids = library.encode(texts()[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
        assert digests[r.doc_id].n_tokens == len(ids)
        assert digests[r.doc_id].decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_token_counts_equal_library_at_every_budget(docs):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in token_counts.token_counts(docs, path).collect():
        text = texts()[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
    for budget in (0, 3, 40):
        for r in token_counts.cut_to_budget(docs, path, budget).collect():
            assert (texts()[r.doc_id] or "").startswith(r.text) and len(library.encode(r.text)) <= budget


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_token_counts_of_long_words_equal_library():
    """Made-up encoded data, text without spaces, and long runs, at many prefixes."""
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    long_words = ["".join(rng.choices(letters, k=100_000)), "".join(rng.choices("日本語中文字的是不了人我在有他这為之大来", k=3000)), "x" * 3000, words(900, 4).replace(" ", "")]
    counted = token_counts.prefix_counter(path).prefix_counts(["▁" + w for w in long_words] + ["▁short"])
    for k, word in enumerate([*long_words, "short"]):
        counts = counted.values[counted.bounds[k] : counted.bounds[k + 1]]
        assert len(counts) == len(word) + 2
        for n in [len(word), *(rng.randint(1, min(len(word), 2000)) for _ in range(60))]:
            assert counts[n + 1] == len(library.encode(word[:n]))


@pytest.mark.parametrize("block", [4096, 20])
def test_embeddings_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + 0.12 * rng.normal(size=16)).astype(np.float32).tolist() for k in range(150)]
    rows = [(k, v, k % 2 if k % 31 else None) for k, v in enumerate(vectors)]
    rows += [(200, vectors[3], 1), (201, None, 1), (202, [0.0] * 16, 1), (203, [None] + [1.0] * 15, 0), (204, [float("nan")] * 16, 0)]
    usable = [(k, np.array(v, float), x) for k, v, x in rows if k < 201 and x is not None]
    links = [(a, b) for (a, u, x), (b, v, y) in combinations(usable, 2) if x == y and u @ v / np.sqrt((u @ u) * (v @ v)) >= 0.93]
    assert links
    component = groups(links, [r[0] for r in rows])
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        k: (sum(k in x for x in links), component[k], component[k] == k) for k, *_ in rows
    }


def test_repeated_passages_are_cut_once(docs):
    got = {r.doc_id: r for r in substring_dedup.without_repeated_passages(docs).collect()}
    assert len(got) == len(texts())
    base = texts()[0]
    assert got[0].text == base and got[1].removed_bytes > 0.9 * len(base.encode())
    assert got[6].removed_bytes > 0.7 * len(base.encode()) and got[6].text.startswith(texts()[6][:1000])
    assert all(got[i].text == t for i, t in enumerate(texts()) if i >= 7)


def line_shingles(line: str) -> set[str]:
    """Eight characters from every character on."""
    return {line[k : k + 8] for k in range(len(line) - 7)}


def test_toxicity_finds_held_out_texts(spark):
    # Made-up insults: forms of two stems that ordinary texts never have.
    rows, labels = [], []
    for k in range(240):
        toxic = k % 6 == 0
        own = words(60, 1000 + k).split()
        if toxic:
            for at in (3, 20, 41):
                own[at] = random.Random(k + at).choice(["grumblo", "grumbler", "grumbla", "nixwort"])
        rows.append((k, " ".join(own)))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] < 160] + [(None, 1), (5, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known)).collect()}
    held_out = [(score[k] >= 0.3, bool(toxic)) for k, toxic in labels if k >= 160]
    assert all(said for said, toxic in held_out if toxic)
    assert sum(said for said, toxic in held_out if not toxic) <= 3
    assert 0 <= score[900] == score[901] < 0.3
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known.limit(0))).count() == len(rows) + 2


def test_toxicity_model_keeps_every_known_term(spark):
    # Made-up words, each seen after many others.
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(letters[k // 26**p % 26] for p in range(4)) for k in range(210_000)]
    rng, rows = random.Random(8), []
    for _ in range(8):
        rng.shuffle(vocabulary)
        rows += [" ".join(vocabulary[k : k + 5000]) for k in range(0, len(vocabulary), 5000)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic"))
    known = set(model.terms.tolist())
    assert sum(toxicity._hashes([w])[0] in known for w in vocabulary[:500]) >= 499
    assert len(known) > 400_000


def test_toxicity_reads_every_run_of_letters():
    texts = pa.array(["l'idiot", "wort-idiot", "l’Idiot !", "1_idiot", "idiom", "12 34", None])
    _, whole = toxicity._features(texts, toxicity._hashes(["idiot"]), np.array([6.0])).T
    assert whole.tolist() == [3, 3, 3, 6, 0, 0, 0]
    assert [len(x) for x in toxicity._terms([])] == [0, 0]
