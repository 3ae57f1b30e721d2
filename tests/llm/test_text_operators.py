"""Periodic runs, quality scores, spelling variants, mixes and passages against brute force and held-out texts; all texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from plantwatch.llm import mixing, periodic_runs, quality, spelling, substring_dedup, toxicity
from plantwatch.sources.tables import read_table
from tests.conftest import data_dir


def runs_by_comparing(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) by trying every period at every place, the smallest first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start:
                length = end - start + period
                if length >= max(shortest, 2 * period):
                    found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def periodic_texts() -> list[list[str]]:
    rng = random.Random(11)
    some = [[], ["one"], ["same"] * 300, list("abaababaabaababaababaabaababaabaab") * 2]
    for _ in range(250):
        words: list[str] = []
        while len(words) < rng.randint(0, 70):
            words += [rng.choice("abcdé"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 8))] * rng.randint(1, 6)
        some.append(words)
    return some


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_equal_brute_force(spark, shortest):
    texts = periodic_texts()
    rows = [(k, " \t" + "\n ".join(t), "kept") for k, t in enumerate(texts)] + [(None, None, None)]
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3), shortest)
    assert got.columns == ["doc_id", "text", "runs"]
    for r in got.collect():
        words = texts[r.doc_id] if r.doc_id is not None else []
        expected = runs_by_comparing(words, shortest)
        assert sorted(map(tuple, r.runs)) == expected
        assert [(x.start, x.period) for x in r.runs] == sorted((x.start, x.period) for x in r.runs)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = random.Random(12)

    def plain() -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 90)))

    texts = [plain() for _ in range(400)]
    texts = [t if k % 4 else t.replace(" ", rng.choice(["*** ", "!! ", " | "])) for k, t in enumerate(texts)]
    odd = [(1000, None), (1001, ""), (1002, " \n"), (None, "text"), (1003, "x" * 50_000)]
    docs = spark.createDataFrame([*enumerate(texts), *odd], "doc_id long, text string")
    labels = [(k, int(k % 4 > 0)) for k in range(300)] + [(None, 1), (5, None), (1000, 1)]
    weights = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scored = {r.doc_id: r.score for r in quality.score_quality(docs, weights).collect()}
    right = sum((scored[k] >= 0.7) == (k % 4 > 0) for k in range(300, 400))
    assert right >= 97
    assert scored[1000] == scored[1001] == scored[1002] and all(0 <= s <= 1 for s in scored.values())
    again = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert (weights == again).all()


def test_quality_without_labels_and_with_a_clashing_name(spark):
    docs = spark.createDataFrame([(1, "some text", "old")], "doc_id long, text string, score string")
    weights = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = quality.score_quality(docs, weights)
    assert got.columns == ["doc_id", "text", "score"] and got.first().score == 0.5


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(13)
    counts: dict[str, int] = {}
    for _ in range(150):
        word = "".join(rng.choices(["tion", "an", "er", "é", "st", "a", "b"], k=rng.randint(2, 5)))
        counts[word] = rng.choice([3, 40, 300])
        for _ in range(3):  # misspelled in one place
            k = rng.randrange(len(word))
            counts.setdefault(word[:k] + rng.choice(["", "x", word[k] + "y"]) + word[k + 1 :], rng.randint(3, 9))
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)] * 9
    rng.shuffle(rows)
    listed = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near: dict[str, list[str]] = {w: [] for w in listed}
    for a, b in combinations(listed, 2):
        if one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda v: (-listed[v], v), default=None) for w in listed}
    form = {w: b if b and listed[b] >= 5 * listed[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string"))
    expected = {(w, form[w], root(w), listed[w], len(near[w]), listed.get(form[w])) for w in listed}
    assert {tuple(r) for r in got.collect()} == expected
    assert sum(f is not None for f in form.values()) > 50
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_one_change_leaves_a_gram_that_is_looked_up():
    frequent = {g: 100 for w in ("antion", "nations", "stationed") for a in range(len(w)) for b in range(a + 2, len(w) + 1) for g in [w[a:b]]}
    for word in ("antion", "nations", "stationed"):
        chosen = spelling.looked_up(spelling.grams_of(word, frequent, spelling.longest_gram(len(word))), frequent)
        assert all(any(not at <= place < at + len(gram) for at, gram in chosen) for place in range(len(word) + 1))


def test_words_keep_accents_and_lose_capitals(spark):
    rows = [(1, "Élan ÉTÉ Straße-BAHN x2y"), (2, None), (3, "")]
    got = spelling.words_of_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.word for r in got] == ["Élan", "ÉtÉ", "straße", "bahn", "x", "y"]


def test_sum_closest_to_what_is_wanted():
    rng = random.Random(17)
    for _ in range(60):
        sizes = [rng.randint(1, 40) for _ in range(rng.randint(0, 8))]
        wanted = rng.uniform(0.5, 150)
        sums = [sum(c) for n in range(len(sizes) + 1) for c in combinations(sizes, n)]
        picked = mixing.closest_sum(sizes, wanted)
        assert len(set(picked)) == len(picked)
        assert abs(sum(sizes[k] for k in picked) - wanted) <= min(abs(s - wanted) for s in sums) + 1


def test_small_sources_come_near_their_targets(spark):
    mix = mixing.mixed_documents(spark, data_dir("sf0.001")).join(read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "source"), "doc_id")
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.02 * r.target


def test_mixed_documents_keep_columns_with_clashing_names(spark):
    rows = [(k, "some words here", "ab"[k % 2], k, k, k, k) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _source int, _to int, _shard int, row int")
    got = mixing.mix_documents(docs)
    assert got.columns == docs.columns and set(map(tuple, got.collect())) <= set(rows)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_only_text_that_an_earlier_document_has_is_cut(spark):
    rng = random.Random(18)
    base = "".join(rng.choices("abcdefg hij", k=3000))
    changed = []
    for k in range(0, 3000, 150):  # one letter in 150 is one that the original doesn't have
        changed.append(base[k : k + 70] + "Z" + base[k + 71 : k + 150])
    rows = [(1, base), (2, "".join(changed)), (3, base[700:1900])]
    got = {r.doc_id: r for r in substring_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == base and got[2].text.count("Z") == 20 and len(got[3].text) < 200
    for r in (got[2], got[3]):
        raw = rows[r.doc_id - 1][1]
        assert all(raw[p.begin : p.end] in base for p in r.passages)


def _stands_earlier(rows: dict[int, bytes], doc: int, begin: int, end: int) -> bool:
    raw = rows[doc]
    return any(raw[begin:end] in text for other, text in rows.items() if other < doc) or raw.find(raw[begin:end]) < begin


def test_passages_equal_brute_force(spark):
    """Every shared stretch is cut to its true ends, and nothing that stands nowhere else."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstuvé") for _ in range(rng.randint(2, 9))) for _ in range(4000)]

    def words(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared = [words(n) for n in (51, 60, 80, 120, 300)]
    texts, planted = {}, {}
    for doc in range(1, 121):
        planted[doc] = rng.choice(shared) if doc % 3 else words(5)
        changed = planted[doc]
        if doc % 7 == 0:  # a letter of its own in the middle
            middle = len(changed) // 2
            changed = changed[:middle] + chr(ord("A") + doc // 7) + changed[middle + 1 :]
        texts[doc] = f"{words(40)} {changed} {words(40)}"
    inside = words(70)
    texts[500] = f"{words(30)} {inside} {words(30)} {inside} {words(9)}"
    got = {r.doc_id: r for r in substring_dedup.without_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    raw = {doc: text.encode() for doc, text in texts.items()}
    seen, missed, left = set(), 0, 0
    for doc, text in texts.items():
        for p in got[doc].passages or ():
            assert _stands_earlier(raw, doc, p.begin, p.end)
        assert [c for c in got[doc].text if c.isupper()] == [c for c in text if c.isupper()]
        if doc < 500 and doc % 3 and doc % 7:
            if planted[doc] in seen:
                missed += not got[doc].passages
                left += abs(len(planted[doc].encode()) - got[doc].removed_bytes) > 8
            seen.add(planted[doc])
        elif doc < 500 and doc % 3 == 0:
            assert got[doc].removed_bytes == 0 and got[doc].text == text
    assert missed == 0 and left == 0
    assert got[500].text.count(inside) == 1 and abs(got[500].removed_bytes - len(inside.encode())) <= 8


def test_passages_of_odd_rows(spark):
    """Nulls, empty texts, repeated rows and ids, and columns with the names of the results."""
    text = " ".join(f"word{k * k}" for k in range(90))
    rows = [(1, text, 5, "a"), (1, text, 5, "a"), (2, text, 5, "b"), (2, "short", 5, "c"), (None, text, 5, "d"), (3, None, 5, "e"), (4, "", 5, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed_bytes int, version string")
    got = substring_dedup.without_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "version", "removed_bytes", "passages"]
    kept = sorted((r.version, r.text) for r in got.collect())
    assert kept == [("a", text), ("a", text), ("b", ""), ("c", "short"), ("d", text), ("e", None), ("f", "")]
    assert substring_dedup.without_repeated_passages(docs.limit(0)).count() == 0


def test_toxicity_replaces_a_column_of_its_name(spark):
    docs = spark.createDataFrame([(k, "vile words" if k % 2 else "kind words", "old") for k in range(8)] + [(9, None, "old")], "doc_id long, text string, score string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic").where("doc_id < 8")
    got = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    assert got.columns == ["doc_id", "text", "score"]
    assert all(0 <= r.score <= 1 for r in got.collect()) and got.count() == 9
