"""Spelling variants of words: groups each rarer spelling under the frequent one that it differs from by one character.

Words are looked up by grams of variable length: a gram grows until it is rare, so lists stay short. One changed
character can only reach the grams that lie over it. So for each word only so many of its rarest grams are looked up that one change can't
reach them all, and the lists found are merged and verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.joins import small_side
from plantwatch.storage import Scratch

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM, LONGEST_GRAM = 2, 6
FREQUENT_GRAMS = 100_000  # at most so many grams of each length are sent to the tasks
_END = "$"


def _lowered(word: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, upper, lower))


def words_of_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of Latin letters in the texts, with A-Z in lower case."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")).select("doc_id", _lowered(F.col("word")).alias("word"))


def _frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that are too frequent to be looked up, unless they can't be longer.

    A gram is frequent if it makes up more than one in ``FREQUENT_GRAMS`` of all, so there are never more than that of a length.
    """
    marked = words.select(F.concat("word", F.lit(_END)).alias("word"))
    places = marked.select("word", F.explode(F.sequence(F.lit(1), F.length("word") - (SHORTEST_GRAM - 1))).alias("at"))
    sizes = F.explode(F.array(*(F.lit(n) for n in range(SHORTEST_GRAM, LONGEST_GRAM + 1)))).alias("size")
    grams = places.select("word", "at", sizes).where("at + size - 1 <= length(word)").select(F.expr("substring(word, at, size)").alias("gram"))
    most = F.greatest(F.lit(20), F.lit(places.count()) / FREQUENT_GRAMS)
    return {r.gram: r["count"] for r in grams.groupBy("gram").count().where(F.col("count") > most).collect()}


def longest_gram(length: int) -> int:
    """Half of a word and its end mark, so that one change never reaches all of its grams."""
    return min(LONGEST_GRAM, (length + 2) // 2)


def grams_of(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, str]]:
    """The gram that begins at each place of the word: the shortest one that isn't frequent, or else the ``longest`` one."""
    word += _END
    grams = []
    for at in range(len(word) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end < min(len(word), at + longest) and word[at:end] in frequent:
            end += 1
        grams.append((at, word[at:end]))
    return grams


def looked_up(grams: list[tuple[int, str]], frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams, as many as it takes for one changed character to leave one of them whole."""
    chosen: list[tuple[int, str]] = []
    for at, gram in sorted(grams, key=lambda g: (frequent.get(g[1], 0), -len(g[1]), g[0])):
        chosen.append((at, gram))
        most = max(sum(a <= place < a + len(g) for a, g in chosen) for place, _ in chosen)
        if len(chosen) > most:
            return chosen
    return grams


def _gram_lists(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """(key, from_start, word, size, letters, probe), with a key for each gram and place: a change leaves a gram's distance from the word's start or from its end, so it is listed under both.

    Places count from 0 at the start, and from -1 at the end. ``probe`` marks the grams that are looked up; the others can be found. A word can be found by
    words of its own length and by shorter ones, whose grams may end earlier. ``letters`` has a bit for each letter of the word.
    """
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows: list[tuple] = []
            for word in batch.column(0).to_pylist():
                letters = 0
                for letter in word:
                    letters |= 1 << (ord(letter) & 31) + (ord(letter) > 127) * 31
                own = grams_of(word, known, longest_gram(len(word)))
                shorter = longest_gram(len(word) - 1)
                found = own if shorter == longest_gram(len(word)) else {*own, *grams_of(word, known, shorter)}
                for grams, probe in ((looked_up(own, known), True), (found, False)):
                    for at, gram in grams:
                        rows.append((gram, at, word, len(word), letters, probe))
                        rows.append((gram, at - len(word) - 1, word, len(word), letters, probe))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["gram", "place", "word", "size", "letters", "probe"])

    lists = words.select("word").mapInArrow(split, "gram string, place long, word string, size long, letters long, probe boolean")
    return lists.select(F.xxhash64("gram", "place").alias("key"), (F.col("place") >= 0).alias("from_start"), "word", "size", "letters", "probe")


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """All pairs (a, b), in both directions, of different words that differ by one inserted, deleted or replaced character.

    ``words`` has one row for each word of at least three characters.
    """
    lists = scratch.store(_gram_lists(words, _frequent_grams(words)), "grams")
    probes = lists.where("probe").select("key", F.col("word").alias("a"), F.col("size").alias("size_a"), F.col("letters").alias("letters_a"))
    # Either word of a pair finds the other, so the shorter one looks for the longer one, and of equally long ones the smaller.
    # In words of one length all places from the start agree.
    later = (F.col("size") == F.col("size_a") + 1) | ((F.col("size") == F.col("size_a")) & F.col("from_start") & (F.col("word") > F.col("a")))
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("letters_a"))) <= 2
    met = probes.join(lists.where("not probe").drop("probe"), "key").where(later & alike)
    pairs = met.where(F.levenshtein("a", "word", 1) == 1).select("a", F.col("word").alias("b")).distinct()
    pairs = scratch.store(pairs, "pairs")
    return pairs.union(pairs.select("b", "a"))


def spelling_variants(words: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """The frequent spelling behind each word.

    ``words`` has a column ``word`` with a row for each occurrence; nulls are ignored. Counted are words of at least ``shortest`` characters (3 or more) that occur ``fewest``
    times. Two words are near if they differ by one inserted, deleted or replaced character. Returns a row for each word:
    word, n (occurrences), n_near (near words), form (the most frequent near word, of equals the smallest, if it occurs at least
    ``times`` as often as the word; else null), form_n (its occurrences) and root (where forms lead to in the end; the word itself if it has none).
    """
    if shortest < 3:
        raise ValueError("words of fewer than 3 characters can't be told apart by their grams")
    scratch = Scratch(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)
    counted = scratch.store(counted, "words")
    near = near_words(counted, scratch).join(small_side(counted.toDF("b", "n_b")), "b")
    best = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("less"), "b")).alias("best"))
    joined = counted.join(best, counted["word"] == best["a"], "left")
    has = -F.col("best.less") >= F.col("n") * times
    formed = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has, F.col("best.b")).alias("form"), F.when(has, -F.col("best.less")).alias("form_n"))
    formed = scratch.store(formed, "formed")
    # Each pass doubles how far a word sees along its forms. Forms grow by ``times``, so few passes reach the end.
    seen = scratch.store(formed.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while not (further := seen.join(seen.toDF("root", "next"), "root")).isEmpty():
        far = further.select("word", "next")
        seen = scratch.replace(seen.join(far, "word", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    result = formed.join(seen, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    found = Scratch(words.sparkSession, "spelling-variants").store(result, "variants")
    scratch.clear()
    return found
