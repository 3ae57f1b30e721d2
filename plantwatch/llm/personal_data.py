r"""Personal data in texts, with DataFrame functions only.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Other
identifiers, such as access tokens, have no fixed form. For these, four weak labelers
vote on every candidate: a pattern, a word list, the punctuation around it and its mix of
characters. Expectation-maximisation estimates how reliable each labeler is from how
often they agree, without any labelled text, and a logistic classifier trained on
the result decides.

The patterns below match the same spans as the plain ones in ``BASE_KINDS``, but in linear time and
without deep recursion on very long texts: separators inside a number or a domain are first
replaced by a control character, so that a single character class can run over them.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.sources.tables import read_table

#: Kinds with a fixed pattern, in the order in which spans are listed. Matches are the leftmost ones and don't overlap.
BASE_KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOCAL = r"A-Za-z0-9._%+\x02-"
_EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++\x02[A-Za-z0-9\x02-]++"
_IP = r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9][0-9\x01]++"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Candidates for the labelers: runs of letters and digits in which a letter follows a digit.
_TOKEN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9]++[A-Za-z])[A-Za-z0-9]{12,}+"
_CUES = r"(?i)(?:token|secret|passw(?:or)?[dt]|api.?key|key|clave|cl[eé]|mot de passe|schl[uü]ssel|ssn|iban)\W{0,6}$"
_SPAN = "array<struct<kind: string, start: int, end: int, text: string>>"


def _spans(kind: str, text: Column, pattern: str, good) -> Column:
    """Matches of ``pattern`` that pass ``good``, with their positions in code points (end exclusive)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    # A match starts after all matches and the text between them so far. The text after the last match has no match beside it.
    placed = F.aggregate(
        F.arrays_zip(found.alias("hit"), between.alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("at"),
            F.when(
                good(x["hit"]),
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            F.lit(kind).alias("kind"),
                            (done["at"] + F.length(x["gap"])).alias("start"),
                            (done["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
                            x["hit"].alias("text"),
                        )
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return placed


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def with_base_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column of spans for each of :data:`BASE_KINDS`."""
    clean = F.translate(F.coalesce("text", F.lit("")), "\x01\x02", "\n\n")
    numbers = F.regexp_replace("_clean", r"[ -](?<=[0-9].)(?=[0-9])", "\x01")
    domains = F.regexp_replace("_clean", r"\.(?<=[A-Za-z0-9-].)(?=[A-Za-z0-9-])", "\x02")
    none = F.array().cast(_SPAN)
    digits = F.col("_numbers").isNotNull()
    return (
        docs.withColumn("_clean", clean)
        .withColumns({"_numbers": F.when(F.col("_clean").rlike("[0-9]"), numbers), "_domains": F.when(F.contains("_clean", F.lit("@")), domains).otherwise("")})
        .withColumns(
            {
                "email": F.when(F.contains("_clean", F.lit("@")), _spans("email", F.col("_domains"), _EMAIL, lambda x: x.isNotNull())).otherwise(none),
                "ip": F.when(digits, _spans("ip", F.col("_clean"), _IP, lambda x: x.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"))).otherwise(none),
                "card": F.when(digits, _spans("card", F.col("_numbers"), _CARD, lambda x: F.length(_digits(x)).between(13, 19) & F.call_function("luhn_check", _digits(x)))).otherwise(none),
                "phone": F.when(F.contains("_clean", F.lit("+")), _spans("phone", F.col("_clean"), BASE_KINDS["phone"], lambda x: F.length(_digits(x)).between(9, 15))).otherwise(none),
            }
        )
        .drop("_clean", "_numbers", "_domains")
    )


def _vote(x: Column) -> Column:
    return x.cast("int")


def _candidates(text: Column) -> Column:
    """Tokens that mix letters and digits, each with the votes of the four labelers; null if the text can't have any."""
    found = F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))
    between = F.split(text, _TOKEN, -1)
    placed = F.zip_with(
        _spans("secret", text, _TOKEN, lambda x: x.isNotNull()),
        F.zip_with(F.slice(between, F.lit(1), F.size(found)), F.slice(between, F.lit(2), F.size(found)), lambda a, b: F.struct(F.right(a, F.lit(24)).alias("before"), F.left(b, F.lit(1)).alias("after"))),
        lambda span, around: F.struct(span.alias("span"), around.alias("around")),
    )
    voted = F.transform(
        placed,
        lambda x: F.struct(
            x["span"].alias("span"),
            F.array(
                _vote(x["span"]["text"].rlike("^(?:[0-9a-f]{24,}|[0-9A-F]{24,})$")),
                _vote(x["around"]["before"].rlike(_CUES)),
                _vote(x["around"]["before"].rlike("[=:] ?[\"']?$") | x["around"]["after"].isin("\"", "'")),
                _vote(F.regexp_count(x["span"]["text"], F.lit("[0-9][A-Za-z]")) >= 4),
            ).alias("votes"),
        ),
    )
    return F.when(text.rlike("[0-9][A-Za-z]"), voted)


def estimate_reliability(counts: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How likely a candidate with each combination of votes is personal data, by expectation-maximisation.

    ``counts`` says how often each combination occurs. The labelers are taken to err independently. Returns all combinations and
    their probabilities; the first guess is that labelers are right four times out of five.
    """
    votes = np.array(list(product((0, 1), repeat=4)))
    n = np.array([counts.get(tuple(v), 0) for v in votes.tolist()], dtype=float)
    share, yes, no = 0.5, np.full(4, 0.8), np.full(4, 0.2)
    for _ in range(rounds):
        p = share * np.prod(np.where(votes == 1, yes, 1 - yes), axis=1)
        q = (1 - share) * np.prod(np.where(votes == 1, no, 1 - no), axis=1)
        positive = p / (p + q)
        # One invented candidate of each kind keeps the estimates off 0 and 1.
        share = (n @ positive + 1) / (n.sum() + 2)
        yes = ((n * positive) @ votes + 0.8) / (n @ positive + 1)
        no = ((n * (1 - positive)) @ votes + 0.2) / (n @ (1 - positive) + 1)
    return votes, positive


def train_classifier(votes: np.ndarray, positive: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression of the estimated labels on the votes; returns the constant and a weight for each labeler."""
    x = np.column_stack((np.ones(len(votes)), votes))
    w = np.zeros(x.shape[1])
    weight = counts / max(1.0, counts.sum()) + 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(5), x.T @ (weight * (positive - p)) - 1e-4 * w), -3, 3)
    return w


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns (doc_id, base, spans), one row for each input row: arrays of (kind, start, end, text) in the order of kinds, then by start. ``base`` has
    the matches of :data:`BASE_KINDS` that pass their checks (numbers of an IP address at most 255; 13 to 19 digits of a card with a right check
    digit; 9 to 15 digits of a phone number), ``spans`` also what the labelers found (kind ``secret``). Positions are code points, the end exclusive. A null text is searched as an
    empty one. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    seen = docs.select(F.explode(_candidates(text)).alias("c")).groupBy("c.votes").count().collect()
    counts = {tuple(r["votes"]): r["count"] for r in seen}
    votes, positive = estimate_reliability(counts)
    weights = train_classifier(votes, positive, np.array([counts.get(tuple(v), 0) for v in votes.tolist()], dtype=float)).tolist()

    def sure(candidate: Column) -> Column:
        return sum((F.get(candidate["votes"], F.lit(k)) * w for k, w in enumerate(weights[1:])), F.lit(weights[0])) > 0

    found = with_base_spans(docs.select("doc_id", "text")).withColumn("candidates", _candidates(text))
    added = F.coalesce(F.transform(F.filter("candidates", sure), lambda c: c["span"]), F.array().cast(_SPAN))
    return found.select("doc_id", *BASE_KINDS, F.concat(*BASE_KINDS).alias("base"), F.concat(*BASE_KINDS, added).alias("spans"))


def _listed(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in the whole ``documents`` table.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (SHA-256 of the base spans as ``kind:start:end``, joined by commas) and spans (all spans, joined likewise).
    """
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = (F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
