"""Personal data in texts: mail addresses, IP addresses, card numbers and phone numbers.

Matches of strict patterns always count.  Wider patterns propose more spans, such
as a number without its country code or an address written with "(at)".  On each
span five labelers vote for, against or not at all: the kind's own check, its layout,
a gazetteer, words in front of it and the characters around it.  Expectation
maximisation over the counts of all vote patterns estimates how reliable every
labeler is.  What the votes say together then trains a logistic classifier over
the form and surroundings of a span, which decides on the proposed ones.

Spark reads the texts once; after that only spans are handled.  The driver sees
one row per vote pattern and at most ``TRAINING_SPANS`` different spans of a kind.
Missing and empty texts hold no span.  Repeated rows are judged alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.ordering import stored
from ridelake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("check", "layout", "gazetteer", "context", "surroundings")
#: Least probability of a span that no strict pattern matches.
LEAST_PROBABILITY = 0.8
#: Different spans of one kind that the classifier is fitted on, picked by hash.
TRAINING_SPANS = 20_000
WEIGHTS = 4096
#: Characters in front of a span that the context labeler reads.
CONTEXT = 48

_SPAN = "struct<kind:int,start:int,end:int,strict:boolean,votes:int,features:array<int>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_MARKS = ("(at)", "[at]", "{at}", " @", "@ ")
_SPELLED = re.compile(r"(?: ?[(\[{]at[)\]}] ?| @ ?|@ )[A-Za-z0-9-]+(?: ?(?:[(\[{]dot[)\]}]|\.) ?[A-Za-z0-9-]+)+")
_BRACKETED = re.compile(r"(?<![0-9\]])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}(?![0-9\[])")
_GROUPED = re.compile(r"(?<![0-9.+-])\(?[0-9]{2,5}\)?(?:[ .-]\(?[0-9]{2,6}\)?){1,5}(?![0-9])")
_WORD = re.compile(r"[^\W\d_]+")

#: Words that announce each kind, in English, German, French and Spanish.
ANNOUNCING = (
    {"email", "mail", "contact", "write", "kontakt", "courriel", "correo", "adresse"},
    {"ip", "host", "server", "client", "login", "address", "adresse", "dirección"},
    {"card", "visa", "mastercard", "amex", "credit", "debit", "karte", "kreditkarte", "carte", "tarjeta"},
    {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "handy", "téléphone", "appelez", "teléfono", "llame"},
)
#: Words that announce another kind of number.
MISLEADING = {"version", "release", "isbn", "issn", "doi", "order", "invoice", "section", "page", "pages", "figure", "serial", "build", "part", "token", "hash", "years", "date"}
#: Frequent last parts of domain names.
TOP_DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "eu", "de", "fr", "es", "it", "nl", "uk", "us", "ca", "au", "ch", "at", "be", "mx", "in", "jp", "cn", "ru", "pl", "se"}
#: First digits of card numbers, by which issuers are known.
ISSUERS = ("4", "51", "52", "53", "54", "55", "22", "23", "24", "25", "26", "27", "30", "34", "35", "36", "37", "38", "6011", "62", "64", "65")
#: First digits that no country code has.
NO_COUNTRY = ("0", "28", "83", "89")


def passes_luhn(digits: str) -> bool:
    """The check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def _local_part(text: str, least: int, at: int) -> int:
    """Where the name in front of the sign at ``at`` starts, not before ``least``."""
    before = text[max(least, text.rfind("@", least, at) + 1) : at]
    return at - len(before) + len(before.rstrip(_LOCAL))


def strict_spans(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """Kind, start, end, and whether the check passes, of each match of the strict patterns.

    The time is linear in the text, also in long runs of letters or digits.
    """
    done = 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = _local_part(text, done, domain.start())
        if start < domain.start():
            done = domain.end()
            yield 0, start, done, True
    for run in _DOTTED.finditer(text):
        parts, at = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            end = at + sum(map(len, parts[i : i + 4])) + 3
            values = [p.lstrip("0") or "0" for p in parts[i : i + 4]]
            yield 1, at, end, all(len(v) < 4 and int(v) < 256 for v in values)
            at = end + 1
    for run in _NUMBER.finditer(text):
        if run.end() - run.start() > 13 and len(digits := _digits(run.group())) > 13:
            yield 2, *run.span(), 16 <= len(digits) <= 19 and passes_luhn(digits)
    for run in _PHONE.finditer(text) if "+" in text else ():
        yield 3, *run.span(), 8 <= len(_digits(run.group())) <= 15


def wider_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of what may be personal data although no strict pattern matches."""
    if any(mark in text for mark in _SPELLED_MARKS):
        for domain in _SPELLED.finditer(text):
            start = _local_part(text, 0, domain.start())
            if start < domain.start():
                yield 0, start, domain.end()
    for run in _BRACKETED.finditer(text) if "[.]" in text else ():
        if all(int(part) < 256 for part in run.group().split("[.]")):
            yield 1, *run.span()
    for run in _GROUPED.finditer(text):
        if 7 <= len(_digits(run.group())) <= 13:
            yield 3, *run.span()


def find_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """Strict matches, and proposed spans that overlap none of them nor each other, by kind and place."""
    matches = list(strict_spans(text))
    proposed = [m[:3] for m in matches if not m[3] and m[0] != 1 and m[2] - m[1] < 32]
    proposed += wider_spans(text)
    found = [m for m in matches if m[3]]
    if proposed:
        taken = bytearray(len(text))
        for _, start, end, _ in found:
            taken[start:end] = b"x" * (end - start)
        for kind, start, end in proposed:
            if taken.find(b"x", start, end) < 0:
                taken[start:end] = b"x" * (end - start)
                found.append((kind, start, end, False))
    return sorted(found)


def _layout(kind: int, span: str, groups: list[str]) -> int:
    if kind == 0:
        return 1 if span[0].isalpha() and " " not in span else 0
    if kind == 1:
        return 1 if all(g[0] != "0" or g == "0" for g in groups) and len(max(groups, key=len)) > 1 else -1
    sizes = [len(g) for g in groups]
    if kind == 2:
        return 1 if len(sizes) == 1 or set(sizes[:-1]) == {4} or sizes[:2] == [4, 6] else -1
    if span[0] in "+(":
        return 1
    return 1 if sizes == [3, 3, 4] or (span[0] == "0" and sum(sizes) > 8 and sizes[0] > 2) else -1


def _gazetteer(kind: int, span: str, groups: list[str]) -> int:
    if kind == 0:
        last = (_WORD.findall(span) or [""])[-1].lower()
        return 1 if last in TOP_DOMAINS else 0 if len(last) > 1 else -1
    if kind == 1:
        return 1 if 0 < int(groups[0][:4]) < 224 else -1
    if kind == 2:
        return 1 if groups[0].startswith(ISSUERS) else -1
    return -1 if groups[0].startswith(NO_COUNTRY) == (span[0] == "+") else 1


def judge(text: str, kind: int, start: int, end: int, strict: bool) -> tuple[int, list[int]]:
    """The labelers' votes as digits to base 3 (0 against, 1 none, 2 for), and the classifier's features of a span."""
    span, groups = text[start:end], re.findall("[0-9]+", text[start:end]) or ["0"]
    before, after = text[start - 1 : start] or " ", text[end : end + 1] or " "
    words = _WORD.findall(text[max(start - CONTEXT, 0) : start].lower())[:-5:-1]
    told = next((1 if w in ANNOUNCING[kind] else -1 for w in words if w in ANNOUNCING[kind] or w in MISLEADING), 0)
    joined = before.isalnum() or before in "_/=#$%.-" or after.isalnum() or after in "_/=%"
    votes = (1 if strict else -1, _layout(kind, span, groups), _gazetteer(kind, span, groups), told, -1 if joined else 1)
    shape = re.sub("[0-9]", "9", re.sub(r"[^\W\d_]+", "a", span))[:40]
    facts = [f"{name}{vote}" for name, vote in zip(LABELERS, votes, strict=True)]
    facts += ["", shape, f"<{'a' if before.isalnum() else before}", f">{'a' if after.isalnum() else after}", f"{len(groups)} groups"]
    features = sorted({zlib.crc32(f"{kind} {fact}".encode()) % WEIGHTS for fact in facts})
    return sum((v + 1) * 3**i for i, v in enumerate(votes)), features


def spans_of(text: Column) -> Column:
    """All strict matches and proposed spans of a text, with their votes and features."""

    @F.pandas_udf(f"array<{_SPAN}>")
    def of(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "strict", "votes", "features")
        return pd.Series([[dict(zip(names, (*s, *judge(t, *s)), strict=True)) for s in find_spans(t)] for t in texts], dtype=object)

    return of(F.coalesce(text, F.lit("")))


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation: how probable each vote pattern is personal data, and each labeler's reliability.

    ``votes`` has a row per pattern with 0, 1 or 2 of every labeler; reliabilities are the probabilities of
    each vote (last axis) for other and for personal data (first axis).  The first labeler's votes for a span
    settle it.  A little prior weight says that labelers are right more often than not.
    """
    prior = np.array([[3.0, 2.0, 1.0], [1.0, 2.0, 3.0]])[:, None]
    sure = votes[:, 0] == 2
    belief = np.where(sure, 1.0, votes[:, 1:].mean(1) / 2)
    one_hot = (votes[:, :, None] == np.arange(3)).astype(float)
    for _ in range(rounds):
        weight = np.stack([1 - belief, belief]) * counts
        table = np.einsum("cp,plv->clv", weight, one_hot) + prior
        table /= table.sum(2, keepdims=True)
        fits = np.einsum("plv,clv->cp", one_hot, np.log(table)) + np.log(weight.sum(1) + 1)[:, None]
        belief = np.where(sure, 1.0, 1 / (1 + np.exp(np.clip(fits[0] - fits[1], -50, 50))))
    return belief, table


def fit_classifier(features: list[np.ndarray], belief: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic model on hashed features, fitted to probabilities."""
    rows, columns = np.repeat(np.arange(len(features)), [len(f) for f in features]), np.concatenate(features)
    share = np.sqrt(counts) / np.sqrt(counts).sum()
    weights, speed = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.bincount(rows, weights[columns], len(features))))
        slope = np.bincount(columns, (share * (p - belief))[rows], WEIGHTS) + 1e-5 * weights
        speed = 0.9 * speed - slope
        weights = weights + speed
    return weights


def learn_weights(spans: DataFrame) -> np.ndarray:
    """Reliabilities from the votes on all spans, then a classifier from ``TRAINING_SPANS`` different ones of each kind."""
    patterns = spans.groupBy("kind", "votes").count().toPandas()
    if patterns.empty:
        return np.zeros(WEIGHTS)
    digits = patterns["votes"].to_numpy()[:, None] // 3 ** np.arange(len(LABELERS)) % 3
    patterns["belief"] = 0.0
    for kind in patterns["kind"].unique():
        own = (patterns["kind"] == kind).to_numpy()
        patterns.loc[own, "belief"] = estimate(digits[own], patterns["count"].to_numpy()[own])[0]
    different = stored(spans.groupBy("kind", "votes", "features").count(), "personal-data-spans")
    order = F.xxhash64("votes", "features")
    samples = [different.where(F.col("kind") == kind).orderBy(order, "votes", "features").limit(TRAINING_SPANS) for kind in range(len(KINDS))]
    sample = reduce(DataFrame.unionByName, samples).toPandas().merge(patterns[["kind", "votes", "belief"]], on=["kind", "votes"])
    return fit_classifier(list(sample["features"]), sample["belief"].to_numpy(), sample["count"].to_numpy(float))


def find_personal_data(documents: DataFrame, least: float = LEAST_PROBABILITY) -> DataFrame:
    """``doc_id, found``: the ``kind, start, end, strict, probability`` of all personal data in each text, by kind and place.

    ``start`` and ``end`` count characters, the end excluded.  ``kind`` is the number of a name in ``KINDS``.
    """
    read = stored(documents.select("doc_id", spans_of(F.col("text")).alias("spans")), "personal-data")
    weights = F.lit(learn_weights(read.select(F.inline("spans"))).tolist())

    def judged(span: Column) -> Column:
        total = F.aggregate(span["features"], F.lit(0.0), lambda sum_, f: sum_ + weights[f])
        probability = F.when(span["strict"], 1.0).otherwise(1 / (1 + F.exp(-total)))
        return F.struct(span["kind"], span["start"], span["end"], span["strict"], probability.alias("probability"))

    return read.select("doc_id", F.filter(F.transform("spans", judged), lambda s: s["probability"] >= least).alias("found"))


def scan_personal_data(spark: SparkSession, raw: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_personal_data(read_table(spark, raw, "documents", ["doc_id", "text"]))
    strict = F.filter("found", lambda s: s["strict"])

    def places(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    counts = [F.size(F.filter(strict, lambda s, k=k: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(places(strict), 256).alias("base_sha256"), places(F.col("found")).alias("spans"))
