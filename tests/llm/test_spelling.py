"""Spelling variants against a comparison of all words.  All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ridelake.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_comparing_all(counts: dict[str, int], times: int) -> dict:
    form, near = {}, {w: [v for v in counts if one_apart(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_counts() -> dict[str, int]:
    rng = random.Random(11)
    found = Counter({"aaaaaaaa": 900, "aaaaaaa": 40, "aaaaaaab": 40, "aaaaaab": 4, "ééééééé": 30, "éééééééé": 3, "z" * 3000: 25, "z" * 3001: 2})
    for _ in range(60):
        word = "".join(rng.choices("abÿ", k=rng.randint(7, 9)))
        for _ in range(12):
            i = rng.randrange(len(word))
            found[word] = max(found[word], rng.choice([2, 2, 3, 20, 30, 300, 3000]))
            word = word[:i] + rng.choice(["", "a", "b", "ÿ", word[i] * 2]) + word[i + 1 :]
    return {w: n for w, n in found.items() if len(w) >= 7}


@pytest.mark.parametrize("part", [40, 50_000])
def test_variants_match_comparing_all_words(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    monkeypatch.setattr(spelling, "SAMPLED", 3)
    counts = made_up_counts()
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("onlyonce",), ("short",), ("short",), (None,), ("",)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string")).collect()
    assert len(got) == len(counts)
    assert {r.word: tuple(r)[1:] for r in got} == {w: (f, r, n, k, fn) for w, (f, r, n, k, fn) in variants_by_comparing_all(counts, 10).items()}


def test_runs_of_letters(spark):
    rows = [(1, "Straßen-ÜBERGANG xABCDEFG9abcdef", "clash"), (None, None, None), (2, "", "clash")]
    found = spelling.word_runs(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    assert [tuple(r) for r in found.collect()] == [(1, "straßen"), (1, "Übergang"), (1, "xabcdefg")]


def test_no_words(spark, nothing):
    assert spelling.group_variants(spelling.word_runs(nothing)).collect() == []
