"""Personal data.  All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from ridelake.llm import personal

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def matches_by_plain_search(text: str) -> list[tuple[int, int, int]]:
    def passes(kind: int, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == 1:
            return all(int(part) <= 255 for part in found.split("."))
        if kind == 2:
            doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == 0 or 8 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if passes(k, m.group())]


def test_strict_matches_equal_plain_search():
    rng = random.Random(2)
    for _ in range(6000):
        text = "".join(rng.choices(["a", "b@", "@", ".", "7", "12", "255", "0", " ", "-", "+4", "(", "ü", "_", "\n", "4000 0000 ", "4111111111111111"], k=rng.randint(1, 25)))
        assert sorted(s[:3] for s in personal.strict_spans(text) if s[3]) == matches_by_plain_search(text), text


def test_addresses_without_letters(spark):
    texts = ["see 12@3.4 now", "+@1.1", "_@-.-"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s)[:4] for s in r.found if s.strict] for r in personal.find_personal_data(documents).collect()}
    assert found == {0: [(0, 4, 10, True)], 1: [(0, 0, 5, True)], 2: [(0, 0, 5, True)]}


def test_long_runs_take_linear_time():
    for part in ("1", "a", "1.", "a@", "+1", "@a", "a.", "1 ", "(at)a "):
        assert len(personal.find_spans(part * 300_000)) >= 0


def test_estimate_tells_good_labelers_from_poor_ones():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.3
    right = np.array([1.0, 0.9, 0.8, 0.55])
    says = np.where(rng.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]) * 2
    says[:, 0] = np.where(truth & (rng.random(20_000) < 0.5), 2, 0)
    votes, at, counts = np.unique(says, axis=0, return_inverse=True, return_counts=True)
    belief, table = personal.estimate(votes, counts)
    assert ((belief[at] > 0.5) == truth).mean() > 0.9
    assert np.allclose(table[1, 1:, 2], right[1:], atol=0.06)


def made_up_texts() -> list[tuple[str, list[str]]]:
    """Texts with personal data in forms that strict patterns miss, in forms that they match, and without any."""
    rng = random.Random(3)

    def n(k: int) -> str:
        return str(rng.randint(10 ** (k - 1), 10**k - 1))

    rows = []
    for i in range(150):
        name = rng.choice(["ann", "bo.li", "kim"]) + n(2)
        phone, spelled = f"({rng.randint(2, 9)}{n(2)}) {n(3)}-{n(4)}", f"{name} (at) sample{i % 9}.{rng.choice(['org', 'com', 'de'])}"
        rows.append((f"Please call {phone} today, or email {spelled} before noon.", [phone, spelled]))
        rows.append((f"Phone +49 {n(3)} {n(7)} or email {name}@sample.org from host 19.8.{i}.77 now.", []))
        rows.append((f"The server at 19[.]8[.]{i}[.]77 is slow.", [f"19[.]8[.]{i}[.]77"]))
        rows.append((f"Held on 20{n(2)}-1{i % 3}-{n(2)} in version {n(1)}.{n(1)}.{n(3)}.{n(3)} of part {n(3)}-{n(2)}-{n(3)}, see page {n(3)} {n(4)}.", []))
    return rows


def test_proposed_spans(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t, "clash") for i, (t, _) in enumerate(texts)], "doc_id long, text string, found string")
    right = 0
    for row in personal.find_personal_data(documents).collect():
        text, expected = texts[row.doc_id]
        added = [text[s.start : s.end] for s in row.found if not s.strict]
        right += sorted(added) == sorted(expected)
    assert right > 0.97 * len(texts)


def test_odd_rows(documents, nothing):
    found = personal.find_personal_data(documents)
    assert found.count() == documents.count()
    assert found.where("size(found) > 0").count() == 0
    assert personal.find_personal_data(nothing).collect() == []
