"""Finding licence notices in documents, word for word or lightly edited.

Templates are known by fingerprints: hashes of three words in a row, of
which winnowing keeps the smallest in every three.  An inverted index leads
from a document's own fingerprints to templates and the place where each
would begin.  There a banded alignment of the words counts what matches, and
allows for words changed, left out or put in.  Any five words of a template
that a document repeats share at least one fingerprint with it.

What tells licences apart, such as a version number or "Lesser", must match
exactly.  Of notices that overlap, the one counts that has most matching words,
less those that it lacks.  NULL and empty texts hold no notice.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.words import known_words
from ridelake.sources.tables import read_table

#: Licences by SPDX name, as a text may say it is "licensed under" them.
NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-1.1": ("the Apache License, Version 1.1",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0 1.0", "the Creative Commons CC0 1.0 Universal License"),
    **{
        f"{short}GPL-{version}": (f"the GNU {long}General Public License, version {version.removesuffix('.0')}", f"the GNU {short}GPL v{version.removesuffix('.0')}")
        for short, long, versions in (("", "", ("2.0", "3.0")), ("L", "Lesser ", ("2.1", "3.0")), ("A", "Affero ", ("3.0",)))
        for version in versions
    },
    **{
        f"CC-BY{code}-{version}": (f"CC BY{code} {version}", f"a Creative Commons Attribution{name} {version} International License")
        for code, name in (("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"), ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"))
        for version in ("3.0", "4.0")
    },
}
NOTICES_FILE = "notices.txt"

#: What tells licences apart: their names, variants and version numbers.
_TELLING = re.compile(
    r"\b(?:lesser|affero|mozilla|apache|gnu|mit|isc|bsd|cc0|[la]?gpl|share-?alike|non-?commercial|no-?deriv[a-z]*|by(?:-(?:nc|sa|nd))+)"
    r"|(?<![\w.])[0-9](?=-clause)|(?<=version )[0-9](?:\.[0-9])?|(?<![\w.])v?\.? ?[0-9]\.[0-9](?![0-9])|\bv[0-9]\b"
)


GRAM_WORDS, WINNOW = 3, 3
MIN_COVERAGE = 0.8
BAND = 6
TEXTS_AT_ONCE = 1024
_EDGES = b".,;:!?()[]{}\"'<>*#"
_MATCH = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def telling_words(text: str) -> frozenset[str]:
    """The names, variants and version numbers in a notice; version 3.0 is version 3."""
    return frozenset(word.strip("v. ").removesuffix(".0").replace("-", "") for word in _TELLING.findall(text.lower()))


def standard_notices(path: str | None = None) -> dict[str, list[str]]:
    """Notices by licence: the texts of a file like ``notices.txt``, and a statement of each licence's name."""
    notices = {name: [f"{verb} under {words}" for words in names for verb in ("licensed", "released")] for name, names in NAMES.items()}
    with open(path or os.path.join(os.path.dirname(__file__), NOTICES_FILE), encoding="utf-8") as file:
        for part in re.split(r"^== ", file.read(), flags=re.M)[1:]:
            name, _, text = part.partition("\n")
            notices.setdefault(name.strip(), []).append(text.strip())
    return notices


def notices_of_table(templates: DataFrame) -> dict[str, list[str]]:
    """Notices from a table of ``license, text``; all of it goes to every task, so it holds templates only."""
    notices = defaultdict(list)
    for name, text in templates.select("license", "text").toLocalIterator():
        notices[name].append(text)
    return dict(notices)


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word.strip(_EDGES))


def winnowed(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a row of word hashes, and the word where each begins."""
    if len(hashes) < GRAM_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(hashes) - GRAM_WORDS + 1
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM_WORDS):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    windows = np.lib.stride_tricks.sliding_window_view(grams, min(WINNOW, n))
    at = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return grams[at], at


class NoticeIndex:
    """Templates by fingerprint."""

    def __init__(self, notices: Mapping[str, Sequence[str]]) -> None:
        self.templates: list[tuple[str, list[int], frozenset[str]]] = []
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for name, texts in notices.items():
            for text in texts:
                words = [_hash(w) for w in text.encode().lower().split()]
                for print_, at in zip(*winnowed(np.array(words, np.uint64)), strict=True):
                    self.places[int(print_)].append((len(self.templates), int(at)))
                self.templates.append((name, words, telling_words(text)))
        self.prints = np.array(sorted(self.places), np.uint64)

    def find(self, words: np.ndarray, text: Sequence[bytes], least: float = MIN_COVERAGE) -> list[tuple[str, float, int, int]]:
        """Licence, coverage of its template, and first and last word of every notice in a document.

        ``text`` holds the document's words in lower case.  A notice counts only if it
        has the names and numbers of its template and no others.
        """
        prints, at = winnowed(words)
        hits = np.nonzero(np.isin(prints, self.prints))[0]
        begins = {(t, (int(at[i]) - j) // BAND) for i in hits for t, j in self.places[int(prints[i])]}
        found = []
        for number, begin in begins:
            name, template, telling = self.templates[number]
            matched, first, last = align(template, words, begin * BAND + BAND // 2)
            if matched >= least * len(template) and telling_words(b" ".join(text[first : last + 1]).decode()) == telling:
                found.append((2 * matched - len(template), name, matched / len(template), first, last))
        chosen: list[tuple[str, float, int, int]] = []
        for _, name, coverage, first, last in sorted(found, key=lambda f: (-f[0], f[3], f[1])):
            if all(last < a or first > b for _, _, a, b in chosen):
                chosen.append((name, coverage, first, last))
        return sorted(chosen, key=lambda f: f[2])


def align(template: list[int], words: np.ndarray, begin: int) -> tuple[int, int, int]:
    """Best alignment of a template that starts near word ``begin``: matching words, first and last word.

    A match counts 1; a word changed, missing or added costs a half.
    """
    nothing = (0.0, 0, -1, -1)
    row, best = [nothing] * (2 * BAND + 1), nothing
    for j, word in enumerate(template):
        above, row = row, []
        for b in range(2 * BAND + 1):
            i = begin + j + b - BAND
            score, matched, first, last = above[b]
            if 0 <= i < len(words) and int(words[i]) == word:
                here = (score + 1, matched + 1, i if first < 0 else first, i)
            else:
                here = (score - 0.5, matched, first, last)
            options = [here, nothing]
            if b:
                options.append((row[-1][0] - 0.5, *row[-1][1:]))
            if b < 2 * BAND:
                options.append((above[b + 1][0] - 0.5, *above[b + 1][1:]))
            row.append(max(options, key=lambda o: o[0]))
        best = max([best, *row], key=lambda o: o[0])
    return best[1:]


def find_notices(text: Column, notices: Mapping[str, Sequence[str]] | None = None) -> Column:
    """An array of ``license, coverage, start, end`` (characters, the end excluded) for each notice in a text."""
    index = NoticeIndex(notices or standard_notices())

    @F.arrow_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            known = known_words("licence words", lambda: np.empty(0, np.uint64))
            split = [t.encode().lower().split() for t in texts.to_pylist()]
            rows = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in split]
            if known.fresh:
                known.values = np.concatenate([known.values, np.fromiter(map(_hash, known.take_fresh()), np.uint64)])
            out = []
            for i, row in enumerate(rows):
                matches = index.find(known.values[row], split[i])
                if matches:
                    places = [m.span() for m in re.finditer(r"[^ \t-\r]+", texts[i].as_py())]
                    matches = [(n, c, places[a][0], places[b][1]) for n, c, a, b in matches]
                out.append([dict(zip(("license", "coverage", "start", "end"), m, strict=True)) for m in matches])
            yield pa.array(out, _MATCH)

    return found(F.coalesce(text, F.lit("")))


def scan_licenses(spark: SparkSession, raw: str) -> DataFrame:
    """The licence notices in each document."""
    documents = read_table(spark, raw, "documents", ["doc_id", "text"])
    return documents.select("doc_id", find_notices(F.col("text")).alias("notices")).withColumn("n_notices", F.size("notices"))
