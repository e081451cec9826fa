"""Spelling variants: words one inserted, deleted or replaced character apart.

Two tries hold all words, one read forwards and one backwards.  Their nodes
are numbered, so a prefix and a suffix of any length are two integers.  A word
is listed under the pair around each of its characters (the character is
skipped) and under the pair on both sides of each gap.  Words that replace one
character skip it between the same two nodes; a longer word skips its extra
character where the shorter one has a gap.  No strings are compared, and the
neighbours are exact.

Words of one pair differ in a single character, so a pair holds no more words
than there are characters.  Each word takes its count and best neighbour from
every pair; neighbours are never listed one by one.

Tries are numbered in parts of sorted words.  Nodes that reach over the edge of
a part get their numbers from the words at the edges, which all parts know.

Missing texts have no words, and repeated rows count again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.ordering import stored

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A form occurs at least so many times as often as its variant.
TIMES_AS_FREQUENT = 10
#: Words numbered together in one part of a trie.
PART = 50_000
#: Words for each part in the sample that sets the edges.
SAMPLED = 50
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(documents: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id, word``: all whole runs of at least ``least`` letters, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _CAPITALS, _SMALL))


def shared_length(a: str, b: str) -> int:
    """Characters that two words share at the start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most
    low, high = 0, most
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


def trie_paths(ordered: Iterable[str], first: int, known: dict[str, np.ndarray] | None = None) -> Iterator[np.ndarray]:
    """Numbers of the nodes from the root to each of the sorted words, new ones from ``first`` on.

    ``known`` holds paths of words whose prefixes already have numbers.
    """
    last, path = "", np.zeros(1, np.int64)
    for word in ordered:
        held, depth = path, shared_length(last, word)
        for other, numbers in (known or {}).items():
            if (shared := shared_length(other, word)) > depth:
                held, depth = numbers, shared
        fresh = len(word) - depth
        path = np.concatenate([held[: depth + 1], np.arange(first, first + fresh)])
        first, last = first + fresh, word
        yield path


def part_edges(words: DataFrame, name: str) -> list[str]:
    """Words that cut the table into parts of about ``PART``, from a sample picked by hash."""
    parts = -(-words.count() // PART)
    if parts < 2:
        return []
    sample = words.select(name).orderBy(F.xxhash64(name), name).limit(parts * SAMPLED).toPandas()[name]
    return sorted(set(sorted(sample)[SAMPLED::SAMPLED]))


def with_parts(words: DataFrame, edges: dict[str, list[str]]) -> DataFrame:
    """Add ``<name>_part`` for each column with ``edges``: the part that holds its value."""

    @F.pandas_udf(", ".join(f"{name}_part int" for name in edges))
    def parts(columns: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({f"{c}_part": np.searchsorted(np.array(e, object), columns[c].to_numpy(object), side="right") for c, e in edges.items()})

    return words.withColumn("_parts", parts(F.struct(*edges))).select(*words.columns, "_parts.*")


def with_trie_nodes(words: DataFrame, name: str, edges: list[str], nodes: str, place: str) -> DataFrame:
    """Number the trie of the distinct words in column ``name``, whose parts are known.

    Adds ``nodes``, the numbers from the root to the word's end, and ``place``, which sorts as the words do.
    """
    paths = dict(zip(edges, trie_paths(edges, 1), strict=True))
    span = max((int(p.max()) for p in paths.values()), default=0) + 1

    def number(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        k, part = int(key[0]), part.sort_values(name)
        around = {edge: paths[edge] for edge in edges[max(k - 1, 0) : k + 1]}
        start = k << 40
        found = list(trie_paths(part[name], start + span, around))
        return part.assign(**{nodes: found, place: np.arange(start, start + len(part))})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema]
    schema = ", ".join([*fields, f"`{nodes}` array<bigint>", f"`{place}` bigint"])
    return words.groupBy(f"{name}_part").applyInPandas(number, schema)


def near_words(numbered: DataFrame) -> DataFrame:
    """``place, n_near, best`` of each word with a near one; ``best`` has the ``place`` and negative count of the most frequent."""
    letters, behind = F.split("word", ""), F.reverse("behind")
    steps = F.arrays_zip(
        F.col("ahead").alias("before"),
        behind.alias("here"),
        F.slice(behind, 2, F.size("behind")).alias("after"),
        letters.alias("letter"),
        F.slice(letters, 2, F.size("behind")).alias("next"),
    )
    places = numbered.select(F.struct((-F.col("n")).alias("less"), "place").alias("word"), F.inline(steps))
    # In a run of equal letters only the last one counts as the extra letter, so a shorter word is met once.
    extra = ~F.col("letter").eqNullSafe(F.col("next"))
    entry = F.array(
        F.struct(F.col("here").alias("suffix"), F.lit(False).alias("skips"), F.lit(False).alias("extra")),
        F.struct(F.col("after").alias("suffix"), F.lit(True).alias("skips"), extra.alias("extra")),
    )
    listed = places.select(F.col("before").alias("prefix"), "word", F.inline(entry)).where("suffix IS NOT NULL")
    pairs = listed.groupBy("prefix", "suffix").agg(F.collect_list(F.struct("word", "skips", "extra")).alias("all")).where(F.size("all") > 1)

    def near(one: Column, other: Column) -> Column:
        return (one["word"]["place"] != other["word"]["place"]) & ((one["skips"] & other["skips"]) | one["extra"] | other["extra"])

    met = pairs.select("all", F.explode("all").alias("one")).select(
        F.col("one.word.place").alias("place"), F.filter("all", lambda other: near(F.col("one"), other)).alias("near")
    )
    best = F.array_min(F.transform("near", lambda other: other["word"]))
    return met.where(F.size("near") > 0).groupBy("place").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))


def last_forms(links: DataFrame, hops: int) -> DataFrame:
    """Follow ``place`` to ``form`` up to ``hops`` times; every join doubles the steps taken."""
    reached = links
    for _ in range(max(hops - 1, 0).bit_length()):
        further = reached.select(F.col("place").alias("form"), F.col("form").alias("_further"))
        reached = stored(reached.join(further, "form", "left").select("place", F.coalesce("_further", "form").alias("form")), "spelling-roots")
    return reached


def group_variants(
    occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES_AS_FREQUENT
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for one row per occurrence in column ``word``.

    A word's form is its most frequent near word, the first in order of characters among equals, if it occurs
    ``times`` as often.  The root is where following forms ends.
    """
    counted = occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("word").alias("n"))
    words = stored(counted.where(F.col("n") >= least_count).withColumn("back", F.reverse("word")), "spelling-words")
    edges = {name: part_edges(words, name) for name in ("word", "back")}
    ahead = with_trie_nodes(with_parts(words, edges), "word", edges["word"], "ahead", "place")
    numbered = stored(with_trie_nodes(ahead, "back", edges["back"], "behind", "_place_behind"), "spelling-tries")
    near = stored(near_words(numbered), "spelling-near")

    named = numbered.select("place", "word", "n")
    follows = near.join(named, "place").where(-F.col("best.less") >= times * F.col("n"))
    links = stored(follows.select("place", F.col("best.place").alias("form"), (-F.col("best.less")).alias("form_n")), "spelling-links")
    most = words.agg(F.max("n")).first()[0] or 1
    hops = 0
    while most >= least_count * times ** (hops + 1):
        hops += 1
    roots = last_forms(links.select("place", "form"), hops).withColumnRenamed("form", "root")
    form, root = (named.select(F.col("place").alias(c), F.col("word").alias(f"{c}_word")) for c in ("form", "root"))
    ends = links.join(roots, "place").join(form, "form").join(root, "root").select("place", "form_word", "root_word", "form_n")
    return (
        named.join(near.select("place", "n_near"), "place", "left")
        .join(ends, "place", "left")
        .select(
            "word",
            F.col("form_word").alias("form"),
            F.coalesce("root_word", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "form_n",
        )
    )
