"""Near-duplicate documents by SimHash, linked through a Gray-order index.

A fingerprint takes 64 majority votes over the hashes of a text's word
shingles.  Distinct fingerprints are sorted by Gray rank, which puts those
that share many bits side by side, and cut into groups.  The bits that all
members of a group share move to its upper node, again and again up to the
top.  A search goes down from there and adds up the differing bits, so a
whole group is left out as soon as its shared bits differ too much.

Spark sends each fingerprint to the groups whose top node it may match.
The result is exact.  A fingerprint has at most 2,080 others within two
bits, so the work stays bounded, and copies with one fingerprint are one
entry of the index.

NULL and blank texts have fingerprint zero and are linked like any other.
Repeated rows are documents of their own.  Where all documents of a group
lack an id, its ``component_id`` is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import components
from ridelake.llm.ordering import stored, with_blocks
from ridelake.llm.words import forget_words
from ridelake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints in a group of the index, and nodes below an upper node.
GROUP = 131_072
FAN = 8
#: Searches made together; among thousands of near copies each meets a thousand entries.
ASKED_AT_ONCE = 128
_CHUNK = 1 << 18


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``words`` words; of the whole sequence if it is shorter."""
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    n = max(len(found) - words + 1, 1)
    runs = map(b" ".join, zip(*[found[i : n + i] for i in range(words)], strict=True)) if len(found) >= words else [b" ".join(found)]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(run, HASH_SEED) for run in runs), np.uint64, n)


def simhash(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``, as a signed 64-bit number."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        forget_words()  # This worker may have identified languages before.
        return pd.Series([simhash(shingle_hashes(t, words)) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")))


def gray_rank(bits: Column) -> Column:
    """The place of a bit pattern in Gray order, as a long that sorts from the smallest."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(2**63)))


class GrayIndex:
    """Nodes of shared bits over patterns in Gray order.

    ``known`` masks the bits that a pattern fixes; whole fingerprints fix all.
    """

    def __init__(self, patterns: np.ndarray, known: np.ndarray | None = None) -> None:
        whole = np.full(len(patterns), 2**64 - 1, np.uint64)
        self.levels = [(patterns, whole if known is None else known)]
        while len(self.levels[-1][0]) > FAN:
            below, mask = self.levels[-1]
            starts = np.arange(0, len(below), FAN)
            same = ~(np.bitwise_or.reduceat(below & mask, starts) ^ np.bitwise_and.reduceat(below | ~mask, starts))
            shared = np.bitwise_and.reduceat(mask, starts) & same
            parent = np.repeat(shared, FAN)[: len(below)]
            self.levels[-1] = (below, mask & ~parent)
            self.levels.append((below[starts], shared))

    def search(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query number, entry number) that differ in at most ``most`` known bits."""
        top = len(self.levels[-1][0])
        who = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        differing = np.zeros(len(who), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            patterns, mask = self.levels[level]
            differing = differing + np.bitwise_count((queries[who] ^ patterns[node]) & mask[node])
            near = differing <= most
            who, node, differing = who[near], node[near], differing[near]
            if level:
                n = len(self.levels[level - 1][0])
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                who, differing = np.repeat(who, FAN), np.repeat(differing, FAN)
                if n % FAN:
                    real = node < n
                    who, node, differing = who[real], node[real], differing[real]
        return who, node


class _Forest:
    """Keeps only links between entries that earlier ones don't connect yet."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def _root(self, x: int) -> int:
        up = self.up
        while (y := up.get(x, x)) != x:
            up[x] = up.get(y, y)
            x = y
        return x

    def new(self, a: int, b: int) -> bool:
        a, b = self._root(a), self._root(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


def _ordered(values: np.ndarray) -> np.ndarray:
    """Bit patterns sorted by Gray rank."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return values[np.argsort(rank)]


def _linker(most: int):
    """A task: for each group, its members come first and make the index, then come the searches."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        group, members, index, forest = None, [], None, _Forest()
        for batch in batches:
            pairs = []
            for (number, asks), rows in batch.groupby(["part", "asks"], sort=True):
                values = rows["fp"].to_numpy().view(np.uint64)
                if number != group:
                    group, members, index, forest = number, [], None, _Forest()
                if not asks:
                    members.append(values)
                    continue
                if index is None:
                    index = GrayIndex(_ordered(np.concatenate(members)))
                for i in range(0, len(values), ASKED_AT_ONCE):
                    asked = values[i : i + ASKED_AT_ONCE]
                    who, node = index.search(asked, most)
                    a, b = asked[who].view(np.int64), index.levels[0][0][node].view(np.int64)
                    other = a != b
                    pairs += [p for p in zip(a[other].tolist(), b[other].tolist(), strict=True) if forest.new(*p)]
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return link


def near_links(fingerprints: DataFrame, most: int = MAX_BITS, group: int = GROUP) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` within ``most`` bits, without spare ones.

    The driver holds two longs for each group of the index.
    """
    distinct = stored(fingerprints.select("fp").distinct().withColumn("rank", gray_rank(F.col("fp"))), "simhash-distinct")
    groups = max(-(-distinct.count() // group), 1)
    parts = with_blocks(distinct, "rank", groups, "part").select("fp", "part")
    tops = parts.groupBy("part").agg(F.bit_or("fp").alias("any"), F.bit_and("fp").alias("all")).orderBy("part").toPandas()
    numbers = tops["part"].to_numpy()
    whole, every = tops["any"].to_numpy("int64").view(np.uint64), tops["all"].to_numpy("int64").view(np.uint64)
    upper = GrayIndex(every, ~(whole ^ every))

    @F.pandas_udf("array<int>")
    def reachable(values: pd.Series) -> pd.Series:
        asked, out = values.to_numpy().view(np.uint64), []
        for i in range(0, len(asked), 1024):
            part = asked[i : i + 1024]
            who, node = upper.search(part, most)
            order = np.argsort(who, kind="stable")
            out += np.split(numbers[node[order]], np.cumsum(np.bincount(who, minlength=len(part)))[:-1])
        return pd.Series(out)

    # Each pair is found once, in the later one's group.
    later = F.filter(reachable("fp"), lambda to: to >= F.col("part"))
    searches = parts.select("fp", F.explode(later).alias("part"), F.lit(True).alias("asks"))
    rows = parts.withColumn("asks", F.lit(False)).unionByName(searches)
    return rows.repartition(groups, "part").sortWithinPartitions("part", "asks").mapInPandas(_linker(most), "a long, b long")


def _grouped(documents: DataFrame, words: int, most: int, *also: Column) -> DataFrame:
    prints = stored(documents.select("doc_id", fingerprint(F.col("text"), words).alias("fp"), *also), "simhash-documents")
    found = components(near_links(prints, most))
    entries = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).join(found, F.col("fp") == F.col("node"), "left")
    entries = stored(entries.select("fp", "least", F.coalesce("component", "fp").alias("group")), "simhash-entries")
    smallest = entries.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(entries.select("fp", "group").join(smallest, "group"), "fp").select(*prints.columns, "group", "component_id")


def group_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, group, component_id`` of every document; ``group`` is the same within a component, ``component_id`` its smallest id."""
    return _grouped(documents, words, most)


def without_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest id.

    An id may be missing or stand for several texts, so the text's digest belongs to the key of a document.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("_digest")
    first = _grouped(documents, words, most, digest).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = first.groupBy("group").agg(F.min("_digest").alias("_chosen"), F.first("component_id").alias("_id")).drop("group")
    kept = documents.withColumn("_digest", digest).join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_chosen")))
    return kept.dropDuplicates(["_id", "_chosen"]).select(*documents.columns)


def find_near_duplicates(spark: SparkSession, raw: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return group_near_duplicates(read_table(spark, raw, "documents", ["doc_id", "text"])).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
