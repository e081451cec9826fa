"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ridelake.llm import repeats, simhash
from ridelake.llm.components import components


def simhash_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_pairwise_comparison(documents):
    rows = documents.select("doc_id", "text").collect()
    prints = [simhash_of(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    ids = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in group}
    want = {r.doc_id: (p, ids[g]) for r, p, g in zip(rows, prints, group, strict=True)}
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.group_near_duplicates(documents).collect()}
    assert got == want


def test_one_document_of_each_group_stays(documents):
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    groups = simhash.group_near_duplicates(documents).select("group").distinct().count()
    assert kept.count() == groups


def test_different_texts_without_an_id_or_with_the_same_one_stay(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 60))) for _ in range(12)]
    rows = [(None if i < 6 else 5, text) for i, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, *rows[::2], (3, texts[0]), (9, texts[7])], "doc_id long, text string")
    kept = simhash.without_near_duplicates(frame.repartition(4)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.text: r.doc_id for r in kept} == {text: i for i, text in rows} | {texts[0]: 3}


def test_gray_index_finds_all_close_patterns():
    rng = np.random.default_rng(3)
    near = rng.integers(0, 2**64, 40, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (40, 30), dtype=np.uint64))
    patterns = np.unique(np.concatenate([near.ravel(), rng.integers(0, 2**64, 500, dtype=np.uint64)]))
    index = simhash.GrayIndex(simhash._ordered(patterns))
    who, entry = index.search(patterns, 2)
    got = set(zip(patterns[who].tolist(), index.levels[0][0][entry].tolist(), strict=True))
    a, b = np.nonzero(np.bitwise_count(patterns[:, None] ^ patterns) <= 2)
    assert got == set(zip(patterns[a].tolist(), patterns[b].tolist(), strict=True))


def test_groups_do_not_depend_on_the_size_of_index_parts(documents):
    prints = documents.select("doc_id", simhash.fingerprint(F.col("text")).alias("fp"))
    small, large = (components(simhash.near_links(prints, 12, size)) for size in (4, 1000))
    assert sorted(small.collect()) == sorted(large.collect())


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    got = {r.node: r.component for r in components(chain).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def without_repeats(rows) -> dict:
    """Remove every byte of a 100-byte string seen before, one string at a time."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        left = bytes(x for x, g in zip(raw, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(raw), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


def test_repeats_equal_brute_force(documents):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.cut_repeats(documents).collect()}
    assert got == without_repeats([(r.doc_id, r.text) for r in documents.collect()])


def test_rows_that_share_an_id_or_have_none_are_documents_of_their_own(spark):
    """One row keeps what is the same in several; nothing else goes."""
    rng = np.random.default_rng(8)
    own = ["".join(map(chr, rng.integers(97, 123, 300))) for _ in range(9)]
    shared = "".join(map(chr, rng.integers(65, 91, 150)))
    rows = [(None, own[0] + shared + own[1]), (None, own[2] + own[3]), (None, shared + own[4]), (None, own[2] + own[3])]
    rows += [(7, own[5]), (7, own[5]), (7, own[6]), (8, own[7]), (8, own[7] + own[8]), (9, shared)]
    kept = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in kept) == sorted((i or 0, len(t)) for i, t in rows)
    left = " ".join(r.kept_text for r in kept)
    assert [left.count(text) for text in [*own, shared]] == [1] * 10
    assert sum(len(r.kept_text) for r in kept) == 9 * 300 + 150


def test_common_line_in_many_surroundings(spark):
    """More than a dozen different surroundings of one short line take the other way to compare them."""
    line = "The same line of seventy bytes or so stands in the middle of each text."
    rows = [(i, f"{'abc'[i % 3]}{i % 4} tail {i % 4:>{5 + i % 20}}{line}{i % 5:<{4 + i % 18}} next {i % 2}" * 2) for i in range(60)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == without_repeats(rows)


def test_merged_runs_are_sorted_and_know_what_neighbours_share():
    rng = np.random.default_rng(1)
    runs = [sorted((bytes(rng.integers(97, 99, rng.integers(1, 12)).tolist()), b"", i, j) for j in range(30)) for i in range(5)]
    merged = list(repeats.merge_runs([repeats.unpack_run(repeats.pack_run(r)) for r in runs]))
    found = [s[0] for _, s in merged]
    assert found == sorted(s[0] for r in runs for s in r)
    assert all(n == repeats.shared_start(a, b) for (n, _), a, b in zip(merged[1:], found, found[1:], strict=False))


def test_no_documents(nothing):
    assert simhash.group_near_duplicates(nothing).count() == 0
    assert simhash.without_near_duplicates(nothing).count() == 0
    assert repeats.cut_repeats(nothing).count() == 0
