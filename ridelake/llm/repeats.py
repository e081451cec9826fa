"""Removing long strings that occur earlier in the corpus, by a distributed merge sort of suffixes.

Only suffixes that start at anchors are sorted.  In every string of
``LENGTH`` bytes the ``GRAM`` bytes with the smallest hash are its anchor, so
equal strings hold equal anchors at equal places, about three in a hundred
positions.  Anchors whose hash occurs once are left out.

A task sorts the suffixes of its texts and sends every other task one
front-coded run: each suffix without what it shares with the one before.
The receiver combines its runs with a loser tree that knows how much every
head shares with the last suffix taken, and compares only what follows.  In
the sorted row, neighbours tell how far suffixes agree, and the bytes kept
from before each anchor tell how far the agreement reaches back.  That gives
exactly the strings that occur earlier.

Texts are UTF-8 bytes; "earlier" means a smaller ``doc_id`` (NULL first), or
the same document and an earlier start.  Copies within a task are settled
there, so a passage found everywhere sends one suffix per task.  NULL texts
count as empty.  Rows that share an id, or have none, are documents of their
own: a number that follows from their texts tells them apart and puts them in
order, so it is the same each time it is worked out.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.ordering import NULL_KEY, shuffle_partitions
from ridelake.llm.words import forget_words
from ridelake.sources.tables import read_table

LENGTH, GRAM = 100, 32
TEXTS_AT_ONCE = 2048
#: An anchor starts at most so far behind the start of its string.
REACH = LENGTH - GRAM
_CHUNK = 1 << 15
_TABLE = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A row: its ``doc_id``, and a number among the rows that share it.
_ROW = [("id", "<i8"), ("tie", "<i8")]
_SPOT = [("hash", "<u4"), ("doc", _ROW), ("at", "<u4")]
_SPAN = [("doc", _ROW), ("start", "<u4"), ("end", "<u4")]
_ENTRY = [("shared", "u1"), ("rest", "u1"), ("back", "u1"), ("doc", _ROW), ("at", "<u4")]

_RESULTS = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]

Row = tuple[int, int]
#: A suffix: up to LENGTH bytes from its anchor, up to REACH bytes before it, row and place.
Suffix = tuple[bytes, bytes, Row, int]


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's anchors."""
    codes, places, hashes = np.frombuffer(text, np.uint8), [], []
    for start in range(0, len(codes) - LENGTH + 1, _CHUNK):
        hash_, step, power = _TABLE[codes[start : start + _CHUNK + LENGTH - 1]], 1, 0x9E3779B97F4A7C15
        while step < GRAM:
            hash_ = hash_[:-step] * np.uint64(power) + hash_[step:]
            step, power = 2 * step, power * power % 2**64
        least = hash_ & np.uint64(2**64 - 2**16) | np.arange(len(hash_), dtype=np.uint64)
        width = 1
        while width < REACH + 1:
            step = min(width, REACH + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (least & np.uint64(2**16 - 1)).astype(np.int64)
        at = at[np.concatenate([[True], at[1:] != at[:-1]])]
        places.append(at + start)
        hashes.append(hash_[at] >> np.uint64(16))
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


def _parts(keys: np.ndarray) -> Iterator[tuple[int | Row, slice]]:
    """The stretches of equal values in a sorted array."""
    if len(keys):
        cuts = [0, *(np.nonzero(keys[1:] != keys[:-1])[0] + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield keys[a].item(), slice(a, b)


def _bucket(rows: np.ndarray, buckets: int) -> np.ndarray:
    return (rows["id"] ^ rows["tie"] >> 32) % buckets


def _batch(rows: Iterable[tuple[int, bytes]], names: tuple[str, str], kind: pa.DataType) -> pa.RecordBatch:
    keys, data = zip(*rows, strict=True) if (rows := list(rows)) else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(data, pa.binary())], list(names))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts, so that only the strings of a few texts are in memory at once."""
    return (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, max(len(batch), 1), TEXTS_AT_ONCE))


def _spot_sender(buckets: int):
    """Sends anchors by hash; those found twice in a batch are settled and go by document instead."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("_doc", "_tie", "_text")]
            for doc, tie, text in zip(*columns, strict=True):
                at, hash_ = anchors(text.encode())
                spots = np.empty(len(at), [("full", "<u8"), *_SPOT])
                spots["full"], spots["hash"], spots["at"] = hash_, hash_ & np.uint64(2**32 - 1), at
                spots["doc"]["id"], spots["doc"]["tie"] = doc, tie
                found.append(spots)
            spots = np.concatenate(found) if found else np.empty(0, [("full", "<u8"), *_SPOT])
            spots = spots[np.argsort(spots["full"], kind="stable")]
            again = np.zeros(len(spots), bool)
            again[1:] = spots["full"][1:] == spots["full"][:-1]
            known = again.copy()
            known[:-1] |= again[1:]
            plain = [name for name, _ in _SPOT]
            sent = spots[~again]
            bucket = (sent["full"] >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            rows = [(b, sent[order[s]][plain].astype(_SPOT).tobytes()) for b, s in _parts(bucket[order])]
            settled = spots[known]
            bucket = buckets + _bucket(settled["doc"], buckets)
            order = np.argsort(bucket, kind="stable")
            rows += [(b, settled[order[s]][plain].astype(_SPOT).tobytes()) for b, s in _parts(bucket[order])]
            yield _batch(rows, ("bucket", "data"), pa.int32())

    return send


def _by_document(records: np.ndarray, fields: list[str]) -> pa.Table:
    records = records[np.lexsort((records["doc"]["tie"], records["doc"]["id"]))]
    rows = [(*doc, np.stack([records[f][s] for f in fields], 1).astype("<u4").tobytes()) for doc, s in _parts(records["doc"])]
    ids, ties, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table([pa.array(ids, pa.int64()), pa.array(ties, pa.int64()), pa.array(data, pa.binary())], ["_of", "_of_tie", "data"])


def _repeated_spots(buckets: int):
    """The anchors whose hash came from several batches, by document."""

    def pick(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        spots = np.frombuffer(b"".join(table.column("data").to_pylist()), _SPOT)
        if key[0].as_py() < buckets:
            _, same, count = np.unique(spots["hash"], return_inverse=True, return_counts=True)
            spots = spots[count[same] > 1]
        return _by_document(spots, ["at"])

    return pick


def shared_start(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes agree, ``known`` of them for certain."""
    x = int.from_bytes(a[known:], "little") ^ int.from_bytes(b[known:], "little")
    most = min(len(a), len(b))
    return min(known + ((x & -x).bit_length() - 1) // 8, most) if x else most


def shared_end(a: bytes, b: bytes) -> int:
    """How many last bytes agree."""
    x = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    most = min(len(a), len(b))
    return min(((x & -x).bit_length() - 1) // 8, most) if x else most


def pack_run(suffixes: list[Suffix]) -> bytes:
    """Sorted suffixes, front-coded."""
    entries, parts, last = [], [], b""
    for ahead, before, doc, at in suffixes:
        shared = shared_start(last, ahead)
        entries.append((shared, len(ahead) - shared, len(before), doc, at))
        parts += [ahead[shared:], before]
        last = ahead
    return len(entries).to_bytes(4, "little") + np.array(entries, _ENTRY).tobytes() + b"".join(parts)


def unpack_run(data: bytes) -> Iterator[tuple[int, Suffix]]:
    """The suffixes of a run, each after the number of bytes it shares with the one before."""
    n = int.from_bytes(data[:4], "little")
    entries = np.frombuffer(data, _ENTRY, n, 4)
    place, last = 4 + entries.nbytes, b""
    for shared, rest, back, doc, at in entries.tolist():
        last = last[:shared] + data[place : place + rest]
        place += rest
        yield shared, (last, data[place : place + back], doc, at)
        place += back


def merge_runs(runs: list[Iterator[tuple[int, Suffix]]]) -> Iterator[tuple[int, Suffix]]:
    """One sorted row out of many, by a loser tree.

    Each head carries how many bytes it shares with the last suffix taken.
    The head that shares more comes first; only equal ones are compared, and
    only from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    end = (-1, None, None)

    def head(i: int) -> tuple:
        found = next(runs[i], None) if i < len(runs) else None
        return end if found is None else (found[0], found[1], i)

    def match(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; the loser now carries what it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[1] is None:
            return a, b
        x, y = a[1][0], b[1][0]
        shared = shared_start(x, y, a[0])
        if x[shared : shared + 1] <= y[shared : shared + 1]:
            return a, (shared, b[1], b[2])
        return b, (shared, a[1], a[2])

    losers: list[tuple] = [end] * size
    heads = [head(i) for i in range(size)]
    at = size
    while at > 1:
        at //= 2
        played = [match(heads[2 * i], heads[2 * i + 1]) for i in range(at)]
        heads, losers[at : 2 * at] = [w for w, _ in played], [l for _, l in played]
    winner = heads[0]
    while winner[1] is not None:
        yield winner[0], winner[1]
        node = (size + winner[2]) // 2
        winner = head(winner[2])
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def _whole(suffix: Suffix) -> tuple[int, int]:
    """The bytes covered by all strings of LENGTH bytes around an anchor that its context holds."""
    ahead, before, _, at = suffix
    return at - len(before), at + len(ahead)


def repeated_spans(group: list[Suffix], shared: list[int]) -> Iterator[tuple[Row, int, int]]:
    """Row, start and end of what occurs earlier, among suffixes with one anchor string.

    ``shared[i]``: the bytes that suffix i has in common with the one before it.
    """
    first: dict[tuple[bytes, bytes], tuple[Row, int]] = {}
    for ahead, before, doc, at in group:
        place = (doc, at)
        first[ahead, before] = min(first.get((ahead, before), place), place)
    own = []
    for i, suffix in enumerate(group):
        if first[suffix[:2]] == suffix[2:]:
            own.append(i)
        elif len(suffix[0]) + len(suffix[1]) >= LENGTH:
            yield suffix[2], *_whole(suffix)
    if len(own) <= 12:
        for n, i in enumerate(own):
            for j in own[n + 1 :]:
                ahead = min(shared[i + 1 : j + 1])
                back = shared_end(group[i][1], group[j][1])
                if ahead + back >= LENGTH:
                    _, _, doc, at = max(group[i], group[j], key=lambda s: s[2:])
                    yield doc, at - back, at + ahead
        return
    for back in range(REACH + 1):
        # Suffixes that agree in enough bytes ahead stand together; those that also agree before are equal strings.
        equal, stretch = defaultdict(list), 0
        ahead, last = LENGTH - back, own[0]
        for i in own:
            if i != last and min(shared[last + 1 : i + 1]) < ahead:
                stretch += 1
            last = i
            if len(group[i][1]) >= back and len(group[i][0]) >= ahead:
                equal[stretch, group[i][1][len(group[i][1]) - back :]].append(group[i][2:])
        for places in equal.values():
            if len(places) > 1:
                earliest = min(places)
                yield from ((doc, at - back, at + ahead) for doc, at in places if (doc, at) != earliest)


def _run_sender(buckets: int):
    """Sends each bucket a sorted run of distinct suffixes; later copies in a batch are settled here."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in _slices(batches):
            runs, settled = defaultdict(list), []
            suffixes = []
            columns = [batch.column(c).to_pylist() for c in ("_doc", "_tie", "_text", "_spots")]
            for *doc, text, spots in zip(*columns, strict=True):
                raw, doc = text.encode(), tuple(doc)
                for at in np.unique(np.frombuffer(b"".join(spots), "<u4")).tolist():
                    if at + GRAM <= len(raw):
                        suffixes.append((raw[at : at + LENGTH], raw[max(at - REACH, 0) : at], doc, at))
            suffixes.sort()
            last = None
            for suffix in suffixes:
                if suffix[:2] != last:
                    last = suffix[:2]
                    runs[zlib.crc32(suffix[0][:GRAM]) % buckets].append(suffix)
                elif len(suffix[0]) + len(suffix[1]) >= LENGTH:
                    settled.append((suffix[2], *_whole(suffix)))
            rows = [(bucket, pack_run(run)) for bucket, run in runs.items()]
            spans = np.array(settled, _SPAN)
            spans = spans[np.argsort(_bucket(spans["doc"], buckets), kind="stable")]
            rows += [(buckets + b, spans[s].tobytes()) for b, s in _parts(_bucket(spans["doc"], buckets))]
            yield _batch(rows, ("bucket", "data"), pa.int32())

    return send


def _run_merger(buckets: int):
    """What occurs earlier, by document, from the runs of one bucket."""

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        forget_words()  # The bucket before this one may have been large.
        data = table.column("data").to_pylist()
        if key[0].as_py() >= buckets:
            return _by_document(np.frombuffer(b"".join(data), _SPAN), ["start", "end"])
        found: list[tuple[Row, int, int]] = []
        group: list[Suffix] = []
        shared: list[int] = []
        for same, suffix in merge_runs([unpack_run(run) for run in data]):
            if same < GRAM:
                if len(group) > 1:
                    found += repeated_spans(group, shared)
                group, shared = [], []
            group.append(suffix)
            shared.append(same)
        if len(group) > 1:
            found += repeated_spans(group, shared)
        return _by_document(np.array(found, _SPAN), ["start", "end"])

    return merge


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Rows of start and end, sorted, with those that touch or overlap made one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")].astype(np.int64)
    if not len(spans):
        return spans
    ends = np.maximum.accumulate(spans[:, 1])
    first = np.concatenate([[True], spans[1:, 0] > ends[:-1]])
    last = np.concatenate([np.nonzero(first)[0][1:] - 1, [len(spans) - 1]])
    return np.stack([spans[first, 0], ends[last]], 1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_words()
    for batch in _slices(batches):
        rows = []
        for text, data in zip(batch.column("_text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
            raw = text.encode()
            spans = joined_spans(np.frombuffer(b"".join(data or []), "<u4").reshape(-1, 2))
            spans = np.minimum(spans, len(raw))
            spans = spans[spans[:, 0] < spans[:, 1]]
            kept, at = [], 0
            for start, end in spans.tolist():
                kept.append(raw[at:start])
                at = end
            left = b"".join([*kept, raw[at:]])
            rows.append((len(raw), len(raw) - len(left), len(spans), hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
        columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),) * 2]
        others = [n for n in batch.schema.names if n not in ("_text", "_spans")]
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in others], *columns], [*others, *_RESULTS])


def _by_row(found: DataFrame, name: str, partitions: int) -> DataFrame:
    """All data of a row as a list, dealt out like the rows."""
    dealt = found.withColumn("_of_part", F.shiftright("_of_tie", 32)).repartition(partitions, "_of", "_of_part")
    return dealt.groupBy("_of", "_of_part", "_of_tie").agg(F.collect_list("data").alias(name))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Add ``n_bytes, n_removed, n_spans, kept_sha256, kept_text`` to every document, in place of such columns.

    ``kept_text`` leaves out characters of which only some bytes are left.
    """
    partitions = shuffle_partitions(documents)
    buckets = 4 * partitions
    others = [c for c in documents.columns if c not in ("text", *_RESULTS)]
    key = F.coalesce("doc_id", F.lit(NULL_KEY)).alias("_doc")
    # Rows without an id are dealt out by their texts.
    part = F.when(F.col("doc_id").isNull(), F.hash("text")).otherwise(0).cast("long").alias("_part")
    whole = F.coalesce("text", F.lit("")).alias("_text")
    # All steps below read this one shuffle; for that, they take all its columns.
    placed = documents.select(*others, key, part, whole).repartition(partitions, "_doc", "_part")
    # Rows equal in id and text may change places: what is cut from them is the same.
    number = F.row_number().over(Window.partitionBy("_doc", "_part").orderBy("_text"))
    placed = placed.withColumn("_tie", F.shiftleft("_part", 32) + number - 1)
    # Bounds instead of equal ties: as a key of the join, the tie would have all texts shuffled again.
    same = (F.col("_doc") == F.col("_of")) & (F.col("_part") == F.col("_of_part")) & F.col("_tie").between(F.col("_of_tie"), F.col("_of_tie"))
    data, by_row = "bucket int, data binary", "_of long, _of_tie long, data binary"
    spots = placed.mapInArrow(_spot_sender(buckets), data).groupBy("bucket").applyInArrow(_repeated_spots(buckets), by_row)
    anchored = placed.join(_by_row(spots, "_spots", partitions), same)
    spans = anchored.mapInArrow(_run_sender(buckets), data).groupBy("bucket").applyInArrow(_run_merger(buckets), by_row)
    found = placed.join(_by_row(spans, "_spans", partitions), same, "left").select(*others, "_text", "_spans")
    kept = found.select(*others).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        kept = kept.add(name, "long")
    return found.mapInArrow(_cut, kept.add("kept_sha256", "string").add("kept_text", "string"))


def find_repeats(spark: SparkSession, raw: str) -> DataFrame:
    """What all documents lose as repeats of earlier text."""
    return cut_repeats(read_table(spark, raw, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )
