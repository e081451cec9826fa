"""Token ids in files of independent, entropy-coded blocks.

Ids are written by a range asymmetric numeral system with one static table
of frequencies for all blocks.  A block codes its ids in interleaved lanes:
lane i holds every n-th id, so all lanes advance together.  At checkpoints
a block stores the lanes' states, the place in its data and a checksum of
the ids that follow; decoding can start at any of them, in parallel.

A folder holds ``frequencies`` (Parquet) and ``blocks`` (files whose
lexical order is that of the documents; a line feed ends each block).

Documents are ordered by id, NULL first, equal ids by text.  Each ends with
an end id, so NULL and empty texts have one token.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.ordering import NULL_KEY, stored, with_blocks
from ridelake.llm.words import forget_words, known_words, side_by_side
from ridelake.session import work_dir
from ridelake.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: The tokenizer is slow, so a worker keeps the ids of many words.
KEPT_WORDS = 700_000
#: Texts whose words are looked up together, each distinct one once.
TEXTS_AT_ONCE = 1024
_COMMA, _STOP = re.compile(rb",(?<=[a-z],)(?=\s)"), re.compile(rb"\.(?<=[a-z]\.)(?=\s)")
#: A word that the tokenizer leaves whole.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: How the tokenizer cuts a word of ASCII characters.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

SCALE_BITS = 20
LOW = np.uint64(1 << 31)
LANES, IDS_PER_LANE = 2048, 64
CHECKPOINT_STEPS = 128
BLOCK_IDS = 1 << 20
BLOCKS_PER_FILE = 8
_HEAD = "<4sIQQIII"
_MAGIC = b"TIDS"


#: The rules for which :class:`WordTokenizer` takes words one by one.
_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}


class WordTokenizer:
    """A tokenizer whose ids depend on one word at a time, so each distinct word is encoded once.

    With other rules than ``_RULES``, a whole text counts as one word.

    Words in Latin letters are cut as the tokenizer's own rules cut them and
    encoded many at a time.  An id that ends a piece carries the suffix
    ``</w>`` in the vocabulary.  Other words go through the tokenizer whole.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(definition)
        self.bare = Tokenizer(self.whole.model)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        rules = json.loads(definition)
        self.by_word = all(rules[part] == rule for part, rule in _RULES.items())
        vocabulary = self.whole.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _spaced(self, text: str) -> bytes:
        """A text in lower case and with a comma or full stop apart from the letters before it.

        The tokenizer does both itself, so the ids stay the same and fewer
        words differ.  Texts with control strings or combining marks keep their case.
        """
        raw = text.encode()
        if self.by_word and b"<|" not in raw and b"\xcc" not in raw:
            raw = _STOP.sub(b" .", _COMMA.sub(b" ,", raw.lower()))
        return raw

    def words(self, text: str) -> list[bytes]:
        """A text's words."""
        return self._spaced(text).split() if self.by_word else [self._spaced(text)]

    def words_of_all(self, texts: list[str]) -> tuple[list[bytes], pa.Array, np.ndarray]:
        """:meth:`words` of many texts: the distinct words, their numbers in order of the texts, and how many each text has.

        Blanks at the ends of a text count as an empty word, which has no ids.
        """
        spaced = pa.array([self._spaced(t) for t in texts], pa.large_string())
        rows = pc.ascii_split_whitespace(spaced) if self.by_word else None
        found = (spaced if rows is None else rows.flatten()).dictionary_encode()
        counts = np.ones(len(texts), np.int64) if rows is None else rows.value_lengths().to_numpy()
        return found.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist(), found.indices, counts

    def _parts(self, word: str) -> list[str] | None:
        """What the tokenizer encodes by itself within a word; None if only it can tell."""
        if not self.by_word:
            return None
        if word.isalpha() and max(word) <= "\xff":
            return [word.lower()]
        return _PARTS.findall(word.lower()) if word.isascii() and word.isprintable() and "<|" not in word else None

    def _separately(self, parts: list[str]) -> list[bytes]:
        """The ids of parts that the tokenizer would encode by themselves."""
        found: list[bytes] = []
        for i in range(0, len(parts), 10_000):
            encoded = self.bare.encode_batch_fast([" ".join(parts[i : i + 10_000])], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, np.uint32)
            stops = ((np.nonzero(self.ends[ids])[0] + 1) * 4).tolist()
            raw = ids.tobytes()
            found += [raw[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]
        return found

    def ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word as bytes of 32-bit numbers."""
        texts = [w.decode() for w in words]
        plain = [self.by_word and _PLAIN.fullmatch(t) is not None for t in texts]
        ready = iter(self._separately(list(compress(texts, plain))))
        odd = [t for t, simple in zip(texts, plain, strict=True) if not simple]
        cut = [self._parts(t) for t in odd]
        distinct = list(dict.fromkeys(part for parts in cut if parts for part in parts))
        known = dict(zip(distinct, self._separately(distinct), strict=True))
        rest = self.whole.encode_batch_fast([t for t, parts in zip(odd, cut, strict=True) if parts is None], add_special_tokens=False)
        others = (np.array(e.ids, np.uint32).tobytes() for e in rest)
        others = iter([next(others) if parts is None else b"".join([known[part] for part in parts]) for parts in cut])
        return [next(ready if simple else others) for simple in plain]


def token_ids(text: Column, definition: str, end: int = END_ID) -> Column:
    """A text's ids and the end id, as little-endian 32-bit numbers in a binary."""
    key = uuid.uuid4().hex
    last = np.array([end], "<u4").tobytes()

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, known = WordTokenizer(definition), known_words(key, dict).values
        for texts in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            distinct, at, counts = tokenizer.words_of_all(texts.to_pylist())
            values = list(map(known.get, distinct))
            new = [word for word, value in zip(distinct, values, strict=True) if value is None]
            fresh = tokenizer.ids(new)
            if len(known) + len(new) > KEPT_WORDS:
                known.clear()
                known.update((word, value) for word, value in zip(distinct, values, strict=True) if value is not None)
            known.update(zip(new, fresh, strict=True))
            encoded = iter(fresh)
            values = [next(encoded) if value is None else value for value in values]
            yield pa.array([row + last for row in side_by_side(values, at, counts)], pa.binary())

    return ids(F.coalesce(text, F.lit("")))


class Frequencies:
    """How many of the 2**SCALE_BITS slots each id owns; more for frequent ids, one at least."""

    def __init__(self, ids: np.ndarray, slots: np.ndarray) -> None:
        self.ids, self.slots = ids.astype(np.uint32), slots.astype(np.uint64)
        self.starts = np.cumsum(self.slots) - self.slots
        self.at = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.at[ids] = np.arange(len(ids))

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Frequencies:
        if not len(ids):
            return cls(ids, counts)
        room = (1 << SCALE_BITS) - len(ids)
        if room < 0:
            raise ValueError(f"more than 2**{SCALE_BITS} different ids")
        slots = 1 + np.floor(counts / max(counts.sum(), 1) * room).astype(np.int64)
        slots[np.argmax(slots)] += (1 << SCALE_BITS) - slots.sum()
        return cls(ids, slots)


def encode_ids(ids: np.ndarray, table: Frequencies) -> tuple[int, list[tuple[int, np.ndarray]], np.ndarray]:
    """Lanes, checkpoints from the first on (place in the data, states), and the data."""
    lanes = min(LANES, -(-len(ids) // IDS_PER_LANE))
    at = table.at[ids]
    slots, starts = table.slots[at], table.starts[at]
    states, data, written, marks = np.full(lanes, LOW), [], 0, []
    bits, word = np.uint64(SCALE_BITS), np.uint64(32)
    steps = -(-len(ids) // lanes)
    for step in range(steps - 1, -1, -1):
        own, first = slots[step * lanes : (step + 1) * lanes], starts[step * lanes : (step + 1) * lanes]
        x = states[: len(own)]
        full = x >= own << np.uint64(63 - SCALE_BITS)
        if full.any():
            data.append(x[full].astype(np.uint32))
            written += len(data[-1])
            x[full] >>= word
        whole = x // own
        states[: len(own)] = (whole << bits) + (x - whole * own) + first
        if step % CHECKPOINT_STEPS == 0:
            marks.append((written, states.copy()))
    return lanes, [(written - n, s) for n, s in marks[::-1]], np.concatenate(data[::-1] or [np.empty(0, np.uint32)])


def decode_ids(n: int, states: np.ndarray, data: np.ndarray, table: Frequencies, symbol: np.ndarray) -> np.ndarray:
    """The ``n`` ids from a checkpoint on; ``symbol`` gives each slot's place in the table."""
    out, states, read = np.empty(n, np.int64), states.copy(), 0
    mask, bits, word = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), np.uint64(32)
    for i in range(0, n, len(states)):
        x = states[: n - i]
        slot = x & mask
        at = symbol[slot]
        out[i : i + len(x)] = at
        x = table.slots[at] * (x >> bits) + slot - table.starts[at]
        low = x < LOW
        more = int(np.count_nonzero(low))
        x[low] = (x[low] << word) | data[read : read + more]
        states[: n - i], read = x, read + more
    return table.ids[out]


def pack_block(start: int, documents: list[int], rows: list[bytes], table: Frequencies) -> bytes:
    """A block of whole documents, the first id being number ``start`` of all."""
    ids = np.frombuffer(b"".join(rows), "<u4")
    lanes, marks, data = encode_ids(ids, table)
    size = lanes * CHECKPOINT_STEPS
    sums = [zlib.crc32(ids[i * size : (i + 1) * size].tobytes()) for i in range(len(marks))]
    parts = [
        struct.pack(_HEAD, _MAGIC, len(rows), start, len(ids), lanes, len(marks), len(data)),
        np.array(documents, "<i8").tobytes(),
        np.array([len(r) // 4 for r in rows], "<u8").tobytes(),
        np.array([[place, check] for (place, _), check in zip(marks, sums, strict=True)], "<u4").tobytes(),
        b"".join(s.astype("<u8").tobytes() for _, s in marks),
        data.astype("<u4").tobytes(),
    ]
    return b"".join(parts)


def unpack_blocks(raw: bytes, table: Frequencies) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Start, document ids, their numbers of ids, and the ids of every block in a file."""
    at = 0
    symbol = np.repeat(np.arange(len(table.ids)), table.slots.astype(np.int64))

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(raw, kind, n, at)
        at += found.nbytes
        return found

    while at < len(raw):
        magic, n_documents, start, n, lanes, n_marks, n_data = struct.unpack_from(_HEAD, raw, at)
        if magic != _MAGIC:
            raise ValueError("not a block of token ids")
        at += struct.calcsize(_HEAD)
        documents, lengths = take("<i8", n_documents), take("<u8", n_documents).astype(np.int64)
        marks, states = take("<u4", 2 * n_marks).reshape(-1, 2), take("<u8", lanes * n_marks).reshape(-1, lanes)
        data, size, parts = take("<u4", n_data), lanes * CHECKPOINT_STEPS, []
        for i, (place, check) in enumerate(marks.tolist()):
            parts.append(decode_ids(min(size, n - i * size), states[i], data[place:], table, symbol))
            if zlib.crc32(parts[-1].astype("<u4").tobytes()) != check:
                raise ValueError(f"damaged ids in the block that starts at {start}")
        at += 1
        yield start, documents, lengths, np.concatenate(parts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_words()  # This worker may have encoded before.
    sums = np.zeros(0, np.int64)
    for batch in batches:
        column = batch.column(0)
        ends = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset)
        found = np.bincount(np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view("<u4"), minlength=len(sums))
        found[: len(sums)] += sums
        sums = found
    ids = np.nonzero(sums)[0]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sums[ids])], ["id", "count"])


def write_token_files(documents: DataFrame, path: str, definition: str) -> None:
    """Encode ``doc_id, text`` of all documents and write them below ``path`` in ascending order."""
    spark = documents.sparkSession
    ranged = with_blocks(documents.select("doc_id", "text"), "doc_id", name="shard")
    ids = ranged.select("shard", "doc_id", token_ids(F.col("text"), definition).alias("ids"))
    order = Window.partitionBy("shard").orderBy(F.col("doc_id").asc_nulls_first(), "ids")
    n = (F.octet_length("ids") / 4).cast("long")
    ends = F.sum(n).over(order.rowsBetween(Window.unboundedPreceding, 0))
    ordered = stored(ids.withColumn("start", ends - n), "token-files")
    totals = ordered.groupBy("shard").agg(F.max(F.col("start") + n)).orderBy("shard").collect()
    before, base = {}, 0
    for shard, total in totals:
        before[shard], base = base, base + total
    counts = ordered.select("ids").mapInArrow(_count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    seen = counts.orderBy("id").toPandas()
    table = Frequencies.of_counts(seen["id"].to_numpy("int64"), seen["count"].to_numpy("int64"))
    slots = [(int(i), int(s)) for i, s in zip(table.ids, table.slots, strict=True)]
    spark.createDataFrame(slots, "id long, slots long").coalesce(1).write.parquet(f"{path}/frequencies")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        shard, start, documents, rows, size = None, 0, [], [], 0

        def block() -> pa.RecordBatch:
            packed = pack_block(before[shard] + start, documents, rows, table)
            return pa.RecordBatch.from_arrays([pa.array([f"{shard:08d}"]), pa.array([packed], pa.binary())], ["shard", "block"])

        for batch in batches:
            for row in batch.to_pylist():
                here = start + size // 4
                if rows and (row["shard"] != shard or row["start"] != here or size >= 4 * BLOCK_IDS):
                    yield block()
                    documents, rows, size = [], [], 0
                if not rows:
                    shard, start = row["shard"], row["start"]
                documents.append(NULL_KEY if row["doc_id"] is None else row["doc_id"])
                rows.append(row["ids"])
                size += len(row["ids"])
        if rows:
            yield block()

    blocks = ordered.select("shard", "doc_id", "ids", "start").mapInArrow(pack, "shard string, block binary")
    as_bytes = blocks.select("shard", F.col("block").cast("string").alias("value"))
    as_bytes.write.partitionBy("shard").option("maxRecordsPerFile", BLOCKS_PER_FILE).text(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it.
    """
    slots = spark.read.parquet(f"{path}/frequencies").orderBy("id").toPandas()
    table = Frequencies(slots["id"].to_numpy("int64"), slots["slots"].to_numpy("int64"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            for raw in batch.column(0):
                for start, documents, lengths, ids in unpack_blocks(raw.as_py(), table):
                    ends = np.cumsum(lengths)
                    little = memoryview(ids.astype("<u4").tobytes())
                    sums = [zlib.crc32(little[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                    columns = [pa.array(documents, mask=documents == NULL_KEY), pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    content = files.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(f"{path}/blocks").select("content")
    return content.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_to_files(spark: SparkSession, raw: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to files and return what those hold."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    path = work_dir(spark, "token-ids")
    write_token_files(read_table(spark, raw, "documents", ["doc_id", "text"]), path, definition)
    return read_token_files(spark, path)
