"""Encoding texts as SentencePiece ids and back.

A text is cut into the row of pieces with the highest sum of log scores
(Viterbi), looked up in a double-array trie.  Characters that no piece
covers become byte pieces.  A blank is part of the pieces as a white-space
marker, and one stands before the text.  Decoding gives back every text
exactly, also one that holds the marker character itself.

Models trained by merging keep ranks instead of log probabilities; there a
piece of rank r scores as in a Zipf distribution, -log(r + 3).  A NULL text
gives NULL ids.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.words import forget_words, known_words, side_by_side
from ridelake.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
#: Words of up to so many bytes are encoded side by side.
SHORT = 64
#: Texts encoded together; they take several times their size meanwhile.
TEXTS_AT_ONCE = 1024


class DoubleArray:
    """A trie in two arrays: from node s, byte c leads to base[s] + c + 1 if check there is s.

    The slot base[s] itself, if it belongs to s, holds the number of the key that ends at s.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.base, self.check = array("i", [0] * 512), array("i", [-1] * 512)
        self.check[0] = 0
        order = sorted(range(len(keys)), key=lambda i: keys[i])
        free, work = 1, [(0, 0, 0, len(keys))]
        while work:
            node, depth, low, high = work.pop()
            labels: list[tuple[int, int, int]] = []
            i = low
            while i < high:
                key = keys[order[i]]
                label, j = (key[depth] + 1 if depth < len(key) else 0), i + 1
                while label and j < high and keys[order[j]][depth] + 1 == label:
                    j += 1
                labels.append((label, i, j))
                i = j
            at = max(free - labels[0][0], 1)
            while True:
                if at + 257 >= len(self.check):
                    self.base.extend([0] * len(self.base))
                    self.check.extend([-1] * len(self.check))
                if all(self.check[at + label] < 0 for label, _, _ in labels):
                    break
                at += 1
            self.base[node] = at
            for label, i, j in labels:
                self.check[at + label] = node
                if label:
                    work.append((at + label, depth + 1, i, j))
                else:
                    self.base[at] = order[i]
            while free < len(self.check) and self.check[free] >= 0:
                free += 1


class Pieces:
    """A vocabulary: ids, log scores, and the trie over the pieces' bytes, blanks in place of markers."""

    def __init__(self, texts: list[str], scores: list[float], bytes_at: list[int]) -> None:
        """``texts``: empty for ids that no text is encoded to; ``bytes_at``: the ids of the 256 byte pieces."""
        self.shown = [t.replace(MARKER, " ").encode() for t in texts]
        for value, i in enumerate(bytes_at):
            self.shown[i] = bytes([value])
        plain = sorted(set(range(len(texts))) - set(bytes_at))
        self.ids = [i for i in plain if texts[i]]
        self.bytes_at = bytes_at
        keys = [self.shown[i] for i in self.ids]
        self.scores = [scores[i] for i in self.ids]
        self.byte_score = min(self.scores, default=0.0) - 10
        self.trie = DoubleArray(keys)
        # Words are encoded one by one where no piece runs over their borders.
        apart = all(re.fullmatch(b" *[^ \n]*|\n", k) for k in keys)
        self.words = re.compile(b" *[^ \n]+| +|\n" if apart else b"(?s).+")

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        scores = [model.get_score(i) for i in every]
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        plain = [i for i in every if i not in special]
        if all(scores[i] == -rank for rank, i in enumerate(plain)):
            scores = [-math.log(3 - s) for s in scores]
        texts = ["" if i in special else model.id_to_piece(i) for i in every]
        return cls(texts, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def best(self, word: bytes) -> list[int]:
        """The ids of the best row of pieces; of equal rows, the one with the longest last piece wins."""
        base, check, n = self.trie.base, self.trie.check, len(word)
        sums, came = [-math.inf] * (n + 1), [(0, -1)] * (n + 1)
        sums[0] = 0.0
        for i in range(n):
            here = sums[i]
            if here == -math.inf:
                continue
            node, j = 0, i
            while j < n:
                to = base[node] + word[j] + 1
                if check[to] != node:
                    break
                node, j = to, j + 1
                leaf = base[node]
                if check[leaf] == node and here + self.scores[base[leaf]] > sums[j]:
                    sums[j], came[j] = here + self.scores[base[leaf]], (i, base[leaf])
            if here + self.byte_score > sums[i + 1]:
                sums[i + 1], came[i + 1] = here + self.byte_score, (i, -1)
        out: list[int] = []
        while n:
            i, piece = came[n]
            out.append(self.ids[piece] if piece >= 0 else self.bytes_at[word[i]])
            n = i
        return out[::-1]

    def best_of_all(self, words: list[bytes]) -> list[bytes]:
        """:meth:`best` for many short words at once, the ids as bytes of 32-bit numbers."""
        out: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for start in range(0, len(order), 8192):
            part = order[start : start + 8192]
            for i, found in zip(part, self._best_of_some([words[i] for i in part]), strict=True):
                out[i] = found
        return out

    def _best_of_some(self, words: list[bytes]) -> list[bytes]:
        base, check = np.frombuffer(self.trie.base, np.int32), np.frombuffer(self.trie.check, np.int32)
        scores, ids = np.array(self.scores), np.array([*self.ids, *self.bytes_at], np.int32)
        n, length = len(words), np.fromiter(map(len, words), np.int64, len(words))
        width = int(length.max())
        codes = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width).T.astype(np.int32)
        sums = np.full((width + 1, n), -np.inf)
        came, piece = np.zeros((width + 1, n), np.int32), np.zeros((width + 1, n), np.int32)
        sums[0] = 0

        def offer(at: int, who: np.ndarray, total: np.ndarray, i: int, key: np.ndarray) -> None:
            more = total > sums[at, who]
            who = who[more]
            sums[at, who], came[at, who], piece[at, who] = total[more], i, key[more]

        for i in range(width):
            open_ = np.nonzero(length > i)[0]
            who, node, j = open_, np.zeros(len(open_), np.int32), i
            while len(who) and j < width:
                to = base[node] + codes[j, who] + 1
                on = (check[to] == node) & (length[who] > j)
                who, node, j = who[on], to[on], j + 1
                leaf = base[node]
                ends = check[leaf] == node
                key = base[leaf[ends]]
                offer(j, who[ends], sums[i, who[ends]] + scores[key], i, key)
            offer(i + 1, open_, sums[i, open_] + self.byte_score, i, codes[i, open_] + len(self.ids))
        rows, every, at, counts = np.empty((width, n), np.int32), np.arange(n), length.copy(), np.zeros(n, np.int64)
        for step in range(width - 1, -1, -1):
            open_ = every[at > 0]
            rows[step, open_] = ids[piece[at[open_], open_]]
            at[open_] = came[at[open_], open_]
            counts[open_] += 1
        # Rows fill from the last line upwards, so a word's ids are the last ones of its column.
        flat, ends = rows.T.tobytes(), np.arange(1, n + 1) * width * 4
        return [flat[end - 4 * count : end] for end, count in zip(ends.tolist(), counts.tolist(), strict=True)]


def _encoded(texts: pa.Array, pieces: Pieces, key: str) -> pa.ListArray:
    known = known_words(key, list)
    rows = [None if t is None else list(map(known.__getitem__, pieces.words.findall(b" " + t.encode()))) for t in texts.to_pylist()]
    fresh = known.take_fresh()
    short = [w for w in fresh if len(w) <= SHORT]
    encoded = dict(zip(short, pieces.best_of_all(short), strict=True))
    known.values += [encoded[w] if len(w) <= SHORT else array("i", pieces.best(w)).tobytes() for w in fresh]
    rows = [None if r is None else b"".join(map(known.values.__getitem__, r)) for r in rows]
    ends = np.cumsum([0, *(len(r or b"") // 4 for r in rows)], dtype=np.int32)
    flat = pa.array(np.frombuffer(b"".join(r or b"" for r in rows), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), flat, mask=pa.array([r is None for r in rows]))


def _decoded(ids: pa.ListArray, pieces: Pieces) -> pa.Array:
    counts = ids.value_lengths().fill_null(0).to_numpy()
    rows = side_by_side(pieces.shown, ids.flatten(), counts)
    known = ids.is_valid().to_pylist()
    return pa.array([r.removeprefix(b" ").decode(errors="replace") if k else None for r, k in zip(rows, known, strict=True)], pa.string())


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), TEXTS_AT_ONCE))


def encode(text: Column, pieces: Pieces) -> Column:
    """A text's ``ids``, and in ``round_trip`` whether they decode to the text again.

    Both come from one worker, so a task needs no second one to decode.
    """
    key = uuid.uuid4().hex

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            ids = _encoded(texts, pieces, key)
            same = pc.equal(_decoded(ids, pieces), texts.cast(pa.string())).fill_null(True)
            yield pa.StructArray.from_arrays([ids, same], ["ids", "round_trip"])

    return checked(text)


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text that ``ids`` stand for."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_words()  # This worker may have encoded before.
        for rows in _slices(batches):
            yield _decoded(rows, pieces)

    return text(ids)


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """Add ``ids``, ``n_ids`` and ``round_trip`` (whether decoding gives the text again) to every document."""
    found = documents.withColumn("_encoded", encode(F.col("text"), Pieces.load(model)))
    ids = F.col("_encoded")["ids"]
    return found.select(*documents.columns, ids.alias("ids"), F.size(ids).alias("n_ids"), F.col("_encoded")["round_trip"].alias("round_trip"))


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encode_pieces(spark: SparkSession, raw: str, model: str | None = None) -> DataFrame:
    """The ids of all documents."""
    documents = read_table(spark, raw, "documents", ["doc_id", "text"])
    return encode_documents(documents, model or model_path()).select("doc_id", "n_ids", "ids", "round_trip")
