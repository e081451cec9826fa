"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards, labels every
byte position with language probabilities, and a document's verdict pools
the log probabilities of all its positions.  The state starts afresh at
every word, so equal words get equal labels and are computed once.  It is trained in numpy by backpropagation through
time, on a bounded sample of labelled documents.

Only the text is an input of a prediction.  A text without a letter, or a
NULL one, is ``und`` with score 0.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.words import known_words
from ridelake.sources.tables import read_table

#: Documents in the training sample, distinct words learned from, and training steps.
SAMPLE_DOCUMENTS = 2000
SAMPLE_WORDS = 60_000
STEPS, BATCH = 600, 256
#: Bytes that the network reads at once; longer words are read in pieces.
SPAN = 24
EMBEDDING, HIDDEN = 12, 12
TEXTS_AT_ONCE = 1024
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Direction:
    """Gated recurrent units reading byte rows left to right."""

    def __init__(self, rng: np.random.Generator) -> None:
        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.params = [
            (rng.standard_normal((257, EMBEDDING)) * 0.5).astype(np.float32),
            weights(EMBEDDING, 3 * HIDDEN),
            weights(HIDDEN, 3 * HIDDEN),
            np.zeros(3 * HIDDEN, np.float32),
        ]

    def forward(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each position, shape (positions, rows, units); ``keep`` also what training needs."""
        table, inputs, loops, bias = self.params
        lookup = table @ inputs + bias
        state = np.zeros((codes.shape[0], HIDDEN), np.float32)
        states, tape = np.empty((codes.shape[1], *state.shape), np.float32), []
        for t in range(codes.shape[1]):
            x, h = lookup[codes[:, t]], state @ loops
            gates = _sigmoid(x[:, : 2 * HIDDEN] + h[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * h[:, 2 * HIDDEN :])
            if keep:
                tape.append((state, update, reset, new, h[:, 2 * HIDDEN :]))
            state = new + update * (state - new)
            states[t] = state
        return states, tape

    def backward(self, codes: np.ndarray, tape: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of the parameters, given those of the states."""
        table, inputs, loops, _ = self.params
        d_inputs = np.empty((len(tape), len(codes), 3 * HIDDEN), np.float32)
        d_loops = np.zeros_like(loops)
        later = np.zeros_like(tape[0][0])
        for t in range(len(tape) - 1, -1, -1):
            before, update, reset, new, loop_new = tape[t]
            d = later + slope[t]
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (before - new) * update * (1 - update)
            d_reset = d_new * loop_new * reset * (1 - reset)
            d_x = np.concatenate([d_update, d_reset, d_new], 1)
            d_h = np.concatenate([d_update, d_reset, d_new * reset], 1)
            d_inputs[t] = d_x
            d_loops += before.T @ d_h
            later = d * update + d_h @ loops.T
        order = np.argsort(codes.T, axis=None, kind="stable")
        read, starts = np.unique(codes.T.ravel()[order], return_index=True)
        d_lookup = np.zeros((len(table), 3 * HIDDEN), np.float32)
        d_lookup[read] = np.add.reduceat(d_inputs.reshape(-1, 3 * HIDDEN)[order], starts)
        return [d_lookup @ inputs.T, table.T @ d_lookup, d_loops, d_lookup.sum(0)]


class ByteTagger:
    """Two directions and a layer that labels each position."""

    def __init__(self, labels: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.output = [np.zeros((2 * HIDDEN, len(labels)), np.float32), np.zeros(len(labels), np.float32)]

    @staticmethod
    def codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Byte numbers padded with 256, and each word's length (at most ``SPAN``)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        flat = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        codes = flat.reshape(len(words), width).astype(np.int64)
        codes[np.arange(width) >= lengths[:, None]] = 256
        return codes, lengths

    def _turned(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Column indexes that reverse every word within its length."""
        at = np.arange(codes.shape[1])
        return np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)

    def _logs(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.output[0] + self.output[1]
        scores -= scores.max(-1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(-1, keepdims=True))

    def _states(self, codes: np.ndarray, lengths: np.ndarray, keep: bool = False) -> tuple:
        turn = self._turned(codes, lengths)
        backwards = np.take_along_axis(codes, turn, 1)
        ahead, tape = self.ahead.forward(codes, keep)
        back, back_tape = self.back.forward(backwards, keep)
        aligned = np.take_along_axis(back, turn.T[:, :, None], 0)
        return np.concatenate([ahead, aligned], 2), turn, backwards, tape, back_tape

    def label_sums(self, words: list[bytes]) -> np.ndarray:
        """For every word, the log probabilities of its positions summed by language."""
        out = np.empty((len(words), len(self.labels)), np.float32)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for i in range(0, len(order), 1024):
            part = order[i : i + 1024]
            codes, lengths = self.codes([words[j] for j in part])
            logs = self._logs(self._states(codes, lengths)[0])
            inside = (np.arange(codes.shape[1])[:, None] < lengths).astype(np.float32)
            out[part] = np.einsum("tnl,tn->nl", logs, inside)
        return out

    def train(self, words: list[bytes], targets: np.ndarray, weights: np.ndarray, steps: int = STEPS, seed: int = 1) -> None:
        """Adam on the cross entropy of every position; words are drawn by ``weights``."""
        rng = np.random.default_rng(seed)
        chance = np.cumsum(weights / weights.sum())
        params = [*self.ahead.params, *self.back.params, *self.output]
        means = [np.zeros_like(p) for p in params]
        squares = [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            drawn = np.minimum(np.searchsorted(chance, rng.random(BATCH)), len(words) - 1)
            codes, lengths = self.codes([words[i] for i in drawn])
            states, turn, backwards, tape, back_tape = self._states(codes, lengths, keep=True)
            slope = np.exp(self._logs(states))
            slope[:, np.arange(BATCH), targets[drawn]] -= 1
            slope *= (np.arange(codes.shape[1])[:, None] < lengths)[:, :, None] / np.float32(lengths.sum())
            flat = slope.reshape(-1, len(self.labels))
            d_states = slope @ self.output[0].T
            d_back = np.take_along_axis(d_states[:, :, HIDDEN:], turn.T[:, :, None], 0)
            grads = [
                *self.ahead.backward(codes, tape, d_states[:, :, :HIDDEN]),
                *self.back.backward(backwards, back_tape, d_back),
                states.reshape(-1, 2 * HIDDEN).T @ flat,
                flat.sum(0),
            ]
            rate = 0.01 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, m, s in zip(params, grads, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)


def _cut(word: bytes) -> list[bytes]:
    """A word in pieces of up to ``SPAN`` bytes that hold whole characters."""
    pieces, start = [], 0
    while len(word) - start > SPAN:
        end = start + SPAN
        while word[end] & 0xC0 == 0x80:
            end -= 1
        pieces.append(word[start:end])
        start = end
    return [*pieces, word[start:]]


def word_pieces(text: bytes) -> list[bytes]:
    """A text's words, long ones in pieces."""
    words = text.split()
    if max(map(len, words), default=0) <= SPAN:
        return words
    return [piece for word in words for piece in (_cut(word) if len(word) > SPAN else (word,))]


def fair_share(sizes: list[int], most: int) -> int:
    """How much each group may give, 1 at least, so that all together give no more than ``most``."""
    for i, size in enumerate(sorted(sizes)):
        share = most // (len(sizes) - i)
        if size > share:
            return max(share, 1)
        most -= size
    return max(sizes, default=1)


def sample_texts(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``lang, text`` of about ``documents`` distinct texts, picked by their hash; each language has its share."""
    texts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("_hash"))
    sizes = texts.groupBy("lang").agg(F.approx_count_distinct("_hash").alias("n")).collect()
    share = fair_share([r.n for r in sizes], documents)
    # Of a large language, only texts with a small hash are compared: about twice its share, so that enough are left.
    ends = [(r.lang, min(int((2 * share + 50) / max(r.n, 1) * 2**64), 2**64 - 1) - 2**63) for r in sizes]
    near = texts.join(F.broadcast(labelled.sparkSession.createDataFrame(ends, "lang string, _end long")), "lang").where("_hash <= _end")
    distinct = near.groupBy("lang", "_hash").agg(F.first("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_hash"))
    return distinct.withColumn("_place", place).where(F.col("_place") <= share).select("lang", "text")


def train_tagger(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, words: int = SAMPLE_WORDS, steps: int = STEPS) -> ByteTagger:
    """Learn from ``text`` and ``lang`` of about ``documents`` distinct texts.

    Of their distinct words, at most ``words`` are learned from: the most
    frequent of each language, in turn, so that every language is learned.
    Without any labelled row, the tagger knows no language.
    """
    split = F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counts = (
        sample_texts(labelled, documents)
        .select("lang", split)
        .where("word <> ''")
        .groupBy("lang", "word")
        .count()
        .withColumn("place", place)
        .where(F.col("place") <= words)
        .orderBy("place", "lang")
        .limit(words)
        .toPandas()
    )
    labels = sorted(counts["lang"].unique())
    tagger = ByteTagger(labels)
    if len(labels) > 1:
        cut = [_cut(w.encode()) for w in counts["word"]]
        known, times = [piece for pieces in cut for piece in pieces], [len(pieces) for pieces in cut]
        targets = counts["lang"].map({x: i for i, x in enumerate(labels)}).to_numpy().repeat(times)
        weights = np.sqrt(counts["count"].to_numpy(float)).repeat(times)
        share = np.bincount(targets, weights)
        tagger.train(known, targets, weights / share[targets], steps)
    return tagger


def predict(text: Column, tagger: ByteTagger) -> Column:
    """``struct<lang, score>`` of a text; the score is the language's pooled probability."""
    labels, key = tagger.labels, uuid.uuid4().hex

    @F.pandas_udf("lang string, score double")
    def pooled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in (b.iloc[i : i + TEXTS_AT_ONCE] for b in batches for i in range(0, len(b), TEXTS_AT_ONCE)):
            known = known_words(key, lambda: np.empty((0, len(labels)), np.float32))
            found, positions = [], np.empty(len(texts))
            for i, value in enumerate(texts):
                words = word_pieces(value.encode())
                found.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                positions[i] = max(sum(map(len, words)), 1)
            if known.fresh:
                known.values = np.concatenate([known.values, tagger.label_sums(known.take_fresh())])
            out = np.array([known.values[at].sum(0, dtype=np.float64) for at in found]).reshape(-1, len(labels)) / positions[:, None]
            chance = np.exp(out - out.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            best = chance.argmax(1)
            yield pd.DataFrame({"lang": np.array(labels, object)[best], "score": chance[np.arange(len(best)), best]})

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not labels:
        return nothing
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(readable, pooled(F.coalesce(text, F.lit("")))).otherwise(nothing)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_language(documents: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the ``lang`` and ``score`` of every text, learned from the labels of documents that are not held out."""
    tagger = train_tagger(documents.where(~held_out(F.col("doc_id"))))
    return documents.withColumn(name, predict(F.col("text"), tagger))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Add ``held_out``, ``lang_pred`` and ``score`` to ``documents``; columns of these names are replaced."""
    found = with_language(documents, "_found").withColumn("held_out", held_out(F.col("doc_id")))
    return found.withColumn("lang_pred", F.col("_found")["lang"]).withColumn("score", F.col("_found")["score"]).drop("_found")


def predict_languages(spark: SparkSession, raw: str) -> DataFrame:
    """Predicted languages of all documents."""
    documents = read_table(spark, raw, "documents", ["doc_id", "text", "lang"])
    return identify_languages(documents).select("doc_id", "held_out", "lang_pred", "score")
