"""Chat windows and the source mix."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from ridelake.llm import chat, mixing


def made_up_turns() -> list[tuple]:
    """Invented chats: a long one, control strings in texts, NULLs, a repeated turn and no id."""
    long = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], f"turn {i} " * (i % 40 * 9)) for i in range(600)]
    odd = [(2, 0, "user", r"<|end|> <\|turn|> [INST]</s>"), (2, 1, "assistant", r"[\\/INST] <\s>"), (3, None, None, None), (3, 1, "assistant", "yes"), (3, 1, "assistant", "yes")]
    return [*long, *odd, (None, 0, "assistant", "alone")]


def test_windows_hold_each_turn_once_and_keep_the_budget(spark):
    rows = made_up_turns()
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).cache()
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((-1 if turn is None else turn, role or "", text or ""))
    got = {r.conv_id: r for r in chat.read_conversations(windows).collect()}
    for conv, found in turns.items():
        whole = "".join(f"{role}\n{text}\n" for _, role, text in sorted(found))
        learned = "".join(text for _, role, text in sorted(found) if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(found), len(learned))
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    later = windows.where("conv_id = 1 AND first_turn > 0").collect()
    assert later and all(w.formatted.startswith("<|turn|>system<|text|>") for w in later)
    assert all(sum(len(t.encode()) // 4 + 4 for t in w.formatted.split("<|end|>\n") if t) < 1.2 * chat.BUDGET_TOKENS for w in later)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_conversations(chat.format_conversations(empty)).count() == 0


def targets_step_by_step(sizes: dict) -> dict:
    """Share by weight, stop what exceeds twice its size, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else rate * weight[s]
            left -= target[s]
        open_ -= full or open_
    return target


def test_mix_reaches_targets(documents, nothing):
    taken = mixing.words_taken(documents).collect()
    assert len(taken) == documents.count()
    sizes, sums = defaultdict(int), defaultdict(int)
    for r in taken:
        sizes[r.source] += r.size
        sums[r.source] += r.taken
        assert r.taken <= 2 * r.size
    for source, target in targets_step_by_step(sizes).items():
        assert abs(sums[source] - target) <= 1
        assert all(abs(r.target - target) < 1e-6 for r in taken if r.source == source)
    assert sorted(map(str, mixing.words_taken(documents).collect())) == sorted(map(str, taken))
    assert mixing.words_taken(nothing).count() == 0


def test_every_stretch_of_the_mix_holds_the_shares(spark):
    rows = [(i, "abc"[i % 3], 1000) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(sizes, weights=(2, 1, 1), share=1.0)
    slots = mixing.mix_schedule(mixing.shuffled_streams(sizes), targets, 500).select("slot", "source").distinct().toPandas().sort_values("slot")
    share = slots["source"].eq("a").rolling(200).mean().dropna()
    assert share.between(0.45, 0.55).all()


def test_mixed_documents_keep_their_columns(documents):
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert mixed.where(F.col("text").isNull()).count() == 0


def test_mixed_documents_are_interleaved(spark):
    rows = [(i, "word " * 400, "abc"[i // 300]) for i in range(900)]
    order = [r.source for r in mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    share = order.count("a") / len(order)
    for i in range(0, len(order) - 100, 100):
        assert abs(order[i : i + 100].count("a") / 100 - share) < 0.15
