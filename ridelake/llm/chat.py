"""Conversations as training windows of bounded length, with a mask for the loss.

A running total of turn tokens cuts a conversation at turn boundaries into
spans of new turns.  A window holds the conversation's system turn, the
last turns before its span as far as they fit the history budget, and the
new turns.  Only new assistant turns count for the loss, so a turn that is
repeated as history is never learned twice.

Turns are never cut: a turn longer than half the room for new turns gets a
window of its own.  Turns follow ``turn``, then role and text; NULL numbers
come first.  NULL roles and texts count as empty, repeated rows as turns of
their own, and rows without a conversation id as one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
SYSTEM_TOKENS = 256
TURNS_PER_BLOCK = 256

#: A turn reads ``<|turn|>role<|text|>text<|end|>`` and a line feed.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and other chat templates: an opening character and the rest.
_OPEN, _REST = r"([<\[])", r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, after its opening character."""
    return F.regexp_replace(text, _OPEN + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _OPEN + r"\\(\\*)" + _REST, "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token, and four tokens for the marks around a turn."""
    return (F.ceil(F.octet_length(text) / 4) + 4).cast("long")


def _placed(conversations: DataFrame, room: int) -> DataFrame:
    """Turns with their ``position`` in the conversation and the ``cell`` of new turns they belong to.

    Each row carries ``_key``, its conversation and block of turns, by which
    the rows stay partitioned, and ``_later``, the key of the conversation's
    next block.  Keys are structs, in which NULL ids equal each other.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(
        F.struct("conv_id", F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_BLOCK).alias("block")).alias("_key"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        estimated_tokens(text).alias("tokens"),
    )
    cell = max(room // 2, 1)
    long = F.col("tokens") > cell
    amounts = {"position": F.lit(1), "before": F.col("tokens"), "longs": long.cast("long")}
    blocks = turns.groupBy("_key").agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
    along = Window.partitionBy("_key.conv_id").orderBy("_key.block")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select(
        "_key",
        F.lead("_key").over(along).alias("_later"),
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in amounts],
    )
    inside = Window.partitionBy("_key").orderBy(F.col("turn").asc_nulls_first(), "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    counted = turns.select("*", *[F.coalesce(F.sum(amount).over(inside), F.lit(0)).alias(name) for name, amount in amounts.items()])
    placed = counted.join(bases, "_key").withColumns({name: F.col(name) + F.col(f"_{name}") for name in amounts})
    return placed.withColumn("cell", F.struct("longs", long.alias("long"), F.floor(F.col("before") / cell).alias("number")))


def _spans(conversations: DataFrame, room: int, history: int) -> DataFrame:
    """One row per span of new turns: its ``turns``, the ``opening`` system turn if it holds it, and the ``tail`` for later history."""
    turn = F.struct("position", "role", "text", "tokens")
    spans = _placed(conversations, room).groupBy("_key", "_later", "cell").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    first = F.col("turns")[0]
    opens = (first["position"] == 0) & (first["role"] == "system")
    return spans.select(
        "_key",
        "_later",
        first["position"].alias("first"),
        "turns",
        F.when(opens, F.slice("turns", 1, 1)).alias("opening"),
        _last_within(F.col("turns"), history).alias("tail"),
    )


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT), escape(turn["text"]), F.lit(END + "\n"))


def _last_within(turns: Column, tokens: int) -> Column:
    """The longest tail of ``turns`` of at most ``tokens`` tokens."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("n"), F.lit(True).alias("open"))

    def add(state: Column, turn: Column) -> Column:
        fits = state["open"] & (state["sum"] + turn["tokens"] <= tokens)
        return F.struct(
            (state["sum"] + turn["tokens"]).alias("sum"), (state["n"] + fits.cast("int")).alias("n"), fits.alias("open")
        )

    n = F.aggregate(F.reverse(turns), start, add, lambda state: state["n"])
    return F.slice(turns, F.size(turns) - n + 1, n)


def _loss_spans(turns: Column, repeated: Column) -> Column:
    """Start and length, in characters, of the texts of new assistant turns in the formatted window."""
    state = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    )

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + len(TURN) + F.length(turn["head"]) + len(TEXT)
        here = F.array(F.struct(start.alias("start"), F.length(turn["body"]).alias("length")))
        return F.struct(
            (start + F.length(turn["body"]) + len(END) + 1).alias("at"),
            F.when(turn["target"], F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"),
        )

    parts = F.transform(
        turns,
        lambda t, i: F.struct(
            escape(t["role"]).alias("head"),
            escape(t["text"]).alias("body"),
            ((i >= repeated) & (t["role"] == "assistant")).alias("target"),
        ),
    )
    return F.aggregate(parts, state, add, lambda state: state["spans"])


def format_conversations(
    conversations: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    system: int = SYSTEM_TOKENS,
) -> DataFrame:
    """Windows of ``conv_id, first_turn, n_repeated, formatted, loss``.

    ``formatted`` starts with ``n_repeated`` turns that earlier windows hold
    too; ``loss`` lists the character spans to learn from.  ``system`` is the
    room kept for the system turn; a longer one makes its windows longer.
    """
    spans = _spans(conversations, budget - history - system, history)
    # What a block of turns hands to the next one; most conversations have a single block.
    ends = spans.where("_later IS NOT NULL").groupBy("_key", "_later").agg(
        F.max_by("tail", "first").alias("tail"), F.min_by("opening", "first").alias("opening")
    )
    along = Window.partitionBy("_key.conv_id").orderBy("_key.block")
    handed = ends.select(
        F.col("_later").alias("_key"), F.col("tail").alias("_tail"), F.first("opening", ignorenulls=True).over(along).alias("_opening")
    )
    inside = Window.partitionBy("_key").orderBy("first")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    windows = spans.join(handed, "_key", "left").select(
        F.col("_key.conv_id").alias("conv_id"),
        "first",
        "turns",
        F.coalesce(F.lag("tail").over(inside), "_tail").alias("_history"),
        F.coalesce(F.first("opening", ignorenulls=True).over(earlier), "_opening").alias("_system"),
    )
    none = F.slice("turns", 1, 0)
    past = F.filter(F.coalesce("_history", none), lambda t: F.col("_system").isNull() | (t["position"] > 0))
    return (
        windows.withColumn("_past", F.concat(F.coalesce("_system", none), past))
        .withColumn("n_repeated", F.size("_past"))
        .withColumn("_all", F.concat("_past", "turns"))
        .select(
            "conv_id",
            F.col("first").alias("first_turn"),
            "n_repeated",
            F.array_join(F.transform("_all", _rendered), "").alias("formatted"),
            _loss_spans(F.col("_all"), F.col("n_repeated")).alias("loss"),
        )
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """What a reader of the windows finds per conversation: digests of all turns and of the learned text."""
    shown = F.transform(
        F.filter(F.split("formatted", r"<\|end\|>\n", -1), lambda t, i: (i >= F.col("n_repeated")) & (t != "")),
        lambda t: F.split(F.substring(t, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2),
    )
    text = F.array_join(F.transform(shown, lambda t: F.concat(unescape(t[0]), F.lit("\n"), unescape(t[1]), F.lit("\n"))), "")
    learned = F.array_join(
        F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""
    )
    read = windows.select(
        "conv_id", "first_turn", F.size(shown).alias("n"), text.alias("text"), learned.alias("learned"), F.length("formatted").alias("chars")
    )

    def joined(column: str) -> Column:
        parts = F.sort_array(F.collect_list(F.struct("first_turn", column)))
        return F.array_join(F.transform(parts, lambda p: p[column]), "")

    return (
        read.groupBy("conv_id")
        .agg(
            F.sum("n").cast("long").alias("n_turns"),
            joined("text").alias("text"),
            joined("learned").alias("learned"),
            F.sum("chars").cast("long").alias("formatted_chars"),
            F.count(F.lit(1)).alias("n_windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2("text", 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )
