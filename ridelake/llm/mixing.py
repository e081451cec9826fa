"""Mixing sources to target weights with a low-discrepancy schedule.

Every source is shuffled and laid out as one stream of words, cut into
blocks of equal length.  The mix is a row of slots.  Each source owns as
many slots as it needs blocks, spread by the van der Corput sequence: the
slots' numbers, written as points from 0 to 1, run through the sources'
cumulative shares, and reversing a point's bits gives its place in time.
So every stretch of the mix holds the sources in nearly their shares.  A
source's slots take its blocks in turn and start over at the end.

Sizes are words.  NULL texts have size 0 and are never taken.  Rows without
a source form a source of their own.  Equal rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.ordering import stored, with_running_total
from ridelake.llm.quality import words_of
from ridelake.sources.tables import read_table

BLOCK_WORDS = 2048
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_PASSES = 2

_SLOTS_PER_STEP = 1 << 14


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every document."""
    size = F.size(words_of(F.coalesce("text", F.lit("")))).cast("long")
    return documents.select("doc_id", "source", size.alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source, source_size, target``: words the mix should take from each source.

    Sources in code-point order (NULL last) weigh ``weights`` in turn and
    share ``share`` times all words.  A target stops at ``MAX_PASSES`` times
    its source's size.  What it leaves goes to the others by weight: in order
    of the size per weight, a source is full as long as the rest's common rate
    would take more than it has.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    listed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int")))
    listed = listed.withColumn("most", F.col("source_size") * MAX_PASSES)
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * share - F.coalesce(
        F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    rate = left / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    rated = listed.withColumn("rate", rate)
    open_rate = F.min(F.when(F.col("most") > F.col("rate") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "rate"))).over(whole)["rate"]
    return rated.withColumn("open_rate", open_rate).select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.coalesce(F.col("open_rate") * F.col("weight"), F.lit(float("inf")))).alias("target"),
    )


def _reversed_bits(value: Column, bits: int) -> Column:
    """The lowest ``bits`` bits of a long in reverse order."""
    for shift, mask in ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF)):
        low = F.lit(mask).cast("long")
        value = F.shiftleft(value.bitwiseAND(low), shift).bitwiseOR(F.shiftrightunsigned(value, shift).bitwiseAND(low))
    value = F.shiftleft(value, 32).bitwiseOR(F.shiftrightunsigned(value, 32))
    return F.shiftrightunsigned(value, 64 - bits)


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """One row per slot: ``slot, source, block, first_word, end_word`` within the source's stream."""
    take, size = F.round("target").cast("long"), F.col("source_size")
    passes, rest = F.floor(take / size), take % size
    needs = (
        targets.where(take > 0)
        .withColumn("blocks", F.ceil(size / block_words))
        .withColumn("full_passes", passes)
        .withColumn("rest", rest)
        .withColumn("slots", F.col("full_passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    )
    start = F.sum("slots").over(Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1))
    needs = needs.withColumn("start", F.coalesce(start, F.lit(0)))
    bits = max(int(needs.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]).bit_length(), 1)
    steps = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _SLOTS_PER_STEP)))
    chunks = needs.withColumn("_step", steps).repartition("source", "_step")
    within = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SLOTS_PER_STEP - 1).cast("long")))
    points = chunks.withColumn("_within", within).withColumn("_point", F.col("_step") * _SLOTS_PER_STEP + F.col("_within"))
    points = points.where(F.col("_point") < F.col("slots"))
    timed = points.withColumn("slot", _reversed_bits(F.col("start") + F.col("_point"), bits))
    timed = timed.withColumn("_time", F.floor(F.col("slot") / _SLOTS_PER_STEP))
    ranked = with_running_total(timed, F.lit(1), ["source"], "_time", ["slot"], "_rank")
    end = F.when(F.floor(F.col("_rank") / F.col("blocks")) < F.col("full_passes"), size).otherwise(F.col("rest"))
    block = F.col("_rank") % F.col("blocks")
    return ranked.select(
        "slot", "source", block.alias("block"), F.least(end, (block + 1) * block_words).alias("end_word")
    )


def shuffled_streams(sizes: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``start``: where a document begins in its source's shuffled stream of words."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    mixed = sizes.withColumn("_order", order).withColumn("_bucket", F.shiftrightunsigned("_order", 56))
    order_by = ["_order", "doc_id", "size"]
    return with_running_total(mixed, F.col("size"), ["source"], "_bucket", order_by, "start").drop("_order", "_bucket")


def mix_schedule(streams: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: ``slot, source, doc_id, start, first_word, words``, to be read by slot and then first word.

    ``first_word`` counts in the source's stream, in which the document
    begins at ``start``.
    """
    end = F.col("start") + F.col("size")
    first, last = F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)
    pieces = streams.where(F.col("size") > 0).withColumn("_piece", F.explode(F.sequence(first, last))).select(
        F.col("source").alias("_source"),
        "_piece",
        "doc_id",
        "start",
        F.greatest("start", F.col("_piece") * block_words).alias("first_word"),
        F.least(end, (F.col("_piece") + 1) * block_words).alias("_end"),
    )
    slots = _slots(targets, block_words)
    taken = slots.join(pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_piece")))
    words = F.least("_end", "end_word") - F.col("first_word")
    return taken.withColumn("words", words).where(F.col("words") > 0).select("slot", "source", "doc_id", "start", "first_word", "words")


def words_taken(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` of every document, with the slots of the mix where it begins and ends."""
    sizes = stored(document_sizes(documents), "mixing-sizes")
    targets = stored(source_targets(sizes), "mixing-targets")
    streams = stored(shuffled_streams(sizes), "mixing-streams")
    mix = mix_schedule(streams, targets)
    taken = mix.groupBy(F.col("source").alias("_source"), F.col("start").alias("_start")).agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    )
    found = (
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0)
    )
    of_source = F.broadcast(targets.withColumnRenamed("source", "_of")) if targets.count() <= 100_000 else targets.withColumnRenamed("source", "_of")
    return (
        streams.join(taken, found, "left")
        .join(of_source, F.col("source").eqNullSafe(F.col("_of")))
        .select(
            "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot", "last_slot"
        )
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as often as the mix takes from them, in its order; those that it never takes go.

    A document stands where the mix first takes from it, and a repeated one
    also where it last does.  Rows that share an id are repeated alike, as
    often as the one taken most.
    """
    times = words_taken(documents).where(F.col("taken") > 0).groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_times"),
        F.min("first_slot").alias("_first"),
        F.max("last_slot").alias("_last"),
    )
    copies = documents.join(times, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return copies.orderBy(F.when(F.col("_copy") == 1, F.col("_first")).otherwise(F.col("_last"))).select(*documents.columns)


def mix_documents(spark: SparkSession, raw: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return words_taken(read_table(spark, raw, "documents", ["doc_id", "source", "text"])).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
