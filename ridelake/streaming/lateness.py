"""Which messages a watermarked stream drops as late.

In arrival order, a message's watermark is the largest event time of all
earlier messages minus the delay.  A running maximum over the whole
arrival order would pass every message through one task.  Instead the
arrival times are cut into chunks of similar size at approximate
quantiles (computed once, so even a minute holding a third of all
messages is spread over many chunks): each message takes the running
maximum inside its chunk and the maximum of all earlier chunks, which is
a scan over one row per chunk.  A chunk is a fixed function of the
arrival time, so every part of the plan assigns a message the same chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")


def _default_chunks(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if str(setting).isdigit() else 200


def with_arrival_chunk(messages: DataFrame, chunks: int | None = None, name: str = "_chunk") -> DataFrame:
    """Add a chunk number that grows with arrival time, chunks of similar size."""
    from pyspark.ml.feature import Bucketizer

    n = chunks or _default_chunks(messages)
    micros = messages.withColumn("_arrival", F.unix_micros(F.col("msg_timestamp")).cast("double"))
    cuts = micros.approxQuantile("_arrival", [i / n for i in range(1, n)], 0.001) if n > 1 else []
    # Without messages there is no quantile to cut at, but chunks need one bound.
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    chunked = Bucketizer(splits=splits, inputCol="_arrival", outputCol=name, handleInvalid="keep").transform(micros)
    return chunked.drop("_arrival")


def with_watermark_before(
    messages: DataFrame, event_ts: str, delay_seconds: int = 5, chunks: int | None = None
) -> DataFrame:
    """Add ``watermark``: max event time of earlier messages minus the delay (NULL at first)."""
    order = [F.col(c) for c in ARRIVAL_ORDER]
    chunked = with_arrival_chunk(messages, chunks)
    within = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = chunked.groupBy("_chunk").agg(F.max(event_ts).alias("_chunk_max"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_max = chunk_max.withColumn("_before_chunk", F.max("_chunk_max").over(earlier))
    seen = chunked.withColumn("_before_in_chunk", F.max(event_ts).over(within)).join(
        chunk_max.select("_chunk", "_before_chunk"), "_chunk"
    )
    high = F.greatest(F.col("_before_chunk"), F.col("_before_in_chunk"))
    return seen.withColumn("watermark", high - F.expr(f"INTERVAL {delay_seconds} SECONDS")).drop(
        "_chunk", "_before_chunk", "_before_in_chunk"
    )


def late_messages(
    rides: DataFrame, event_ts: str = "event_timestamp", window: str = "1 hour", delay_seconds: int = 5
) -> DataFrame:
    """Late messages per window and pickup zone, with the largest delay behind the watermark.

    A message is late when its window ends at or before its watermark.
    """
    marked = with_watermark_before(rides, event_ts, delay_seconds)
    win = F.window(F.col(event_ts), window)
    late = marked.withColumn("_w", win).where(F.col("_w.end") <= F.col("watermark"))
    delay = (F.unix_micros(F.col("watermark")) - F.unix_micros(F.col(event_ts))) / F.lit(1_000_000.0)
    return late.groupBy(F.col("_w.start").alias("window_start"), "PULocationID").agg(
        F.count(F.lit(1)).alias("late_messages"), F.max(delay).alias("max_delay_seconds")
    )
