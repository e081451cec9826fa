"""Activity sessions over event times, per zone or shared by all zones.

A session ends when the next event is more than ``gap`` after the last
one (exactly ``gap`` apart stays in the session); it runs from its first
event to its last event plus ``gap``.

Sorting every event would send a whole zone, or for shared sessions the
whole stream, through one task.  Instead events are first counted per
(gap-wide time bucket, zone) with partial aggregation: two events in the
same bucket are less than ``gap`` apart, so a bucket never splits a
session.  Only those bucket summaries, bounded by the covered time span
rather than by the number of events, are ordered:

per zone (or for all zones together) and per day of buckets, with each
day's first bucket compared to the previous day's last event and session
numbers offset by the sessions started on earlier days (a scan over one
row per zone and day).  A zone holding a third of all trips still spreads
over one partition per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 300
BUCKETS_PER_RANGE = 288


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def bucket_summaries(events: DataFrame, ts: str, zone: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Events per (bucket, zone) with the bucket's first and last event time.

    Buckets are epoch-aligned windows of ``gap_seconds``; grouping by the
    window lets a watermarked stream evict finished buckets.
    """
    grouped = events.where(F.col(ts).isNotNull()).groupBy(
        F.window(ts, f"{gap_seconds} seconds").alias("_w"), F.col(zone).alias("zone")
    )
    summary = grouped.agg(F.count(F.lit(1)).alias("n"), F.min(ts).alias("tmin"), F.max(ts).alias("tmax"))
    bucket = F.floor(_micros(F.col("_w.start")) / F.lit(gap_seconds * 1_000_000)).cast("bigint")
    return summary.select(bucket.alias("bucket"), "zone", "n", "tmin", "tmax")


def _starts(tmin: Column, prev_tmax: Column, gap_seconds: int) -> Column:
    gap = F.lit(gap_seconds * 1_000_000)
    return (prev_tmax.isNull() | ((_micros(tmin) - _micros(prev_tmax)) > gap)).cast("int")


def _end(tmax: Column, gap_seconds: int) -> Column:
    return tmax + F.expr(f"INTERVAL {gap_seconds} SECONDS")


def _number_sessions(
    buckets: DataFrame, group: Column, gap_seconds: int, buckets_per_range: int
) -> DataFrame:
    """Number the sessions of each group over its bucket rows (``bucket, tmin, tmax``).

    Buckets are ordered only within a group's day-long ranges (at most
    ``buckets_per_range`` rows each).  Each range's first bucket compares
    with the previous range's last event, and session numbers are offset by
    the sessions started in the group's earlier ranges: a scan over one row
    per (group, range).  Returns the bucket rows with ``_g`` and ``_sid``.
    """
    ranged = buckets.withColumn("_g", group).withColumn(
        "_range", F.floor(F.col("bucket") / F.lit(buckets_per_range)).cast("bigint")
    )
    in_range = Window.partitionBy("_g", "_range").orderBy("bucket")
    by_range = Window.partitionBy("_g").orderBy("_range")
    ranges = (
        ranged.groupBy("_g", "_range")
        .agg(F.max("tmax").alias("_range_last"))
        .withColumn("_prev_range_last", F.lag("_range_last").over(by_range))
    )
    flagged = (
        ranged.withColumn("_prev_in", F.lag("tmax").over(in_range))
        .join(ranges.select("_g", "_range", "_prev_range_last"), ["_g", "_range"])
        .withColumn(
            "_start", _starts(F.col("tmin"), F.coalesce(F.col("_prev_in"), F.col("_prev_range_last")), gap_seconds)
        )
    )
    offsets = (
        flagged.groupBy("_g", "_range")
        .agg(F.sum("_start").alias("_range_starts"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_range_starts").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    )
    return flagged.join(offsets.select("_g", "_range", "_offset"), ["_g", "_range"]).withColumn(
        "_sid", F.col("_offset") + F.sum("_start").over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    )


def zone_sessions_from_buckets(
    summaries: DataFrame, gap_seconds: int = GAP_SECONDS, buckets_per_range: int = BUCKETS_PER_RANGE
) -> DataFrame:
    """Per-zone sessions from bucket summaries (NULL zone is its own zone)."""
    # The group key is the zone as JSON text, so a NULL zone is a group of its own.
    numbered = _number_sessions(
        summaries, F.to_json(F.struct(F.col("zone"))), gap_seconds, buckets_per_range
    )
    return numbered.groupBy("_g", "_sid").agg(
        F.first("zone").alias("zone"),
        F.min("tmin").alias("session_start"),
        _end(F.max("tmax"), gap_seconds).alias("session_end"),
        F.sum("n").cast("bigint").alias("num_trips"),
    ).select(F.col("zone").alias("PULocationID"), "session_start", "session_end", "num_trips")


def global_sessions_from_buckets(
    summaries: DataFrame, gap_seconds: int = GAP_SECONDS, buckets_per_range: int = BUCKETS_PER_RANGE
) -> DataFrame:
    """Sessions shared by all zones, with trips per zone, from bucket summaries."""
    buckets = summaries.groupBy("bucket").agg(F.min("tmin").alias("tmin"), F.max("tmax").alias("tmax"))
    numbered = _number_sessions(buckets, F.lit(""), gap_seconds, buckets_per_range)
    sessions = numbered.groupBy("_sid").agg(
        F.min("tmin").alias("session_start"), _end(F.max("tmax"), gap_seconds).alias("session_end")
    )
    counts = (
        summaries.join(numbered.select("bucket", "_sid"), "bucket")
        .groupBy("_sid", "zone")
        .agg(F.sum("n").cast("bigint").alias("num_trips"))
    )
    return counts.join(sessions, "_sid").select(
        "session_start", "session_end", F.col("zone").alias("PULocationID"), "num_trips"
    )


def zone_sessions(events: DataFrame, ts: str, zone: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of each zone's own events."""
    return zone_sessions_from_buckets(bucket_summaries(events, ts, zone, gap_seconds), gap_seconds)


def global_sessions(events: DataFrame, ts: str, zone: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions whose boundaries come from all zones' events together, counted per zone."""
    return global_sessions_from_buckets(bucket_summaries(events, ts, zone, gap_seconds), gap_seconds)


def quiet_spells(messages: DataFrame, min_gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Spells longer than ``min_gap_seconds`` without any message, per topic.

    A spell runs from a message to the next message of the same topic when
    they are more than ``min_gap_seconds`` apart.  These are exactly the
    gaps between consecutive arrival sessions with that gap, so the
    sessions are found on bounded bucket summaries and only the sessions,
    few per topic, are ordered.
    """
    summaries = bucket_summaries(messages, "msg_timestamp", "topic", min_gap_seconds)
    topic_sessions = zone_sessions_from_buckets(summaries, min_gap_seconds).select(
        F.col("PULocationID").alias("topic"),
        "session_start",
        (F.col("session_end") - F.expr(f"INTERVAL {min_gap_seconds} SECONDS")).alias("_last"),
    )
    w = Window.partitionBy("topic").orderBy("session_start")
    spells = topic_sessions.withColumn("quiet_from", F.lag("_last").over(w)).where(F.col("quiet_from").isNotNull())
    return spells.select(
        "topic",
        "quiet_from",
        F.col("session_start").alias("quiet_until"),
        ((_micros(F.col("session_start")) - _micros(F.col("quiet_from"))) / F.lit(1_000_000.0)).alias("quiet_seconds"),
    )
