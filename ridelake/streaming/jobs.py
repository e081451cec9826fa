"""Ride message jobs over a folder of captured topics (``ride_messages.parquet``).

Batch jobs read each topic from the earliest offset to the end.  Stream
jobs treat the message files as a file stream (a Kafka source plugs in
through :func:`ridelake.streaming.topics.read_kafka_stream`), apply the
5-second watermark, and keep their progress in a checkpoint under the
shared checkpoint root; run with ``available_now`` they drain the input
and stop, otherwise they trigger every 10 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelake.session import configure, work_dir
from ridelake.sources.fs import data_files
from ridelake.sources.tables import MESSAGES, YELLOW, read_table
from ridelake.streaming import decode, lateness, sessions, windows
from ridelake.streaming.sinks import EpochAppendSink, KeyedLogSink
from ridelake.streaming.topics import FILES_PER_TRIGGER, GREEN_TRIPS, RIDES, read_message_stream, read_messages

MESSAGE_FILES = f"{MESSAGES}.parquet"
CHECKPOINT_INTERVAL = "10 seconds"


def _messages(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return read_messages(spark, root, topic, MESSAGE_FILES)


def _stream(spark: SparkSession, root: str, topic: str, file_glob: str = MESSAGE_FILES) -> DataFrame:
    return read_message_stream(spark, root, topic, file_glob)


# ---------------------------------------------------------------- batch jobs


def decode_ride_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the rides topic; malformed JSON fails the job."""
    configure(spark)
    return decode.decode_rides(_messages(spark, root, RIDES))


def decode_green_trip_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the green-trips topic; unreadable messages skipped."""
    configure(spark)
    return decode.decode_green_trips(_messages(spark, root, GREEN_TRIPS))


def count_long_trip_messages(spark: SparkSession, root: str, miles: float = 5.0) -> DataFrame:
    """All green-trips messages and those longer than ``miles``."""
    configure(spark)
    return decode.count_long_trips(_messages(spark, root, GREEN_TRIPS), miles)


def ride_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages, empty and unreadable messages per topic and arrival hour."""
    configure(spark)
    return decode.message_volume(read_messages(spark, root, RIDES, MESSAGE_FILES).unionByName(
        read_messages(spark, root, GREEN_TRIPS, MESSAGE_FILES)))


def topic_quiet_spells(spark: SparkSession, root: str, min_gap_seconds: int = 300) -> DataFrame:
    """Spells of more than five minutes without messages, per topic."""
    configure(spark)
    messages = read_messages(spark, root, RIDES, MESSAGE_FILES).unionByName(
        read_messages(spark, root, GREEN_TRIPS, MESSAGE_FILES)
    )
    return sessions.quiet_spells(messages, min_gap_seconds)


def hourly_zone_revenue_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Hourly trips and revenue per pickup zone over all ride messages, late ones included."""
    return windows.hourly_zone_revenue(decode_ride_messages(spark, root))


def late_ride_messages(spark: SparkSession, root: str, delay_seconds: int = 5) -> DataFrame:
    """Ride messages a 5-second watermark drops, per hour window and pickup zone."""
    configure(spark)
    rides = decode.decode_rides(_messages(spark, root, RIDES), keep_message_columns=True)
    return lateness.late_messages(rides, delay_seconds=delay_seconds)


def zone_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone in each zone's own five-minute-gap sessions."""
    trips = decode_green_trip_messages(spark, root)
    return sessions.zone_sessions(trips, "lpep_pickup_datetime", "PULocationID")


def global_session_zone_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Trips per pickup zone in sessions shared by all zones, upserted into a keyed table."""
    trips = decode_green_trip_messages(spark, root)
    result = sessions.global_sessions(trips, "lpep_pickup_datetime", "PULocationID")
    sink = KeyedLogSink(target or work_dir(spark, "global_sessions"), ["session_start", "session_end", "PULocationID"])
    sink.write_load(result)
    return sink.read(spark, result.schema)


def publish_ride_messages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write one keyless JSON ride message per yellow trip to a message folder."""
    configure(spark)
    target = target or f"{work_dir(spark, 'publish')}/rides"
    decode.publish_rides(read_table(spark, root, YELLOW)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- stream jobs


def _has_batches(spark: SparkSession, checkpoint: str) -> bool:
    """A drained stream without any input commits no micro-batch and has no state."""
    return bool(data_files(spark, f"{checkpoint}/commits"))


def _start(writer, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_keyed_window_stream(
    aggregated: DataFrame,
    sink: KeyedLogSink,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = CHECKPOINT_INTERVAL,
    open_windows: list | None = None,
) -> StreamingQuery:
    """Upsert every closed window of ``aggregated`` into ``sink``.

    Append mode: a window is written when the watermark passes its end;
    rows arriving later for it are dropped.  When a drained run ends,
    ``open_windows`` (columns over the stream's state store rows) gives the
    windows still open, which are upserted too; a later resume that closes
    them upserts their complete values over those rows.  Without
    ``open_windows`` the aggregate is written in update mode instead, every
    change being upserted.  A restart with the same checkpoint continues
    after the last committed input with the window state intact.
    """
    mode = "append" if open_windows is not None else "update"
    writer = (
        aggregated.writeStream.outputMode(mode)
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    query = _start(writer, available_now, processing_time)
    spark = aggregated.sparkSession
    if available_now and open_windows is not None and query.lastProgress is not None and _has_batches(spark, checkpoint):
        state = spark.read.format("statestore").load(checkpoint)
        sink.write_after(state.select(*open_windows), query.lastProgress["batchId"])
    return query


def _state_window_start():
    """Window start of a window aggregation's state store row."""
    return F.col("key.window.start").alias("window_start")


def _state_zone():
    return F.col("key.PULocationID").alias("PULocationID")


def green_stream(spark: SparkSession, folder: str, file_glob: str = MESSAGE_FILES) -> DataFrame:
    """Decoded green trips as a stream with the 5-second watermark on the pickup."""
    configure(spark)
    trips = decode.decode_green_trips(_stream(spark, folder, GREEN_TRIPS, file_glob))
    return trips.withWatermark("lpep_pickup_datetime", windows.WATERMARK_DELAY)


HOURLY_REVENUE_SCHEMA = T.StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "window_start", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "PULocationID", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "num_trips", "type": "long", "nullable": True, "metadata": {}},
            {"name": "total_revenue", "type": "double", "nullable": True, "metadata": {}},
        ],
    }
)

HOURLY_TIPS_SCHEMA = T.StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "window_start", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "total_tip_amount", "type": "double", "nullable": True, "metadata": {}},
        ],
    }
)


def hourly_revenue_sink(path: str) -> KeyedLogSink:
    return KeyedLogSink(path, ["window_start", "PULocationID"])


def hourly_zone_revenue_from(
    messages: DataFrame,
    sink: KeyedLogSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """The hourly zone revenue stream over a stream of rides messages.

    ``messages`` has the normalised topic columns, from message files
    (:func:`read_message_stream`) or a broker (:func:`read_kafka_stream`).
    """
    rides = decode.decode_rides(messages).withWatermark("event_timestamp", windows.WATERMARK_DELAY)
    state = [_state_window_start(), _state_zone(), F.col("value.count").alias("num_trips"), F.col("value.sum").alias("total_revenue")]
    return run_keyed_window_stream(windows.hourly_zone_revenue(rides), sink, checkpoint, available_now, open_windows=state)


def run_hourly_zone_revenue(
    spark: SparkSession,
    folder: str,
    sink: KeyedLogSink,
    checkpoint: str,
    file_glob: str = MESSAGE_FILES,
    available_now: bool = True,
) -> StreamingQuery:
    """The hourly zone revenue stream from message files in ``folder`` into ``sink``."""
    configure(spark)
    return hourly_zone_revenue_from(_stream(spark, folder, RIDES, file_glob), sink, checkpoint, available_now)


def hourly_zone_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Drain the rides topic through the hourly stream; returns the keyed sink."""
    base = work_dir(spark, "hourly_zone_revenue")
    sink = hourly_revenue_sink(f"{base}/sink")
    run_hourly_zone_revenue(spark, root, sink, f"{base}/checkpoint")
    return sink.read(spark, HOURLY_REVENUE_SCHEMA)


FIVE_MINUTE_SCHEMA = "window_start timestamp, PULocationID int, num_trips bigint"


def open_window_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows a stopped count stream still holds open, from its state store.

    In append mode a window leaves the state when it is emitted, so the
    state holds exactly the windows not yet written, with their counts.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(
        F.col("key.window.start").alias("window_start"),
        F.col("key.PULocationID").alias("PULocationID"),
        F.col("value.count").alias("num_trips"),
    )


def five_minute_counts_from(
    messages: DataFrame,
    sink: EpochAppendSink,
    checkpoint: str,
    available_now: bool = True,
    close_at_end: bool = True,
) -> StreamingQuery:
    """Five-minute trip counts per pickup zone over a green-trips message stream.

    Append mode: each window is written once, when the watermark passes its
    end.  With ``close_at_end`` a drained run also writes the windows still
    open when the input ended; a later resume replaces them.
    """
    spark = messages.sparkSession
    trips = decode.decode_green_trips(messages)
    agg = windows.five_minute_zone_counts(trips.withWatermark("lpep_pickup_datetime", windows.WATERMARK_DELAY))
    writer = agg.writeStream.outputMode("append").foreachBatch(sink.write_batch).option("checkpointLocation", checkpoint)
    query = _start(writer, available_now, CHECKPOINT_INTERVAL)
    if available_now and close_at_end and query.lastProgress is not None and _has_batches(spark, checkpoint):
        sink.write_final(open_window_counts(spark, checkpoint), query.lastProgress["batchId"])
    return query


def run_five_minute_zone_counts(
    spark: SparkSession,
    folder: str,
    sink: EpochAppendSink,
    checkpoint: str,
    file_glob: str = MESSAGE_FILES,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
    close_at_end: bool = True,
) -> StreamingQuery:
    """Five-minute trip counts per pickup zone from green-trips message files in ``folder``."""
    configure(spark)
    messages = read_message_stream(spark, folder, GREEN_TRIPS, file_glob, max_files_per_trigger)
    return five_minute_counts_from(messages, sink, checkpoint, available_now, close_at_end)


def five_minute_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Drain the green-trips topic through five-minute windows per pickup zone."""
    base = work_dir(spark, "five_minute_counts")
    sink = EpochAppendSink(f"{base}/sink")
    run_five_minute_zone_counts(spark, root, sink, f"{base}/checkpoint")
    return sink.read(spark, FIVE_MINUTE_SCHEMA)


def hourly_tips_from(
    messages: DataFrame, sink: KeyedLogSink, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly tip totals over a green-trips message stream, upserted by window."""
    trips = decode.decode_green_trips(messages).withWatermark("lpep_pickup_datetime", windows.WATERMARK_DELAY)
    state = [_state_window_start(), F.col("value.sum").alias("total_tip_amount")]
    return run_keyed_window_stream(windows.hourly_tips(trips), sink, checkpoint, available_now, open_windows=state)


def hourly_tip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Drain the green-trips topic through hourly tip totals keyed by window."""
    configure(spark)
    base = work_dir(spark, "hourly_tips")
    sink = KeyedLogSink(f"{base}/sink", ["window_start"])
    hourly_tips_from(_stream(spark, root, GREEN_TRIPS), sink, f"{base}/checkpoint")
    return sink.read(spark, HOURLY_TIPS_SCHEMA)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress."""
    return sum(
        op.get("numRowsDroppedByWatermark", 0)
        for progress in query.recentProgress
        for op in progress.get("stateOperators", [])
    )


def global_session_zone_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Shared five-minute-gap sessions maintained from the live green-trips stream.

    The stream keeps per (five-minute bucket, zone) counts and first/last
    event times in a keyed table; sessions are derived from those bucket
    rows, which stay few however many events arrive.
    """
    base = work_dir(spark, "global_sessions_stream")
    sink = KeyedLogSink(f"{base}/sink", ["bucket", "zone"])
    buckets = sessions.bucket_summaries(green_stream(spark, root), "lpep_pickup_datetime", "PULocationID")
    run_keyed_window_stream(buckets, sink, f"{base}/checkpoint")
    return sessions.global_sessions_from_buckets(sink.read(spark, buckets.schema))


PROCESSED_SCHEMA = "PULocationID int, DOLocationID int, trip_distance double, total_amount double, pickup_datetime timestamp"


def pass_through_from(
    messages: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every decoded ride of a rides message stream, pickup as a timestamp, to ``target``.

    The Parquet file sink records committed files in its own log, so a
    micro-batch replayed after a failure is not appended twice.
    """
    rides = decode.decode_rides(messages)
    processed = rides.select(
        "PULocationID", "DOLocationID", "trip_distance", "total_amount", F.col("event_timestamp").alias("pickup_datetime")
    )
    writer = (
        processed.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, CHECKPOINT_INTERVAL)


def stream_pass_through(spark: SparkSession, root: str, available_now: bool = True) -> DataFrame:
    """Copy every decoded ride of the rides topic into a processed table."""
    configure(spark)
    base = work_dir(spark, "pass_through")
    pass_through_from(_stream(spark, root, RIDES), f"{base}/processed", f"{base}/checkpoint", available_now)
    return spark.read.schema(PROCESSED_SCHEMA).parquet(f"{base}/processed")
