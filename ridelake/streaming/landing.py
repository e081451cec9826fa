"""Landing the live green-trips topic: each trip once, unreadable messages set aside.

Messages with the same text are deliveries of one trip, however far apart they
arrive.  Stream state would have to keep every trip forever; here the landed table
itself is the index.  Each micro-batch is settled against the days it touches, which
leaves one row per trip with its earliest arrival.  Messages that cannot be read go to
a quarantine table, unchanged and once per offset.

Both tables take a replayed micro-batch, or the whole topic read again, without a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.session import configure, work_dir
from ridelake.sinks.incremental import insert_only
from ridelake.sinks.partitioned import create_partitioned_table, rows_of_partitions
from ridelake.sinks.settled import apply_changes, find_changes
from ridelake.sources.tables import MESSAGES
from ridelake.streaming import decode, topics

LANDED, QUARANTINE = "landed_green_trips", "quarantined_green_messages"
DAY, TRIP, MESSAGE = "stored_day", "trip_key", "message_key"


def _day(ts: str):
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd"), F.lit("none")).alias(DAY)


def landed_trips(typed: DataFrame) -> DataFrame:
    """One row per readable message text, with the earliest arrival of its deliveries."""
    readable = typed.where(F.col("lpep_pickup_datetime").isNotNull())
    fields = [F.first(c).alias(c) for c in decode.GREEN_FIELDS]
    trips = readable.groupBy(F.sha2("msg_value", 256).alias(TRIP)).agg(*fields, F.min("msg_timestamp").alias("received_at"))
    return trips.select(*decode.GREEN_FIELDS, "received_at", TRIP, _day("lpep_pickup_datetime"))


def unreadable_messages(typed: DataFrame) -> DataFrame:
    """Messages without a readable trip, as they came."""
    key = F.concat_ws("-", "topic", "msg_partition", "msg_offset").alias(MESSAGE)
    columns = ("msg_partition", "msg_offset", "msg_timestamp", "msg_value")
    unreadable = typed.where(F.col("lpep_pickup_datetime").isNull())
    return unreadable.select(*columns, key, _day("msg_timestamp")).dropDuplicates([MESSAGE])


def create_tables(spark: SparkSession, target: str) -> None:
    """Empty tables for trips and for unreadable messages, in place of earlier ones of these names."""
    nothing = decode.type_green_trips(spark.createDataFrame([], topics.MESSAGE_SCHEMA))
    create_partitioned_table(spark, LANDED, landed_trips(nothing), f"{target}/{LANDED}", DAY)
    create_partitioned_table(spark, QUARANTINE, unreadable_messages(nothing), f"{target}/{QUARANTINE}", DAY)


def land(messages: DataFrame, target: str) -> None:
    """Store the messages of one micro-batch in both tables."""
    spark = messages.sparkSession
    typed = decode.type_green_trips(messages).persist()
    try:
        changes = find_changes(spark, LANDED, landed_trips(typed), DAY, TRIP, "received_at", f"{target}/changes")
        apply_changes(spark, LANDED, changes, DAY, TRIP, f"{target}/changes")
        unreadable = unreadable_messages(typed)
        days = [r[0] for r in unreadable.select(DAY).distinct().collect()]
        if days:
            stored = spark.table(QUARANTINE)
            new = insert_only(unreadable, rows_of_partitions(stored, DAY, days), MESSAGE)
            new.select(*stored.columns).write.insertInto(QUARANTINE)
    finally:
        typed.unpersist()


def start_landing(messages: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land a message stream; the tables must exist.  A restart with the same checkpoint goes on where it stopped."""
    writer = messages.writeStream.foreachBatch(lambda batch, _: land(batch, target)).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime="10 seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def land_green_trips(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the captured green-trips topic from the earliest offset to the end in new tables; returns the trips."""
    configure(spark)
    target = target or work_dir(spark, "landing")
    create_tables(spark, target)
    stream = topics.read_message_stream(spark, root, topics.GREEN_TRIPS, f"{MESSAGES}.parquet")
    start_landing(stream, target, f"{target}/checkpoint")
    return spark.table(LANDED).select(*decode.GREEN_FIELDS, "received_at")
