"""Turning ride messages into typed rows and trips into messages.

Fields are first extracted as text (a JSON number keeps its literal
text), then cast, so a number may arrive as a JSON number or as numeric
text, and integer fields accept whole-valued decimals such as ``3.0``.
All of it is native JSON and cast expressions; no Python runs per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.time import from_epoch_millis, parse_event_time, to_epoch_millis

#: Marks the end of a parsed message; new in every application.
_END = f"end_{uuid.uuid4().hex}"

RIDE_FIELDS = ("PULocationID", "DOLocationID", "trip_distance", "total_amount", "tpep_pickup_datetime")
GREEN_FIELDS = (
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "tip_amount",
    "total_amount",
)


def with_object(messages: DataFrame, fields, name: str = "_p") -> DataFrame:
    """Add the fields' text of ``msg_value`` as a struct; NULL unless it is exactly one JSON object.

    The value is parsed as the first of two elements of an array.  The second
    one carries a mark that no message knows, so text after the object, a
    second object or a misplaced bracket shows.  The one-element generator
    keeps Spark from repeating the parse in every expression that uses the
    struct.
    """
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in (*fields, _END)]))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), F.col("msg_value"), F.lit(f',{{"{_END}":1}}]')), schema, strict)
    parsed = messages.select("*", F.explode_outer(F.array(pair)).alias("_pair"))
    ended = F.get("_pair", F.lit(1))[_END].isNotNull()
    is_object = F.ltrim("msg_value").startswith("{") & (F.size("_pair") == 2) & ended
    return parsed.withColumn(name, F.when(is_object, F.get("_pair", F.lit(0)))).drop("_pair")


def as_double(text: Column) -> Column:
    """A finite number from its text."""
    number = text.try_cast("double")
    return F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)


def as_int(text: Column) -> Column:
    """Integer from numeric text; a decimal counts only when whole (``3.0``)."""
    d = as_double(text)
    whole = F.when(d == F.floor(d), d)
    return F.coalesce(text.try_cast("int"), whole.try_cast("int"))


def as_long(text: Column) -> Column:
    d = as_double(text)
    return F.coalesce(text.try_cast("bigint"), F.when(d == F.floor(d), d).try_cast("bigint"))


def decode_rides(messages: DataFrame, keep_message_columns: bool = False, topic: str = "rides") -> DataFrame:
    """Typed rides from the ``rides`` topic; malformed JSON fails the job.

    NULL values are skipped.  Any other value that is not one JSON object
    raises an error (the query stops with no output).  The error condition
    names the row's own topic: Spark may evaluate the check ahead of the
    topic filter (common subexpressions are computed once per scanned row),
    and messages of other topics must never trigger it.
    """
    present = messages.where(F.col("msg_value").isNotNull())
    parsed = with_object(present, RIDE_FIELDS)
    bad = F.col("msg_value").isNotNull() & F.col("_p").isNull()
    if "topic" in messages.columns:
        bad = bad & (F.col("topic") == topic)
    checked = parsed.withColumn(
        "_p",
        F.when(bad, F.raise_error(F.concat(F.lit("malformed ride message: "), F.substring("msg_value", 1, 200)))).otherwise(
            F.col("_p")
        ),
    )
    p = F.col("_p")
    extra = list(messages.columns) if keep_message_columns else []
    return checked.select(
        *extra,
        as_int(p["PULocationID"]).alias("PULocationID"),
        as_int(p["DOLocationID"]).alias("DOLocationID"),
        as_double(p["trip_distance"]).alias("trip_distance"),
        as_double(p["total_amount"]).alias("total_amount"),
        as_long(p["tpep_pickup_datetime"]).alias("tpep_pickup_datetime"),
    ).withColumn("event_timestamp", from_epoch_millis(F.col("tpep_pickup_datetime")))


def type_green_trips(messages: DataFrame) -> DataFrame:
    """Add the eight typed fields of a green trip to every message.

    Times are ``yyyy-MM-dd HH:mm:ss`` text read as UTC instants.  Unreadable
    fields are NULL; so are all fields of a message that is not one JSON
    object.  A message is readable if its pickup, the event time, is not NULL.
    """
    p = F.col("_p")
    return with_object(messages, GREEN_FIELDS).select(
        *messages.columns,
        parse_event_time(p["lpep_pickup_datetime"]).alias("lpep_pickup_datetime"),
        parse_event_time(p["lpep_dropoff_datetime"]).alias("lpep_dropoff_datetime"),
        as_int(p["PULocationID"]).alias("PULocationID"),
        as_int(p["DOLocationID"]).alias("DOLocationID"),
        as_int(p["passenger_count"]).alias("passenger_count"),
        as_double(p["trip_distance"]).alias("trip_distance"),
        as_double(p["tip_amount"]).alias("tip_amount"),
        as_double(p["total_amount"]).alias("total_amount"),
    )


def decode_green_trips(messages: DataFrame, keep_message_columns: bool = False) -> DataFrame:
    """Typed green trips of the readable messages (see :func:`type_green_trips`)."""
    kept = type_green_trips(messages).where(F.col("lpep_pickup_datetime").isNotNull())
    return kept if keep_message_columns else kept.select(*GREEN_FIELDS)


def count_long_trips(messages: DataFrame, miles: float = 5.0) -> DataFrame:
    """All messages, and those whose JSON object has ``trip_distance > miles``.

    NULL, empty and unparseable values count only in the total.
    """
    parsed = with_object(messages, ["trip_distance"])
    is_long = as_double(F.col("_p")["trip_distance"]) > F.lit(float(miles))
    return parsed.agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_if(F.coalesce(is_long, F.lit(False))).alias("long_trips"),
    )


def publish_rides(trips: DataFrame) -> DataFrame:
    """Keyless five-field JSON ride messages, one per yellow trip row.

    The pickup is epoch milliseconds of the zone-less time read as UTC;
    NULL fields are written as JSON null.
    """
    body = F.struct(
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"),
        to_epoch_millis(F.col("tpep_pickup_datetime")).alias("tpep_pickup_datetime"),
    )
    return trips.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def message_volume(messages: DataFrame, fields=GREEN_FIELDS) -> DataFrame:
    """Messages per topic and arrival hour, with empty and unreadable ones counted.

    A message is unreadable when its value is not one JSON object.
    """
    return with_object(messages, fields).groupBy("topic", F.date_trunc("hour", F.col("msg_timestamp")).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("msg_value").isNull() | (F.trim(F.col("msg_value")) == "")).alias("empty_messages"),
        F.count_if(F.col("_p").isNull()).alias("unreadable_messages"),
        F.count_distinct("msg_partition").alias("partitions"),
    )
