"""Ride message decoding, windows, sessions, lateness and stream restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ridelake.streaming import decode, jobs, lateness, sessions
from ridelake.streaming import jobs_sql as jsql
from ridelake.streaming.topics import MESSAGE_SCHEMA
from tests.sql_compare import assert_same_rows, duck

CASES = [
    ("decode_ride_messages", jobs.decode_ride_messages, jsql.DECODE_RIDE_MESSAGES_SQL),
    ("decode_green_trip_messages", jobs.decode_green_trip_messages, jsql.DECODE_GREEN_TRIP_MESSAGES_SQL),
    ("count_long_trip_messages", jobs.count_long_trip_messages, jsql.COUNT_LONG_TRIP_MESSAGES_SQL),
    ("hourly_zone_revenue_backfill", jobs.hourly_zone_revenue_backfill, jsql.HOURLY_ZONE_REVENUE_BACKFILL_SQL),
    ("late_ride_messages", jobs.late_ride_messages, jsql.LATE_RIDE_MESSAGES_SQL),
    ("global_session_zone_counts", jobs.global_session_zone_counts, jsql.GLOBAL_SESSION_ZONE_COUNTS_SQL),
    ("zone_session_counts", jobs.zone_session_counts, jsql.ZONE_SESSION_COUNTS_SQL),
    ("hourly_zone_revenue_stream", jobs.hourly_zone_revenue_stream, jsql.HOURLY_ZONE_REVENUE_STREAM_SQL),
    ("five_minute_zone_counts", jobs.five_minute_zone_counts, jsql.FIVE_MINUTE_ZONE_COUNTS_SQL),
    ("hourly_tip_totals", jobs.hourly_tip_totals, jsql.HOURLY_TIP_TOTALS_SQL),
    ("stream_pass_through", jobs.stream_pass_through, jsql.STREAM_PASS_THROUGH_SQL),
    ("ride_message_volume", jobs.ride_message_volume, jsql.RIDE_MESSAGE_VOLUME_SQL),
    ("topic_quiet_spells", jobs.topic_quiet_spells, jsql.TOPIC_QUIET_SPELLS_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, name, job, reference):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), reference)


def test_global_stream_sessions_equal_batch(spark, sf001):
    stream = jobs.global_session_zone_counts_stream(spark, sf001)
    assert_same_rows(stream, duck(sf001), jsql.GLOBAL_SESSION_ZONE_COUNTS_SQL)


def _stored_as_folder(spark, source, root):
    """A message table of several files under the table's name, as large tables are stored."""
    spark.read.parquet(f"{source}/ride_messages.parquet").repartition(3).write.parquet(f"{root}/ride_messages.parquet")
    return root


MANY_FILES = ("decode_ride_messages", "five_minute_zone_counts", "hourly_tip_totals", "hourly_zone_revenue_stream", "late_ride_messages", "stream_pass_through")


@pytest.mark.parametrize("name", MANY_FILES)
def test_message_tables_may_be_folders(spark, sf0001, scratch, name):
    job, reference = next(c[1:] for c in CASES if c[0] == name)
    assert_same_rows(job(spark, _stored_as_folder(spark, sf0001, scratch)), duck(sf0001), reference)


@pytest.mark.parametrize("name", MANY_FILES)
def test_a_topic_without_messages_gives_no_rows(spark, scratch, name):
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{scratch}/ride_messages.parquet")
    assert getattr(jobs, name)(spark, scratch).collect() == []


def _messages(spark, topic, values, start=dt.datetime(2025, 11, 1)):
    rows = [(topic, 0, i, start + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_green_decoding_rules(spark):
    # Made-up messages: clean, quoted numbers, whole decimal, bad field, bad pickup, junk.
    values = [
        json.dumps({"lpep_pickup_datetime": "2019-10-01 10:00:00", "PULocationID": 1, "passenger_count": 2}),
        json.dumps({"lpep_pickup_datetime": "2019-10-01 10:00:01", "PULocationID": "7", "trip_distance": "6.5"}),
        json.dumps({"lpep_pickup_datetime": "2019-10-01 10:00:02", "passenger_count": 3.0, "tip_amount": None}),
        json.dumps({"lpep_pickup_datetime": "2019-10-01 10:00:03", "passenger_count": 2.5, "extra": "x" * 3000}),
        json.dumps({"lpep_pickup_datetime": "2019/10/01 10:04", "PULocationID": 9}),
        '{"lpep_pickup_datetime": "2019-10-01 10:00:05", "PULoc',
        "",
        None,
        "[1, 2]",
    ]
    got = decode.decode_green_trips(_messages(spark, "green-trips", values)).orderBy("lpep_pickup_datetime").collect()
    assert len(got) == 4
    assert got[0].PULocationID == 1 and got[0].passenger_count == 2
    assert got[1].PULocationID == 7 and got[1].trip_distance == 6.5
    assert got[2].passenger_count == 3 and got[2].tip_amount is None
    assert got[3].passenger_count is None
    counts = decode.count_long_trips(_messages(spark, "green-trips", values + [json.dumps({"trip_distance": 5.0})]))
    assert tuple(counts.first()) == (10, 1)


def test_ride_decoding_fails_on_malformed(spark):
    ok = json.dumps({"PULocationID": 1, "DOLocationID": 2, "trip_distance": 1.5, "total_amount": 10.0,
                     "tpep_pickup_datetime": 1761955259356})
    assert decode.decode_rides(_messages(spark, "rides", [ok, None])).count() == 1
    with pytest.raises(Exception):
        decode.decode_rides(_messages(spark, "rides", [ok, "not json"])).collect()


def test_publish_round_trip(spark, odd):
    out = jobs.publish_ride_messages(spark, odd)
    yellow = spark.read.parquet(f"{odd}/yellow_trips.parquet")
    assert out.count() == yellow.count()
    sample = json.loads(out.first().value)
    assert list(sample) == ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "tpep_pickup_datetime"]
    decoded = decode.decode_rides(out.select(F.lit("rides").alias("topic"), F.col("value").alias("msg_value")))
    back = decoded.select(
        "PULocationID", "DOLocationID", "trip_distance", "total_amount",
        F.col("event_timestamp").cast("timestamp_ntz").alias("t")).collect()
    want = yellow.select("PULocationID", "DOLocationID", "trip_distance", "total_amount",
                         F.col("tpep_pickup_datetime").alias("t")).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, want), key=repr)


def test_session_examples(spark):
    # Made-up pickups: zone A at 10:00 and 10:08, zone B at 10:04.
    t = dt.datetime(2019, 10, 1, 10)
    events = spark.createDataFrame(
        [(t, 1), (t + dt.timedelta(minutes=8), 1), (t + dt.timedelta(minutes=4), 2)], "ts timestamp, zone int"
    )
    glob = sorted(tuple(r) for r in sessions.global_sessions(events, "ts", "zone").collect())
    assert glob == [(t, t + dt.timedelta(minutes=13), 1, 2), (t, t + dt.timedelta(minutes=13), 2, 1)]
    assert sessions.zone_sessions(events, "ts", "zone").count() == 3
    edge = spark.createDataFrame([(t, 1), (t + dt.timedelta(minutes=5), 1), (t + dt.timedelta(minutes=10, seconds=1), 1)],
                                 "ts timestamp, zone int")
    assert sessions.global_sessions(edge, "ts", "zone").count() == 2


def test_sessions_across_day_ranges(spark):
    # Made-up events every 4 minutes across midnight form one session.
    t = dt.datetime(2019, 10, 1, 23, 30)
    events = spark.createDataFrame([(t + dt.timedelta(minutes=4 * i), i % 3) for i in range(30)], "ts timestamp, zone int")
    out = sessions.global_sessions(events, "ts", "zone").collect()
    assert {r.session_start for r in out} == {t} and sum(r.num_trips for r in out) == 30


def test_lateness_marks(spark):
    # Made-up rides arriving out of event-time order.
    base = dt.datetime(2025, 11, 1, 10)
    rows = [
        ("rides", 0, 0, base, 1, base + dt.timedelta(minutes=70)),
        ("rides", 0, 1, base + dt.timedelta(seconds=1), 1, base + dt.timedelta(minutes=5)),
        ("rides", 0, 2, base + dt.timedelta(minutes=2), 2, base + dt.timedelta(minutes=71)),
    ]
    df = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp, "
                                     "PULocationID int, event_timestamp timestamp")
    late = lateness.late_messages(df).collect()
    assert lateness.late_messages(df.repartition(3), delay_seconds=5).count() == 1
    assert len(late) == 1 and late[0].late_messages == 1 and late[0].PULocationID == 1
    assert late[0].max_delay_seconds == pytest.approx(65 * 60 - 5)


def test_restart_counts_each_message_once(spark, sf001, scratch):
    msgs = spark.read.parquet(f"{sf001}/ride_messages.parquet")
    cut = msgs.selectExpr("percentile_approx(msg_timestamp, 0.5)").first()[0]
    folder = f"{scratch}/topic"
    msgs.where(F.col("msg_timestamp") < F.lit(cut)).write.mode("append").parquet(folder)
    sink = jobs.hourly_revenue_sink(f"{scratch}/sink")
    jobs.run_hourly_zone_revenue(spark, folder, sink, f"{scratch}/cp", file_glob="*.parquet")
    first = sink.read(spark, jobs.HOURLY_REVENUE_SCHEMA).count()
    assert first > 0
    msgs.where(F.col("msg_timestamp") >= F.lit(cut)).write.mode("append").parquet(folder)
    spark.catalog.clearCache()
    resumed = jobs.hourly_revenue_sink(f"{scratch}/sink")
    jobs.run_hourly_zone_revenue(spark, folder, resumed, f"{scratch}/cp", file_glob="*.parquet")
    final = resumed.read(spark, jobs.HOURLY_REVENUE_SCHEMA)
    assert final.count() >= first
    assert final.groupBy("window_start", "PULocationID").count().where("count > 1").count() == 0
    full = {(r.window_start, r.PULocationID): r.num_trips for r in jobs.hourly_zone_revenue_backfill(spark, sf001).collect()}
    for r in final.collect():
        assert r.num_trips <= full[(r.window_start, r.PULocationID)]
    assert os.path.isdir(f"{scratch}/cp")


def test_watermark_drops_late_window_rows(spark, scratch):
    # Made-up green trips in four files read one per micro-batch: the 10:02 pickup
    # arrives after the watermark passed 10:05 and is dropped.
    base = dt.datetime(2019, 10, 1, 10)
    batches = [[0, 1], [20], [21], [2]]
    folder = f"{scratch}/topic"
    seen: set[str] = set()
    for i, minutes in enumerate(batches):
        values = [json.dumps({"lpep_pickup_datetime": str(base + dt.timedelta(minutes=m)), "PULocationID": 1})
                  for m in minutes]
        _messages(spark, "green-trips", values).coalesce(1).write.mode("append").parquet(folder)
        new = {f for f in os.listdir(folder) if f.endswith(".parquet")} - seen
        for f in new:
            os.utime(os.path.join(folder, f), (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
        seen |= new
    assert len(seen) == 4
    sink = jobs.EpochAppendSink(f"{scratch}/sink")
    query = jobs.run_five_minute_zone_counts(spark, folder, sink, f"{scratch}/cp", file_glob="*.parquet",
                                             max_files_per_trigger=1)
    rows = sink.read(spark, jobs.FIVE_MINUTE_SCHEMA).collect()
    assert len(rows) == len({r.window_start for r in rows}) == 2
    got = {r.window_start: r.num_trips for r in rows}
    assert got[base] == 2
    assert got[base + dt.timedelta(minutes=20)] == 2
    assert jobs.dropped_by_watermark(query) == 1


def test_keep_last_keeps_every_null_pickup(spark):
    from ridelake.operators.dedup import dedup_keep_last

    # Made-up rows: two copies with a NULL pickup and two with the same pickup.
    t = dt.datetime(2019, 1, 1, 10)
    df = spark.createDataFrame([("k", None, 1), ("k", None, 2), ("k", t, 3), ("k", t, 4)],
                               "key string, pickup timestamp_ntz, ordinal int")
    kept = sorted(r.ordinal for r in dedup_keep_last(df, ["key"], "pickup", "ordinal").collect())
    assert kept == [1, 2, 4]


def test_lateness_with_a_hot_arrival_minute_matches_brute_force(spark):
    from pyspark.sql import Window

    # Made-up arrivals: 3000 of 4000 messages arrive within one minute, out of event order.
    base = dt.datetime(2025, 11, 1, 10)
    rows = []
    for i in range(4000):
        arrival = base + dt.timedelta(seconds=30, microseconds=i) if i % 4 else base + dt.timedelta(minutes=i)
        event = base + dt.timedelta(minutes=(i * 7919) % 240)
        rows.append(("rides", i % 3, i, arrival, (i * 31) % 5, event))
    df = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp, "
                                     "PULocationID int, event_timestamp timestamp").repartition(7)
    got = {tuple(r) for r in lateness.late_messages(df).collect()}
    order = Window.orderBy("msg_timestamp", "msg_partition", "msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    marked = df.withColumn("wm", F.max("event_timestamp").over(order) - F.expr("INTERVAL 5 SECONDS")) \
        .withColumn("w", F.window("event_timestamp", "1 hour"))
    want = {tuple(r) for r in marked.where(F.col("w.end") <= F.col("wm")).groupBy(
        F.col("w.start").alias("window_start"), "PULocationID").agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.max((F.unix_micros("wm") - F.unix_micros("event_timestamp")) / F.lit(1_000_000.0)).alias("d")).collect()}
    assert got == want and len(got) > 0


def test_zone_sessions_cross_midnight_and_keep_null_zone(spark):
    # Made-up pickups: zone 1 every 4 minutes across midnight, NULL zone twice 20 minutes apart.
    t = dt.datetime(2019, 10, 1, 23, 40)
    rows = [(t + dt.timedelta(minutes=4 * i), 1) for i in range(15)]
    rows += [(t, None), (t + dt.timedelta(minutes=20), None)]
    events = spark.createDataFrame(rows, "ts timestamp, zone int")
    got = sorted((r.PULocationID or 0, r.session_start, r.num_trips) for r in sessions.zone_sessions(events, "ts", "zone").collect())
    assert got == [(0, t, 1), (0, t + dt.timedelta(minutes=20), 1), (1, t, 15)]


def test_keyed_log_sink_compaction(spark, scratch):
    from ridelake.streaming.sinks import KeyedLogSink

    # Made-up window counts written over three micro-batches, compacted after the second.
    schema = "k int, v bigint"
    sink = KeyedLogSink(f"{scratch}/sink", ["k"])
    sink.write_batch(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    sink.write_batch(spark.createDataFrame([(2, 21)], schema), 1)
    sink.compact(spark, spark.createDataFrame([], schema).schema)
    sink.write_batch(spark.createDataFrame([(1, 11), (3, 30)], schema), 2)
    sink.write_batch(spark.createDataFrame([(3, 31)], schema), 3)
    got = sorted(map(tuple, sink.read(spark, spark.createDataFrame([], schema).schema).collect()))
    assert got == [(1, 11), (2, 21), (3, 31)]
    assert len(sink.live_folders(spark)) == 3


def test_reads_open_few_folders_of_a_long_stream(spark, scratch):
    from ridelake.streaming.sinks import KeyedLogSink

    # Made-up counts: one key per micro-batch, each key written again five batches later.
    sink = KeyedLogSink(f"{scratch}/sink", ["k"], compact_every=6)
    for batch in [*range(23), 22, 23, 23, 24]:
        sink.write_batch(spark.createDataFrame([(batch % 5, batch)], "k int, v int"), batch)
        assert len(sink.live_folders(spark)) <= 6
    rows = sink.read(spark, spark.createDataFrame([], "k int, v int").schema).collect()
    assert sorted(map(tuple, rows)) == [(k, 20 + k) for k in range(5)]


def test_a_backlog_is_drained_in_limited_batches(spark, scratch):
    from ridelake.streaming.topics import MESSAGE_SCHEMA, RIDES, read_message_stream

    # Made-up rides: one file of six rides for every ten minutes, in order.
    start = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    for part in range(12):
        times = [start + dt.timedelta(minutes=10 * part + i) for i in range(6)]
        body = '{{"PULocationID": 7, "total_amount": 1.0, "tpep_pickup_datetime": {}}}'
        rows = [(RIDES, 0, 6 * part + i, t, body.format(int(t.timestamp() * 1000))) for i, t in enumerate(times)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    stream = read_message_stream(spark, f"{scratch}/topic", RIDES, max_files_per_trigger=2)
    sink = jobs.hourly_revenue_sink(f"{scratch}/hourly")
    query = jobs.hourly_zone_revenue_from(stream, sink, f"{scratch}/checkpoint")
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 6
    schema = "window_start timestamp, PULocationID int, num_trips bigint, total_revenue double"
    got = sink.read(spark, spark.createDataFrame([], schema).schema).collect()
    assert sorted(r.num_trips for r in got) == [36, 36]


def test_pass_through_restart_appends_each_message_once(spark, sf001, scratch):
    from ridelake.streaming.topics import RIDES, read_message_stream

    msgs = spark.read.parquet(f"{sf001}/ride_messages.parquet")
    cut = msgs.selectExpr("percentile_approx(msg_timestamp, 0.5)").first()[0]
    folder = f"{scratch}/topic"
    msgs.where(F.col("msg_timestamp") < F.lit(cut)).write.mode("append").parquet(folder)
    jobs.pass_through_from(read_message_stream(spark, folder, RIDES, "*.parquet"), f"{scratch}/out", f"{scratch}/cp")
    msgs.where(F.col("msg_timestamp") >= F.lit(cut)).write.mode("append").parquet(folder)
    jobs.pass_through_from(read_message_stream(spark, folder, RIDES, "*.parquet"), f"{scratch}/out", f"{scratch}/cp")
    got = spark.read.parquet(f"{scratch}/out").count()
    assert got == msgs.where("topic = 'rides' AND msg_value IS NOT NULL").count()


def test_sinks_read_empty_when_nothing_was_written(spark, scratch):
    from ridelake.streaming.sinks import EpochAppendSink, KeyedLogSink

    schema = spark.createDataFrame([], "k int, v bigint").schema
    keyed = KeyedLogSink(f"{scratch}/keyed", ["k"])
    keyed.write_batch(spark.createDataFrame([], schema), 0)
    assert keyed.read(spark, schema).count() == 0
    appended = EpochAppendSink(f"{scratch}/appended")
    appended.write_batch(spark.createDataFrame([], schema), 0)
    assert appended.read(spark, schema).count() == 0
