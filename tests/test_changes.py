"""Changes to tables and sinks that exist, strict JSON, and exact number text.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ridelake.functions.text import decimal_point_text, plain_number_text
from ridelake.plans import maintenance
from ridelake.sinks import incremental, partitioned
from ridelake.sinks.tables import publish_table
from ridelake.streaming import decode
from ridelake.streaming.sinks import EpochAppendSink, KeyedLogSink


def test_number_text_keeps_every_digit(spark):
    want = {
        1.23456789012345e-5: ("0.0000123456789012345", "0.0000123456789012345"),
        1.23456789012987e-5: ("0.0000123456789012987", "0.0000123456789012987"),
        1e-13: ("0.0000000000001", "0.0000000000001"),
        3e27: ("3" + "0" * 27, "3" + "0" * 27 + ".0"),
        -12345678.5: ("-12345678.5", "-12345678.5"),
        -1.5e10: ("-15000000000", "-15000000000.0"),
        7.0: ("7", "7.0"),
    }
    frame = spark.createDataFrame([(x,) for x in want], "x double")
    got = {r[0]: (r[1], r[2]) for r in frame.select("x", plain_number_text(F.col("x")), decimal_point_text(F.col("x"))).collect()}
    assert got == want


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_high_water_mark_is_no_local_time(spark, zone):
    before = os.environ.get("TZ")
    os.environ["TZ"] = zone
    time.tzset()
    try:
        stored = spark.sql("SELECT timestamp_ntz'2019-01-05 10:00:00.000001' AS at")
        batch = spark.sql("SELECT explode(array(timestamp_ntz'2019-01-05 10:00:00', timestamp_ntz'2019-01-05 10:00:00.000002', timestamp_ntz'2019-01-05 12:00:00')) AS at")
        assert incremental.append_after_high_water(stored, batch, "at").count() == 2
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_second_widening_keeps_the_first(spark, scratch):
    path = f"{scratch}/wide"
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    publish_table(spark, "twice_widened", path)
    incremental.append_new_columns(spark, spark.createDataFrame([(2, 3)], "a int, b int"), "twice_widened")
    table = incremental.append_new_columns(spark, spark.createDataFrame([(4, 5)], "a int, c int"), "twice_widened")
    assert sorted(table.columns) == ["a", "b", "c"]
    assert {tuple(r[c] for c in "abc") for r in table.collect()} == {(1, None, None), (2, 3, None), (4, None, 5)}


NOT_ONE_OBJECT = [
    '{"trip_distance": 6} more', '{"trip_distance": 6}{"trip_distance": 6}', '{"trip_distance": 6},{"trip_distance": 6}',
    "{'trip_distance': 6}", '[{"trip_distance": 6}]', "null", "1", '"x"', "", '{"trip_distance": 6', '{"trip_distance": 6}}', None,
    '{"trip_distance": 6},{}]', '{"trip_distance": NaN}', '{"trip_distance": 6},{"end": 1}]', '{"trip_distance": -Infinity}',
]


def test_only_whole_objects_count(spark):
    objects = ['{"trip_distance": 6}', ' {"trip_distance": "7.5", "more": [1, {"a": 2}]} ', "{}", '{"trip_distance": "NaN"}', '{"trip_distance": "Infinity"}']
    frame = spark.createDataFrame([(v,) for v in objects + NOT_ONE_OBJECT], "msg_value string")
    parsed = decode.with_object(frame, ["trip_distance"])
    assert {r.msg_value for r in parsed.where("_p IS NOT NULL").collect()} == set(objects)
    assert tuple(decode.count_long_trips(frame).first()) == (len(objects) + len(NOT_ONE_OBJECT), 2)
    for bad in (*NOT_ONE_OBJECT[:2], *NOT_ONE_OBJECT[-4:]):
        with pytest.raises(Exception, match="malformed ride message"):
            decode.decode_rides(spark.createDataFrame([(bad,)], "msg_value string")).collect()


def test_changes_apply_twice_to_one_table(spark, scratch):
    rows = [("a", dt.datetime(2020, 3, 5), 1), ("b", dt.datetime(2020, 3, 9), 2), ("c", dt.datetime(2020, 4, 1), 3)]
    layout = "trip_id string, pickup_datetime timestamp_ntz, n int"
    name = f"made_up_trips_{os.getpid()}"
    table = incremental.with_pickup_month(spark.createDataFrame(rows, layout), "pickup_datetime")
    partitioned.create_partitioned_table(spark, name, table, f"{scratch}/table", "pickup_month")

    def stored() -> dict:
        return {r.trip_id: r.n for r in spark.table(name).collect()}

    batch = spark.createDataFrame([("b", dt.datetime(2020, 3, 9), 20), ("d", dt.datetime(2020, 5, 1), 4)], layout)
    for _ in range(2):
        maintenance.upsert_into(spark, name, batch, f"{scratch}/staging")
        assert stored() == {"a": 1, "b": 20, "c": 3, "d": 4}
    march = spark.createDataFrame([("e", dt.datetime(2020, 3, 2), 5)], layout)
    for _ in range(2):
        maintenance.replace_interval_in(spark, name, march, dt.date(2020, 3, 1), dt.date(2020, 4, 1), f"{scratch}/staging")
        assert stored() == {"e": 5, "c": 3, "d": 4}
    spark.sql(f"DROP TABLE {name}")


def test_second_load_keeps_earlier_rows(spark, scratch):
    sink = KeyedLogSink(f"{scratch}/keyed", ["k"])
    first, second = (spark.createDataFrame(r, "k int, v int") for r in ([(1, 1), (2, 2)], [(2, 20), (3, 3)]))
    sink.write_load(first)
    sink.write_load(second)
    assert {tuple(r) for r in sink.read(spark, first.schema).collect()} == {(1, 1), (2, 20), (3, 3)}


def test_resumed_stream_replaces_windows_that_were_open(spark, scratch):
    sink = EpochAppendSink(f"{scratch}/counts")
    closed, open_, complete = (spark.createDataFrame(r, "w int, n int") for r in ([(1, 5)], [(2, 2)], [(2, 3)]))
    sink.write_batch(closed, 0)
    sink.write_final(open_, 1)
    assert {tuple(r) for r in sink.read(spark, closed.schema).collect()} == {(1, 5), (2, 2)}
    sink.write_batch(complete, 2)
    assert {tuple(r) for r in sink.read(spark, closed.schema).collect()} == {(1, 5), (2, 3)}
