"""Table maintenance jobs match their reference SQL; history and edge cases.

Rows built inline in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ridelake.plans import maintenance as mt
from ridelake.plans import maintenance_sql as msql
from ridelake.sinks import incremental, partitioned
from tests.sql_compare import assert_same_rows, duck

CASES = [
    ("incremental_trip_facts", mt.incremental_trip_facts, msql.INCREMENTAL_TRIP_FACTS_SQL),
    ("append_with_new_columns", mt.append_with_new_columns, msql.APPEND_WITH_NEW_COLUMNS_SQL),
    ("replace_time_interval", mt.replace_time_interval, msql.REPLACE_TIME_INTERVAL_SQL),
    ("upsert_trips_by_key", mt.upsert_trips_by_key, msql.UPSERT_TRIPS_BY_KEY_SQL),
    ("delete_insert_by_key", mt.delete_insert_by_key, msql.DELETE_INSERT_BY_KEY_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, name, job, reference):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), reference)


def test_empty_replacement_empties_the_interval(spark, odd):
    out = mt.replace_time_interval(spark, odd, dt.date(2020, 3, 1), dt.date(2020, 4, 1),
                                   source_file="no_such_file.parquet")
    inside = out.where("pickup_datetime >= '2020-03-01' AND pickup_datetime < '2020-04-01'")
    assert inside.count() == 0
    assert out.where("pickup_datetime < '2020-03-01'").count() > 0


def test_high_water_mark_excludes_equal_and_null(spark):
    # Made-up trips for the test.
    target = spark.createDataFrame([(1, dt.datetime(2020, 1, 1, 10))], "id int, ts timestamp_ntz")
    batch = spark.createDataFrame(
        [(2, dt.datetime(2020, 1, 1, 10)), (3, dt.datetime(2020, 1, 1, 10, 0, 1)), (4, None)],
        "id int, ts timestamp_ntz",
    )
    got = incremental.append_after_high_water(target, batch, "ts").collect()
    assert [r.id for r in got] == [3]
    empty = spark.createDataFrame([], "id int, ts timestamp_ntz")
    assert incremental.append_after_high_water(empty, batch, "ts").count() == 2


def test_upsert_rejects_repeated_keys(spark):
    batch = spark.createDataFrame([("a", 1), ("a", 2)], "trip_id string, v int")
    with pytest.raises(incremental.DuplicateKeys):
        incremental.require_unique_keys(batch, ["trip_id"])


def test_delete_insert_null_key_matches_nothing(spark):
    target = spark.createDataFrame([("f1", 1), (None, 2)], "k string, v int")
    batch = spark.createDataFrame([("f1", 10), (None, 20)], "k string, v int")
    got = sorted(incremental.delete_insert(target, batch, ["k"]).collect(), key=lambda r: r.v)
    assert [r.v for r in got] == [2, 10, 20]


def test_snapshot_history(spark):
    s1 = spark.createDataFrame([(1, "A", "x"), (2, "B", None), (3, "C", "z")], "id int, b string, z string")
    s2 = spark.createDataFrame([(1, "A", "x"), (2, "B", None), (3, "C", "changed"), (4, "D", "new")],
                               "id int, b string, z string")
    s3 = spark.createDataFrame([(1, "A", "x")], "id int, b string, z string")
    h1 = incremental.snapshot_history(None, s1, "id", ["b", "z"], dt.date(2019, 1, 1))
    h2 = incremental.snapshot_history(h1, s2, "id", ["b", "z"], dt.date(2020, 1, 1))
    h3 = incremental.snapshot_history(h2, s3, "id", ["b", "z"], dt.date(2021, 1, 1))
    rows = {(r.id, r.z, r.valid_from, r.valid_to) for r in h3.collect()}
    d19, d20, d21 = dt.date(2019, 1, 1), dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    assert rows == {
        (1, "x", d19, None),
        (2, None, d19, d21),
        (3, "z", d19, d20),
        (3, "changed", d20, d21),
        (4, "new", d20, d21),
    }


def test_rows_outside_the_interval_are_refused(spark, scratch):
    rows = [(i, dt.datetime(2020, m, 5)) for i, m in enumerate((3, 3, 4, 4))]
    table = incremental.with_pickup_month(spark.createDataFrame(rows, "id int, pickup_datetime timestamp_ntz"), "pickup_datetime")
    partitioned.create_partitioned_table(spark, "strays", table, f"{scratch}/table", "pickup_month")
    march = (dt.date(2020, 3, 1), dt.date(2020, 4, 1))
    for stray in (dt.datetime(2020, 4, 9), None):
        batch = spark.createDataFrame([(9, dt.datetime(2020, 3, 9)), (10, stray)], "id int, pickup_datetime timestamp_ntz")
        with pytest.raises(incremental.OutsideInterval):
            mt.replace_interval_in(spark, "strays", batch, *march, f"{scratch}/staging")
    with pytest.raises(partitioned.UnexpectedPartitions):
        partitioned.replace_partitions(spark, "strays", table, "pickup_month", [march[0]], f"{scratch}/staging")
    assert sorted(r.id for r in spark.table("strays").collect()) == [0, 1, 2, 3]


def test_added_columns_stay_in_the_table(spark, odd):
    mt.append_with_new_columns(spark, odd)
    plain = spark.newSession().table("widened_yellow_trips")
    assert plain.columns[-1] == "airport_fee"
    assert plain.where("airport_fee IS NOT NULL AND source_file LIKE '%2020-%'").count() > 0
    assert plain.where("airport_fee IS NOT NULL AND source_file LIKE '%2019-%'").count() == 0
