"""A warehouse kept current file by file equals a full rebuild.  Rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.plans import current, warehouse
from ridelake.plans import warehouse_sql as sql
from ridelake.sources.tables import GREEN, YELLOW, read_table
from tests.sql_compare import assert_same_rows, duck

EXACT = ("pickup_zone", "revenue_month", "service_type", "total_monthly_trips")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_arrivals_equal_a_full_rebuild(spark, request, scratch, folder):
    root = request.getfixturevalue(folder)
    got = current.apply_new_trip_files(spark, root, target=scratch)
    columns = ", ".join(EXACT)
    assert_same_rows(got.select(*EXACT), duck(root), f"SELECT {columns} FROM ({sql.MONTHLY_ZONE_REVENUE_SQL.strip().rstrip(';')})")
    later = spark.newSession()
    assert later.table("current_trips.monthly_zone_revenue").count() == got.count()
    key = ("trip_id", "dropoff_datetime")
    facts = Counter(later.table("current_trips.trip_facts").select(*key).collect())
    assert facts == Counter(warehouse.trip_facts(spark, root).select(*key).collect())


def trip(hour: int, minutes: int | None, month: int = 5, fare: float = 10.0, file: str = "a") -> tuple:
    start = dt.datetime(2020, month, 1, hour)
    return (1, start, None if minutes is None else start + dt.timedelta(minutes=minutes), 7, 8, fare, file)


def test_any_order_of_arrival_gives_the_same_tables(spark, odd, scratch):
    names = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount", "source_file")
    green, yellow = read_table(spark, odd, GREEN).limit(0), read_table(spark, odd, YELLOW).limit(0)

    def raw(rows):
        fields = {f.name: f.dataType for f in yellow.schema}
        made = spark.createDataFrame(rows, ", ".join(f"{n} {fields[n].simpleString()}" for n in names))
        return yellow.unionByName(made, allowMissingColumns=True)

    files = [
        [trip(1, 20), trip(2, None), trip(3, 9, fare=3.0)],
        [trip(1, 5, fare=7.0), trip(2, 30), trip(4, 9, month=6)],
        [trip(1, 90), trip(2, 40), trip(3, 9, fare=3.0), trip(4, 2, month=6, fare=1.0)],
    ]
    found = []
    for number, order in enumerate(([0, 1, 2], [2, 1, 0, 2], [1, 0, 0, 2, 1])):
        target, database = f"{scratch}/{number}", f"order_{number}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        warehouse.store_warehouse(spark, odd, green, raw(files[order[0]]), target, database)
        for i in order[1:]:
            current.apply_trips(spark, current.arriving_facts(spark, odd, green, raw(files[i])), target, database)
        tables = [spark.table(f"{database}.{t}") for t in ("trip_facts", "monthly_zone_revenue")]
        found.append([Counter(map(str, t.collect())) for t in tables])
    assert found[0] == found[1] == found[2]
    fares = spark.table("order_0.trip_facts").agg(F.count("*"), F.sum("fare_amount")).first()
    assert (fares[0], float(fares[1])) == (4, 7.0 + 10.0 + 3.0 + 1.0)


def test_an_interrupted_run_is_completed_by_the_next(spark, odd, scratch, monkeypatch):
    green, yellow = read_table(spark, odd, GREEN), read_table(spark, odd, YELLOW)
    january, february = (yellow.where(F.col("source_file").contains(m)) for m in ("2019-01", "2019-02"))
    spark.sql("CREATE DATABASE IF NOT EXISTS interrupted")
    warehouse.store_warehouse(spark, odd, green.limit(0), january, scratch, "interrupted")
    arriving = current.arriving_facts(spark, odd, green.limit(0), february)
    with monkeypatch.context() as patch:
        patch.setattr(current, "refresh_monthly_revenue", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            current.apply_trips(spark, arriving, scratch, "interrupted")
    got = current.apply_trips(spark, arriving, scratch, "interrupted")
    assert got.agg(F.sum("total_monthly_trips")).first()[0] == spark.table("interrupted.trip_facts").count()
