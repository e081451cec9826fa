"""Corrected files against a full rebuild.  The faulty first versions are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.plans import corrections, warehouse
from ridelake.sources.tables import GREEN, YELLOW, read_table

FILES = [("yellow", "yellow_tripdata_2020-01.parquet"), ("green", "green_tripdata_2020-01.parquet"), ("yellow", "yellow_tripdata_2019-07.parquet")]


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0)])
def test_corrections_equal_a_full_rebuild(spark, odd, scratch, order):
    green, yellow = read_table(spark, odd, GREEN), read_table(spark, odd, YELLOW)
    faulty = [file for _, file in FILES]
    shifted = F.col("tpep_pickup_datetime") + F.expr("INTERVAL 40 DAYS")
    wrong = yellow.withColumn("tpep_pickup_datetime", F.when(F.col("source_file").isin(faulty), shifted).otherwise(F.col("tpep_pickup_datetime")))
    first_green = green.where(~F.col("source_file").isin(faulty)).union(green.limit(50).withColumn("source_file", F.lit(faulty[1])))
    got = corrections.correct_trip_files(spark, odd, first_green, wrong, [FILES[i] for i in order], scratch)
    exact = ("pickup_zone", "revenue_month", "service_type", "total_monthly_trips")
    assert Counter(got.select(*exact).collect()) == Counter(warehouse.monthly_zone_revenue(spark, odd).select(*exact).collect())
    key = ("trip_id", "dropoff_datetime")
    stored = spark.newSession().table("corrected_trips.trip_facts")
    assert Counter(stored.select(*key).collect()) == Counter(warehouse.trip_facts(spark, odd).select(*key).collect())


def test_a_version_that_is_stored_changes_nothing(spark, odd, scratch, monkeypatch):
    yellow = read_table(spark, odd, YELLOW).where(F.col("source_file").contains("2019-0"))
    corrections.correct_trip_files(spark, odd, read_table(spark, odd, GREEN).limit(0), yellow, [], scratch)
    monkeypatch.setattr(corrections, "replace_partitions", lambda *_: 1 / 0)
    file = "yellow_tripdata_2019-03.parquet"
    again = yellow.where(F.col("source_file") == file).repartition(3)
    assert corrections.replace_file(spark, odd, "yellow", file, again, scratch, "corrected_trips").count() > 0
    with pytest.raises(ZeroDivisionError):
        corrections.replace_file(spark, odd, "yellow", file, again.limit(5), scratch, "corrected_trips")
