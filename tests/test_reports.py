"""Demand and cross-service reports: reference SQL, and small rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators.quality import CheckFailed
from ridelake.plans import demand, demand_sql, services, services_sql
from ridelake.sources.seeds import load_lookup_seeds
from tests.sql_compare import assert_same_rows, duck

CASES = [
    (demand.zone_demand_by_hour_of_week, demand_sql.ZONE_DEMAND_BY_HOUR_OF_WEEK_SQL),
    (services.service_share_by_borough, services_sql.SERVICE_SHARE_BY_BOROUGH_SQL),
    (services.trip_file_audit, services_sql.TRIP_FILE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, reference):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), reference)


def test_hours_without_trips_count_as_zero(spark):
    # Made-up trips: two on Monday 2024-01-01 at 5, one on the next Monday, one outside the range, one without time.
    times = ["2024-01-01 05:10:00", "2024-01-01 05:50:00", "2024-01-08 05:00:00", "2024-01-10 00:00:00", None]
    facts = spark.createDataFrame([(None, t) for t in times], "pickup_zone string, t string")
    facts = facts.select("pickup_zone", F.col("t").cast("timestamp_ntz").alias("pickup_datetime"))
    rows = demand.hour_of_week_demand(facts, dt.date(2024, 1, 1), dt.date(2024, 1, 10)).collect()
    assert len(rows) == 168
    busy = [tuple(r) for r in rows if r.trips]
    assert busy == [("Unknown Zone", 1, 5, 3, 1.5)]


def test_forecast_beats_bound_and_ignores_later_trips(spark, sf001):
    cutoff = dt.date(2020, 12, 1)
    facts = demand.trip_facts(spark, sf001).select("pickup_zone", "pickup_datetime").cache()
    found = {(r[0], r[1]): r[2] for r in demand.forecast_daily_trips(facts, cutoff, 28).collect()}
    early = facts.where(F.col("pickup_datetime") < F.lit("2020-12-01").cast("timestamp_ntz"))
    again = {(r[0], r[1]): r[2] for r in demand.forecast_daily_trips(early, cutoff, 28).collect()}
    assert found == again
    rows = facts.toPandas().dropna(subset="pickup_datetime").fillna({"pickup_zone": "Unknown Zone"})
    rows["day"] = [t.date() for t in rows["pickup_datetime"].astype(object)]
    actual = rows.groupby(["pickup_zone", "day"]).size().to_dict()
    zones = {z for z, d in actual if d < cutoff}
    assert set(found) == {(z, cutoff + dt.timedelta(i)) for z in zones for i in range(28)}
    level = {z: sum(actual.get((z, cutoff - dt.timedelta(i)), 0) for i in range(1, 29)) / 28 for z in zones}
    error = sum((v - actual.get(k, 0)) ** 2 for k, v in found.items())
    assert error <= 1.1 * sum((level[z] - actual.get((z, d), 0)) ** 2 for z, d in found)


def test_seeds_keep_text_exactly_and_replace_earlier_tables(spark, scratch):
    # Made-up seeds with quotes, a line break, blanks, empty text and a text that looks missing.
    with open(f"{scratch}/zones.csv", "w", encoding="utf-8") as file:
        file.write('locationID,borough,zone,service_zone\n"1","N/A"," a ""b"", c\nd ",""\n"2","É","NA","x"\n')
    with open(f"{scratch}/payments.csv", "w", encoding="utf-8") as file:
        file.write('payment_type,description\n"0","Card"\n')
    for _ in range(2):
        got = load_lookup_seeds(spark, f"{scratch}/zones.csv", f"{scratch}/payments.csv", f"{scratch}/seeds")
    assert sorted(map(tuple, got.collect())) == [
        ("payments", 0, "Card", None, None),
        ("zones", 1, ' a "b", c\nd ', "N/A", ""),
        ("zones", 2, "NA", "É", "x"),
    ]
    with open(f"{scratch}/payments.csv", "a", encoding="utf-8") as file:
        file.write('"0","Cash"\n')
    with pytest.raises(CheckFailed):
        load_lookup_seeds(spark, f"{scratch}/zones.csv", f"{scratch}/payments.csv", f"{scratch}/seeds")
