"""Column functions and operators on small rows, including odd values.

Every row built in this module (trips, bases, payments, checks) is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions.codes import base_id, vendor_name
from ridelake.functions.keys import row_fingerprint, surrogate_key, trip_hash
from ridelake.functions.text import decimal_point_text, plain_number_text
from ridelake.functions.time import trip_duration_hours, trip_duration_minutes
from ridelake.operators import aggregates, filters, joins, quality
from ridelake.sources.seeds import PAYMENT_SEED, load_seed


def test_number_text(spark):
    df = spark.createDataFrame([(7.0,), (12.5,), (1e7,), (0.0001,), (-3.0,), (None,)], "x double")
    got = [tuple(r) for r in df.select(plain_number_text(F.col("x")), decimal_point_text(F.col("x"))).collect()]
    assert got == [("7", "7.0"), ("12.5", "12.5"), ("10000000", "10000000.0"), ("0.0001", "0.0001"),
                   ("-3", "-3.0"), (None, None)]


def test_fingerprint_has_no_separator(spark):
    df = spark.createDataFrame([(1, 23, 5.0), (12, 3, 5.0)], "a int, b int, c double")
    keys = [r[0] for r in df.select(row_fingerprint(df, ["a", "b", "c"])).collect()]
    assert keys[0] == keys[1]
    seps = [r[0] for r in df.select(row_fingerprint(df, ["a", "b", "c"], sep="|")).collect()]
    assert seps[0] != seps[1]


def test_surrogate_key_null_placeholder(spark):
    import hashlib

    df = spark.createDataFrame([(None, "x")], "a int, b string")
    got = df.select(surrogate_key(df, ["a", "b"])).first()[0]
    assert got == hashlib.md5(b"_dbt_utils_surrogate_key_null_-x").hexdigest()


def test_trip_hash_defaults(spark):
    import hashlib

    t = dt.datetime(2019, 1, 1, 10, 0, 0)
    df = spark.createDataFrame([(t, t, 1, None, None, 12.0, "yellow")],
                               "p timestamp_ntz, d timestamp_ntz, pu int, do int, v int, f double, tt string")
    got = df.select(trip_hash(*[F.col(c) for c in df.columns])).first()[0]
    text = "2019-01-01 10:00:00|2019-01-01 10:00:00|1|-1|12.0|yellow"
    assert got == hashlib.md5(text.encode()).hexdigest()


def test_vendor_and_base_codes(spark):
    df = spark.createDataFrame([(1, "B02884"), (2, "B00009"), (3, "B00005"), (4, "B00021"), (5, None),
                                (6, "b0001x"), (7, "B00042  ")], "v int, b string")
    rows = df.select(vendor_name(F.col("v")), base_id(F.col("b"))).collect()
    assert [r[0] for r in rows][:4] == ["Creative Mobile Technologies, LLC", "VeriFone Inc.", None, "Unknown vendor"]
    assert [r[1] for r in rows] == ["s/b44", "a/009", "e/005", "s/015", None, None, "s/02a"]


def test_durations(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 10, 0, 59), dt.datetime(2019, 1, 1, 10, 1, 0)),
                                (dt.datetime(2019, 1, 1, 11, 0, 0), dt.datetime(2019, 1, 1, 10, 0, 0)),
                                (None, dt.datetime(2019, 1, 1, 10, 0, 0))], "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(trip_duration_minutes(F.col("a"), F.col("b")), trip_duration_hours(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [(1, 1 / 3600.0), (-60, -1.0), (None, None)]


def test_non_negative_filter_drops_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, 0.0), (-1.0, 0.0)], "a double, b double")
    assert filters.filter_non_negative(df, ["a", "b"]).count() == 1


def test_payment_joins(spark):
    lookup = spark.createDataFrame([(0, "Unknown"), (1, "Credit card")], "payment_type int, description string")
    trips = spark.createDataFrame([(None,), (7,), (1,)], "payment_type int")
    described = {tuple(r) for r in joins.enrich_payment_description(trips, lookup).collect()}
    assert described == {(0, "Unknown"), (7, "Unknown"), (1, "Credit card")}
    named_lookup = lookup.selectExpr("payment_type AS payment_type_id", "description AS payment_type_name")
    named = sorted(r[0] or "" for r in joins.enrich_payment_name(trips.selectExpr("CAST(payment_type AS BIGINT) AS payment_type"), named_lookup).collect())
    assert named == ["", "7", "Credit card"]


def test_averages_treat_null_differently(spark):
    t = dt.datetime(2019, 1, 1, 10)
    facts = spark.createDataFrame([("Z", t, "green", "id1", 2, 1.0), ("Z", t, "green", "id2", None, 1.0)],
                                  "pickup_zone string, pickup_datetime timestamp_ntz, service_type string, "
                                  "trip_id string, passenger_count int, trip_distance float")
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
              "total_amount"):
        facts = facts.withColumn(c, F.lit(None).cast("decimal(18,3)"))
    assert aggregates.monthly_zone_revenue(facts).first().avg_monthly_passenger_count == 2.0
    clean = facts.withColumn("taxi_type", F.lit("yellow")).withColumn("payment_type", F.lit("Cash"))
    report = aggregates.daily_trips_report(clean, dt.date(2019, 1, 1), dt.date(2019, 1, 2)).first()
    assert report.avg_passengers == 1.0


def test_monthly_total_without_match_is_null(spark):
    monthly = spark.createDataFrame([("green", dt.date(2019, 9, 1), 5)], "service_type string, revenue_month date, total_monthly_trips bigint")
    assert aggregates.monthly_trip_total(monthly, "green", 2019, 10).collect()[0][0] is None


def test_checks_null_handling(spark):
    df = spark.createDataFrame([(None, "a"), (-0.0, "a"), (-1.0, None), (0.0, "b")], "x double, s string")
    res = {(r.check, r.column): r.violations for r in quality.run_checks(df, [
        quality.not_null("x"), quality.non_negative("x"), quality.positive("x"), quality.unique("s"),
        quality.accepted_values("s", ["a"]), quality.row_count_positive()]).collect()}
    assert res == {("not_null", "x"): 1, ("non_negative", "x"): 1, ("positive", "x"): 3, ("unique", "s"): 1,
                   ("accepted_values", "s"): 1, ("row_count_positive", None): 0}


def test_load_seed_keeps_text(spark, scratch):
    with open(f"{scratch}/payments.csv", "w") as fh:
        fh.write("payment_type,description\n0,N/A\n5,Unknown\n")
    rows = load_seed(spark, f"{scratch}/payments.csv", PAYMENT_SEED).collect()
    assert [tuple(r) for r in rows] == [(0, "N/A"), (5, "Unknown")]


def test_command_line_runs_a_job(spark, sf001, scratch):
    from ridelake.__main__ import main

    assert main(["run", "trips_on_day", "--raw", sf001, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 1


def test_sql_functions_agree_with_column_functions(spark, odd):
    from ridelake.plans.analytics import sql_over_views
    from ridelake.sources.tables import read_table

    fhv = read_table(spark, odd, "fhv_trips")
    yellow = read_table(spark, odd, "yellow_trips")
    by_sql = sql_over_views(spark, "SELECT dispatching_base_num, base_id(dispatching_base_num) AS c FROM fhv", fhv=fhv)
    by_col = fhv.select("dispatching_base_num", base_id(F.col("dispatching_base_num")).alias("c"))
    assert sorted(map(tuple, by_sql.collect()), key=repr) == sorted(map(tuple, by_col.collect()), key=repr)
    q = ("SELECT vendor_name(VendorID) AS v, trip_duration_minutes(tpep_pickup_datetime, tpep_dropoff_datetime) AS m "
         "FROM y")
    by_sql = sql_over_views(spark, q, y=yellow)
    by_col = yellow.select(vendor_name(F.col("VendorID")).alias("v"),
                           trip_duration_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")).alias("m"))
    assert sorted(map(tuple, by_sql.collect()), key=repr) == sorted(map(tuple, by_col.collect()), key=repr)
    assert "PythonUDF" not in by_sql._jdf.queryExecution().executedPlan().toString()


def test_command_line_drains_the_hourly_stream(spark, sf001, scratch):
    from ridelake.__main__ import main
    from ridelake.streaming import jobs

    topic = f"{scratch}/topic"
    spark.read.parquet(f"{sf001}/ride_messages.parquet").write.mode("append").parquet(topic)
    args = ["stream-hourly", "--messages", topic, "--sink", f"{scratch}/sink", "--checkpoint", f"{scratch}/cp", "--once"]
    assert main(args) == 0
    assert jobs.hourly_revenue_sink(f"{scratch}/sink").read(spark, jobs.HOURLY_REVENUE_SCHEMA).count() > 0


def test_inner_lookup_join_casts_the_key(spark):
    # Made-up trips whose zone id arrives as text.
    trips = spark.createDataFrame([("1",), ("2",), ("999",)], "zone_text string")
    zones = spark.createDataFrame([(1, "A"), (2, "B")], "LocationID int, Zone string")
    got = sorted(r.Zone for r in joins.join_lookup_inner(trips, zones, F.col("zone_text"), "LocationID").collect())
    assert got == ["A", "B"]


def test_materialize_as_view_and_table(spark, scratch):
    from ridelake.sinks.tables import materialize

    df = spark.createDataFrame([(1,), (2,)], "x int")
    materialize(spark, df, "numbers_view", "view")
    assert spark.table("numbers_view").count() == 2
    stored = materialize(spark, df, "numbers_table", "table", f"{scratch}/numbers")
    assert stored.count() == 2 and spark.table("numbers_table").count() == 2


def test_month_parts(spark):
    from ridelake.functions.time import month_start, next_month_start

    df = spark.createDataFrame([(dt.datetime(2019, 12, 31, 23, 59, 59),)], "t timestamp_ntz")
    row = df.select(month_start(F.col("t")), next_month_start(F.col("t"))).first()
    assert tuple(row) == (dt.date(2019, 12, 1), dt.date(2020, 1, 1))


def test_widen_and_append_keeps_stored_columns_first(spark):
    from ridelake.sinks.incremental import widen_and_append

    old = spark.createDataFrame([(1, "a")], "id int, s string")
    new = spark.createDataFrame([("b", 2, 0.5)], "s string, id int, fee double")
    out = widen_and_append(old, new)
    assert out.columns == ["id", "s", "fee"]
    assert sorted(map(tuple, out.collect()), key=repr) == [(1, "a", None), (2, "b", 0.5)]


def test_layout_conformance(spark):
    import pytest

    from ridelake.sources.layouts import FHV_LAYOUT, LayoutMismatch, conform

    raw = spark.createDataFrame([("B1", None, None, "3", 4, None, None, "x")],
                                "dispatching_base_num string, pickup_datetime timestamp_ntz, "
                                "dropoff_datetime timestamp_ntz, PUlocationID string, DOlocationID int, "
                                "SR_Flag int, Affiliated_base_number string, extra string")
    with pytest.raises(LayoutMismatch):
        conform(raw.drop("SR_Flag"), FHV_LAYOUT)
    out = conform(raw, FHV_LAYOUT)
    assert out.columns == FHV_LAYOUT.fieldNames() and out.first().PUlocationID == 3


def test_number_text_matches_plain_shortest_decimal(spark):
    import random
    from decimal import Decimal

    rng = random.Random(7)
    values = [rng.randint(-10**9, 10**9) / 100 for _ in range(400)]
    values += [rng.randint(1, 10**6) * 10.0 ** rng.randint(7, 12) for _ in range(100)]
    values += [rng.randint(1, 999) / 10**rng.randint(4, 8) for _ in range(100)]

    def expected(x: float) -> str:
        text = format(Decimal(repr(x)), "f")
        if "." in text:
            text = text.rstrip("0").rstrip(".")
        return text

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_number_text(F.col("x"))).collect()]
    assert got == [expected(v) for v in values]


def test_edge_results_for_empty_inputs(spark, odd):
    from ridelake.plans import analytics

    empty = spark.createDataFrame([], "t timestamp_ntz")
    fresh = quality.check_freshness(empty, "t", dt.datetime(2021, 1, 1), 24).first()
    assert fresh.newest_pickup is None and fresh.age_hours is None and fresh.passed is False
    none_that_day = analytics.trips_on_day(spark, odd, dt.date(1999, 1, 1)).first()
    assert tuple(none_that_day) == (dt.date(1999, 1, 1), 0)
    monthly = spark.createDataFrame([("Z", dt.date(2019, 5, 1), "green", 1)],
                                    "pickup_zone string, revenue_month date, service_type string, "
                                    "revenue_monthly_total_amount int")
    assert aggregates.top_revenue_zones(monthly, "green", 2020).count() == 0
