"""The warehouse chain matches its reference SQL on the generated trip tables."""

from __future__ import annotations

from collections import Counter

import pytest

from ridelake.plans import warehouse as wh
from ridelake.plans import warehouse_sql as sql
from tests.sql_compare import assert_same_rows, duck

CASES = [
    ("stage_yellow", wh.stage_yellow, sql.STAGE_YELLOW_SQL),
    ("stage_green", wh.stage_green, sql.STAGE_GREEN_SQL),
    ("unioned_trips", wh.unioned_trips, sql.UNIONED_TRIPS_SQL),
    ("conformed_trips", wh.conformed_trips, sql.CONFORMED_TRIPS_SQL),
    ("dim_zones", wh.dim_zones, sql.DIM_ZONES_SQL),
    ("dim_vendors", wh.dim_vendors, sql.DIM_VENDORS_SQL),
    ("trip_facts", wh.trip_facts, sql.TRIP_FACTS_SQL),
    ("monthly_zone_revenue", wh.monthly_zone_revenue, sql.MONTHLY_ZONE_REVENUE_SQL),
    ("green_october_2019_trip_total", wh.green_october_2019_trip_total, sql.GREEN_OCTOBER_2019_TRIP_TOTAL_SQL),
    ("top_green_revenue_zone_2020", wh.top_green_revenue_zone_2020, sql.TOP_GREEN_REVENUE_ZONE_2020_SQL),
    ("zone_pair_flows", wh.zone_pair_flows, sql.ZONE_PAIR_FLOWS_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, name, job, reference):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), reference)


def test_build_warehouse_publishes_every_model(spark, odd, scratch):
    result = wh.build_warehouse(spark, odd, target=scratch)
    assert_same_rows(result, duck(odd), sql.MONTHLY_ZONE_REVENUE_SQL)
    for name in ("stage_green", "stage_yellow", "unioned_trips", "conformed_trips", "dim_zones",
                 "dim_vendors", "trip_facts", "monthly_zone_revenue",
                 "green_october_2019_trip_total", "top_green_revenue_zone_2020"):
        assert spark.table(name).columns
    again = wh.build_warehouse(spark, odd, target=scratch)
    assert Counter(again.collect()) == Counter(result.collect())


def test_schemas(spark, sf001):
    facts = wh.trip_facts(spark, sf001)
    types = dict(facts.dtypes)
    assert len(facts.columns) == 27
    assert types["fare_amount"] == "decimal(18,3)"
    assert types["trip_distance"] == "float"
    assert types["trip_duration_minutes"] == "bigint"
    monthly = dict(wh.monthly_zone_revenue(spark, sf001).dtypes)
    assert monthly["revenue_monthly_fare"] == "decimal(28,3)"
    assert monthly["revenue_month"] == "date"
    top = dict(wh.top_green_revenue_zone_2020(spark, sf001).dtypes)
    assert top["revenue"] == "decimal(38,3)"


def test_failed_build_keeps_previous_publication(spark, odd, scratch):
    import os

    import pytest

    first = wh.build_warehouse(spark, odd, target=f"{scratch}/wh")
    before = Counter(first.collect())
    broken = f"{scratch}/raw_without_payments"
    os.makedirs(broken)
    for name in ("yellow_trips", "green_trips", "zone_lookup"):
        os.symlink(f"{odd}/{name}.parquet", f"{broken}/{name}.parquet")
    with pytest.raises(Exception):
        wh.build_warehouse(spark, broken, target=f"{scratch}/wh")
    assert Counter(spark.table("monthly_zone_revenue").collect()) == before


def test_published_vendors_match_the_vendor_query(spark, odd, scratch):
    wh.build_warehouse(spark, odd, target=f"{scratch}/wh")
    assert Counter(spark.table("dim_vendors").collect()) == Counter(wh.dim_vendors(spark, odd).collect())


def test_deduplication_ignores_partitioning(spark, odd):
    from ridelake.operators import staging, unions
    from ridelake.sources.tables import read_table

    unioned = unions.union_services(staging.stage_green(read_table(spark, odd, "green_trips")),
                                    staging.stage_yellow(read_table(spark, odd, "yellow_trips")))
    payments = read_table(spark, odd, "payment_lookup")
    a = wh.conform_trips(unioned, payments)
    b = wh.conform_trips(unioned.repartition(13, "passenger_count").sortWithinPartitions("fare_amount"), payments)
    assert Counter(a.collect()) == Counter(b.collect())


def test_fact_joins_keep_rows_and_mart_counts_add_up(spark, odd):
    from pyspark.sql import functions as F

    conformed = wh.conformed_trips(spark, odd).count()
    facts = wh.trip_facts(spark, odd)
    assert facts.count() == conformed
    total = wh.monthly_zone_revenue(spark, odd).agg(F.sum("total_monthly_trips")).first()[0]
    assert total == facts.where(F.col("trip_id").isNotNull()).count()
