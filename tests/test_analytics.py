"""Trip statistics and checks match their reference SQL."""

from __future__ import annotations

import pytest

from ridelake.operators.quality import EmptyBatchError
from ridelake.plans import analytics as an
from ridelake.plans import analytics_sql as asql
from ridelake.plans import checks as ck
from ridelake.plans import checks_sql as csql
from tests.sql_compare import assert_same_rows, duck

CASES = [
    ("trips_on_day", an.trips_on_day, asql.TRIPS_ON_DAY_SQL),
    ("longest_trip_hours", an.longest_trip_hours, asql.LONGEST_TRIP_HOURS_SQL),
    ("least_frequent_pickup_zones", an.least_frequent_pickup_zones, asql.LEAST_FREQUENT_PICKUP_ZONES_SQL),
    ("base_id_codes", an.base_id_codes, asql.BASE_ID_CODES_SQL),
    ("base_trip_selection", an.base_trip_selection, asql.BASE_TRIP_SELECTION_SQL),
    ("trips_per_service", an.trips_per_service, asql.TRIPS_PER_SERVICE_SQL),
    ("stage_fhv", an.stage_fhv, asql.STAGE_FHV_SQL),
    ("fhv_2019_trip_count", an.fhv_2019_trip_count, asql.FHV_2019_TRIP_COUNT_SQL),
    ("fhv_monthly_trips_by_base", an.fhv_monthly_trips_by_base, asql.FHV_MONTHLY_TRIPS_BY_BASE_SQL),
    ("read_parquet_columns", an.read_parquet_columns, asql.READ_PARQUET_COLUMNS_SQL),
    ("not_null_check", ck.not_null_check, csql.NOT_NULL_CHECK_SQL),
    ("unique_check", ck.unique_check, csql.UNIQUE_CHECK_SQL),
    ("positive_check", ck.positive_check, csql.POSITIVE_CHECK_SQL),
    ("non_negative_check", ck.non_negative_check, csql.NON_NEGATIVE_CHECK_SQL),
    ("accepted_values_check", ck.accepted_values_check, csql.ACCEPTED_VALUES_CHECK_SQL),
    ("no_rows_check", ck.no_rows_check, csql.NO_ROWS_CHECK_SQL),
    ("freshness_check", ck.freshness_check, csql.FRESHNESS_CHECK_SQL),
    ("empty_batch_guard", ck.empty_batch_guard, csql.EMPTY_BATCH_GUARD_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, name, job, reference):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), reference)


def test_preview_rows_are_input_rows(spark, odd):
    from collections import Counter

    from ridelake.sources.tables import YELLOW, read_table

    rows = an.preview_rows(spark, odd, 7).collect()
    assert len(rows) == 7
    stored = Counter(read_table(spark, odd, YELLOW).collect())
    for row, n in Counter(rows).items():
        assert stored[row] >= n


def test_empty_batch_guard_fails_on_unknown_file(spark, odd):
    with pytest.raises(EmptyBatchError):
        ck.empty_batch_guard(spark, odd, "yellow_tripdata_1999-01.parquet")


def test_ad_hoc_sql_counts_every_trip(spark, sf001):
    con = duck(sf001)
    total = con.execute("SELECT (SELECT count(*) FROM yellow_trips) + (SELECT count(*) FROM green_trips)").fetchall()[0][0]
    got = an.ad_hoc_sql(spark, sf001).agg({"trips": "sum"}).collect()[0][0]
    assert got == total
