"""The date-range refresh matches its reference SQL and is rerun-safe."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ridelake.operators import quality
from ridelake.plans import date_range as drp
from ridelake.plans import date_range_sql as dsql
from tests.sql_compare import assert_same_rows, duck

CASES = [
    ("ingest_trips_date_range", drp.ingest_trips_date_range, dsql.INGEST_TRIPS_DATE_RANGE_SQL),
    ("load_payment_lookup", drp.load_payment_lookup, dsql.LOAD_PAYMENT_LOOKUP_SQL),
    ("clean_trips", drp.clean_trips, dsql.CLEAN_TRIPS_SQL),
    ("daily_trips_report", drp.daily_trips_report, dsql.DAILY_TRIPS_REPORT_SQL),
    ("clean_trips_check_results", drp.clean_trips_check_results, dsql.CLEAN_TRIPS_CHECK_RESULTS_SQL),
    ("scalar_check", drp.scalar_check, dsql.SCALAR_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, name, job, reference):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root), reference)


def test_months_in_range():
    assert drp.months_in_range(dt.date(2022, 1, 1), dt.date(2022, 3, 1)) == [dt.date(2022, 1, 1), dt.date(2022, 2, 1)]
    assert drp.months_in_range(dt.date(2022, 1, 1), dt.date(2022, 3, 2))[-1] == dt.date(2022, 3, 1)
    assert drp.months_in_range(dt.date(2022, 1, 1), dt.date(2022, 1, 1)) == []


def test_no_file_in_range_fails(spark, odd, scratch):
    with pytest.raises(drp.NothingToLoad):
        drp.ingest_trips_date_range(spark, odd, dt.date(2015, 1, 1), dt.date(2015, 3, 1), target=f"{scratch}/raw")


def test_rerun_appends_raw_rows_but_keeps_report(spark, odd, scratch):
    start, end = dt.date(2019, 3, 1), dt.date(2019, 5, 1)
    first = drp.refresh_date_range(spark, odd, start, end, target=scratch)
    raw_once = spark.read.parquet(first.paths["raw_trips"]).count()
    report_once = Counter(first.report.collect())
    second = drp.refresh_date_range(spark, odd, start, end, target=scratch)
    assert spark.read.parquet(second.paths["raw_trips"]).count() == 2 * raw_once
    assert Counter(second.report.collect()) == report_once
    assert second.checks.count() == 25


def test_clean_trips_keep_their_check_results(spark, odd, scratch):
    trips = drp.clean_trips(spark, odd, target=f"{scratch}/clean_trips")
    checks = spark.read.parquet(f"{scratch}/clean_trips_checks")
    assert checks.count() == 25
    assert Counter(checks.collect()) == Counter(quality.run_checks(trips, drp.clean_checks()).collect())
