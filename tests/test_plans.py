"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from ridelake.plans import analytics, monthly_load, warehouse
from ridelake.sources.tables import read_table
from ridelake.streaming import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_lookups_and_limits_before_shuffle(spark, sf001):
    plan = plan_of(warehouse.monthly_zone_revenue(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(analytics.trips_on_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan


def test_monthly_load_limits_copies_before_shuffling(spark, sf001):
    raw = read_table(spark, sf001, "yellow_trips")
    plan = plan_of(monthly_load.new_rows(monthly_load.prepare_batch(raw, "yellow"), None, "yellow"))
    assert "WindowGroupLimit" in plan
    assert plan.count("+- Window ") == 1


def test_least_frequent_zones_count_before_joining(spark, sf001):
    plan = plan_of(analytics.least_frequent_pickup_zones(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert plan.index("BroadcastHashJoin") < plan.rindex("HashAggregate")


def test_decoding_stays_in_the_jvm(spark, sf001):
    for df in (jobs.decode_green_trip_messages(spark, sf001), jobs.late_ride_messages(spark, sf001),
               jobs.global_session_zone_counts(spark, sf001)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_month_file_selection_is_pushed_to_the_scan(spark, sf001):
    import datetime as dt

    from ridelake.plans import date_range

    plan = plan_of(date_range.clean_window(spark, sf001, dt.date(2019, 3, 1), dt.date(2019, 5, 1)))
    assert "StringStartsWith(source_file,yellow_tri" in plan


def test_stored_months_are_pruned_by_partition(spark, odd, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from ridelake.plans import monthly_load as ml
    from ridelake.sinks import partitioned

    ml.load_month(spark, odd, "yellow", target=f"{scratch}/t")
    stored = ml._stored(spark, f"{scratch}/t", [dt.date(2019, 3, 1), None])
    plan = plan_of(stored.select("unique_row_id"))
    assert "PartitionFilters: [" in plan and "pickup_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    table = partitioned.create_partitioned_table(
        spark, "pruning_check", spark.createDataFrame([(1, dt.date(2019, 1, 1)), (2, dt.date(2019, 2, 1))],
                                                      "x int, m date"), f"{scratch}/p", "m")
    plan = plan_of(partitioned.rows_of_partitions(table, "m", [dt.date(2019, 2, 1)]).select(F.col("x")))
    assert "PartitionFilters: [" in plan and "m#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_time_window_prunes_month_partitions(spark, odd, scratch):
    import datetime as dt

    from ridelake.operators import filters
    from ridelake.plans import monthly_load as ml

    stored = ml.load_month(spark, odd, "yellow", target=f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    window = filters.filter_time_window(table, "tpep_pickup_datetime", dt.date(2019, 3, 10), dt.date(2019, 4, 5),
                                        month_partition="pickup_month")
    plan = plan_of(window.select("unique_row_id"))
    assert "pickup_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    plain = filters.filter_time_window(stored, "tpep_pickup_datetime", dt.date(2019, 3, 10), dt.date(2019, 4, 5))
    assert window.count() == plain.count() > 0


def test_scan_tasks_can_sort_their_rows_in_memory(spark):
    from ridelake.session import configure

    name, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for given, used in (("128m", str(32 << 20)), ("16m", "16m")):
            spark.conf.set(name, given)
            assert configure(spark).conf.get(name) == used
    finally:
        spark.conf.set(name, before)


def test_monthly_load_shuffles_fingerprints_as_bytes(spark, odd):
    raw = read_table(spark, odd, "yellow_trips")
    rows = monthly_load.new_rows(monthly_load.prepare_batch(raw, "yellow"), None, "yellow")
    assert "unhex(md5(" in plan_of(rows)
    assert rows.where("unique_row_id RLIKE '^[0-9a-f]{32}$'").count() == rows.count() > 0


def test_facts_move_to_their_month_before_they_get_keys_and_names(spark, sf001):
    plan = plan_of(warehouse.facts_by_month(warehouse.conformed_trips(spark, sf001), warehouse.dim_zones(spark, sf001)))
    above, below = plan.split("REBALANCE_PARTITIONS_BY_COL")
    moved = below.splitlines()[1]
    assert "trip_id" in above and "BroadcastHashJoin" in above
    assert "stored_month" in moved and "trip_id" not in moved and "borough" not in moved
