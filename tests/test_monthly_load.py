"""Monthly loads: reference SQL, rerun safety and one-file semantics."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridelake.operators.quality import EmptyBatchError
from ridelake.plans import monthly_load as ml
from ridelake.plans import monthly_load_sql as msql
from tests.sql_compare import assert_same_rows, duck


@pytest.mark.parametrize("service,reference", [("yellow", msql.LOAD_YELLOW_MONTH_SQL), ("green", msql.LOAD_GREEN_MONTH_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backfill_matches_reference(spark, request, folder, service, reference, scratch):
    root = request.getfixturevalue(folder)
    got = ml.load_month(spark, root, service, target=f"{scratch}/{service}")
    assert_same_rows(got, duck(root), reference)


def test_file_by_file_equals_backfill_and_reload_inserts_nothing(spark, odd, scratch):
    files = sorted(r[0] for r in spark.read.parquet(f"{odd}/yellow_trips.parquet").select("source_file").distinct().collect())
    one_by_one = f"{scratch}/one"
    for f in files:
        ml.load_month(spark, odd, "yellow", [f], target=one_by_one)
    stepwise = spark.read.parquet(one_by_one).drop("pickup_month")
    at_once = ml.load_month(spark, odd, "yellow", target=f"{scratch}/all")
    assert sorted(map(tuple, stepwise.collect()), key=repr) == sorted(map(tuple, at_once.collect()), key=repr)
    before = stepwise.count()
    ml.load_month(spark, odd, "yellow", [files[3]], target=one_by_one)
    assert spark.read.parquet(one_by_one).count() == before


def test_null_pickup_rows_go_to_default_partition(spark, odd, scratch):
    ml.load_month(spark, odd, "yellow", target=f"{scratch}/t")
    stored = spark.read.parquet(f"{scratch}/t")
    nulls = stored.where(F.col("tpep_pickup_datetime").isNull())
    assert nulls.where(F.col("pickup_month").isNotNull()).count() == 0
    months = stored.where(F.col("tpep_pickup_datetime").isNotNull()).where(
        F.trunc(F.to_date("tpep_pickup_datetime"), "month") != F.col("pickup_month"))
    assert months.count() == 0


def test_empty_file_fails_before_write(spark, odd, scratch):
    with pytest.raises(EmptyBatchError):
        ml.load_month(spark, odd, "yellow", ["yellow_tripdata_1999-01.parquet"], target=f"{scratch}/t")
    import os
    assert not os.path.exists(f"{scratch}/t")


def test_many_copies_of_one_row_keep_one(spark, odd, scratch):
    from ridelake.sources.tables import read_table

    # Made-up batch: one trip copied 5000 times within one file, spread over many input partitions.
    yellow = read_table(spark, odd, "yellow_trips").where(F.col("tpep_pickup_datetime").isNotNull()).limit(1)
    copies = yellow.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_copy").repartition(16)
    copies.write.parquet(f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw")
    stored = ml.load_files(spark, raw, f"{scratch}/t", "yellow")
    assert stored.count() == 1


def test_loading_monthly_csv_files_equals_loading_the_table(spark, odd, scratch):
    from ridelake.sinks.files import export_csv
    from ridelake.sources.tables import read_table

    yellow = read_table(spark, odd, "yellow_trips")
    files = sorted(r[0] for r in yellow.select("source_file").distinct().collect())[:3]
    for name in files:
        rows = yellow.where(F.col("source_file") == name).drop("airport_fee", "source_file")
        export_csv(rows, f"{scratch}/csv_parts/{name}")
        part = [f for f in os.listdir(f"{scratch}/csv_parts/{name}") if f.endswith(".csv")][0]
        os.makedirs(f"{scratch}/csv", exist_ok=True)
        os.link(f"{scratch}/csv_parts/{name}/{part}", f"{scratch}/csv/{name.replace('.parquet', '.csv')}")
    from_csv = ml.load_csv_files(spark, f"{scratch}/csv", f"{scratch}/t_csv", "yellow")
    from_table = ml.load_month(spark, odd, "yellow", files, target=f"{scratch}/t_table")
    strip = F.regexp_replace("filename", r"\.(csv|parquet)$", "")
    a = sorted(map(tuple, from_csv.withColumn("filename", strip).collect()), key=repr)
    b = sorted(map(tuple, from_table.withColumn("filename", strip).collect()), key=repr)
    assert a == b and len(a) > 0
