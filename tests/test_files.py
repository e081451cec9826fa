"""File readers and writers: round trips, balance, drift and profiling.

Rows built inline in this module are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ridelake.plans import files as fj
from ridelake.plans import files_sql as fsql
from ridelake.sinks.files import export_csv, file_size_stats
from ridelake.sources import files as src
from ridelake.sources.fs import data_files
from ridelake.sources.layouts import YELLOW_LAYOUT, LayoutMismatch
from tests.sql_compare import assert_same_rows, duck


def test_rewrite_yellow_parquet_is_balanced(spark, sf001, scratch):
    out = fj.rewrite_yellow_parquet(spark, sf001, target=f"{scratch}/y")
    assert_same_rows(out, duck(sf001), fsql.REWRITE_YELLOW_PARQUET_SQL)
    counts = [spark.read.parquet(f).count() for f in data_files(spark, f"{scratch}/y")]
    assert len(counts) == 4 and max(counts) - min(counts) <= max(1, 0.01 * max(counts))


def test_file_size_stats(spark, sf001, scratch):
    fj.rewrite_yellow_parquet(spark, sf001, target=f"{scratch}/y")
    row = file_size_stats(spark, f"{scratch}/y").first()
    sizes = [os.path.getsize(f[len("file:"):]) for f in data_files(spark, f"{scratch}/y")]
    assert row.file_count == 4
    assert abs(row.avg_size_mib - sum(sizes) / 4 / 1048576) < 1e-9
    os.makedirs(f"{scratch}/empty")
    empty = file_size_stats(spark, f"{scratch}/empty").first()
    assert empty.file_count == 0 and empty.avg_size_mib is None


def test_export_trips_csv_round_trip(spark, odd, scratch):
    out = fj.export_trips_csv(spark, odd, target=f"{scratch}/csv")
    assert_same_rows(out, duck(odd), fsql.EXPORT_TRIPS_CSV_SQL)
    assert len(data_files(spark, f"{scratch}/csv")) == 1


def test_csv_keeps_blanks_and_quotes(spark, scratch):
    # Made-up base numbers with blanks, separators and quotes.  NULL is written as an
    # empty field, so an empty string cannot be told apart from NULL on reading.
    df = spark.createDataFrame([(" B01 ", 'a,"b"'), (None, " ")], "base string, note string")
    export_csv(df, f"{scratch}/q")
    back = src.read_csv_untyped(spark, f"{scratch}/q").collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_typed_csv_checks_header(spark, scratch):
    spark.createDataFrame([(1, 2)], "a int, b int").write.option("header", True).csv(f"{scratch}/h")
    try:
        src.read_csv_typed(spark, f"{scratch}/h", YELLOW_LAYOUT).collect()
    except Exception as exc:
        assert "CSV header" in str(exc) or "header" in str(exc).lower() or isinstance(exc, LayoutMismatch)
    else:
        raise AssertionError("a wrong header must fail")


def test_read_parquet_by_name_aligns_drifting_files(spark, scratch):
    spark.createDataFrame([(1, 5)], "Passenger_Count bigint, x int").write.parquet(f"{scratch}/d/2022-01")
    spark.createDataFrame([(2.5, "n")], "passenger_count double, y string").write.parquet(f"{scratch}/d/2022-02")
    df = src.read_parquet_by_name(spark, f"{scratch}/d")
    assert dict(df.dtypes)["Passenger_Count"] == "double"
    assert sorted(r.Passenger_Count for r in df.collect()) == [1.0, 2.5]
    assert {r.x for r in df.collect()} == {5, None}


def test_profile_csv_schema(spark, scratch):
    # Made-up values covering each inferred type.
    rows = [("1", "3000000000", "1.5", "2019-01-01 10:00:00", "x", None),
            ("2", "4", "2", "2019-01-02 00:00:00", "7", None)]
    spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string") \
        .write.option("header", True).csv(f"{scratch}/p")
    got = {r.column_name: r.data_type for r in src.profile_csv_schema(spark, f"{scratch}/p").collect()}
    assert got == {"a": "int", "b": "bigint", "c": "double", "d": "timestamp", "e": "string", "f": "string"}
    ddl = src.profile_csv_schema(spark, f"{scratch}/p").first().ddl
    assert ddl == "`a` int, `b` bigint, `c` double, `d` timestamp, `e` string, `f` string"


def test_profile_takes_every_text_that_parses_as_a_whole_number(spark):
    # Made-up numbers: every character before, after and inside one, with signs and out of range.
    around = [t for i in [*range(1, 0x250), 0x2003, 0x3000, 0x0665, 0xFF15] for c in [chr(i)] for t in (c, f"{c}5", f"5{c}", f"5{c}5", f" {c}5 ")]
    texts = spark.createDataFrame([(t,) for t in [*around, "", "+", "-0", "2147483648", "9" * 30, "1e3", "0x1", "7L"]], "t string")
    for kind in ("int", "bigint"):
        parsed = texts.select("t", src._parsed(F.col("t"), kind).alias("got"), F.col("t").try_cast(kind).alias("wanted"))
        assert parsed.where("wanted IS NOT NULL").count() > 100
        assert parsed.where("NOT got <=> wanted").collect() == []


def test_read_parquet_by_name_reads_many_files(spark, scratch):
    for i in range(6):
        layout = "passenger_count bigint" if i % 2 else "passenger_count double, extra string"
        spark.createDataFrame([(i,) if i % 2 else (i + 0.5, "x")], layout).write.parquet(f"{scratch}/m/f{i}")
    df = src.read_parquet_by_name(spark, f"{scratch}/m")
    assert dict(df.dtypes)["passenger_count"] == "double"
    assert df.count() == 6 and df.where("extra IS NULL").count() == 3
