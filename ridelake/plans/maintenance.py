"""Maintaining stored trip tables: appends, interval replacement, upserts, reloads.

``replace_interval_in``, ``upsert_into`` and ``reload_files_in`` change a
table that exists.  The jobs build such a table from the raw tables, apply
one change and return the table after it.  Changes touch only what they
must: appends add files, and keyed or interval changes rewrite just the
partitions (months or monthly files) that hold affected rows, through
:mod:`ridelake.sinks.partitioned`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import filters, staging, unions
from ridelake.plans import date_range, warehouse
from ridelake.session import configure, work_dir
from ridelake.sinks import incremental, partitioned
from ridelake.sinks.tables import append_raw, publish_table, write_table
from ridelake.sources.tables import GREEN, PAYMENTS, YELLOW, ZONES, read_table


def facts_of_year(spark: SparkSession, root: str, year: int | None) -> DataFrame:
    """Trip facts built from the monthly files of one year (all files when None)."""

    def raw(name: str) -> DataFrame:
        df = read_table(spark, root, name)
        return df if year is None else filters.where_files(df, name.removesuffix("_trips"), [str(year)])

    unioned = unions.union_services(staging.stage_green(raw(GREEN)), staging.stage_yellow(raw(YELLOW)))
    conformed = warehouse.conform_trips(unioned, read_table(spark, root, PAYMENTS))
    return warehouse.build_trip_facts(conformed, staging.dim_zones(read_table(spark, root, ZONES)))


def incremental_trip_facts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append to the 2019 fact table only trips later than its latest stored pickup."""
    configure(spark)
    target = target or f"{work_dir(spark, 'facts')}/trip_facts"
    write_table(facts_of_year(spark, root, 2019), target)
    stored = spark.read.parquet(target)
    batch = facts_of_year(spark, root, None)
    append_raw(incremental.append_after_high_water(stored, batch, "pickup_datetime"), target)
    return spark.read.parquet(target)


def append_with_new_columns(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append 2020 yellow rows carrying ``airport_fee`` to a 2019 table stored without it.

    The table stays in the catalog as ``widened_yellow_trips``.
    """
    configure(spark)
    target = target or f"{work_dir(spark, 'widen')}/yellow_trips"
    name = "widened_yellow_trips"
    yellow = read_table(spark, root, YELLOW)

    def of_year(year: int) -> DataFrame:
        return filters.where_files(yellow, "yellow", [str(year)])

    write_table(of_year(2019).drop("airport_fee"), target)
    publish_table(spark, name, target)
    return incremental.append_new_columns(spark, of_year(2020), name)


def replace_interval_in(
    spark: SparkSession, name: str, batch: DataFrame, start: dt.date, end: dt.date, staging_root: str
) -> DataFrame:
    """Make ``batch`` the whole content of ``[start, end)`` in a table stored by ``pickup_month``.

    Only the months the interval covers are rewritten.  An empty batch leaves it empty.
    A batch with trips outside the interval, or without a pickup time, is refused.
    """
    incremental.require_inside(batch, "pickup_datetime", start, end)
    months = date_range.months_in_range(start, end)
    current = partitioned.rows_of_partitions(spark.table(name), "pickup_month", months).drop("pickup_month")
    content = incremental.replace_time_interval(current, batch, "pickup_datetime", start, end)
    monthly = incremental.with_pickup_month(content, "pickup_datetime")
    return partitioned.replace_partitions(spark, name, monthly, "pickup_month", months, staging_root)


def upsert_into(spark: SparkSession, name: str, batch: DataFrame, staging_root: str) -> DataFrame:
    """Update the rows of a clean-trips table whose ``trip_id`` is in ``batch`` and insert the rest.

    A trip id hashes the pickup time, so a batch row can only match stored
    rows of its own pickup month: only the batch's months are rewritten.
    Fails, leaving the table unchanged, when the batch repeats a key.
    """
    incremental.require_unique_keys(batch, ["trip_id"])
    months = [r[0] for r in batch.select(F.trunc(F.to_date("pickup_datetime"), "month")).distinct().collect()]
    current = partitioned.rows_of_partitions(spark.table(name), "pickup_month", months).drop("pickup_month")
    content = incremental.with_pickup_month(incremental.upsert_by_key(current, batch, ["trip_id"]), "pickup_datetime")
    return partitioned.replace_partitions(spark, name, content, "pickup_month", months, staging_root)


def reload_files_in(spark: SparkSession, name: str, batch: DataFrame, staging_root: str) -> DataFrame:
    """Replace every row of each file in ``batch`` in a table stored by ``source_file``.

    Each reloaded file is one partition swap.  Batch rows without a file
    name delete nothing and are appended.
    """
    keys = [r[0] for r in batch.select("source_file").distinct().collect()]
    named = batch.where(F.col("source_file").isNotNull())
    result = partitioned.replace_partitions(spark, name, named, "source_file", [k for k in keys if k is not None], staging_root)
    if None in keys:
        batch.where(F.col("source_file").isNull()).select(*result.columns).write.insertInto(name)
        spark.catalog.refreshTable(name)
        result = spark.table(name)
    return result


def replace_time_interval(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2020, 3, 1),
    end: dt.date = dt.date(2020, 4, 1),
    source_file: str = "yellow_tripdata_2020-03.parquet",
    target: str | None = None,
) -> DataFrame:
    """Replace every staged yellow trip of ``[start, end)`` by a recomputed batch."""
    configure(spark)
    target = (target or work_dir(spark, "interval")).rstrip("/")
    name = "maintained_staged_yellow"
    staged = incremental.with_pickup_month(staging.stage_yellow(read_table(spark, root, YELLOW)), "pickup_datetime")
    partitioned.create_partitioned_table(spark, name, staged, f"{target}/{name}/build={uuid.uuid4().hex}", "pickup_month")
    raw_file = read_table(spark, root, YELLOW).where(F.col("source_file") == source_file)
    batch = filters.filter_time_window(staging.stage_yellow(raw_file), "pickup_datetime", start, end)
    return replace_interval_in(spark, name, batch, start, end, f"{target}/staging").select(*staging.STAGED_COLUMNS)


def upsert_trips_by_key(
    spark: SparkSession,
    root: str,
    target_window: tuple[dt.date, dt.date] = (dt.date(2019, 1, 1), dt.date(2019, 7, 1)),
    batch_window: tuple[dt.date, dt.date] = (dt.date(2019, 4, 1), dt.date(2019, 10, 1)),
    target: str | None = None,
) -> DataFrame:
    """Update stored clean trips whose ``trip_id`` is in the batch and insert the rest."""
    configure(spark)
    target = (target or work_dir(spark, "upsert")).rstrip("/")
    name = "maintained_clean_trips"
    stored = incremental.with_pickup_month(date_range.clean_window(spark, root, *target_window), "pickup_datetime")
    partitioned.create_partitioned_table(spark, name, stored, f"{target}/{name}/build={uuid.uuid4().hex}", "pickup_month")
    batch_path = f"{target}/{name}_batch"
    write_table(date_range.clean_window(spark, root, *batch_window), batch_path)
    return upsert_into(spark, name, spark.read.parquet(batch_path), f"{target}/staging").select(*date_range.CLEAN_COLUMNS)


def delete_insert_by_key(
    spark: SparkSession,
    root: str,
    batch_files: tuple[str, ...] = ("yellow_tripdata_2019-12.parquet", "yellow_tripdata_2020-01.parquet"),
    target: str | None = None,
) -> DataFrame:
    """Reload whole monthly files: replace every stored row of each batch file."""
    configure(spark)
    target = (target or work_dir(spark, "reload")).rstrip("/")
    name = "maintained_yellow_files"
    yellow = read_table(spark, root, YELLOW)
    stored = filters.where_files(yellow, "yellow", ["2019"])
    partitioned.create_partitioned_table(spark, name, stored, f"{target}/{name}/build={uuid.uuid4().hex}", "source_file")
    batch = yellow.where(F.col("source_file").isin(list(batch_files)))
    return reload_files_in(spark, name, batch, f"{target}/staging").select(*yellow.columns)
