"""Keeping a stored trip warehouse current as monthly files arrive.

A full rebuild reads every file ever delivered.  Here only the trips of an
arriving file are settled against the stored ones: of trips with the same key
the earliest drop-off counts, whichever file came first, so the result does not
depend on the order of arrival and equals a full rebuild.

A trip's key holds its pickup time, so both versions lie in the same pickup
month.  Only the months of arriving trips are read, and only those where a stored
trip is superseded are rewritten; other months just gain files.  Monthly revenue
is recomputed for the changed months alone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import aggregates, filters, staging, unions
from ridelake.plans import warehouse
from ridelake.plans.warehouse import FACTS_BY_MONTH, STORED_MONTH
from ridelake.session import configure, work_dir
from ridelake.sinks.partitioned import rows_of_partitions
from ridelake.sinks.settled import apply_changes, find_changes
from ridelake.sinks.tables import publish_table, qualified, write_table
from ridelake.sources.tables import GREEN, PAYMENTS, YELLOW, ZONES, read_table

#: Table property that names the months whose facts changed but whose revenue may not be recomputed yet.
STALE = "stale_months"


def mark_stale(spark: SparkSession, monthly: str, months: Iterable[str]) -> None:
    spark.sql(f"ALTER TABLE {monthly} SET TBLPROPERTIES ('{STALE}' = '{','.join(sorted(months))}')")


def stale_months(spark: SparkSession, monthly: str) -> set[str]:
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {monthly}").collect()}
    return set(filter(None, found.get(STALE, "").split(",")))


def refresh_monthly_revenue(spark: SparkSession, target: str, database: str | None = None) -> DataFrame:
    """Recompute the revenue of the months marked as stale; the small table is written anew."""
    name = qualified(database, "monthly_zone_revenue")
    months, monthly = stale_months(spark, name), spark.table(name)
    if not months:
        return monthly
    facts = rows_of_partitions(spark.table(qualified(database, FACTS_BY_MONTH)), STORED_MONTH, months)
    others = warehouse.with_stored_month(monthly, "revenue_month").where(~F.col(STORED_MONTH).isin(list(months))).drop(STORED_MONTH)
    path = f"{target}/monthly_zone_revenue/build={uuid.uuid4().hex}"
    write_table(others.unionByName(aggregates.monthly_zone_revenue(facts)), path)
    result = publish_table(spark, name, path)
    mark_stale(spark, name, [])
    return result


def apply_trips(spark: SparkSession, arriving: DataFrame, target: str, database: str | None = None) -> DataFrame:
    """Settle trip facts of newly arrived files against the stored ones; returns the monthly revenue after it.

    ``arriving`` has one row per trip key.  Applying the same trips again
    changes nothing.  A run that was cut short is completed by the next one:
    trips already stored are not added twice, and months marked as stale get
    their revenue recomputed.
    """
    name, monthly = qualified(database, FACTS_BY_MONTH), qualified(database, "monthly_zone_revenue")
    staging_root = f"{target}/{FACTS_BY_MONTH}"
    arriving = warehouse.with_stored_month(arriving)
    changes = find_changes(spark, name, arriving, STORED_MONTH, "trip_id", "dropoff_datetime", staging_root)
    if changes.touched:
        mark_stale(spark, monthly, stale_months(spark, monthly) | set(changes.touched))
        apply_changes(spark, name, changes, STORED_MONTH, "trip_id", staging_root)
    return refresh_monthly_revenue(spark, target, database)


def arriving_facts(spark: SparkSession, root: str, green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Trip facts of the raw rows of newly arrived files, one per trip key."""
    unioned = unions.union_services(staging.stage_green(green), staging.stage_yellow(yellow))
    conformed = warehouse.conform_trips(unioned, read_table(spark, root, PAYMENTS))
    return warehouse.build_trip_facts(conformed, staging.dim_zones(read_table(spark, root, ZONES)))


def apply_new_trip_files(
    spark: SparkSession,
    root: str,
    stored_until: dt.date = dt.date(2019, 12, 1),
    target: str | None = None,
    database: str = "current_trips",
) -> DataFrame:
    """Build a warehouse from the files up to one month, then apply the later ones month by month and that month again.

    The tables stay in ``database``.  Returns the stored monthly zone revenue.
    """
    configure(spark)
    target = (target or work_dir(spark, "current-warehouse")).rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    green, yellow = read_table(spark, root, GREEN), read_table(spark, root, YELLOW)
    files = [r[0] for r in green.select("source_file").union(yellow.select("source_file")).distinct().collect()]
    by_month: dict[dt.date, list[str]] = {}
    for file in files:
        by_month.setdefault(filters.month_of_file(file), []).append(file)

    def rows(months: Iterable[dt.date]) -> tuple[DataFrame, DataFrame]:
        names = [file for month in months for file in by_month.get(month, [])]
        return green.where(F.col("source_file").isin(names)), yellow.where(F.col("source_file").isin(names))

    known = sorted(m for m in by_month if m)
    warehouse.store_warehouse(spark, root, *rows(m for m in known if m <= stored_until), target, database)
    for month in [*(m for m in known if m > stored_until), stored_until]:
        apply_trips(spark, arriving_facts(spark, root, *rows([month])), target, database)
    return spark.table(qualified(database, "monthly_zone_revenue"))
