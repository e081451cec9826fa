"""Replacing delivered trip files by corrected versions in a stored warehouse.

Beside the models, the warehouse keeps all delivered trips by pickup month, with the
file each came from.  A new version of a file takes the place of the old one there, and
the trip facts of the months that either version touches are built anew from all files.
So a trip that only the old version held disappears, one that another file holds stays,
and the result equals a full rebuild from the newest versions in whatever order they came.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import staging, unions
from ridelake.plans import current, warehouse
from ridelake.plans.warehouse import FACTS_BY_MONTH, STORED_MONTH
from ridelake.session import configure, work_dir
from ridelake.sinks.partitioned import create_partitioned_table, replace_partitions, rows_of_partitions
from ridelake.sinks.tables import qualified
from ridelake.sources.tables import GREEN, PAYMENTS, YELLOW, ZONES, read_table

DELIVERED = "delivered_trips"


def delivered_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged trips of raw rows with their file and stored month."""
    staged = [
        raw.where(staging.WITH_VENDOR).selectExpr(*staging.staged_expressions(service), "source_file")
        for service, raw in (("green", green), ("yellow", yellow))
    ]
    return warehouse.with_stored_month(unions.union_services(*staged))


def version_digest(trips: DataFrame) -> tuple:
    """The number of rows and a sum of their hashes, which tell versions of a file apart in any row order."""
    return tuple(trips.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(trips.columns)).cast("decimal(38,0)"))).first())


def replace_file(spark: SparkSession, root: str, service: str, file: str, raw: DataFrame, target: str, database: str) -> DataFrame:
    """Make the ``raw`` rows the newest version of one service's file; returns the monthly revenue after it.

    A version that is stored already changes nothing, unless an earlier run
    was cut short: then its months are finished first.
    """
    delivered, facts = qualified(database, DELIVERED), qualified(database, FACTS_BY_MONTH)
    monthly = qualified(database, "monthly_zone_revenue")
    nothing = read_table(spark, root, GREEN if service == "yellow" else YELLOW).limit(0)
    new = delivered_trips(nothing, raw) if service == "yellow" else delivered_trips(raw, nothing)
    of_file = (F.col("service_type") == service) & (F.col("source_file") == file)
    old = spark.table(delivered).where(of_file)
    unfinished = current.stale_months(spark, monthly)
    if version_digest(old) != version_digest(new.select(*old.columns)) or unfinished:
        touched = old.select(STORED_MONTH).union(new.select(STORED_MONTH)).distinct().collect()
        months = sorted({r[0] for r in touched} | unfinished)
        current.mark_stale(spark, monthly, months)
        others = rows_of_partitions(spark.table(delivered), STORED_MONTH, months).where(~F.coalesce(of_file, F.lit(False)))
        replace_partitions(spark, delivered, others.unionByName(new), STORED_MONTH, months, f"{target}/{DELIVERED}")
        trips = rows_of_partitions(spark.table(delivered), STORED_MONTH, months).select(*staging.STAGED_COLUMNS)
        conformed = warehouse.conform_trips(trips, read_table(spark, root, PAYMENTS))
        rebuilt = warehouse.facts_by_month(conformed, staging.dim_zones(read_table(spark, root, ZONES)))
        replace_partitions(spark, facts, rebuilt, STORED_MONTH, months, f"{target}/{FACTS_BY_MONTH}", gathered=True)
    return current.refresh_monthly_revenue(spark, target, database)


def correct_trip_files(
    spark: SparkSession,
    root: str,
    green: DataFrame,
    yellow: DataFrame,
    corrected: Sequence[tuple[str, str]],
    target: str | None = None,
    database: str = "corrected_trips",
) -> DataFrame:
    """Store a warehouse of the given ``green`` and ``yellow`` rows, then replace files by their version in the raw tables.

    ``corrected`` lists (service, file name) in order of arrival.  The tables
    stay in ``database``.  Returns the stored monthly zone revenue.
    """
    configure(spark)
    target = (target or work_dir(spark, "corrected-warehouse")).rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    path = f"{target}/{DELIVERED}/build={uuid.uuid4().hex}"
    create_partitioned_table(spark, qualified(database, DELIVERED), delivered_trips(green, yellow), path, STORED_MONTH)
    warehouse.store_warehouse(spark, root, green, yellow, target, database)
    for service, file in corrected:
        raw = read_table(spark, root, GREEN if service == "green" else YELLOW).where(F.col("source_file") == file)
        replace_file(spark, root, service, file, raw, target, database)
    return spark.table(qualified(database, "monthly_zone_revenue"))
