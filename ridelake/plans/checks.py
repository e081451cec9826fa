"""Declared data quality checks on the raw and published trip tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import quality, staging
from ridelake.plans import warehouse
from ridelake.session import configure
from ridelake.sources.tables import YELLOW, ZONES, read_table

# The raw yellow layout (source_file included), the default of the not-null check.
YELLOW_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "source_file",
)

POSITIVE_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")

NON_NEGATIVE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

# Accepted codes of the raw yellow trip columns.
ACCEPTED_YELLOW_CODES = {
    "VendorID": (1, 2, 4),
    "payment_type": (0, 1, 2, 3, 4, 5, 6),
    "RatecodeID": (1, 2, 3, 4, 5, 6),
    "store_and_fwd_flag": ("N", "Y"),
}


def not_null_check(spark: SparkSession, root: str, cols: Sequence[str] = YELLOW_COLUMNS) -> DataFrame:
    """NULL count per raw yellow column."""
    configure(spark)
    return quality.check_not_null(read_table(spark, root, YELLOW), cols)


def unique_check(spark: SparkSession, root: str, cols: Sequence[str] = ("location_id", "zone")) -> DataFrame:
    """Repeated values per key column of the zone dimension."""
    configure(spark)
    return quality.check_unique(staging.dim_zones(read_table(spark, root, ZONES)), cols)


def positive_check(spark: SparkSession, root: str, cols: Sequence[str] = POSITIVE_COLUMNS) -> DataFrame:
    """Values at or below zero per measure of the raw yellow trips."""
    configure(spark)
    return quality.check_positive(read_table(spark, root, YELLOW), cols)


def non_negative_check(spark: SparkSession, root: str, cols: Sequence[str] = NON_NEGATIVE_COLUMNS) -> DataFrame:
    """Negative values per distance and amount column of the raw yellow trips."""
    configure(spark)
    return quality.check_non_negative(read_table(spark, root, YELLOW), cols)


def accepted_values_check(spark: SparkSession, root: str, allowed: dict | None = None) -> DataFrame:
    """Codes outside their accepted sets in the raw yellow trips."""
    configure(spark)
    return quality.check_accepted_values(read_table(spark, root, YELLOW), allowed or ACCEPTED_YELLOW_CODES)


def no_rows_check(spark: SparkSession, root: str) -> DataFrame:
    """Test that no trip fact ends before it starts."""
    facts = warehouse.trip_facts(spark, root)
    return quality.check_no_rows(
        facts.where(F.col("dropoff_datetime") < F.col("pickup_datetime")), "dropoff_not_before_pickup"
    )


def freshness_check(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = dt.datetime(2021, 1, 1),
    max_age_hours: float = 24,
) -> DataFrame:
    """Age of the newest yellow pickup relative to ``as_of``."""
    configure(spark)
    trips = read_table(spark, root, YELLOW, ["tpep_pickup_datetime"])
    return quality.check_freshness(trips, "tpep_pickup_datetime", as_of, max_age_hours).select(
        F.col("newest_pickup"), "age_hours", "passed"
    )


def empty_batch_guard(
    spark: SparkSession, root: str, source_file: str = "yellow_tripdata_2019-01.parquet"
) -> DataFrame:
    """Row count of one monthly yellow file; fails when the file has no rows."""
    configure(spark)
    batch = read_table(spark, root, YELLOW).where(F.col("source_file") == source_file)
    quality.require_non_empty(batch, source_file)
    return batch.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(source_file).alias("source_file"), "row_count"
    )
