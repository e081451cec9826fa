"""Aggregations: revenue marts, reports and trip statistics.

All are hash aggregations with map-side partial aggregation, so a hot
group (one pickup zone holds about a tenth of all trips) is combined
inside each task before the shuffle and never lands whole on one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.codes import vendor_name
from ridelake.functions.time import month_start, ntz_literal, trip_date, trip_duration_hours

UNKNOWN_ZONE = "Unknown Zone"

# Money columns summed by the monthly zone revenue mart: (output suffix, fact column).
REVENUE_SUMS = (
    ("fare", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("ehail_fee", "ehail_fee"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
)


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Revenue, trip count and averages per pickup zone name, month and service.

    Zone ids sharing a name merge; a NULL zone shows as ``'Unknown Zone'``.
    Sums and averages ignore NULLs; refunds (negative amounts) count.
    """
    return facts.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        month_start(F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[F.sum(src).alias(f"revenue_monthly_{name}") for name, src in REVENUE_SUMS],
        F.count("trip_id").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def monthly_trip_total(monthly: DataFrame, service: str, year: int, month: int) -> DataFrame:
    """Total trips of one service and month; one row, NULL when nothing matches."""
    return monthly.where(
        (F.col("service_type") == service)
        & (F.col("revenue_month") == F.lit(dt.date(year, month, 1)))
    ).agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips"))


def top_revenue_zones(monthly: DataFrame, service: str, year: int, k: int = 1) -> DataFrame:
    """The ``k`` zones with the highest yearly revenue of one service.

    Ties go to the zone name first in ascending binary order.
    """
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return (
        monthly.where(
            (F.col("service_type") == service)
            & (F.col("revenue_month") >= F.lit(start))
            & (F.col("revenue_month") < F.lit(end))
        )
        .groupBy(F.col("pickup_zone").alias("zone"))
        .agg(F.sum("revenue_monthly_total_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("zone").asc())
        .limit(k)
    )


def dim_vendors(unioned: DataFrame) -> DataFrame:
    """Distinct vendor ids with their names."""
    return (
        unioned.select("vendor_id")
        .distinct()
        .select("vendor_id", vendor_name(F.col("vendor_id")).alias("vendor_name"))
    )


def daily_trips_report(clean: DataFrame, start, end) -> DataFrame:
    """Daily counts, totals and averages per taxi type and payment name.

    Keeps ``start <= pickup_datetime < end``.  NULL measures count as 0 in
    both sums and averages.  A NULL payment name is its own group.
    """
    return (
        clean.where(
            (F.col("pickup_datetime") >= ntz_literal(start)) & (F.col("pickup_datetime") < ntz_literal(end))
        )
        .groupBy(
            trip_date(F.col("pickup_datetime")).alias("trip_date"),
            F.col("taxi_type"),
            F.col("payment_type"),
        )
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum(_zero("passenger_count")).cast("bigint").alias("total_passengers"),
            F.sum(_zero("trip_distance").cast("double")).alias("total_distance"),
            F.sum(_zero("fare_amount").cast("double")).alias("total_fare"),
            F.sum(_zero("tip_amount").cast("double")).alias("total_tips"),
            F.sum(_zero("total_amount").cast("double")).alias("total_revenue"),
            F.avg(_zero("fare_amount").cast("double")).alias("avg_fare"),
            F.avg(_zero("trip_distance").cast("double")).alias("avg_trip_distance"),
            F.avg(_zero("passenger_count").cast("double")).alias("avg_passengers"),
        )
    )


def _zero(name: str):
    return F.coalesce(F.col(name), F.lit(0))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def trips_on_day(trips: DataFrame, pickup: str, day: dt.date) -> DataFrame:
    """Pickups on one calendar day: ``day <= pickup < day + 1``."""
    lo = dt.datetime.combine(day, dt.time())
    hi = lo + dt.timedelta(days=1)
    return (
        trips.where((F.col(pickup) >= ntz_literal(lo)) & (F.col(pickup) < ntz_literal(hi)))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.lit(day).alias("day"), "trips")
    )


def longest_trip_hours(trips: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Largest duration in hours over rows with both times; no outlier filter."""
    return trips.agg(
        F.max(trip_duration_hours(F.col(pickup), F.col(dropoff))).alias("max_trip_hours")
    )


def monthly_trips_by_base(staged_fhv: DataFrame) -> DataFrame:
    """Trips and shared trips per dispatching base and pickup month."""
    return staged_fhv.groupBy(
        "dispatching_base_id", month_start(F.col("pickup_datetime")).alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("sr_flag") == 1).alias("shared_trips"),
    )


def borough_pair_flows(facts: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per month, service and borough pair."""
    unknown = F.lit("Unknown")
    return facts.groupBy(
        month_start(F.col("pickup_datetime")).alias("trip_month"),
        "service_type",
        F.coalesce(F.col("pickup_borough"), unknown).alias("pickup_borough"),
        F.coalesce(F.col("dropoff_borough"), unknown).alias("dropoff_borough"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )
