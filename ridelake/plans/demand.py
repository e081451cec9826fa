"""Trip demand per pickup zone: a weekly profile and a daily forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import filters
from ridelake.plans.warehouse import trip_facts

UNKNOWN_ZONE = "Unknown Zone"
#: Days before the cutoff that set a zone's level, and those that set the city's weekday pattern.
LEVEL_DAYS, PATTERN_DAYS = 28, 56


def _zone() -> Column:
    return F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone")


def hour_of_week_demand(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Trips per pickup zone name and hour of the week, and their mean per week, with quiet hours as zero."""
    trips = filters.filter_time_window(facts, "pickup_datetime", start, end)
    hour = (F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")).alias("hour")
    counts = trips.groupBy(_zone(), hour).agg(F.count(F.lit(1)).alias("n"))
    # One small row per zone, opened to all hours: no second pass over the trips.
    zones = counts.groupBy("pickup_zone").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    hours = zones.select("pickup_zone", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("hour"))
    whole, rest = divmod((end - start).days, 7)
    dates = [whole + ((day - start.weekday()) % 7 < rest) for day in range(7)]
    day = F.floor(F.col("hour") / 24).cast("int")
    n = F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0)).cast("long")
    return hours.select(
        "pickup_zone",
        (day + 1).alias("day_of_week"),
        (F.col("hour") % 24).alias("hour_of_day"),
        n.alias("trips"),
        F.coalesce(F.try_divide(n, F.get(F.array(*[F.lit(d) for d in dates]), day)), F.lit(0.0)).alias("avg_trips"),
    )


def forecast_daily_trips(facts: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Expected trips per pickup zone name and day from ``cutoff`` on, learned from earlier trips only.

    A zone's mean over its last four weeks is scaled by how busy the day of
    the week is in the whole city, so that rarely used zones follow the
    pattern too.
    """
    past = facts.where(F.col("pickup_datetime") < F.lit(cutoff.isoformat()).cast("timestamp_ntz"))
    age = F.datediff(F.lit(cutoff), F.to_date("pickup_datetime"))
    daily = past.groupBy(_zone(), F.when(age <= PATTERN_DAYS, age).alias("age")).agg(F.count(F.lit(1)).alias("n"))
    recent = F.coalesce(F.sum(F.when(F.col("age") <= LEVEL_DAYS, F.col("n"))), F.lit(0))
    levels = daily.groupBy("pickup_zone").agg((recent / LEVEL_DAYS).alias("level"))
    # The same day of the week lies a multiple of seven days back.
    pattern = daily.where("age IS NOT NULL").groupBy((F.col("age") % 7).alias("phase")).agg(F.sum("n").alias("n"))
    busy = {r.phase: r.n for r in pattern.collect()}
    mean = sum(busy.values()) / 7
    factors = F.array(*[F.lit(busy.get(-ahead % 7, 0) / mean if mean else 1.0) for ahead in range(7)])
    ahead = levels.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    return ahead.select(
        "pickup_zone",
        F.date_add(F.lit(cutoff), F.col("ahead")).alias("trip_date"),
        (F.col("level") * F.get(factors, F.col("ahead") % 7)).alias("predicted_trips"),
    )


def zone_demand_by_hour_of_week(
    spark: SparkSession, root: str, start: dt.date = dt.date(2019, 1, 1), end: dt.date = dt.date(2021, 1, 1)
) -> DataFrame:
    """Average trips per pickup zone and hour of the week, for staffing and pricing."""
    return hour_of_week_demand(trip_facts(spark, root), start, end)


def forecast_zone_demand(
    spark: SparkSession, root: str, cutoff: dt.date = dt.date(2020, 12, 1), days: int = 28
) -> DataFrame:
    """Daily trips to expect in each pickup zone after ``cutoff``, to plan shifts."""
    return forecast_daily_trips(trip_facts(spark, root), cutoff, days)
