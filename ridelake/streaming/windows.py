"""Event-time window aggregations shared by batch backfills and streams.

Each function takes decoded rows (a batch or a streaming DataFrame) and
returns the windowed aggregate.  On a stream, apply a watermark first:
Spark then drops rows for windows already behind it and evicts their
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WATERMARK_DELAY = "5 seconds"


def hourly_zone_revenue(rides: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """Trips and revenue per UTC hour and pickup zone."""
    return rides.groupBy(F.window(ts, "1 hour"), "PULocationID").agg(
        F.count(F.lit(1)).alias("num_trips"), F.sum("total_amount").alias("total_revenue")
    ).select(F.col("window.start").alias("window_start"), "PULocationID", "num_trips", "total_revenue")


def five_minute_zone_counts(trips: DataFrame, ts: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips per five-minute window (aligned to the epoch) and pickup zone."""
    return trips.groupBy(F.window(ts, "5 minutes"), "PULocationID").agg(
        F.count(F.lit(1)).alias("num_trips")
    ).select(F.col("window.start").alias("window_start"), "PULocationID", "num_trips")


def hourly_tips(trips: DataFrame, ts: str = "lpep_pickup_datetime") -> DataFrame:
    """Sum of tips per UTC hour across all zones (NULL tips ignored)."""
    return trips.groupBy(F.window(ts, "1 hour")).agg(F.sum("tip_amount").alias("total_tip_amount")).select(
        F.col("window.start").alias("window_start"), "total_tip_amount"
    )
