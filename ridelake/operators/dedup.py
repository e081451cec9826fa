"""Deduplication rules.

Three rules exist and give different survivors, so they stay separate.
All rank rows with ``row_number`` over a window and keep rank 1; Spark
plans this as a partial group limit before the shuffle and a final one
after it, so repeated rows are dropped early and no group is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_earliest_dropoff(
    trips: DataFrame,
    keys: Sequence[str] = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type"),
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Keep the earliest drop-off per vendor, pickup second, pickup zone and service.

    A NULL drop-off sorts last.  ``tie_breaks`` make the survivor among rows
    with equal drop-offs reproducible.
    """
    order = [F.col("dropoff_datetime").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in tie_breaks
    ]
    return keep_first(trips, keys, order)


def dedup_by_trip_id(trips: DataFrame, tie_breaks: Sequence[str] = ()) -> DataFrame:
    """Drop trips without pickup or drop-off, then keep one row per ``trip_id``."""
    valid = trips.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    return keep_first(valid, ["trip_id"], [F.col(c).asc_nulls_last() for c in tie_breaks])


def dedup_keep_last(batch: DataFrame, keys: Sequence[str], pickup: str, ordinal: str) -> DataFrame:
    """Keep the last stored row per ``(*keys, pickup)``; rows with NULL pickup all stay.

    ``ordinal`` orders rows as stored (larger is later).  Only rows with a
    pickup are ranked, with a plain ``row_number() = 1`` so Spark limits
    each group inside every task before the shuffle: however many copies a
    row has, at most one per task crosses the network.
    """
    ranked = keep_first(
        batch.where(F.col(pickup).isNotNull()), [*keys, pickup], [F.col(ordinal).desc()]
    )
    return ranked.unionByName(batch.where(F.col(pickup).isNull()))
