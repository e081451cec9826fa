"""Top-k and preview operators.

A top-k here is a global ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its own best ``k`` rows
and the driver merges ``k`` rows per task, never the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import bounded_broadcast


def least_frequent_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Zone names with the fewest pickups, among zones with any (inner join).

    Trips are first counted per pickup id (partial aggregation, at most one
    row per id), so the join and the regrouping by name touch only those
    counts.  Ties go to the name first in ascending binary order.
    """
    per_id = trips.groupBy(F.col("PULocationID").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    lookup = bounded_broadcast(zones.select(F.col("LocationID").alias("_id"), F.col("Zone").alias("zone")))
    return (
        per_id.join(lookup, "_id", "inner")
        .groupBy("zone")
        .agg(F.sum("_n").cast("bigint").alias("trips"))
        .orderBy(F.col("trips").asc(), F.col("zone").asc())
        .limit(k)
    )


def head_rows(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """``n`` rows for inspection; in no defined order unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
