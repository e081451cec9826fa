"""Lookup joins.

Lookups (265 zones, 7 payment codes) are tiny, so they are broadcast to
every task and the trip side is never shuffled for them.  A broadcast is
only planned after checking the lookup's size: :func:`bounded_broadcast`
reads at most ``max_rows + 1`` rows of it, and a lookup above the bound
is joined with a regular shuffle join instead (adaptive execution then
handles skewed keys such as the hot pickup zone).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped to every task.
MAX_BROADCAST_ROWS = 100_000

# Size checks already made, by (plan, input files): Parquet files are immutable,
# so the same plan over the same files has the same row count.
_checked: dict[tuple, bool] = {}


def _fits(lookup: DataFrame, max_rows: int) -> bool:
    try:
        key = (lookup.semanticHash(), tuple(sorted(lookup.inputFiles())), max_rows)
    except Exception:
        key = None
    if key is not None and key in _checked:
        return _checked[key]
    fits = lookup.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        if len(_checked) > 1024:
            _checked.clear()
        _checked[key] = fits
    return fits


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows and is remembered for the
    same plan over the same files.
    """
    if _fits(lookup, max_rows):
        return F.broadcast(lookup)
    return lookup


def enrich_payment_description(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Replace ``payment_type`` by ``coalesce(payment_type, 0)`` and add its description.

    A code missing from the lookup is described as ``'Unknown'``.
    """
    lookup = bounded_broadcast(
        payments.select(
            F.col("payment_type").cast("int").alias("_pay_code"),
            F.col("description").alias("_pay_description"),
        )
    )
    code = F.coalesce(F.col("payment_type"), F.lit(0)).cast("int")
    return (
        trips.withColumn("payment_type", code)
        .join(lookup, F.col("payment_type") == F.col("_pay_code"), "left")
        .withColumn(
            "payment_type_description",
            F.coalesce(F.col("_pay_description"), F.lit("Unknown")),
        )
        .drop("_pay_code", "_pay_description")
    )


def enrich_payment_name(trips: DataFrame, lookup: DataFrame, code_col: str = "payment_type") -> DataFrame:
    """Replace a payment code by its name; unknown codes become their text, NULL stays NULL.

    ``lookup`` has ``payment_type_id`` and ``payment_type_name``.
    """
    small = bounded_broadcast(
        lookup.select(
            F.col("payment_type_id").cast("bigint").alias("_pay_id"),
            F.col("payment_type_name").alias("_pay_name"),
        )
    )
    return (
        trips.join(small, F.col(code_col).cast("bigint") == F.col("_pay_id"), "left")
        .withColumn(code_col, F.coalesce(F.col("_pay_name"), F.col(code_col).cast("string")))
        .drop("_pay_id", "_pay_name")
    )


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and drop-off borough and zone; unmatched ids keep NULLs.

    ``zones`` is the zone dimension (``location_id, borough, zone, ...``).
    """
    z = bounded_broadcast(zones.select("location_id", "borough", "zone"))
    pu = z.select(
        F.col("location_id").alias("_pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = z.select(
        F.col("location_id").alias("_do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    return (
        trips.join(pu, F.col("pickup_location_id") == F.col("_pu_id"), "left")
        .join(do, F.col("dropoff_location_id") == F.col("_do_id"), "left")
        .drop("_pu_id", "_do_id")
    )


def join_lookup_inner(trips: DataFrame, lookup: DataFrame, left_key: Column, right_key: str) -> DataFrame:
    """Inner equi-join to a lookup; the trip key is cast to the lookup key's type."""
    small = bounded_broadcast(lookup)
    key_type = lookup.schema[right_key].dataType
    return trips.join(small, left_key.cast(key_type) == small[right_key], "inner")
