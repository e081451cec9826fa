"""Staging: rename and cast raw trip records into conformed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,3)"
WITH_VENDOR = "VendorID IS NOT NULL"

# Amount columns of a staged trip, in staged order.
STAGED_AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

STAGED_COLUMNS = (
    "service_type",
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "ehail_fee",
    "total_amount",
    "payment_type",
)


def staged_expressions(service: str) -> list[str]:
    """SQL for the 20 columns of a staged trip of service ``'yellow'`` or ``'green'``, in staged order.

    Yellow trips are street hails (``trip_type`` 1) and carry no e-hail fee (0).
    Casting a double to DECIMAL rounds half away from zero.
    """
    yellow = service == "yellow"
    start = "tpep" if yellow else "lpep"
    sources = {
        "service_type": f"'{service}'",
        "vendor_id": "CAST(VendorID AS INT)",
        "rate_code_id": "CAST(RatecodeID AS INT)",
        "pickup_location_id": "CAST(PULocationID AS INT)",
        "dropoff_location_id": "CAST(DOLocationID AS INT)",
        "pickup_datetime": f"{start}_pickup_datetime",
        "dropoff_datetime": f"{start}_dropoff_datetime",
        "store_and_fwd_flag": "store_and_fwd_flag",
        "passenger_count": "CAST(passenger_count AS INT)",
        "trip_distance": "CAST(trip_distance AS FLOAT)",
        "trip_type": "1" if yellow else "CAST(trip_type AS INT)",
        **{c: f"CAST({c} AS {MONEY})" for c in (*STAGED_AMOUNTS, "total_amount")},
        "ehail_fee": f"CAST({0 if yellow else 'ehail_fee'} AS {MONEY})",
        "payment_type": "CAST(payment_type AS INT)",
    }
    return [f"{sources[c]} AS {c}" for c in STAGED_COLUMNS]


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Yellow trips in the 20-column staged layout.

    Drops rows without a vendor; everything else (repeats, refunds, odd
    values) stays.
    """
    return raw.where(WITH_VENDOR).selectExpr(*staged_expressions("yellow"))


def stage_green(raw: DataFrame) -> DataFrame:
    """Green trips in the 20-column staged layout (see :func:`stage_yellow`)."""
    return raw.where(WITH_VENDOR).selectExpr(*staged_expressions("green"))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips with a dispatching base, renamed to seven typed columns.

    Base numbers keep their exact text (case and blanks), so differently
    written bases stay different.
    """
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("PUlocationID").cast("int").alias("pickup_location_id"),
        F.col("DOlocationID").cast("int").alias("dropoff_location_id"),
        F.col("Affiliated_base_number").alias("affiliated_base_id"),
        F.col("dispatching_base_num").alias("dispatching_base_id"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("SR_Flag").cast("int").alias("sr_flag"),
    )


ZONE_EXPRESSIONS = ("CAST(LocationID AS INT) AS location_id", "Borough AS borough", "Zone AS zone", "service_zone")


def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup with snake-case names; text is kept as stored."""
    return zones.selectExpr(*ZONE_EXPRESSIONS)


# Amounts of a clean trip, after distance, in clean-table order.
CLEAN_AMOUNTS = (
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


def cast_with_defaults(ingested: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Typed clean-trip columns from the snake-case ingestion layout.

    A missing passenger count becomes 0 and a missing rate code 1; money
    stays DOUBLE.  ``pickup`` and ``dropoff`` name the service's time columns.
    """
    return ingested.select(
        F.col("vendor_id").cast("int").alias("vendor_id"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.coalesce(F.col("passenger_count"), F.lit(0)).cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.coalesce(F.col("ratecode_id"), F.lit(1)).cast("int").alias("ratecode_id"),
        F.col("store_and_fwd_flag"),
        F.col("pu_location_id").cast("int").alias("pu_location_id"),
        F.col("do_location_id").cast("int").alias("do_location_id"),
        F.col("payment_type"),
        *[F.col(c).cast("double").alias(c) for c in CLEAN_AMOUNTS],
        F.col("taxi_type"),
    )
