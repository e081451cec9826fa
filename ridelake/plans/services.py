"""Reports across all four trip services: delivered files and shares of pickups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators import joins
from ridelake.operators.filters import source_month
from ridelake.plans.warehouse import conformed_trips
from ridelake.session import configure
from ridelake.sources.tables import FHV, GREEN, HVFHV, YELLOW, ZONES, read_table

#: Per service: table, pickup time, drop-off time, pickup zone, drop-off zone.
SERVICES = {
    "yellow": (YELLOW, "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "green": (GREEN, "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    "fhv": (FHV, "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID"),
    "fhvhv": (HVFHV, "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"),
}
AUDIT_COUNTS = ("row_count", "repeated_rows", "seen_earlier_rows", "misdated_rows", "reversed_rows", "unknown_zone_rows")


def with_row_digest(trips: DataFrame) -> DataFrame:
    """Add ``_a, _b``: 128 bits that are equal for rows equal in every column but ``source_file``.

    Narrow digests are shuffled in place of whole rows.  Hashing skips NULLs,
    so the columns that are NULL are hashed too.
    """
    columns = [c for c in trips.columns if c != "source_file"]
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns])
    return trips.withColumn("_a", F.xxhash64(nulls, *columns)).withColumn("_b", F.xxhash64(F.lit(1), *reversed(columns), nulls))


def audit_files(trips: DataFrame, zones: DataFrame, service: str) -> DataFrame:
    """Counts of suspicious rows per monthly file, from the first file month to the last."""
    _, pickup, dropoff, *places = SERVICES[service]
    rows = with_row_digest(trips).withColumn("file_month", source_month(F.col("source_file")))
    known = zones.select(F.col("LocationID").alias("_zone")).distinct()
    for i, place in enumerate(places):
        found = joins.bounded_broadcast(known.select(F.col("_zone").alias(f"_zone{i}")))
        rows = rows.join(found, F.col(place) == F.col(f"_zone{i}"), "left")
    unknown = [F.col(p).isNotNull() & F.col(f"_zone{i}").isNull() for i, p in enumerate(places)]
    flags = {
        "misdated_rows": F.coalesce(F.trunc(F.to_date(pickup), "month") != F.col("file_month"), F.lit(True)),
        "reversed_rows": F.coalesce(F.col(dropoff) < F.col(pickup), F.lit(False)),
        "unknown_zone_rows": unknown[0] | unknown[1],
    }
    # Equal rows of a file share their flags, so one line stands for all its copies.
    lines = rows.groupBy("_a", "_b", "file_month").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(flag.cast("int")).alias(name) for name, flag in flags.items()]
    )
    first = F.min("file_month").over(Window.partitionBy("_a", "_b"))
    counts = lines.withColumn("_first", first).groupBy("file_month").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("file_month") > F.col("_first"), F.col("n")).otherwise(0)).alias("seen_earlier_rows"),
        *[F.sum(F.col("n") * F.col(name)).alias(name) for name in flags],
    )
    # A month without a file follows the last one before it.
    later = F.lead("file_month").over(Window.orderBy("file_month"))
    until = counts.withColumn("_until", F.coalesce(F.add_months(later, -1), "file_month"))
    months = until.withColumn("_month", F.explode(F.sequence("file_month", "_until", F.expr("INTERVAL 1 MONTH"))))
    shown = [F.when(F.col("_month") == F.col("file_month"), F.col(c)).otherwise(0).cast("long").alias(c) for c in AUDIT_COUNTS]
    return months.select(F.lit(service).alias("service"), F.col("_month").alias("file_month"), *shown)


def trip_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing months and repeated, misdated or implausible rows per delivered file, to decide what to request again."""
    configure(spark)
    zones = read_table(spark, root, ZONES)
    audits = [audit_files(read_table(spark, root, table), zones, service) for service, (table, *_) in SERVICES.items()]
    return reduce(DataFrame.unionByName, audits)


def borough_shares(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and shares per borough, month and service, from ``service_type, zone, pickup_month``."""
    counts = pickups.groupBy("service_type", "zone", "pickup_month").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(joins.bounded_broadcast(zones.select("LocationID", "Borough")), F.col("zone") == F.col("LocationID"), "left")
    trips = named.groupBy(F.col("Borough").alias("pickup_borough"), "pickup_month", "service_type").agg(F.sum("n").alias("trip_count"))
    whole = F.sum("trip_count").over(Window.partitionBy("pickup_borough", "pickup_month"))
    return trips.withColumn("trip_share", F.col("trip_count") / whole)


def service_share_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """How each borough's pickups split between the four services, month by month.

    Yellow and green trips are the warehouse's conformed ones.  A for-hire row
    that another file repeats counts once.
    """
    configure(spark)
    parts = [
        conformed_trips(spark, root).select(
            "service_type", F.col("pickup_location_id").alias("zone"), F.col("pickup_datetime").alias("pickup")
        )
    ]
    for service in ("fhv", "fhvhv"):
        table, pickup, _, zone, _ = SERVICES[service]
        rows = read_table(spark, root, table)
        if service == "fhv":
            rows = rows.where("dispatching_base_num IS NOT NULL")
        once = with_row_digest(rows).groupBy("_a", "_b").agg(F.first(zone).alias("zone"), F.first(pickup).alias("pickup"))
        parts.append(once.select(F.lit(service).alias("service_type"), "zone", "pickup"))
    pickups = reduce(DataFrame.unionByName, parts).withColumn("pickup_month", F.trunc(F.to_date("pickup"), "month"))
    return borough_shares(pickups, read_table(spark, root, ZONES))
