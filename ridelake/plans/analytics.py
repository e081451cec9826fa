"""Trip statistics over the raw yellow, green and for-hire tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.codes import base_id
from ridelake.functions.sql import register_sql_functions
from ridelake.functions.time import trip_date
from ridelake.operators import aggregates, filters, ranking, staging, unions
from ridelake.session import configure
from ridelake.sources.tables import FHV, GREEN, PAYMENTS, YELLOW, ZONES, read_table

# Columns the ride producer reads from stored green trips before publishing.
PRODUCER_COLUMNS = (
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "tip_amount",
    "total_amount",
)


def trips_on_day(spark: SparkSession, root: str, day: dt.date = dt.date(2019, 11, 15)) -> DataFrame:
    """Yellow trips whose pickup falls on ``day``; 0 when none."""
    configure(spark)
    trips = read_table(spark, root, YELLOW, ["tpep_pickup_datetime"])
    return aggregates.trips_on_day(trips, "tpep_pickup_datetime", day)


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Longest yellow trip in hours, no outlier filter."""
    configure(spark)
    trips = read_table(spark, root, YELLOW, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    return aggregates.longest_trip_hours(trips, "tpep_pickup_datetime", "tpep_dropoff_datetime")


def least_frequent_pickup_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` zone names with the fewest yellow pickups, among zones with any."""
    configure(spark)
    return ranking.least_frequent_zones(
        read_table(spark, root, YELLOW, ["PULocationID"]), read_table(spark, root, ZONES), k
    )


def base_id_codes(spark: SparkSession, root: str) -> DataFrame:
    """Short base code, pickup and drop-off dates and zones of every for-hire trip."""
    configure(spark)
    fhv = read_table(spark, root, FHV)
    return fhv.select(
        base_id(F.col("dispatching_base_num")).alias("base_id"),
        trip_date(F.col("pickup_datetime")).alias("pickup_date"),
        trip_date(F.col("dropOff_datetime")).alias("dropoff_date"),
        F.col("PUlocationID").alias("PULocationID"),
        F.col("DOlocationID").alias("DOLocationID"),
    )


def base_trip_selection(spark: SparkSession, root: str, base: str = "B00511") -> DataFrame:
    """Times and zones of the for-hire trips of one dispatching base (exact text)."""
    configure(spark)
    return filters.select_where(
        read_table(spark, root, FHV),
        [
            "pickup_datetime",
            F.col("dropOff_datetime").alias("dropoff_datetime"),
            F.col("PUlocationID").alias("PULocationID"),
            F.col("DOlocationID").alias("DOLocationID"),
        ],
        "dispatching_base_num",
        base,
    )


def trips_per_service(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service over green and yellow combined on their shared columns."""
    configure(spark)
    green = filters.tag_source(read_table(spark, root, GREEN), service_type="green")
    yellow = filters.tag_source(read_table(spark, root, YELLOW), service_type="yellow")
    combined = unions.union_common_columns(
        [green, yellow],
        [
            {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"},
            {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"},
        ],
    )
    return aggregates.count_by(combined, ["service_type"], "trip_count")


def _fhv_staged(spark: SparkSession, root: str, year: int | None) -> DataFrame:
    fhv = read_table(spark, root, FHV)
    if year is not None:
        fhv = filters.where_files(fhv, "fhv", [str(year)])
    return staging.stage_fhv(fhv)


def stage_fhv(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """For-hire trips of one year's monthly files that name a dispatching base."""
    configure(spark)
    return _fhv_staged(spark, root, year)


def fhv_2019_trip_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of staged 2019 for-hire trips."""
    return aggregates.row_count(stage_fhv(spark, root, 2019), "trip_count")


def fhv_monthly_trips_by_base(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and shared trips per dispatching base, all years."""
    configure(spark)
    return aggregates.monthly_trips_by_base(_fhv_staged(spark, root, None))


def read_parquet_columns(spark: SparkSession, root: str) -> DataFrame:
    """The green trip columns the ride producer publishes."""
    configure(spark)
    return read_table(spark, root, GREEN, PRODUCER_COLUMNS)


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """``n`` yellow trip rows for inspection, in no defined order."""
    configure(spark)
    return ranking.head_rows(read_table(spark, root, YELLOW), n)


# Default query of :func:`ad_hoc_sql`: trips and revenue per pickup borough,
# service and payment description over both street-hail services.
BOROUGH_PAYMENT_SQL = """
WITH trips AS (
  SELECT 'yellow' AS service, PULocationID, payment_type, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'green' AS service, PULocationID, payment_type, total_amount FROM green_trips
)
SELECT coalesce(z.Borough, 'Unknown') AS borough,
       t.service,
       coalesce(p.description, 'Unknown') AS payment,
       count(*) AS trips,
       round(sum(t.total_amount), 2) AS revenue
FROM trips t
LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID
LEFT JOIN payment_lookup p ON t.payment_type = p.payment_type
GROUP BY 1, 2, 3
"""


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names.

    The package's functions (``vendor_name``, ``base_id``,
    ``trip_duration_minutes``) are available in the query as SQL functions.
    """
    register_sql_functions(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def ad_hoc_sql(spark: SparkSession, root: str, query: str = BOROUGH_PAYMENT_SQL) -> DataFrame:
    """Run ``query`` over the trip tables and lookups registered by their names."""
    configure(spark)
    names = (YELLOW, GREEN, FHV, ZONES, PAYMENTS)
    return sql_over_views(spark, query, **{n: read_table(spark, root, n) for n in names})
