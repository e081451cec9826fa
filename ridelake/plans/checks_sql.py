"""Reference SQL (DuckDB dialect) for the declared checks."""

from ridelake.plans.warehouse_sql import TRIP_FACTS_SQL


def _rows(check: str, parts: list[tuple[str, str]], table: str) -> str:
    selects = " UNION ALL ".join(
        f"SELECT '{check}' AS \"check\", '{col}' AS \"column\", CAST(({expr}) AS BIGINT) AS violations FROM {table}"
        for col, expr in parts
    )
    return f"SELECT *, violations = 0 AS passed FROM ({selects})"


_YELLOW = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "source_file",
]

NOT_NULL_CHECK_SQL = _rows("not_null", [(c, f"count(*) - count({c})") for c in _YELLOW], "yellow_trips")

UNIQUE_CHECK_SQL = _rows(
    "unique",
    [("location_id", "count(LocationID) - count(DISTINCT LocationID)"),
     ("zone", "count(Zone) - count(DISTINCT Zone)")],
    "zone_lookup",
)

POSITIVE_CHECK_SQL = _rows(
    "positive",
    [(c, f"count(*) FILTER (WHERE {c} <= 0)") for c in
     ("passenger_count", "trip_distance", "fare_amount", "total_amount")],
    "yellow_trips",
)

NON_NEGATIVE_CHECK_SQL = _rows(
    "non_negative",
    [(c, f"count(*) FILTER (WHERE {c} < 0)") for c in
     ("passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
      "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee")],
    "yellow_trips",
)

ACCEPTED_VALUES_CHECK_SQL = _rows(
    "accepted_values",
    [("VendorID", "count(*) FILTER (WHERE VendorID NOT IN (1, 2, 4))"),
     ("payment_type", "count(*) FILTER (WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6))"),
     ("RatecodeID", "count(*) FILTER (WHERE RatecodeID NOT IN (1, 2, 3, 4, 5, 6))"),
     ("store_and_fwd_flag", "count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('N', 'Y'))")],
    "yellow_trips",
)

NO_ROWS_CHECK_SQL = f"""
SELECT 'dropoff_not_before_pickup' AS test, count(*) AS violations, count(*) = 0 AS passed
FROM ({TRIP_FACTS_SQL}) WHERE dropoff_datetime < pickup_datetime"""

FRESHNESS_CHECK_SQL = """
WITH m AS (SELECT max(tpep_pickup_datetime) AS newest_pickup FROM yellow_trips)
SELECT newest_pickup,
       (epoch(TIMESTAMP '2021-01-01 00:00:00') - epoch(newest_pickup)) / 3600.0 AS age_hours,
       coalesce((epoch(TIMESTAMP '2021-01-01 00:00:00') - epoch(newest_pickup)) / 3600.0 <= 24, false) AS passed
FROM m"""

EMPTY_BATCH_GUARD_SQL = """
SELECT 'yellow_tripdata_2019-01.parquet' AS source_file, count(*) AS row_count
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2019-01.parquet'"""
