"""Reference SQL (DuckDB dialect) for the table maintenance jobs."""

from ridelake.plans.date_range_sql import _clean
from ridelake.plans.warehouse_sql import stage_yellow_sql, trip_facts_sql

_YEAR = "CAST(regexp_extract(source_file, '(\\d{4})-\\d{2}', 1) AS INTEGER)"

_FACTS_2019 = trip_facts_sql(
    f"(SELECT * FROM yellow_trips WHERE {_YEAR} = 2019)", f"(SELECT * FROM green_trips WHERE {_YEAR} = 2019)"
)

INCREMENTAL_TRIP_FACTS_SQL = f"""
WITH t AS ({_FACTS_2019}), b AS ({trip_facts_sql()})
SELECT * FROM t
UNION ALL
SELECT * FROM b
WHERE pickup_datetime > coalesce((SELECT max(pickup_datetime) FROM t), TIMESTAMP '0001-01-01 00:00:00')"""

_YELLOW_NO_FEE = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, source_file"
)

APPEND_WITH_NEW_COLUMNS_SQL = f"""
SELECT {_YELLOW_NO_FEE}, CAST(NULL AS DOUBLE) AS airport_fee FROM yellow_trips WHERE {_YEAR} = 2019
UNION ALL
SELECT {_YELLOW_NO_FEE}, airport_fee FROM yellow_trips WHERE {_YEAR} = 2020"""

REPLACE_TIME_INTERVAL_SQL = f"""
WITH t AS ({stage_yellow_sql()}),
b AS ({stage_yellow_sql("(SELECT * FROM yellow_trips WHERE source_file = 'yellow_tripdata_2020-03.parquet')")})
SELECT * FROM t
WHERE pickup_datetime IS NULL
   OR pickup_datetime < TIMESTAMP '2020-03-01 00:00:00' OR pickup_datetime >= TIMESTAMP '2020-04-01 00:00:00'
UNION ALL
SELECT * FROM b
WHERE pickup_datetime >= TIMESTAMP '2020-03-01 00:00:00' AND pickup_datetime < TIMESTAMP '2020-04-01 00:00:00'"""

UPSERT_TRIPS_BY_KEY_SQL = f"""
WITH t AS ({_clean("2019-01-01", "2019-07-01", "2019-01", "2019-06")}),
b AS ({_clean("2019-04-01", "2019-10-01", "2019-04", "2019-09")})
SELECT * FROM t WHERE trip_id NOT IN (SELECT trip_id FROM b)
UNION ALL
SELECT * FROM b"""

DELETE_INSERT_BY_KEY_SQL = f"""
SELECT * FROM yellow_trips
WHERE {_YEAR} = 2019
  AND source_file NOT IN ('yellow_tripdata_2019-12.parquet', 'yellow_tripdata_2020-01.parquet')
UNION ALL
SELECT * FROM yellow_trips
WHERE source_file IN ('yellow_tripdata_2019-12.parquet', 'yellow_tripdata_2020-01.parquet')"""
