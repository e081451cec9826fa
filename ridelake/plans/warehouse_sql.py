"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Each constant runs over the raw tables registered as views under their
names (``yellow_trips``, ``green_trips``, ``payment_lookup``,
``zone_lookup``) and is written independently of the DataFrame code, so
the tests can compare the two.
"""

_MONEY = "CAST({c} AS DECIMAL(18,3)) AS {c}"
_AMOUNTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")


def _stage(service: str, table: str, prefix: str, trip_type: str, ehail: str) -> str:
    amounts = ",\n       ".join(_MONEY.format(c=c) for c in _AMOUNTS)
    return f"""
SELECT '{service}' AS service_type,
       CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       {prefix}_pickup_datetime AS pickup_datetime,
       {prefix}_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS FLOAT) AS trip_distance,
       {trip_type} AS trip_type,
       {amounts},
       {ehail} AS ehail_fee,
       CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
       CAST(payment_type AS INTEGER) AS payment_type
FROM {table}
WHERE VendorID IS NOT NULL"""


def stage_yellow_sql(table: str = "yellow_trips") -> str:
    return _stage("yellow", table, "tpep", "CAST(1 AS INTEGER)", "CAST(0 AS DECIMAL(18,3))")


def stage_green_sql(table: str = "green_trips") -> str:
    return _stage("green", table, "lpep", "CAST(trip_type AS INTEGER)", "CAST(ehail_fee AS DECIMAL(18,3))")


def unioned_trips_sql(yellow: str = "yellow_trips", green: str = "green_trips") -> str:
    return f"""
SELECT * FROM ({stage_green_sql(green)})
UNION ALL BY NAME
SELECT * FROM ({stage_yellow_sql(yellow)})"""


def conformed_trips_sql(yellow: str = "yellow_trips", green: str = "green_trips") -> str:
    return f"""
WITH u AS ({unioned_trips_sql(yellow, green)}),
ranked AS (
  SELECT u.*, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime ASC NULLS LAST,
             rate_code_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST,
             store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST,
             trip_distance ASC NULLS LAST, trip_type ASC NULLS LAST,
             fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
             tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST,
             improvement_surcharge ASC NULLS LAST, ehail_fee ASC NULLS LAST,
             total_amount ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM u)
SELECT md5(concat_ws('-',
         coalesce(CAST(r.vendor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(strftime(r.pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(r.pickup_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(r.service_type, '_dbt_utils_surrogate_key_null_'))) AS trip_id,
       r.vendor_id, r.service_type, r.rate_code_id, r.pickup_location_id, r.dropoff_location_id,
       r.pickup_datetime, r.dropoff_datetime, r.store_and_fwd_flag, r.passenger_count,
       r.trip_distance, r.trip_type, r.fare_amount, r.extra, r.mta_tax, r.tip_amount,
       r.tolls_amount, r.ehail_fee, r.improvement_surcharge, r.total_amount,
       CAST(coalesce(r.payment_type, 0) AS INTEGER) AS payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM ranked r
LEFT JOIN payment_lookup p ON coalesce(r.payment_type, 0) = p.payment_type
WHERE r.rn = 1"""


STAGE_YELLOW_SQL = stage_yellow_sql()

STAGE_GREEN_SQL = stage_green_sql()

UNIONED_TRIPS_SQL = unioned_trips_sql()

CONFORMED_TRIPS_SQL = conformed_trips_sql()

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM zone_lookup"""

DIM_VENDORS_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies, LLC'
                      WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown vendor' END AS vendor_name
FROM ({UNIONED_TRIPS_SQL})"""

def trip_facts_sql(yellow: str = "yellow_trips", green: str = "green_trips") -> str:
    return f"""
WITH c AS ({conformed_trips_sql(yellow, green)})
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id,
       c.pickup_location_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       c.dropoff_location_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       c.pickup_datetime, c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count,
       c.trip_distance, c.trip_type,
       date_diff('minute', date_trunc('minute', c.pickup_datetime),
                 date_trunc('minute', c.dropoff_datetime)) AS trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
       c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
FROM c
LEFT JOIN zone_lookup pz ON c.pickup_location_id = pz.LocationID
LEFT JOIN zone_lookup dz ON c.dropoff_location_id = dz.LocationID"""


TRIP_FACTS_SQL = trip_facts_sql()

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH f AS ({TRIP_FACTS_SQL})
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(28,3)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(28,3)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(28,3)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(28,3)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28,3)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(28,3)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(28,3)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue_monthly_total_amount,
       CAST(count(trip_id) AS BIGINT) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM f
GROUP BY 1, 2, 3"""

GREEN_OCTOBER_2019_TRIP_TOTAL_SQL = f"""
SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS total_trips
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'green' AND revenue_month = DATE '2019-10-01'"""

TOP_GREEN_REVENUE_ZONE_2020_SQL = f"""
SELECT pickup_zone AS zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'green' AND revenue_month >= DATE '2020-01-01' AND revenue_month < DATE '2021-01-01'
GROUP BY pickup_zone
ORDER BY revenue DESC NULLS LAST, zone ASC
LIMIT 1"""

ZONE_PAIR_FLOWS_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month, service_type,
       coalesce(pickup_borough, 'Unknown') AS pickup_borough,
       coalesce(dropoff_borough, 'Unknown') AS dropoff_borough,
       count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(28,3)) AS revenue,
       avg(trip_duration_minutes) AS avg_duration_minutes
FROM ({TRIP_FACTS_SQL})
GROUP BY 1, 2, 3, 4"""
