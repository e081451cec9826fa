"""Reference SQL (DuckDB dialect) for the trip statistics jobs."""

TRIPS_ON_DAY_SQL = """
SELECT DATE '2019-11-15' AS day, count(*) AS trips
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-11-15 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2019-11-16 00:00:00'"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0 AS max_trip_hours
FROM yellow_trips"""

LEAST_FREQUENT_PICKUP_ZONES_SQL = """
SELECT z.Zone AS zone, count(*) AS trips
FROM yellow_trips y JOIN zone_lookup z ON y.PULocationID = z.LocationID
GROUP BY z.Zone
ORDER BY trips ASC, zone ASC
LIMIT 10"""

BASE_ID_CODES_SQL = """
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(trim(substr(dispatching_base_num, 2)), '[0-9]+')
                 THEN TRY_CAST(trim(substr(dispatching_base_num, 2)) AS BIGINT) END AS n
  FROM fhv_trips)
SELECT CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
                 || lpad(lower(to_hex(n)), CAST(greatest(3, length(to_hex(n))) AS INTEGER), '0') END AS base_id,
       CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(dropOff_datetime AS DATE) AS dropoff_date,
       PUlocationID AS PULocationID,
       DOlocationID AS DOLocationID
FROM b"""

BASE_TRIP_SELECTION_SQL = """
SELECT pickup_datetime, dropOff_datetime AS dropoff_datetime,
       PUlocationID AS PULocationID, DOlocationID AS DOLocationID
FROM fhv_trips WHERE dispatching_base_num = 'B00511'"""

TRIPS_PER_SERVICE_SQL = """
SELECT service_type, count(*) AS trip_count FROM (
  SELECT 'green' AS service_type FROM green_trips
  UNION ALL
  SELECT 'yellow' AS service_type FROM yellow_trips)
GROUP BY 1"""

_FHV_YEAR = "CAST(regexp_extract(source_file, '(\\d{4})-\\d{2}', 1) AS INTEGER)"

STAGE_FHV_SQL = f"""
SELECT CAST(PUlocationID AS INTEGER) AS pickup_location_id,
       CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
       Affiliated_base_number AS affiliated_base_id,
       dispatching_base_num AS dispatching_base_id,
       pickup_datetime,
       dropOff_datetime AS dropoff_datetime,
       CAST(SR_Flag AS INTEGER) AS sr_flag
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL AND {_FHV_YEAR} = 2019"""

FHV_2019_TRIP_COUNT_SQL = f"""
SELECT count(*) AS trip_count FROM ({STAGE_FHV_SQL})"""

FHV_MONTHLY_TRIPS_BY_BASE_SQL = """
SELECT dispatching_base_num AS dispatching_base_id,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trip_count,
       count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
GROUP BY 1, 2"""

READ_PARQUET_COLUMNS_SQL = """
SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, tip_amount, total_amount
FROM green_trips"""
