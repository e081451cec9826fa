"""Reference SQL (DuckDB dialect) for the date-range refresh over 2019-01-01 to 2021-01-01."""

_MONTH = "regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)"


def _ingest(start_month: str, end_month: str) -> str:
    return f"""
SELECT CAST(VendorID AS BIGINT) AS vendor_id,
       tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime, CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       CAST(RatecodeID AS BIGINT) AS ratecode_id, store_and_fwd_flag,
       CAST(PULocationID AS BIGINT) AS pu_location_id, CAST(DOLocationID AS BIGINT) AS do_location_id,
       CAST(payment_type AS BIGINT) AS payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, CAST(NULL AS DOUBLE) AS ehail_fee,
       improvement_surcharge, total_amount, CAST(NULL AS BIGINT) AS trip_type,
       congestion_surcharge, airport_fee, 'yellow' AS taxi_type
FROM yellow_trips WHERE {_MONTH} BETWEEN '{start_month}' AND '{end_month}'
UNION ALL
SELECT CAST(VendorID AS BIGINT), NULL, NULL, lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT), trip_distance, CAST(RatecodeID AS BIGINT), store_and_fwd_flag,
       CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), CAST(payment_type AS BIGINT),
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, CAST(trip_type AS BIGINT), congestion_surcharge, NULL, 'green'
FROM green_trips WHERE {_MONTH} BETWEEN '{start_month}' AND '{end_month}'"""


def _clean(start: str, end: str, start_month: str, end_month: str) -> str:
    measures = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee")
    valid = " AND ".join(f"{c} >= 0" for c in measures)
    return f"""
WITH raw AS ({_ingest(start_month, end_month)}),
v AS (
  SELECT CAST(vendor_id AS INTEGER) AS vendor_id,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         CAST(coalesce(passenger_count, 0) AS INTEGER) AS passenger_count, trip_distance,
         CAST(coalesce(ratecode_id, 1) AS INTEGER) AS ratecode_id, store_and_fwd_flag,
         CAST(pu_location_id AS INTEGER) AS pu_location_id, CAST(do_location_id AS INTEGER) AS do_location_id,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, airport_fee, taxi_type
  FROM raw
  WHERE taxi_type = 'yellow'
    AND tpep_pickup_datetime >= TIMESTAMP '{start} 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '{end} 00:00:00'
    AND {valid}),
k AS (
  SELECT md5(concat_ws('|', strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                       strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
                       CAST(pu_location_id AS VARCHAR), CAST(do_location_id AS VARCHAR),
                       CAST(coalesce(vendor_id, -1) AS VARCHAR),
                       CAST(coalesce(fare_amount, -1.0) AS VARCHAR), taxi_type)) AS trip_id, *
  FROM v WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY
      passenger_count NULLS LAST, trip_distance NULLS LAST, ratecode_id NULLS LAST,
      store_and_fwd_flag NULLS LAST, payment_type NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
      tip_amount NULLS LAST, tolls_amount NULLS LAST, improvement_surcharge NULLS LAST,
      total_amount NULLS LAST, congestion_surcharge NULLS LAST, airport_fee NULLS LAST) AS rn
  FROM k)
SELECT r.trip_id, r.vendor_id, r.pickup_datetime, r.dropoff_datetime, r.passenger_count, r.trip_distance,
       r.ratecode_id, r.store_and_fwd_flag, r.pu_location_id, r.do_location_id,
       coalesce(p.description, CAST(r.payment_type AS VARCHAR)) AS payment_type,
       r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount, r.improvement_surcharge,
       r.total_amount, r.congestion_surcharge, r.airport_fee, r.taxi_type
FROM r LEFT JOIN payment_lookup p ON r.payment_type = p.payment_type
WHERE r.rn = 1"""


def _report(clean_sql: str, start: str, end: str) -> str:
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type,
       count(*) AS trip_count,
       CAST(sum(coalesce(passenger_count, 0)) AS BIGINT) AS total_passengers,
       sum(coalesce(trip_distance, 0)) AS total_distance,
       sum(coalesce(fare_amount, 0)) AS total_fare,
       sum(coalesce(tip_amount, 0)) AS total_tips,
       sum(coalesce(total_amount, 0)) AS total_revenue,
       avg(coalesce(fare_amount, 0)) AS avg_fare,
       avg(coalesce(trip_distance, 0)) AS avg_trip_distance,
       avg(CAST(coalesce(passenger_count, 0) AS DOUBLE)) AS avg_passengers
FROM ({clean_sql})
WHERE pickup_datetime >= TIMESTAMP '{start} 00:00:00' AND pickup_datetime < TIMESTAMP '{end} 00:00:00'
GROUP BY 1, 2, 3"""


INGEST_TRIPS_DATE_RANGE_SQL = _ingest("2019-01", "2020-12")

CLEAN_TRIPS_SQL = _clean("2019-01-01", "2021-01-01", "2019-01", "2020-12")

DAILY_TRIPS_REPORT_SQL = _report(CLEAN_TRIPS_SQL, "2019-01-01", "2021-01-01")

RUN_DATE_RANGE_REFRESH_SQL = DAILY_TRIPS_REPORT_SQL

LOAD_PAYMENT_LOOKUP_SQL = """
SELECT CAST(payment_type AS INTEGER) AS payment_type_id, description AS payment_type_name
FROM payment_lookup"""

_NOT_NULL = ("trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
             "ratecode_id", "pu_location_id", "do_location_id", "payment_type", "fare_amount", "total_amount",
             "taxi_type")
_NON_NEGATIVE = ("passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                 "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee")

CLEAN_TRIPS_CHECK_RESULTS_SQL = (
    f"WITH c AS ({CLEAN_TRIPS_SQL}), res AS ("
    + " UNION ALL ".join(
        [f"SELECT 'not_null' AS \"check\", '{x}' AS \"column\", CAST(count(*) - count({x}) AS BIGINT) AS violations FROM c"
         for x in _NOT_NULL]
        + [f"SELECT 'non_negative', '{x}', CAST(count(*) FILTER (WHERE {x} < 0) AS BIGINT) FROM c"
           for x in _NON_NEGATIVE]
        + ["SELECT 'row_count_positive', NULL, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM c"]
    )
    + ") SELECT *, violations = 0 AS passed FROM res"
)

_JAN_CLEAN = _clean("2019-01-01", "2019-02-01", "2019-01", "2019-01")
_JAN_REPORT = _report(_JAN_CLEAN, "2019-01-01", "2019-02-01")

SCALAR_CHECK_SQL = f"""
WITH c AS ({_JAN_CLEAN}), r AS ({_JAN_REPORT}),
res AS (
  SELECT 'trips_in_window' AS "check",
         CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS BIGINT) AS actual FROM c
  WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2019-02-01 00:00:00'
  UNION ALL
  SELECT 'report_not_empty', CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS BIGINT) FROM r
  UNION ALL
  SELECT 'more_than_one_day', CAST(CASE WHEN count(DISTINCT trip_date) > 1 THEN 1 ELSE 0 END AS BIGINT) FROM r)
SELECT "check", actual, CAST(1 AS BIGINT) AS expected, actual IS NOT DISTINCT FROM 1 AS passed FROM res"""
