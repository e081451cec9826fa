"""Reference SQL (DuckDB dialect) for the ride message jobs."""

_INT = "CAST(CASE WHEN TRY_CAST({t} AS DOUBLE) = floor(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END AS INTEGER)"
_BIGINT = "CAST(CASE WHEN TRY_CAST({t} AS DOUBLE) = floor(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END AS BIGINT)"
_DOUBLE = "TRY_CAST({t} AS DOUBLE)"
_TS = "CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)"


def _field(kind: str, name: str) -> str:
    return kind.format(t=f"json_extract_string(msg_value, '$.{name}')") + f" AS {name}"


RIDES_DECODED = f"""
SELECT topic, msg_partition, msg_offset, msg_timestamp,
       {_field(_INT, "PULocationID")}, {_field(_INT, "DOLocationID")},
       {_field(_DOUBLE, "trip_distance")}, {_field(_DOUBLE, "total_amount")},
       {_field(_BIGINT, "tpep_pickup_datetime")},
       make_timestamp({_BIGINT.format(t="json_extract_string(msg_value, '$.tpep_pickup_datetime')")} * 1000)
         AS event_timestamp
FROM ride_messages WHERE topic = 'rides' AND msg_value IS NOT NULL"""

GREEN_DECODED = f"""
SELECT * FROM (
  SELECT {_field(_TS, "lpep_pickup_datetime")}, {_field(_TS, "lpep_dropoff_datetime")},
         {_field(_INT, "PULocationID")}, {_field(_INT, "DOLocationID")}, {_field(_INT, "passenger_count")},
         {_field(_DOUBLE, "trip_distance")}, {_field(_DOUBLE, "tip_amount")}, {_field(_DOUBLE, "total_amount")}
  FROM (SELECT CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS msg_value
        FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS jv
              FROM ride_messages WHERE topic = 'green-trips'))
  WHERE msg_value IS NOT NULL)
WHERE lpep_pickup_datetime IS NOT NULL"""

# Equal texts are deliveries of one trip.
LAND_GREEN_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT {_field(_TS, "lpep_pickup_datetime")}, {_field(_TS, "lpep_dropoff_datetime")},
         {_field(_INT, "PULocationID")}, {_field(_INT, "DOLocationID")}, {_field(_INT, "passenger_count")},
         {_field(_DOUBLE, "trip_distance")}, {_field(_DOUBLE, "tip_amount")}, {_field(_DOUBLE, "total_amount")}, received_at
  FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS msg_value, min(msg_timestamp) AS received_at
        FROM ride_messages WHERE topic = 'green-trips' GROUP BY ride_messages.msg_value)
  WHERE json_type(msg_value) = 'OBJECT')
WHERE lpep_pickup_datetime IS NOT NULL"""

DECODE_RIDE_MESSAGES_SQL = f"""
SELECT PULocationID, DOLocationID, trip_distance, total_amount, tpep_pickup_datetime, event_timestamp
FROM ({RIDES_DECODED})"""

DECODE_GREEN_TRIP_MESSAGES_SQL = GREEN_DECODED

COUNT_LONG_TRIP_MESSAGES_SQL = """
WITH m AS (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS jv
           FROM ride_messages WHERE topic = 'green-trips'),
o AS (SELECT CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS obj FROM m)
SELECT count(*) AS total_messages,
       count(*) FILTER (WHERE TRY_CAST(json_extract_string(obj, '$.trip_distance') AS DOUBLE) > 5.0) AS long_trips
FROM o"""

HOURLY_ZONE_REVENUE_BACKFILL_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS window_start, PULocationID,
       count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM ({RIDES_DECODED}) WHERE event_timestamp IS NOT NULL
GROUP BY 1, 2"""

# A drained stream of one file arrives in one micro-batch, so nothing is late.
HOURLY_ZONE_REVENUE_STREAM_SQL = HOURLY_ZONE_REVENUE_BACKFILL_SQL

LATE_RIDE_MESSAGES_SQL = f"""
WITH w AS (
  SELECT *, max(event_timestamp) OVER (
              ORDER BY msg_timestamp, msg_partition, msg_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS wm
  FROM ({RIDES_DECODED}))
SELECT date_trunc('hour', event_timestamp) AS window_start, PULocationID,
       count(*) AS late_messages,
       max(epoch_us(wm) - epoch_us(event_timestamp)) / 1000000.0 AS max_delay_seconds
FROM w
WHERE date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR <= wm
GROUP BY 1, 2"""

FIVE_MINUTE_ZONE_COUNTS_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(lpep_pickup_datetime) / 300000000) AS BIGINT) * 300000000) AS window_start,
       PULocationID, count(*) AS num_trips
FROM ({GREEN_DECODED})
GROUP BY 1, 2"""

HOURLY_TIP_TOTALS_SQL = f"""
SELECT date_trunc('hour', lpep_pickup_datetime) AS window_start, sum(tip_amount) AS total_tip_amount
FROM ({GREEN_DECODED})
GROUP BY 1"""

GLOBAL_SESSION_ZONE_COUNTS_SQL = f"""
WITH g AS ({GREEN_DECODED}),
o AS (SELECT lpep_pickup_datetime AS ts, PULocationID,
             lag(lpep_pickup_datetime) OVER (ORDER BY lpep_pickup_datetime) AS prev FROM g),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
                  OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o),
b AS (SELECT sid, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end FROM s GROUP BY sid)
SELECT b.session_start, b.session_end, s.PULocationID, count(*) AS num_trips
FROM s JOIN b ON s.sid = b.sid
GROUP BY 1, 2, 3"""

ZONE_SESSION_COUNTS_SQL = f"""
WITH g AS ({GREEN_DECODED}),
o AS (SELECT lpep_pickup_datetime AS ts, PULocationID,
             lag(lpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime) AS prev
      FROM g),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY PULocationID ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT PULocationID, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, count(*) AS num_trips
FROM s GROUP BY PULocationID, sid"""

STREAM_PASS_THROUGH_SQL = f"""
SELECT PULocationID, DOLocationID, trip_distance, total_amount, event_timestamp AS pickup_datetime
FROM ({RIDES_DECODED})"""

RIDE_MESSAGE_VOLUME_SQL = """
WITH m AS (
  SELECT topic, msg_partition, msg_timestamp, msg_value,
         CASE WHEN json_valid(msg_value) THEN msg_value END AS jv
  FROM ride_messages WHERE topic IN ('rides', 'green-trips'))
SELECT topic, date_trunc('hour', msg_timestamp) AS arrival_hour,
       count(*) AS messages,
       count(*) FILTER (WHERE msg_value IS NULL OR trim(msg_value) = '') AS empty_messages,
       count(*) FILTER (WHERE jv IS NULL OR json_type(jv) <> 'OBJECT') AS unreadable_messages,
       count(DISTINCT msg_partition) AS partitions
FROM m GROUP BY 1, 2"""

TOPIC_QUIET_SPELLS_SQL = """
WITH o AS (
  SELECT topic, msg_timestamp,
         lag(msg_timestamp) OVER (PARTITION BY topic ORDER BY msg_timestamp) AS prev
  FROM ride_messages WHERE topic IN ('rides', 'green-trips'))
SELECT topic, prev AS quiet_from, msg_timestamp AS quiet_until,
       (epoch_us(msg_timestamp) - epoch_us(prev)) / 1000000.0 AS quiet_seconds
FROM o
WHERE prev IS NOT NULL AND epoch_us(msg_timestamp) - epoch_us(prev) > 300000000"""
