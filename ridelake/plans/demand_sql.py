"""Reference SQL of the demand reports."""

from ridelake.plans.warehouse_sql import TRIP_FACTS_SQL

ZONE_DEMAND_BY_HOUR_OF_WEEK_SQL = f"""
WITH trips AS (
    SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, pickup_datetime
    FROM ({TRIP_FACTS_SQL})
    WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
),
dates AS (
    SELECT isodow(d) AS day_of_week, count(*) AS n
    FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2020-12-31', INTERVAL 1 DAY)) AS d)
    GROUP BY 1
),
hours AS (SELECT unnest(range(24)) AS hour_of_day)
SELECT z.pickup_zone, d.day_of_week::INT AS day_of_week, h.hour_of_day::INT AS hour_of_day,
       count(t.pickup_datetime) AS trips, count(t.pickup_datetime) / any_value(d.n) AS avg_trips
FROM (SELECT DISTINCT pickup_zone FROM trips) z CROSS JOIN dates d CROSS JOIN hours h
LEFT JOIN trips t ON t.pickup_zone = z.pickup_zone
    AND isodow(t.pickup_datetime) = d.day_of_week AND hour(t.pickup_datetime) = h.hour_of_day
GROUP BY 1, 2, 3
"""
