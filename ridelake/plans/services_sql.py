"""Reference SQL of the reports across services."""

from ridelake.plans.warehouse_sql import TRIP_FACTS_SQL

SERVICE_SHARE_BY_BOROUGH_SQL = f"""
WITH pickups AS (
    SELECT service_type, pickup_location_id AS zone, pickup_datetime AS pickup FROM ({TRIP_FACTS_SQL})
    UNION ALL
    SELECT 'fhv', PUlocationID, pickup_datetime
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM fhv_trips WHERE dispatching_base_num IS NOT NULL)
    UNION ALL
    SELECT 'fhvhv', PULocationID, pickup_datetime FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM hvfhv_trips)
),
counts AS (
    SELECT z.Borough AS pickup_borough, date_trunc('month', pickup)::DATE AS pickup_month, service_type, count(*) AS trip_count
    FROM pickups LEFT JOIN zone_lookup z ON z.LocationID = pickups.zone
    GROUP BY 1, 2, 3
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_borough, pickup_month) AS trip_share FROM counts
"""


def _audit(service: str, table: str, pickup: str, dropoff: str) -> str:
    zones = "(SELECT LocationID FROM zone_lookup)"
    return f"""
    SELECT '{service}' AS service, file_month, count(r) AS row_count, count(r) - count(DISTINCT r) AS repeated_rows,
           count(r) FILTER (first_month < file_month) AS seen_earlier_rows,
           count(r) FILTER (pickup IS NULL OR date_trunc('month', pickup) <> file_month) AS misdated_rows,
           count(r) FILTER (dropoff < pickup) AS reversed_rows,
           count(r) FILTER (pu NOT IN {zones} OR dz NOT IN {zones}) AS unknown_zone_rows
    FROM (
        SELECT unnest(generate_series(min(f), max(f), INTERVAL 1 MONTH))::DATE AS file_month
        FROM (SELECT (regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') || '-01')::DATE AS f FROM {table})
    )
    LEFT JOIN (
        SELECT *, min(file_month) OVER (PARTITION BY r) AS first_month
        FROM (
            SELECT (regexp_extract(source_file, '\\d{{4}}-\\d{{2}}') || '-01')::DATE AS file_month, {pickup} AS pickup,
                   {dropoff} AS dropoff, PULocationID AS pu, DOLocationID AS dz,
                   to_json(struct_update(t, source_file := NULL))::VARCHAR AS r
            FROM {table} t
        )
    ) USING (file_month)
    GROUP BY file_month
    """


TRIP_FILE_AUDIT_SQL = " UNION ALL ".join(
    [
        _audit("yellow", "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
        _audit("green", "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
        _audit("fhv", "fhv_trips", "pickup_datetime", "dropOff_datetime"),
        _audit("fhvhv", "hvfhv_trips", "pickup_datetime", "dropoff_datetime"),
    ]
)
