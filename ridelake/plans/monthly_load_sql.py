"""Reference SQL (DuckDB dialect): every monthly file loaded once, in month order.

"Last stored copy wins" needs each row's position in its file, so these
queries read ``<table>_ordered``: the raw table with DuckDB's
``file_row_number`` column (``read_parquet(path, file_row_number=true)``).
"""

_PLAIN = "coalesce(regexp_replace(CAST({c} AS VARCHAR), '\\.0$', ''), '')"
_TEXT = "coalesce(CAST({c} AS VARCHAR), '')"
_TIME = "coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S'), '')"


def _load(table: str, prefix: str, columns: list[tuple[str, str]]) -> str:
    fp = " || ".join(
        [
            _TEXT.format(c="VendorID"),
            _TIME.format(c=f"{prefix}_pickup_datetime"),
            _TIME.format(c=f"{prefix}_dropoff_datetime"),
            _TEXT.format(c="PULocationID"),
            _TEXT.format(c="DOLocationID"),
            _TEXT.format(c="payment_type"),
            _PLAIN.format(c="total_amount"),
            _PLAIN.format(c="fare_amount"),
            _PLAIN.format(c="trip_distance"),
        ]
    )
    typed = ", ".join(f"CAST({c} AS {t}) AS {c}" for c, t in columns)
    names = ", ".join(c for c, _ in columns)
    order = "regexp_extract(filename, '(\\d{4}-\\d{2})', 1) || filename"
    return f"""
WITH t AS (SELECT md5({fp}) AS unique_row_id, source_file AS filename, {typed}, file_row_number
           FROM {table}_ordered),
d AS (
  SELECT *, row_number() OVER (PARTITION BY filename, unique_row_id, {prefix}_pickup_datetime
                            ORDER BY file_row_number DESC) AS rn,
         min({order}) OVER (PARTITION BY unique_row_id) AS first_file
  FROM t)
SELECT unique_row_id, filename, {names}
FROM d
WHERE (rn = 1 OR {prefix}_pickup_datetime IS NULL) AND {order} = first_file"""


LOAD_YELLOW_MONTH_SQL = _load(
    "yellow_trips",
    "tpep",
    [("VendorID", "INTEGER"), ("tpep_pickup_datetime", "TIMESTAMP"), ("tpep_dropoff_datetime", "TIMESTAMP"),
     ("passenger_count", "INTEGER"), ("trip_distance", "DOUBLE"), ("RatecodeID", "INTEGER"),
     ("store_and_fwd_flag", "VARCHAR"), ("PULocationID", "INTEGER"), ("DOLocationID", "INTEGER"),
     ("payment_type", "INTEGER"), ("fare_amount", "DOUBLE"), ("extra", "DOUBLE"), ("mta_tax", "DOUBLE"),
     ("tip_amount", "DOUBLE"), ("tolls_amount", "DOUBLE"), ("improvement_surcharge", "DOUBLE"),
     ("total_amount", "DOUBLE"), ("congestion_surcharge", "DOUBLE")],
)

LOAD_GREEN_MONTH_SQL = _load(
    "green_trips",
    "lpep",
    [("VendorID", "INTEGER"), ("lpep_pickup_datetime", "TIMESTAMP"), ("lpep_dropoff_datetime", "TIMESTAMP"),
     ("store_and_fwd_flag", "VARCHAR"), ("RatecodeID", "INTEGER"), ("PULocationID", "INTEGER"),
     ("DOLocationID", "INTEGER"), ("passenger_count", "INTEGER"), ("trip_distance", "DOUBLE"),
     ("fare_amount", "DOUBLE"), ("extra", "DOUBLE"), ("mta_tax", "DOUBLE"), ("tip_amount", "DOUBLE"),
     ("tolls_amount", "DOUBLE"), ("ehail_fee", "DOUBLE"), ("improvement_surcharge", "DOUBLE"),
     ("total_amount", "DOUBLE"), ("payment_type", "INTEGER"), ("trip_type", "INTEGER"),
     ("congestion_surcharge", "DOUBLE")],
)
