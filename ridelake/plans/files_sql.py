"""Reference SQL (DuckDB dialect) for the file jobs."""

REWRITE_YELLOW_PARQUET_SQL = """
SELECT * FROM yellow_trips
WHERE source_file = (
  SELECT arg_max(source_file, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)) FROM yellow_trips)"""

EXPORT_TRIPS_CSV_SQL = """
SELECT * FROM fhv_trips WHERE source_file = 'fhv_tripdata_2019-01.csv.gz'"""

