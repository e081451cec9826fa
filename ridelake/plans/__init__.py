"""Composed jobs.

Each job takes a Spark session and the folder of raw tables
(``yellow_trips.parquet``, ``zone_lookup.parquet``, ...) and returns a
DataFrame; jobs that store results take or derive their output folder.
"""
