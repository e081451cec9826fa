"""ridelake: taxi and for-hire trip analytics on Spark.

The package turns raw monthly trip files and ride message topics into
cleaned, keyed and enriched trip tables, revenue and ridership reports,
data quality results and event-time window aggregates.  Every job is a
DataFrame plan, so Catalyst prunes columns, pushes filters into the
Parquet scans and picks join strategies; nothing runs row by row on the
driver.

Layout:

* ``functions``  column expressions (keys, time arithmetic, codes)
* ``sources``    readers for trip tables, CSV and Parquet files, topics
* ``sinks``      writers and incremental table maintenance
* ``operators``  DataFrame-to-DataFrame transformations
* ``plans``      composed jobs that read a folder of raw tables
* ``streaming``  message decoding and Structured Streaming jobs
"""

__version__ = "0.1.0"
