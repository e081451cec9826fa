"""The column functions as Spark SQL functions, for ad hoc SQL over trip tables.

They are SQL-bodied temporary functions, which Spark inlines into the
query plan like built-in expressions (no Python runs per row).  Each
body states the same rule as its column counterpart in this package.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ridelake.functions.codes import VENDOR_NAMES

_VENDOR_CASES = " ".join(f"WHEN {code} THEN '{name}'" for code, name in VENDOR_NAMES.items())

SQL_FUNCTIONS = {
    "vendor_name": f"""
        (vendor_id BIGINT) RETURNS STRING
        RETURN CASE vendor_id {_VENDOR_CASES} END""",
    "base_id": """
        (base_num STRING) RETURNS STRING
        RETURN CASE WHEN trim(substring(base_num, 2)) RLIKE '^[0-9]+$'
                     AND try_cast(trim(substring(base_num, 2)) AS BIGINT) IS NOT NULL
          THEN concat(
            CASE WHEN try_cast(trim(substring(base_num, 2)) AS BIGINT) % 7 = 0 THEN 's/'
                 WHEN try_cast(trim(substring(base_num, 2)) AS BIGINT) % 3 = 0 THEN 'a/'
                 ELSE 'e/' END,
            format_string('%03x', try_cast(trim(substring(base_num, 2)) AS BIGINT)))
        END""",
    "trip_duration_minutes": """
        (pickup TIMESTAMP_NTZ, dropoff TIMESTAMP_NTZ) RETURNS BIGINT
        RETURN timestampdiff(MINUTE, date_trunc('minute', pickup), date_trunc('minute', dropoff))""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the functions as temporary SQL functions of the session."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
