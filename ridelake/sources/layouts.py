"""Fixed typed layouts of the monthly trip files, in file column order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _layout(spec: str) -> T.StructType:
    """Struct from ``'name TYPE, ...'`` (built without a running session)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


YELLOW_LAYOUT = _layout(
    "VendorID INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count INT, trip_distance DOUBLE, RatecodeID INT, store_and_fwd_flag STRING, "
    "PULocationID INT, DOLocationID INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge DOUBLE"
)

GREEN_LAYOUT = _layout(
    "VendorID INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
    "store_and_fwd_flag STRING, RatecodeID INT, PULocationID INT, DOLocationID INT, "
    "passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, payment_type INT, trip_type INT, congestion_surcharge DOUBLE"
)

FHV_LAYOUT = _layout(
    "dispatching_base_num STRING, pickup_datetime TIMESTAMP_NTZ, dropOff_datetime TIMESTAMP_NTZ, "
    "PUlocationID INT, DOlocationID INT, SR_Flag INT, Affiliated_base_number STRING"
)

HVFHV_LAYOUT = _layout(
    "hvfhs_license_num STRING, dispatching_base_num STRING, pickup_datetime TIMESTAMP, "
    "dropoff_datetime TIMESTAMP, PULocationID INT, DOLocationID INT, SR_Flag STRING"
)

LAYOUTS = {"yellow": YELLOW_LAYOUT, "green": GREEN_LAYOUT, "fhv": FHV_LAYOUT, "hvfhv": HVFHV_LAYOUT}


class LayoutMismatch(ValueError):
    """Raised when a file's columns do not match the expected layout."""


def check_header(columns: list[str], layout: T.StructType) -> None:
    """Fail unless every layout column is present (names compared case-insensitively)."""
    have = {c.lower() for c in columns}
    missing = [f.name for f in layout.fields if f.name.lower() not in have]
    if missing:
        raise LayoutMismatch(f"missing columns {missing}")


def conform(df: DataFrame, layout: T.StructType) -> DataFrame:
    """Project ``df`` to ``layout``: checked names, layout order and types."""
    check_header(df.columns, layout)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in layout.fields])
