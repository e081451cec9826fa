"""Raw tables stored as Parquet under one folder, one ``<name>.parquet`` each.

This is the layout the raw landing zone uses: monthly trip files already
combined per service (with a ``source_file`` column naming the monthly
file every row came from), the two lookups, and the message topics
captured as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

YELLOW = "yellow_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
HVFHV = "hvfhv_trips"
MESSAGES = "ride_messages"
ZONES = "zone_lookup"
PAYMENTS = "payment_lookup"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one raw table; ``columns`` limits the scan to those columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def with_stored_order(df: DataFrame, name: str = "_ordinal") -> DataFrame:
    """Add a column that orders rows as stored in their files.

    The order is (file path, byte offset of the split, position in the
    split).  It must be added directly on a file scan, before any shuffle.
    """
    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id(),
        ),
    )
