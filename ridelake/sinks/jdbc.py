"""Loading tables into a relational database over JDBC.

Every task writes its partition in batches of ``batch_size`` rows over
its own connection, so the load is parallel across executors; the
number of partitions bounds the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 100_000


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int | None = None,
) -> None:
    """Drop and recreate ``table`` with ``df``'s column types, then insert every row.

    NULLs stay NULL (no index column is added).  Loading twice leaves one
    copy, because the table is recreated.
    """
    out = df.coalesce(max_connections) if max_connections else df
    (
        out.write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, split into ranges of ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties or {},
        )
    return spark.read.jdbc(url, table, properties=properties or {})
