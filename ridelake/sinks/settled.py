"""Keyed tables in which the earliest row of each key counts, whenever it arrives.

Arriving rows are settled against the stored ones.  The stored table is the index:
no state outside it is needed, so there is no time limit on repeats, and applying the
same rows again changes nothing.  Rows of one key always lie in one partition.  Only
partitions of arriving rows are read; those where a stored row is superseded are
rewritten, and others just gain files.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sinks.partitioned import replace_partitions, rows_of_partitions
from ridelake.sinks.tables import write_table


class Changes(NamedTuple):
    """Rows that a table lacks or has in a later version; ``touched`` tells for each partition if it must be rewritten."""

    rows: DataFrame
    touched: dict[str, bool]


def newer_rows(arriving: DataFrame, stored: DataFrame, key: str, earliest: str) -> DataFrame:
    """Arriving rows that are new or earlier than the stored one; ``supersedes`` tells them apart.

    NULL counts as the latest.  Of equally early rows the stored one stays.
    """
    known = stored.select(key, F.col(earliest).alias("_stored"), F.lit(True).alias("_known"))
    earlier = F.coalesce(F.col(earliest) < F.col("_stored"), F.col(earliest).isNotNull() & F.col("_stored").isNull())
    joined = arriving.join(known, key, "left").where(F.col("_known").isNull() | earlier)
    return joined.withColumn("supersedes", F.col("_known").isNotNull()).drop("_stored", "_known")


def find_changes(
    spark: SparkSession, name: str, arriving: DataFrame, partition_col: str, key: str, earliest: str, staging_root: str
) -> Changes:
    """What ``arriving``, with one row per ``key``, changes in the partitioned table ``name``."""
    paths = [f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}" for _ in range(2)]
    write_table(arriving, paths[0])
    batch = spark.read.schema(arriving.schema).parquet(paths[0])
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    found = newer_rows(batch, rows_of_partitions(spark.table(name), partition_col, values), key, earliest)
    write_table(found, paths[1])
    rows = spark.read.schema(found.schema).parquet(paths[1])
    return Changes(rows, dict(rows.groupBy(partition_col).agg(F.max("supersedes")).collect()))


def apply_changes(spark: SparkSession, name: str, changes: Changes, partition_col: str, key: str, staging_root: str) -> None:
    """Store the changed rows in the table ``name``."""
    table = spark.table(name)
    rewritten = [value for value, supersedes in changes.touched.items() if supersedes]
    grown = set(changes.touched) - set(rewritten)
    if rewritten:
        new = rows_of_partitions(changes.rows, partition_col, rewritten).select(*table.columns)
        kept = rows_of_partitions(table, partition_col, rewritten).join(new.select(key), key, "left_anti").select(*table.columns)
        replace_partitions(spark, name, kept.unionByName(new), partition_col, rewritten, staging_root)
    if grown:
        added = rows_of_partitions(changes.rows, partition_col, grown).select(*table.columns)
        added.hint("rebalance", partition_col).write.insertInto(name)
        spark.catalog.refreshTable(name)
