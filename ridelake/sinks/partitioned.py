"""Partitioned catalog tables whose partitions are replaced by swapping locations.

A change to a partitioned table (replace an interval, upsert keys,
reload whole files) rewrites only the affected partitions: their new
content is written to fresh folders, then the catalog is pointed at them
(``ALTER TABLE ... PARTITION ... SET LOCATION``) or a partition left
empty is dropped from it.  Unaffected partitions are neither read nor
copied, and no stored file is deleted or changed in place, so readers
never see a half-written partition and old folders can be expired by a
retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sinks.tables import CODEC, publish_table


def _literal(value) -> str:
    text = str(value).replace("'", "''")
    return f"'{text}'"


def write_partitioned(df: DataFrame, path: str, partition_col: str, gathered: bool = False) -> None:
    """Write ``df`` in folders by ``partition_col``, a few well-sized files in each.

    Rows are shuffled for this, unless they are ``gathered`` by that column already.
    """
    (df if gathered else df.hint("rebalance", partition_col)).write.mode("errorifexists").partitionBy(partition_col).parquet(path, compression=CODEC)


def create_partitioned_table(spark: SparkSession, name: str, df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col`` at ``path`` and register it as ``name``."""
    write_partitioned(df, path, partition_col)
    return publish_table(spark, name, path, partition_col, df.schema)


class UnexpectedPartitions(ValueError):
    """Raised when new content holds rows of partitions that it should not replace."""


def partition_values(spark: SparkSession, name: str, partition_col: str) -> set[str]:
    """Partition values registered in the catalog (small: one per partition)."""
    prefix = f"{partition_col}="
    return {
        r[0].split("/")[0][len(prefix):]
        for r in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }


def replace_partitions(
    spark: SparkSession,
    name: str,
    content: DataFrame,
    partition_col: str,
    affected: Iterable,
    staging_root: str,
    gathered: bool = False,
) -> DataFrame:
    """Make ``content`` the whole new content of the ``affected`` partitions.

    Rows of any other partition are refused before the table changes.
    ``content`` is written once (one job, partitioned by ``partition_col``) under a fresh folder of
    ``staging_root``; every affected partition is then re-pointed there, or
    dropped from the catalog when it has no new rows.
    """
    staged = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    write_partitioned(content, staged, partition_col, gathered)
    written = {
        str(r[0])
        for r in spark.read.schema(content.schema).parquet(staged).select(partition_col).distinct().collect()
    }
    expected = {str(v) for v in affected}
    if written - expected:
        raise UnexpectedPartitions(f"{name}: rows of {sorted(written - expected)} among new content of {sorted(expected)}")
    existing = partition_values(spark, name, partition_col)
    for value in sorted(expected):
        spec = f"{partition_col}={_literal(value)}"
        if value in written:
            location = f"{staged}/{partition_col}={value}"
            if value in existing:
                spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{location}'")
            else:
                spark.sql(f"ALTER TABLE {name} ADD PARTITION ({spec}) LOCATION '{location}'")
        elif value in existing:
            spark.sql(f"ALTER TABLE {name} DROP PARTITION ({spec})")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def rows_of_partitions(table: DataFrame, partition_col: str, values: Iterable) -> DataFrame:
    """Rows of the given partitions only (pruned at planning time)."""
    vals = [v for v in values if v is not None]
    return table.where(F.col(partition_col).isin(vals)) if vals else table.limit(0)
