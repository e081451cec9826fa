"""Publishing results under names in the catalog.

A result is published either as a view (computed on read) or as a table:
written once as Parquet and read back, which also cuts the lineage so
later steps do not recompute it.  Tables are written to a new folder per
build and only then bound to their name, so a build that fails half-way
leaves the previously published results in place.

Names live as long as the catalog: with a persistent metastore, later
applications read the same tables.  Files are never deleted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Codec of stored tables.  Their hexadecimal keys take half the room that they take with Spark's default.
CODEC = "zstd"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path, compression=CODEC)


def append_raw(df: DataFrame, path: str) -> None:
    """Append without deduplicating: running twice stores the rows twice."""
    df.write.mode("append").parquet(path)


def columns_ddl(schema: StructType) -> str:
    """Column names and types as ``CREATE TABLE`` takes them."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def qualified(database: str | None, name: str) -> str:
    """``name`` in ``database``, or in the session's current one."""
    return f"{database}.{name}" if database else name


def _release(spark: SparkSession, name: str, keep: str | None = None) -> bool:
    """Free ``name`` unless it is bound to a catalog ``'TABLE'`` or ``'VIEW'`` to ``keep``; True if it stays bound."""
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return False
    kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
    if kind == keep:
        return True
    spark.sql(f"DROP {kind} {name}")
    return False


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Bind ``name`` in the catalog to a SQL query."""
    _release(spark, name, keep="VIEW")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def publish_table(
    spark: SparkSession, name: str, path: str, partition_col: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """Bind ``name`` in the catalog to the Parquet table stored at ``path``.

    A table of the same columns is re-pointed in one step; otherwise it is
    created anew.  ``partition_col`` names the column its folders are made of.
    """
    found = schema or spark.read.parquet(path).schema
    schema = StructType([f for f in found if f.name != partition_col] + [f for f in found if f.name == partition_col])
    bound = _release(spark, name, keep="TABLE")
    if bound and not partition_col and [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        parts = f"PARTITIONED BY (`{partition_col}`)" if partition_col else ""
        if bound:
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} ({columns_ddl(schema)}) USING parquet OPTIONS (compression '{CODEC}') {parts} LOCATION '{path}'")
        if partition_col:
            spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def materialize(spark: SparkSession, df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish ``df`` as a ``'table'`` (written to ``path``), or as a ``'view'`` of this session."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or path is None:
        raise ValueError("a table needs kind='table' and a path")
    write_table(df, path)
    return publish_table(spark, name, path)
