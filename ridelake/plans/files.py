"""File jobs over the raw trip tables: balanced rewrites, CSV exports, file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators import filters
from ridelake.session import configure, work_dir
from ridelake.sinks.files import export_csv, file_size_stats, write_parquet
from ridelake.sources.layouts import FHV_LAYOUT
from ridelake.sources.tables import FHV, YELLOW, read_table


def last_source_file(df: DataFrame) -> str:
    """The monthly file of the latest month (one aggregated value)."""
    row = df.agg(F.max_by("source_file", filters.source_month(F.col("source_file")))).first()
    return row[0]


def rewrite_yellow_parquet(
    spark: SparkSession, root: str, source_file: str | None = None, target: str | None = None
) -> DataFrame:
    """Rewrite one yellow monthly file (default: the latest) as four balanced Parquet files."""
    configure(spark)
    target = target or f"{work_dir(spark, 'rewrite')}/yellow"
    yellow = read_table(spark, root, YELLOW)
    source_file = source_file or last_source_file(yellow.select("source_file"))
    write_parquet(yellow.where(F.col("source_file") == source_file), target, n_files=4)
    return spark.read.parquet(target)


def output_file_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """File count and mean file size of the folder the yellow rewrite produces."""
    configure(spark)
    target = f"{work_dir(spark, 'rewrite')}/yellow"
    rewrite_yellow_parquet(spark, root, target=target)
    return file_size_stats(spark, target)


def export_trips_csv(
    spark: SparkSession, root: str, source_file: str = "fhv_tripdata_2019-01.csv.gz", target: str | None = None
) -> DataFrame:
    """Export one month of for-hire trips as a single CSV file; returns the file read back."""
    configure(spark)
    target = target or f"{work_dir(spark, 'export')}/fhv"
    fhv = read_table(spark, root, FHV)
    export_csv(fhv.where(F.col("source_file") == source_file), target, n_files=1)
    schema = T.StructType([*FHV_LAYOUT.fields, T.StructField("source_file", T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(target)
    )
