"""Converting monthly trip files and building raw warehouse tables from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridelake.session import configure
from ridelake.sinks.files import write_parquet
from ridelake.sources.files import read_csv_inferred, read_csv_typed, read_parquet_by_name
from ridelake.sources.fs import exists

DEFAULT_PATTERN = "{service}_tripdata_{month}.csv.gz"

CONVERSION_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("skipped", T.BooleanType()),
    ]
)

# Services whose monthly files must all exist; other services may miss months.
COMPLETE_SERVICES = ("yellow", "green")


def _convert_one(spark, src_root, dst_root, service, month, pattern, out_files):
    out = f"{dst_root.rstrip('/')}/{service}/{month}"
    if exists(spark, f"{out}/_SUCCESS"):
        return (service, month, 0, True)
    src = f"{src_root.rstrip('/')}/{pattern.format(service=service, month=month)}"
    if not exists(spark, src):
        if service in COMPLETE_SERVICES:
            raise FileNotFoundError(f"missing {service} file for {month}: {src}")
        return None
    # A gzipped file is one unsplittable task; the rewrite spreads its rows again.
    write_parquet(read_csv_inferred(spark, src), out, n_files=out_files, mode="overwrite")
    return (service, month, spark.read.parquet(out).count(), False)


def convert_month_files(
    spark: SparkSession,
    src_root: str,
    dst_root: str,
    service: str,
    years: Sequence[int] = (2019, 2020),
    pattern: str = DEFAULT_PATTERN,
    out_files: int | None = None,
    max_parallel: int | None = None,
) -> DataFrame:
    """Convert each month's CSV file to a Parquet folder ``<dst>/<service>/<yyyy-MM>``.

    A month whose folder already holds the ``_SUCCESS`` marker (written
    when its job commits) is skipped untouched.  A missing input month fails
    the job for yellow and green and is skipped for other services.  Months
    are independent jobs submitted ``max_parallel`` at a time; a gzipped file
    is read by one task, so by default there is a job for every core.  Returns one
    row per month: service, month, rows written (0 when skipped), skipped.
    """
    configure(spark)
    months = [f"{y:04d}-{m:02d}" for y in years for m in range(1, 13)]
    with ThreadPoolExecutor(max_workers=max_parallel or spark.sparkContext.defaultParallelism) as pool:
        results = list(
            pool.map(lambda m: _convert_one(spark, src_root, dst_root, service, m, pattern, out_files), months)
        )
    return spark.createDataFrame([r for r in results if r is not None], CONVERSION_SCHEMA)


def build_raw_tables(
    spark: SparkSession, sources: Mapping[str, str | Sequence[str]], target_root: str
) -> DataFrame:
    """Combine each service's monthly Parquet files into one raw table, fully rebuilt.

    Files may drift (column case, missing columns, integer versus floating
    types); they are aligned by name.  Returns one row per service with the
    rows stored.
    """
    configure(spark)
    counts = []
    for service, paths in sources.items():
        path = f"{target_root.rstrip('/')}/{service}_tripdata"
        write_parquet(read_parquet_by_name(spark, paths), path, mode="overwrite")
        counts.append((service, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "service string, row_count bigint")


def csv_to_balanced_parquet(
    spark: SparkSession, csv_paths: str | Sequence[str], layout: T.StructType, target: str, n_files: int = 24
) -> DataFrame:
    """Read CSV in a fixed layout and rewrite it as ``n_files`` balanced Parquet files."""
    configure(spark)
    write_parquet(read_csv_typed(spark, csv_paths, layout), target, n_files=n_files, mode="overwrite")
    return spark.read.parquet(target)
