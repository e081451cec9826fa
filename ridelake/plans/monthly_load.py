"""Repeatable monthly loads into a month-partitioned trip table.

A monthly file is fingerprinted row by row, deduplicated (the last stored
copy of a fingerprint and pickup wins; rows without pickup all stay), and
only fingerprints the target does not hold yet are inserted.  Reloading
a file therefore inserts nothing.

Several files load in one distributed job: a row of file *i* is new when
its fingerprint does not occur in any file loaded before *i* (files load
in month order), which is what loading them one after another does.  The
check against the stored table reads only the month partitions the batch
touches: equal fingerprints have equal pickup times, hence equal months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.keys import packed, row_fingerprint, unpacked
from ridelake.operators import quality
from ridelake.session import configure, work_dir
from ridelake.sinks import incremental
from ridelake.sources.files import read_csv_typed
from ridelake.sources.layouts import LAYOUTS, check_header
from ridelake.sources.tables import GREEN, YELLOW, read_table, with_stored_order

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}
_TABLES = {"yellow": YELLOW, "green": GREEN}


def fingerprint_columns(service: str) -> list[str]:
    return [
        "VendorID",
        PICKUP[service],
        DROPOFF[service],
        "PULocationID",
        "DOLocationID",
        "payment_type",
        "total_amount",
        "fare_amount",
        "trip_distance",
    ]


def prepare_batch(raw: DataFrame, service: str) -> DataFrame:
    """Typed, fingerprinted and tagged rows of monthly files, in stored order.

    ``raw`` is a file scan with a ``source_file`` column; its header is
    checked against the service's fixed layout.
    """
    layout = LAYOUTS[service]
    check_header(raw.columns, layout)
    ordered = with_stored_order(raw)
    typed = ordered.select(
        F.col("source_file").alias("filename"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in layout.fields],
        F.col("_ordinal"),
    )
    keyed = typed.withColumn("unique_row_id", row_fingerprint(typed, fingerprint_columns(service)))
    return keyed.select("unique_row_id", "filename", *layout.fieldNames(), "_ordinal")


def new_rows(batch: DataFrame, target: DataFrame | None, service: str) -> DataFrame:
    """Rows of ``batch`` (see :func:`prepare_batch`) to insert into ``target``.

    ``target`` is the stored table restricted to the months the batch may
    touch (or None when empty).  A fingerprint belongs to the first file (in
    month order) that holds it; of its copies there the last stored one
    survives.  Rows without pickup tie, so all of that file's stay.  Spark
    limits each fingerprint to its first rank before the shuffle, so very
    many copies are cut inside each task.
    """
    # Files load in month order (then by name): "yyyy-MM|name" sorts that way as text.
    file_order = F.concat(
        F.coalesce(F.regexp_extract(F.col("filename"), r"(\d{4}-\d{2})", 1), F.lit("")), F.lit("|"), F.col("filename")
    )
    last_first = F.when(F.col(PICKUP[service]).isNotNull(), F.col("_ordinal")).desc()
    order = Window.partitionBy("unique_row_id").orderBy(file_order, last_first)
    ranked = batch.withColumn("unique_row_id", packed(F.col("unique_row_id"))).withColumn("_rank", F.rank().over(order))
    survivors = ranked.where("_rank = 1").drop("_rank", "_ordinal")
    return incremental.insert_only(survivors.withColumn("unique_row_id", unpacked(F.col("unique_row_id"))), target, "unique_row_id")


def _stored(spark: SparkSession, path: str, months: list) -> DataFrame | None:
    try:
        stored = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    real = [m for m in months if m is not None]
    cond = F.col("pickup_month").isin(real) if real else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col("pickup_month").isNull()
    return stored.where(cond)


def load_files(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    service: str,
) -> DataFrame:
    """Load the monthly files in ``raw`` into the month-partitioned table at ``target``.

    Fails before writing when ``raw`` has no rows.  Returns the stored table.
    """
    quality.require_non_empty(raw, "monthly file")
    pickup = PICKUP[service]
    # The months a load touches, from the pickup column alone (a pruned scan).
    months = [r[0] for r in raw.select(F.trunc(F.to_date(pickup), "month")).distinct().collect()]
    batch = prepare_batch(raw, service)
    inserts = new_rows(batch, _stored(spark, target, months), service)
    incremental.write_month_partitioned(inserts, target, pickup, mode="append", key="unique_row_id")
    columns = ["unique_row_id", "filename", *LAYOUTS[service].fieldNames()]
    return spark.read.parquet(target).select(*columns)


def load_csv_files(
    spark: SparkSession, paths: str | Sequence[str], target: str, service: str
) -> DataFrame:
    """Load monthly CSV files (plain or gzipped) of ``service`` into the table at ``target``.

    Files are read with the service's fixed typed layout (headers checked,
    a bad value fails the load) and every row is tagged with its file's
    name, which is its monthly file for deduplication and provenance.
    """
    configure(spark)
    csv = read_csv_typed(spark, paths, LAYOUTS[service])
    return load_files(spark, csv.withColumn("source_file", F.col("_metadata.file_name")), target, service)


def load_month(
    spark: SparkSession,
    root: str,
    service: str,
    source_files: Sequence[str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load monthly files of ``service`` (default: all of them, in month order)."""
    configure(spark)
    target = target or f"{work_dir(spark, 'monthly_load')}/{service}_trips"
    raw = read_table(spark, root, _TABLES[service])
    if source_files is not None:
        raw = raw.where(F.col("source_file").isin(list(source_files)))
    return load_files(spark, raw, target, service)


def load_yellow_month(spark: SparkSession, root: str, source_file: str | None = None) -> DataFrame:
    """Load yellow monthly files (one, or all in month order) into a fresh table."""
    return load_month(spark, root, "yellow", None if source_file is None else [source_file])


def load_green_month(spark: SparkSession, root: str, source_file: str | None = None) -> DataFrame:
    """Load green monthly files (one, or all in month order) into a fresh table."""
    return load_month(spark, root, "green", None if source_file is None else [source_file])
