"""Date-range refresh: ingest monthly files, clean, check and report.

``ingest -> clean -> checks -> daily report``.  Raw rows are appended to
an ingestion table without deduplication (a rerun stores them twice);
cleaning keys every trip and keeps one row per key, so the clean table
and the report do not change on a rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.keys import trip_hash
from ridelake.operators import aggregates, dedup, filters, joins, quality, staging, unions
from ridelake.session import configure, work_dir
from ridelake.sinks.tables import append_raw, write_table
from ridelake.sources.tables import GREEN, PAYMENTS, YELLOW, read_table

DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_END = dt.date(2021, 1, 1)

# Snake-case names of the raw trip columns that are renamed on ingestion.
INGEST_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}

INGEST_COLUMNS = (
    ("vendor_id", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("ratecode_id", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "bigint"),
    ("do_location_id", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("taxi_type", "string"),
)

# Distance and the nine amounts a clean trip must have non-negative.
NON_NEGATIVE_MEASURES = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

CLEAN_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "taxi_type",
)

# Declared checks of the clean-trip table.
CLEAN_NOT_NULL = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "total_amount",
    "taxi_type",
)
CLEAN_NON_NEGATIVE = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
)

_TABLES = {"yellow": YELLOW, "green": GREEN}
_PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
_DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}


def months_in_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months from ``start``'s month to the month of ``end - 1 day``."""
    last = end - dt.timedelta(days=1)
    if last < start:
        return []
    months, m = [], dt.date(start.year, start.month, 1)
    while m <= last:
        months.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return months


class NothingToLoad(RuntimeError):
    """Raised when no monthly file of the range could be loaded."""


# ---------------------------------------------------------------- transformations


def to_ingest_layout(raw: DataFrame, taxi_type: str) -> DataFrame:
    """Snake-case names, 64-bit codes and a ``taxi_type`` tag."""
    renamed = raw.withColumnsRenamed({k: v for k, v in INGEST_RENAMES.items() if k in raw.columns})
    return renamed.select(
        *[F.col(c).cast(t).alias(c) for c, t in INGEST_COLUMNS if c in renamed.columns and c != "taxi_type"],
        F.lit(taxi_type).alias("taxi_type"),
    )


def ingest_batch(spark: SparkSession, root: str, start: dt.date, end: dt.date, taxi_types: Sequence[str]) -> DataFrame:
    """All rows of the selected monthly files of every taxi type, one layout."""
    months = [f"{month:%Y-%m}" for month in months_in_range(start, end)]
    frames = [to_ingest_layout(filters.where_files(read_table(spark, root, _TABLES[t]), t, months), t) for t in taxi_types]
    combined = unions.union_all_columns(frames)
    return combined.select(
        *[(F.col(c) if c in combined.columns else F.lit(None)).cast(t).alias(c) for c, t in INGEST_COLUMNS]
    )


def payment_lookup_table(payments: DataFrame) -> DataFrame:
    """Payment lookup named by id and name."""
    return payments.select(
        F.col("payment_type").cast("int").alias("payment_type_id"),
        F.col("description").alias("payment_type_name"),
    )


def clean(raw: DataFrame, payments: DataFrame, start, end, taxi_type: str = "yellow") -> DataFrame:
    """Valid, typed, payment-named, deduplicated trips of one taxi type in a window.

    ``raw`` is the ingestion table, ``payments`` the named payment lookup.
    """
    pickup, dropoff = _PICKUP[taxi_type], _DROPOFF[taxi_type]
    window = filters.filter_time_window(raw.where(F.col("taxi_type") == taxi_type), pickup, start, end)
    valid = filters.filter_non_negative(window, NON_NEGATIVE_MEASURES)
    typed = staging.cast_with_defaults(valid, pickup, dropoff)
    keyed = typed.withColumn(
        "trip_id",
        trip_hash(
            F.col("pickup_datetime"),
            F.col("dropoff_datetime"),
            F.col("pu_location_id"),
            F.col("do_location_id"),
            F.col("vendor_id"),
            F.col("fare_amount"),
            F.col("taxi_type"),
        ),
    )
    unique = dedup.dedup_by_trip_id(
        keyed,
        tie_breaks=("passenger_count", "trip_distance", "ratecode_id", "store_and_fwd_flag", "payment_type",
                    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                    "total_amount", "congestion_surcharge", "airport_fee"),
    )
    return joins.enrich_payment_name(unique, payments).select(*CLEAN_COLUMNS)


def clean_checks() -> list[quality.Check]:
    """The 25 declared checks of the clean-trip table."""
    return [
        *(quality.not_null(c) for c in CLEAN_NOT_NULL),
        *(quality.non_negative(c) for c in CLEAN_NON_NEGATIVE),
        quality.row_count_positive(),
    ]


def window_scalar_checks(report: DataFrame) -> DataFrame:
    """Whole-table expectations of a date-range run (three rows), from its daily report."""

    def yes(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    return quality.check_scalars(
        report,
        {
            "trips_in_window": (yes(F.sum("trip_count") > 0), 1),
            "report_not_empty": (yes(F.count(F.lit(1)) > 0), 1),
            "more_than_one_day": (yes(F.count_distinct("trip_date") > 1), 1),
        },
    )


def clean_window(
    spark: SparkSession, root: str, start: dt.date, end: dt.date, taxi_type: str = "yellow"
) -> DataFrame:
    """Clean trips of a window as one lazy plan over the raw tables (nothing stored)."""
    raw = ingest_batch(spark, root, start, end, [taxi_type])
    return clean(raw, payment_lookup_table(read_table(spark, root, PAYMENTS)), start, end, taxi_type)


# ---------------------------------------------------------------- jobs


@dataclass
class RefreshOutcome:
    """Result of a date-range refresh: the report, all check results and the verdict."""

    report: DataFrame
    checks: DataFrame
    failed_checks: list
    paths: dict

    @property
    def passed(self) -> bool:
        return not self.failed_checks


def ingest_trips_date_range(
    spark: SparkSession,
    root: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    taxi_types: Sequence[str] = ("yellow", "green"),
    target: str | None = None,
) -> DataFrame:
    """Append the monthly files of the range to the raw ingestion table.

    Fails when no file of the range holds any row.  Returns the appended rows.
    """
    configure(spark)
    target = target or f"{work_dir(spark, 'ingest')}/raw_trips"
    batch = ingest_batch(spark, root, start, end, taxi_types)
    if batch.isEmpty():
        raise NothingToLoad(f"no monthly file between {start} and {end}")
    append_raw(batch, target)
    return batch


def load_payment_lookup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the named payment lookup (replacing it), then run its declared checks."""
    configure(spark)
    target = target or f"{work_dir(spark, 'payments')}/payment_lookup"
    write_table(payment_lookup_table(read_table(spark, root, PAYMENTS)), target)
    table = spark.read.parquet(target)
    quality.raise_on_failures(
        quality.run_checks(
            table,
            [
                quality.not_null("payment_type_id"),
                quality.unique("payment_type_id"),
                quality.not_null("payment_type_name"),
            ],
        )
    )
    return table


def refresh_date_range(
    spark: SparkSession,
    root: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    taxi_types: Sequence[str] = ("yellow", "green"),
    taxi_type: str = "yellow",
    target: str | None = None,
) -> RefreshOutcome:
    """Ingest, clean, check and report one date range under ``target``.

    The raw table is appended to; lookup, clean trips, check results and the
    report are replaced.  A failed column check marks the outcome failed
    but keeps the written tables; an empty report raises.
    """
    configure(spark)
    target = (target or work_dir(spark, "date_range")).rstrip("/")
    paths = {
        name: f"{target}/{name}"
        for name in ("raw_trips", "payment_lookup", "clean_trips", "clean_trips_checks", "daily_trips_report")
    }
    ingest_trips_date_range(spark, root, start, end, taxi_types, paths["raw_trips"])
    payments = load_payment_lookup(spark, root, paths["payment_lookup"])
    raw = spark.read.parquet(paths["raw_trips"])
    results = quality.write_checked(clean(raw, payments, start, end, taxi_type), paths["clean_trips"], clean_checks())
    clean_trips = spark.read.parquet(paths["clean_trips"])
    write_table(results, paths["clean_trips_checks"])
    checks = spark.read.parquet(paths["clean_trips_checks"])
    failed = checks.where(~F.col("passed")).collect()
    write_table(aggregates.daily_trips_report(clean_trips, start, end), paths["daily_trips_report"])
    report = spark.read.parquet(paths["daily_trips_report"])
    quality.require_non_empty(report, "daily trips report")
    return RefreshOutcome(report, checks, failed, paths)


def clean_trips(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
    taxi_type: str = "yellow", target: str | None = None,
) -> DataFrame:
    """Replace the clean trip table of a window and run its declared checks while it is written.

    Returns the stored table.  The check results are stored beside it, as
    ``<target>_checks``; failed ones do not undo the write.
    """
    configure(spark)
    target = (target or f"{work_dir(spark, 'clean')}/clean_trips").rstrip("/")
    write_table(quality.write_checked(clean_window(spark, root, start, end, taxi_type), target, clean_checks()), f"{target}_checks")
    return spark.read.parquet(target)


def clean_trips_check_results(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Results of every declared clean-trip check for a window, in one pass."""
    configure(spark)
    return quality.run_checks(clean_window(spark, root, start, end), clean_checks())


def daily_trips_report(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
    target: str | None = None,
) -> DataFrame:
    """Replace the daily report of a window; fails when the report is empty."""
    configure(spark)
    target = target or f"{work_dir(spark, 'report')}/daily_trips_report"
    write_table(aggregates.daily_trips_report(clean_window(spark, root, start, end), start, end), target)
    report = spark.read.parquet(target)
    quality.require_non_empty(report, "daily trips report")
    return report


def run_date_range_refresh(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """The whole date-range refresh; returns the daily report."""
    return refresh_date_range(spark, root, start, end).report


def scalar_check(
    spark: SparkSession, root: str, start: dt.date = dt.date(2019, 1, 1), end: dt.date = dt.date(2019, 2, 1)
) -> DataFrame:
    """Whole-table expectations of the clean trips and report of a window."""
    configure(spark)
    cleaned = clean_window(spark, root, start, end)
    return window_scalar_checks(aggregates.daily_trips_report(cleaned, start, end))
