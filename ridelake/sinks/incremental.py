"""Incremental maintenance of stored trip tables.

Parquet files are immutable, so every change is expressed as a DataFrame
of the rows to add (append) or as the new content of the affected
storage, written to a fresh folder.  Keyed changes are joins on the key:
a sort-merge or broadcast anti join, never a per-row lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.keys import packed, unpacked
from ridelake.functions.time import month_start, ntz_literal
from ridelake.sinks.tables import columns_ddl


def insert_only(batch: DataFrame, target: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is absent from ``target``; nothing is updated.

    An anti join ignores repeated keys on the stored side, so the stored
    keys are joined as they are, without a separate de-duplicating shuffle.
    """
    if target is None:
        return batch
    return batch.join(target.select(key), key, "left_anti")


def with_pickup_month(df: DataFrame, ts_col: str, name: str = "pickup_month") -> DataFrame:
    """Add the half-open month partition of ``ts_col``; NULL goes to the default partition."""
    return df.withColumn(name, month_start(F.col(ts_col)))


def write_month_partitioned(df: DataFrame, path: str, ts_col: str, mode: str = "append", key: str | None = None) -> None:
    """Store rows in ``pickup_month`` partitions (NULL pickups in the default partition).

    Rows are rebalanced by month before writing: adaptive execution groups
    each month's rows into tasks of a target size, splitting a large month
    over several tasks and packing small months together, so a load writes
    a few well-sized files per month rather than one small file per task
    and month.  ``key`` names a column of hexadecimal text, which moves as bytes.
    """
    monthly = with_pickup_month(df.withColumn(key, packed(F.col(key))) if key else df, ts_col).hint("rebalance", "pickup_month")
    stored = monthly.withColumn(key, unpacked(F.col(key))) if key else monthly
    stored.write.mode(mode).partitionBy("pickup_month").parquet(path)


def append_after_high_water(target: DataFrame | None, batch: DataFrame, ts_col: str) -> DataFrame:
    """Batch rows strictly later than the target's largest non-NULL ``ts_col``.

    The high-water mark is read first (one aggregated value, from Parquet
    footers where possible) and becomes a literal filter that is pushed
    into the batch scan.  An empty target takes every batch row with a time.
    """
    # As text, the mark keeps its microseconds and is no time of the driver's own zone.
    mark = None if target is None else target.agg(F.max(ts_col).cast("string")).first()[0]
    kept = batch.where(F.col(ts_col).isNotNull())
    if mark is None:
        return kept
    return kept.where(F.col(ts_col) > F.lit(mark).cast(batch.schema[ts_col].dataType))


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New content: target rows whose key is not in the batch, plus every batch row."""
    return target.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)


class DuplicateKeys(ValueError):
    """Raised when an upsert batch repeats a key."""


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Fail when any key occurs more than once in ``batch``."""
    repeated = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateKeys(f"batch repeats key {tuple(repeated[0])[:-1]}")


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New content: target rows of keys absent from the batch, plus all batch rows.

    Several rows may share a key.  A NULL key matches nothing, so target
    rows with a NULL key stay.
    """
    # An equi-join never matches NULL, so NULL keys delete nothing.
    return target.join(batch.select(*keys).distinct(), list(keys), "left_anti").unionByName(batch)


class OutsideInterval(ValueError):
    """Raised when a batch for an interval holds rows outside it."""


def require_inside(batch: DataFrame, ts_col: str, start, end) -> None:
    """Fail unless every row of ``batch`` lies in ``[start, end)``."""
    inside = (F.col(ts_col) >= ntz_literal(start)) & (F.col(ts_col) < ntz_literal(end))
    stray = batch.where(~F.coalesce(inside, F.lit(False))).select(F.col(ts_col).cast("string")).first()
    if stray:
        raise OutsideInterval(f"{ts_col} {stray[0]} is not from {start} up to {end}")


def replace_time_interval(target: DataFrame, batch: DataFrame, ts_col: str, start, end) -> DataFrame:
    """New content: target rows outside ``[start, end)`` or with NULL time, plus the batch.

    Only the rows of storage holding the interval need rewriting; callers
    that store by month pass just those months as ``target``.
    """
    inside = (F.col(ts_col) >= ntz_literal(start)) & (F.col(ts_col) < ntz_literal(end))
    return target.where(F.col(ts_col).isNull() | ~inside).unionByName(batch)


def widen_and_append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target columns first, then the batch's new columns; older rows read them as NULL."""
    extra = [c for c in batch.columns if c not in target.columns]
    ordered = target.columns + extra
    return target.unionByName(batch, allowMissingColumns=True).select(*ordered)


def append_new_columns(spark: SparkSession, batch: DataFrame, name: str) -> DataFrame:
    """Append ``batch`` to the catalog table ``name``, after adding the columns that the table lacks.

    Stored files are not rewritten: their rows read the new columns as NULL,
    also in a plain read of the table.  Stored columns missing from the
    batch are NULL in its rows.
    """
    stored = spark.table(name)
    added = StructType([f for f in batch.schema.fields if f.name not in stored.columns])
    if added.fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns_ddl(added)})")
    table = spark.table(name)
    table.limit(0).unionByName(batch, allowMissingColumns=True).select(*table.columns).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def snapshot_history(
    history: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    as_of,
) -> DataFrame:
    """Apply one snapshot to a versioned history (valid_from, valid_to).

    Open versions (``valid_to`` NULL) are compared with the snapshot on the
    tracked columns, NULL equal to NULL.  A changed key closes its open
    version at ``as_of`` and opens a new one; a key missing from the
    snapshot is closed; a new key opens a version.  Closed versions stay.
    """
    day = F.lit(as_of).cast("date")
    current = snapshot.select(key, *tracked)
    if history is None:
        return current.select("*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    closed = history.where(F.col("valid_to").isNotNull())
    h = history.where(F.col("valid_to").isNull()).select(
        key, *[F.col(c).alias(f"_h_{c}") for c in tracked], F.col("valid_from").alias("_h_from"), F.lit(True).alias("_in_h")
    )
    s = current.select(key, *[F.col(c).alias(f"_s_{c}") for c in tracked], F.lit(True).alias("_in_s"))
    j = h.join(s, key, "full_outer")
    in_h = F.coalesce(F.col("_in_h"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    same = None
    for c in tracked:
        eq = F.col(f"_h_{c}").eqNullSafe(F.col(f"_s_{c}"))
        same = eq if same is None else same & eq
    kept_or_closed = j.where(in_h).select(
        key,
        *[F.col(f"_h_{c}").alias(c) for c in tracked],
        F.col("_h_from").alias("valid_from"),
        F.when(in_s & same, F.lit(None).cast("date")).otherwise(day).alias("valid_to"),
    )
    opened = j.where(in_s & (~in_h | ~same)).select(
        key,
        *[F.col(f"_s_{c}").alias(c) for c in tracked],
        day.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )
    return closed.select(*kept_or_closed.columns).unionByName(kept_or_closed).unionByName(opened)
