"""Data quality checks.

Checks report rows ``(check, column, violations, passed)``.  However many
checks are declared on a table, they are evaluated in one aggregation
pass over it: each check is a conditional count, all counts are computed
together (map-side partial aggregation, one shuffle of a single row per
task), and the one-row result is unpivoted into a row per check.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ridelake.functions.time import duration_seconds, ntz_literal
from ridelake.sinks.tables import write_table


@dataclass(frozen=True)
class Check:
    """A named check on one column (or on the table when ``column`` is None).

    ``violations`` is an aggregate expression counting the violating values.
    """

    check: str
    column: str | None
    violations: Column


def not_null(column: str) -> Check:
    """NULL values violate."""
    return Check("not_null", column, F.count_if(F.col(column).isNull()))


def unique(column: str) -> Check:
    """Each repeat of a non-NULL value violates once; NULLs never do."""
    return Check("unique", column, F.count(column) - F.count_distinct(F.col(column)))


def positive(column: str) -> Check:
    """Non-NULL values at or below zero violate."""
    return Check("positive", column, F.count_if(F.col(column) <= 0))


def non_negative(column: str) -> Check:
    """Values below zero violate; NULL and -0.0 do not."""
    return Check("non_negative", column, F.count_if(F.col(column) < 0))


def accepted_values(column: str, values: Iterable) -> Check:
    """Non-NULL values outside ``values`` violate (exact comparison)."""
    col = F.col(column)
    return Check(
        "accepted_values",
        column,
        F.count_if(col.isNotNull() & ~col.isin(list(values))),
    )


def row_count_positive() -> Check:
    """One violation when the table has no rows."""
    return Check("row_count_positive", None, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))


def _results(counts: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check from one row of violation counts."""
    rows = F.array(
        *[
            F.struct(
                F.lit(c.check).alias("check"),
                F.lit(c.column).cast("string").alias("column"),
                F.col(f"_v{i}").alias("violations"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


def _violations(checks: Sequence[Check]) -> list[Column]:
    return [c.violations.cast("bigint").alias(f"_v{i}") for i, c in enumerate(checks)]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all ``checks`` in one pass; one result row per check."""
    return _results(df.agg(*_violations(checks)), checks)


def write_checked(df: DataFrame, path: str, checks: Sequence[Check]) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and count violations while its rows pass; returns the results.

    The stored table is not read again.  Checks that need distinct values
    can't be counted on the way; use :func:`run_checks` for those.
    """
    seen = Observation()
    write_table(df.observe(seen, *_violations(checks)), path)
    schema = ", ".join(f"_v{i} bigint" for i in range(len(checks)))
    found = seen.get
    return _results(df.sparkSession.createDataFrame([tuple(found[f"_v{i}"] for i in range(len(checks)))], schema), checks)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return run_checks(df, [not_null(c) for c in columns])


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return run_checks(df, [unique(c) for c in columns])


def check_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return run_checks(df, [positive(c) for c in columns])


def check_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return run_checks(df, [non_negative(c) for c in columns])


def check_accepted_values(df: DataFrame, allowed: dict[str, Iterable]) -> DataFrame:
    return run_checks(df, [accepted_values(c, v) for c, v in allowed.items()])


def check_scalars(df: DataFrame, expected: Mapping[str, tuple[Column, int | None]]) -> DataFrame:
    """Compare aggregates with their expected values in one pass; NULL equals only NULL."""
    actual = df.agg(*[value.cast("bigint").alias(name) for name, (value, _) in expected.items()])
    rows = [
        F.struct(F.lit(name).alias("check"), F.col(name).alias("actual"), F.lit(wanted).cast("bigint").alias("expected"))
        for name, (_, wanted) in expected.items()
    ]
    return actual.select(F.inline(F.array(*rows))).withColumn("passed", F.col("actual").eqNullSafe(F.col("expected")))


def check_scalar(df: DataFrame, name: str, actual: Column, expected: int | None) -> DataFrame:
    """Compare one aggregate with an expected value."""
    return check_scalars(df, {name: (actual, expected)})


def check_no_rows(violating: DataFrame, name: str) -> DataFrame:
    """A test that passes when ``violating`` has no rows."""
    return violating.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("test"), "violations", (F.col("violations") == 0).alias("passed")
    )


def check_freshness(df: DataFrame, ts_col: str, as_of, max_age_hours: float) -> DataFrame:
    """Age in hours of the newest non-NULL time relative to ``as_of``.

    Passes when the age is at most ``max_age_hours``; an empty table gives
    NULLs and fails.  Future-dated rows give a negative age.
    """
    ref = ntz_literal(as_of)
    return df.agg(F.max(ts_col).alias("newest_pickup")).select(
        "newest_pickup",
        (duration_seconds(F.col("newest_pickup"), ref) / F.lit(3600.0)).alias("age_hours"),
    ).withColumn("passed", F.coalesce(F.col("age_hours") <= F.lit(float(max_age_hours)), F.lit(False)))


class EmptyBatchError(RuntimeError):
    """Raised when a load has no rows to write."""


def require_non_empty(batch: DataFrame, what: str = "batch") -> DataFrame:
    """Fail before any write when ``batch`` has no rows (reads at most one row)."""
    if batch.isEmpty():
        raise EmptyBatchError(f"{what} has no rows")
    return batch


class CheckFailed(RuntimeError):
    """Raised when declared checks report violations."""


def raise_on_failures(results: DataFrame) -> DataFrame:
    """Raise :class:`CheckFailed` if any result row did not pass."""
    failed = results.where(~F.col("passed")).limit(20).collect()
    if failed:
        raise CheckFailed("; ".join(f"{r['check']}({r['column']}): {r['violations']}" for r in failed))
    return results
