"""Row filters, projections and provenance tags."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.time import ntz_literal


def filter_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every column is ``>= 0``; a NULL in any of them drops the row."""
    cond = None
    for c in columns:
        term = F.coalesce(F.col(c) >= 0, F.lit(False))
        cond = term if cond is None else cond & term
    return df.where(cond)


def filter_time_window(df: DataFrame, ts_col: str, start, end, month_partition: str | None = None) -> DataFrame:
    """Keep ``start <= ts < end`` (half-open); NULL times go.

    On a table stored by month, name its month partition column: the same
    window is then also stated on it, so whole months outside the window
    are pruned before any file is opened.
    """
    kept = df.where((F.col(ts_col) >= ntz_literal(start)) & (F.col(ts_col) < ntz_literal(end)))
    if month_partition:
        first = F.trunc(F.to_date(ntz_literal(start)), "month")
        kept = kept.where((F.col(month_partition) >= first) & (F.col(month_partition) < F.to_date(ntz_literal(end))))
    return kept


def select_where(df: DataFrame, columns: Sequence[str | Column], column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly, projected to ``columns``."""
    return df.where(F.col(column) == F.lit(value)).select(*columns)


def tag_source(df: DataFrame, **tags) -> DataFrame:
    """Add constant provenance columns such as ``taxi_type='yellow'``."""
    return df.withColumns({k: F.lit(v) for k, v in tags.items()})


def source_month(source_file: Column) -> Column:
    """First day of the month named in a monthly file name (``..._2019-03.parquet``)."""
    ym = F.regexp_extract(source_file, r"(\d{4}-\d{2})(?:\.[A-Za-z.]+)?$", 1)
    return F.to_date(F.concat(F.nullif(ym, F.lit("")), F.lit("-01")))


_MONTH_IN_NAME = re.compile(r"(\d{4})-(\d{2})(?:\.[A-Za-z.]+)?$")


def month_of_file(name: str | None) -> dt.date | None:
    """Month named in a monthly file name, or None."""
    m = _MONTH_IN_NAME.search(name or "")
    return dt.date(int(m.group(1)), int(m.group(2)), 1) if m else None


def where_files(df: DataFrame, service: str, periods: Sequence[str], col: str = "source_file") -> DataFrame:
    """Rows of a service's monthly files of the given years or months (``'2019'``, ``'2020-03'``).

    Files are named ``<service>_tripdata_<yyyy-MM>...``.  The beginnings of
    the names are pushed into the Parquet scan, which skips the row groups of
    other files; nothing is read before the query itself.
    """
    matches = [F.col(col).startswith(f"{service}_tripdata_{period}") for period in periods]
    return df.where(reduce(lambda a, b: a | b, matches, F.lit(False)))
