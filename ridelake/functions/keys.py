"""Row keys derived from trip columns.

Trips carry no natural id, so each pipeline derives one.  The three
keys differ on purpose (columns, separator, NULL handling) and must not
be merged: each one identifies rows for a different deduplication rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.text import decimal_point_text, timestamp_text, value_text

# Placeholder written for NULL parts of the warehouse surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

def _typed(df: DataFrame, name: str) -> tuple[Column, object]:
    return F.col(name), df.schema[name].dataType


def row_fingerprint(df: DataFrame, columns: Sequence[str], sep: str = "") -> Column:
    """MD5 over the plain text of ``columns`` joined by ``sep``.

    NULL counts as empty text, integers print in decimal, doubles in
    plain notation without a trailing ``.0`` and times as
    ``yyyy-MM-dd HH:mm:ss``.  With the default empty separator different
    rows can collide (``1|23`` and ``12|3``); pass a separator to avoid it.
    """
    parts = [F.coalesce(value_text(*_typed(df, c)), F.lit("")) for c in columns]
    return F.md5(F.concat_ws(sep, *parts))


def packed(key: Column) -> Column:
    """A key's hexadecimal text as bytes: half as long, for rows that are sorted or shuffled."""
    return F.unhex(key)


def unpacked(key: Column) -> Column:
    """The text of a :func:`packed` key."""
    return F.lower(F.hex(key))


def surrogate_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """MD5 of the columns' text joined by ``-``, NULL written as a placeholder."""
    parts = [F.coalesce(value_text(*_typed(df, c)), F.lit(SURROGATE_NULL)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def trip_hash(
    pickup: Column,
    dropoff: Column,
    pu_location: Column,
    do_location: Column,
    vendor: Column,
    fare: Column,
    taxi_type: Column,
) -> Column:
    """MD5 of the clean-trip identity joined by ``|``.

    A NULL vendor or fare becomes -1; other NULL parts are skipped.  The
    fare prints as a double with a decimal point (``12.0``).
    """
    return F.md5(
        F.concat_ws(
            "|",
            timestamp_text(pickup),
            timestamp_text(dropoff),
            pu_location.cast("string"),
            do_location.cast("string"),
            F.coalesce(vendor.cast("bigint"), F.lit(-1)).cast("string"),
            decimal_point_text(F.coalesce(fare.cast("double"), F.lit(-1.0))),
            taxi_type,
        )
    )
