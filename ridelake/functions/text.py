"""Canonical text forms of values, used inside hash keys.

Keys must not depend on how a particular engine prints numbers, so
doubles are written in plain decimal notation (never ``1.0E7``) and
timestamps as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def _exact_plain(text: Column) -> Column:
    """Plain text of a number written like ``-1.25E-7``, from its own digits and exponent.

    No digit is lost or added, so different doubles have different texts.
    """
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.rtrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), F.lit("0"))
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    filled = F.rpad(digits, F.greatest(F.length(digits), exponent + 1), F.lit("0"))
    behind = filled.substr(exponent + 2, F.length(filled))
    large = F.concat(filled.substr(F.lit(1), exponent + 1), F.when(behind != "", F.concat(F.lit("."), behind)).otherwise(F.lit("")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.concat(sign, F.when(exponent < 0, small).otherwise(large))


def plain_number_text(col: Column) -> Column:
    """Plain decimal text of a double, trailing ``.0`` dropped.

    ``7.0`` gives ``'7'``, ``12.5`` gives ``'12.5'`` and ``1e7`` gives
    ``'10000000'``.  Spark writes a double as its shortest decimal text,
    switching to an exponent only below 1e-3 or from 1e7 on; there the
    point is moved by the exponent.  NaN and infinities keep Spark's text.
    """
    text = col.cast("string")
    return (
        F.when(text.contains("E"), _exact_plain(text))
        .when(text.endswith(".0"), text.substr(F.lit(1), F.length(text) - 2))
        .otherwise(text)
    )


def decimal_point_text(col: Column) -> Column:
    """Plain decimal text of a double that always has a decimal point: ``12.0``."""
    text = col.cast("string")
    exact = _exact_plain(text)
    with_point = F.when(exact.contains("."), exact).otherwise(F.concat(exact, F.lit(".0")))
    return F.when(text.contains("E"), with_point).otherwise(text)


def timestamp_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(col, TIMESTAMP_TEXT)


def value_text(col: Column, data_type: T.DataType, keep_point: bool = False) -> Column:
    """Canonical text of a column of the given type; NULL stays NULL."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(col)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return decimal_point_text(col) if keep_point else plain_number_text(col)
    return col.cast("string")
