"""Code-to-label mappings and derived codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor ids and their names, as published by the trip record provider.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "VeriFone Inc.",
    4: "Unknown vendor",
}


def vendor_name(vendor_id: Column) -> Column:
    """Name of a vendor id; ids without a name give NULL."""
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = (F.when if expr is None else expr.when)(vendor_id == code, F.lit(name))
    return expr


def base_id(base_num: Column) -> Column:
    """Short code of a dispatching base number such as ``B02884``.

    ``n`` is the integer after the first character (blanks around it
    ignored).  The code is ``s/`` when 7 divides ``n``, else ``a/`` when 3
    does, else ``e/``, followed by ``n`` in lower-case hex with at least
    three digits: ``B02884`` gives ``s/b44``.  A NULL or non-numeric base
    gives NULL.
    """
    digits = F.trim(base_num.substr(F.lit(2), F.length(base_num)))
    n = F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))
    prefix = (
        F.when(n % 7 == 0, F.lit("s/"))
        .when(n % 3 == 0, F.lit("a/"))
        .otherwise(F.lit("e/"))
    )
    return F.when(n.isNotNull(), F.format_string("%s%03x", prefix, n))
