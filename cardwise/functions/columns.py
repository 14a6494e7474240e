"""Reusable column expressions.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a value is NULL or NaN (NaN is not NULL in Spark)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def nan_as_null(c: str | Column) -> Column:
    """The value with NaN turned into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def number_text(text: Column) -> Column:
    """The double that decimal text denotes; nan, inf and infinity in any case are read
    too, all other text (``1d``, ``0x1p3``) gives NULL."""
    decimal = r"(?i)^\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"
    return F.when(text.rlike(decimal), F.trim(text).try_cast("double"))


def portable_hash(salt: str, key: str | Column) -> Column:
    """First eight hex digits of md5('<salt>:<key>') as a bigint in [0, 2^32).

    The same value comes out of any engine that has md5, so a split made here
    can be reproduced elsewhere row for row.
    """
    text = F.concat(F.lit(f"{salt}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def sigmoid(z: str | Column) -> Column:
    """The logistic function 1 / (1 + e^-z)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """num / den as a double, ``default`` when the denominator is 0 or NULL."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))
