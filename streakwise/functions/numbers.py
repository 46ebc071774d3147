"""Tolerant numeric conversions for dirty input.

External data arrives as text (CSV fields, JSON values). Every conversion is a
``try_`` form, so a bad field becomes null instead of failing the job under
ANSI mode, and NaN is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN by null in a floating-point column."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def _try_double(c: Column) -> Column:
    # A cast alone would also take forms such as "2d", "3f" and "Infinity".
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def text_to_double(c: Column | str) -> Column:
    """A decimal number or its text as a double; NaN and anything else as null."""
    return _try_double(_col(c))


def text_to_int(c: Column | str) -> Column:
    """A whole number (``1``, ``1.0``, ``"2"``) as a 32-bit int, else null.

    Values go through DOUBLE, which is exact for every 32-bit integer; a
    fraction, NaN, an infinity or an out-of-range value gives null.
    """
    d = _try_double(_col(c))
    return F.when((d % 1) == 0, d.try_cast("int"))
