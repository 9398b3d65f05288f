"""Rounding that agrees with Python's ``round(x, n)`` on doubles.

Python rounds the exact binary value of a double, with exact halves going to
the even digit.  Spark's ``round`` (half up) and ``bround`` (half even on the
shortest decimal form) both disagree with it on thousands of ordinary hour
values.  ``format_number`` with a ``0.00`` pattern formats the exact binary
value with half-even rounding, so casting its text back gives Python's result.
It is a plain JVM expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(col: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals the way Python's ``round`` does."""
    c = F.col(col) if isinstance(col, str) else col
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", c.cast("double"), F.lit(pattern)).cast("double")


def r2(col: Column | str) -> Column:
    """Round to two decimals (hours, percentages, money-like figures)."""
    return round_exact(col, 2)


def r4(col: Column | str) -> Column:
    """Round to four decimals (error metrics, importances)."""
    return round_exact(col, 4)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded to two decimals, or 0 when ``whole`` is 0."""
    return F.coalesce(r2(F.try_divide(part.cast("double"), whole.cast("double")) * 100.0), F.lit(0.0))


def zero_as_null(col: Column) -> Column:
    """Report an exact zero as null; the summary reports show no zero averages."""
    return F.when(col != 0.0, col)
