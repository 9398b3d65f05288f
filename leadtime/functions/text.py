"""Text rules: email shape, timestamp text and decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One '@' between non-empty parts, no white space, and a dot inside the domain.
# (?U): white space of any script; \z: a line break at the end counts too.
EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


def email_ok(col: Column | str) -> Column:
    """True when the address has the accepted shape; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(EMAIL_PATTERN)


def timestamp_text(col: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS', with '.ffffff' only when microseconds are not zero.

    This is how Python prints a ``datetime``.  A cast leaves a time without
    zone as it is, whatever the session's zone.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def seconds_text(col: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS', fractions dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, 19)


def shortest_decimal(col: Column | str, decimals: int = 2) -> Column:
    """A value already rounded to ``decimals`` places as the shortest decimal
    text that reads back as the same double, with at least one decimal:
    4320.01, 4500.0, 142.75 (what Python's ``repr`` prints for such values).

    The nearest double to a number with at most ``decimals`` places prints
    back with at most that many places, so fixed-point text with trailing
    zeros removed is exactly the shortest form.
    """
    c = F.col(col) if isinstance(col, str) else col
    fixed = F.call_function("format_number", c.cast("double"), F.lit("0." + "0" * decimals))
    return F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", ".0")
