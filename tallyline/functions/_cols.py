"""Small shared helpers for column arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def floor_div(numerator: Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT column by a positive constant."""
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    d = F.lit(divisor).cast("bigint")
    return F.call_function("div", numerator - F.pmod(numerator, d), d)
