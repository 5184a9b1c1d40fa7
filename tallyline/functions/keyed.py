"""Splitting ``key:value`` lines as a console producer with key parsing does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions._cols import as_col


def has_separator(col: Column | str, sep: str = ":") -> Column:
    """True when the line holds the separator (null for a null line)."""
    return F.instr(as_col(col), sep) > 0


def key_before_separator(col: Column | str, sep: str = ":") -> Column:
    """Text before the first separator, untrimmed; null when there is none."""
    v = as_col(col)
    return F.when(has_separator(v, sep), F.substring_index(v, sep, 1))


def value_after_separator(col: Column | str, sep: str = ":") -> Column:
    """Text after the first separator, untrimmed; null when there is none.

    Later separators, spaces and carriage returns stay in the value, so the
    key, the separator and the value rebuild the line exactly.
    """
    v = as_col(col)
    start = F.instr(v, sep) + len(sep)
    return F.when(has_separator(v, sep), v.substr(start, F.length(v)))
