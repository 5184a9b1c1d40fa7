"""Column expressions for raw text lines and delimited fields.

Every function takes and returns a ``Column`` and stays inside Spark's
built-in expressions, so it runs in whole-stage code generation on both
tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions._cols import as_col

NUL = "\u0000"

# Every character from U+0000 to U+0020: what Java's String.trim removes and
# what counts as blank in a register line.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Java's Double.parseDouble grammar after trimming (sign, decimal digits with
# optional point and exponent, hexadecimal floats with a binary exponent, an
# optional d/D/f/F suffix, or exactly NaN or Infinity).
JAVA_DOUBLE_PATTERN = (
    r"\A[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)


def strip_nul(col: Column | str) -> Column:
    """Remove every NUL (U+0000) character and change nothing else."""
    return F.replace(as_col(col), F.lit(NUL), F.lit(""))


def has_visible_char(col: Column | str) -> Column:
    """True when the text holds a character above U+0020.

    Empty text and text made only of spaces, tabs, NULs and other control
    characters is blank; a no-break space (U+00A0) is not. Null stays null.
    """
    return as_col(col).rlike(r"[^\x00-\x20]")


def trim_control(col: Column | str) -> Column:
    """Trim characters up to U+0020 from both ends (Java ``String.trim``)."""
    return F.btrim(as_col(col), F.lit(CONTROL_AND_SPACE))


def _quote_regex(sep: str) -> str:
    if r"\E" in sep:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return r"\Q" + sep + r"\E"


def split_fields(col: Column | str, sep: str = "\t", limit: int = -1) -> Column:
    """Split at every occurrence of ``sep`` with no quoting.

    Empty pieces are kept, trailing ones included; text without ``sep`` is
    one piece. A positive ``limit`` stops after ``limit - 1`` splits.
    """
    return F.split(as_col(col), _quote_regex(sep), limit)


def delimited_field(col: Column | str, index: int, sep: str = "\t") -> Column:
    """The zero-based ``index``-th piece of the text split at ``sep``.

    Null when the text has fewer than ``index + 1`` pieces. The split stops
    right after the wanted piece, so long lines are not cut up in full.
    """
    if index < 0:
        raise ValueError("field index must be zero or more")
    return F.get(split_fields(col, sep, index + 2), index)


def java_double(col: Column | str) -> Column:
    """Parse text as a double by Java's ``Double.parseDouble`` rules.

    Characters up to U+0020 are trimmed from both ends; the rest must be a
    whole decimal or hexadecimal float (``12``, `` 120.5 ``, ``1.2e2``,
    ``+1``, ``12d``, ``0x1p3``, ``NaN``, ``Infinity``). Anything else gives
    null instead of failing the job: empty text, ``n/a``, ``-``, ``1,5``,
    ``1 234`` and the lower-case ``nan`` and ``inf`` that Spark's own cast
    would accept.
    """
    trimmed = trim_control(col)
    return F.when(trimmed.rlike(JAVA_DOUBLE_PATTERN), trimmed.try_cast("double"))
