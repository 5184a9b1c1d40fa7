"""Names and printed lines of the message feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions._cols import as_col, floor_div

# The layout of java.util.Date.toString, e.g. "Mon Mar 02 08:00:12 UTC 2026".
DATE_TEXT_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"
MICROS_PER_DAY = 86_400_000_000


def stored_name(value: Column | str) -> Column:
    """The name a changelog record stores: its value, or '' for a null value."""
    return F.coalesce(as_col(value), F.lit(""))


def fallback_name(name: Column | str, key: Column | str) -> Column:
    """The name when one is known, else '? ' and the key ('? null' for null)."""
    return F.coalesce(as_col(name),
                      F.concat(F.lit("? "), F.coalesce(as_col(key), F.lit("null"))))


def utc_date_text(ts: Column | str) -> Column:
    """A timestamp written as ``EEE MMM dd HH:mm:ss zzz yyyy`` in UTC.

    English day and month names, milliseconds dropped. The UTC calendar date
    comes from the epoch day (a DATE prints the same in every time zone) and
    the clock time from the seconds of that day, so the text never depends
    on the session time zone.
    """
    micros = F.unix_micros(as_col(ts))
    day = floor_div(micros, MICROS_PER_DAY)
    seconds = F.call_function("div", micros - day * F.lit(MICROS_PER_DAY), F.lit(1_000_000))
    date = F.date_from_unix_date(day.cast("int"))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.call_function("div", seconds, F.lit(3600))),
                        two(F.call_function("div", F.pmod(seconds, F.lit(3600)), F.lit(60))),
                        two(F.pmod(seconds, F.lit(60))))
    return F.concat(F.date_format(date, "EEE MMM dd"), F.lit(" "), clock, F.lit(" UTC "),
                    F.date_format(date, "yyyy"))


def feed_line(date: Column | str, name: Column | str, msg: Column | str) -> Column:
    """``[date] name: msg`` with a null message written as ``null``."""
    return F.concat(F.lit("["), utc_date_text(date), F.lit("] "), as_col(name),
                    F.lit(": "), F.coalesce(as_col(msg), F.lit("null")))
