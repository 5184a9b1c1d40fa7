"""Data-quality reports on landed topics and registers.

These answer "how dirty is today's feed?" before anyone trusts the figures
computed from it: how many records were redelivered or retried, how far out
of order they arrived, and how many register lines were blank, short or
unreadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import (delimited_field, floor_div, has_visible_char, java_double,
                                 strip_nul, trim_control)
from tallyline.sources.tables import RECORD_ID

DEFAULT_OFFSET_RANGE = 10_000


def late_records(records: DataFrame, offset_range: int = DEFAULT_OFFSET_RANGE) -> DataFrame:
    """Distinct records with ``lateness_us``, how much older than the newest earlier
    arrival, and ``landed``, how many copies of the record were landed.

    Arrival order is offset order within a topic partition. A record is late
    by ``max(timestamp of lower offsets) - timestamp`` when that is positive
    (else 0). The running maximum is computed in two levels over offset
    ranges of ``offset_range``, so one busy partition is spread over many
    tasks: first the maximum per range and a running maximum over the small
    grid of ranges, then the running maximum inside each range, seeded with
    the carry-in of all earlier ranges. The frame covers strictly lower
    offsets, so copies of a record get the same result and are counted and
    dropped inside the window's partitions, without a shuffle of their own.
    """
    part = ["topic", "partition"]
    rows = (records.select(*RECORD_ID, "key", "value", "timestamp")
                   .withColumn("t", F.unix_micros("timestamp"))
                   .withColumn("r", floor_div(F.col("offset"), offset_range)))
    per_range = rows.groupBy(*part, "r").agg(F.max("t").alias("range_max"))
    earlier = (Window.partitionBy(*part).orderBy("r")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_range.select(*part, "r", F.max("range_max").over(earlier).alias("carry"))
    within = (Window.partitionBy(*part, "r").orderBy("offset")
              .rangeBetween(Window.unboundedPreceding, -1))
    seeded = rows.join(carry, [*part, "r"], "left")
    newest_before = F.greatest(F.max("t").over(within), F.col("carry"))
    cols = [*RECORD_ID, "key", "value", "timestamp", "r", "lateness_us"]
    return (seeded.select(*RECORD_ID, "key", "value", "timestamp", "r",
                          F.greatest(F.lit(0), newest_before - F.col("t"))
                           .cast("bigint").alias("lateness_us"))
                  .groupBy(*cols).agg(F.count(F.lit(1)).alias("landed"))
                  .drop("r"))


def topic_partition_health(records: DataFrame, late_after_s: float = 0.0,
                           offset_range: int = DEFAULT_OFFSET_RANGE) -> DataFrame:
    """Per topic partition: volume, copies, retries, offset gaps and late arrivals.

    ``rows`` (as landed), ``records`` (distinct), ``copies`` (redelivered
    rows), ``first_offset``, ``last_offset``, ``offset_gaps`` (offsets in the
    span with no record), ``retries`` (records repeating an earlier record's
    key, value and timestamp under a new offset), ``late_records`` (arrived
    more than ``late_after_s`` after a newer record) and ``max_lateness_s``.
    """
    part = ["topic", "partition"]
    late = late_records(records, offset_range)
    threshold_us = int(round(late_after_s * 1_000_000))
    # One pass over the distinct records; a retry repeats key, value and time, so the
    # retries are the records minus the distinct (key, value, timestamp) sends.
    per_part = late.groupBy(*part).agg(
        F.sum("landed").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("key", "value", "timestamp")).alias("sends"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("lateness_us") > threshold_us).alias("late_records"),
        (F.max("lateness_us") / 1_000_000).alias("max_lateness_s"))
    return (per_part
            .select(*part, "rows", "records", (F.col("rows") - F.col("records")).alias("copies"),
                    "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
                    .alias("offset_gaps"),
                    (F.col("records") - F.col("sends")).cast("bigint").alias("retries"),
                    "late_records", "max_lateness_s"))


def register_line_quality(raw: DataFrame, index: int = 21) -> DataFrame:
    """Per register file: how its lines split into blank, short, parsed and unparsed.

    ``lines``, ``blank``, ``with_nul`` (lines carrying NUL characters),
    ``short`` (non-blank, too few fields for field ``index``), ``parsed``
    (field ``index`` is a number), ``unparsed_empty`` (the field is empty or
    white space), ``unparsed_text`` (anything else, headers included) and
    ``repeated`` (non-blank lines whose text occurs earlier in the file).
    """
    line = strip_nul(F.col("value"))
    rows = raw.select("file_name", line.alias("line"),
                      F.col("value").contains("\u0000").alias("nul"))
    field = delimited_field(F.col("line"), index)
    x = java_double(field)
    visible = has_visible_char(F.col("line"))
    # Every category is a function of the cleaned line, so one aggregate per
    # (file, line) carries them all: one scan, and repeated lines collapse
    # map-side before the shuffle.
    kind = (F.when(~visible, F.lit("blank"))
             .when(field.isNull(), F.lit("short"))
             .when(x.isNotNull(), F.lit("parsed"))
             .when(trim_control(field) == "", F.lit("unparsed_empty"))
             .otherwise(F.lit("unparsed_text")))
    per_line = (rows.groupBy("file_name", "line", kind.alias("kind"))
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if("nul").alias("n_nul")))
    n = F.col("n")

    def of(k: str):
        return F.sum(F.when(F.col("kind") == k, n).otherwise(0)).cast("bigint").alias(k)

    return (per_line.groupBy("file_name")
            .agg(F.sum(n).cast("bigint").alias("lines"), of("blank"),
                 F.sum("n_nul").cast("bigint").alias("with_nul"), of("short"), of("parsed"),
                 of("unparsed_empty"), of("unparsed_text"),
                 F.sum(F.when(F.col("kind") != "blank", n - 1).otherwise(0))
                  .cast("bigint").alias("repeated"))
            .select("file_name", "lines", "blank", "with_nul", "short", "parsed",
                    "unparsed_empty", "unparsed_text", "repeated"))
