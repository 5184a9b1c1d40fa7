"""Word counts over sliding time windows of topic records.

A window is ``[k * slide, k * slide + length)`` since the epoch, on the
record timestamp, for every integer ``k``. Instead of copying every record
into each of its ``length / slide`` windows, records are first summed into
panes of ``gcd(length, slide)``: the pane totals are a small table (one row
per pane of time), and only those rows are expanded to windows. A burst of
records therefore costs one partial aggregate, not a fan-out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import floor_div, space_tokens, space_word_count
from tallyline.sources.tables import RECORD_ID, distinct_records

MICROS = 1_000_000
HOUR_US = 3600 * MICROS


def _micros(seconds: float) -> int:
    us = int(round(seconds * MICROS))
    if us <= 0:
        raise ValueError("window length and slide must be positive")
    return us


def counted_records(records: DataFrame) -> DataFrame:
    """Distinct records with a value, and the number of words in each."""
    words = (records.where(F.col("value").isNotNull())
                    .select(*RECORD_ID, "timestamp", space_word_count("value").alias("words")))
    return distinct_records(words)


def record_word_counts(records: DataFrame) -> DataFrame:
    """``partition, offset, words`` for each distinct record; null value gives null.

    Words are counted before copies are dropped, so the shuffle carries ids
    and counts rather than the text.
    """
    counted = records.select(*RECORD_ID, space_word_count("value").alias("words"))
    return distinct_records(counted).select("partition", "offset", "words")


def _window_range(pane: Column, pane_us: int, length_us: int, slide_us: int) -> Column:
    """Indexes ``k`` of all windows that contain the pane starting at ``pane * pane_us``."""
    start = pane * F.lit(pane_us).cast("bigint")
    first = floor_div(start - F.lit(length_us).cast("bigint"), slide_us) + 1
    last = floor_div(start, slide_us)
    return F.sequence(first, last)


def window_sums(events: DataFrame, value_col: str, length_s: float = 20, slide_s: float = 5,
                time_col: str = "timestamp") -> DataFrame:
    """Sum ``value_col`` per sliding window: ``window_start, window_end, words``.

    Works on tables and, in ``update``/``complete`` mode, on streams.
    """
    length_us, slide_us = _micros(length_s), _micros(slide_s)
    pane_us = math.gcd(length_us, slide_us)
    panes = (events.select(floor_div(F.unix_micros(F.col(time_col)), pane_us).alias("pane"),
                           F.col(value_col).alias("v"))
                   .groupBy("pane").agg(F.sum("v").alias("v")))
    windows = panes.select(F.explode(_window_range(F.col("pane"), pane_us, length_us, slide_us))
                           .alias("k"), "v")
    return (windows.groupBy("k").agg(F.sum("v").cast("bigint").alias("words"))
                   .select(F.timestamp_micros(F.col("k") * slide_us).alias("window_start"),
                           F.timestamp_micros(F.col("k") * slide_us + length_us).alias("window_end"),
                           "words"))


def word_window_totals(records: DataFrame, length_s: float = 20, slide_s: float = 5) -> DataFrame:
    """Total words per sliding window over distinct records with a value."""
    return window_sums(counted_records(records), "words", length_s, slide_s)


def window_token_lists(records: DataFrame, length_s: float = 20, slide_s: float = 5) -> DataFrame:
    """All tokens per sliding window, in ``(timestamp, partition, offset)`` order.

    The result row of a window holds every token of that window by design.
    Records are ordered once inside their pane (dropping copies there);
    whole pane lists are then joined per window in pane order.
    """
    length_us, slide_us = _micros(length_s), _micros(slide_s)
    pane_us = math.gcd(length_us, slide_us)
    recs = records.where(F.col("value").isNotNull())
    # Copies of a record are equal structs in the same pane, so collecting a set
    # per pane drops them without a shuffle of their own.
    per_pane = (recs.select(floor_div(F.unix_micros("timestamp"), pane_us).alias("pane"),
                            F.struct(F.unix_micros("timestamp").alias("t"), "partition", "offset",
                                     "topic", space_tokens("value").alias("tokens")).alias("r"))
                    .groupBy("pane")
                    .agg(F.flatten(F.transform(F.array_sort(F.collect_set("r")),
                                               lambda r: r["tokens"])).alias("tokens")))
    windows = per_pane.select(
        F.explode(_window_range(F.col("pane"), pane_us, length_us, slide_us)).alias("k"),
        F.struct("pane", "tokens").alias("p"))
    return (windows.groupBy("k")
                   .agg(F.flatten(F.transform(F.array_sort(F.collect_list("p")),
                                              lambda p: p["tokens"])).alias("tokens"))
                   .select(F.timestamp_micros(F.col("k") * slide_us).alias("window_start"),
                           F.timestamp_micros(F.col("k") * slide_us + length_us).alias("window_end"),
                           "tokens"))


def trending_words(records: DataFrame, top: int = 10) -> DataFrame:
    """Per hour, the ``top`` words whose use grew most over the hour before.

    ``hour_start, position, word, uses, uses_before``, words in lower case. Each
    hour's counts are also the next one's ``uses_before``, so both meet in one
    aggregate, and only each task's best words go on to the ranking.
    """
    hour = floor_div(F.unix_micros("timestamp"), HOUR_US).alias("hour")
    used = (distinct_records(records.where("value IS NOT NULL"))
            .select(hour, F.explode(F.split(F.lower("value"), " ")).alias("word"))
            .where("word <> ''").groupBy("hour", "word").agg(F.count("*").alias("n")))
    none = F.lit(0).cast("bigint")
    this_hour = F.struct("hour", "word", F.col("n").alias("uses"), none.alias("before"))
    next_hour = F.struct((F.col("hour") + 1).alias("hour"), "word", none.alias("uses"),
                         F.col("n").alias("before"))
    both = (used.select(F.explode(F.array(this_hour, next_hour)).alias("w"))
            .groupBy("w.hour", "w.word").agg(F.sum("w.uses").alias("uses"),
                                             F.sum("w.before").alias("uses_before")))
    best = Window.partitionBy("hour").orderBy(F.desc(F.col("uses") - F.col("uses_before")), "word")
    return (both.where("uses > uses_before").withColumn("position", F.row_number().over(best))
            .where(F.col("position") <= top)
            .select(F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour_start"), "position",
                    "word", "uses", "uses_before"))
