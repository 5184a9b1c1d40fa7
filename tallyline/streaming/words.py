"""Live word totals over sliding windows of the words topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import space_word_count
from tallyline.sources.batch_table import BATCH_COL, BatchTable
from tallyline.streaming.offsets import first_deliveries

TOTALS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, words BIGINT"
LATE_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, partition INT, offset BIGINT, "
               "timestamp TIMESTAMP, words BIGINT")


def seconds(duration: str) -> float:
    """Seconds in a duration such as ``"20 seconds"`` or ``"1 minute"``."""
    amount, unit = duration.split()
    return float(amount) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]


def _counted(records: DataFrame, time_col: str, *others: str) -> DataFrame:
    """Each record that isn't null, as its id, its time in microseconds and its words."""
    return records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.unix_micros(time_col).alias("time_us"),
        space_word_count("value").cast("bigint").alias("words"), *others)


def _windows(length: str, slide: str, first_start_us: int = 0) -> Column:
    """The sliding windows that a record's ``time_us`` lies in."""
    offset_us = first_start_us % round(seconds(slide) * 1_000_000)
    return F.window(F.timestamp_micros("time_us"), length, slide, f"{offset_us} microseconds")


def sliding_word_totals(records: DataFrame, length: str = "20 seconds",
                        slide: str = "5 seconds", time_col: str = "timestamp",
                        dedupe: bool = True, first_start_us: int = 0) -> DataFrame:
    """Words per sliding window of a record stream, updated as records arrive.

    Records with a null value are ignored and a redelivered record (same
    topic, partition and offset) counts once. No record is ever too late and
    every window stays open. Run in ``update`` mode for a live display.
    ``dedupe=False`` suits sources that never redeliver, such as a Kafka
    subscription; state then holds one row per window, otherwise also the ranges of
    offsets seen. Windows are aligned to the epoch, or such that one starts at
    ``first_start_us`` (microseconds).
    """
    counted = _counted(records, time_col)
    if dedupe:
        counted = first_deliveries(counted)
    return (counted.groupBy(_windows(length, slide, first_start_us).alias("w"))
            .agg(F.sum("words").alias("words"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "words"))


def words_with_watermark(records: DataFrame, delay: str) -> DataFrame:
    """Each record once, with its words and the watermark of the micro-batch that it came in.

    The watermark trails the newest record time of all earlier micro-batches by ``delay``.
    """
    timed = records.withWatermark("timestamp", delay)
    return first_deliveries(_counted(timed, "timestamp", "timestamp"))


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy("window_start", "window_end").agg(
        F.sum("words").alias("words"), F.max(BATCH_COL).alias(BATCH_COL))


def late_words_writer(root: str, length: str, slide: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for :func:`words_with_watermark` that sets late records aside.

    A record is too late for a window that ended at or before the watermark. ``root/late``
    gets a row for each record and window that dropped it, ``root/kept`` what each micro-batch
    adds to the windows' totals.
    """
    tables: dict[str, BatchTable] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        if not tables:
            tables["late"] = BatchTable(batch.sparkSession, f"{root}/late")
            tables["kept"] = BatchTable(batch.sparkSession, f"{root}/kept", combine=_summed)
        batch = batch.persist()
        try:
            windows = batch.select("*", _windows(length, slide).alias("w")).select(
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "partition", "offset", F.timestamp_micros("time_us").alias("timestamp"), "words",
                (F.unix_millis("w.end") <= F.col("watermark_ms")).alias("late"))
            tables["late"].add(windows.where("late").drop("late"), batch_id)
            tables["kept"].add(windows.where("NOT late").groupBy("window_start", "window_end")
                               .agg(F.sum("words").alias("words")), batch_id)
        finally:
            batch.unpersist()
    return write


def kept_and_dropped(spark: SparkSession, root: str) -> DataFrame:
    """What :func:`late_words_writer` wrote: the totals that remain, and the dropped records.

    Each window with records in time has a row with its ``words``. Each record that a
    window dropped has one with ``dropped`` true, its ``partition, offset, timestamp``
    and the words that the window lacks.
    """
    kept = _summed(BatchTable(spark, f"{root}/kept").read(TOTALS_SCHEMA)).drop(BATCH_COL)
    late = BatchTable(spark, f"{root}/late").read(LATE_SCHEMA).drop(BATCH_COL)
    return (kept.withColumn("dropped", F.lit(False))
            .unionByName(late.withColumn("dropped", F.lit(True)), allowMissingColumns=True)
            .select("window_start", "window_end", "words", "dropped", "partition", "offset",
                    "timestamp"))


def arrival_time_records(records: DataFrame) -> DataFrame:
    """Stamp each record with the time its micro-batch is processed.

    Windows over this column count records by when the job saw them, as a
    job on processing-time batches does; a backlog read at start-up falls
    into the first windows together.
    """
    return records.withColumn("arrival", F.current_timestamp())
