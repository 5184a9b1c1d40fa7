"""Labelling messages with their sender's display name.

Messages are distinct ``(partition, offset)`` records of the messages topic;
name updates are keyed records of the names changelog. A message from key
``k`` gets the name stored by ``k``'s update that was current for it, or the
fallback ``'? k'`` (``'? null'`` for a null key) when there was none.

**As-of enrichment.** Time is cut into buckets of ``interval`` (5 s mirrors a
streaming job's micro-batches; 1 microsecond is a plain as-of join on the
timestamp). A message sees every update of its key whose bucket is at or
before its own, and the one with the greatest ``(bucket, offset)`` wins.

The join is a union of both inputs followed by a running "last non-null
update" window, done in two levels so that one very busy sender does not
end up in a single task:

1. Each key's timeline is split into ranges of ``range_s`` seconds. For every
   ``(key, range)`` holding messages, a small window over the grid of
   ``(key, range)`` rows finds the last update of all earlier ranges (the
   *carry-in*). Its size per key is bounded by the number of ranges, not by
   the number of messages.
2. Messages, the updates of their range and the carry-in row are windowed
   per ``(key, range)``; the busiest sender is spread over as many tasks as
   it has ranges. Keyless messages, which never match, are salted over many
   groups so that a flood of them cannot form one hot group either.

Messages are shuffled once in full; the carry-in grid reads only keys and
times, and redelivered copies are dropped inside the window's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import (fallback_name, feed_line, floor_div, space_word_count,
                                 stored_name)
from tallyline.operators.joins import spread_join
from tallyline.operators.names import current_names
from tallyline.sources.tables import distinct_records, keyed_records

MICROS = 1_000_000
MIN_BIGINT = -(2 ** 63)
DEFAULT_INTERVAL_S = 5.0
DEFAULT_RANGE_S = 10.0
DEFAULT_KEYLESS_SPREAD = 256

_UPDATE = "struct<name:string,b:bigint,offset:bigint>"


def messages_of(records: DataFrame) -> DataFrame:
    """Distinct message records: ``partition, offset, key, value, timestamp``.

    A messages topic holds one topic, so ``(partition, offset)`` names a record.
    """
    return distinct_records(records.select("partition", "offset", "key", "value",
                                           "timestamp"))


def _bucket(interval_s: float) -> Column:
    """The number of the interval that a record's timestamp lies in."""
    return floor_div(F.unix_micros("timestamp"), max(1, int(round(interval_s * MICROS))))


def _bucketed(df: DataFrame, interval_us: int, range_buckets: int) -> DataFrame:
    b = floor_div(F.unix_micros("timestamp"), interval_us)
    return df.withColumn("b", b).withColumn("r", floor_div(F.col("b"), range_buckets))


def enrich_as_of(messages: DataFrame, updates: DataFrame,
                 interval_s: float = DEFAULT_INTERVAL_S,
                 range_s: float = DEFAULT_RANGE_S,
                 keyless_spread: int = DEFAULT_KEYLESS_SPREAD) -> DataFrame:
    """Name each message as of its bucket.

    ``messages``: message records ``partition, offset, key, value, timestamp``
    (redelivered copies allowed). ``updates``: changelog records ``key,
    value, offset, timestamp``. Returns one row per message: ``partition,
    offset, uid, msg, name, date, known``.

    The messages are shuffled once, for the level-2 window; the level-1 grid
    reads only their keys and times. Copies of a message land next to each
    other there and are dropped inside the window's partitions. Messages
    without a key can never match, so they are spread over
    ``keyless_spread`` groups per range instead of forming one.
    """
    interval_us = max(1, int(round(interval_s * MICROS)))
    range_buckets = max(1, int(round(range_s * MICROS)) // interval_us)

    m = _bucketed(messages.select("partition", "offset", "key", "value", "timestamp"),
                  interval_us, range_buckets)
    u = _bucketed(keyed_records(updates).select("key", "value", "offset", "timestamp"),
                  interval_us, range_buckets)
    upd = F.struct(stored_name("value").alias("name"), F.col("b"), F.col("offset"))

    # Level 1: per (key, range) with messages, the last update of earlier ranges.
    last_in_range = (u.groupBy("key", "r")
                      .agg(F.max_by(upd, F.struct("b", "offset")).alias("upd")))
    message_ranges = m.where(F.col("key").isNotNull()).select("key", "r").distinct()
    grid = (message_ranges.select("key", "r", F.lit(0).alias("side"),
                                  F.lit(None).cast(_UPDATE).alias("upd"))
            .unionByName(last_in_range.select("key", "r", F.lit(1).alias("side"), "upd")))
    # Messages sort before updates of the same range, so the frame holds earlier ranges only.
    before = (Window.partitionBy("key").orderBy("r", "side")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (grid.select("key", "r", "side",
                         F.last("upd", ignorenulls=True).over(before).alias("upd"))
                 .where((F.col("side") == 0) & F.col("upd").isNotNull())
                 .drop("side"))

    # Level 2: messages, same-range updates and the carry-in, windowed per (key, range).
    none_payload = [F.lit(None).cast("int").alias("partition"),
                    F.lit(None).cast("string").alias("value"),
                    F.lit(None).cast("timestamp").alias("timestamp")]
    spread = F.when(F.col("key").isNull(),
                    F.pmod(F.xxhash64("partition", "offset"), F.lit(keyless_spread))
                    ).otherwise(F.lit(0)).cast("int")
    rows = (m.select("key", "r", spread.alias("salt"), "b", F.lit(2).alias("side"), "offset",
                     "partition", "value", "timestamp",
                     F.lit(None).cast(_UPDATE).alias("upd"))
            .unionByName(u.select("key", "r", F.lit(0).alias("salt"), "b",
                                  F.lit(1).alias("side"), "offset", *none_payload,
                                  upd.alias("upd")))
            .unionByName(carry.select("key", "r", F.lit(0).alias("salt"),
                                      F.lit(MIN_BIGINT).alias("b"), F.lit(0).alias("side"),
                                      F.lit(MIN_BIGINT).alias("offset"), *none_payload, "upd")))
    running = (Window.partitionBy("key", "r", "salt").orderBy("b", "side", "offset")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    named = (rows.select("key", "r", "salt", "side", "offset", "partition", "value",
                         "timestamp", F.last("upd", ignorenulls=True).over(running).alias("found"))
                 .where(F.col("side") == 2)
                 .drop("side")
                 # Copies are equal rows in one window partition: no new shuffle.
                 .distinct())
    return named.select(
        "partition", "offset", F.col("key").alias("uid"), F.col("value").alias("msg"),
        fallback_name(F.col("found.name"), F.col("key")).alias("name"),
        F.col("timestamp").alias("date"), F.col("found").isNotNull().alias("known"))


def history_enrich(message_records: DataFrame, name_records: DataFrame,
                   interval_s: float = DEFAULT_INTERVAL_S,
                   range_s: float = DEFAULT_RANGE_S) -> DataFrame:
    """Each message with the name current at the end of its batch interval.

    ``partition, offset, uid, msg, name, date``.
    """
    return enrich_as_of(message_records, name_records, interval_s, range_s).drop("known")


def asof_enrich(message_records: DataFrame, name_records: DataFrame,
                range_s: float = DEFAULT_RANGE_S) -> DataFrame:
    """Each message with the name as of its own timestamp (ties by offset)."""
    return enrich_as_of(message_records, name_records, 1e-6, range_s).drop("known")


def feed_lines(message_records: DataFrame, name_records: DataFrame,
               interval_s: float = DEFAULT_INTERVAL_S) -> DataFrame:
    """``partition, offset, line`` with ``line = [date] name: msg`` (date = message time)."""
    enriched = history_enrich(message_records, name_records, interval_s)
    return enriched.select("partition", "offset",
                           feed_line(F.col("date"), F.col("name"), F.col("msg")).alias("line"))


def left_join_latest(message_records: DataFrame, name_records: DataFrame) -> DataFrame:
    """Every message with its sender's name after all updates, or the fallback.

    ``partition, offset, uid, msg, name``.
    """
    msgs = messages_of(message_records)
    names = current_names(name_records)
    joined = spread_join(msgs, names, "key", "left", counted=message_records)
    return joined.select("partition", "offset", F.col("key").alias("uid"),
                         F.col("value").alias("msg"),
                         fallback_name(F.col("name"), F.col("key")).alias("name"))


def unknown_sender_messages(message_records: DataFrame, name_records: DataFrame,
                            interval_s: float = DEFAULT_INTERVAL_S) -> DataFrame:
    """Messages whose sender had no name record in or before the message's bucket.

    A key is known from the bucket of its first name record on (a record
    with a null value counts). Null keys are always unknown.
    ``partition, offset, uid, msg, date``.
    """
    bucket = _bucket(interval_s)
    first_seen = (keyed_records(name_records)
                  .groupBy("key").agg(F.min(bucket).alias("first_b")))
    msgs = messages_of(message_records).withColumn("b", bucket)
    joined = spread_join(msgs, first_seen, "key", "left", counted=message_records)
    unknown = F.col("first_b").isNull() | (F.col("first_b") > F.col("b"))
    return joined.where(unknown).select("partition", "offset", F.col("key").alias("uid"),
                                        F.col("value").alias("msg"),
                                        F.col("timestamp").alias("date"))


def feed_corrections(message_records: DataFrame, name_records: DataFrame,
                     interval_s: float = DEFAULT_INTERVAL_S) -> DataFrame:
    """Messages from then unknown senders with the first name that these published later.

    The messages are those of :func:`unknown_sender_messages`. Returns ``partition,
    offset, uid, msg, date, name, named_at``; messages whose sender never published a
    name that isn't empty are left out.
    """
    bucket = _bucket(interval_s)
    names = keyed_records(name_records).groupBy("key").agg(
        F.min(bucket).alias("first_b"),
        F.min(F.when(F.col("value") != "", F.struct("timestamp", "offset", "value"))).alias("first"))
    joined = spread_join(messages_of(message_records), names, "key", counted=message_records)
    return joined.where(bucket < F.col("first_b")).where("first IS NOT NULL").select(
        "partition", "offset", F.col("key").alias("uid"), F.col("value").alias("msg"),
        F.col("timestamp").alias("date"), F.col("first.value").alias("name"),
        F.col("first.timestamp").alias("named_at"))


def sender_hourly_activity(message_records: DataFrame, name_records: DataFrame,
                           hour_s: float = 3600.0) -> DataFrame:
    """Per sender and hour: messages, words, first and last message time, and the name.

    ``hour, uid, name, messages, words, first_at, last_at``. ``name`` is the
    sender's name at the end of that hour (every update of the hour counts),
    or ``'? uid'``. Words follow the space-split rule; a null message has
    none. One row per (sender, hour) with at least one distinct message.
    Messages are counted before they are named, so only a sender's hours meet,
    never its messages.
    """
    hour_us = max(1, int(round(hour_s * MICROS)))
    hour = floor_div(F.unix_micros("timestamp"), hour_us).alias("hour")
    counted = (messages_of(message_records)
               .groupBy("key", hour)
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.sum(F.coalesce(space_word_count("value"), F.lit(0))).cast("bigint")
                    .alias("words"),
                    F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")))
    updates = (keyed_records(name_records).groupBy("key", hour)
               .agg(F.max_by(stored_name("value"), "offset").alias("update")))
    hours = counted.unionByName(updates, allowMissingColumns=True).groupBy("key", "hour").agg(
        *[F.max(name).alias(name) for name in [*counted.columns[2:], "update"]])
    so_far = (Window.partitionBy("key").orderBy("hour")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (hours.withColumn("name", F.last("update", ignorenulls=True).over(so_far))
            .where("messages IS NOT NULL")
            .select(F.timestamp_micros(F.col("hour") * F.lit(hour_us)).alias("hour"),
                    F.col("key").alias("uid"), fallback_name(F.col("name"), F.col("key")).alias("name"),
                    "messages", "words", "first_at", "last_at"))
