"""A keyed changelog of display names: compaction, state and history.

The changelog is a topic of ``key`` (user id) and ``value`` (display name)
records. A null value is a deletion request; as the stored name it reads as
the empty string. All records of one key live in one topic partition, so
``offset`` orders them. Keys compare exactly (case, spaces, Unicode).

"Last record per key" is always an aggregate with ``max_by``, which Spark
evaluates partially inside each task, so a key with many renames is reduced
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import floor_div, stored_name
from tallyline.operators.joins import spread_join
from tallyline.sources.tables import distinct_records, keyed_records

SNAPSHOT_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]
#: The topic of the names changelog.
NAMES_TOPIC = "trigrams"
MICROS = 1_000_000
MAX_BIGINT = 2 ** 63 - 1


def changelog(records: DataFrame) -> DataFrame:
    """Distinct keyed records: the input of every changelog operator."""
    return distinct_records(keyed_records(records))


def latest_records(records: DataFrame) -> DataFrame:
    """Each key's record with the greatest offset (compaction's survivor).

    ``key, value, partition, offset, timestamp``; a deletion keeps its null
    value. Copies of a record are identical, so no de-duplication is needed.
    """
    last = F.max_by(F.struct("value", "partition", "offset", "timestamp"), F.col("offset"))
    return (keyed_records(records).groupBy("key").agg(last.alias("r"))
            .select("key", "r.value", "r.partition", "r.offset", "r.timestamp"))


def compacted_records(records: DataFrame) -> DataFrame:
    """The topic after compaction removed deleted keys: last records with a value."""
    return latest_records(records).where(F.col("value").isNotNull())


def name_changelog(records: DataFrame) -> DataFrame:
    """One row per distinct keyed record: ``partition, offset, key, name``."""
    return changelog(records).select("partition", "offset", "key",
                                     stored_name("value").alias("name"))


def current_names(records: DataFrame) -> DataFrame:
    """Every key's current name after all records: ``key, name``."""
    return latest_records(records).select("key", stored_name("value").alias("name"))


def names_as_of(records: DataFrame, as_of) -> DataFrame:
    """Each key's name as it stood at time ``as_of`` (inclusive).

    The chosen record has the latest timestamp at or before ``as_of``, ties
    broken by the greater offset. ``key, name, timestamp, offset``.
    """
    upto = keyed_records(records).where(F.col("timestamp") <= F.lit(as_of).cast("timestamp"))
    last = F.max_by(F.struct("value", "timestamp", "offset"), F.struct("timestamp", "offset"))
    return (upto.groupBy("key").agg(last.alias("r"))
            .select("key", stored_name("r.value").alias("name"), "r.timestamp", "r.offset"))


def name_validity_intervals(records: DataFrame, range_s: float = 3600.0) -> DataFrame:
    """Each record's name with the span it was current.

    Per key, records are ordered by ``(timestamp, offset)``; ``valid_to`` is
    the next record's timestamp (null for the last). A key with a very long
    history is cut into time ranges of ``range_s`` seconds: a small window
    over the ``(key, range)`` grid finds the first timestamp of each next
    range, which is appended to its range as an end marker, and the
    ``lead`` runs per ``(key, range)``. No key's whole history has to fit
    in one task.
    """
    range_us = max(1, int(round(range_s * MICROS)))
    log = changelog(records).select(
        "key", "offset", stored_name("value").alias("name"), "timestamp",
        floor_div(F.unix_micros("timestamp"), range_us).alias("r"))
    firsts = log.groupBy("key", "r").agg(F.min("timestamp").alias("first_ts"))
    following = Window.partitionBy("key").orderBy("r")
    markers = (firsts.select("key", "r", F.lead("first_ts").over(following).alias("timestamp"))
                     .where(F.col("timestamp").isNotNull())
                     .select("key", F.lit(MAX_BIGINT).alias("offset"),
                             F.lit(None).cast("string").alias("name"), "timestamp", "r",
                             F.lit(True).alias("marker")))
    rows = log.withColumn("marker", F.lit(False)).unionByName(markers)
    in_range = Window.partitionBy("key", "r").orderBy("timestamp", "offset")
    return (rows.select("key", "offset", "name", F.col("timestamp").alias("valid_from"),
                        F.lead("timestamp").over(in_range).alias("valid_to"), "marker")
                .where(~F.col("marker")).drop("marker"))


def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: per key, the row with the greatest offset of either input.

    Both inputs have ``key, name, offset, timestamp``. Applying the same
    updates twice gives the same result.
    """
    both = stored.select("key", "name", "offset", "timestamp").unionByName(
        updates.select("key", "name", "offset", "timestamp"))
    last = F.max_by(F.struct("name", "offset", "timestamp"), F.col("offset"))
    return both.groupBy("key").agg(last.alias("r")).select("key", "r.name", "r.offset",
                                                          "r.timestamp")


def as_name_rows(records: DataFrame) -> DataFrame:
    """Changelog records as ``key, name, offset, timestamp`` rows."""
    return keyed_records(records).select("key", stored_name("value").alias("name"),
                                         "offset", "timestamp")


def without_deleted_users(records: DataFrame) -> DataFrame:
    """Topic records without what users had sent until they asked for deletion.

    A name record with a key and a null value is a request. It covers every record, of any
    topic, with exactly the same key and a time at or before its own, wherever it is
    stored. Requests stay, so that a later run also erases what comes in late. Copies of
    a record are returned once. Running it on its own result changes nothing.
    """
    request = F.expr(f"topic = '{NAMES_TOPIC}' AND key IS NOT NULL AND value IS NULL")
    last = (records.where(request).groupBy("key").agg(F.max("timestamp").alias("_requested")))
    return (spread_join(distinct_records(records), last, "key", "left", counted=records)
            .where(request | F.col("_requested").isNull() | (F.col("timestamp") > F.col("_requested")))
            .select(*records.columns))
