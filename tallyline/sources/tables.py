"""Readers for stored registers, topic records and integer lists.

All readers return lazy DataFrames; Spark prunes columns and pushes filters
into the Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import table_path

# Schema of one consumed topic record, as landed from a Kafka consumer.
RECORD_SCHEMA = ("key STRING, value STRING, topic STRING, partition INT, offset BIGINT, "
                 "timestamp TIMESTAMP, timestampType INT")
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
RECORD_ID = ["topic", "partition", "offset"]

REGISTER_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING"
FLAG_SCHEMA = "reading_id BIGINT, n INT"
CONSOLE_SCHEMA = "entry_id BIGINT, topic STRING, line STRING"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_register(spark: SparkSession, data_dir: str, name: str = "emission_lines") -> DataFrame:
    """Register lines: ``line_id, file_name, line_no, value``."""
    return read_table(spark, data_dir, name)


def read_register_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw register text file (any Hadoop URI) as register lines.

    Returns ``line_id, file_name, line_no, value, block_start, row_in_split``.
    File order is ``(file_name, block_start, row_in_split)``: the split's
    byte offset, then the position inside the split. ``line_id`` is unique
    but only rises with that order inside one split, and ``line_no`` is
    null because a split does not know how many lines came before it.
    """
    row = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33)
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_id"),
        row.alias("row_in_split"))
    return raw.select("line_id", "file_name", F.lit(None).cast("bigint").alias("line_no"),
                      "value", "block_start", "row_in_split")


def first_text_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines of text read by :func:`read_register_text`, in file order."""
    return lines.orderBy("file_name", "block_start", "row_in_split").limit(n)


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Landed topic records with the consumer record schema."""
    return read_table(spark, data_dir, name)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: redelivered copies collapse into one.

    Rows that share ``(topic, partition, offset)`` are identical copies, so
    dropping duplicate rows over any projection that keeps those columns is
    exact. Spark plans it as a hash aggregate with map-side combining and
    no aggregation buffer (a ``dropDuplicates`` on the id alone would keep
    the other columns with ``first`` and fall back to sorting whole rows).
    """
    return records.distinct()


def keyed_records(records: DataFrame) -> DataFrame:
    """Records that carry a key (a compacted topic holds no keyless record)."""
    return records.where(F.col("key").isNotNull())
