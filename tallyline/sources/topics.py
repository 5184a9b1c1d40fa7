"""Topic sources and sinks: Kafka when its connector is present, Parquet replay otherwise.

A topic stream always has the consumer record schema
``key, value, topic, partition, offset, timestamp, timestampType`` with key
and value decoded as UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA


def kafka_stream(spark: SparkSession, brokers: str, topics: str | list[str],
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics and decode each record's key and value.

    ``starting_offsets="earliest"`` reads every stored record the first time
    a checkpoint is used; afterwards the checkpoint decides where to resume.
    ``max_offsets_per_trigger`` bounds the size of each micro-batch.
    """
    subscribe = topics if isinstance(topics, str) else ",".join(dict.fromkeys(topics))
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", subscribe)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return decode_kafka_records(reader.load())


def decode_kafka_records(raw: DataFrame) -> DataFrame:
    """Turn Kafka's binary key and value into text, keeping the record columns."""
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("timestampType").cast("int").alias("timestampType"))


def replay_stream(spark: SparkSession, paths: str | list[str],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream stored topic records (Parquet) as if they came from the broker.

    Each path is a folder of record files or a single ``.parquet`` file.
    Each new file is read once per checkpoint; ``max_files_per_trigger``
    bounds a micro-batch.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    streams = [stream_files(spark, p, RECORD_SCHEMA, max_files_per_trigger)
               .select(*RECORD_COLUMNS) for p in path_list]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def stream_files(spark: SparkSession, path: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file of a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = path.rstrip("/").rsplit("/", 1)
    if name.endswith(".parquet") and not _is_dir(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def publish_to_kafka(records: DataFrame, brokers: str, topic: str | None = None) -> None:
    """Append ``key, value`` records to Kafka (to ``topic`` or each row's ``topic``)."""
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    writer_df = records.select(*cols, "topic") if topic is None else records.select(*cols)
    writer = writer_df.write.format("kafka").option("kafka.bootstrap.servers", brokers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def publish_to_table(records: DataFrame, target: str) -> None:
    """Append records to a Parquet topic landing, one folder per topic."""
    records.write.mode("append").partitionBy("topic").parquet(target)
