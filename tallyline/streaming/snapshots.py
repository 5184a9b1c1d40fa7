"""The state of a running or finished stream as a table, read from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stored_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The state of a stream's last stateful step after a micro-batch: ``key`` and ``value``.

    Without ``batch_id`` it is the last one's. Spark's state reader rebuilds it from the
    state store's own files, unchanged keys included, and needs no output of the stream.
    The store keeps as many micro-batches back as ``spark.sql.streaming.minBatchesToRetain``
    says, 100 unless set.
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint).select("key", "value")


def names_after(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Every id's name as :func:`names.name_state` held it after a micro-batch: ``key, name, offset``."""
    return stored_state(spark, checkpoint, batch_id).select(
        "key.key", "value.valueWithExtremumOrdering.name", "value.valueWithExtremumOrdering.offset")
