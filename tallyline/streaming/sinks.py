"""Sinks and run helpers shared by the streaming jobs.

Two delivery patterns are used:

* append-only outputs go to Spark's file sink, whose commit log makes each
  micro-batch land exactly once, also when a batch is retried;
* changing outputs (window totals, per-key state, running figures) go by
  ``foreachBatch`` to a :class:`BatchTable`, to which a retried batch adds nothing.
  Their current value is the row of the latest batch per key
  (:func:`latest_per_key`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.sources.files import exists, read_line, write_line
from tallyline.sources.batch_table import BATCH_COL, BatchTable

#: Holds, in a checkpoint and in its output, the name that ties them together.
OWNER_FILE = "_owner"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def epoch_writer(target: str, keys: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding each batch once to the :class:`BatchTable` ``target``.

    With ``keys``, only the latest row of each key is kept as batches are merged.
    """
    tables: list[BatchTable] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not tables:
            combine = (lambda rows: _latest_rows(rows, keys)) if keys else None
            tables.append(BatchTable(batch.sparkSession, target, combine=combine))
        tables[0].add(batch, batch_id)
    return write


def claim_output(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Tie an output folder to the checkpoint that writes it, or stop.

    A new checkpoint starts at batch 0 and reads everything again. In the output of
    another one, its batches would be taken for written already, or lose against
    older ones. Such a replay needs an output folder of its own.
    """
    own = read_line(spark, f"{checkpoint}/{OWNER_FILE}")
    if own is None:
        own = uuid.uuid4().hex
        write_line(spark, f"{checkpoint}/{OWNER_FILE}", own)
    owner = read_line(spark, f"{output}/{OWNER_FILE}")
    if owner is None and not exists(spark, output):
        write_line(spark, f"{output}/{OWNER_FILE}", own)
    elif owner != own:
        raise FileExistsError(f"{output} wasn't written from the checkpoint {checkpoint}; "
                              "give a new checkpoint a new output folder")


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time being; a query keeps those that it started with."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start(stream: DataFrame, checkpoint: str, output: str, *,
          write: Callable[[DataFrame, int], None] | None = None, append: bool = False,
          output_mode: str = "append", keys: tuple[str, ...] = (), trigger: dict | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start ``stream`` with a checkpoint and an output folder that belongs to it.

    Micro-batches go to ``write``, by default :func:`epoch_writer` for ``output``, with
    ``keys`` if only each key's latest row counts; with ``append``, to Spark's file sink. ``trigger``
    defaults to ``availableNow``: read everything there is, then stop. Pass
    ``{"processingTime": "5 seconds"}`` for a live job.

    State is kept in RocksDB, on disk. It is cut into ``state_partitions``, which
    the checkpoint keeps for good: by default one for each core of the cluster
    that starts it. Name more if the cluster is to grow.
    """
    spark = stream.sparkSession
    claim_output(spark, checkpoint, output)
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if append:
        writer = writer.format("parquet").option("path", output)
    else:
        writer = writer.foreachBatch(write or epoch_writer(output, keys))
    with _settings(spark, {
            "spark.sql.streaming.stateStore.providerClass": ROCKS_DB,
            "spark.sql.shuffle.partitions":
                str(state_partitions or spark.sparkContext.defaultParallelism)}):
        return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def read_batches(spark: SparkSession, batch_sink: str, schema: str) -> DataFrame:
    """All rows written by :func:`epoch_writer`, with their ``batch_id``."""
    return BatchTable(spark, batch_sink).read(schema)


def _latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the greatest batch id, with that id."""
    values = [name for name in batches.columns if name not in keys]
    last = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v")
    return batches.groupBy(*keys).agg(last).select(*keys, "v.*")


def latest_per_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the greatest batch id (the current value)."""
    return _latest_rows(batches, keys).drop(BATCH_COL)


def state_at(batches: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
    """Every key's value as it stood after micro-batch ``batch_id``.

    The state snapshot of a changelog sink, unchanged keys included: per
    key, the row of the greatest batch id not after ``batch_id``.
    """
    return latest_per_key(batches.where(F.col(BATCH_COL) <= F.lit(batch_id)), keys)
