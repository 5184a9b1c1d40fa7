"""The live message feed: messages labelled with their sender's current name.

Both topics are read as one stream. Every micro-batch first adds its name
updates to a stored history of names and then labels its messages against
that history with the batch enrichment, so

* a message sees every update of its own interval and of earlier ones, also
  when it arrives in a later micro-batch than they did;
* an update older than the current one (a late record) never replaces it;
* a message whose sender has no name yet gets ``'? key'`` at once, and rows
  already written are never corrected.

Each micro-batch adds once to the tables below the feed's root: ``names`` (the history),
``feed`` (a row per message, with its printed line) and ``preview`` (the first name
updates). Of the history it reads only what its own senders may need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import feed_line
from tallyline.operators.enrich import enrich_as_of
from tallyline.streaming.names import NameHistory, preview_writer
from tallyline.streaming.offsets import first_deliveries
from tallyline.streaming.sinks import epoch_writer

FEED_SCHEMA = ("partition INT, offset BIGINT, uid STRING, msg STRING, name STRING, "
               "date TIMESTAMP, line STRING")


def feed_records(messages: DataFrame, names: DataFrame, dedupe: bool = True) -> DataFrame:
    """Both topics as one stream, ``is_name`` telling them apart.

    ``dedupe`` drops copies that are delivered again in a later micro-batch, for
    which state holds the ranges of offsets seen. A Kafka subscription doesn't
    deliver again and can do without.
    """
    both = messages.withColumn("is_name", F.lit(False)).unionByName(
        names.withColumn("is_name", F.lit(True)))
    return first_deliveries(both) if dedupe else both


def feed_writer(root: str, interval_s: float = 5.0, preview: int = 10,
                buckets: int = 64) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes a micro-batch of ``feed_records`` to ``root``.

    ``date`` is the time at which the micro-batch is processed. ``buckets`` cut the
    history of names; name more for many millions of senders.
    """
    add_messages = epoch_writer(f"{root}/feed")
    show_names = preview_writer(f"{root}/preview", preview)
    kept: list[NameHistory] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if not kept:
            kept.append(NameHistory(batch.sparkSession, f"{root}/names", buckets))
        history, batch = kept[0], batch.persist()
        try:
            names, messages = batch.where("is_name AND key IS NOT NULL"), batch.where("NOT is_name")
            history.add(names, batch_id)
            show_names(names, batch_id)
            labelled = (enrich_as_of(messages, history.of_senders(messages, batch_id), interval_s)
                        .withColumn("date", F.current_timestamp()))
            line = feed_line(F.col("date"), F.col("name"), F.col("msg")).alias("line")
            add_messages(labelled.select("partition", "offset", "uid", "msg", "name", "date", line),
                         batch_id)
        finally:
            batch.unpersist()
    return write
