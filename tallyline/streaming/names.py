"""Keeping each user id's current display name from the names changelog stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import stored_name
from tallyline.sources.files import create_once, read_line
from tallyline.sources.tables import keyed_records
from tallyline.sources.batch_table import BatchTable
from tallyline.streaming.sinks import epoch_writer

BUCKETS_FILE = "_buckets"

PREVIEW_SCHEMA = "partition INT, offset BIGINT, key STRING, name STRING"


def name_state(records: DataFrame) -> DataFrame:
    """Per key, the name of the record with the greatest offset seen so far.

    A streaming aggregate in ``update`` mode: each batch emits the keys it
    changed, and the state store keeps one row per key with no expiry. A
    null value stores ''. Copies of a record carry the same offset and name,
    so they need no de-duplication.
    """
    last = F.max_by(F.struct(stored_name("value").alias("name"), F.col("offset")),
                    F.col("offset"))
    return (keyed_records(records).groupBy("key").agg(last.alias("s"))
            .select("key", "s.name", "s.offset"))


def name_updates(records: DataFrame) -> DataFrame:
    """The per-record output of the state update: ``partition, offset, key, name``."""
    return keyed_records(records).select("partition", "offset", "key",
                                         stored_name("value").alias("name"))


def preview_writer(target: str, n: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping the first ``n`` updates of each batch.

    "First" follows the consumer's delivery order: partition, then offset.
    They are printed and added to the :class:`BatchTable` ``target``.
    """
    add = epoch_writer(target)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = name_updates(batch).orderBy("partition", "offset").limit(n).collect()
        for row in rows:
            print(f"({row['key']},{row['name']})")
        add(batch.sparkSession.createDataFrame(rows, PREVIEW_SCHEMA).coalesce(1), batch_id)
    return write


class NameHistory:
    """Every name update so far, filed by a hash of its key.

    Few of the ``buckets`` hold the senders of a short micro-batch, so labelling its
    messages reads only these. The number of buckets is kept with the history from
    its first use. Folders of single micro-batches are merged as they gather.
    """

    COLUMNS = ("key", "value", "partition", "offset", "timestamp")

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.table = BatchTable(spark, path, partition_by=("bucket",))
        create_once(spark, f"{path}/{BUCKETS_FILE}", str(buckets))
        self.buckets = int(read_line(spark, f"{path}/{BUCKETS_FILE}"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int").alias("bucket")

    def add(self, updates: DataFrame, batch_id: int) -> None:
        """Add the keyed name records of a micro-batch, once."""
        filed = updates.select(*self.COLUMNS, self._bucket())
        self.table.add(filed.hint("rebalance", "bucket"), batch_id)

    def of_senders(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The name records, up to a micro-batch, that may be by the senders of ``messages``."""
        # One number for each bucket at most; as a filter they keep the scan to these folders.
        buckets = [row.bucket for row in messages.where("key IS NOT NULL")
                   .select(self._bucket()).distinct().collect()]
        return (self.table.read(up_to=batch_id).where(F.col("bucket").isin(buckets))
                .select(*self.COLUMNS))
