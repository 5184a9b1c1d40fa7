"""A stored table of current names that accepts upserts in place.

The table lives in one folder, split into ``buckets`` sub-folders by a hash
of the key. An upsert reads only the buckets its new records touch, merges
them (greatest offset per key wins), cuts the lineage with a reliable
checkpoint and overwrites just those buckets with Spark's dynamic partition
overwrite. Untouched buckets are never rewritten, and applying the same
records twice leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.names import merge_latest
from tallyline.session import checkpoint_root
from tallyline.sources.files import exists, read_line, write_line

TABLE_SCHEMA = "key STRING, name STRING, offset BIGINT, timestamp TIMESTAMP, bucket INT"


BUCKETS_FILE = "_buckets"


class NameTable:
    """Current names per key, stored at ``path``.

    The bucket count is part of the stored layout: it is chosen when the
    table is created (by default one bucket per core of the cluster) and kept
    in a ``_buckets`` file that later upserts read back.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path
        stored = read_line(spark, f"{path}/{BUCKETS_FILE}")
        self.buckets = int(stored) if stored else buckets or spark.sparkContext.defaultParallelism

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket",
                               F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int"))

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.select("key", "name", "offset", "timestamp", "bucket")
             .write.mode(mode).option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(self.path))

    def create(self, rows: DataFrame) -> None:
        """Write the initial table from ``key, name, offset, timestamp`` rows."""
        if exists(self.spark, self.path):
            raise FileExistsError(self.path)
        # First, so that no rows are ever there without the count that placed them.
        write_line(self.spark, f"{self.path}/{BUCKETS_FILE}", str(self.buckets))
        self._write(self._with_bucket(rows), "append")

    def stored(self) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMA).parquet(self.path)

    def upsert(self, updates: DataFrame) -> None:
        """Merge ``key, name, offset, timestamp`` records into the table."""
        checkpoint_root(self.spark)
        upd = self._with_bucket(updates)
        # At most ``buckets`` numbers; as a filter they keep the scan to these folders.
        touched = [row.bucket for row in upd.select("bucket").distinct().collect()]
        current = self.stored().where(F.col("bucket").isin(touched))
        merged = self._with_bucket(merge_latest(current, upd)).checkpoint(eager=True)
        self._write(merged, "overwrite")

    def read(self) -> DataFrame:
        """The table without its bucket column."""
        return self.stored().drop("bucket")
