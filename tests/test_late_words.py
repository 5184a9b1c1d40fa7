"""Stored topics replayed by arrival: late records are set aside, micro-batches are periods."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tallyline.plans import streams


@pytest.mark.parametrize("n_files", [1, 7])
def test_late_records_by_hand_for_any_number_of_files(spark, scratch, n_files):
    # Partition 0 delivers two minutes' records in order, then one from the first minute.
    rows = [(None, "a b", "words", 0, i, i * 10, 0) for i in range(12)]
    rows += [(None, "late one here", "words", 0, 12, 3, 0), (None, "x", "words", 0, 13, 200, 0)]
    records = spark.createDataFrame(
        rows, "key string, value string, topic string, partition int, offset long, s long, timestampType int"
    ).withColumn("timestamp", F.timestamp_seconds("s")).drop("s")
    (records.union(records.limit(3)).repartition(n_files)
     .write.parquet(f"{scratch}/word_records.parquet"))
    found = streams.word_late_drops(spark, scratch, f"{scratch}/run", watermark="30 seconds",
                                    length="20 seconds", slide="20 seconds", period_s=60.0)
    got = sorted((row.window_start.timestamp() % 86400, row.dropped, row.offset, row.words)
                 for row in found.collect())
    # The late record arrives in the second minute, when the watermark stands at 50 - 30 s.
    assert got == [(0, False, None, 4), (0, True, 12, 3), (20, False, None, 4), (40, False, None, 4),
                   (60, False, None, 4), (80, False, None, 4), (100, False, None, 4),
                   (200, False, None, 1)]


def test_preview_shows_first_updates_of_each_batch(spark, sf_dir):
    preview = streams.name_update_preview(spark, sf_dir).cache()
    per_batch = {r["batch_id"]: r["count"] for r in preview.groupBy("batch_id").count().collect()}
    assert len(per_batch) > 1 and all(n <= 10 for n in per_batch.values())
