"""A table that grows by batches: each counts once, few folders stay, failures lose nothing."""

from __future__ import annotations

import os
import re
import threading

import pytest
from pyspark.sql import functions as F

from tallyline.sources.files import create_once, read_line
from tallyline.streaming.names import NameHistory


def _rows(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "n long").coalesce(1)


def _folders(path):
    return [name for name in os.listdir(path) if name.startswith("rows=")]


def test_only_one_writer_creates_a_file(spark, scratch):
    made = []
    writers = [threading.Thread(target=lambda text=str(i): made.append(
        (create_once(spark, f"{scratch}/new/file", text), text))) for i in range(8)]
    for writer in writers:
        writer.start()
    for writer in writers:
        writer.join()
    won = [text for new, text in made if new]
    assert len(won) == 1 and read_line(spark, f"{scratch}/new/file") == won[0]


def test_history_reads_only_the_buckets_of_its_senders(spark, scratch):
    history = NameHistory(spark, scratch, buckets=16)
    names = spark.createDataFrame(
        [(f"K{i}", f"name {i}", 0, i) for i in range(200)], "key string, value string, partition int, offset long"
    ).withColumn("timestamp", F.timestamp_seconds("offset"))
    for number in range(10):
        history.add(names.where(F.col("offset") % 10 == number), number)
    senders = names.where("key IN ('K7', 'K8')").union(names.limit(1).withColumn("key", F.lit(None)))
    read = history.of_senders(senders, 9)
    plan = read._jdf.queryExecution().executedPlan().toString()
    filed, = re.findall(r"PartitionFilters: \[bucket#\d+ IN \((\d+),(\d+)\)\]", plan)
    found = {row.key: row.value for row in read.collect()}
    assert found["K7"] == "name 7" and found["K8"] == "name 8" and len(found) < 60
    stored = history.table.read().where(F.col("bucket").isin([int(bucket) for bucket in filed]))
    assert {row.key for row in stored.collect()} == set(found)
    assert {row.key for row in history.of_senders(senders, 7).collect()} & {"K7", "K8"} == {"K7"}
    # The number of buckets stays as it was at first.
    assert NameHistory(spark, scratch, buckets=3).buckets == 16
